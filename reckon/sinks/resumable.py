"""Restartable per-batch results.

Results are written in steps.  A step takes the batches not yet listed in
the ledger, writes all their rows into a fresh attempt folder, and only
after that write has committed appends the batches to the ledger.  Readers see a batch only through the ledger, so a batch's
rows appear all at once or not at all, and never twice: a step that dies
after writing but before its ledger entry leaves invisible rows, and the
restart recomputes that batch into a new attempt.  Completed batches are
never recomputed.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reckon.sinks.files import exists

LEDGER = "ledger"
ATTEMPTS = "attempts"
ROWS_PER_STEP = 100_000_000


def completed(spark: SparkSession, root: str) -> DataFrame:
    """``batch_id, attempt`` of every committed batch (first commit wins)."""
    path = os.path.join(root, LEDGER)
    if not exists(spark, path):
        return spark.createDataFrame([], "batch_id bigint, attempt string")
    ledger = spark.read.parquet(path)
    return ledger.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def run_steps(batches: DataFrame, compute: Callable[[DataFrame], DataFrame], root: str,
              batches_per_step: int | None = None, max_steps: int | None = None,
              rows_per_step: int = ROWS_PER_STEP) -> int:
    """Compute and commit pending batches; returns the number of steps run.

    ``batches`` lists ``batch_id`` and ``size`` of all batches to produce; ``compute``
    maps a DataFrame of batch ids to their result rows (with ``batch_id``).
    A step takes pending batches until their sizes reach ``rows_per_step``, or
    ``batches_per_step`` of them, which bounds the work it may lose; ``max_steps``
    stops early (a later call resumes).
    """
    spark = batches.sparkSession
    steps = 0
    while max_steps is None or steps < max_steps:
        pending = batches.select("batch_id", "size").join(
            completed(spark, root).select("batch_id"), "batch_id", "left_anti")
        if batches_per_step:
            pending = pending.orderBy("batch_id").limit(batches_per_step)
        # One row per batch: what the batches before it hold.
        before = F.sum("size").over(Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1))
        pending = pending.withColumn("before", F.coalesce(before, F.lit(0))).filter(
            F.col("before") < rows_per_step).select("batch_id").checkpoint(eager=True)
        if pending.limit(1).count() == 0:
            break
        attempt = f"a-{uuid.uuid4().hex}"
        # The ledger alone tells which batches readers see, so batches share files.
        compute(pending).write.mode("errorifexists").parquet(os.path.join(root, ATTEMPTS, f"attempt={attempt}"))
        (pending.select("batch_id", F.lit(attempt).alias("attempt"))
         .write.mode("append").parquet(os.path.join(root, LEDGER)))
        steps += 1
    return steps


def read_committed(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Rows of committed batches only, each from the attempt the ledger names.

    ``schema`` gives the result's schema when nothing has been written yet.
    """
    path = os.path.join(root, ATTEMPTS)
    if not exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    rows = spark.read.option("basePath", path).parquet(path)
    return rows.join(completed(spark, root), ["batch_id", "attempt"], "left_semi").drop("attempt")
