"""Episodes: how long a person's discrepancy lasts over an employer's consecutive batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reckon.operators.reconcile import STATUS_MATCH


def discrepancy_episodes(status: DataFrame, batches: DataFrame) -> DataFrame:
    """Longest runs of consecutive batches that report a key with a status other than ``match``.

    ``status`` holds ``batch_id, key, status``, one row per key and batch; ``batches`` holds
    ``batch_id, employer_id, run_time``.  Windows span the batches of an employer, or those of
    one of its keys, never all of an employer's rows.
    """
    in_order = Window.partitionBy("employer_id").orderBy("run_time", "batch_id")
    numbered = batches.select("employer_id", "batch_id", "run_time", F.row_number().over(in_order).alias("place"),
                              F.lead("run_time").over(in_order).alias("next_run"))
    w = Window.partitionBy("employer_id", "key").orderBy("place")
    wrong = F.col("status") != STATUS_MATCH
    goes_on = (F.lag("place").over(w) == F.col("place") - 1) & F.lag(wrong).over(w)
    rows = status.join(numbered, "batch_id").select(
        "*", F.coalesce(F.lead("place").over(w) == F.col("place") + 1, F.lit(False)).alias("still_there"),
        (wrong & ~F.coalesce(goes_on, F.lit(False))).cast("int").alias("begins"))
    episodes = rows.withColumn("episode", F.sum("begins").over(w)).filter(wrong).groupBy("employer_id", "key", "episode").agg(
        F.min(F.struct("place", "batch_id", "run_time")).alias("first"), F.count("*").alias("batches"),
        F.max(F.struct("place", "status", "next_run", "still_there")).alias("last"))
    outcome = F.when(F.col("last.next_run").isNull(), "open").when(F.col("last.still_there"), "resolved").otherwise("gone")
    return episodes.select(
        "employer_id", "key", F.col("first.batch_id").alias("first_batch_id"), F.col("first.run_time").alias("opened_at"),
        "batches", F.col("last.status").alias("last_status"), F.col("last.next_run").alias("ended_at"), outcome.alias("outcome"))
