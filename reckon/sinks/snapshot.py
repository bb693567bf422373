"""Run snapshots: each accepted batch run archived under day label and run number.

Layout below the archive root, every table partitioned by
``run_day / run_seq / lot``:

* ``raw_files``       – the raw files, byte for byte, by name;
* ``staged_roster``   – the staged roster lines of the run;
* ``staged_registry`` – the staged registry records of the run;
* ``items``           – the manifest of archived items (written last);
* ``reserved``        – the run numbers that were taken, one folder per call.

Run numbers continue the archive listing and the reserved numbers, and are
reserved before anything else is written, so a second run never writes
into another run's folder.  Runs archived together are a lot: those of one day and number share a
folder, so the folders grow with days and numbers, not with employers.  A run without items did not
finish: when its batch is archived again, it keeps its number and what its lot had written in that
folder is replaced, unless the folder holds finished runs by then.  A raw file whose bytes
are not available (a workbook known only from the listing) is listed
with ``copied = false`` and a warning instead of failing the run.
"""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.functions.labels import day_label
from reckon.operators.archive import assign_run_numbers
from reckon.sinks.files import exists
from reckon.sinks.folders import write_new_folders

log = logging.getLogger(__name__)

PARTS = ["employer_id", "run_day", "run_seq"]
FOLDERS = ["run_day", "run_seq", "lot"]


def _write(df: DataFrame, path: str, resumed: bool) -> None:
    """Write runs into their folders; if some are ``resumed``, in place of what an unfinished attempt left there."""
    # A given number of tasks isn't merged: creating folders takes longer than writing small rows.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.repartitionByRange(tasks, *FOLDERS, "batch_id", "file_id").sortWithinPartitions(*FOLDERS)
    if resumed:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*FOLDERS).parquet(path)
    else:
        write_new_folders(rows, FOLDERS, path)


def unfinished_runs(spark: SparkSession, root: str, finished: DataFrame | None = None) -> DataFrame:
    """Runs that took a number below ``root`` but aren't ``finished`` (by default: have no items).

    A later finished run of the same batch and day finishes the earlier ones too.
    ``lot`` is null where the run's folder holds finished runs, which must stay.
    """
    schema = "batch_id long, employer_id long, run_day string, run_seq long"
    reserved, items = os.path.join(root, "reserved"), os.path.join(root, "items")
    if not exists(spark, reserved):
        return spark.createDataFrame([], f"{schema}, lot string")
    runs = spark.read.schema(f"{schema}, lot string").parquet(reserved).select("batch_id", *PARTS, "lot").distinct()
    if finished is None and exists(spark, items):
        finished = spark.read.schema(schema).parquet(items)
    if finished is None:
        finished = spark.createDataFrame([], schema)
    last = finished.groupBy("batch_id", "employer_id", "run_day").agg(F.max("run_seq").alias("last"))
    runs = runs.join(last, ["batch_id", "employer_id", "run_day"], "left").withColumn(
        "finished", F.coalesce(F.col("run_seq") <= F.col("last"), F.lit(False)))
    full = runs.filter("finished").select(*FOLDERS).distinct().withColumn("full", F.lit(True))
    return runs.filter("NOT finished").join(full, FOLDERS, "left").groupBy("batch_id", *PARTS).agg(
        F.max(F.when(F.col("full").isNull(), F.col("lot"))).alias("lot"))


def reserve_run_numbers(batches: DataFrame, run_log: DataFrame, root: str, unfinished: DataFrame | None = None) -> DataFrame:
    """Take the next run number of each batch's employer and day, and record it below ``root``.

    Batches of ``unfinished`` runs of that day keep theirs.
    """
    spark, path = batches.sparkSession, os.path.join(root, "reserved")
    lot = f"c-{uuid.uuid4().hex}"
    own = os.path.join(path, f"call={lot}")
    if unfinished is None:
        unfinished = unfinished_runs(spark, root)
    days = batches.select("batch_id", day_label(F.col("run_time")).alias("run_day"))
    kept = unfinished.join(days, ["batch_id", "run_day"], "left_semi").select(
        "batch_id", *PARTS, F.coalesce("lot", F.lit(lot)).alias("lot"), F.col("lot").isNotNull().alias("resumed"))
    taken = run_log.select("employer_id", "day_label", "entry_name")
    if exists(spark, path):
        taken = taken.unionByName(spark.read.parquet(path).select(
            "employer_id", F.col("run_day").alias("day_label"), F.col("run_seq").cast("string").alias("entry_name")))
    new = assign_run_numbers(batches.join(kept, "batch_id", "left_anti"), taken)
    kept.unionByName(new.select("*", F.lit(lot).alias("lot"), F.lit(False).alias("resumed"))).write.parquet(own)
    return spark.read.parquet(own)


def write_snapshot(numbers: DataFrame, files: DataFrame, raw: DataFrame,
                   staged_roster: DataFrame, staged_registry: DataFrame, root: str) -> DataFrame:
    """Archive the runs; returns the manifest of the items archived now.

    ``numbers``: ``batch_id, employer_id, run_day, run_seq, lot, resumed`` per run, as reserved.
    ``files``: ``batch_id, item, size_bytes, file_id`` of each raw input file.
    ``raw``: ``file_id, body`` for files whose bytes are available.
    ``staged_roster`` / ``staged_registry``: staged rows with ``batch_id``.
    """
    runs = numbers.select("batch_id", *PARTS, "lot")
    resumed = not numbers.filter("resumed").isEmpty()
    available = raw.select("file_id", F.lit(True).alias("copied"))
    copies = files.join(available, "file_id", "left").join(runs, "batch_id").withColumn("copied", F.coalesce("copied", F.lit(False)))
    _write(copies.join(raw, "file_id").select("batch_id", "file_id", "item", "body", *PARTS, "lot"), os.path.join(root, "raw_files"), resumed)
    _write(staged_roster.join(runs, "batch_id"), os.path.join(root, "staged_roster"), resumed)
    _write(staged_registry.join(runs, "batch_id"), os.path.join(root, "staged_registry"), resumed)
    tables = runs.select("batch_id", *PARTS, "lot", F.explode(F.array(
        F.lit("staged_roster"), F.lit("staged_registry"))).alias("item"), F.lit(None).cast("bigint").alias("file_id"),
        F.lit(None).cast("bigint").alias("size_bytes"), F.lit(True).alias("copied"))
    items = copies.select("batch_id", *PARTS, "lot", "item", "file_id", "size_bytes", "copied").unionByName(tables)
    _write(items, os.path.join(root, "items"), resumed)
    manifest = items.sparkSession.read.schema(items.schema).parquet(os.path.join(root, "items")).join(
        runs, ["batch_id", *PARTS], "left_semi")
    failed = manifest.filter(~F.col("copied")).count()
    if failed:
        log.warning("%d files could not be copied, as their bytes are not available: see items with copied = false",
                    failed)
    return manifest
