"""Restoring archived runs: what the archive holds must be enough to reconcile again."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.operators.intake import file_kind
from reckon.operators.reconcile import batch_outcomes
from reckon.plans.inbox_run import OUTCOMES, open_inbox, reconcile_inbox
from reckon.session import temporary_tables, work_folder, write_table
from reckon.sinks.snapshot import PARTS
from reckon.sources.registry_xml import FIELDS
from reckon.sources.tables import ROSTER_COLUMNS, read_table

RUN = "employer_id long, run_day string, run_seq long"
ROSTER_LINE = [c for c in ROSTER_COLUMNS if c not in ("row_id", "file_id")]
REGISTRY_RECORD = ["batch_id", "record_no", *FIELDS]


def restore_archived_runs(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Archive every accepted inbox batch, then restore each run from the archive alone and compare it anew."""
    root = out_root or work_folder(spark, "inbox-run")
    with temporary_tables(spark):
        reconcile_inbox(spark, read_table(spark, data_dir, "inbox_files"), read_table(spark, data_dir, "run_log"), root)
        return write_table(restored_runs(spark, os.path.join(root, "archive")), "restored-runs", keep=True)


def _archived(spark: SparkSession, archive: str, name: str, columns: str) -> DataFrame:
    """An archived table; a damaged or missing file costs its own run only."""
    return spark.read.schema(f"{columns}, {RUN}").option("ignoreCorruptFiles", True).option("ignoreMissingFiles", True).parquet(
        os.path.join(archive, name))


def _differing(archived: DataFrame, restored: DataFrame, columns: list[str]) -> DataFrame:
    """Batches where a row occurs more often in one of the two tables than in the other."""
    rows = archived.select(*columns, F.lit(1).alias("n")).unionByName(restored.select(*columns, F.lit(-1).alias("n")))
    return rows.groupBy(*columns).agg(F.sum("n").alias("n")).filter("n != 0").select("batch_id").distinct()


def restored_runs(spark: SparkSession, archive: str) -> DataFrame:
    """One row per archived run, null after its number where the raw files can't be restored.

    Each batch must be archived once at most.
    """
    runs = spark.read.schema(f"batch_id long, {RUN}").parquet(os.path.join(archive, "reserved")).distinct()
    raw = _archived(spark, archive, "raw_files", "batch_id long, file_id long, item string, body binary")
    files = write_table(raw.select("batch_id", "employer_id", "file_id", F.col("item").alias("file_name"), "body",
                                   F.lit(None).cast("timestamp").alias("received_at")), "restored-files")
    run = open_inbox(spark, files, run_log=None)

    types = {"src_row": "long", "batch_id": "long", "record_no": "long", "poc_cisel": "double", "celk_odv": "double"}
    differing = None
    for name, columns, restored in (("staged_roster", ROSTER_LINE, run.roster), ("staged_registry", REGISTRY_RECORD, run.right)):
        archived = _archived(spark, archive, name, ", ".join(f"{c} {types.get(c, 'string')}" for c in columns))
        batches = _differing(archived, restored, columns)
        differing = batches if differing is None else differing.union(batches)

    kind = file_kind(F.col("file_name"))
    digest = F.sha2("body", 256)
    digests = files.groupBy("batch_id").agg(F.max(F.when(kind == "workbook", digest)).alias("workbook_sha256"),
                                            F.max(F.when(kind == "registry", digest)).alias("registry_sha256"))
    compared = run.accepted.select("batch_id").join(digests, "batch_id").join(
        batch_outcomes(run.detail, run.extras), "batch_id", "left").join(
        differing.distinct().withColumn("differs", F.lit(True)), "batch_id", "left").select(
        "batch_id", "workbook_sha256", "registry_sha256", *[F.coalesce(c, F.lit(0)).alias(c) for c in OUTCOMES],
        F.col("differs").isNull().alias("tables_agree"))
    return runs.join(compared, "batch_id", "left").select(
        "batch_id", *PARTS, "workbook_sha256", "registry_sha256", *OUTCOMES, "tables_agree")
