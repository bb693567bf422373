"""The end-to-end run: validate, stage, reconcile, report and archive.

Each step is also a job of its own: ``staged_roster``, ``run_snapshot``
and ``resume_reconciliation`` write to folders below ``out_root`` (by
default a new folder below the session's checkpoint root) and return what
they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.operators.intake import classify_files
from reckon.operators.reconcile import COMPARISON_COLUMNS
from reckon.operators.report import build_report
from reckon.plans.context import Run
from reckon.plans.report import report_labels
from reckon.session import work_folder, write_table
from reckon.sinks.files import exists
from reckon.sinks.report import check_reports, write_reports
from reckon.sinks.resumable import read_committed, run_steps
from reckon.sinks.snapshot import reserve_run_numbers, unfinished_runs, write_snapshot
from reckon.sinks.staging import read_table, replace_table
from reckon.sources.registry_xml import FIELDS
from reckon.sources.tables import ROSTER_COLUMNS

COMPARISON_SCHEMA = ("batch_id bigint, left_file_id bigint, left_src_row bigint, left_key string, "
                     "left_name string, right_record_no bigint, right_key string, "
                     "right_name string, verdict string")


def _staged_roster_rows(run: Run) -> DataFrame:
    return run.roster.select(*ROSTER_COLUMNS)


def _staged_registry_rows(run: Run) -> DataFrame:
    return run.right.select("file_id", "batch_id", "record_no", *FIELDS)


def staged_roster(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Replace the roster staging table with the lines of accepted batches; read it back.

    Validation (the intake check) decides the content before anything is
    replaced, and the replacement is all-or-nothing.
    """
    run = Run(spark, data_dir)
    folder = os.path.join(out_root or work_folder(spark, "staging"), "staged_roster")
    replace_table(_staged_roster_rows(run), folder)
    return read_table(spark, folder)


def _raw_files(run: Run) -> DataFrame:
    listing = classify_files(run.tables.intake_files).filter(F.col("kind").isNotNull())
    names = run.tables.intake_files.select("file_id", F.col("file_name").alias("item"))
    chosen = run.accepted.select("batch_id", F.explode(F.array("workbook_file_id",
                                                               "registry_file_id")).alias("file_id"))
    return (chosen.join(listing.select("file_id", "size_bytes"), "file_id")
            .join(names, "file_id"))


def archive_runs(run: Run, root: str) -> tuple[DataFrame, DataFrame]:
    """Reserve run numbers, then archive raw inputs and staged rows under them; numbers and archived items."""
    numbers = reserve_run_numbers(run.accepted, run.tables.run_log, root)
    raw = run.tables.registry_docs.select("file_id", "body")
    return numbers, write_snapshot(numbers, _raw_files(run), raw, _staged_roster_rows(run), _staged_registry_rows(run), root)


def run_snapshot(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Archive each accepted batch run under day label and run number; list what was archived."""
    _, manifest = archive_runs(Run(spark, data_dir), out_root or work_folder(spark, "archive"))
    return manifest.select("batch_id", "employer_id", "run_day", F.col("run_seq").cast("bigint"),
                           "item", "size_bytes")


def resume_reconciliation(spark: SparkSession, data_dir: str, out_root: str | None = None,
                          batches_per_step: int | None = None,
                          max_steps: int | None = None) -> DataFrame:
    """Reconcile accepted batches restartably and return the committed comparison rows.

    Calling it again with the same ``out_root`` continues where an earlier
    call stopped; committed batches are skipped.
    """
    run = Run(spark, data_dir)
    root = out_root or work_folder(spark, "resumable")

    def compute(pending: DataFrame) -> DataFrame:
        return run.part(pending).detail.select(*COMPARISON_COLUMNS)

    sizes = run.roster.groupBy("batch_id").agg(F.count("*").alias("size"))
    batches = run.accepted.select("batch_id").join(sizes, "batch_id", "left").fillna(0, ["size"])
    run_steps(write_table(batches, "batch-sizes"), compute, root, batches_per_step, max_steps)
    return read_committed(spark, root, COMPARISON_SCHEMA).select(*COMPARISON_COLUMNS)


def run_pipeline(spark: SparkSession, data_dir: str, out_root: str,
                 overwrite_reports: bool = False) -> dict[str, str]:
    """The whole run: intake check, staging, reconciliation, reports and the archive.

    Returns the folders written.  Rejected batches are kept with their
    reason in ``quarantine``.  A second run into the same folder stops
    before it writes anything if a batch was reported already;
    ``overwrite_reports`` replaces the results of those batches instead.
    After a run that broke off, the next one replaces what it left.
    """
    run = Run(spark, data_dir)
    paths = {name: os.path.join(out_root, name) for name in
             ("quarantine", "staging", "comparison", "extras", "reports", "archive")}
    labels = report_labels(run)
    if not overwrite_reports:
        own = unfinished_runs(spark, paths["archive"]).select("batch_id")
        check_reports(write_table(labels.join(own, "batch_id", "left_anti"), "report-labels"), paths["reports"])
    numbers = reserve_run_numbers(run.accepted, run.tables.run_log, paths["archive"])
    _quarantine(run, paths["quarantine"])
    replace_table(_staged_roster_rows(run), os.path.join(paths["staging"], "staged_roster"))
    replace_table(_staged_registry_rows(run), os.path.join(paths["staging"], "staged_registry"))
    extras = run.extras.select("batch_id", "record_no", F.col("right_key").alias("extra_key"),
                               F.col("display_name").alias("extra_name"))
    for rows, name in ((run.detail.select(*COMPARISON_COLUMNS), "comparison"), (extras, "extras")):
        (rows.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(paths[name]))
    write_reports(build_report(run.detail, run.extras), labels, paths["reports"], overwrite=True)
    write_snapshot(numbers, _raw_files(run), run.tables.registry_docs.select("file_id", "body"),
                   _staged_roster_rows(run), _staged_registry_rows(run), paths["archive"])
    return paths


def _quarantine(run: Run, path: str) -> None:
    """Add the rejected batches that are not yet listed with the same reason."""
    rejected = run.check.filter(~F.col("ok"))
    if exists(run.spark, path):
        listed = run.spark.read.schema(rejected.schema).parquet(path).select("batch_id", "reason")
        rejected = rejected.join(listed, ["batch_id", "reason"], "left_anti").select(*rejected.columns)
    rejected.write.mode("append").parquet(path)
