"""Jobs about the run archive, run labels and intake health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.functions.labels import day_label, month_label, report_name
from reckon.operators.archive import archive_anomalies, archive_day_counts
from reckon.operators.intake import REASONS
from reckon.plans.context import Run
from reckon.plans.pipeline import archive_runs
from reckon.session import work_folder
from reckon.sources.tables import Tables


def next_run_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each employer and day folder of the archive, the number the next run receives."""
    counts = archive_day_counts(Tables(spark, data_dir).run_log)
    return counts.select("employer_id", "day_label", "entries", "next_seq")


def run_archive_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day folders with gaps in run numbers, non-numeric entries or duplicate listings."""
    return archive_anomalies(Tables(spark, data_dir).run_log)


def archive_run_numbers(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Archive every accepted batch; return the day and run number it got, continuing the existing archive.

    Numbers are reserved before anything is copied, and a file that can't be copied only warns.
    """
    numbers, _ = archive_runs(Run(spark, data_dir), out_root or work_folder(spark, "archive"))
    return numbers.select("batch_id", "employer_id", "run_day", F.col("run_seq").cast("bigint"))


def report_run_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day label and report file name of each accepted batch's run."""
    accepted = Run.single(spark, data_dir).accepted
    return accepted.select("batch_id", "run_time", day_label(F.col("run_time")).alias("day_label"),
                           report_name(F.col("run_time")).alias("report_name"))


def employer_intake_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employer and office-time month: batches received, accepted and rejected by reason."""
    check = Run.single(spark, data_dir).check
    counts = [F.count(F.when(F.col("ok"), 1)).alias("accepted")] + [
        F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REASONS]
    return (check.groupBy("employer_id", month_label(F.col("folder_time")).alias("month"))
            .agg(F.count(F.lit(1)).alias("batches"), *counts))
