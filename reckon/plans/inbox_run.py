"""The whole run on an inbox of raw files: one folder per batch, one ledger row per folder.

1. Each folder is checked: its files, its workbook's columns, its registry document.
2. Accepted batches get their run number, then both inputs are staged as tables.
3. Rosters and registries are compared; every batch gets its report.
4. Raw files and staged tables are archived under day and run number.
5. The ledger takes in all batches, which makes them finished.

Rejected batches are quarantined with their reason and stop nobody else.  A run that broke off is
simply started again: unfinished batches keep their number, and what they left is replaced.
Finished batches are passed over, so their reports stay as they are, unless ``overwrite`` is set.
"""

from __future__ import annotations

import os
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.operators.intake import REASON_FILE_COUNT, file_kind
from reckon.operators.reconcile import batch_outcomes
from reckon.operators.report import build_report
from reckon.plans.context import Run
from reckon.plans.report import report_labels
from reckon.session import temporary_tables, work_folder, write_table
from reckon.sinks.files import published
from reckon.sinks.report import check_reports, write_reports
from reckon.sinks.snapshot import reserve_run_numbers, unfinished_runs, write_snapshot
from reckon.sinks.staging import read_table as read_staged
from reckon.sinks.staging import replace_table
from reckon.sources.registry_xml import FIELDS
from reckon.sources.roster_workbook import open_workbooks, workbook_headings, workbook_lines
from reckon.sources.tables import ROSTER_COLUMNS, read_table

REASON_WORKBOOK = "workbook"
REQUIRED_COLUMNS = ("os_cislo", "rod_cislo", "jmeno", "prijmeni", "poc_cisel", "name_1", "celk_odv")
OUTCOMES = ("matches", "mismatches", "left_only", "extras")
LEDGER = ("batch_id long, employer_id long, ok boolean, reason string, lines long, records long, matches long, mismatches long, "
          "left_only long, extras long, report_name string, run_day string, run_seq long")


def open_inbox(spark: SparkSession, files: DataFrame, run_log: DataFrame) -> Run:
    """A run over raw ``files`` (as in ``inbox_files``), its check extended by the workbooks' columns."""
    kind = file_kind(F.col("file_name"))
    opened = write_table(open_workbooks(files.filter(kind == "workbook")), "opened-workbooks")
    listing = files.select("file_id", "batch_id", "employer_id", "file_name", F.lit("").alias("folder"),
                           F.octet_length("body").cast("long").alias("size_bytes"), F.col("received_at").alias("modified_at"))
    lines = workbook_lines(opened).withColumn("row_id", F.xxhash64("file_id", "src_row"))
    run = Run(spark, tables=SimpleNamespace(
        intake_files=listing, roster_rows=lines, run_log=run_log,
        registry_docs=files.filter(kind == "registry").select("file_id", "batch_id", "employer_id", "received_at", "body")))
    complete = F.coalesce(F.forall(F.array(*map(F.lit, REQUIRED_COLUMNS)), lambda c: F.array_contains("columns", c)), F.lit(False))
    books = workbook_headings(opened).select(F.col("file_id").alias("workbook_file_id"), complete.alias("complete"))
    reason = F.when(F.col("reason") == REASON_FILE_COUNT, F.col("reason")).when(
        ~F.col("complete"), REASON_WORKBOOK).otherwise(F.col("reason"))
    check = run.check.join(books, "workbook_file_id", "left").withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())
    run.__dict__["check"] = write_table(check, "inbox-check")
    return run


def run_reconciliation(spark: SparkSession, data_dir: str, out_root: str | None = None, overwrite: bool = False) -> DataFrame:
    """Validate, read, compare, report and archive every inbox folder; the ledger has one row per batch."""
    root = out_root or work_folder(spark, "inbox-run")
    with temporary_tables(spark):
        reconcile_inbox(spark, read_table(spark, data_dir, "inbox_files"), read_table(spark, data_dir, "run_log"), root, overwrite)
    return read_staged(spark, os.path.join(root, "ledger"))


def reconcile_inbox(spark: SparkSession, files: DataFrame, run_log: DataFrame, root: str, overwrite: bool = False) -> None:
    """Carry out the run below ``root``."""
    ledger, archive, reports = (os.path.join(root, name) for name in ("ledger", "archive", "reports"))
    done = read_staged(spark, ledger) if published(spark, ledger) else spark.createDataFrame([], LEDGER)
    if not overwrite:
        files = files.join(done.filter("ok").select("batch_id"), "batch_id", "left_anti")
    run = open_inbox(spark, files, run_log)
    labels = write_table(report_labels(run), "report-labels")
    unfinished = unfinished_runs(spark, archive, done.filter("ok"))
    if not overwrite:
        check_reports(labels.join(unfinished, "batch_id", "left_anti"), reports)
    numbers = reserve_run_numbers(run.accepted, run_log, archive, unfinished)

    rejected = run.check.filter("NOT ok").select("batch_id", "employer_id", "reason")
    replace_table(files.drop("employer_id").join(rejected, "batch_id"), os.path.join(root, "quarantine"))
    for name, rows in (("staged_roster", run.roster.select(*ROSTER_COLUMNS)),
                       ("staged_registry", run.right.select("file_id", "batch_id", "record_no", *FIELDS))):
        replace_table(rows, os.path.join(root, name))
    roster, registry = (read_staged(spark, os.path.join(root, name)) for name in ("staged_roster", "staged_registry"))

    detail, extras = write_table(run.detail, "comparison"), write_table(run.extras, "extras")
    write_reports(build_report(detail, extras), labels, reports, overwrite=True)
    raw = run.accepted.select("batch_id", F.explode(F.array("workbook_file_id", "registry_file_id")).alias("file_id")).join(
        files.select("file_id", F.col("file_name").alias("item"), F.octet_length("body").cast("long").alias("size_bytes")), "file_id")
    write_snapshot(numbers, raw, files.select("file_id", "body"), roster, registry, archive)

    counted = run.check.select("batch_id", "employer_id", "ok", "reason", "records")
    for part in (roster.groupBy("batch_id").agg(F.count("*").alias("lines")), batch_outcomes(detail, extras),
                 labels.select("batch_id", "report_name"), numbers.select("batch_id", "run_day", "run_seq")):
        counted = counted.join(part, "batch_id", "left")
    rows = counted.select(
        "batch_id", "employer_id", "ok", "reason",
        *[F.when(F.col("ok"), F.coalesce(F.col(c), F.lit(0))).alias(c) for c in ("lines", "records", *OUTCOMES)],
        "report_name", "run_day", F.col("run_seq").cast("long").alias("run_seq"))
    replace_table(rows.unionByName(done.join(run.check, "batch_id", "left_anti")), ledger)
