"""The reconciliation jobs: prepared sides, comparison, extras.

Jobs that take an ``out_root`` write below it (by default below a new work folder): the comparison
and the extras as tables with one folder per batch, rejected batches and unreadable documents as
quarantine.  Each run replaces these tables as a whole, so a repeated run changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.functions.keys import unclipped_roster_key
from reckon.operators.intake import INTAKE_CHECK_COLUMNS, classify_files
from reckon.operators.reconcile import COMPARISON_COLUMNS
from reckon.operators.roster import prepared_roster as _prepared_roster
from reckon.plans.context import Run
from reckon.session import work_folder, write_table
from reckon.sinks.staging import read_table, replace_table
from reckon.sources.registry_xml import FIELDS

# The intake manifest stated in SQL: path, whether the listing sees the file, and its kind.
INTAKE_MANIFEST_SQL = """
SELECT file_id, batch_id, folder || file_name AS path, size_bytes,
       NOT contains(file_name, '/') AS listed,
       CASE WHEN NOT contains(file_name, '/')
                 AND (lower(file_name) LIKE '%.xlsx' OR lower(file_name) LIKE '%.xls') THEN 'workbook'
            WHEN NOT contains(file_name, '/') AND lower(file_name) LIKE '%.xml' THEN 'registry'
       END AS kind
FROM intake_files
"""


def intake_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every intake file with its path, whether the folder listing sees it, and its kind."""
    return classify_files(Run.single(spark, data_dir).tables.intake_files)


def batch_intake_check(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Per batch: file counts, record count, and whether (and why not) it can run.

    Rejected batches go to the table ``rejected_batches`` with their reason.
    """
    check = write_table(Run.single(spark, data_dir).check.select(*INTAKE_CHECK_COLUMNS), "intake-check")
    replace_table(check.filter("NOT ok"), os.path.join(out_root or work_folder(spark, "quarantine"), "rejected_batches"))
    return check


def registry_records(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """One flat row per employee record of every well-formed registry document.

    Empty and malformed documents go to the table ``unreadable_documents`` by ``file_id``.
    """
    run = Run(spark, data_dir)
    unreadable = run.profile.filter("NOT well_formed").select("file_id", "batch_id", "employer_id", "received_at", "bytes")
    replace_table(unreadable, os.path.join(out_root or work_folder(spark, "quarantine"), "unreadable_documents"))
    return run.records.select("file_id", "batch_id", "record_no", *FIELDS)


def prepared_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible, deduplicated roster lines of every batch with key and name forms."""
    roster = Run(spark, data_dir).tables.roster_rows
    return _prepared_roster(roster).select("batch_id", "os_cislo", "file_id", "src_row",
                                           "row_id", "left_key", "full_name", "compare_name")


def prepared_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry record with padded key and comparison name."""
    return Run.single(spark, data_dir).registry.select("file_id", "batch_id", "record_no",
                                                "right_key", "full_name", "compare_name")


def _stored_by_batch(rows: DataFrame, name: str, out_root: str | None) -> DataFrame:
    """Write ``rows`` as the table ``name``, one folder per batch, and read it back."""
    folder = os.path.join(out_root or work_folder(rows.sparkSession, "results"), name)
    replace_table(rows, folder, by="batch_id")
    return read_table(rows.sparkSession, folder, rows.schema)


def reconcile_batches(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """One verdict row per roster survivor and registry partner of every accepted batch.

    Writes and returns the table ``comparison``.
    """
    return _stored_by_batch(Run(spark, data_dir).detail.select(*COMPARISON_COLUMNS), "comparison", out_root)


def registry_extras(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Registry records of accepted batches whose key no roster survivor carries.

    Writes and returns the table ``extras``.
    """
    extras = Run(spark, data_dir).extras.select(
        "batch_id", "record_no", F.col("right_key").alias("extra_key"), F.col("display_name").alias("extra_name"))
    return _stored_by_batch(extras, "extras", out_root)


def reconcile_unclipped_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison with roster keys zero-filled like registry keys, never cut."""
    return Run(spark, data_dir, left_key=unclipped_roster_key).detail.select(*COMPARISON_COLUMNS)
