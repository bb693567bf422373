"""Intake: which files of a batch folder count, and whether a batch can run.

A batch folder is listed without descending into subfolders.  A file is a
*workbook* when its lower-cased name ends with ``.xlsx`` or ``.xls`` and a
*registry* when it ends with ``.xml``; anything else is ignored.  A batch
can be reconciled only with exactly one workbook and one registry file, and
a well-formed registry body holding at least one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORKBOOK_SUFFIXES = (".xlsx", ".xls")
REGISTRY_SUFFIXES = (".xml",)

# Rejection reasons, in the order they are checked.
REASON_FILE_COUNT = "file_count"
REASON_MALFORMED = "malformed"
REASON_NO_RECORDS = "no_records"
REASONS = (REASON_FILE_COUNT, REASON_MALFORMED, REASON_NO_RECORDS)


def _ends_with_any(col, suffixes) -> F.Column:
    cond = F.lit(False)
    for suffix in suffixes:
        cond = cond | col.endswith(suffix)
    return cond


def file_kind(file_name) -> F.Column:
    name = F.lower(file_name)
    listed = ~file_name.contains("/")
    return (F.when(listed & _ends_with_any(name, WORKBOOK_SUFFIXES), "workbook")
            .when(listed & _ends_with_any(name, REGISTRY_SUFFIXES), "registry"))


def classify_files(intake_files: DataFrame) -> DataFrame:
    """One row per listed file: its path, whether the folder listing sees it, and its kind."""
    return intake_files.select(
        "file_id", "batch_id",
        F.concat("folder", "file_name").alias("path"),
        "size_bytes", (~F.col("file_name").contains("/")).alias("listed"),
        file_kind(F.col("file_name")).alias("kind"))


def file_counts(intake_files: DataFrame) -> DataFrame:
    """Per batch: workbook and registry counts and the single registry file, if any.

    One aggregation with map-side combine over the listing; the file ids
    are only meaningful when the matching count is 1.
    """
    kind = file_kind(F.col("file_name"))
    return (intake_files.groupBy("batch_id")
            .agg(F.max("employer_id").alias("employer_id"),
                 F.count(F.when(kind == "workbook", 1)).alias("workbooks"),
                 F.count(F.when(kind == "registry", 1)).alias("registries"),
                 F.max(F.when(kind == "registry", F.col("file_id"))).alias("registry_file_id"),
                 F.max(F.when(kind == "workbook", F.col("file_id"))).alias("workbook_file_id"),
                 F.max("modified_at").alias("folder_time")))


def intake_check(intake_files: DataFrame, profile: DataFrame) -> DataFrame:
    """Decide for every batch whether it can be reconciled, and why not.

    ``profile`` is the per-document profile of the registry documents
    (``file_id``, ``well_formed``, ``records``, ``received_at``).
    Output: batch_id, employer_id, workbooks, registries, records, ok,
    reason, plus ``registry_file_id``, ``workbook_file_id``, ``run_time`` and
    ``folder_time`` for downstream jobs.
    """
    counts = file_counts(intake_files)
    docs = profile.select(F.col("file_id").alias("registry_file_id"), "well_formed",
                          F.col("records").alias("doc_records"))
    run_times = profile.groupBy("batch_id").agg(F.max("received_at").alias("run_time"))
    single = (F.col("workbooks") == 1) & (F.col("registries") == 1)
    joined = (counts.join(docs, "registry_file_id", "left")
              .join(run_times, "batch_id", "left"))
    well_formed = F.coalesce(F.col("well_formed"), F.lit(False))
    records = F.when(single & well_formed, F.col("doc_records"))
    reason = (F.when(~single, REASON_FILE_COUNT)
              .when(~well_formed, REASON_MALFORMED)
              .when(records == 0, REASON_NO_RECORDS))
    return joined.select(
        "batch_id", "employer_id", "workbooks", "registries",
        records.alias("records"), reason.isNull().alias("ok"), reason.alias("reason"),
        F.when(single, F.col("registry_file_id")).alias("registry_file_id"),
        F.when(single, F.col("workbook_file_id")).alias("workbook_file_id"),
        F.when(single, F.col("run_time")).alias("run_time"), "folder_time")


INTAKE_CHECK_COLUMNS = ("batch_id", "employer_id", "workbooks", "registries", "records",
                        "ok", "reason")


def accepted_batches(check: DataFrame) -> DataFrame:
    """The batches that pass the intake check, with their registry file and run time.

    The run time of a batch is the latest arrival time of its registry documents.
    """
    return check.filter("ok").select("batch_id", "employer_id", "registry_file_id",
                                      "workbook_file_id", "run_time")
