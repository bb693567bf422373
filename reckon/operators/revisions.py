"""What late roster lines change in a report that was already sent.

A late line changes a batch's comparison only through the people whose surviving line it replaces
or adds, and the extras only through keys that the survivors gained or lost.  Both are found in
one aggregation over the roster; nothing else is compared again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.operators.reconcile import (STATUS_LEFT_ONLY, STATUS_MATCH, STATUS_NAME_MISMATCH, STATUS_RIGHT_ONLY,
                                        VERDICT_MATCH, compare_detail)
from reckon.operators.roster import SURVIVOR_FIELDS, dedup_personnel, eligible, with_roster_names

ADDED, WITHDRAWN = "added", "withdrawn"


def with_lateness(roster: DataFrame) -> DataFrame:
    """Add ``late``: whether a line was loaded a day or more after the first line of its workbook."""
    first = roster.groupBy("file_id").agg(F.min("loaded_at").alias("_first"))
    late = F.col("loaded_at") >= F.col("_first") + F.expr("INTERVAL 24 HOURS")
    return roster.join(first, "file_id").withColumn("late", late).drop("_first")


def report_revisions(roster: DataFrame, registry: DataFrame) -> DataFrame:
    """Comparison rows and extras that only the final report has (``added``) or only the early one (``withdrawn``).

    ``roster`` holds lines with their ``late`` flag, ``registry`` the prepared records of the same batches.
    """
    touched = roster.filter("late").select("batch_id").distinct()
    early = F.min(F.when(~F.col("late"), F.struct(*SURVIVOR_FIELDS)))
    people = dedup_personnel(eligible(roster.join(touched, "batch_id", "left_semi")), {"early": early})
    moved = F.col("early").isNull() | (F.struct("early.file_id", "early.src_row") != F.struct("file_id", "src_row"))
    versions = F.array(
        F.struct(F.lit(ADDED).alias("change"), F.struct(*SURVIVOR_FIELDS).alias("line")),
        F.struct(F.lit(WITHDRAWN).alias("change"), F.col("early").alias("line")))
    lines = with_roster_names(people.select("batch_id", moved.alias("moved"), F.explode(versions).alias("v")).filter(
        "v.line IS NOT NULL").select("batch_id", "moved", "v.change", "v.line.*"))

    status = F.when(F.col("verdict") == VERDICT_MATCH, STATUS_MATCH).when(
        F.col("matched"), STATUS_NAME_MISMATCH).otherwise(STATUS_LEFT_ONLY)
    compared = [compare_detail(lines.filter(F.col("moved") & (F.col("change") == change)), registry).select(
        "batch_id", "left_file_id", "left_src_row", F.col("right_record_no").alias("record_no"), F.lit(change).alias("change"),
        status.alias("status"), F.col("left_key").alias("key")) for change in (ADDED, WITHDRAWN)]

    # A key that only the final survivors carry withdraws its records from the extras, and the reverse.
    keys = lines.groupBy("batch_id", F.col("left_key").alias("right_key")).agg(
        F.max(F.col("change") == ADDED).alias("final"), F.max(F.col("change") == WITHDRAWN).alias("before"))
    number = F.lit(None).cast("long")
    extras = registry.join(keys.filter("final != before"), ["batch_id", "right_key"]).select(
        "batch_id", number.alias("left_file_id"), number.alias("left_src_row"), "record_no",
        F.when(F.col("final"), WITHDRAWN).otherwise(ADDED).alias("change"), F.lit(STATUS_RIGHT_ONLY).alias("status"),
        F.col("right_key").alias("key"))
    return compared[0].unionByName(compared[1]).unionByName(extras)
