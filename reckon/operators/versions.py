"""Versions of a value over time, built from the documents that state it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION_KEYS = ["employer_id", "right_key"]
# Each version keeps the documents that state it, so that one arriving late can still split it.
VERSIONS = ("employer_id long, right_key string, valid_from timestamp, valid_to timestamp, compare_name string, "
            "is_current boolean, documents array<struct<received_at: timestamp, file_id: long>>")


def merge_versions(current: DataFrame, names: DataFrame) -> DataFrame:
    """The versions after ``names`` (one per key and document) were added to the ``current`` ones.

    Documents are ordered by arrival, then file.  A version lasts from its first document to
    the first one of the next version.  Adding a document again changes nothing.
    """
    columns = [*VERSION_KEYS, "compare_name", "received_at", "file_id"]
    known = current.select(*VERSION_KEYS, "compare_name", F.inline("documents")).select(*columns)
    rows = known.unionByName(names.select(*columns)).dropDuplicates([*VERSION_KEYS, "file_id"])
    order = Window.partitionBy(*VERSION_KEYS).orderBy("received_at", "file_id")
    changed = ~F.col("compare_name").eqNullSafe(F.lag("compare_name").over(order))
    runs = rows.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(order))
    versions = runs.groupBy(*VERSION_KEYS, "version").agg(
        F.min("received_at").alias("valid_from"), F.first("compare_name").alias("compare_name"),
        F.sort_array(F.collect_list(F.struct("received_at", "file_id"))).alias("documents"))
    following = F.lead("valid_from").over(Window.partitionBy(*VERSION_KEYS).orderBy("version"))
    return versions.withColumn("valid_to", following).withColumn("is_current", F.col("valid_to").isNull())
