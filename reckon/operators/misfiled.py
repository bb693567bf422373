"""Registry exports filed with the wrong roster, found by the keys they share with every roster.

A document with ``keys`` keys, ``own_shared`` of them on its own batch's roster, fits another roster
better only if that one holds more than ``own_shared`` of them.  Such a roster lacks fewer than
``keys - own_shared`` keys, so it holds at least one of the document's ``keys - own_shared`` rarest.
Only rosters found by these rare keys are counted in full.  A document that fits its roster is
settled at once, and a key that most rosters hold is hardly ever looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reckon.session import write_table


def best_rosters(documents: DataFrame, rosters: DataFrame) -> DataFrame:
    """For each document, how well its own batch's roster fits and which roster fits best.

    ``documents`` holds ``file_id, batch_id, key`` and ``rosters`` holds ``batch_id, key``, both without
    repeats or null keys.  Among equals the own batch wins, then the lowest ``batch_id``.
    """
    documents, rosters = write_table(documents, "document-keys"), write_table(rosters, "roster-keys")
    own = rosters.withColumn("own", F.lit(1))
    fits = write_table(documents.join(own, ["batch_id", "key"], "left").groupBy("file_id", "batch_id").agg(
        F.count("*").alias("keys"), F.count("own").alias("own_shared")), "own-fits")

    unsettled = documents.join(fits.filter("own_shared < keys").drop("batch_id"), "file_id")
    spread = rosters.groupBy("key").agg(F.count("*").alias("rosters"))
    rarest = Window.partitionBy("file_id").orderBy(F.coalesce("rosters", F.lit(0)), "key")
    rare = unsettled.join(spread, "key", "left").withColumn("rank", F.row_number().over(rarest)).filter(
        "rank <= keys - own_shared AND rosters IS NOT NULL")
    other = rosters.withColumnRenamed("batch_id", "other_id")
    candidates = rare.join(other, "key").filter("other_id != batch_id").select("file_id", "other_id").distinct()
    shared = candidates.join(documents.select("file_id", "key"), "file_id").join(other, ["other_id", "key"]).groupBy(
        "file_id", "other_id").agg(F.count("*").alias("shared"))
    best = shared.groupBy("file_id").agg(F.max(F.struct("shared", (-F.col("other_id")).alias("minus_id"))).alias("best"))

    better = F.coalesce(F.col("best.shared") > F.col("own_shared"), F.lit(False))
    return fits.join(best, "file_id", "left").select(
        "file_id", "batch_id", "keys", "own_shared",
        F.when(better, -F.col("best.minus_id")).when(F.col("own_shared") > 0, F.col("batch_id")).alias("best_batch_id"),
        F.when(better, F.col("best.shared")).otherwise(F.col("own_shared")).alias("best_shared")).withColumn(
        "misfiled", F.col("own_shared") * 2 < F.col("best_shared"))
