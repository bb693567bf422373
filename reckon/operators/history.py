"""History across an employer's consecutive accepted batches.

Batches of an employer are ordered by run time, ties by batch id.  The
sequence itself is one row per batch, so the window that numbers it is
cheap; the per-person data is then joined to it by batch id, never
windowed per employer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reckon.operators.reconcile import (STATUS_LEFT_ONLY, STATUS_MATCH, STATUS_NAME_MISMATCH,
                                        STATUS_RIGHT_ONLY, VERDICT_MATCH)


def batch_sequence(accepted: DataFrame) -> DataFrame:
    """``employer_id, batch_id, run_time, prev_batch_id`` for every accepted batch."""
    w = Window.partitionBy("employer_id").orderBy("run_time", "batch_id")
    return accepted.select("employer_id", "batch_id", "run_time",
                           F.lag("batch_id").over(w).alias("prev_batch_id"))


def set_changes(members: DataFrame, seq: DataFrame, key: str) -> DataFrame:
    """Keys added to and removed from each batch's set relative to the previous batch.

    ``members`` holds ``batch_id`` and ``key`` (one row per member).  Output:
    ``employer_id, batch_id, prev_batch_id, <key>, change``.
    """
    links = seq.filter(F.col("prev_batch_id").isNotNull()).select(
        "employer_id", "batch_id", "prev_batch_id")
    current = members.select("batch_id", key).distinct().withColumn("_now", F.lit(True))
    before = (members.select(F.col("batch_id").alias("prev_batch_id"), key).distinct()
              .withColumn("_before", F.lit(True)))
    cur = links.join(current, "batch_id")
    old = links.join(before, "prev_batch_id")
    both = cur.join(old, ["employer_id", "batch_id", "prev_batch_id", key], "full")
    change = (F.when(F.col("_before").isNull(), "added")
              .when(F.col("_now").isNull(), "removed"))
    return (both.select("employer_id", "batch_id", "prev_batch_id", key, change.alias("change"))
            .filter(F.col("change").isNotNull()))


def consecutive_pairs(values: DataFrame, seq: DataFrame, key: str, value: str) -> DataFrame:
    """Keys present in a batch and its predecessor, with both values.

    Output: ``employer_id, batch_id, prev_batch_id, <key>, old, new``.
    """
    links = seq.filter(F.col("prev_batch_id").isNotNull()).select(
        "employer_id", "batch_id", "prev_batch_id")
    new = values.select("batch_id", key, F.col(value).alias("new"))
    old = values.select(F.col("batch_id").alias("prev_batch_id"), key, F.col(value).alias("old"))
    return (links.join(new, "batch_id").join(old, ["prev_batch_id", key])
            .select("employer_id", "batch_id", "prev_batch_id", key, "old", "new"))


def key_status(detail: DataFrame, extras: DataFrame) -> DataFrame:
    """Per batch and non-null key: match, name_mismatch, left_only or right_only."""
    roster = (detail.filter(F.col("left_key").isNotNull())
              .groupBy("batch_id", F.col("left_key").alias("key"))
              .agg(F.max((F.col("verdict") == VERDICT_MATCH).cast("int")).alias("m"),
                   F.max(F.col("matched").cast("int")).alias("p"))
              .select("batch_id", "key",
                      F.when(F.col("m") == 1, STATUS_MATCH)
                      .when(F.col("p") == 1, STATUS_NAME_MISMATCH)
                      .otherwise(STATUS_LEFT_ONLY).alias("status")))
    registry = (extras.filter(F.col("right_key").isNotNull())
                .select("batch_id", F.col("right_key").alias("key")).distinct()
                .withColumn("status", F.lit(STATUS_RIGHT_ONLY)))
    return roster.unionByName(registry)


STATUS_TABLE_COLUMNS = ("employer_id", "key", "status", "first_run_time", "last_run_time",
                        "last_batch_id")
STATUS_TABLE = ("employer_id long, key string, status string, first_run_time timestamp, "
                "last_run_time timestamp, last_batch_id long")


def upsert_status(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge batch statuses into a status table keyed by (employer_id, key).

    ``updates`` holds ``employer_id, key, status, run_time, batch_id``; any
    number of batches may be merged at once.  For each key the latest batch
    (by run time, then batch id) sets status and last_*; first_run_time is
    the earliest run time ever seen.  The merge is order-independent and
    idempotent: merging a batch again leaves the table unchanged.
    """
    rows = updates.select("employer_id", "key", "status",
                          F.col("run_time").alias("first_run_time"),
                          F.col("run_time").alias("last_run_time"),
                          F.col("batch_id").alias("last_batch_id"))
    if current is not None:
        rows = current.select(*STATUS_TABLE_COLUMNS).unionByName(rows)
    latest = F.max_by(F.struct("status", "last_run_time", "last_batch_id"),
                      F.struct("last_run_time", "last_batch_id"))
    return (rows.groupBy("employer_id", "key")
            .agg(F.min("first_run_time").alias("first_run_time"), latest.alias("l"))
            .select("employer_id", "key", "l.status", "first_run_time", "l.last_run_time",
                    "l.last_batch_id"))


def presence(flags: DataFrame, batches: DataFrame) -> DataFrame:
    """Per employer and key: batch counts per side and first/last run time.

    ``flags`` holds ``batch_id, key, on_roster, on_registry`` (booleans).
    """
    per_batch = (flags.groupBy("batch_id", "key")
                 .agg(F.max("on_roster").alias("r"), F.max("on_registry").alias("g")))
    def count_if(cond):
        return F.sum(cond.cast("int")).cast("bigint")
    return (per_batch.join(batches.select("batch_id", "employer_id", "run_time"), "batch_id")
            .groupBy("employer_id", "key")
            .agg(count_if(F.col("r")).alias("roster_batches"),
                 count_if(F.col("g")).alias("registry_batches"),
                 count_if(F.col("r") & F.col("g")).alias("both_batches"),
                 F.min("run_time").alias("first_seen"), F.max("run_time").alias("last_seen")))
