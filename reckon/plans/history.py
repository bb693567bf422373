"""Jobs that follow people across an employer's consecutive accepted batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.operators import episodes
from reckon.operators.history import (STATUS_TABLE, batch_sequence, consecutive_pairs, key_status, presence,
                                      set_changes, upsert_status)
from reckon.plans.context import Run
from reckon.session import work_folder, write_table
from reckon.sinks.keyed_table import KeyedTable


def _survivor_keys(run: Run) -> DataFrame:
    return run.left.filter(F.col("left_key").isNotNull()).select("batch_id", "left_key")


def _registry_keys(run: Run) -> DataFrame:
    return run.right.filter(F.col("right_key").isNotNull()).select("batch_id", "right_key")


def person_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employer and person key: in how many accepted batches it appears on each side, and when."""
    run = Run(spark, data_dir)
    roster = _survivor_keys(run).select("batch_id", F.col("left_key").alias("key"),
                                        F.lit(True).alias("on_roster"),
                                        F.lit(False).alias("on_registry"))
    registry = _registry_keys(run).select("batch_id", F.col("right_key").alias("key"),
                                          F.lit(False).alias("on_roster"),
                                          F.lit(True).alias("on_registry"))
    return presence(roster.unionByName(registry), run.accepted)


def roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster keys added or removed between consecutive accepted batches of an employer."""
    run = Run(spark, data_dir)
    return set_changes(_survivor_keys(run), batch_sequence(run.accepted), "left_key")


def registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry keys added or removed between consecutive accepted batches of an employer."""
    run = Run(spark, data_dir)
    return set_changes(_registry_keys(run), batch_sequence(run.accepted), "right_key")


def roster_name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster people whose comparison name changed since the employer's previous batch."""
    run = Run(spark, data_dir)
    names = (run.left.filter(F.col("left_key").isNotNull())
             .groupBy("batch_id", "left_key").agg(F.min("compare_name").alias("name")))
    pairs = consecutive_pairs(names, batch_sequence(run.accepted), "left_key", "name")
    return (pairs.filter(F.col("old") != F.col("new"))
            .select("employer_id", "batch_id", "prev_batch_id", "left_key",
                    F.col("old").alias("old_name"), F.col("new").alias("new_name")))


def status_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """People whose reconciliation status changed since the employer's previous batch."""
    run = Run(spark, data_dir)
    status = key_status(run.detail, run.extras)
    pairs = consecutive_pairs(status, batch_sequence(run.accepted), "key", "status")
    return (pairs.filter(F.col("old") != F.col("new"))
            .select("employer_id", "batch_id", "prev_batch_id", "key",
                    F.col("old").alias("old_status"), F.col("new").alias("new_status")))


def batch_status_updates(run: Run) -> DataFrame:
    """Per accepted batch and key: the status that batch reports, with its run time."""
    return key_status(run.detail, run.extras).join(
        run.accepted.select("batch_id", "employer_id", "run_time"), "batch_id")


def person_status_upsert(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The current status table per employer and key after merging every accepted batch.

    The table is kept below ``out_root``.  Batches may be merged one by one, repeatedly and in any order.
    """
    table = KeyedTable(spark, out_root or work_folder(spark, "person-status"), ["employer_id", "key"], STATUS_TABLE)
    table.merge(write_table(batch_status_updates(Run(spark, data_dir)), "status-updates"), upsert_status)
    return table.read()


def discrepancy_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's discrepancies: from the batch that first shows one until a later batch no longer does."""
    run = Run(spark, data_dir)
    return episodes.discrepancy_episodes(key_status(run.detail, run.extras), run.accepted)
