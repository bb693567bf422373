"""Run archive numbering: day folders and run numbers per employer.

The archive holds, per employer, day folders labelled ``d.M.yyyy`` (office
time) with one run folder per run, numbered 1, 2, ...  An entry counts as a
run number only when its name is made of decimal digits of any script;
the next run takes the largest counted number plus one.  Gaps are never
filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reckon.functions.digits import run_number
from reckon.functions.labels import day_label


def archive_day_counts(run_log: DataFrame) -> DataFrame:
    """Per (employer_id, day_label): distinct entries, largest run number and the next one."""
    value = run_number(F.col("entry_name"))
    return (run_log.groupBy("employer_id", "day_label")
            .agg(F.count_distinct("entry_name").alias("entries"),
                 F.coalesce(F.max(value), F.lit(0)).alias("max_seq"))
            .withColumn("next_seq", F.col("max_seq") + 1))


def archive_anomalies(run_log: DataFrame) -> DataFrame:
    """Per (employer_id, day_label): gaps, non-numeric entries and duplicate listings."""
    value = run_number(F.col("entry_name"))
    per_day = (run_log.withColumn("_v", value)
               .groupBy("employer_id", "day_label")
               .agg(F.coalesce(F.max("_v"), F.lit(0)).alias("max_seq"),
                    F.count_distinct(F.when(F.col("_v") >= 1, F.col("_v"))).alias("_numbers"),
                    F.count_distinct(F.when(F.col("_v").isNull(), F.col("entry_name")))
                    .alias("other_entries"),
                    (F.count(F.lit(1)) - F.count_distinct("entry_name")).alias("duplicate_listings")))
    return (per_day.withColumn("gaps", F.col("max_seq") - F.col("_numbers"))
            .filter((F.col("gaps") > 0) | (F.col("other_entries") > 0)
                    | (F.col("duplicate_listings") > 0))
            .select("employer_id", "day_label", "max_seq", "gaps", "other_entries",
                    "duplicate_listings"))


def assign_run_numbers(batches: DataFrame, run_log: DataFrame) -> DataFrame:
    """Give each batch its day label and run number, continuing the archive.

    ``batches`` holds ``batch_id, employer_id, run_time``.  Batches of one
    employer and day are numbered after the existing runs in order of run
    time, then batch id.  The window is partitioned by (employer, day), so
    its groups hold one day's runs, never a whole employer.
    """
    days = archive_day_counts(run_log).select(
        "employer_id", F.col("day_label").alias("run_day"), "max_seq")
    labelled = batches.withColumn("run_day", day_label(F.col("run_time")))
    w = Window.partitionBy("employer_id", "run_day").orderBy("run_time", "batch_id")
    return (labelled.join(days, ["employer_id", "run_day"], "left")
            .select("batch_id", "employer_id", "run_day",
                    (F.coalesce(F.col("max_seq"), F.lit(0)) + F.row_number().over(w))
                    .cast("bigint").alias("run_seq")))
