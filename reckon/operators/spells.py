"""Unbroken spells of insurance from employment periods that repeat, overlap or follow each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = 1 << 40       # day number of a period that hasn't ended; later than any calendar day


def merge_periods(periods: DataFrame, keys: list[str], received: list[str]) -> DataFrame:
    """One row per spell: ``spell_start``, ``spell_end`` (null while it is open) and its number of ``periods``.

    ``periods`` has ``keys``, ``start`` and ``end`` (dates; a null end is open).  Where periods of
    one start differ, the last in the order of ``received`` counts.  After that a key has one row per
    calendar day at most, however often its periods were reported.
    """
    last = F.max(F.struct(*received, F.coalesce(F.unix_date("end").cast("long"), F.lit(OPEN_END)).alias("end")))
    distinct = periods.groupBy(*keys, F.unix_date("start").cast("long").alias("start")).agg(last.alias("last")).select(
        *keys, "start", F.col("last.end").alias("end"))
    ordered = Window.partitionBy(*keys).orderBy("start")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    spells = distinct.withColumn("first", F.coalesce(F.col("start") > reached + 1, F.lit(True)).cast("int")).withColumn(
        "spell", F.sum("first").over(ordered))
    end = F.when(F.max("end") < OPEN_END, F.date_from_unix_date(F.max("end").cast("int")))
    return spells.groupBy(*keys, "spell").agg(
        F.date_from_unix_date(F.min("start").cast("int")).alias("spell_start"), end.alias("spell_end"),
        F.count("*").alias("periods")).drop("spell")
