"""Roster rules: which lines are eligible and which line stands for a person.

Eligibility, first rule that fails:

* ``zero_count``      – ``poc_cisel`` is null, NaN or 0;
* ``no_code``         – ``name_1`` is null or ``''`` (a lone space counts as present);
* ``code6_no_amount`` – ``name_1`` reads as the number 6 (``'6'``, ``'6.0'``,
  ``' 6'``) and ``celk_odv`` is 0, null or NaN.  Text that is not a number
  never equals 6.

Among eligible lines, one line per batch and personnel number (``os_cislo``
as exact text, all nulls one group) survives: the lowest
``(file_id, src_row)``.  Exact re-deliveries are identical, so whichever
copy wins does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reckon.functions.keys import roster_key
from reckon.functions.names import compare_name, display_name, full_name, sort_name

REASON_ZERO_COUNT = "zero_count"
REASON_NO_CODE = "no_code"
REASON_CODE6 = "code6_no_amount"


def _missing_number(col: Column) -> Column:
    return col.isNull() | F.isnan(col) | (col == 0)


# A plain decimal number; a cast alone would also read ``6d`` or ``0x6p0``.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def reads_as(col: Column, number: float) -> Column:
    """True when the text parses as a number equal to ``number``; never null."""
    return F.coalesce(col.rlike(NUMBER) & (col.try_cast("double") == F.lit(number)), F.lit(False))


def exclusion_reason(count: str = "poc_cisel", code: str = "name_1",
                     amount: str = "celk_odv") -> Column:
    """The first eligibility rule a roster line fails, or null."""
    count, code, amount = F.col(count), F.col(code), F.col(amount)
    return (F.when(_missing_number(count), REASON_ZERO_COUNT)
            .when(code.isNull() | (code == ""), REASON_NO_CODE)
            .when(reads_as(code, 6.0) & _missing_number(amount), REASON_CODE6))


def eligible(roster: DataFrame) -> DataFrame:
    """Roster lines that pass every eligibility rule (a filter, no shuffle)."""
    count, code, amount = F.col("poc_cisel"), F.col("name_1"), F.col("celk_odv")
    keep = (~_missing_number(count) & code.isNotNull() & (code != "")
            & ~(reads_as(code, 6.0) & _missing_number(amount)))
    return roster.filter(keep)


SURVIVOR_FIELDS = ("file_id", "src_row", "row_id", "rod_cislo", "jmeno", "prijmeni")


def dedup_personnel(lines: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """One surviving line per (batch_id, os_cislo): the lowest (file_id, src_row).

    An aggregation rather than a window, so each task pre-reduces its share
    of a group before the shuffle; a personnel number (or the null group)
    holding a large share of a batch never lands whole in one task.
    ``extra`` adds further per-group aggregates by name.
    """
    extra = extra or {}
    best = F.min(F.struct(*[F.col(c) for c in SURVIVOR_FIELDS])).alias("_best")
    aggs = [best] + [agg.alias(name) for name, agg in extra.items()]
    return (lines.groupBy("batch_id", "os_cislo").agg(*aggs)
            .select("batch_id", "os_cislo", "_best.*", *extra))


def survivors(roster: DataFrame) -> DataFrame:
    """Eligible lines reduced to one per personnel number."""
    return dedup_personnel(eligible(roster))


def with_roster_names(df: DataFrame, key=roster_key) -> DataFrame:
    """Add ``left_key``, ``full_name``, ``sort_name``, ``compare_name`` and ``display_name``."""
    full = full_name(F.col("jmeno"), F.col("prijmeni"))
    return (df.withColumn("left_key", key(F.col("rod_cislo")))
            .withColumn("full_name", full)
            .withColumn("sort_name", sort_name(F.col("full_name")))
            .withColumn("compare_name", compare_name(F.col("full_name")))
            .withColumn("display_name", display_name(F.col("compare_name"))))


def prepared_roster(roster: DataFrame, key=roster_key) -> DataFrame:
    """The roster side of each batch: survivors with comparison key and names."""
    return with_roster_names(survivors(roster), key)
