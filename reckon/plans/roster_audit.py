"""Jobs that audit roster lines on their own: rules, keys, formats, timing, copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.functions.keys import birth_number_format, personnel_number, roster_key
from reckon.functions.names import compare_name_from_folded, fold_accents, hyphens_to_spaces
from reckon.operators.clusters import connected_components
from reckon.operators.roster import dedup_personnel, eligible, exclusion_reason, prepared_roster
from reckon.sources.tables import Tables

MICROS_PER_HOUR = 3_600_000_000

# Reference SQL (DuckDB) stating what the rule-based jobs return.
ROSTER_EXCLUSIONS_SQL = """
SELECT row_id, batch_id,
       CASE WHEN poc_cisel IS NULL OR isnan(poc_cisel) OR poc_cisel = 0 THEN 'zero_count'
            WHEN name_1 IS NULL OR name_1 = '' THEN 'no_code'
            WHEN coalesce(try_cast(trim(name_1) AS DOUBLE) = 6, false)
                 AND (celk_odv IS NULL OR isnan(celk_odv) OR celk_odv = 0) THEN 'code6_no_amount'
       END AS reason,
       reason IS NULL AS eligible
FROM roster_rows
"""

ROSTER_KEYS_SQL = """
SELECT row_id, rod_cislo,
       right('0000000000' || regexp_replace(rod_cislo, '^([0-9]+)\\.0$', '\\1'), 10) AS left_key
FROM roster_rows
"""

KEY_FORMAT_PROFILE_SQL = """
SELECT batch_id, class, count(*) AS rows FROM (
  SELECT batch_id,
    CASE WHEN rod_cislo IS NULL THEN 'null'
         WHEN regexp_full_match(rod_cislo, '[0-9]{10}') THEN 'digits10'
         WHEN regexp_full_match(rod_cislo, '[0-9]{9}') THEN 'digits9'
         WHEN regexp_full_match(rod_cislo, '[0-9]{1,8}') THEN 'short_digits'
         WHEN regexp_full_match(rod_cislo, '[0-9]{11,}') THEN 'long_digits'
         WHEN regexp_full_match(rod_cislo, '[0-9]{6}/[0-9]{3,4}') THEN 'slash'
         WHEN regexp_full_match(rod_cislo, '[0-9]+\\.0') THEN 'float'
         WHEN regexp_full_match(rod_cislo, '\\s+[0-9]+\\s*|\\s*[0-9]+\\s+') THEN 'padded'
         ELSE 'other' END AS class
  FROM roster_rows) GROUP BY ALL
"""

PERSONNEL_DEDUP_SQL = """
WITH e AS (
  SELECT * FROM roster_rows
  WHERE NOT (poc_cisel IS NULL OR isnan(poc_cisel) OR poc_cisel = 0)
    AND name_1 IS NOT NULL AND name_1 <> ''
    AND NOT (coalesce(try_cast(trim(name_1) AS DOUBLE) = 6, false)
             AND (celk_odv IS NULL OR isnan(celk_odv) OR celk_odv = 0)))
SELECT batch_id, os_cislo,
       arg_min(file_id, (file_id, src_row)) AS file_id,
       arg_min(src_row, (file_id, src_row)) AS src_row,
       arg_min(row_id, (file_id, src_row)) AS row_id,
       count(*) AS rows, count(DISTINCT rod_cislo) AS distinct_keys
FROM e GROUP BY batch_id, os_cislo
"""

LATE_ROSTER_ROWS_SQL = """
WITH r AS (SELECT DISTINCT row_id, batch_id, file_id, src_row, loaded_at FROM roster_rows),
f AS (SELECT file_id, min(loaded_at) AS first_load FROM roster_rows GROUP BY file_id)
SELECT row_id, batch_id, file_id, src_row, loaded_at,
       (epoch_us(loaded_at) - epoch_us(first_load)) / 3600000000.0 AS delay_hours
FROM r JOIN f USING (file_id)
WHERE loaded_at >= first_load + INTERVAL 24 HOUR
"""

# Roster lines delivered more than once, stated in SQL: a row of the table used
# as a value compares nulls and NaNs as equal, like the job's struct comparison.
REDELIVERED_ROWS_SQL = """
SELECT row_id, arg_min(batch_id, (loaded_at, batch_id)) AS batch_id, count(*) AS copies,
       count(DISTINCT r) = 1 AS identical
FROM roster_rows AS r
GROUP BY row_id HAVING count(*) >= 2
"""

# Birth-number keys shared by two or more personnel numbers of a batch, stated in
# SQL.  The class lists the Unicode White_Space characters and FS, GS, RS, US.
SHARED_BIRTH_NUMBERS_SQL = """
WITH lines AS (
  SELECT DISTINCT batch_id, row_id,
         right('0000000000' || regexp_replace(rod_cislo, '^([0-9]+)\\.0$', '\\1'), 10) AS left_key,
         regexp_replace(
           regexp_replace(os_cislo,
             '^[\\t\\n\\v\\f\\r \\x1c-\\x1f\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+'
             || '|[\\t\\n\\v\\f\\r \\x1c-\\x1f\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$',
             '', 'g'),
           '^([0-9]+)\\.0$', '\\1') AS personnel
  FROM roster_rows WHERE rod_cislo IS NOT NULL)
SELECT batch_id, left_key, count(DISTINCT personnel) AS personnel, count(DISTINCT row_id) AS rows
FROM lines GROUP BY batch_id, left_key HAVING count(DISTINCT personnel) >= 2
"""


def roster_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every roster line with the first eligibility rule it fails (null when eligible)."""
    reason = exclusion_reason()
    return Tables(spark, data_dir).roster_rows.select(
        "row_id", "batch_id", reason.alias("reason"), reason.isNull().alias("eligible"))


def personnel_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and personnel number: the surviving line and how many lines it stands for."""
    lines = eligible(Tables(spark, data_dir).roster_rows)
    return dedup_personnel(lines, {"rows": F.count(F.lit(1)),
                                   "distinct_keys": F.count_distinct("rod_cislo")}).select(
        "batch_id", "os_cislo", "file_id", "src_row", "row_id", "rows", "distinct_keys")


def roster_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed-width comparison key of every roster line."""
    return Tables(spark, data_dir).roster_rows.select(
        "row_id", "rod_cislo", roster_key(F.col("rod_cislo")).alias("left_key"))


def key_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, how many birth numbers were typed in each format class."""
    roster = Tables(spark, data_dir).roster_rows
    return (roster.groupBy("batch_id", birth_number_format(F.col("rod_cislo")).alias("class"))
            .agg(F.count(F.lit(1)).alias("rows")))


def shared_birth_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth-number keys that stand for two or more personnel numbers within a batch."""
    roster = Tables(spark, data_dir).roster_rows
    lines = roster.select("batch_id", "row_id",
                          roster_key(F.col("rod_cislo")).alias("left_key"),
                          personnel_number(F.col("os_cislo")).alias("personnel"))
    return (lines.filter(F.col("left_key").isNotNull())
            .groupBy("batch_id", "left_key")
            .agg(F.count_distinct("personnel").alias("personnel"),
                 F.count_distinct("row_id").alias("rows"))
            .filter(F.col("personnel") >= 2))


def late_roster_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster lines loaded a day or more after the first line of their workbook."""
    roster = Tables(spark, data_dir).roster_rows.select(
        "row_id", "batch_id", "file_id", "src_row", "loaded_at")
    # First load per workbook is a small aggregate; joining it back keeps a
    # large workbook from landing whole in one task (no window per file).
    first = roster.groupBy("file_id").agg(F.min("loaded_at").alias("first_load"))
    delay = F.unix_micros("loaded_at") - F.unix_micros("first_load")
    late = (roster.join(first, "file_id")
            .filter(delay >= 24 * MICROS_PER_HOUR)
            .withColumn("delay_hours", delay / F.lit(float(MICROS_PER_HOUR))))
    # Copies share every column; keep one per row_id among the (few) late lines.
    best = F.min(F.struct("loaded_at", "batch_id", "file_id", "src_row", "delay_hours"))
    return (late.groupBy("row_id").agg(best.alias("b"))
            .select("row_id", "b.batch_id", "b.file_id", "b.src_row", "b.loaded_at",
                    "b.delay_hours"))


def redelivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster lines delivered more than once: how often, and whether the copies are identical."""
    roster = Tables(spark, data_dir).roster_rows
    repeated = (roster.groupBy("row_id").agg(F.count(F.lit(1)).alias("copies"))
                .filter(F.col("copies") >= 2))
    copies = roster.join(repeated.select("row_id"), "row_id", "left_semi")
    everything = F.struct(*[F.col(c) for c in roster.columns])
    return (copies.groupBy("row_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min(F.struct("loaded_at", "batch_id")).alias("first"),
                 F.min(everything).alias("lo"), F.max(everything).alias("hi"))
            .select("row_id", F.col("first.batch_id").alias("batch_id"), "copies",
                    F.col("lo").eqNullSafe(F.col("hi")).alias("identical")))


def same_name_other_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivors of a batch sharing a comparison name under different birth-number keys."""
    people = prepared_roster(Tables(spark, data_dir).roster_rows).filter(F.col("compare_name") != "")
    keys = F.count_distinct("left_key") + F.max(F.col("left_key").isNull().cast("int"))
    return (people.groupBy("batch_id", "compare_name")
            .agg(keys.alias("keys"), F.count(F.lit(1)).alias("survivors"))
            .filter(F.col("keys") >= 2))


def approx_top_surnames(spark: SparkSession, data_dir: str, top: int = 200) -> DataFrame:
    """The most frequent folded surnames over all roster lines, with their counts.

    Counts are exact: raw surnames are counted with map-side combine first,
    so the accent fold runs once per distinct spelling, not once per line.
    """
    roster = Tables(spark, data_dir).roster_rows
    raw = roster.groupBy("prijmeni").agg(F.count(F.lit(1)).alias("n"))
    folded = raw.select(compare_name_from_folded(fold_accents(hyphens_to_spaces(F.col("prijmeni"))))
                        .alias("surname"), "n")
    return (folded.filter(F.col("surname") != "")
            .groupBy("surname").agg(F.sum("n").cast("bigint").alias("count"))
            .orderBy(F.col("count").desc(), F.col("surname"))
            .limit(top))


def person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group roster lines of an employer into people: lines sharing a key or a personnel number.

    Linking is transitive (connected components); a cluster is named by
    its smallest row id.
    """
    roster = Tables(spark, data_dir).roster_rows
    lines = (roster.groupBy("row_id")
             .agg(F.min("employer_id").alias("employer_id"),
                  F.min(roster_key(F.col("rod_cislo"))).alias("left_key"),
                  F.min(personnel_number(F.col("os_cislo"))).alias("personnel")))
    by_key = lines.filter(F.col("left_key").isNotNull()).select(
        F.col("row_id").alias("node"), "employer_id", F.lit("k").alias("kind"),
        F.col("left_key").alias("value"))
    by_number = lines.filter(F.col("personnel").isNotNull()).select(
        F.col("row_id").alias("node"), "employer_id", F.lit("p").alias("kind"),
        F.col("personnel").alias("value"))
    comps = connected_components(by_key.unionByName(by_number), "node",
                                 ["employer_id", "kind", "value"],
                                 nodes=lines.select(F.col("row_id").alias("node")))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (comps.join(sizes, "component")
            .join(lines.select(F.col("row_id").alias("node"), "employer_id"), "node")
            .select(F.col("node").alias("row_id"), "employer_id",
                    F.col("component").alias("cluster_id"), "size"))
