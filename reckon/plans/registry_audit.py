"""Jobs that audit registry documents and records on their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.functions.keys import roster_key
from reckon.operators.misfiled import best_rosters
from reckon.operators.spells import merge_periods
from reckon.operators.versions import VERSION_KEYS, VERSIONS, merge_versions
from reckon.plans.context import Run
from reckon.session import work_folder, write_table
from reckon.sinks.keyed_table import KeyedTable
from reckon.sources.registry_xml import DATE_FIELDS, FIELDS
from reckon.sources.tables import Tables

MICROS_PER_HOUR = 3_600_000_000
BLANK_KEY = "0000000000"

LATE_REGISTRY_DOCS_SQL = """
WITH f AS (SELECT batch_id, max(modified_at) AS folder_time FROM intake_files GROUP BY batch_id)
SELECT d.file_id, d.batch_id, d.employer_id, d.received_at,
       (epoch_us(d.received_at) - epoch_us(f.folder_time)) / 3600000000.0 AS delay_hours
FROM registry_docs d JOIN f USING (batch_id)
WHERE d.received_at >= f.folder_time + INTERVAL 24 HOUR
"""


def registry_doc_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per registry document: size, encoding, namespace form, records."""
    return Run.single(spark, data_dir).profile.select(
        "file_id", "batch_id", "bytes", "encoding", "prefixed", "well_formed", "records",
        "nested")


def registry_field_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document and field: how many records have it absent, empty or filled.

    The nine fields are unpivoted with ``stack`` and counted in one
    aggregation; documents without records give rows of zeros.
    """
    run = Run.single(spark, data_dir)
    docs = run.parsed.filter("well_formed").select(
        "file_id", F.explode_outer("recs").alias("r"))
    stacked = docs.select("file_id", F.col("r").isNull().alias("none"), F.expr(
        "stack({n}, {pairs}) as (field, value)".format(
            n=len(FIELDS), pairs=", ".join(f"'{f}', r.{f}" for f in FIELDS))))
    present = ~F.col("none")
    return (stacked.groupBy("file_id", "field").agg(
        F.count(F.when(present & (F.col("value") == ""), 1)).alias("absent"),
        F.count(F.when(present & F.col("value").isNull(), 1)).alias("empty"),
        F.count(F.when(present & (F.col("value") != ""), 1)).alias("filled")))


def category_date_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose first category start and end come from different category elements."""
    recs = Run.single(spark, data_dir).records
    return (recs.filter(F.col("category_from_no").isNotNull()
                        & F.col("category_to_no").isNotNull()
                        & (F.col("category_from_no") != F.col("category_to_no")))
            .select("file_id", "record_no", F.col("category_from_no").alias("from_no"),
                    F.col("category_to_no").alias("to_no"), "statniKategorieOd",
                    "statniKategorieDo"))


def _readable_date(col) -> F.Column:
    """A calendar date parsed from exact ``yyyy-MM-dd`` text, else null."""
    return F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                  F.try_to_timestamp(col, F.lit("yyyy-MM-dd")).cast("date"))


def employment_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with unreadable dates or periods that end before they start."""
    recs = Run.single(spark, data_dir).records
    parsed = {f: _readable_date(F.col(f)) for f in DATE_FIELDS}
    missing = {f: F.col(f).isNull() | (F.col(f) == "") for f in DATE_FIELDS}
    unreadable = F.lit(False)
    for f in DATE_FIELDS:
        unreadable = unreadable | (~missing[f] & parsed[f].isNull())
    problem = (F.when(unreadable, "unreadable")
               .when(parsed["zamestnaniDo"] < parsed["zamestnaniOd"], "employment_reversed")
               .when(parsed["statniKategorieDo"] < parsed["statniKategorieOd"], "category_reversed")
               .when(parsed["statniKategorieOd"] < parsed["zamestnaniOd"],
                     "category_before_employment"))
    return (recs.select("file_id", "record_no", problem.alias("problem"))
            .filter(F.col("problem").isNotNull()))


def employment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employer and registered person: unbroken spells of insurance over all its registry documents."""
    reg = Run.single(spark, data_dir).registry.filter(F.col("right_key") != BLANK_KEY)
    end = F.nullif(F.col("zamestnaniDo"), F.lit(""))
    periods = reg.select("employer_id", "right_key", "received_at", "file_id", "record_no", end.alias("typed_end"),
                         _readable_date(F.col("zamestnaniOd")).alias("start"), _readable_date(end).alias("end"))
    valid = F.col("start").isNotNull() & (F.col("typed_end").isNull() | (F.col("end") >= F.col("start")))
    return merge_periods(periods.filter(valid), ["employer_id", "right_key"], ["received_at", "file_id", "record_no"])


def registry_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys listed more than once in one batch's registry documents."""
    reg = Run.single(spark, data_dir).registry.filter(F.col("right_key").isNotNull())
    return (reg.groupBy("batch_id", "right_key")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("compare_name").alias("names"))
            .filter(F.col("records") >= 2))


def late_registry_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry documents that arrived a day or more after their folder's files were written."""
    t = Tables(spark, data_dir)
    folder = t.intake_files.groupBy("batch_id").agg(F.max("modified_at").alias("folder_time"))
    delay = F.unix_micros("received_at") - F.unix_micros("folder_time")
    return (t.registry_docs.select("file_id", "batch_id", "employer_id", "received_at")
            .join(folder, "batch_id")
            .filter(delay >= 24 * MICROS_PER_HOUR)
            .select("file_id", "batch_id", "employer_id", "received_at",
                    (delay / F.lit(float(MICROS_PER_HOUR))).alias("delay_hours")))


def registry_name_history(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Versioned registered name per employer and key: one interval per run of one name.

    Per (employer, key, document) the name is the smallest comparison name.  The names are
    merged into the history kept below ``out_root``, where a later document with another
    name closes the open version; documents may come one by one, repeatedly and in any order.
    """
    reg = Run.single(spark, data_dir).registry.filter(
        F.col("right_key").isNotNull() & (F.col("right_key") != BLANK_KEY))
    per_doc = (reg.groupBy("employer_id", "right_key", "file_id", "received_at")
               .agg(F.min("compare_name").alias("compare_name")))
    table = KeyedTable(spark, out_root or work_folder(spark, "name-history"), VERSION_KEYS, VERSIONS)
    table.merge(write_table(per_doc, "document-names"), merge_versions)
    return table.read().drop("documents")


def misfiled_registries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registry document: how well its own batch's roster fits it, and which batch's roster fits best."""
    run = Run.single(spark, data_dir)
    real = F.col("key").isNotNull() & (F.col("key") != BLANK_KEY)
    documents = run.registry.select("file_id", "batch_id", F.col("right_key").alias("key")).filter(real).distinct()
    rosters = run.tables.roster_rows.select("batch_id", roster_key(F.col("rod_cislo")).alias("key")).filter(real).distinct()
    return best_rosters(documents, rosters)
