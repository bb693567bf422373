"""The reconciliation: roster survivors against registry records, per batch.

* **Comparison** – a left outer equi-join of survivors to records on
  ``(batch_id, key)``.  Neither side is unique on the key, so a survivor
  with m partners gives m rows; one without a partner gives one row with
  null right columns and ``right_name = ''``.  Null keys never match.
* **Verdict** – ``PRAVDA`` when a partner exists and the comparison names
  are equal, else ``NEPRAVDA``.
* **Extras** – records whose key equals no survivor's key in the batch
  (an anti join).  Every record is either a partner or an extra.

Both joins shuffle on ``(batch_id, key)``; AQE broadcasts a side only when
its measured size is under the broadcast threshold and splits skewed
partitions (for example many records sharing the all-zero key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.functions.keys import registry_key
from reckon.functions.names import compare_name, display_name, full_name, sort_name

VERDICT_MATCH = "PRAVDA"       # partner found and names equal
VERDICT_DIFFERENT = "NEPRAVDA"  # no partner, or names differ

STATUS_MATCH = "match"
STATUS_NAME_MISMATCH = "name_mismatch"
STATUS_LEFT_ONLY = "left_only"
STATUS_RIGHT_ONLY = "right_only"

COMPARISON_COLUMNS = ("batch_id", "left_file_id", "left_src_row", "left_key", "left_name",
                      "right_record_no", "right_key", "right_name", "verdict")


def keyed_registry(records: DataFrame) -> DataFrame:
    """Every record with its padded key."""
    return records.withColumn("right_key", registry_key(F.col("cisloPojistence")))


def with_registry_names(records: DataFrame) -> DataFrame:
    """Add ``full_name``, ``sort_name``, ``compare_name`` and ``display_name``."""
    return (records
            .withColumn("full_name", full_name(F.col("jmeno"), F.col("prijmeni")))
            .withColumn("sort_name", sort_name(F.col("full_name")))
            .withColumn("compare_name", compare_name(F.col("full_name")))
            .withColumn("display_name", display_name(F.col("compare_name"))))


def prepared_registry(records: DataFrame) -> DataFrame:
    """The registry side: every record with padded key and name forms; no filter, no dedup."""
    return with_registry_names(keyed_registry(records))


def _left_side(left: DataFrame) -> DataFrame:
    return left.select("batch_id", F.col("file_id").alias("left_file_id"),
                       F.col("src_row").alias("left_src_row"), "left_key",
                       F.col("display_name").alias("left_name"),
                       F.col("compare_name").alias("left_compare"),
                       F.col("sort_name").alias("left_sort"))


def _right_side(right: DataFrame) -> DataFrame:
    return right.select(F.col("batch_id").alias("right_batch_id"),
                        F.col("record_no").alias("right_record_no"), "right_key",
                        F.col("display_name").alias("right_display"),
                        F.col("compare_name").alias("right_compare"))


def compare_detail(left: DataFrame, right: DataFrame) -> DataFrame:
    """Comparison rows with the helper columns later steps need.

    Adds ``left_compare``, ``right_compare``, ``left_sort`` and ``matched``
    to the comparison columns.
    """
    l, r = _left_side(left), _right_side(right)
    joined = l.join(r, (l.batch_id == r.right_batch_id) & (l.left_key == r.right_key), "left")
    matched = F.col("right_record_no").isNotNull()
    verdict = F.when(matched & (F.col("left_compare") == F.col("right_compare")),
                     F.lit(VERDICT_MATCH)).otherwise(F.lit(VERDICT_DIFFERENT))
    return joined.select(
        "batch_id", "left_file_id", "left_src_row", "left_key", "left_name",
        "right_record_no", "right_key",
        F.coalesce(F.col("right_display"), F.lit("")).alias("right_name"),
        verdict.alias("verdict"), "left_compare",
        F.coalesce(F.col("right_compare"), F.lit("")).alias("right_compare"),
        "left_sort", matched.alias("matched"))


def extras_detail(left: DataFrame, records: DataFrame) -> DataFrame:
    """Keyed records whose key no survivor of the batch carries, with name forms (made for these alone)."""
    keys = left.select("batch_id", F.col("left_key").alias("right_key"))
    return with_registry_names(records.join(keys, ["batch_id", "right_key"], "left_anti"))


def batch_outcomes(detail: DataFrame, extra_rows: DataFrame) -> DataFrame:
    """Per batch: matches, mismatches, left_only and extras (partial aggregates, then a join)."""
    comp = detail.groupBy("batch_id").agg(
        F.count(F.when(F.col("verdict") == VERDICT_MATCH, 1)).alias("matches"),
        F.count(F.when(F.col("matched") & (F.col("verdict") != VERDICT_MATCH), 1)).alias("mismatches"),
        F.count(F.when(~F.col("matched"), 1)).alias("left_only"))
    ext = extra_rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("extras"))
    return comp.join(ext, "batch_id", "full").select(
        "batch_id", *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                      for c in ("matches", "mismatches", "left_only", "extras")])


def match_rate(matches, mismatches, left_only) -> F.Column:
    people = matches + mismatches + left_only
    return F.when(people > 0, matches / people)
