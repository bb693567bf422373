"""Jobs that summarise and explain the reconciliation outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reckon.functions.keys import drop_float_suffix, roster_key
from reckon.functions.labels import month_label
from reckon.functions.names import (compare_name, display_name, fold_accents, full_name,
                                    non_ascii_count, sort_name)
from reckon.operators.proposals import PERSON, RECORD, candidates, propose
from reckon.operators.reconcile import VERDICT_MATCH, batch_outcomes, match_rate
from reckon.operators.roster import exclusion_reason
from reckon.operators.typos import one_slip_pairs
from reckon.plans.context import Run
from reckon.session import write_table

OUTCOME_COLUMNS = ("matches", "mismatches", "left_only", "extras")
DAY_MICROS = 86_400_000_000


def _outcomes(run: Run) -> DataFrame:
    """Per accepted batch: employer, run time, survivors and outcome counts."""
    counts = batch_outcomes(run.detail, run.extras)
    people = run.left.groupBy("batch_id").agg(F.count(F.lit(1)).alias("survivors"))
    base = run.accepted.select("batch_id", "employer_id", "run_time")
    return (base.join(people, "batch_id", "left").join(counts, "batch_id", "left")
            .select("employer_id", "batch_id", "run_time",
                    *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                      for c in ("survivors", *OUTCOME_COLUMNS)]))


def employer_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted batch: matches, name mismatches, roster-only people and extras."""
    out = _outcomes(Run(spark, data_dir))
    return out.select("employer_id", "batch_id", "survivors", *OUTCOME_COLUMNS,
                      match_rate(F.col("matches"), F.col("mismatches"),
                                 F.col("left_only")).alias("match_rate"))


def monthly_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation outcome per office-time month and employer region."""
    run = Run(spark, data_dir)
    regions = run.tables.employers.select("employer_id", "region")
    out = (_outcomes(run).join(regions, "employer_id", "left")
           .groupBy(month_label(F.col("run_time")).alias("month"), "region")
           .agg(F.count(F.lit(1)).alias("batches"),
                *[F.sum(c).cast("bigint").alias(c) for c in OUTCOME_COLUMNS]))
    return out.withColumn("match_rate", match_rate(F.col("matches"), F.col("mismatches"),
                                                   F.col("left_only")))


def top_mismatch_employers(spark: SparkSession, data_dir: str, top: int = 20,
                           min_people: int = 50) -> DataFrame:
    """The employers with the highest share of roster people not matched by the registry."""
    totals = (_outcomes(Run(spark, data_dir)).groupBy("employer_id")
              .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("matches", "mismatches", "left_only")])
              .withColumn("people", F.col("matches") + F.col("mismatches") + F.col("left_only"))
              .filter(F.col("people") >= min_people)
              .withColumn("miss_rate", (F.col("mismatches") + F.col("left_only")) / F.col("people")))
    order = [F.col("miss_rate").desc(), F.col("people").desc(), F.col("employer_id").asc()]
    # A top-k (per-partition top rows, then a merge); the ranks are numbered
    # over at most ``top`` rows.
    best = totals.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                       "employer_id", "people", "mismatches", "left_only", "miss_rate")


def rolling_match_rate(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Each batch's employer match rate over accepted batches of the preceding ``days``."""
    out = _outcomes(Run(spark, data_dir)).withColumn("_t", F.unix_micros("run_time"))
    w = (Window.partitionBy("employer_id").orderBy("_t")
         .rangeBetween(-(days * DAY_MICROS - 1), 0))
    people = F.col("matches") + F.col("mismatches") + F.col("left_only")
    return out.select(
        "employer_id", "batch_id", "run_time", F.count(F.lit(1)).over(w).alias("window_batches"),
        F.try_divide(F.sum("matches").over(w), F.sum(people).over(w)).alias("rate_90d"))


def approx_batch_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of survivors per batch, per employer."""
    run = Run(spark, data_dir)
    people = run.left.groupBy("batch_id").agg(F.count(F.lit(1)).alias("survivors"))
    out = run.accepted.select("batch_id", "employer_id").join(people, "batch_id", "left").fillna(0, "survivors")
    q = F.percentile_approx("survivors", [0.5, 0.9], 10000)
    return (out.groupBy("employer_id")
            .agg(F.count(F.lit(1)).alias("batches"), q.alias("q"))
            .select("employer_id", "batches", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90")))


def mismatch_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each name mismatch between roster and registry partner."""
    rows = Run(spark, data_dir).detail.filter(F.col("matched") & (F.col("verdict") != VERDICT_MATCH))
    lft, rgt = F.col("left_compare"), F.col("right_compare")
    lw, rw = F.split(lft, " "), F.split(rgt, " ")
    kind = (F.when((lft == "") != (rgt == ""), "one_empty")
            .when(F.array_sort(lw) == F.array_sort(rw), "word_order")
            .when(lw[0] == rw[0], "surname_only")
            .when(F.slice(lw, 2, 1 << 20) == F.slice(rw, 2, 1 << 20), "given_only")
            .when(lft.startswith(rgt) | rgt.startswith(lft), "truncated")
            .otherwise("other"))
    return rows.select("batch_id", "left_file_id", "left_src_row", "right_record_no",
                       "left_name", "right_name", kind.alias("kind"))


def name_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edit distance and similarity of the two comparison names of every partnered row."""
    rows = Run(spark, data_dir).detail.filter("matched")
    dist = F.levenshtein("left_compare", "right_compare")
    longest = F.greatest(F.length("left_compare"), F.length("right_compare"))
    return rows.select("batch_id", "left_file_id", "left_src_row", "right_record_no",
                       dist.cast("bigint").alias("distance"),
                       F.when(longest == 0, F.lit(1.0))
                       .otherwise(1 - dist / longest).alias("similarity"))


def key_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster-only people paired with same-name extras whose key differs by one slip.

    Both sides are a small share of the run and each feeds three variant
    joins, so they are written once instead of being rebuilt per join.
    """
    run = Run(spark, data_dir)
    left = write_table(
        run.detail.filter(~F.col("matched") & F.col("left_key").isNotNull()
                          & (F.col("left_compare") != ""))
        .select("batch_id", "left_file_id", "left_src_row", "left_key",
                F.col("left_compare").alias("name")), "slip-left")
    right = write_table(
        run.extras.filter(F.col("right_key").isNotNull() & (F.col("compare_name") != ""))
        .select("batch_id", F.col("record_no"), F.col("right_key").alias("extra_key"),
                F.col("compare_name").alias("name")), "slip-right")
    pairs = one_slip_pairs(left, right, ["batch_id", "name"], "left_key", "extra_key")
    return pairs.select("batch_id", "left_file_id", "left_src_row", "left_key", "record_no",
                        "extra_key", "slip")


def extras_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each registry extra found no roster partner."""
    run = Run(spark, data_dir)
    keys = (run.roster.select("batch_id", roster_key(F.col("rod_cislo")).alias("right_key"),
                              exclusion_reason().isNull().alias("eligible"))
            .filter(F.col("right_key").isNotNull())
            .groupBy("batch_id", "right_key").agg(F.max("eligible").alias("any_eligible")))
    ext = run.extras.join(keys, ["batch_id", "right_key"], "left")
    reason = (F.when(F.col("right_key").isNull(), "null_key")
              .when(F.col("cisloPojistence") == "", "blank_key")
              .when(F.col("any_eligible").isNull(), "not_on_roster")
              .when(~F.col("any_eligible"), "filtered")
              .otherwise("dedup_loser"))
    return ext.select("batch_id", "record_no", F.col("right_key").alias("extra_key"),
                      reason.alias("reason"))


def left_only_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why a roster survivor found no registry partner in its batch."""
    run = Run(spark, data_dir)
    right_keys = run.right.select("batch_id", F.col("right_key").alias("left_key"))
    lonely = (run.left.join(right_keys, ["batch_id", "left_key"], "left_anti")
              .join(run.accepted.select("batch_id", "employer_id"), "batch_id"))
    names = (run.right.filter(F.col("compare_name") != "")
             .select("batch_id", "compare_name").distinct()
             .withColumn("name_elsewhere", F.lit(True)))
    registered = (run.right.filter(F.col("right_key").isNotNull())
                  .select("employer_id", F.col("right_key").alias("left_key")).distinct()
                  .withColumn("other_batch", F.lit(True)))
    rows = (lonely.join(names, ["batch_id", "compare_name"], "left")
            .join(registered, ["employer_id", "left_key"], "left"))
    reason = (F.when(F.col("rod_cislo").isNull(), "null_key")
              .when(F.length(drop_float_suffix(F.col("rod_cislo"))) > 10, "long_key")
              .when(F.col("name_elsewhere"), "name_elsewhere")
              .when(F.col("other_batch"), "other_batch")
              .otherwise("unregistered"))
    return rows.select("batch_id", F.col("file_id").alias("left_file_id"),
                       F.col("src_row").alias("left_src_row"), "left_key", reason.alias("reason"))


def batch_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: row counts at each stage from raw inputs to comparison rows."""
    run = Run(spark, data_dir)
    batches = run.tables.intake_files.select("batch_id").distinct()
    ok = exclusion_reason().isNull()
    roster = (run.tables.roster_rows
              .groupBy("batch_id")
              .agg(F.count(F.lit(1)).alias("roster_rows"),
                   F.count_distinct("row_id").alias("distinct_rows"),
                   F.count_distinct(F.when(ok, F.col("row_id"))).alias("eligible"),
                   (F.count_distinct(F.when(ok, F.col("os_cislo")))
                    + F.max((ok & F.col("os_cislo").isNull()).cast("int"))).alias("survivors")))
    records = (run.profile.filter("well_formed").groupBy("batch_id")
               .agg(F.sum("records").cast("bigint").alias("records")))
    comp = run.detail.groupBy("batch_id").agg(F.count(F.lit(1)).alias("comparison_rows"))
    comp = run.accepted.select("batch_id").join(comp, "batch_id", "left").select(
        "batch_id", F.coalesce("comparison_rows", F.lit(0)).alias("comparison_rows"))
    out = batches.join(roster, "batch_id", "left").join(records, "batch_id", "left") \
        .join(comp, "batch_id", "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return out.select("batch_id", zero("roster_rows"), zero("distinct_rows"), zero("eligible"),
                      zero("survivors"), zero("records"), "comparison_rows")


def key_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per survivor: how many records of its batch share its key, and how many also its name."""
    run = Run(spark, data_dir)
    # Pre-aggregate the registry by (batch, key, name): a key held by many
    # records becomes one row per distinct name before the join.
    reg = (run.right.filter(F.col("right_key").isNotNull())
           .groupBy("batch_id", F.col("right_key").alias("left_key"),
                    F.col("compare_name").alias("rname"))
           .agg(F.count(F.lit(1)).alias("n")))
    people = run.left.select("batch_id", "file_id", "src_row", "left_key", "compare_name")
    joined = people.join(reg, ["batch_id", "left_key"], "left")
    return (joined.groupBy("batch_id", "file_id", "src_row", "left_key")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("partners"),
                 F.coalesce(F.sum(F.when(F.col("rname") == F.col("compare_name"), F.col("n"))),
                            F.lit(0)).cast("bigint").alias("matches")))


def approx_distinct_people(spark: SparkSession, data_dir: str, lg_k: int = 16) -> DataFrame:
    """Approximate distinct person keys per employer: roster, registry and both together.

    HyperLogLog sketches per side are built with map-side merging; the
    union estimate merges the two sketches instead of rescanning.
    """
    run = Run.single(spark, data_dir)
    roster = (run.tables.roster_rows.select("employer_id", roster_key(F.col("rod_cislo")).alias("k"))
              .filter(F.col("k").isNotNull())
              .groupBy("employer_id").agg(F.hll_sketch_agg("k", lg_k).alias("rs")))
    registry = (run.registry.filter(F.col("right_key").isNotNull())
                .groupBy("employer_id").agg(F.hll_sketch_agg("right_key", lg_k).alias("gs")))
    both = roster.join(registry, "employer_id", "full")
    union = F.when(F.col("rs").isNull(), F.col("gs")).when(F.col("gs").isNull(), F.col("rs")) \
        .otherwise(F.hll_union("rs", "gs", True))
    est = lambda c: F.coalesce(F.hll_sketch_estimate(c), F.lit(0)).cast("bigint")
    return both.select("employer_id", est(F.col("rs")).alias("roster_people"),
                       est(F.col("gs")).alias("registry_people"), est(union).alias("all_people"))


def _name_pairs(run: Run) -> DataFrame:
    roster = run.tables.roster_rows.select("jmeno", "prijmeni")
    registry = run.records.select("jmeno", "prijmeni")
    return roster.unionByName(registry).distinct()


def name_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (given name, surname) pair with its full, sort, comparison and display forms."""
    pairs = _name_pairs(Run.single(spark, data_dir))
    full = full_name(F.col("jmeno"), F.col("prijmeni"))
    return (pairs.withColumn("full_name", full)
            .withColumn("sort_name", sort_name(F.col("full_name")))
            .withColumn("compare_name", compare_name(F.col("full_name")))
            .withColumn("display_name", display_name(F.col("compare_name"))))


def accent_folding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct name part, its accent-free form and its remaining non-ASCII letters."""
    pairs = _name_pairs(Run.single(spark, data_dir))
    values = (pairs.select(F.explode(F.array("jmeno", "prijmeni")).alias("value"))
              .filter(F.col("value").isNotNull()).distinct())
    return (values.withColumn("folded", fold_accents(F.col("value")))
            .withColumn("non_ascii", non_ascii_count(F.col("folded")).cast("bigint")))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employer and key: distinct name spellings, raw and after folding."""
    run = Run.single(spark, data_dir)
    roster = run.tables.roster_rows.select(
        "employer_id", roster_key(F.col("rod_cislo")).alias("key"),
        full_name(F.col("jmeno"), F.col("prijmeni")).alias("full_name"))
    registry = run.registry.select("employer_id", F.col("right_key").alias("key"), "full_name")
    names = roster.unionByName(registry).filter(F.col("key").isNotNull()).distinct()
    return (names.withColumn("compare_name", compare_name(F.col("full_name")))
            .groupBy("employer_id", "key")
            .agg(F.count_distinct("full_name").alias("raw_names"),
                 F.count_distinct("compare_name").alias("folded_names")))


def leftover_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One proposal per person left over: the closest registry extra of the batch that nobody closer takes."""
    run = Run(spark, data_dir)
    people = run.detail.filter(~F.col("matched") & F.col("left_key").isNotNull() & (F.col("left_compare") != "")).select(
        *PERSON, "left_key", F.col("left_compare").alias("left_name"))
    records = run.extras.filter(F.col("right_key").isNotNull() & (F.col("compare_name") != "")).select(
        *RECORD, F.col("right_key").alias("extra_key"), F.col("compare_name").alias("extra_name"))
    return propose(candidates(write_table(people, "left-over"), write_table(records, "left-over")))
