"""Jobs that write can run again, and jobs cope with batches that hold nothing."""

import pytest
from golden import ROSTER, write_tables
from pyspark.sql import functions as F

from reckon.functions.digits import run_number
from reckon.functions.keys import birth_number_format, roster_key
from reckon.operators.roster import reads_as
from reckon.plans import outcomes, pipeline


def test_second_snapshot_takes_the_next_number(spark, small_dir, tmp_path):
    first = pipeline.run_snapshot(spark, small_dir, str(tmp_path)).collect()
    second = pipeline.run_snapshot(spark, small_dir, str(tmp_path)).collect()
    key = {(r.batch_id, r.item) for r in first}
    assert len(first) == len(second) == len(key) and key == {(r.batch_id, r.item) for r in second}
    assert not {(r.employer_id, r.run_day, r.run_seq) for r in first} & {(r.employer_id, r.run_day, r.run_seq) for r in second}


def test_batch_without_eligible_people(spark, tmp_path):
    nobody = [(*r[:5], 0.0, *r[6:]) for r in ROSTER]
    folder = write_tables(str(tmp_path / "g"), nobody)
    assert [r.rate_90d for r in outcomes.rolling_match_rate(spark, folder).collect()] == [None]
    assert [(r.batches, r.p50, r.p90) for r in outcomes.approx_batch_size_quantiles(spark, folder).collect()] == [(1, 0, 0)]


def test_only_plain_numbers_and_whole_texts_count(spark):
    texts = ["6", "6.0", " 6", "6.", "+6", "0.6e1", "6d", "6F", "0x6p0", "six", "", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(reads_as(F.col("t"), 6.0)).collect()
    assert [r[0] for r in got] == [True] * 6 + [False] * 6
    row = spark.createDataFrame([("1234567890\n", "12\n", "123.0\n")], "a string, b string, c string").select(
        birth_number_format(F.col("a")), run_number(F.col("b")), roster_key(F.col("c"))).first()
    assert tuple(row) == ("padded", None, "0000123.0\n")
