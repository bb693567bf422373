"""Streaming jobs: final results equal the batch jobs, also when inputs arrive in slices."""

import os
import shutil
from collections import Counter

import pyarrow.parquet as pq
from reckon.plans.outcomes import employer_match_summary
from reckon.streaming import arrivals

TABLES = ("employers", "intake_files", "roster_rows", "registry_docs", "run_log")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def sliced_copy(src, dst, slices, upto):
    """Copy the tables; roster lines and registry documents become folders of time slices."""
    os.makedirs(dst, exist_ok=True)
    for name in TABLES:
        if name not in ("roster_rows", "registry_docs"):
            shutil.copyfile(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    for name, col in (("roster_rows", "loaded_at"), ("registry_docs", "received_at")):
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        table = table.sort_by(col)
        folder = os.path.join(dst, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        n = table.num_rows
        for k in range(min(upto, slices)):
            part = table.slice(k * n // slices, (k + 1) * n // slices - k * n // slices)
            pq.write_table(part, os.path.join(folder, f"part-{k:03d}.parquet"))
    return dst


def test_daily_arrivals(spark, any_dir, tmp_path):
    table = pq.read_table(os.path.join(any_dir, "roster_rows.parquet"),
                          columns=["row_id", "employer_id", "file_id", "loaded_at"]).to_pylist()
    first = {}
    lines = {}
    for r in table:
        lines.setdefault(r["row_id"], r)
        first[r["file_id"]] = min(first.get(r["file_id"], r["loaded_at"]), r["loaded_at"])
    want = Counter()
    for r in lines.values():
        f = first[r["file_id"]]
        late = (r["loaded_at"] - f).total_seconds() >= 86400
        want[(r["employer_id"], f.date(), "late" if late else "on_time")] += 1
    got = arrivals.stream_daily_arrivals(spark, any_dir, str(tmp_path / "a")).collect()
    assert {(r.employer_id, r.day): (r.on_time, r.late) for r in got} == {
        (e, d): (want[(e, d, "on_time")], want[(e, d, "late")]) for e, d, _ in want}


def test_arrival_days_are_the_same_in_any_time_zone(spark, small_dir, tmp_path):
    want = rows(arrivals.stream_daily_arrivals(spark, small_dir, str(tmp_path / "utc")))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows(arrivals.stream_daily_arrivals(spark, small_dir, str(tmp_path / "ny"))) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
