"""Staging, reports, snapshots and restartable runs."""

import os
from collections import Counter

import pytest
from golden import write_tables
from model import model

from reckon.plans import pipeline, reconciliation
from reckon.plans.context import Run
from reckon.sinks.resumable import read_committed, run_steps
from reckon.sinks.staging import read_table, replace_table


def _nan_safe(values):
    return tuple("NaN" if isinstance(v, float) and v != v else v for v in values)


def rows(df):
    return Counter(_nan_safe(r) for r in df.collect())


def test_staged_roster_holds_accepted_lines(spark, any_dir, tmp_path):
    m = model(any_dir)
    got = pipeline.staged_roster(spark, any_dir, str(tmp_path))
    want = Counter(_nan_safe(r[c] for c in got.columns) for r in m["roster"]
                   if r["batch_id"] in m["accepted"])
    assert rows(got) == want


def test_replace_table_swaps_whole_content(spark, tmp_path):
    folder = str(tmp_path / "t")
    replace_table(spark.createDataFrame([(1,), (2,)], "x int"), folder)
    replace_table(spark.createDataFrame([(3,)], "x int"), folder)
    assert [r.x for r in read_table(spark, folder).collect()] == [3]


def test_resume_after_stop(spark, small_dir, tmp_path):
    root = str(tmp_path / "resume")
    partial = pipeline.resume_reconciliation(spark, small_dir, root, batches_per_step=2, max_steps=1)
    done = {r.batch_id for r in partial.select("batch_id").distinct().collect()}
    assert 0 < len(done) <= 2
    full = pipeline.resume_reconciliation(spark, small_dir, root, batches_per_step=3)
    assert rows(full) == rows(reconciliation.reconcile_batches(spark, small_dir))
    assert rows(pipeline.resume_reconciliation(spark, small_dir, root)) == rows(full)


def test_batches_of_a_step_share_files(spark, tmp_path):
    batches = spark.range(50).selectExpr("id batch_id", "1L size")
    root = str(tmp_path)
    assert run_steps(batches, lambda pending: pending.coalesce(1), root, batches_per_step=30) == 2
    assert len(list(tmp_path.glob("attempts/**/*.parquet"))) == 2
    assert sorted(r.batch_id for r in read_committed(spark, root).collect()) == list(range(50))


def test_snapshot_lists_files_and_tables(spark, small_dir, tmp_path):
    got = pipeline.run_snapshot(spark, small_dir, str(tmp_path / "archive")).collect()
    m = model(small_dir)
    assert {r.batch_id for r in got} == set(m["accepted"])
    per_batch = Counter(r.batch_id for r in got)
    assert set(per_batch.values()) == {4}
    items = {(r.batch_id, r.item) for r in got}
    for f in m["intake"]:
        if f["batch_id"] in m["accepted"] and "/" not in f["file_name"] and \
                f["file_name"].lower().endswith((".xlsx", ".xls", ".xml")):
            assert (f["batch_id"], f["file_name"]) in items
    raw = spark.read.parquet(str(tmp_path / "archive" / "raw_files"))
    assert raw.count() == len(m["accepted"])


def test_pipeline_writes_every_output(spark, tmp_path):
    folder = write_tables(str(tmp_path / "g"))
    paths = pipeline.run_pipeline(spark, folder, str(tmp_path / "out"))
    assert spark.read.parquet(paths["comparison"]).count() == 8
    assert spark.read.parquet(paths["extras"]).count() == 4
    run = Run(spark, folder)
    assert run.accepted.count() == 1
