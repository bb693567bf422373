"""Folders of the run archive: shared by the runs of one day and number, and safe to write again."""

import datetime as dt
from pathlib import Path

from reckon.sinks.snapshot import reserve_run_numbers, unfinished_runs, write_snapshot

WHEN = dt.datetime(2025, 3, 5, 6, 9)
TABLES = ("raw_files", "staged_roster", "staged_registry", "items")


def archive(spark, root, batches, text="x", break_off=False):
    """Archive made-up batches, each of an employer of its own."""
    rows = spark.createDataFrame([(b, 100 + b, WHEN) for b in batches], "batch_id long, employer_id long, run_time timestamp")
    log = spark.createDataFrame([], "employer_id long, day_label string, entry_name string")
    numbers = reserve_run_numbers(rows, log, root)
    if break_off:
        return
    files = rows.selectExpr("batch_id", "'b.xml' item", "1L size_bytes", "batch_id file_id")
    lines = rows.selectExpr("batch_id", "batch_id file_id", f"'{text}' line")
    write_snapshot(numbers, files, files.selectExpr("file_id", f"binary('{text}') body"), lines, lines, root)


def bodies(spark, root):
    return sorted((r.batch_id, r.run_seq, bytes(r.body).decode()) for r in spark.read.parquet(f"{root}/raw_files").collect())


def test_employers_share_the_folder_of_a_day_and_number(spark, tmp_path):
    archive(spark, str(tmp_path), range(6))
    for name in TABLES:
        assert len({file.parent for file in Path(tmp_path, name).rglob("*.parquet")}) == 1
    assert bodies(spark, tmp_path) == [(b, 1, "x") for b in range(6)]


def test_a_run_archived_later_keeps_its_neighbours(spark, tmp_path):
    root = str(tmp_path)
    archive(spark, root, [1, 2, 3], break_off=True)
    archive(spark, root, [1], "first")
    assert {r.batch_id for r in unfinished_runs(spark, root).collect()} == {2, 3}
    archive(spark, root, [2], "second")
    archive(spark, root, [2, 3], "third")
    assert bodies(spark, root) == [(1, 1, "first"), (2, 1, "second"), (2, 2, "third"), (3, 1, "third")]
