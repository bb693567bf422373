"""The whole run on raw folders: its ledger, bad folders, restarts and repeated runs."""

import datetime as dt
from collections import Counter

import pytest
from golden import NS, ROSTER
from test_inbox import workbook

from reckon.plans import inbox_run
from reckon.sinks.staging import read_table

COLUMNS = ("os_cislo", "rod_cislo", "jmeno", "prijmeni", "poc_cisel", "name_1", "celk_odv")
FILES = "batch_id long, employer_id long, file_id long, file_name string, received_at timestamp, body binary"
WHEN = dt.datetime(2025, 3, 5, 6, 9)


def roster(columns=COLUMNS):
    """A made-up workbook with the hand-built roster lines."""
    cell = lambda v: "<c/>" if v is None else f'<c t="str"><v>{v}</v></c>'
    lines = [dict(zip(COLUMNS, r[1:])) for r in ROSTER]
    return workbook("".join(f'<row r="{i}">{"".join(map(cell, row))}</row>' for i, row in enumerate(
        [columns, *([line.get(c) for c in columns] for line in lines)], 1)))


def registry(*people):
    """A made-up registry document."""
    records = "".join(f"<zamestnanec><cisloPojistence>{k}</cisloPojistence><jmeno>{a}</jmeno><prijmeni>{b}</prijmeni></zamestnanec>"
                      for k, a, b in people)
    return f'<export xmlns="{NS}">{records}</export>'.encode()


GOOD = registry(("8001010001", "Jan", "Novak"), ("8001010003", "Eva", "Bila"), ("1", "Nikdo", "Jiny"))
BOOKS = {1: roster(), 2: roster()[:500], 3: roster(COLUMNS[1:]), 4: roster(), 5: roster(), 6: None, 7: roster()}
DOCS = {1: GOOD, 2: GOOD, 3: GOOD, 4: GOOD[:60], 5: registry(), 6: GOOD, 7: GOOD}
REASONS = {1: None, 2: "workbook", 3: "workbook", 4: "malformed", 5: "no_records", 6: "file_count", 7: None}


@pytest.fixture
def inbox_files(spark):
    rows = [(b, 9, 10 * b + i, name, WHEN, bytes(body)) for b in BOOKS
            for i, (name, body) in enumerate((("a.XLSX", BOOKS[b]), ("b.xml", DOCS[b]), ("notes.txt", b"x"))) if body is not None]
    return spark.createDataFrame(rows, FILES)


@pytest.fixture
def run_log(spark):
    return spark.createDataFrame([(9, "5.3.2025", "4")], "employer_id long, day_label string, entry_name string")


def ledger(spark, root):
    return {r.batch_id: r for r in read_table(spark, f"{root}/ledger").collect()}


def test_bad_folders_fail_alone(spark, inbox_files, run_log, tmp_path):
    root = str(tmp_path)
    inbox_run.reconcile_inbox(spark, inbox_files, run_log, root)
    rows = ledger(spark, root)
    assert {b: r.reason for b, r in rows.items()} == REASONS
    assert tuple(rows[1])[4:] == (15, 3, 1, 1, 5, 1, "result_05.03.2025_07-09", "5.3.2025", 5)
    assert rows[7].run_seq == 6 and set(rows[2][4:]) == {None}
    quarantined = Counter(r.batch_id for r in read_table(spark, f"{root}/quarantine").collect())
    assert quarantined == {2: 3, 3: 3, 4: 3, 5: 3, 6: 2}
    raw = {(r.batch_id, r.item): bytes(r.body) for r in spark.read.parquet(f"{root}/archive/raw_files").collect()}
    assert raw == {(b, n): body for b in (1, 7) for n, body in (("a.XLSX", BOOKS[b]), ("b.xml", DOCS[b]))}


@pytest.mark.parametrize("step", ["write_reports", "write_snapshot", "batch_outcomes"])
def test_a_run_that_broke_off_starts_again(spark, inbox_files, run_log, tmp_path, monkeypatch, step):
    root = str(tmp_path)

    def break_off(*args, **options):
        if step == "write_snapshot":
            original(*args, **options)
        raise KeyboardInterrupt

    original = getattr(inbox_run, step)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(inbox_run, step, break_off)
        inbox_run.reconcile_inbox(spark, inbox_files, run_log, root)
    inbox_run.reconcile_inbox(spark, inbox_files, run_log, root)
    rows = ledger(spark, root)
    reported = Counter(r.batch_id for r in spark.read.parquet(f"{root}/reports").collect())
    assert len(rows) == 7 and reported == {1: 7, 7: 7}
    items = spark.read.parquet(f"{root}/archive/items").groupBy("batch_id", "run_seq").count().collect()
    assert sorted(map(tuple, items)) == [(1, 5, 4), (7, 6, 4)]

    # Finished batches keep their reports; a repaired folder joins them.
    mended = inbox_files.filter("batch_id != 2").unionByName(
        inbox_files.filter("batch_id = 7").selectExpr("2L batch_id", "employer_id", "file_id + 100 file_id", "file_name", "received_at", "body"))
    inbox_run.reconcile_inbox(spark, mended, run_log, root)
    again = ledger(spark, root)
    assert {b for b, r in again.items() if r.ok} == {1, 2, 7}
    assert {b: r for b, r in again.items() if b != 2} == {b: r for b, r in rows.items() if b != 2}
