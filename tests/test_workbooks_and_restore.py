"""Reports as workbooks, and runs restored from the archive."""

import io
import posixpath
import zipfile
from pathlib import Path
from xml.etree import ElementTree

import pytest
from test_inbox_run import inbox_files, ledger, run_log

from reckon.plans import inbox_run, restore
from reckon.sinks.workbook import CELLS, read_fills, write_workbook

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}


def sheets(file):
    """Every sheet as its filter and rows of (text, fill) by column letter."""
    out = []
    with zipfile.ZipFile(file) as book:
        assert book.testzip() is None
        parts = {name: ElementTree.fromstring(book.read(name)) for name in book.namelist()}
    links = {r.get("Id"): r.get("Target") for r in parts["xl/_rels/workbook.xml.rels"]}
    fills = [getattr(f.find(".//m:fgColor", NS), "attrib", {}).get("rgb") for f in parts["xl/styles.xml"].find("m:fills", NS)]
    styles = [fills[int(x.get("fillId", 0))] for x in parts["xl/styles.xml"].find("m:cellXfs", NS)]
    for sheet in parts["xl/workbook.xml"].find("m:sheets", NS):
        part = parts[posixpath.join("xl", links[next(v for k, v in sheet.items() if k.endswith("}id"))])]
        rows = [{c.get("r").rstrip("0123456789"): (c.findtext(".//m:t", None, NS), styles[int(c.get("s", 0))]) for c in row}
                for row in part.find("m:sheetData", NS)]
        out.append((part.find("m:autoFilter", NS).get("ref"), rows))
    return out


def shown(row):
    return {chr(65 + i): (row[value] or None, row[color]) for i, (value, color) in enumerate(CELLS) if value and (row[value] or row[color])}


@pytest.mark.parametrize("count, want", [(0, [0]), (3, [3]), (4, [3, 1]), (6, [3, 3]), (7, [3, 3, 1])])
def test_long_reports_continue_on_further_sheets(count, want):
    out = io.BytesIO()
    odd = "a<&>\x01_x0041_ č"      # made up: markup, a control character, text like an escape
    write_workbook(out, iter([{"left_key": f"00{i}", "key_color": "FFFF0000", "left_name": odd} for i in range(count)]), sheet_rows=4)
    got = sheets(out)
    assert [len(rows) - 1 for _, rows in got] == want and [span for span, _ in got] == [f"A1:I{n + 1}" for n in want]
    data = [row for _, rows in got for row in rows[1:]]
    assert [row["A"] for row in data] == [(f"00{i}", "FFFF0000") for i in range(count)]
    assert all(row["B"] == ("a<&>_x0001__x005F_x0041_ č", None) and row["C"] == (None, "FFFF0000") for row in data)
    fills = read_fills(out)
    assert (fills["rows"], fills["FFFF0000"]) == (count, 2 * count)


def test_archived_runs_can_be_restored(spark, small_dir, tmp_path):
    got = {r.batch_id: r for r in restore.restore_archived_runs(spark, small_dir, str(tmp_path)).collect()}
    accepted = {b: r for b, r in ledger(spark, tmp_path).items() if r.ok}
    bodies = spark.read.parquet(f"{small_dir}/inbox_files.parquet").selectExpr("batch_id", "sha2(body, 256) digest")
    received = {(r.batch_id, r.digest) for r in bodies.collect()}
    assert accepted and set(got) == set(accepted)
    for batch, run in got.items():
        assert all(run[c] == accepted[batch][c] for c in ("employer_id", "run_day", "run_seq", *inbox_run.OUTCOMES))
        assert run.tables_agree and {(batch, run.workbook_sha256), (batch, run.registry_sha256)} <= received


def test_a_damaged_run_stops_no_other(spark, inbox_files, run_log, tmp_path):
    for damaged, name in enumerate(("raw_files", "staged_roster")):
        root = tmp_path / name
        inbox_run.reconcile_inbox(spark, inbox_files, run_log, str(root))
        # One archived file of the first run is cut off for this test.
        file = next(Path(root, "archive", name, "run_day=5.3.2025", "run_seq=5").glob("lot=*/*.parquet"))
        file.write_bytes(file.read_bytes()[:40])
        for checksum in file.parent.glob(".*.crc"):
            checksum.unlink()
        first, second = sorted(restore.restored_runs(spark, str(root / "archive")).collect())
        assert tuple(second)[:4] == (7, 9, "5.3.2025", 6) and tuple(second)[6:] == (1, 1, 5, 1, True)
        assert tuple(first)[:4] == (1, 9, "5.3.2025", 5)
        assert first.tables_agree is (False if damaged else None) and (first.matches == 1) is bool(damaged)
