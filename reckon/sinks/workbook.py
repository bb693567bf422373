"""Reports as coloured spreadsheet workbooks (Office Open XML), one file per batch.

Layout: ``<root>/<batch_id>/<report name>.xlsx``.  Rows of a batch reach one task in order and are
compressed as they come, so a workbook of any length takes little memory.  A file is written
beside its place and then moved there: a task that is lost and run again leaves no broken workbook.

Tasks open files through ``pyarrow.fs``, so ``root`` may be a path that all executors share or the
address of a store that pyarrow knows (``hdfs://``, ``s3://``, ``gs://``).
"""

from __future__ import annotations

import posixpath
import re
import uuid
import zipfile
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from xml.etree import ElementTree
from xml.sax.saxutils import escape

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.operators.report import GREEN, ORANGE, RED
from reckon.session import write_table
from reckon.sinks.report import ReportExistsError

SHEET_ROWS = 1_048_576      # of one sheet, its header included
HEADER = ("rod_cislo", "jmeno_prijmeni", "cisloPojistence", "jmeno_prijmeni.1", "vysledek", "", " ",
          "cisloPojistence_navic", "jmeno_prijmeni_navic")
# Value and fill of the columns A to I.
CELLS = (("left_key", "key_color"), ("left_name", "name_color"), ("right_key", "key_color"), ("right_name", "name_color"),
         ("verdict", "verdict_color"), (None, None), (None, None), ("extra_key", "extra_color"), ("extra_name", "extra_color"))
FILLS = (GREEN, ORANGE, RED)                             # cell styles 1 to 3; style 0 has no fill
STYLES = {color: number for number, color in enumerate(FILLS, 1)}

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006"
CONTENT = "application/vnd.openxmlformats-officedocument.spreadsheetml"
# Characters that XML can't hold, and text that reads like their escaped form.
UNSAFE = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")


def _cell(column: int, row: int, text: str | None, style: int = 0) -> str:
    place = f'<c r="{chr(65 + column)}{row}"' + (f' s="{style}"' if style else "")
    if not text:
        return f"{place}/>" if style else ""
    text = escape(UNSAFE.sub(lambda m: f"_x{ord(m[0]):04X}_", text))
    return f'{place} t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _sheet(part, rows: Iterator[dict], most: int) -> bool:
    """Write up to ``most`` rows with their header and filter; False when ``rows`` ended before that."""
    part.write(f'<worksheet xmlns="{MAIN}"><sheetData><row r="1">'.encode())
    part.write(("".join(_cell(i, 1, name) for i, name in enumerate(HEADER)) + "</row>").encode())
    number = 1
    while number < most and (row := next(rows, None)) is not None:
        number += 1
        cells = "".join(_cell(i, number, row.get(value), STYLES.get(row.get(color), 0)) for i, (value, color) in enumerate(CELLS))
        part.write(f'<row r="{number}">{cells}</row>'.encode())
    part.write(f'</sheetData><autoFilter ref="A1:I{number}"/></worksheet>'.encode())
    return number == most


def write_workbook(out, rows: Iterator[dict], sheet_rows: int = SHEET_ROWS) -> None:
    """Write report ``rows``, in their order, as a workbook to the open file ``out``."""
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as book:
        sheets, row = 0, next(rows, None)
        while row is not None or not sheets:
            sheets += 1
            rest = iter(()) if row is None else _with_first(row, rows)
            with book.open(f"xl/worksheets/sheet{sheets}.xml", "w", force_zip64=True) as part:
                row = next(rows, None) if _sheet(part, rest, sheet_rows) else None
        numbers = range(1, sheets + 1)
        colors = "".join(f'<fill><patternFill patternType="solid"><fgColor rgb="{c}"/></patternFill></fill>' for c in FILLS)
        # Fills 0 and 1 are fixed by the format; 49 is the number format for text.
        styles = "".join(f'<xf numFmtId="49" fontId="0" borderId="0" fillId="{i + 2}" applyFill="1" applyNumberFormat="1"/>'
                         for i in range(len(FILLS)))
        for name, text in {
            "xl/styles.xml": f'<styleSheet xmlns="{MAIN}"><fonts count="1"><font/></fonts><fills count="{len(FILLS) + 2}">'
                             '<fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill>'
                             f'{colors}</fills><borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
                             f'<cellXfs count="{len(FILLS) + 1}"><xf xfId="0"/>{styles}</cellXfs></styleSheet>',
            "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets>' + "".join(
                f'<sheet name="Report {i}" sheetId="{i}" r:id="s{i}"/>' for i in numbers) + "</sheets></workbook>",
            "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PACKAGE}/relationships">' + "".join(
                f'<Relationship Id="s{i}" Type="{LINKS}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i in numbers)
                + f'<Relationship Id="styles" Type="{LINKS}/styles" Target="styles.xml"/></Relationships>',
            "_rels/.rels": f'<Relationships xmlns="{PACKAGE}/relationships"><Relationship Id="book" Type="{LINKS}/officeDocument" '
                           'Target="xl/workbook.xml"/></Relationships>',
            "[Content_Types].xml": f'<Types xmlns="{PACKAGE}/content-types"><Default Extension="xml" ContentType="application/xml"/>'
                                   '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                                   f'<Override PartName="/xl/workbook.xml" ContentType="{CONTENT}.sheet.main+xml"/>'
                                   f'<Override PartName="/xl/styles.xml" ContentType="{CONTENT}.styles+xml"/>' + "".join(
                f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="{CONTENT}.worksheet+xml"/>' for i in numbers) + "</Types>",
        }.items():
            book.writestr(name, '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>' + text)


def _with_first(row: dict, rows: Iterator[dict]) -> Iterator[dict]:
    yield row
    yield from rows


def read_fills(file) -> dict[str, int]:
    """Data rows of a workbook, and its filled cells by colour."""
    counts: Counter = Counter()
    with zipfile.ZipFile(file) as book:
        styles = ElementTree.fromstring(book.read("xl/styles.xml"))
        fills = [next((c.get("rgb") for c in fill.iter(f"{{{MAIN}}}fgColor")), None) for fill in styles.find(f"{{{MAIN}}}fills")]
        colors = [fills[int(x.get("fillId", 0))] for x in styles.find(f"{{{MAIN}}}cellXfs")]
        for name in book.namelist():
            if name.startswith("xl/worksheets/"):
                with book.open(name) as part:
                    steps = ElementTree.iterparse(part, ("start", "end"))
                    sheet = next(element for _, element in steps)
                    for event, element in steps:
                        if event == "end" and element.tag == f"{{{MAIN}}}row":
                            counts["rows"] += element.get("r") != "1"
                            counts.update(colors[int(cell.get("s", 0))] for cell in element)
                            sheet[0].clear()
    return counts


def _store(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``root`` and the path in it; ``file:/x`` is how Spark writes a local address."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", root))


def check_workbooks(files: DataFrame, root: str) -> None:
    """Fail if one of the ``files`` (``batch_id``, ``file_name``) exists below ``root`` already."""

    def existing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(root)
        for batch in batches:
            paths = [f"{base}/{f['batch_id']}/{f['file_name']}" for f in batch.to_pylist()]
            yield pa.RecordBatch.from_pydict({"path": [i.path for i in store.get_file_info(paths) if i.type != fs.FileType.NotFound]},
                                             pa.schema([("path", pa.string())]))

    clash = files.select("batch_id", "file_name").mapInArrow(existing, "path string").first()
    if clash:
        raise ReportExistsError(f"a report already exists, e.g. {clash.path}")


def write_workbooks(report: DataFrame, files: DataFrame, root: str, overwrite: bool = False, sheet_rows: int = SHEET_ROWS) -> DataFrame:
    """Write the workbook of every batch in ``report`` and return the written ``files`` (``batch_id``, ``file_name``)."""
    if not overwrite:
        check_workbooks(files, root)
    columns = ["batch_id", "file_name", *dict.fromkeys(c for pair in CELLS for c in pair if c)]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(root)
        rows = (row for batch in batches for row in batch.to_pylist())
        for (batch_id, name), own in groupby(rows, lambda row: (row["batch_id"], row["file_name"])):
            folder = f"{base}/{batch_id}"
            store.create_dir(folder)
            aside = posixpath.join(folder, f"_{uuid.uuid4().hex}")
            with store.open_output_stream(aside) as out:
                write_workbook(out, own, sheet_rows)
            store.move(aside, posixpath.join(folder, name))
            yield pa.RecordBatch.from_pylist([{"batch_id": batch_id, "file_name": name}])

    rows = report.join(files, "batch_id").select(*columns, "row_no")
    return write_table(rows.repartition("batch_id").sortWithinPartitions("batch_id", "row_no").select(*columns).mapInArrow(
        write, "batch_id long, file_name string"), "written-workbooks")


def read_workbook_fills(files: DataFrame, root: str) -> DataFrame:
    """Data rows and green, orange and red cells of each written workbook."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(root)
        for batch in batches:
            for file in batch.to_pylist():
                with store.open_input_file(f"{base}/{file['batch_id']}/{file['file_name']}") as book:
                    counts = read_fills(book)
                yield pa.RecordBatch.from_pylist([file | {"rows": counts["rows"], "green": counts[GREEN], "orange": counts[ORANGE],
                                                          "red": counts[RED]}])

    return files.select("batch_id", F.col("file_name")).mapInArrow(
        read, "batch_id long, file_name string, rows long, green long, orange long, red long")
