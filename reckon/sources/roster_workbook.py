"""Decoding roster workbooks (Office Open XML) held as bytes.

The first sheet is the roster; its first row names the columns, in any order and case.
Each workbook is read by one task, row by row; its lines are handed on once the whole file has
been read, so a workbook that breaks off gives none.  A sheet holds about a million rows at most.

Cells come back as the text that was typed: numbers as stored, dates as ``yyyy-MM-dd``,
formulas as their stored result; error cells and missing columns are null.  Rows without a
value are left out, and ``src_row`` keeps the sheet's row number.  A workbook that can't be read
has a heading without columns and no lines.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame

TEXTS = ("os_cislo", "rod_cislo", "jmeno", "prijmeni", "name_1", "stredisko", "nastup")
NUMBERS = ("poc_cisel", "celk_odv", "uvazek")
SCHEMA = pa.schema([(c, pa.int64()) for c in ("batch_id", "employer_id", "file_id", "src_row")]
                   + [(c, pa.string()) for c in TEXTS] + [(c, pa.float64()) for c in NUMBERS])
SCHEMA = SCHEMA.append(pa.field("columns", pa.list_(pa.string())))      # only in the heading of a workbook
DDL = ", ".join(f"{f.name} {({pa.int64(): 'long', pa.string(): 'string'}).get(f.type, 'double')}" for f in SCHEMA
                if f.name != "columns") + ", columns array<string>"
ROWS_AT_ONCE = 20_000

BUILT_IN_DATES = {*range(14, 18), 22}    # numbers of the date formats that no workbook spells out
QUOTED = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')
UNREADABLE = (zipfile.BadZipFile, ElementTree.ParseError, zlib.error, KeyError, ValueError, IndexError, EOFError,
              OverflowError, NotImplementedError, InvalidOperation)


def _tag(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]


def _parts(book: zipfile.ZipFile, name: str, tag: str) -> Iterator[ElementTree.Element]:
    """Elements of one kind in a part of the package, each forgotten once it was used."""
    if name in book.namelist():
        with book.open(name) as part:
            for _, element in ElementTree.iterparse(part):
                if _tag(element) == tag:
                    yield element
                    element.clear()


def _text(element: ElementTree.Element) -> str:
    """The text of a string element: its own, or that of its formatted runs."""
    runs = [t for child in element for t in ([child] if _tag(child) == "t" else child if _tag(child) == "r" else [])]
    return "".join(t.text or "" for t in runs if _tag(t) == "t")


def _first_sheet(book: zipfile.ZipFile) -> str:
    link = next(v for sheet in _parts(book, "xl/workbook.xml", "sheet") for k, v in sheet.items() if k.endswith("}id"))
    target = next(r.get("Target") for r in _parts(book, "xl/_rels/workbook.xml.rels", "Relationship") if r.get("Id") == link)
    return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    """Cell styles that show a number as a date."""
    own = {int(f.get("numFmtId")) for f in _parts(book, "xl/styles.xml", "numFmt")
           if re.search("[dy]", QUOTED.sub("", f.get("formatCode", "")).lower())}
    formats = [int(f.get("numFmtId", 0)) for group in _parts(book, "xl/styles.xml", "cellXfs") for f in group]
    return {i for i, f in enumerate(formats) if f in own | BUILT_IN_DATES}


def _column(reference: str) -> int:
    number = 0
    for letter in reference.rstrip("0123456789"):
        number = 26 * number + ord(letter) - 64
    return number


def _plain(text: str) -> str:
    """A stored number in plain digits, a whole one without a fraction."""
    if not text.isdigit() and (number := Decimal(text)).is_finite():
        return format(number.quantize(1) if number == number.to_integral_value() else number, "f")
    return text


def sheet_lines(body: bytes) -> tuple[list[str], list[dict]]:
    """Known columns and lines of a workbook's first sheet; raises one of ``UNREADABLE`` if it can't be read."""
    with zipfile.ZipFile(io.BytesIO(body)) as book:
        strings = [_text(s) for s in _parts(book, "xl/sharedStrings.xml", "si")]
        dates = _date_styles(book)
        epoch = dt.date(1904, 1, 1) if any(p.get("date1904") in ("1", "true") for p in _parts(
            book, "xl/workbook.xml", "workbookPr")) else dt.date(1899, 12, 30)

        def value(cell: ElementTree.Element) -> str | None:
            kind = cell.get("t", "n")
            if kind == "inlineStr":
                return next((_text(x) for x in cell if _tag(x) == "is"), None)
            text = next((x.text for x in cell if _tag(x) == "v"), None)
            if text is None or kind == "e":
                return None
            if kind == "s":
                return strings[int(text)]
            if kind == "n" and int(cell.get("s", 0)) in dates:
                return str(epoch + dt.timedelta(days=int(float(text))))
            return _plain(text) if kind == "n" else text

        lines, header, number = [], {}, 0
        for row in _parts(book, _first_sheet(book), "row"):
            number, cells, at = int(row.get("r", number + 1)), {}, 0
            for cell in row:
                at = _column(cell.get("r")) if cell.get("r") else at + 1
                cells[at] = value(cell)
            if number == 1:
                for at, name in sorted(cells.items()):
                    name = (name or "").strip().lower()
                    if name in TEXTS + NUMBERS and name not in header.values():
                        header[at] = name
            elif any(v not in (None, "") for v in cells.values()):
                lines.append({header[at]: v for at, v in cells.items() if at in header} | {"src_row": number})
        return list(header.values()), lines


def _number(text: str | None) -> float | None:
    try:
        return float(text) if text else None
    except ValueError:
        return None


def open_workbooks(files: DataFrame) -> DataFrame:
    """A heading for each of the ``files`` (``columns``, but no ``src_row``), and its typed roster lines.

    ``files`` has ``batch_id``, ``employer_id``, ``file_id`` and ``body``.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                file = batch.slice(i, 1).to_pylist()[0]
                try:
                    columns, lines = sheet_lines(file.pop("body") or b"")
                except UNREADABLE:
                    columns, lines = None, []
                yield pa.RecordBatch.from_pylist([file | {"columns": columns}], SCHEMA)
                for first in range(0, len(lines), ROWS_AT_ONCE):
                    yield pa.RecordBatch.from_pylist(
                        [line | {c: _number(line.get(c)) for c in NUMBERS} | {c: line.get(c) or None for c in TEXTS} | file
                         for line in lines[first:first + ROWS_AT_ONCE]], SCHEMA)

    return files.select("batch_id", "employer_id", "file_id", "body").mapInArrow(decode, DDL)


def workbook_lines(opened: DataFrame) -> DataFrame:
    return opened.filter("src_row IS NOT NULL").drop("columns")


def workbook_headings(opened: DataFrame) -> DataFrame:
    """``file_id`` and the known ``columns`` of each workbook; null if it can't be read."""
    return opened.filter("src_row IS NULL").select("file_id", "batch_id", "employer_id", "columns")


def read_workbooks(files: DataFrame) -> DataFrame:
    """Typed roster lines of workbook ``files``."""
    return workbook_lines(open_workbooks(files))
