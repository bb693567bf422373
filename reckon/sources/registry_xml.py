"""Decoding registry XML documents held as raw bytes.

A registry export is an XML document whose ``zamestnanec`` elements (in the
registry namespace, at any depth, default or prefixed) are employee records.
Each record has optional children; the nine registry fields are read from
fixed paths under the record:

* an absent element gives ``''``;
* a present element without text gives null;
* text is kept exactly as written (not trimmed), dates are not parsed;
* each path picks its own first match, so the two category dates may come
  from different category elements.

Spark has no XML function that returns the records of a document held in a
binary column in document order at any depth, so decoding is one
``mapInArrow`` pass over the documents: Spark spreads the documents over
tasks and each task streams its documents through the standard library
parser.  The encoding comes from the XML declaration and character
references are resolved by the parser.  One pass yields both a per-document
profile (size, encoding, namespace form, well-formedness, record counts)
and the flattened records, so every job parses each document once.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGISTRY_NS = "urn:x-registry:insured-employees:1.0"
RECORD_TAG = "zamestnanec"

# The nine registry fields and their element paths below a record.
FIELD_PATHS = {
    "cisloPojistence": ("cisloPojistence",),
    "jmeno": ("jmeno",),
    "prijmeni": ("prijmeni",),
    "zamestnaniOd": ("zamestnaniOd",),
    "zamestnaniDo": ("zamestnaniDo",),
    "kodPojisteni": ("kodPojisteni",),
    "stav": ("stavy", "stav"),
    "statniKategorieOd": ("statniKategorie", "statniKategorieZamestnanec", "statniKategorieOd"),
    "statniKategorieDo": ("statniKategorie", "statniKategorieZamestnanec", "statniKategorieDo"),
}
FIELDS = tuple(FIELD_PATHS)
DATE_FIELDS = ("zamestnaniOd", "zamestnaniDo", "statniKategorieOd", "statniKategorieDo")

_BOM = b"\xef\xbb\xbf"
_DECLARATION = re.compile(rb"<\?xml\b[^>]*?\bencoding\s*=\s*[\"']([^\"']*)[\"']", re.S)
# Declarations, processing instructions, comments and a doctype before the root.
_PROLOG_ITEM = re.compile(rb"\s*(?:<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>]*>)", re.S)
_ROOT_TAG = re.compile(rb"\s*<([A-Za-z_][\w.\-]*)(:[A-Za-z_][\w.\-]*)?[\s/>]")


def _qualified(local: str) -> str:
    return f"{{{REGISTRY_NS}}}{local}"


_RECORD_Q = _qualified(RECORD_TAG)
_FIELD_QPATHS = {name: "/".join(_qualified(step) for step in path)
                 for name, path in FIELD_PATHS.items()}
_CATEGORY_GROUP_Q = _qualified("statniKategorie")
_CATEGORY_Q = _qualified("statniKategorieZamestnanec")
_CATEGORY_FROM_Q = _qualified("statniKategorieOd")
_CATEGORY_TO_Q = _qualified("statniKategorieDo")

RECORD_STRUCT = pa.struct(
    [pa.field("record_no", pa.int64())]
    + [pa.field(name, pa.string()) for name in FIELDS]
    + [pa.field("category_from_no", pa.int64()), pa.field("category_to_no", pa.int64()),
       pa.field("nested", pa.bool_())])

_META_FIELDS = [pa.field("file_id", pa.int64()), pa.field("batch_id", pa.int64()),
                pa.field("employer_id", pa.int64()),
                pa.field("received_at", pa.timestamp("us", tz="UTC"))]
_PROFILE_FIELDS = [
    pa.field("bytes", pa.int64()),
    pa.field("encoding", pa.string()),
    pa.field("prefixed", pa.bool_()),
    pa.field("well_formed", pa.bool_()),
    pa.field("records", pa.int64()),
    pa.field("nested", pa.int64()),
    pa.field("recs", pa.list_(RECORD_STRUCT)),
]
_PROFILE_SCHEMA = pa.schema(_PROFILE_FIELDS)

PARSED_DDL = (
    "file_id bigint, batch_id bigint, employer_id bigint, received_at timestamp, bytes bigint, encoding string, prefixed boolean, well_formed boolean, "
    "records bigint, nested bigint, recs array<struct<record_no: bigint, "
    + ", ".join(f"{name}: string" for name in FIELDS)
    + ", category_from_no: bigint, category_to_no: bigint, nested: boolean>>"
)


def declared_encoding(body: bytes) -> str | None:
    """The encoding named in the XML declaration, upper-cased."""
    match = _DECLARATION.match(body.removeprefix(_BOM))
    return match.group(1).decode("ascii", "replace").upper() if match else None


def root_is_prefixed(body: bytes) -> bool | None:
    """Whether the root element's name carries a namespace prefix; None without a root tag."""
    text = body.removeprefix(_BOM)
    pos = 0
    while (item := _PROLOG_ITEM.match(text, pos)) is not None:
        pos = item.end()
    match = _ROOT_TAG.match(text, pos)
    return None if match is None else match.group(2) is not None


def _category_numbers(record: ET.Element) -> tuple[int | None, int | None]:
    """Positions (from 1) of the first category elements holding a start and an end date."""
    group = record.find(_CATEGORY_GROUP_Q)
    from_no = to_no = None
    if group is None:
        return None, None
    for number, category in enumerate(group.iterfind(_CATEGORY_Q), start=1):
        if from_no is None and category.find(_CATEGORY_FROM_Q) is not None:
            from_no = number
        if to_no is None and category.find(_CATEGORY_TO_Q) is not None:
            to_no = number
        if from_no is not None and to_no is not None:
            break
    return from_no, to_no


def parse_document(body: bytes | None) -> dict:
    """Profile and records of one registry document."""
    size = len(body) if body is not None else None
    out = {"bytes": size, "encoding": None, "prefixed": None, "well_formed": False,
           "records": None, "nested": None, "recs": []}
    if not body:
        return out
    out["encoding"] = declared_encoding(body)
    out["prefixed"] = root_is_prefixed(body)
    try:
        root = ET.fromstring(body)
    except (ET.ParseError, LookupError, ValueError):
        return out
    direct = {id(child) for child in root if child.tag == _RECORD_Q}
    recs = []
    for element in root.iter(_RECORD_Q):
        if element is root:
            continue
        row = {"record_no": len(recs) + 1}
        for name, qpath in _FIELD_QPATHS.items():
            found = element.find(qpath)
            row[name] = "" if found is None else found.text
        row["category_from_no"], row["category_to_no"] = _category_numbers(element)
        row["nested"] = id(element) not in direct
        recs.append(row)
    out.update(well_formed=True, records=len(recs),
               nested=sum(1 for r in recs if r["nested"]), recs=recs)
    return out


# Documents whose records are handed on together hold about so many bytes.
PARSE_BYTES_AT_ONCE = 1 << 20


def _document_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in runs of documents of about ``PARSE_BYTES_AT_ONCE``, a larger document alone."""
    first, size = 0, 0
    for i, length in enumerate(pc.binary_length(batch.column("body")).to_pylist()):
        if i > first and size + (length or 0) > PARSE_BYTES_AT_ONCE:
            yield batch.slice(first, i - first)
            first, size = i, 0
        size += length or 0
    if first < len(batch):
        yield batch.slice(first)


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Decoded records take many times the space of their text, so a worker holds those of one run only.
    for run in (run for batch in batches for run in _document_runs(batch)):
        profiles = pa.RecordBatch.from_pylist([parse_document(body.as_py()) for body in run.column("body")],
                                              schema=_PROFILE_SCHEMA)
        meta = [run.column(f.name) for f in _META_FIELDS]
        received = meta[3]
        if received.type != _META_FIELDS[3].type:
            meta[3] = received.cast(_META_FIELDS[3].type)
        yield pa.RecordBatch.from_arrays(
            meta + list(profiles.columns),
            schema=pa.schema(_META_FIELDS + _PROFILE_FIELDS))


# Compressed input bytes per parsing task; XML expands several times when decoded.
PARSE_BYTES_PER_TASK = 4 << 20


def parse_partitions(docs: DataFrame, bytes_per_task: int = PARSE_BYTES_PER_TASK) -> int:
    """How many tasks to parse with: by input size, at least twice the cluster's cores.

    The size is the optimizer's estimate from the file listing, so no file
    is opened on the driver.
    """
    spark = docs.sparkSession
    cores = spark.sparkContext.defaultParallelism
    try:
        total = int(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:  # size unknown: fall back to the core count
        total = 0
    return max(2 * cores, -(-total // bytes_per_task))


def parse_registry_docs(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per document: its metadata, profile and records as an array.

    Parsing costs far more per byte than scanning, so when the scan's own
    splits (one per row group) are fewer than the tasks wanted, documents
    are first spread evenly over ``partitions`` tasks by file id.  A large
    table already scans in enough splits and is parsed where it is read,
    without shuffling the bodies.  Either way the parse is one narrow pass
    with one output row per document.
    """
    n = partitions or parse_partitions(docs)
    cols = docs.select("file_id", "batch_id", "employer_id", "received_at", "body")
    if docs.isStreaming or cols.rdd.getNumPartitions() < n:
        cols = cols.repartition(n, "file_id")
    return cols.mapInArrow(_parse_batches, PARSED_DDL)


def document_profile(parsed: DataFrame) -> DataFrame:
    """The per-document audit columns, without the records."""
    return parsed.select("file_id", "batch_id", "employer_id", "received_at", "bytes",
                         "encoding", "prefixed", "well_formed", "records", "nested")


def document_records(parsed: DataFrame) -> DataFrame:
    """One row per record of every well-formed document."""
    return (parsed.select("file_id", "batch_id", "employer_id", "received_at",
                          F.explode("recs").alias("r"))
            .select("file_id", "batch_id", "employer_id", "received_at", "r.*"))
