import xml.etree.ElementTree as ET
from collections import Counter

import pyarrow.parquet as pq
from model import model

from reckon.plans import reconciliation as R
from reckon.sinks.staging import read_table


def _rows(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def _readable(body):
    try:
        return ET.fromstring(body or b"") is not None
    except ET.ParseError:
        return False


def test_intake_check_matches_model(spark, any_dir):
    expected = {b: tuple(v.values()) for b, v in model(any_dir)["check"].items()}
    got = {r[0]: tuple(r) for r in R.batch_intake_check(spark, any_dir).collect()}
    assert got == expected


def test_comparison_matches_model(spark, any_dir):
    got = _rows(R.reconcile_batches(spark, any_dir))
    assert got == Counter(model(any_dir)["comparison"])


def test_extras_match_model(spark, any_dir):
    got = _rows(R.registry_extras(spark, any_dir))
    assert got == Counter(model(any_dir)["extras"])


def test_every_record_is_partner_or_extra(spark, any_dir):
    comp = R.reconcile_batches(spark, any_dir).filter("right_record_no is not null")
    partners = {(r.batch_id, r.right_record_no) for r in comp.select("batch_id", "right_record_no").collect()}
    extras = {(r.batch_id, r.record_no) for r in R.registry_extras(spark, any_dir).collect()}
    assert not partners & extras
    m = model(any_dir)
    total = sum(len(recs) for _, recs in m["accepted"].values())
    assert len(partners) + len(extras) == total


def test_results_are_stored_by_batch(spark, any_dir, tmp_path):
    for job, name in ((R.reconcile_batches, "comparison"), (R.registry_extras, "extras")):
        for _ in range(2):      # a repeated run replaces the table
            returned = job(spark, any_dir, str(tmp_path))
        assert _rows(read_table(spark, str(tmp_path / name), returned.schema)) == _rows(job(spark, any_dir))
        folders = {p.name for p in max((tmp_path / name).glob("v-*"), key=lambda p: p.stat().st_mtime).glob("batch_id=*")}
        assert folders == {f"batch_id={r.batch_id}" for r in returned.select("batch_id").distinct().collect()}


def test_rejected_batches_and_unreadable_documents_are_kept_apart(spark, any_dir, tmp_path):
    for _ in range(2):
        R.batch_intake_check(spark, any_dir, str(tmp_path))
        records = R.registry_records(spark, any_dir, str(tmp_path))
    rejected = read_table(spark, str(tmp_path / "rejected_batches")).select("batch_id", "reason")
    assert _rows(rejected) == Counter((b, v["reason"]) for b, v in model(any_dir)["check"].items() if not v["ok"])
    unreadable = {r.file_id for r in read_table(spark, str(tmp_path / "unreadable_documents")).collect()}
    parsed = {r.file_id for r in records.select("file_id").distinct().collect()}
    bodies = pq.read_table(f"{any_dir}/registry_docs.parquet", columns=["file_id", "body"]).to_pylist()
    assert unreadable == {r["file_id"] for r in bodies if not _readable(r["body"])} and not unreadable & parsed


def test_unreadable_documents_are_listed(spark, small_dir, tmp_path):
    """Three documents, of which two were broken for this test."""
    docs = pq.read_table(f"{small_dir}/registry_docs.parquet").slice(0, 3)
    bodies = docs["body"].to_pylist()
    at = docs.column_names.index("body")
    broken = docs.set_column(at, docs.field(at), [[bodies[0], bodies[1][:-9], b""]])
    pq.write_table(broken, tmp_path / "registry_docs.parquet")
    ids = docs["file_id"].to_pylist()
    records = R.registry_records(spark, str(tmp_path), str(tmp_path / "out"))
    assert {r.file_id for r in records.collect()} <= {ids[0]}
    listed = read_table(spark, str(tmp_path / "out" / "unreadable_documents"))
    assert {(r.file_id, r.bytes) for r in listed.collect()} == {(ids[1], len(bodies[1]) - 9), (ids[2], 0)}
