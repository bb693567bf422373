"""Registry audits, person clusters, near-duplicate names and row numbering."""

import datetime as dt
import re
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import pytest
from model import compare_form, full, left_key, model, parse, right_key, rows as table_rows
from pyspark.sql import functions as F

from reckon.operators.numbering import number_rows
from reckon.plans import registry_audit as RA
from reckon.plans import roster_audit as RO

PRAGUE = ZoneInfo("Europe/Prague")


def _records(d):
    m = model(d)
    for doc in m["docs"].values():
        for i, rec in enumerate(parse(doc["body"]) or [], 1):
            yield doc, i, rec


def test_registry_records_and_field_states(spark, any_dir):
    want = Counter((doc["file_id"], doc["batch_id"], i, *rec.values()) for doc, i, rec in _records(any_dir))
    got = Counter(tuple(r) for r in RA_records(spark, any_dir))
    assert got == want
    states = Counter()
    wf = set()
    for doc in model(any_dir)["docs"].values():
        if parse(doc["body"]) is not None:
            wf.add(doc["file_id"])
    for doc, i, rec in _records(any_dir):
        for f, v in rec.items():
            states[(doc["file_id"], f, "absent" if v == "" else "empty" if v is None else "filled")] += 1
    got = RA.registry_field_states(spark, any_dir).collect()
    assert {r.file_id for r in got} == wf
    for r in got:
        assert (r.absent, r.empty, r.filled) == (states[(r.file_id, r.field, "absent")],
                                                 states[(r.file_id, r.field, "empty")],
                                                 states[(r.file_id, r.field, "filled")])


def RA_records(spark, d):
    from reckon.plans.reconciliation import registry_records
    return registry_records(spark, d).collect()


def test_date_checks(spark, any_dir):
    def readable(v):
        if v in ("", None):
            return None
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            return False
        try:
            return dt.date.fromisoformat(v)
        except ValueError:
            return False

    want = set()
    for doc, i, rec in _records(any_dir):
        p = {f: readable(rec[f]) for f in ("zamestnaniOd", "zamestnaniDo", "statniKategorieOd", "statniKategorieDo")}
        ok = lambda v: v not in (None, False)
        if any(v is False for v in p.values()):
            kind = "unreadable"
        elif ok(p["zamestnaniOd"]) and ok(p["zamestnaniDo"]) and p["zamestnaniDo"] < p["zamestnaniOd"]:
            kind = "employment_reversed"
        elif ok(p["statniKategorieOd"]) and ok(p["statniKategorieDo"]) and p["statniKategorieDo"] < p["statniKategorieOd"]:
            kind = "category_reversed"
        elif ok(p["statniKategorieOd"]) and ok(p["zamestnaniOd"]) and p["statniKategorieOd"] < p["zamestnaniOd"]:
            kind = "category_before_employment"
        else:
            continue
        want.add((doc["file_id"], i, kind))
    assert set(map(tuple, RA.employment_date_check(spark, any_dir).collect())) == want


def test_person_clusters_match_union_find(spark, any_dir):
    lines = {}
    for r in table_rows(any_dir, "roster_rows"):
        lines[r["row_id"]] = r
    parent = {i: i for i in lines}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    seen = {}
    for rid, r in sorted(lines.items()):
        num = r["os_cislo"].strip() if r["os_cislo"] is not None else None
        if num is not None and re.fullmatch(r"[0-9]+\.0", num):
            num = num[:-2]
        for token in (("k", left_key(r["rod_cislo"])), ("p", num)):
            if token[1] is None:
                continue
            key = (r["employer_id"], *token)
            if key in seen:
                a, b = find(rid), find(seen[key])
                parent[max(a, b)] = min(a, b)
            else:
                seen[key] = rid
    comp = {rid: find(rid) for rid in lines}
    sizes = Counter(comp.values())
    want = {(rid, lines[rid]["employer_id"], comp[rid], sizes[comp[rid]]) for rid in lines}
    assert set(map(tuple, RO.person_clusters(spark, any_dir).collect())) == want


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_numbering_is_independent_of_partitioning(spark, partitions):
    data = [(g, v, i) for i, (g, v) in enumerate([(1, 5), (1, 3), (2, 1), (1, None), (3, 2), (2, 9),
                                                   (1, 3), (3, 1), (1, 8), (2, 2)] * 7)]
    df = spark.createDataFrame(data, "g bigint, v bigint, i bigint").repartition(5)
    out = number_rows(df, [F.col("v").asc_nulls_first(), F.col("i")], ["g"], global_out="n",
                      partitions=partitions).collect()
    by_group = defaultdict(list)
    for g, v, i in data:
        by_group[g].append((v is not None, v or 0, i))
    expect = {}
    n = 0
    for g in sorted(by_group):
        for k, (_, _, i) in enumerate(sorted(by_group[g]), 1):
            n += 1
            expect[i] = (k, n)
    assert {r.i: (r.row_no, r.n) for r in out} == expect
