"""History and archive jobs against plain-Python versions of their rules."""

import datetime as dt
import re
import unicodedata
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

from model import model, rows as table_rows

from reckon.operators.history import upsert_status
from reckon.plans import archive, history

PRAGUE = ZoneInfo("Europe/Prague")


def _utc(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def _sequence(m):
    by_emp = defaultdict(list)
    for b in m["accepted"]:
        by_emp[m["employer"][b]].append((m["run_time"][b], b))
    prev = {}
    for emp, items in by_emp.items():
        items.sort()
        for (_, b), (_, p) in zip(items[1:], items[:-1]):
            prev[b] = p
    return prev


def _status(m):
    out = {}
    per = defaultdict(list)
    for d in m["detail"]:
        if d["left_key"] is not None:
            per[(d["batch_id"], d["left_key"])].append(d)
    for k, ds in per.items():
        out[k] = ("match" if any(d["verdict"] == "PRAVDA" for d in ds)
                  else "name_mismatch" if any(d["matched"] for d in ds) else "left_only")
    for e in m["extra_detail"]:
        if e["key"] is not None:
            out[(e["batch_id"], e["key"])] = "right_only"
    return out


def test_changes_and_flips(spark, any_dir):
    m = model(any_dir)
    prev = _sequence(m)
    survivors = defaultdict(set)
    for d in m["detail"]:
        if d["left_key"] is not None:
            survivors[d["batch_id"]].add(d["left_key"])
    want = set()
    for b, p in prev.items():
        for k in survivors[b] - survivors[p]:
            want.add((m["employer"][b], b, p, k, "added"))
        for k in survivors[p] - survivors[b]:
            want.add((m["employer"][b], b, p, k, "removed"))
    assert set(map(tuple, history.roster_changes(spark, any_dir).collect())) == want

    status = _status(m)
    by_batch = defaultdict(dict)
    for (b, k), s in status.items():
        by_batch[b][k] = s
    flips = set()
    for b, p in prev.items():
        for k, s in by_batch[b].items():
            if k in by_batch[p] and by_batch[p][k] != s:
                flips.add((m["employer"][b], b, p, k, by_batch[p][k], s))
    assert set(map(tuple, history.status_flips(spark, any_dir).collect())) == flips

    latest = {}
    for (b, k), s in status.items():
        key = (m["employer"][b], k)
        t = _utc(m["run_time"][b])
        first, last = latest.get(key, (t, (t, b, s)))[0], latest.get(key, (None, (t, b, s)))[1]
        first = min(first, t)
        if (t, b) >= last[:2]:
            last = (t, b, s)
        latest[key] = (first, last)
    want = {(e, k, last[2], first, last[0], last[1]) for (e, k), (first, last) in latest.items()}
    got = history.person_status_upsert(spark, any_dir).collect()
    assert {(r.employer_id, r.key, r.status, r.first_run_time, r.last_run_time, r.last_batch_id)
            for r in got} == want


def test_upsert_is_idempotent(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    schema = "employer_id bigint, key string, status string, run_time timestamp, batch_id bigint"
    first = spark.createDataFrame([(1, "a", "match", t1, 10), (1, "b", "left_only", t1, 10)], schema)
    second = spark.createDataFrame([(1, "a", "name_mismatch", t2, 11)], schema)
    once = upsert_status(upsert_status(None, first), second)
    twice = upsert_status(once, second)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    got = {r.key: r for r in twice.collect()}
    assert got["a"].status == "name_mismatch" and got["a"].first_run_time == t1
    assert got["b"].last_batch_id == 10


def _number(name):
    if not name or not all(unicodedata.category(c) == "Nd" for c in name):
        return None
    return int("".join(str(unicodedata.decimal(c)) for c in name))


def test_run_archive(spark, any_dir):
    log = table_rows(any_dir, "run_log")
    groups = defaultdict(list)
    for r in log:
        groups[(r["employer_id"], r["day_label"])].append(r["entry_name"])
    want_next, want_anom = set(), set()
    for (e, d), names in groups.items():
        values = {v for v in map(_number, names) if v is not None}
        top = max(values, default=0)
        want_next.add((e, d, len(set(names)), top + 1))
        gaps = top - len({v for v in values if v >= 1})
        other = len({n for n in names if _number(n) is None})
        dup = len(names) - len(set(names))
        if gaps or other or dup:
            want_anom.add((e, d, top, gaps, other, dup))
    assert set(map(tuple, archive.next_run_numbers(spark, any_dir).collect())) == want_next
    assert set(map(tuple, archive.run_archive_anomalies(spark, any_dir).collect())) == want_anom

    m = model(any_dir)
    per_day = defaultdict(list)
    for b in m["accepted"]:
        local = m["run_time"][b].astimezone(PRAGUE)
        label = f"{local.day}.{local.month}.{local.year}"
        per_day[(m["employer"][b], label)].append((m["run_time"][b], b))
    want = set()
    for (e, label), items in per_day.items():
        base = max((v for v in map(_number, groups.get((e, label), [])) if v is not None), default=0)
        for i, (_, b) in enumerate(sorted(items), 1):
            want.add((b, e, label, base + i))
    assert set(map(tuple, archive.archive_run_numbers(spark, any_dir).collect())) == want


def test_intake_health(spark, any_dir):
    m = model(any_dir)
    folder = defaultdict(lambda: None)
    for f in m["intake"]:
        t = f["modified_at"]
        folder[f["batch_id"]] = t if folder[f["batch_id"]] is None else max(folder[f["batch_id"]], t)
    counts = defaultdict(Counter)
    for b, c in m["check"].items():
        month = folder[b].astimezone(PRAGUE).strftime("%Y-%m")
        counts[(c["employer_id"], month)][c["reason"] or "accepted"] += 1
    want = {(e, mo, sum(c.values()), c["accepted"], c["file_count"], c["malformed"], c["no_records"])
            for (e, mo), c in counts.items()}
    assert set(map(tuple, archive.employer_intake_health(spark, any_dir).collect())) == want


def test_roster_name_changes_and_presence(spark, any_dir):
    m = model(any_dir)
    prev = _sequence(m)
    names = defaultdict(dict)
    for d in m["detail"]:
        if d["left_key"] is not None:
            cur = names[d["batch_id"]].get(d["left_key"])
            names[d["batch_id"]][d["left_key"]] = d["lcmp"] if cur is None else min(cur, d["lcmp"])
    want = set()
    for b, p in prev.items():
        for k, n in names[b].items():
            if k in names[p] and names[p][k] != n:
                want.add((m["employer"][b], b, p, k, names[p][k], n))
    assert set(map(tuple, history.roster_name_changes(spark, any_dir).collect())) == want

    sides = defaultdict(lambda: defaultdict(lambda: [False, False]))
    for d in m["detail"]:
        if d["left_key"] is not None:
            sides[(m["employer"][d["batch_id"]], d["left_key"])][d["batch_id"]][0] = True
    from model import right_key
    for b, (_, recs) in m["accepted"].items():
        for r in recs:
            k = right_key(r["cisloPojistence"])
            if k is not None:
                sides[(m["employer"][b], k)][b][1] = True
    want = set()
    for (e, k), per in sides.items():
        times = [_utc(m["run_time"][b]) for b in per]
        want.add((e, k, sum(v[0] for v in per.values()), sum(v[1] for v in per.values()),
                  sum(v[0] and v[1] for v in per.values()), min(times), max(times)))
    assert set(map(tuple, history.person_presence(spark, any_dir).collect())) == want


def test_digit_rule_matches_python(spark):
    for name in ["007", "١٢", "tmp", "4_old", "", "12a", "०९"]:
        assert _number(name) == (int(re.sub(r"\D", "", name)) if name and _number(name) is not None else None)
