"""Outcome jobs against the brute-force model."""

from collections import Counter, defaultdict

import pytest
from model import compare_form, left_key, model, reason, right_key

from reckon.operators.typos import one_slip_pairs
from reckon.plans import outcomes as O


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def approx(rowset, digits=9):
    return Counter(tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in rowset)


def _counts(m):
    out = {}
    for b in m["accepted"]:
        out[b] = dict(matches=0, mismatches=0, left_only=0, extras=0, survivors=0)
    for d in m["detail"]:
        c = out[d["batch_id"]]
        c["matches" if d["verdict"] == "PRAVDA" else "mismatches" if d["matched"] else "left_only"] += 1
    for e in m["extra_detail"]:
        out[e["batch_id"]]["extras"] += 1
    for s in m["survivors"]:
        out[s["batch_id"]]["survivors"] += 1
    return out


def test_employer_match_summary(spark, any_dir):
    m = model(any_dir)
    want = []
    for b, c in _counts(m).items():
        people = c["matches"] + c["mismatches"] + c["left_only"]
        want.append((m["employer"][b], b, c["survivors"], c["matches"], c["mismatches"],
                     c["left_only"], c["extras"], c["matches"] / people if people else None))
    assert approx(rows(O.employer_match_summary(spark, any_dir))) == approx(want)


def test_batch_size_profile(spark, any_dir):
    m = model(any_dir)
    comp = Counter(d["batch_id"] for d in m["detail"])
    want = []
    for b in {f["batch_id"] for f in m["intake"]}:
        lines = [r for r in m["roster"] if r["batch_id"] == b]
        ok = [r for r in lines if reason(r) is None]
        recs = 0
        from model import parse
        for d in m["docs"].values():
            if d["batch_id"] == b:
                parsed = parse(d["body"])
                recs += len(parsed) if parsed is not None else 0
        want.append((b, len(lines), len({r["row_id"] for r in lines}), len({r["row_id"] for r in ok}),
                     len({r["os_cislo"] for r in ok}), recs,
                     comp.get(b, 0) if b in m["accepted"] else None))
    assert rows(O.batch_size_profile(spark, any_dir)) == Counter(want)


def test_key_partners(spark, any_dir):
    m = model(any_dir)
    want = []
    for s in m["survivors"]:
        lk = left_key(s["rod_cislo"])
        recs = m["accepted"][s["batch_id"]][1]
        same = [r for r in recs if lk is not None and right_key(r["cisloPojistence"]) == lk]
        name = compare_form(None if s["jmeno"] is None or s["prijmeni"] is None
                            else f'{s["jmeno"]} {s["prijmeni"]}')
        matches = sum(1 for r in same if compare_form(
            None if r["jmeno"] is None or r["prijmeni"] is None else f'{r["jmeno"]} {r["prijmeni"]}') == name)
        want.append((s["batch_id"], s["file_id"], s["src_row"], lk, len(same), matches))
    assert rows(O.key_partners(spark, any_dir)) == Counter(want)


def test_mismatch_kinds_and_distance(spark, any_dir):
    m = model(any_dir)
    kinds, dist = [], []

    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    for d in m["detail"]:
        if not d["matched"]:
            continue
        L, R = d["lcmp"], d["rcmp"]
        n = lev(L, R)
        longest = max(len(L), len(R))
        dist.append((d["batch_id"], d["left_file_id"], d["left_src_row"], d["rec_no"], n,
                     1.0 if longest == 0 else 1 - n / longest))
        assert (n == 0) == (d["verdict"] == "PRAVDA")
        if d["verdict"] == "PRAVDA":
            continue
        lw, rw = L.split(" "), R.split(" ")
        if (L == "") != (R == ""):
            k = "one_empty"
        elif sorted(lw) == sorted(rw):
            k = "word_order"
        elif lw[0] == rw[0]:
            k = "surname_only"
        elif lw[1:] == rw[1:]:
            k = "given_only"
        elif L.startswith(R) or R.startswith(L):
            k = "truncated"
        else:
            k = "other"
        kinds.append((d["batch_id"], d["left_file_id"], d["left_src_row"], d["rec_no"],
                      d["left_name"], d["right_name"], k))
    assert rows(O.mismatch_kinds(spark, any_dir)) == Counter(kinds)
    assert approx(rows(O.name_distance(spark, any_dir))) == approx(dist)


def test_key_typo_candidates(spark, any_dir):
    m = model(any_dir)

    def slip(a, b):
        if len(a) == len(b):
            return "substitution" if sum(x != y for x, y in zip(a, b)) == 1 else None
        if abs(len(a) - len(b)) == 1:
            short, long_ = sorted((a, b), key=len)
            return "insertion" if any(long_[:i] + long_[i + 1:] == short for i in range(len(long_))) else None
        return None

    want = set()
    for d in m["detail"]:
        if d["matched"] or d["left_key"] is None or d["lcmp"] == "":
            continue
        for e in m["extra_detail"]:
            if e["batch_id"] == d["batch_id"] and e["key"] is not None and e["cmp"] == d["lcmp"]:
                kind = slip(d["left_key"], e["key"])
                if kind:
                    want.add((d["batch_id"], d["left_file_id"], d["left_src_row"], d["left_key"],
                              e["record_no"], e["key"], kind))
    assert set(O.key_typo_candidates(spark, any_dir).collect()) == {tuple(w) for w in want}


def test_extras_and_left_only_reasons(spark, any_dir):
    m = model(any_dir)
    lines = defaultdict(list)
    for r in m["roster"]:
        if r["batch_id"] in m["accepted"]:
            lines[(r["batch_id"], left_key(r["rod_cislo"]))].append(r)
    want = []
    for e in m["extra_detail"]:
        same = lines.get((e["batch_id"], e["key"]), [])
        if e["key"] is None:
            why = "null_key"
        elif e["raw_key"] == "":
            why = "blank_key"
        elif same and not any(reason(r) is None for r in same):
            why = "filtered"
        elif same:
            why = "dedup_loser"
        else:
            why = "not_on_roster"
        want.append((e["batch_id"], e["record_no"], e["key"], why))
    assert rows(O.extras_reasons(spark, any_dir)) == Counter(want)

    names = defaultdict(set)
    keys_by_employer = defaultdict(set)
    for b, (fid, recs) in m["accepted"].items():
        for r in recs:
            nm = compare_form(None if r["jmeno"] is None or r["prijmeni"] is None
                              else f'{r["jmeno"]} {r["prijmeni"]}')
            names[b].add(nm)
            if right_key(r["cisloPojistence"]) is not None:
                keys_by_employer[m["employer"][b]].add((right_key(r["cisloPojistence"]), b))
    want = []
    for d in m["detail"]:
        if d["matched"]:
            continue
        rod = d["rod"]
        trimmed = rod[:-2] if rod is not None and rod.endswith(".0") and rod[:-2].isdigit() and rod[:-2].isascii() else rod
        if rod is None:
            why = "null_key"
        elif len(trimmed) > 10:
            why = "long_key"
        elif d["lcmp"] != "" and d["lcmp"] in names[d["batch_id"]]:
            why = "name_elsewhere"
        elif any(k == d["left_key"] and b != d["batch_id"] for k, b in keys_by_employer[d["employer_id"]]):
            why = "other_batch"
        else:
            why = "unregistered"
        want.append((d["batch_id"], d["left_file_id"], d["left_src_row"], d["left_key"], why))
    assert rows(O.left_only_reasons(spark, any_dir)) == Counter(want)


@pytest.mark.parametrize("job", ["approx_distinct_people"])
def test_approx_distinct_people_bounds(spark, any_dir, job):
    m = model(any_dir)
    from model import parse
    exact = defaultdict(lambda: (set(), set()))
    for r in m["roster"]:
        k = left_key(r["rod_cislo"])
        if k is not None:
            exact[r["employer_id"]][0].add(k)
    for d in m["docs"].values():
        for rec in parse(d["body"]) or []:
            k = right_key(rec["cisloPojistence"])
            if k is not None:
                exact[d["employer_id"]][1].add(k)
    got = {r.employer_id: r for r in O.approx_distinct_people(spark, any_dir).collect()}
    assert set(got) == set(exact)
    for emp, (ros, reg) in exact.items():
        for est, true in ((got[emp].roster_people, len(ros)), (got[emp].registry_people, len(reg)),
                          (got[emp].all_people, len(ros | reg))):
            assert abs(est - true) <= (0.02 * true if true >= 1000 else 5)


def test_slip_pairs_are_shuffled_however_small_the_tables_are(spark, tmp_path):
    left_keys, right_keys = ["123", "1234", "9"], ["124", "1234", "12", "1", "99", "12345"]
    for name, keys in (("left", left_keys), ("right", right_keys)):
        rows = [(batch, key) for batch in (1, 2) for key in keys]
        spark.createDataFrame(rows, f"batch_id long, {name}_key string").write.parquet(str(tmp_path / name))
    pairs = one_slip_pairs(*[spark.read.parquet(str(tmp_path / name)) for name in ("left", "right")], ["batch_id"])
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    without_one = lambda key: {key[:i] + key[i + 1:] for i in range(len(key))}
    expected = [(batch, a, b, "substitution" if len(a) == len(b) else "insertion")
                for batch in (1, 2) for a in left_keys for b in right_keys
                if len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1 or a in without_one(b) or b in without_one(a)]
    assert sorted(map(tuple, pairs.select("batch_id", "left_key", "right_key", "slip").collect())) == sorted(expected)
