"""A brute-force model of the reconciliation in plain Python.

It reads the tables with pyarrow and follows the rules row by row with
dicts and loops, independently of the Spark code, so tests can compare the
two on small tables.
"""

from __future__ import annotations

import math
import os
import re
import unicodedata
import xml.etree.ElementTree as ET
from collections import defaultdict
from functools import lru_cache

import pyarrow.parquet as pq

NS = "{urn:x-registry:insured-employees:1.0}"
PATHS = {
    "cisloPojistence": "cisloPojistence", "jmeno": "jmeno", "prijmeni": "prijmeni",
    "zamestnaniOd": "zamestnaniOd", "zamestnaniDo": "zamestnaniDo",
    "kodPojisteni": "kodPojisteni", "stav": "stavy/stav",
    "statniKategorieOd": "statniKategorie/statniKategorieZamestnanec/statniKategorieOd",
    "statniKategorieDo": "statniKategorie/statniKategorieZamestnanec/statniKategorieDo",
}


def rows(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def parse(body):
    """Records of a document, or None when it is empty or malformed."""
    if not body:
        return None
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return None
    out = []
    for rec in root.findall(f".//{NS}zamestnanec"):
        row = {}
        for field, path in PATHS.items():
            node = rec.find("/".join(NS + step for step in path.split("/")))
            row[field] = "" if node is None else node.text
        out.append(row)
    return out


def fold(text):
    return "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))


def full(given, surname):
    return None if given is None or surname is None else f"{given} {surname}"


def compare_form(name):
    if name is None:
        return ""
    return " ".join(fold(name.replace("-", " ").replace("_", " ")).lower().split())


def sort_form(name):
    if name is None:
        return None
    spaced = name.replace("-", " ").replace("_", " ").replace("  ", " ")
    upper = str.maketrans("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return " ".join(w[:1].translate(upper) + w[1:].translate(lower) for w in spaced.split(" "))


def display_form(name):
    return " ".join(w.capitalize() for w in compare_form(name).split())


def left_key(rod):
    if rod is None:
        return None
    if re.fullmatch(r"[0-9]+\.0", rod):
        rod = rod[:-2]
    return ("0" * 10 + rod)[-10:]


def right_key(value):
    return None if value is None else value.zfill(10)


def _bad_number(x):
    return x is None or (isinstance(x, float) and math.isnan(x)) or x == 0


def _is_six(text):
    try:
        return float(text) == 6.0
    except (TypeError, ValueError):
        return False


def reason(row):
    if _bad_number(row["poc_cisel"]):
        return "zero_count"
    if row["name_1"] is None or row["name_1"] == "":
        return "no_code"
    if _is_six(row["name_1"]) and _bad_number(row["celk_odv"]):
        return "code6_no_amount"
    return None


@lru_cache(maxsize=8)
def model(data_dir):
    intake = rows(data_dir, "intake_files")
    docs = {d["file_id"]: d for d in rows(data_dir, "registry_docs")}
    roster = rows(data_dir, "roster_rows")

    batches = defaultdict(list)
    employer = {}
    for f in intake:
        batches[f["batch_id"]].append(f)
        employer[f["batch_id"]] = f["employer_id"]
    check, accepted = {}, {}
    for batch_id, files in batches.items():
        listed = [f for f in files if "/" not in f["file_name"]]
        books = [f for f in listed if f["file_name"].lower().endswith((".xlsx", ".xls"))]
        regs = [f for f in listed if f["file_name"].lower().endswith(".xml")]
        records = None
        if len(books) != 1 or len(regs) != 1:
            why = "file_count"
        else:
            doc = docs.get(regs[0]["file_id"])
            recs = parse(doc["body"]) if doc else None
            if recs is None:
                why = "malformed"
            else:
                records = len(recs)
                why = "no_records" if records == 0 else None
                if why is None:
                    accepted[batch_id] = (regs[0]["file_id"], recs)
        check[batch_id] = dict(batch_id=batch_id, employer_id=employer[batch_id],
                               workbooks=len(books), registries=len(regs), records=records,
                               ok=why is None, reason=why)

    best = {}
    for r in roster:
        if r["batch_id"] not in accepted or reason(r) is not None:
            continue
        group = (r["batch_id"], r["os_cislo"])
        if group not in best or (r["file_id"], r["src_row"]) < (best[group]["file_id"], best[group]["src_row"]):
            best[group] = r
    survivors = list(best.values())

    run_time = {}
    for d in docs.values():
        if d["batch_id"] in accepted:
            t = d["received_at"]
            run_time[d["batch_id"]] = max(run_time.get(d["batch_id"], t), t)

    comparison, extras, detail, extra_detail = [], [], [], []
    for batch_id, (file_id, recs) in accepted.items():
        people = [s for s in survivors if s["batch_id"] == batch_id]
        keys = {left_key(s["rod_cislo"]) for s in people}
        for s in people:
            lk = left_key(s["rod_cislo"])
            lname = full(s["jmeno"], s["prijmeni"])
            partners = [(i, rec) for i, rec in enumerate(recs, 1)
                        if lk is not None and right_key(rec["cisloPojistence"]) == lk]
            base = dict(batch_id=batch_id, employer_id=employer[batch_id], left_file_id=s["file_id"],
                        left_src_row=s["src_row"], left_key=lk, left_name=display_form(lname),
                        lcmp=compare_form(lname), lsort=sort_form(lname), rod=s["rod_cislo"])
            if not partners:
                comparison.append((batch_id, s["file_id"], s["src_row"], lk, display_form(lname),
                                   None, None, "", "NEPRAVDA"))
                detail.append(dict(base, rec_no=None, right_key=None, right_name="", rcmp="",
                                   verdict="NEPRAVDA", matched=False))
            for i, rec in partners:
                rname = full(rec["jmeno"], rec["prijmeni"])
                verdict = "PRAVDA" if compare_form(lname) == compare_form(rname) else "NEPRAVDA"
                comparison.append((batch_id, s["file_id"], s["src_row"], lk, display_form(lname),
                                   i, right_key(rec["cisloPojistence"]), display_form(rname), verdict))
                detail.append(dict(base, rec_no=i, right_key=right_key(rec["cisloPojistence"]),
                                   right_name=display_form(rname), rcmp=compare_form(rname),
                                   verdict=verdict, matched=True))
        for i, rec in enumerate(recs, 1):
            rk = right_key(rec["cisloPojistence"])
            if rk is None or rk not in keys:
                name = full(rec["jmeno"], rec["prijmeni"])
                extras.append((batch_id, i, rk, display_form(name)))
                extra_detail.append(dict(batch_id=batch_id, employer_id=employer[batch_id],
                                         record_no=i, key=rk, name=display_form(name),
                                         cmp=compare_form(name), sort=sort_form(name),
                                         raw_key=rec["cisloPojistence"]))
    return dict(check=check, comparison=comparison, extras=extras, survivors=survivors,
                accepted=accepted, docs=docs, roster=roster, detail=detail,
                extra_detail=extra_detail, run_time=run_time, employer=employer,
                intake=intake)
