"""Spells of insurance against a plain day-by-day replay."""

import datetime as dt
import random
from collections import defaultdict

from model import parse, right_key, rows
from pyspark.sql import functions as F

from reckon.operators.spells import merge_periods
from reckon.plans.registry_audit import employment_spells

LAST = dt.date(2060, 1, 1)     # stands for an end that is still open; no period ends so late


def replay(periods):
    """Spells by marking every insured day; ``periods`` are (key, order, start, end)."""
    latest = {}
    for key, order, start, end in sorted(periods, key=lambda p: (p[0], p[1])):
        latest[key, start] = end
    people, out = defaultdict(dict), set()
    for (key, start), end in latest.items():
        people[key][start.toordinal()] = end
    for key, periods in people.items():
        covered, starts = set(), {key: list(periods)}
        for start, end in periods.items():
            assert end is None or end < LAST
            covered.update(range(start, (end or LAST).toordinal() + 1))
        for first in (d for d in covered if d - 1 not in covered):
            last = first
            while last + 1 in covered:
                last += 1
            end = None if last == LAST.toordinal() else dt.date.fromordinal(last)
            out.add((*key, dt.date.fromordinal(first), end, sum(first <= s <= last for s in starts[key])))
    return out


def test_made_up_periods(spark):
    pick, periods = random.Random(8), []
    for i in range(400):
        start = dt.date(2025, 1, 1) + dt.timedelta(days=pick.randrange(120))
        periods.append(((pick.randrange(12),), i, start, None if pick.random() < 0.03 else start + dt.timedelta(days=pick.randrange(6))))
    table = spark.createDataFrame([(k[0], i, a, b) for k, i, a, b in periods] * 2, "k long, i long, start date, end date")
    got = merge_periods(table.withColumn("first", F.lit("another column")), ["k"], ["i"]).collect()
    assert {tuple(r) for r in got} == replay(periods) and len(got) == len(replay(periods))


def date(text):
    try:
        return dt.date.fromisoformat(text) if len(text) == 10 else None
    except ValueError:
        return None


def test_given_documents(spark, any_dir):
    periods = []
    for doc in rows(any_dir, "registry_docs"):
        for number, r in enumerate(parse(doc["body"]) or [], 1):
            key, start, end = right_key(r["cisloPojistence"]), date(r["zamestnaniOd"] or ""), date(r["zamestnaniDo"] or "")
            if key not in (None, "0" * 10) and start and (not r["zamestnaniDo"] or end and end >= start):
                periods.append(((doc["employer_id"], key), (doc["received_at"], doc["file_id"], number), start, end))
    got = employment_spells(spark, any_dir).collect()
    assert {tuple(r) for r in got} == replay(periods) and len(got) == len(replay(periods))
