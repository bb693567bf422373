import datetime as dt
import random

from reckon.llm.url_filters import judge_captures

CAPTURES = "page_id long, url string, fetched_at timestamp, entry string"
EVENTS = "entry string, day date, listed boolean"


def active(events, entry, day):
    """The day since which an entry has been listed, or nothing."""
    by_day = {}
    for name, when, listed in events:
        if name == entry:
            by_day[when] = by_day.get(when, False) or listed
    since = None
    for when in sorted(by_day):
        if when <= day:
            since = (since or when) if by_day[when] else None
    return since


def test_matches_a_plain_replay_of_the_list(spark):
    rng, start = random.Random(8), dt.date(2025, 1, 1)
    names = ["example.org", "a.example.org", "b.a.example.org", "other.net", "org"]
    events = [(rng.choice(names), start + dt.timedelta(rng.randrange(200)), rng.random() < 0.5) for _ in range(60)]
    captures = [(i, f"https://user@{rng.choice(['X.', '', 'www.'])}{rng.choice(names[:4])}:80/p?q=a.b",
                 dt.datetime(2025, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 220)), "x") for i in range(600)]
    got = judge_captures(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(events, EVENTS)).collect()
    assert len(got) == len(captures)
    for r in got:
        labels = r.host.split(".")
        hits = [(e, active(events, e, r.fetched_at.date())) for e in (".".join(labels[i:]) for i in range(len(labels)))]
        want = next(((e, since) for e, since in hits if since), (None, None))
        assert (r.blocked, r.entry, r.listed_on) == (want[0] is not None, *want)


def test_odd_rows(spark):
    day = dt.datetime(2025, 3, 1)
    captures = [(1, None, day, None), (2, "", day, None), (3, "http://a.org/", None, None), (None, "http://a.org", day, None),
                (4, "no scheme a.org", day, None), (5, "http://a.org/x", day, None), (5, "http://a.org/x", day, None)]
    events = [("A.org", day.date(), True), (None, day.date(), True), ("a.org", None, False), ("a.org", day.date(), None)]
    captures, events = spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(events, EVENTS)
    assert sorted((r.page_id or 0, r.blocked) for r in judge_captures(captures, events).collect()) == [
        (0, True), (1, False), (2, False), (3, False), (4, False), (5, True), (5, True)]
    assert not any(r.blocked for r in judge_captures(captures, events.limit(0)).collect())
    assert judge_captures(captures.limit(0), events).collect() == []
