"""URL filters: block lists joined to captures as they stood when a page was fetched.

A list changes over time: dated events put an entry (a host or a parent domain) on it or take
it off.  Events become validity intervals, and every capture is judged by the entries that
were valid on its day.  Captures are first reduced to distinct pairs of host and day, so a
host that holds a third of all pages is a few hundred rows in the join; intervals are cut at
months, so a pair meets only those of its own month.

Defined cases: a capture without a host or a time is never blocked; events of one entry on
one day count as one, and an addition wins; an entry is valid from the day it is listed to the
day before it is taken off; of several entries the longest is reported; repeated captures are
judged alike; an empty list blocks nothing; other columns of the inputs are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)"


def host(url: Column) -> Column:
    """The host of a URL in lower case, or an empty text."""
    return F.lower(F.coalesce(F.regexp_extract(url, HOST, 1), F.lit("")))


def domains(name: Column) -> Column:
    """A host and all its parent domains."""
    labels = F.split(name, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity(events: DataFrame) -> DataFrame:
    """Intervals (``entry``, ``valid_from``, ``valid_to``) from events (``entry``, ``day``, ``listed``)."""
    days = events.filter("entry IS NOT NULL AND day IS NOT NULL AND listed IS NOT NULL").groupBy(
        F.lower("entry").alias("entry"), "day").agg(F.max("listed").alias("listed"))
    in_time = Window.partitionBy("entry").orderBy("day")
    changes = days.withColumn("was", F.lag("listed", 1, False).over(in_time)).filter("listed != was")
    until = F.date_sub(F.lead("day").over(in_time), 1)
    return changes.withColumn("valid_to", until).filter("listed").select(
        "entry", F.col("day").alias("valid_from"), "valid_to")


def judge_captures(captures: DataFrame, events: DataFrame) -> DataFrame:
    """Every capture (``page_id``, ``url``, ``fetched_at``) with ``blocked`` and the entry that blocks it."""
    pages = captures.select("page_id", host(F.col("url")).alias("host"), "fetched_at",
                            F.to_date("fetched_at").alias("day"))
    pairs = pages.filter("host != '' AND day IS NOT NULL").select("host", "day").distinct()
    last = pairs.agg(F.max("day")).first()[0]
    end = F.least(F.coalesce("valid_to", F.lit(last)), F.lit(last)).cast("date")
    months = validity(events).withColumn("end", end).filter("valid_from <= end").withColumn(
        "month", F.explode(F.sequence(F.trunc("valid_from", "month"), F.trunc("end", "month"),
                                      F.expr("interval 1 month"))))
    asked = pairs.select("host", "day", F.trunc("day", "month").alias("month"),
                         F.explode(domains(F.col("host"))).alias("entry"))
    hits = asked.join(months, ["entry", "month"]).filter("day BETWEEN valid_from AND end")
    verdicts = hits.groupBy("host", "day").agg(F.max_by(
        F.struct("entry", "valid_from"), F.struct(F.length("entry"), "entry")).alias("hit"))
    return pages.join(verdicts, ["host", "day"], "left").select(
        "page_id", "host", "fetched_at", F.col("hit").isNotNull().alias("blocked"),
        F.col("hit.entry").alias("entry"), F.col("hit.valid_from").alias("listed_on"))
