"""Personal data: fixed patterns, widened by bootstrapped contextual extraction.

Addresses, card and phone numbers that follow the usual forms are found by patterns.  They
seed a graph between contexts (the words beside an identifier) and identifiers: contexts
that surround known identifiers gain confidence, confident contexts vouch for unknown
strings of a fitting shape, and these become seeds of the next pass, until a pass finds
nothing new.  An unseen string speaks against a context only as far as ordinary numbers
(years, amounts, dates) stand there too, so a form may be frequent and still be discovered.
The graph is aggregated per context and identifier before every join, so a common word stays
one row.

Defined cases: a null text counts as empty and has no spans; repeated rows are searched
alike; a candidate needs ``MIN_SEEDS`` different identifiers behind its context, so clean
texts gain no spans; an empty table gives an empty result; other columns are ignored by the
report and kept by ``redact``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reckon.session import write_table
from reckon.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
ORDINARY = -1            # kind of a number that isn't shaped like an identifier
MIN_SEEDS = 5            # different known identifiers that a context must surround
MIN_CONFIDENCE = 0.8     # share of known identifiers among these and the strings that speak against it

LOCAL_PART = r"[A-Za-z0-9._%+-]"
EMAIL = re.compile(rf"(?:{LOCAL_PART})+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Strings shaped like an identifier that the fixed patterns may miss.
LOOSE_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]++ ?[(\[]at[)\]] ?[\w-]++(?:(?: ?[(\[]dot[)\]] ?|\.)[\w-]++)+")
# Groups of digits up to the end of the number; a full stop or hyphen before a space ends it.
NUMBER = re.compile(
    r"(?<![\w+.])\(?(?:[01](?=[\x20.-]\(?[0-9]{3})|[0-9]{2,}+)"
    r"(?:(?:\)[\x20./-]?|\x20?[/-]\x20?|[\x20.])\(?[0-9]{2,}+|[./-][0-9](?![0-9]))*+\)?(?!\w|[.-]\w)")
DATE = re.compile(r"(?:1[0-9]|20)[0-9]{2}([./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\2(?:1[0-9]|20)[0-9]{2}")
DIGITS = re.compile(r"(?<![\w.,])[0-9]++(?:[.,][0-9]++)*+(?!\w)")
WORD = re.compile(r"\w+")
CONTEXT_CHARS = 60

SPANS = "array<struct<start:int,kind:int,stop:int>>"
CANDIDATES = "array<struct<start:int,kind:int,stop:int,known:boolean,value:string,contexts:array<string>>>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of ``EMAIL``, tried only where an at sign stands."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        match = EMAIL.match(text, start) if start < at else None
        if match:
            free = match.end()
            yield match.span()
        at = text.find("@", max(free, at + 1))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and stop of everything that the fixed patterns find."""
    found = [(a, 0, b) for a, b in emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text)
              if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def contexts(text: str, start: int, stop: int) -> list[str]:
    """The two words before a string, and the word on each side of it."""
    before = WORD.findall(text[max(0, start - CONTEXT_CHARS):start].lower())[-2:]
    after = WORD.findall(text[stop:stop + CONTEXT_CHARS].lower())[:1]
    return [" ".join(before) + " _"] * (len(before) == 2) + (
        [f"{before[-1]} _ {after[0]}"] if before and after else [])


def loose_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and stop of every string shaped like an identifier, and of ordinary numbers."""
    found = []
    if "(at)" in text or "[at]" in text:
        found += [(m.start(), 0, m.end()) for m in LOOSE_EMAIL.finditer(text)]
    for m in NUMBER.finditer(text):
        digits = sum(c.isdigit() for c in m[0])
        if 12 <= digits <= 19:
            found.append((m.start(), 2, m.end()))
        if digits >= 6 or digits >= 4 and not m[0].strip("()").isdigit():
            found.append((m.start(), 3, m.end()))
            if digits < 7 or DATE.fullmatch(m[0]):
                found.append((m.start(), ORDINARY, m.end()))
    found += [(m.start(), ORDINARY, m.end()) for m in DIGITS.finditer(text) if sum(c.isdigit() for c in m[0]) < 6]
    return sorted(found)


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple]:
    """Known identifiers, and loosely shaped strings and numbers outside them, with their contexts."""
    out = [(a, k, b, True, text[a:b].lower(), contexts(text, a, b)) for a, k, b in known]
    inside = 0   # both lists are in order: one step through the known spans
    for start, kind, stop in loose_spans(text):
        while inside < len(known) and known[inside][2] <= start:
            inside += 1
        if inside == len(known) or known[inside][0] >= stop:
            out.append((start, kind, stop, False, text[start:stop].lower(), contexts(text, start, stop)))
    return out


def search_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with a row number, the spans of the fixed patterns and the candidates."""

    @F.pandas_udf(f"known {SPANS}, candidates {CANDIDATES}")
    def search(texts: pd.Series) -> pd.DataFrame:
        known = [known_spans(t or "") for t in texts]
        return pd.DataFrame({"known": known, "candidates": [candidates(t or "", k) for t, k in zip(texts, known)]})

    found = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), search(docs["text"]).alias("found"))
    return found.select(F.monotonically_increasing_id().alias("row"), "doc", "found.known", "found.candidates")


def vouched(found: DataFrame) -> DataFrame:
    """Identifiers that confident contexts vouch for: ``kind`` and ``value``, without the seeds."""
    edges = write_table(
        found.select(F.explode("candidates").alias("c")).select("c.*").select(
            "kind", "value", "known", F.explode("contexts").alias("context")).groupBy(
            "kind", "context", "value").agg(F.max("known").alias("known")), "identifier-contexts")
    ordinary = edges.filter(F.col("kind") == ORDINARY).groupBy("context").agg(F.count("*").alias("ordinary"))
    edges = edges.filter(F.col("kind") != ORDINARY)
    accepted, size = None, 0
    while True:
        graph = edges
        if accepted is not None:
            graph = edges.join(accepted.withColumn("new", F.lit(True)), ["kind", "value"], "left").withColumn(
                "known", F.col("known") | F.coalesce("new", F.lit(False)))
        seeds = F.sum(F.col("known").cast("long"))
        seeded = graph.groupBy("kind", "context").agg(seeds.alias("seeds"), F.count("*").alias("all")).filter(
            (F.col("seeds") >= MIN_SEEDS) & (F.col("seeds") < F.col("all")))
        against = F.least(F.col("all") - F.col("seeds"), F.coalesce("ordinary", F.lit(0)))
        confident = seeded.join(ordinary, "context", "left").filter(
            F.col("seeds") >= MIN_CONFIDENCE * (F.col("seeds") + against))
        new = graph.filter(~F.col("known")).join(confident, ["kind", "context"], "left_semi").select(
            "kind", "value").distinct()
        accepted = write_table(new if accepted is None else accepted.union(new).distinct(), "identifiers")
        before, size = size, accepted.count()
        if size == before:
            break
    return accepted


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: the row as ``doc``, spans of the fixed patterns, and all spans."""
    found = write_table(search_texts(docs), "identifier-search")
    loose = found.select("row", F.explode("candidates").alias("c")).filter(~F.col("c.known")).select(
        "row", "c.kind", "c.value", F.struct("c.start", "c.kind", "c.stop").alias("span"))
    extra = loose.join(vouched(found), ["kind", "value"], "left_semi").groupBy("row").agg(
        F.collect_list("span").alias("extra"))
    spans = F.sort_array(F.concat("known", F.coalesce("extra", F.array().cast(SPANS))))
    return found.select("row", "doc", "known").join(extra, "row", "left").select(
        "doc", "known", spans.alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def number_of(kind: int, spans: Column) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def without(text: str, spans: list[dict]) -> str:
    """A text whose ``spans``, in order, are replaced by their kinds; of overlapping ones the first counts."""
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at:span["start"]], f"<{KINDS[span['kind']].upper()}>"]
        at = max(at, span["stop"])
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([without(t, s) if s else t for t, s in zip(texts.to_pylist(), spans.to_pylist())], pa.string())

    found = find_personal_data(docs)
    found = found.select("doc", "spans", clean(found["doc"]["text"], found["spans"]).alias("clean"))
    out = {c: found["doc"][c] for c in docs.columns} | {"text": found["clean"]}
    if "n_chars" in out:
        out["n_chars"] = F.when(F.size("spans") == 0, out["n_chars"]).otherwise(
            F.length("clean").cast(docs.schema["n_chars"].dataType))
    return found.select(*[value.alias(c) for c, value in out.items()])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, and where it stands."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [number_of(k, F.col("known")).alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc.doc_id", *counts, F.sha2(written(F.col("known")), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
