"""Quality rules: a table of thresholds compiled into one Spark projection.

Every text is measured once (words, symbols, stop words, lines, repeats) and each
rule of the table bounds one ratio of these measures.  Everything is a built-in
column expression, so the rules run inside the scan, without a shuffle.

Defined cases: a null text counts as empty; a text without words has ratios of 0 and
fails the base rule on length; repeated rows are judged alike; an empty table gives an
empty result; other columns of the input are neither read nor changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reckon.llm.columns import WORD_CHAR, let, text_or_empty, words
from reckon.sources.tables import read_table

WINDOW_WORDS = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Frequent function words of the languages the collection holds.
STOP_WORDS = {
    "en": "a and are as by for from in is it of on or that the this to was what with",
    "de": "auf aus das dem den der des die ein eine für ist mit nicht sich und von zu",
    "es": "con de del el en es la las los no para por que se un una",
    "fr": "avec dans de des du elle en est et la le les ou par pas pour que qui un une",
}


@dataclass(frozen=True)
class Rule:
    """A text passes when ``part / whole`` lies between ``low`` and ``high``."""

    part: str
    whole: str
    low: float = 0.0
    high: float = float("inf")


RULES = (
    Rule("word_chars", "n_words", low=3.0, high=10.0),
    Rule("n_symbols", "n_words", high=0.1),
    Rule("n_stop_words", "n_words", low=0.02),
    Rule("n_dup_lines", "n_lines", high=0.3),
)


def repeated_window_words(w: Column, size: int = WINDOW_WORDS) -> Column:
    """How many words of ``w`` lie in a window of ``size`` words that occurs twice or more.

    Each window becomes one number: a hash in the high bits, its position in the low bits.
    After sorting, equal windows are neighbours; equal hashes are confirmed on the words.
    """
    n = F.size(w)

    def count(span: Column) -> Column:
        keys = F.transform(w, lambda x, i: F.xxhash64(
            x, *[F.get(w, i + k) for k in range(1, size)]).bitwiseAND(-span).bitwiseOR(i.cast("long")))

        def position(key: Column) -> Column:
            return key.bitwiseAND(span - 1).cast("int")

        def same(key: Column, other: Column) -> Column:
            return F.coalesce(
                key.bitwiseXOR(other).between(0, span - 1)
                & (F.slice(w, position(key) + 1, size) == F.slice(w, position(other) + 1, size)),
                F.lit(False))

        repeated = let(F.sort_array(F.slice(keys, 1, F.greatest(n - (size - 1), F.lit(0)))),
                       lambda s: F.transform(
                           F.filter(s, lambda k, j: same(k, F.get(s, j - 1)) | same(k, F.get(s, j + 1))),
                           position))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("stop"))
        return F.aggregate(
            F.sort_array(repeated), start,
            lambda a, i: F.struct((a["n"] + size - F.greatest(a["stop"] - i, F.lit(0))).alias("n"),
                                  (i + size).alias("stop")),
            lambda a: a["n"])

    return let(F.pow(F.lit(2), F.length(F.bin(n))).cast("long"), count)


def measures(text: Column) -> Column:
    """All measures of a text as one struct of longs."""
    text = text_or_empty(text)
    stop_words = sorted({x for line in STOP_WORDS.values() for x in line.split()})

    def of_words(w: Column, lines: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_window_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: x.isin(stop_words))).cast("long").alias("n_stop_words"),
            F.size(lines).cast("long").alias("n_lines"))

    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD_CHAR))
    return let(lines, lambda x: let(words(text), lambda w: of_words(w, x)))


def base_failed(m: Column) -> Column:
    """Too short, or mostly made of repeated word windows."""
    return (m["n_words"] < MIN_WORDS) | (
        100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def passes(m: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether the measures keep within every rule of the table and the base rule."""
    verdict = ~base_failed(m)
    for rule in rules:
        ratio = m[rule.part] / F.greatest(m[rule.whole], F.lit(1))
        verdict = verdict & (ratio >= rule.low) & (ratio <= rule.high)
    return verdict


def judge_texts(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures and verdict of every document: one row per row of ``docs``."""
    m = F.col("m")
    return docs.select("doc_id", measures(F.col("text")).alias("m")).select(
        "doc_id", "m.*", base_failed(m).alias("base_failed"), passes(m, rules).alias("kept"))


def keep_good_texts(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    return docs.filter(let(measures(docs["text"]), lambda m: passes(m, rules)))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol, line and repetition measures of every document, and whether it is kept."""
    return judge_texts(read_table(spark, data_dir, "documents"))
