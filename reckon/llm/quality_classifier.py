"""Quality classifier: positive-unlabelled learning of what good text looks like.

Only texts marked good are trusted; all others are unlabelled.  A small network over
features of the whole text minimises the non-negative unbiased risk: the positive part
weighted by the class prior, plus the unlabelled part less the positives it must hold, cut
off at zero.  The prior is the share of good texts among the labelled documents of the
training folds; labels of documents that aren't in the table say nothing about it.  It is
lowered by three standard errors: a prior that is too high reaches the cut-off before all bad
texts are learned.

The fit takes at most ``SAMPLE_ROWS`` rows of each kind, chosen by a hash of the id; every
document is scored.

Defined cases: a null or empty text has features of 0 and is scored like any other;
repeated rows get equal scores; without a trusted text every score is the prior; an empty
table gives an empty result; other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reckon.sources.tables import read_table

SAMPLE_ROWS = 10_000     # bound on trusted and on unlabelled texts of the fit, each
FOLDS = 5                # the documents of fold 0 are held out
KEEP_FROM = 0.3          # scores from here on count as good
HIDDEN, STEPS, RATE, DECAY = 16, 1500, 0.01, 1e-4

# Groups of bytes whose share of the text is a feature.
BYTE_GROUPS = (b" ", b"\n", b".", b",", b"!", b"?", b"|", b"#*$%&<>", b"()[]{}=\"'_/\\;:@~^`+-",
               b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"aeiou", b"bcdfghjklmnpqrstvwxyz")


def text_features(text: str) -> list[float]:
    """Shares of byte groups, word shape and repetition, measured on the whole text."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    counts = np.bincount(data, minlength=256)
    n = max(1, len(data))
    shares = [counts[list(group)].sum() / n for group in BYTE_GROUPS]
    words = text.split()
    many = max(1, len(words))
    lines = [x for x in text.split("\n") if x]
    return [np.sqrt(s) for s in shares] + [
        np.log1p(many) / 10, np.log1p(n / many),
        sum(a == b for a, b in zip(words, words[1:])) / many,
        len(set(words)) / many ** 0.8, 1 - len(set(lines)) / max(1, len(lines))]


@dataclass(frozen=True)
class Model:
    """One hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """The chance, from 0 to 1, that each text is good."""
        if not self.weights:
            return np.full(len(features), self.prior)
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        w1, b1, w2, b2 = self.weights
        return 1 / (1 + np.exp(-np.clip(np.tanh(x @ w1 + b1) @ w2 + b2, -30, 30)))[:, 0]


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> Model:
    """Minimise the non-negative risk by full-batch Adam steps."""
    every = np.vstack([positive, unlabelled]) if len(positive) else unlabelled
    if not len(positive) or not len(unlabelled):
        return Model(np.zeros(1), np.ones(1), (), prior)
    mean, scale = every.mean(0), every.std(0) + 1e-3
    p, u = (np.clip((x - mean) / scale, -8, 8) for x in (positive, unlabelled))
    rng = np.random.default_rng(0)
    weights = [rng.normal(0, 0.3, (p.shape[1], HIDDEN)), np.zeros(HIDDEN),
               rng.normal(0, 0.3, (HIDDEN, 1)), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]

    def forward(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(x @ weights[0] + weights[1])
        out = np.clip(hidden @ weights[2] + weights[3], -30, 30)
        return hidden, 1 / (1 + np.exp(-out))

    def gradient(x: np.ndarray, hidden: np.ndarray, at_out: np.ndarray) -> list[np.ndarray]:
        back = at_out @ weights[2].T * (1 - hidden ** 2)
        return [x.T @ back, back.sum(0), hidden.T @ at_out, at_out.sum(0)]

    for step in range(1, STEPS + 1):
        hidden_p, good_p = forward(p)
        hidden_u, good_u = forward(u)
        # Logistic loss: -log(score) for good, -log(1 - score) for bad.
        negative = -np.log1p(-good_u + 1e-12).mean() + prior * np.log1p(-good_p + 1e-12).mean()
        from_p, from_u = -prior * good_p / len(p), good_u / len(u)
        if negative >= 0:
            grads = [a + b for a, b in zip(
                gradient(p, hidden_p, from_p - prior * (1 - good_p) / len(p)), gradient(u, hidden_u, from_u))]
        else:   # below zero it has overfitted: step back along the negative part alone
            grads = [-(a + b) for a, b in zip(gradient(p, hidden_p, from_p), gradient(u, hidden_u, from_u))]
        for k, g in enumerate(grads):
            g = g + DECAY * weights[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            weights[k] = weights[k] - RATE * (first[k] / (1 - 0.9 ** step)) / (
                np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return Model(mean, scale, tuple(weights), prior)


def fold(doc_id: Column) -> Column:
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(FOLDS))


def _bounded(rows: DataFrame, size: int) -> DataFrame:
    """The ``size`` ids with the smallest hashes."""
    return rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def _features(docs: DataFrame, ids: DataFrame) -> np.ndarray:
    """Features of the sampled texts; the id list is bounded, so it is broadcast."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [text_features(t or "") for t in batch["text"]]})

    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi").select("text")
    return np.array([r["x"] for r in rows.mapInPandas(measure, "x array<double>").collect()])


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on the training folds of ``docs`` and their ``labels`` (``doc_id`` and ``quality`` 0 or 1)."""
    seen = labels.filter((fold(F.col("doc_id")) != 0) & F.col("quality").isNotNull()).join(
        docs.select("doc_id"), "doc_id", "left_semi")
    share, known = seen.agg(F.avg(F.col("quality").cast("double")), F.count("*")).first()
    share = 0.5 if share is None else share
    error = (share * (1 - share) / max(1, min(known, SAMPLE_ROWS))) ** 0.5
    prior = min(0.99, max(0.01, share - 3 * error))
    positive = _features(docs, _bounded(seen.filter("quality = 1"), SAMPLE_ROWS))
    unlabelled = _features(docs, _bounded(docs.filter(fold(F.col("doc_id")) != 0), SAMPLE_ROWS))
    return fit(positive, unlabelled, prior)


def quality(model: Model, text: Column) -> Column:
    """The model's score of a text column."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_features(t or "") for t in texts])))

    return scores(text)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``."""
    return docs.select("doc_id", quality(model, docs["text"]).alias("score"))


def keep_good_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores ``KEEP_FROM`` or more, with all their columns."""
    return docs.filter(quality(train(docs, labels), docs["text"]) >= KEEP_FROM)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score of every document, learned from the labelled ones outside fold 0."""
    docs = read_table(spark, data_dir, "documents")
    scores = score(docs, train(docs, read_table(spark, data_dir, "labels")))
    return scores.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score",
                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
