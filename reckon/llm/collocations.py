"""Phrase collocations: which words stand together more often than apart, for each language.

Phrases of two, three and four words are counted one length after another.  A phrase can only be
frequent if its parts are, so each pass counts those whose two parts of one word less may be:
a table of bits, of the same size for any corpus, holds what the last pass found.

A task counts in a trie: nodes by word id at the top, hash containers of the remaining words
below, which burst into a node when they grow too large.  When the trie is full, whole subtrees
leave it as sorted runs, cut up by the first two words of a phrase.  The runs of each part are
merged, which gives exact counts.

Defined cases: a null text counts as empty, and a null language as ``und``; repeated rows count as
often as they occur; an empty table gives an empty result; other columns are ignored.  Words are
known by 64-bit hashes, so among a thousand million different ones two are mixed up with a chance of
three in a hundred.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from reckon.llm.shingles import hashed_places, mixed, text_pieces, word_places
from reckon.session import temporary_tables, write_table
from reckon.sources.tables import read_table

LEAST = 30                   # occurrences of a phrase worth a look
LONGEST = 4                  # words
INSIDE_PERCENT = 80          # of a phrase's occurrences within a longer one make it a mere part of that
SCALE = 2_000_000
TOP = 2000                   # phrases in the report of a language

PIECE_BYTES, PIECE_TEXTS = 2 << 20, 1 << 20      # of text are read together
TRIE_PHRASES = 1 << 19       # are counted in memory,
CONTAINER_PHRASES = 1 << 12  # and so many in a container that may burst
PART_WORDS = 2 << 20         # of text for each part that runs are merged in
MARK_BITS, SLAB_BITS = 27, 18        # size of the table of frequent phrases, and of a slab of it
SHARES = 64                  # a language's phrases are ranked in so many shares first

_BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
_GAP = _BREAK | np.isin(np.arange(256), [32, 9])
_FACTORS = np.random.default_rng(2).integers(1, 1 << 63, LONGEST + 1, dtype=np.uint64) | np.uint64(1)


def phrase_ids(words: np.ndarray) -> np.ndarray:
    """One number for each row of word ids; that of a single word is its own id."""
    n = words.shape[1]
    return words[:, 0] if n == 1 else mixed((words * _FACTORS[:n]).sum(axis=1, dtype=np.uint64) + np.uint64(n))


def read_words(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """Of each piece of a batch: its bytes, and of every word the place, the row, the segment and the id.

    Words of different languages have different ids.  Phrases don't leave their segment.
    """
    langs = batch.column("lang_id").to_numpy().view(np.uint64)
    for data, bounds, rows in text_pieces(batch.column("text"), PIECE_BYTES, PIECE_TEXTS):
        starts, ends = word_places(data, bounds, _GAP)
        row = np.searchsorted(bounds, starts, side="right") - 1
        segment = np.cumsum(_BREAK[data])[starts] + row if len(data) else row
        yield data, starts, ends, row + rows.start, segment, mixed(hashed_places(data, starts, ends) ^ langs[rows][row])


def count_words(docs: DataFrame) -> DataFrame:
    """``id``, ``lang``, ``word`` and ``n`` of every word; ``docs`` has ``lang``, ``lang_id`` and ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, starts, ends, row, _, ids in read_words(batch):
                found, first, n = np.unique(ids, return_index=True, return_counts=True)
                text = data.tobytes()
                words = [text[a:b].lower() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                yield pa.record_batch({"id": found.view(np.int64), "lang": batch.column("lang").take(pa.array(row[first])),
                                       "word": pa.array(words, pa.binary()).cast(pa.string()), "n": n})

    return docs.mapInArrow(count, "id long, lang string, word string, n long").groupBy(
        "id", "lang", "word").agg(F.sum("n").alias("n"))


def marks(phrases: DataFrame) -> np.ndarray:
    """A table of bits in which the ``id`` of every phrase is marked by its upper bits."""

    def mark(slots: pa.Table) -> pa.Table:
        slots = slots["slot"].to_numpy()
        slab = np.zeros(1 << SLAB_BITS, bool)
        slab[slots & ((1 << SLAB_BITS) - 1)] = True
        return pa.table({"slab": [int(slots[0]) >> SLAB_BITS], "bits": [np.packbits(slab, bitorder="little").tobytes()]})

    slots = phrases.select(F.shiftrightunsigned("id", 64 - MARK_BITS).alias("slot")).distinct()
    table = np.zeros((1 << (MARK_BITS - SLAB_BITS), 1 << (SLAB_BITS - 3)), np.uint8)
    # As many rows as there are slabs, at most: sixteen megabytes in all.
    for slab, bits in slots.groupBy(F.shiftright("slot", SLAB_BITS)).applyInArrow(mark, "slab long, bits binary").collect():
        table[slab] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def marked(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    slots = ids >> np.uint64(64 - MARK_BITS)
    return (table[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class HatTrie:
    """Counts phrases, given as rows of word ids: a word trie over hash containers of packed endings."""

    def __init__(self, words: int):
        self.words, self.size = words, 0
        self.root: Counter | dict = Counter()

    def add(self, phrases: np.ndarray) -> None:
        self.root = self._add(self.root, phrases[np.lexsort(phrases.T[::-1])], 0)

    def _add(self, node: Counter | dict, phrases: np.ndarray, depth: int) -> Counter | dict:
        if isinstance(node, Counter):
            self._count(node, self._packed(phrases, depth))
            return self._burst(node) if len(node) > CONTAINER_PHRASES and depth < self.words - 1 else node
        edges = [0, *(np.flatnonzero(phrases[1:, depth] != phrases[:-1, depth]) + 1).tolist(), len(phrases)]
        # The containers just above the last word never burst, so their keys are packed together.
        packed = self._packed(phrases, depth + 1) if depth == self.words - 2 else None
        for a, b, word in zip(edges, edges[1:], phrases[edges[:-1], depth].tolist()):
            child = node.get(word)
            if child is None:
                child = node[word] = Counter()
            if packed:
                self._count(child, packed[a:b])
            else:
                node[word] = self._add(child, phrases[a:b], depth + 1)
        return node

    def _count(self, container: Counter, endings: list[bytes]) -> None:
        self.size -= len(container)
        container.update(endings)
        self.size += len(container)

    def _burst(self, container: Counter) -> dict:
        """A node with a container for each next word, in place of one container."""
        endings = np.frombuffer(b"".join(container), np.uint64).reshape(len(container), -1)
        node: dict = {}
        for word, ending, n in zip(endings[:, 0].tolist(), self._packed(endings, 1), container.values()):
            node.setdefault(word, Counter())[ending] = n
        return node

    @staticmethod
    def _packed(phrases: np.ndarray, depth: int) -> list[bytes]:
        endings = np.ascontiguousarray(phrases[:, depth:])
        return endings.view(f"V{8 * endings.shape[1]}").ravel().tolist() if len(endings) else []

    def containers(self, node: Counter | dict, path: tuple[int, ...] = ()) -> list[tuple[tuple[int, ...], Counter]]:
        """All containers of a subtree, with the words that lead to them."""
        if isinstance(node, Counter):
            return [(path, node)]
        return [found for word, child in node.items() for found in self.containers(child, (*path, word))]

    def spill(self, keep: int) -> tuple[np.ndarray, np.ndarray]:
        """Take out whole subtrees, the newest first, until ``keep`` phrases are left: phrases and counts."""
        taken = []
        while self.size > keep:
            if isinstance(self.root, Counter):
                subtree, self.root = [((), self.root)], Counter()
            else:
                word, child = self.root.popitem()
                subtree = self.containers(child, (word,))
            self.size -= sum([len(c) for _, c in subtree])
            taken += subtree
        phrases, counts = [np.zeros((0, self.words), np.uint64)], [np.zeros(0, np.int64)]
        for depth in {len(path) for path, _ in taken}:
            paths, containers = zip(*[found for found in taken if len(found[0]) == depth])
            paths = np.fromiter(chain.from_iterable(paths), np.uint64, depth * len(paths)).reshape(len(paths), depth)
            beginnings = np.repeat(paths, list(map(len, containers)), axis=0)
            endings = np.frombuffer(b"".join(chain.from_iterable(containers)), np.uint64).reshape(len(beginnings), -1)
            phrases.append(np.hstack([beginnings, endings]))
            counts.append(np.fromiter(chain.from_iterable(c.values() for c in containers), np.int64, len(beginnings)))
        return np.concatenate(phrases), np.concatenate(counts)


def sorted_runs(phrases: np.ndarray, counts: np.ndarray, parts: int) -> pa.RecordBatch:
    """One run of phrases for each part that their first two words fall into."""
    part = (phrase_ids(phrases[:, :2]) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((*phrases.T[::-1], part))
    phrases, counts, part = phrases[order], counts[order], part[order]
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)] if len(part) else [0]
    return pa.record_batch({
        "part": part[edges[:-1]], "phrases": pa.array([phrases[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
        "counts": pa.array([counts[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())})


def count_phrases(docs: DataFrame, words: int, parts: int, frequent: np.ndarray) -> DataFrame:
    """Frequent phrases of so many words: ``id``, ``words``, count ``a``, and the ids of both sides of every cut.

    ``frequent`` marks the phrases of one word less.
    """
    known = docs.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = HatTrie(words)
        for batch in batches:
            for *_, segment, ids in read_words(batch):
                shorter = np.lib.stride_tricks.sliding_window_view(ids, words - 1) if len(ids) >= words else np.zeros((1, words - 1), np.uint64)
                often = marked(known.value, phrase_ids(shorter))
                at = np.flatnonzero(often[:-1] & often[1:] & (segment[:len(often) - 1] == segment[words - 1:]) if len(ids) >= words else [])
                trie.add(ids[at[:, None] + np.arange(words)])
                if trie.size > TRIE_PHRASES:
                    yield sorted_runs(*trie.spill(TRIE_PHRASES // 2), parts)
        yield sorted_runs(*trie.spill(0), parts)

    def merge(runs: pa.Table) -> pa.Table:
        phrases = np.frombuffer(b"".join(runs["phrases"].to_pylist()), np.uint64).reshape(-1, words)
        counts = np.frombuffer(b"".join(runs["counts"].to_pylist()), np.int64)
        order = np.lexsort(phrases.T[::-1])
        phrases = phrases[order]
        first = np.flatnonzero(np.concatenate([[True], (phrases[1:] != phrases[:-1]).any(axis=1)]))
        total = np.add.reduceat(counts[order], first)
        phrases, total = phrases[first][total >= LEAST], total[total >= LEAST]
        cuts = range(1, words)
        lists = {"words": phrases, "lefts": np.stack([phrase_ids(phrases[:, :k]) for k in cuts], 1),
                 "rights": np.stack([phrase_ids(phrases[:, k:]) for k in cuts], 1)}
        return pa.table({"id": phrase_ids(phrases).view(np.int64), "a": total} | {
            name: pa.FixedSizeListArray.from_arrays(ids.view(np.int64).ravel(), ids.shape[1]).cast(pa.list_(pa.int64()))
            for name, ids in lists.items()})

    runs = docs.select("lang_id", "text").mapInArrow(count, "part long, phrases binary, counts binary")
    return write_table(runs.groupBy("part").applyInArrow(
        merge, "id long, a long, words array<long>, lefts array<long>, rights array<long>"), "phrases")


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` that aren't mere parts of longer ones, with ``score``, ``l`` and ``r`` of their weakest cut."""
    cuts = phrases.select("id", "a", F.posexplode(F.arrays_zip("lefts", "rights")).alias("k", "cut"))
    sides = cuts.join(counts.select(F.col("id").alias("left"), F.col("n").alias("l")), F.col("cut.lefts") == F.col("left")).join(
        counts.select(F.col("id").alias("right"), F.col("n").alias("r")), F.col("cut.rights") == F.col("right"))
    whole = lambda column: F.col(column).cast("decimal(19,0)")
    score = F.floor(F.lit(SCALE).cast("decimal(7,0)") * whole("a") / (whole("l") + whole("r"))).cast("long")
    weakest = sides.withColumn("score", score).groupBy("id").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # A phrase inside a much longer one is also inside one that has a single word more.
    longer = phrases.filter(F.size("words") > 2).select(
        F.explode(F.array(F.element_at("lefts", -1), F.col("rights")[0])).alias("id"), "a").groupBy("id").agg(F.max("a").alias("longer"))
    kept = phrases.select("id", "words", "a").join(longer, "id", "left").filter(
        F.col("longer").isNull() | (100 * whole("longer") < INSIDE_PERCENT * whole("a")))
    return kept.join(weakest, "id").select("id", "words", "a", "cut.l", "cut.r", "cut.score")


def spelled(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrases`` with their ``lang`` and the ``phrase`` as text."""
    parts = phrases.select("id", F.posexplode("words").alias("at", "word_id")).join(
        words.select(F.col("id").alias("word_id"), "lang", "word"), "word_id")
    texts = parts.groupBy("id").agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("parts"))
    return phrases.join(texts.select("id", "lang", F.array_join("parts.word", " ").alias("phrase")), "id")


def strongest(phrases: DataFrame, top: int) -> DataFrame:
    """The ``top`` phrases of each language with their ``rank``; a large language is ranked in shares first."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.row_number().over(Window.partitionBy("lang", F.pmod("id", F.lit(SHARES))).orderBy(*order))
    best = phrases.withColumn("rank", share).filter(F.col("rank") <= top)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)


def collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The strongest collocations of every language; ``docs`` has ``lang`` and ``text``."""
    with temporary_tables(docs.sparkSession):
        docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").withColumn("lang_id", F.xxhash64("lang"))
        words = write_table(count_words(docs), "words")
        totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
        all_words = words.agg(F.sum("n")).first()[0] or 0
        words = words.filter(F.col("n") >= LEAST)
        found, shorter = [], words
        for length in range(2, LONGEST + 1):
            shorter = count_phrases(docs, length, 1 + all_words // PART_WORDS, marks(shorter))
            found.append(shorter)
        phrases = found[0].unionByName(found[1]).unionByName(found[2])
        counts = words.select("id", "n").unionByName(phrases.select("id", F.col("a").alias("n")))
        best = strongest(spelled(scored(phrases, counts), words), top)
        return write_table(best.join(totals, "lang").select(
            "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"),
            "collocations", keep=True)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
