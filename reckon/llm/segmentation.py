"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary.

The pieces that match a text form a lattice.  A forward Viterbi pass gives the best score up
to every position; these scores are exact heuristics for an A* search backward from the end,
which pops complete segmentations in order of score.  No piece crosses the edge of a word, so
the lattice falls into words: each distinct word is solved once per task, and the best
segmentations of a text combine those of the words where a change costs least.

Scores are sums of piece scores.  A character outside the vocabulary is spelt in bytes and
scores ten less than the worst piece.

Defined cases: a null text counts as empty and has one empty segmentation; texts with fewer
than N segmentations return all of them; ties go to the segmentation that changes earlier
words; repeated rows are segmented alike; an empty table gives an empty result; other columns
of the input are ignored.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from reckon.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
BEST = 3
KNOWN_WORDS = 600_000    # words in use whose result a task remembers, and as many older ones
ROWS_AT_ONCE = 500       # texts whose ids are held before they are handed on
SPACE = "▁"         # stands for a space in the vocabulary

INFINITE = float("inf")


def pack_ids(ids: list[int]) -> bytes:
    """Ids as they are stored: four bytes each."""
    return np.array(ids, "<u4").tobytes()


class Pieces:
    """A vocabulary with the lattice searches over it."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        normal = [i for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.pieces = {model.id_to_piece(i): (model.get_score(i), pack_ids([i])) for i in normal}
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i
                         for i in range(model.get_piece_size()) if model.is_byte(i)}
        self.unknown_id = model.unk_id()
        self.longest = max(map(len, self.pieces))
        # Every beginning of a piece, with nothing where it's no piece itself.
        self.begun = {p[:n]: () for p in self.pieces for n in range(1, len(p))} | self.pieces
        self.spelt_score = min(s for s, _ in self.pieces.values()) - 10
        # What every id spells, one after another, with each one's length and place there.
        spelling = {i: model.id_to_piece(i).replace(SPACE, " ").encode() for i in normal}
        spelling |= {i: bytes([b]) for b, i in self.byte_ids.items()}
        spelt = [spelling.get(i, b"") for i in range(model.get_piece_size())]
        self.letters = np.frombuffer(b"".join(spelt), np.uint8)
        self.lengths = np.array([len(s) for s in spelt], np.int32)
        self.places = np.cumsum(self.lengths, dtype=np.int32) - self.lengths
        # Where a space may start a piece but never follow a letter in one, words are apart.
        apart = not any(SPACE in p.lstrip(SPACE) for p in self.pieces)
        self.word = re.compile(rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n" if apart else r"(?s).+")
        self.known: dict[str, tuple[bytes, float, float]] = {}
        self.older: dict[str, tuple[bytes, float, float]] = {}     # words in use move back to ``known``
        self.alternatives = lru_cache(50_000)(self._alternatives)

    def spelt(self, char: str) -> tuple[float, bytes]:
        """Score and ids of a character that is no piece."""
        return self.spelt_score, pack_ids([self.byte_ids.get(b, self.unknown_id) for b in char.encode()])

    def edges(self, word: str, end: int) -> list[tuple[int, float, bytes]]:
        """Pieces that end at a position: their start, score and ids."""
        found = [(start, self.pieces.get(word[start:end])) for start in range(max(0, end - self.longest), end)]
        found[-1] = end - 1, found[-1][1] or self.spelt(word[end - 1])
        return [(start, *hit) for start, hit in found if hit]

    def forward(self, word: str) -> tuple[list[float], list[tuple], list[float]]:
        """Per position: the best score up to it, the edge it comes by, and what the next best loses."""
        n, begun = len(word), self.begun
        best, second, came = [0.0] + [-INFINITE] * n, [-INFINITE] * (n + 1), [()] * (n + 1)
        for start in range(n):
            so_far, end = best[start], start + 1
            hit = begun.get(word[start]) or self.spelt(word[start])
            while hit is not None:
                if hit:
                    total = so_far + hit[0]
                    if total > best[end]:
                        second[end], best[end], came[end] = best[end], total, (start, hit[1])
                    elif total > second[end]:
                        second[end] = total
                end += 1
                hit = begun.get(word[start:end]) if end <= n else None
        return best, came, [b - s for b, s in zip(best, second)]

    def solve(self, word: str) -> tuple[bytes, float, float]:
        """Ids and score of the best segmentation, and what the second best loses."""
        result = self.older.get(word)
        if not result:
            best, came, loss = self.forward(word)
            at, parts, least = len(word), [], INFINITE
            while at:
                if loss[at] < least:
                    least = loss[at]
                at, ids = came[at]
                parts.append(ids)
            parts.reverse()
            result = b"".join(parts), best[-1], least
        if len(self.known) >= KNOWN_WORDS:
            self.known, self.older = {}, self.known
        self.known[word] = result
        return result

    def _alternatives(self, word: str, n: int) -> list[tuple[float, bytes]]:
        """The ``n`` best segmentations of a word: loss against the best, and ids."""
        best, _, _ = self.forward(word)
        # Of equal totals the one nearest to the start comes first, so ties are not searched in breadth.
        # What follows a position is a chain of pieces that its alternatives share.
        queue, out, order = [(-best[-1], len(word), 0, 0.0, None)], [], 0
        while queue and len(out) < n:
            total, at, _, after, rest = heapq.heappop(queue)
            if at == 0:
                ids = []
                while rest:
                    piece, rest = rest
                    ids.append(piece)
                out.append((best[-1] + total, b"".join(ids)))
                continue
            for start, score, piece in self.edges(word, at):
                order += 1
                heapq.heappush(queue, (-(best[start] + score + after), start, order, score + after, (piece, rest)))
        return out

    def segment(self, text: str, n: int = BEST) -> list[tuple[float, np.ndarray]]:
        """The ``n`` best segmentations of a text: score and ids, best first."""
        words = self.word.findall(SPACE + text.replace(" ", SPACE)) if text else []
        known, solve = self.known, self.solve
        solved = [known.get(w) or solve(w) for w in words]
        best, scores, losses = zip(*solved) if solved else ((), (), ())
        score = sum(scores)
        # The n best differ from the best only in the n - 1 words that lose least.
        cheapest = heapq.nsmallest(n - 1, zip(losses, count()))
        ways = [(0.0, ())]
        for at in sorted(k for loss, k in cheapest if loss < INFINITE):
            options = self.alternatives(words[at], n)
            ways = heapq.nsmallest(n, ((lost + more, changes + ((at, k),) * (k > 0))
                                       for lost, changes in ways for k, (more, _) in enumerate(options)),
                                   key=lambda way: (way[0], way[1]))
        out = []
        for lost, changes in ways:
            parts = list(best)
            for at, k in changes:
                parts[at] = self.alternatives(words[at], n)[k][1]
            out.append((score - lost, np.frombuffer(b"".join(parts), "<u4")))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text that a sequence of ids spells."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths, dtype=np.int32)
        at = np.repeat(self.places[ids] - ends + lengths, lengths)
        at += np.arange(len(at), dtype=np.int32)
        return self.letters[at].tobytes()[1:].decode("utf-8", "replace")


@lru_cache(1)
def load_pieces(path: str) -> Pieces:
    """A vocabulary, kept with its solved words as long as the Python worker lives."""
    return Pieces(path)


def segment_texts(docs: DataFrame, model: str, n: int = BEST) -> DataFrame:
    """One row per document and rank: score, ids (four bytes each) and the text they decode to."""

    columns = {"doc_id": pa.int64(), "rank": pa.int32(), "score": pa.float64(), "n_pieces": pa.int64(),
               "ids": pa.binary(), "decoded": pa.string()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                rows = [(doc_id, rank, score, len(ids), ids.tobytes(), pieces.decode(ids))
                        for doc_id, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text")))
                        for rank, (score, ids) in enumerate(pieces.segment(text or "", n), 1)]
                yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows), columns.values())], list(columns))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        search, "doc_id long, rank int, score double, n_pieces long, ids binary, decoded string")


def text_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best segmentations of every document, with checksums of ids and decoded text."""
    found = segment_texts(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    return found.select("doc_id", "rank", "score", "n_pieces", F.crc32("ids").alias("ids_crc32"),
                        F.crc32(F.encode("decoded", "UTF-8")).alias("decoded_crc32"))
