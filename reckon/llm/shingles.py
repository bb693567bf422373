"""Hashed word shingles of many texts at once.

A text's words are hashed straight from its UTF-8 bytes, five neighbours make one shingle, and
a document is the set of its shingles.  All steps are array operations over about a megabyte
of text.  A shingle is a 48-bit number, so two different shingles of a pair of documents are
taken for equal about once in a thousand million pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
TOKEN_BITS = 48
PIECE_BYTES = 1 << 20    # of text are hashed together
PIECE_DOCS = 1 << (64 - TOKEN_BITS)

_GAP = np.isin(np.arange(256), [32, *range(9, 14)])
_FACTOR = 0x9E3779B97F4A7C15
_random = np.random.default_rng(1)
_CODE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_CODE[65:91] = _CODE[97:123]     # A-Z count as a-z
_PLACE = _random.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of every number over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_upto(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the factor and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_FACTOR, pow(_FACTOR, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def word_places(data: np.ndarray, bounds: np.ndarray, gap: np.ndarray = _GAP) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end; ``gap`` tells for each byte whether it separates words, as ``bounds`` do."""
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = ~gap[data]
    starts = np.flatnonzero(word[1:-1] & (~word[:-2] | edge[:-1]))
    return starts, np.flatnonzero(word[1:-1] & (~word[2:] | edge[1:])) + 1


def hashed_places(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes between each start and end."""
    n = len(data)
    power, inverse = _powers_upto(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODE[data] * power[:n], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def hashed_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the number of words before each of the ``bounds``."""
    starts, ends = word_places(data, bounds)
    return hashed_places(data, starts, ends), np.searchsorted(starts, bounds)


@dataclass
class Sets:
    """Shingle sets of some documents: tokens in order of document, then token."""

    rows: slice              # the documents' rows in their batch
    tokens: np.ndarray
    owner: np.ndarray        # document of each token, from 0
    sizes: np.ndarray        # tokens of each document

    def fingerprints(self) -> np.ndarray:
        """One number for each set; equal sets have equal ones."""
        sums = np.zeros(len(self.tokens) + 1, np.uint64)
        np.cumsum(mixed(self.tokens + np.uint64(_FACTOR)), out=sums[1:])
        ends = np.cumsum(self.sizes)
        return mixed(sums[ends] - sums[ends - self.sizes] + self.sizes.astype(np.uint64)).view(np.int64)


def _sets(data: np.ndarray, bounds: np.ndarray, rows: slice) -> Sets:
    words, first = hashed_words(data, bounds)
    counts = np.diff(first)
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    tokens = np.zeros(n, np.uint64)
    for k, factor in enumerate(_PLACE):
        tokens += words[k:k + n] * factor
    owner = np.repeat(np.arange(len(counts)), counts)
    whole = owner[:n] == owner[SHINGLE_WORDS - 1:]
    tokens, owner = tokens[whole], owner[:n][whole]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))     # their words are one shingle
    single = [(words[first[d]:first[d + 1]] * _PLACE[:counts[d]]).sum() + np.uint64(counts[d]) for d in short]
    tokens = np.concatenate([tokens, np.array(single, np.uint64)])
    owner = np.concatenate([owner, short]).astype(np.uint64)
    shift = np.uint64(TOKEN_BITS)
    keys = np.sort((owner << shift) | (mixed(tokens) >> np.uint64(64 - TOKEN_BITS)))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    owner = (keys >> shift).astype(np.int64)
    return Sets(rows, keys & np.uint64((1 << TOKEN_BITS) - 1), owner, np.bincount(owner, minlength=len(counts)))


def text_pieces(texts: pa.Array, piece_bytes: int, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, slice]]:
    """A column of texts in pieces of whole texts: their bytes, where each begins and ends, and their rows.

    A piece has ``piece_bytes`` and ``most`` texts at most, or a single longer one; a null text is empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, int)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + piece_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), row + most, len(texts))
        yield data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row], slice(row, stop)
        row = stop


def shingle_sets(texts: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[Sets]:
    """The shingle sets of a column of texts, ``piece_bytes`` at a time; a null text's is empty."""
    for piece in text_pieces(texts, piece_bytes, PIECE_DOCS):
        yield _sets(*piece)
