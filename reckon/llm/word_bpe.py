"""Byte-pair encoding with word ends: texts to token ids and back.

A text is brought to its normal form, cut into words, and every word is merged by itself.  A
short word is a row of parts with the rank of the merge across each boundary between them: the
lowest rank is looked for, its boundary deleted, and the two ranks beside it are refreshed.
Long words take the same steps in the same order, with the ranks in a heap.

Vocabularies are JSON files of the ``tokenizers`` library with this recipe: NFC and lower case,
letters, single digits and other signs apart, byte-level characters, an end-of-word suffix.

Defined cases: a null text counts as empty and has no ids; a control token in a text is one id;
white space isn't kept; ids that the vocabulary lacks are left out when decoding; rows are
encoded one by one, so repeated rows, empty tables and other columns make no difference.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reckon.llm.columns import text_or_empty
from reckon.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
ID_BYTES = 4
SHORT_WORD = 64              # bytes; longer words are merged by heap and not remembered
REMEMBERED_WORDS = 1 << 18
NEVER = 1 << 62              # rank of two parts that don't merge


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte: itself if it is visible, else one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordBpe(dict):
    """Remembers the ids of short words, as bytes; ``self[word]`` merges an unseen one."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            recipe = json.load(file)
        model = recipe["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        controls = {t["content"]: t["id"] for t in recipe["added_tokens"]}
        self.tokens = {i: token for token, i in (vocabulary | controls).items()}
        self.controls = {text: i.to_bytes(ID_BYTES, "little") for text, i in controls.items()}
        self.control = regex.compile("(" + "|".join(map(regex.escape, sorted(controls, key=len, reverse=True))) + ")")
        self.words = regex.compile(recipe["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        characters = byte_characters()
        self.inner = [vocabulary[characters[b]] for b in range(256)]
        self.last = [vocabulary[characters[b] + suffix] for b in range(256)]
        # The rank of a merge by the ids of both parts, and the id that each merge makes.
        self.size = max(self.tokens) + 1
        self.ranks = {vocabulary[a] * self.size + vocabulary[b]: rank for rank, (a, b) in enumerate(model["merges"])}
        self.made = [vocabulary[a + b] for a, b in model["merges"]]

    def __missing__(self, word: str) -> bytes:
        data = word.encode()
        parts = [self.inner[b] for b in data]
        parts[-1] = self.last[data[-1]]
        if len(parts) > SHORT_WORD:
            return array("I", self.merged_by_heap(parts)).tobytes()
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = array("I", self.merged(parts)).tobytes()
        return ids

    def merged(self, parts: list[int]) -> list[int]:
        """The parts that are left when no two neighbours merge any more, by scanning a row of ranks."""
        size, rank = self.size, self.ranks.get
        ranks = [rank(a * size + b, NEVER) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) != NEVER:
            at = ranks.index(least)
            parts[at] = self.made[least]
            del parts[at + 1], ranks[at]        # the boundary between the two parts
            if at:
                ranks[at - 1] = rank(parts[at - 1] * size + parts[at], NEVER)
            if at < len(ranks):
                ranks[at] = rank(parts[at] * size + parts[at + 1], NEVER)
        return parts

    def merged_by_heap(self, parts: list[int]) -> list[int]:
        """The same parts in time that grows with the length, not with its square."""
        size, rank, end = self.size, self.ranks.get, len(parts)
        before, after = list(range(-1, end)), list(range(1, end + 1))
        ranks = [rank(a * size + b, NEVER) for a, b in zip(parts, parts[1:])] + [NEVER]      # with the part behind
        waiting = [(r, at) for at, r in enumerate(ranks) if r != NEVER]
        heapq.heapify(waiting)
        while waiting:
            least, at = heapq.heappop(waiting)
            if ranks[at] != least:
                continue        # merged, or its neighbour has changed since
            gone = after[at]
            parts[at], parts[gone], ranks[gone] = self.made[least], None, NEVER
            after[at] = after[gone]
            before[after[at]] = at
            for i in (before[at], at):
                if i >= 0:
                    ranks[i] = rank(parts[i] * size + parts[after[i]], NEVER) if after[i] < end else NEVER
                    if ranks[i] != NEVER:
                        heapq.heappush(waiting, (ranks[i], i))
        return [p for p in parts if p is not None]

    def encode(self, text: str) -> bytes:
        """The ids of a text, each as four bytes, lowest first."""
        out = []
        for piece in self.control.split(text) if self.controls else [text]:
            if piece in self.controls:
                out.append(self.controls[piece])
            elif piece:
                # Letter by letter: a capital sigma is the same small letter everywhere.
                piece = normalize("NFC", piece).replace("Σ", "σ").lower()
                out += map(self.__getitem__, self.words.findall(piece))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, with a space between them."""
        return " ".join(filter(None, map(self.tokens.get, np.frombuffer(ids, "<u4").tolist())))


@lru_cache(maxsize=1)
def load(path: str) -> WordBpe:
    """The encoder of a vocabulary file, made once in each Python worker."""
    return WordBpe(path)


def encoded(text: Column, vocabulary: str) -> Column:
    """Token ids of a column of texts: a binary of four bytes for each id, lowest first."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(map(load(vocabulary).encode, texts.to_pylist()), pa.binary())

    return encode(text_or_empty(text))


def decoded(ids: Column, vocabulary: str) -> Column:
    """The texts that a column of token ids stands for; null for null."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            yield pa.array((None if r is None else load(vocabulary).decode(r) for r in rows.to_pylist()), pa.string())

    return decode(ids)


def round_trip(text: Column, vocabulary: str) -> Column:
    """``ids`` of a text and the text ``decoded`` from them, made by one Python worker."""

    @F.arrow_udf("ids binary, decoded string")
    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            ids = pa.array((load(vocabulary).encode(t.as_py()) for t in texts), pa.binary())
            decoded = pa.array((load(vocabulary).decode(i.as_py()) for i in ids), pa.string())
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return convert(text_or_empty(text))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens, and digests of both results."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = read_table(spark, data_dir, "documents").select("doc_id", round_trip(F.col("text"), vocabulary).alias("t"))
    return docs.select(
        "doc_id", (F.octet_length("t.ids") / ID_BYTES).cast("long").alias("n_tokens"), F.sha2("t.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("t.decoded").cast("binary"), 256).alias("decoded_sha256"))
