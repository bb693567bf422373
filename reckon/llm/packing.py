"""Packing: all token ids laid end to end and cut into sequences of fixed length.

Documents are tokenised once, and their ids are written with the place of each document
among the ids of its own partition.  The totals per partition, summed up, turn that place
into a global offset; fixed windows over the offsets give the sequences, and a document that
crosses a window's edge yields one record per window.  Only the last sequence can be short.

Defined cases: a null text counts as empty and still yields its end id; repeated rows are
packed as often as they occur; the order of documents is that of the written partitions; an
empty table gives an empty result; other columns of the input are ignored.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from reckon.session import write_table
from reckon.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_ID = 0
ID_BYTES = 4
VOCABULARY = "byte_bpe_50k.tiktoken"
CONTROL_IDS = {"<|endoftext|>": 50256}     # the rank file holds no control strings
# How byte-level BPE vocabularies of this family cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# A run of white space this long overflows the stack of the rank-file encoder.
LONG_GAP = re.compile(r"\s{100000}")


def load_encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file; a control string in a text is one id."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=CONTROL_IDS)


def encoder(path: str) -> Callable[[str], list[int]]:
    """Encodes texts by a rank file, and those with very long gaps by the JSON file of the same name."""
    encoding = load_encoding(path)

    @lru_cache
    def slower() -> Tokenizer:
        return Tokenizer.from_file(os.path.splitext(path)[0] + ".json")

    def encode(text: str) -> list[int]:
        if len(text) >= 100_000 and LONG_GAP.search(text):
            return slower().encode(text, add_special_tokens=False).ids
        return encoding.encode(text, allowed_special="all")

    return encode


def tokenise(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Ids of every document, its length, its partition and the ids before it there."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded, part, before = encoder(vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [np.array(encoded(t or "") + [END_ID], dtype="<u4") for t in batch.column("text").to_pylist()]
            lengths = np.array([len(x) for x in ids], dtype="int64")
            ends = before + np.cumsum(lengths)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "ids": pa.array([x.tobytes() for x in ids], pa.binary()),
                "doc_tokens": lengths, "part": np.full(len(ids), part, "int32"), "place": ends - lengths})
            before = int(ends[-1]) if len(ends) else before

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids binary, doc_tokens long, part int, place long")


def pack(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence, and its ids."""
    tokens = write_table(tokenise(docs, vocabulary), "token-ids")
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # One row per written partition: sixteen bytes for each task that tokenised.
    offsets = totals.select("part", F.coalesce(before, F.lit(0)).alias("offset"))
    placed = tokens.join(F.broadcast(offsets), "part").withColumn(
        "at", F.col("offset") + F.col("place")).drop("offset")
    pieces = placed.withColumn("sequence_id", F.explode(F.sequence(
        F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("doc_tokens") - 1) / length))))
    first = F.greatest(F.col("at"), F.col("sequence_id") * length)
    last = F.least(F.col("at") + F.col("doc_tokens"), (F.col("sequence_id") + 1) * length)
    pieces = pieces.withColumn("start", first - F.col("at")).withColumn("length", last - first)
    return pieces.select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id",
        (F.col("at") + F.col("start") - F.col("sequence_id") * length).alias("offset"),
        F.substring("ids", (F.col("start") * ID_BYTES + 1).cast("int"),
                    (F.col("length") * ID_BYTES).cast("int")).alias("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, one row per piece."""
    pieces = pack(read_table(spark, data_dir, "documents"),
                  os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
