"""Exact top-k search by inner product over a bit-sliced index.

Vectors are stored in blocks.  Within a block every attribute is cut to a few high bits, and
each bit of it is one bitmap over the rows.  A query adds these slices with bitmap arithmetic,
weighted by the bits of its own components; the sums, again in slices, are read from the most
significant slice down to find the k-th best row.  What the cut bits could still change is
bounded, so only rows within that bound are scored exactly.

Every block meets every group of queries in a task of its own, whose memory is bounded by
the two sizes below; only k rows per query leave it.  Vectors with components too large for the
bitmaps' arithmetic have blocks and groups of their own, which are scored by whole numbers of any size.

Defined cases: vectors that are null or hold null or non-finite components take no part;
shorter vectors count as padded with zeros; ties go to the smaller id; a score beyond 64 bits
counts as the largest (or smallest) one; a repeated query is answered once, repeated candidates
are listed as often as they occur; an empty table gives an empty result; other columns of the
input are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from reckon.session import write_table
from reckon.sources.tables import read_table

BLOCK_ROWS = 32_768
GROUP_QUERIES = 2048
SLICE_BITS = 7           # high bits of an attribute that are indexed
LARGEST = 1 << 24        # of an attribute in the index; beyond it a score could leave 64 bits
SCALE = 1024


def quantised(vector: Column) -> Column:
    """The components as whole numbers: ``floor(1024 * x)``, kept as doubles, which hold them exactly."""
    def whole(x: Column) -> Column:
        scaled = F.lit(float(SCALE)) * x.cast("double")
        return F.when(F.abs(scaled) < 2.0 ** 53, F.floor(scaled).cast("double")).otherwise(scaled)

    return F.transform(vector, whole)


def usable(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def add_slices(slices: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Add bitmaps column by column: ``slices[k]`` holds those of weight 2^k; one is left per weight."""
    out, k = [], 0
    while k < len(slices):
        column = slices[k]
        if len(column) > 1 and k + 1 == len(slices):
            slices.append([])
        while len(column) > 2:      # full adder: three bitmaps become a sum and a carry
            a, b, c = column.pop(), column.pop(), column.pop()
            half = a ^ b
            column.insert(0, half ^ c)
            slices[k + 1].append((a & b) | (half & c))
        if len(column) == 2:
            a, b = column
            slices[k + 1].append(a & b)
            column = [a ^ b]
        out.append(column[0] if column else None)
        k += 1
    zero = next(x for x in out if x is not None) * np.uint64(0)
    return [zero if x is None else x for x in out]


def kth_highest(sums: list[np.ndarray], rows: np.ndarray, k: int) -> int:
    """The k-th highest sum among ``rows``, read from the most significant slice down."""
    value, above = 0, 0
    for bit in range(len(sums) - 1, -1, -1):
        high = rows & sums[bit]
        n = int(np.bitwise_count(high).sum())
        if above + n >= k:
            rows, value = high, value | (1 << bit)
        else:
            rows, above = rows & ~sums[bit], above + n
    return value


def at_least(sums: list[np.ndarray], rows: np.ndarray, value: int) -> np.ndarray:
    """The rows whose sum reaches ``value``."""
    if value <= 0:
        return rows
    greater, equal = rows & np.uint64(0), rows
    for bit in range(len(sums) - 1, -1, -1):
        if value >> bit & 1:
            equal = equal & sums[bit]
        else:
            greater = greater | (equal & sums[bit])
            equal = equal & ~sums[bit]
    return greater | equal


class Block:
    """Rows of the index: ids, exact attributes, and bitmaps of their high bits."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.low = int(values.min())
        self.cut = max(0, (int(values.max()) - self.low).bit_length() - SLICE_BITS)
        padded = -len(ids) % 64
        high = np.pad((values - self.low) >> self.cut, ((0, padded), (0, 0)))
        self.rows = self.pack(np.arange(len(high)) < len(ids))
        self.slices = [[self.pack(high[:, j] >> bit & 1) for bit in range(SLICE_BITS)] for j in range(high.shape[1])]

    @staticmethod
    def pack(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits.astype(bool), bitorder="little").view(np.uint64)

    def search(self, own_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """Id and score of the ``k`` best rows, without those of the query's own id."""
        weights = np.abs(query)
        columns: list[list[np.ndarray]] = [[] for _ in range(int(weights.max()).bit_length() + SLICE_BITS)]
        for j, weight in enumerate(weights.tolist()):
            if not weight:
                continue
            # A negative weight adds the complement, which shifts all sums alike.
            slices = self.slices[j] if query[j] > 0 else [~s for s in self.slices[j]]
            for shift in range(weight.bit_length()):
                if weight >> shift & 1:
                    for bit, s in enumerate(slices):
                        columns[shift + bit].append(s)
        rows = self.rows.copy()
        for own in np.flatnonzero(self.ids == own_id).tolist():
            rows[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
        left = int(np.bitwise_count(rows).sum())
        if left > k and weights.any():
            sums = add_slices(columns)
            # The cut bits change a score by at most (2^cut - 1) for each unit of weight.
            slack = math.ceil(int(weights.sum()) * ((1 << self.cut) - 1) / (1 << self.cut))
            rows = at_least(sums, rows, kth_highest(sums, rows, k) - slack)
        near = np.flatnonzero(np.unpackbits(rows.view(np.uint8), bitorder="little"))
        scores = self.values[near] @ query
        best = np.lexsort((self.ids[near], -scores))[:k]
        return list(zip(self.ids[near][best].tolist(), scores[best].tolist()))


def search_exactly(ids: np.ndarray, values: np.ndarray, own_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
    """Id and score of the ``k`` best rows by whole numbers of any size."""
    others = ids != own_id
    ids, scores = ids[others], np.clip(values[others] @ query, -(1 << 63), (1 << 63) - 1).astype("int64")
    best = np.lexsort((ids, ~scores))[:k]
    return list(zip(ids[best].tolist(), scores[best].tolist()))


def _matrix(frame: pd.DataFrame, width: int) -> np.ndarray:
    out = np.zeros((len(frame), width))
    for row, vector in enumerate(frame["vector"]):
        out[row, :len(vector)] = vector
    return out


def _blobs(column: str, width: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Gathers the rows of a partition into one row with their ids and vectors, and one for large vectors."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kinds: dict[bool, list] = {False: [], True: []}
        for batch in batches:
            ids, values = batch["id"].to_numpy("int64"), _matrix(batch, width)
            large = (np.abs(values) >= LARGEST).any(axis=1)
            kinds[False].append((ids[~large], values[~large].astype("int32")))
            kinds[True].append((ids[large], values[large]))
        for large, parts in kinds.items():
            ids, values = (np.concatenate(x) for x in zip(*parts)) if parts else ((), ())
            if len(ids):
                yield pd.DataFrame({column: [2 * TaskContext.get().partitionId() + large], "large": [large],
                                    "ids": [ids.tobytes()], "vectors": [values.tobytes()]})

    return gather


def top_k(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of highest score for every query; both have ``id`` and ``vector`` of whole numbers."""
    rows = write_table(rows, "vectors")
    queries = write_table(queries.groupBy("id").agg(F.min("vector").alias("vector")), "query-vectors")
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    asked, wide = queries.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width = max(1, width, wide)
    n_blocks, n_groups = max(1, math.ceil(n / BLOCK_ROWS)), max(1, math.ceil(asked / GROUP_QUERIES))
    blobs = "{} int, large boolean, ids binary, vectors binary"
    blocks = write_table(rows.repartition(n_blocks).mapInPandas(_blobs("block", width), blobs.format("block")), "vector-blocks")
    groups = write_table(queries.repartition(n_groups).mapInPandas(_blobs("group", width), blobs.format("group")), "query-groups")
    # Odd numbers are those of blobs with large vectors.
    blocks, groups = (
        own.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(2 * n - 1), F.lit(2 if other.filter("large").isEmpty() else 1))))
        for own, other, name, n in ((blocks, groups, "group", n_groups), (groups, blocks, "block", n_blocks)))

    def unpacked(blob: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, bool]:
        large = bool(blob["large"][0])
        values = np.frombuffer(blob["vectors"][0], "float64" if large else "int32").reshape(-1, width)
        return np.frombuffer(blob["ids"][0], "int64"), values, large

    def integers(values: np.ndarray) -> np.ndarray:
        return np.array([[int(x) for x in row] for row in values.tolist()], object)

    def search(block: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(group):
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score")})
        (ids, values, large), (query_ids, vectors, wide) = unpacked(block), unpacked(group)
        if large or wide:
            values = integers(values)
            found = [(q, *hit) for q, v in zip(query_ids.tolist(), integers(vectors)) for hit in search_exactly(ids, values, q, v, k)]
        else:
            index = Block(ids, values.astype("int64"))
            found = [(q, *hit) for q, v in zip(query_ids.tolist(), vectors.astype("int64")) for hit in index.search(q, v, k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    hits = blocks.groupBy("block", "group").cogroup(groups.groupBy("block", "group")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors of highest inner product for every vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings").filter(usable(F.col("embedding"))).select(
        F.col("vec_id").alias("id"), quantised(F.col("embedding")).alias("vector"))
    return top_k(vectors, vectors.filter("id % 100 = 0"))
