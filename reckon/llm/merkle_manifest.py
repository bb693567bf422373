"""Merkle manifest of a dataset: a root digest for all rows, and a proof for each of them.

Every row is a leaf, and eight neighbouring nodes make one of the next level.  Rows are kept in
partitions (here: languages) with a tree each, whose roots are the leaves of a last tree.

Trees are stored in blocks: aligned subtrees of ``BLOCK_LEVELS`` levels.  The root of a block is
a leaf of the next stage of blocks, so a task never holds more than one block, however large
a partition is.  Inside a block, nodes lie in van Emde Boas order: the tree is split at half its
height, its upper part is followed by the lower parts one after another, and each of these is
laid out in the same way.  Places are computed, not stored, and serve both the building of a
block and the search for siblings.

Defined cases: a null value has a sign of its own and differs from an empty text; a null partition is
a partition of its own and comes first; rows with equal ids are ordered by their digests; an
empty table has no root and gives an empty result; other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reckon.operators.numbering import number_rows
from reckon.session import write_table
from reckon.sources.tables import read_table

RUN = 8                      # neighbouring nodes that make one of the next level
BLOCK_LEVELS = 4
DIGEST = "S64"               # hexadecimal SHA-256
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

BLOCKS = "tree string, block long, levels int, nodes binary, root string"
PATHS = "tree string, block long, subroot string, path array<string>"


def digest(text: bytes) -> bytes:
    return sha256(text).hexdigest().encode()


@lru_cache
def places(depth: int) -> list[np.ndarray]:
    """Where each node of a full tree of ``depth`` levels lies, level by level from the root."""
    if depth == 1:
        return [np.zeros(1, int)]
    upper, lower = places(depth // 2), places(depth - depth // 2)
    first, size = sum(map(len, upper)), sum(map(len, lower))
    starts = first + size * np.arange(RUN ** len(upper))
    return upper + [(starts[:, None] + level).ravel() for level in lower]


def levels_above(leaves: int) -> int:
    """Levels over so many leaves until one node is left."""
    return next(n for n in count() if RUN ** n >= leaves)


def stored_nodes(leaves: list[bytes], levels: int) -> np.ndarray:
    """All nodes of a block over its leaves, each in its place."""
    where, row = places(levels + 1), leaves
    nodes = np.zeros(sum(map(len, where)), DIGEST)
    for level in range(levels, -1, -1):
        nodes[where[level][:len(row)]] = row
        row = [digest(b"".join(row[i:i + RUN])) for i in range(0, len(row), RUN)]
    return nodes


def leaf_paths(nodes: np.ndarray, levels: int, above: list[bytes]) -> list[list[bytes]]:
    """For each leaf of a block, what stands before and after it in its run, level by level upwards."""
    paths = [above]
    for where in islice(places(levels + 1), 1, None):
        below = []
        for parent, path in enumerate(paths):
            run = [d for d in nodes[where[RUN * parent:RUN * (parent + 1)]].tolist() if d]
            below += [[b"".join(run[:i]), b"".join(run[i + 1:]), *path] for i in range(len(run))]
        paths = below
    return paths


def folded(leaf: bytes, path: list[bytes]) -> bytes:
    """The root that follows from a leaf and its siblings."""
    for before, after in zip(path[::2], path[1::2]):
        leaf = digest(before + leaf + after)
    return leaf


def block_of(position: str, height: int) -> Column:
    return F.floor(F.col(position) / RUN ** height)


def build_blocks(leaves: DataFrame, height: int) -> list[DataFrame]:
    """Stages of blocks over ``leaves`` (``tree``, ``position`` from 0, ``digest``), the lowest first."""

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        rows, (tree, block) = rows.sort_by("position"), (k.as_py() for k in key)
        # A first block that isn't full is the whole tree, and ends where one node is left.
        levels = height if block else levels_above(len(rows))
        nodes = stored_nodes([d.encode() for d in rows["digest"].to_pylist()], levels)
        return pa.table({"tree": [tree], "block": [block], "levels": pa.array([levels], pa.int32()),
                         "nodes": [nodes.tobytes()], "root": [nodes[0].decode()]})

    stages = []
    while True:
        stages.append(write_table(leaves.select("tree", block_of("position", height).alias("block"), "position", "digest").groupBy(
            "tree", "block").applyInArrow(build, BLOCKS), "merkle-blocks"))
        if stages[-1].filter("block > 0").isEmpty():
            return stages
        leaves = stages[-1].select("tree", F.col("block").alias("position"), F.col("root").alias("digest"))


def paths_below(blocks: DataFrame, height: int) -> DataFrame:
    """The path of every leaf of ``blocks``, which are themselves blocks of the stage below."""

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                paths = leaf_paths(np.frombuffer(row["nodes"], DIGEST), row["levels"], [p.encode() for p in row["path"]])
                yield pa.RecordBatch.from_pydict({
                    "tree": [row["tree"]] * len(paths), "block": [RUN ** height * row["block"] + i for i in range(len(paths))],
                    "subroot": pa.array([row["subroot"]] * len(paths), pa.string()),
                    "path": pa.array([[p.decode() for p in path] for path in paths], pa.list_(pa.string()))})

    return blocks.mapInArrow(descend, PATHS)


def lowest_blocks(stages: list[DataFrame], tops: DataFrame, height: int) -> DataFrame:
    """The lowest blocks, each with the path above its root; ``tops`` has those above the trees."""
    paths = tops
    for stage in stages[:0:-1]:
        paths = paths_below(stage.join(paths, ["tree", "block"]), height)
    return stages[0].join(paths, ["tree", "block"])


def prove(leaves: DataFrame, claim: str, height: int = BLOCK_LEVELS) -> DataFrame:
    """``leaves`` with ``subroot``, ``root``, ``proof_sha256`` and the ``folded_root`` of a claimed digest.

    ``leaves`` has ``key`` (a long), ``tree``, ``digest`` and the column ``claim``.
    """
    placed = number_rows(leaves.select("tree", "key", "digest", claim), [
        F.col("key").asc_nulls_first(), F.col("digest"), F.col(claim)], ["tree"]).withColumn("position", F.col("row_no") - 1)
    stages = build_blocks(placed, height)
    roots = number_rows(stages[-1].select(F.col("tree").alias("name"), F.col("root").alias("digest")), [F.col("name")])
    roots = write_table(roots.select(F.lit("").alias("tree"), (F.col("row_no") - 1).alias("position"), "name", "digest"), "subroots")
    top = build_blocks(roots, height)
    root = top[-1].first()
    start = top[-1].select("tree", "block", F.lit(None).cast("string").alias("subroot"), F.array().cast("array<string>").alias("path"))
    above = paths_below(lowest_blocks(top, start, height), height).select(F.col("block").alias("position"), "path")
    tops = roots.join(above, "position").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("block"), F.col("digest").alias("subroot"), "path")
    blocks = lowest_blocks(stages, tops, height)

    def check(rows: pa.Table, block: pa.Table) -> pa.Table:
        rows, block = rows.sort_by("position"), block.to_pylist()[0]
        paths = leaf_paths(np.frombuffer(block["nodes"], DIGEST), block["levels"], [p.encode() for p in block["path"]])
        return pa.table({
            "key": rows["key"], "digest": rows["digest"], "subroot": [block["subroot"]] * len(rows),
            "proof_sha256": [digest(b"".join(path)).decode() for path in paths],
            "folded_root": [folded(c.encode(), path).decode() for c, path in zip(rows[claim].to_pylist(), paths)]})

    proofs = placed.withColumn("block", block_of("position", height)).groupBy("tree", "block").cogroup(
        blocks.groupBy("tree", "block")).applyInArrow(
        check, "key long, digest string, subroot string, proof_sha256 string, folded_root string")
    return proofs.withColumn("root", F.lit(root and root["root"]).cast("string"))


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value with its length in bytes before it, or a sign for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def small_letters(text: Column) -> Column:
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, capitals, capitals.lower())


def document_proofs(docs: DataFrame, height: int = BLOCK_LEVELS) -> DataFrame:
    """Every document's place under the root digest, and whether its row, a third of them changed, still fits."""
    values = [F.col(c) for c in FIELDS]
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.lit(False))
    leaves = docs.select(
        F.col("doc_id").cast("long").alias("key"), F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
        row_digest(*values).alias("digest"),
        F.when(changed, row_digest(*values[:-1], small_letters(F.col("text")))).alias("changed"))
    proofs = prove(leaves.withColumn("claim", F.coalesce("changed", "digest")), "claim", height)
    return proofs.select(
        F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def proven_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Merkle manifest of all documents, with a tree for each language."""
    return document_proofs(read_table(spark, data_dir, "documents"))
