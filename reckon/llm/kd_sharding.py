"""K-d tree sharding: documents split into shards of near-equal bytes.

The tree is built level by level.  Every node that still has to yield several shards is
split along its widest metadata dimension (id, length, source or language) at the weighted
median of its bytes, or at the matching quantile when the number of shards is odd.  The
quantile is found by radix selection: each pass sums bytes by the next ten bits of the
coordinate, so only a bounded histogram leaves the executors and ties on a hot source
are split by the low bits, a hash of the id.

Defined cases: a null text has no bytes and counts eight for its row; null metadata sorts
lowest; rows equal in id and metadata stay together; an empty table gives an empty result;
other columns of the input are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from reckon.session import write_table
from reckon.sources.tables import read_table

ROW_BYTES = 8            # added to every text's bytes
VALUE_BITS = 30          # of a coordinate: the metadata value, scaled to its range
TIE_BITS = 30            # below them: a hash of the id
DIGIT_BITS = 10          # resolved by one pass
TOLERANCE = 0.0002       # share of a node's bytes that a split may miss the quantile by
SLOT_ROWS = 100_000      # about as many rows are numbered together
DIMENSIONS = ("id", "length", "source", "lang")


@dataclass
class Node:
    """A region of the tree: a leaf with its first shard, or a split of two regions."""

    first: int
    shards: int
    dimension: str | None = None
    limit: int | None = None
    low: Node | None = None
    high: Node | None = None

    def leaf_of_row(self) -> Column:
        """The first shard of the leaf that a row falls into."""
        if self.dimension is None:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) <= self.limit, self.low.leaf_of_row()).otherwise(
            self.high.leaf_of_row())

    def open_leaves(self) -> list[Node]:
        if self.dimension is None:
            return [self] if self.shards > 1 else []
        return self.low.open_leaves() + self.high.open_leaves()


def _text_code(text: Column) -> Column:
    """A number that orders texts as their first seven bytes do."""
    return F.coalesce(F.conv(F.hex(F.rpad(F.substring(F.encode(text, "UTF-8"), 1, 7), 7, b"\0")),
                             16, 10).cast("long"), F.lit(-1).cast("long"))


def coordinates(docs: DataFrame) -> DataFrame:
    """Size, checksum and one coordinate per dimension for every document, written once."""
    plain = write_table(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.coalesce("doc_id", F.lit(-1)).cast("long").alias("id"),
        F.coalesce(F.length("text"), F.lit(-1)).cast("long").alias("length"),
        _text_code(F.col("source")).alias("source"), _text_code(F.col("lang")).alias("lang"),
    ), "shard-metadata")
    ends = plain.agg(*[f(d).alias(f"{f.__name__}_{d}") for d in DIMENSIONS for f in (F.min, F.max)]).first()
    tie = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(1 << TIE_BITS))

    def scaled(d: str) -> Column:
        least, most = ends[f"min_{d}"] or 0, ends[f"max_{d}"] or 0
        share = (F.col(d).cast("double") - float(least)) / float(max(1, most - least))
        value = F.floor(F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)) * ((1 << VALUE_BITS) - 1))
        return (value * (1 << TIE_BITS) + tie).alias(d)

    return plain.select("doc_id", "size", "text_crc32", *map(scaled, DIMENSIONS))


def _broadcast_rows(spark: SparkSession, columns: str, rows: list[tuple]) -> DataFrame:
    """A few numbers per open leaf as a table; there are fewer leaves than shards."""
    values = ", ".join("(" + ", ".join(f"{x}L" if isinstance(x, int) else f"{x!r}D" for x in r) + ")"
                       for r in rows)
    return F.broadcast(spark.sql(f"SELECT * FROM VALUES {values} AS t({columns})"))


def quantile_limits(spark: SparkSession, placed: DataFrame, wanted: dict[int, float],
                    totals: dict[int, int]) -> dict[int, int]:
    """Per leaf, the coordinate up to which its rows hold the wanted bytes."""
    limits, search = {}, {leaf: (0, float(size)) for leaf, size in wanted.items()}
    for shift in range(VALUE_BITS + TIE_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        if not search:
            break
        # The digits fixed so far, and the bytes wanted from there on.
        state = _broadcast_rows(spark, "leaf, prefix, wanted", [(k, *v) for k, v in search.items()])
        digits = placed.join(state, "leaf").filter(
            F.shiftright("at", shift + DIGIT_BITS) == F.col("prefix")).groupBy(
            "leaf", "wanted", F.shiftright("at", shift).alias("digit")).agg(F.sum("size").alias("bytes"))
        upto = F.sum("bytes").over(Window.partitionBy("leaf").orderBy("digit"))
        crossing = digits.withColumn("upto", upto).filter("upto >= wanted").groupBy("leaf").agg(
            F.min_by(F.struct("digit", "bytes", "upto"), "digit").alias("hit"))
        for leaf, (digit, size, total) in crossing.collect():
            left = search[leaf][1] - (total - size)
            if shift == 0 or size <= TOLERANCE * totals[leaf]:
                nearer = digit if 2 * left >= size else digit - 1   # edge of the digit
                limits[leaf] = ((nearer + 1) << shift) - 1
                del search[leaf]
            else:
                search[leaf] = (digit, left)
    return limits


def split_level(rows: DataFrame, tree: Node) -> bool:
    """Split every open leaf once; false when none is left."""
    spark, leaves = rows.sparkSession, {n.first: n for n in tree.open_leaves()}
    if not leaves:
        return False
    placed = rows.withColumn("leaf", tree.leaf_of_row())
    spans = placed.groupBy("leaf").agg(
        F.sum("size").alias("bytes"), *[(F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS])
    found = {r["leaf"]: r for r in spans.collect() if r["leaf"] in leaves}
    limits = {}
    if found:
        widest = {leaf: max(range(len(DIMENSIONS)), key=lambda k: r[DIMENSIONS[k]])
                  for leaf, r in found.items()}
        axes = _broadcast_rows(spark, "leaf, axis", list(widest.items()))
        along = placed.join(axes, "leaf").select(
            "leaf", "size", F.get(F.array(*DIMENSIONS), F.col("axis").cast("int")).alias("at"))
        limits = quantile_limits(
            spark, along, {k: r["bytes"] * (leaves[k].shards // 2) / leaves[k].shards for k, r in found.items()},
            {k: r["bytes"] for k, r in found.items()})
    for first, n in leaves.items():
        low = n.shards // 2
        n.dimension = DIMENSIONS[widest[first]] if first in found else DIMENSIONS[0]
        n.limit = limits.get(first, -1)
        n.low, n.high = Node(first, low), Node(first + low, n.shards - low)
    return True


def number_rows(rows: DataFrame, group: str, into: str) -> DataFrame:
    """Gapless numbers from 0 within each group, counted in many parts of bounded size."""
    parts = max(16, rows.count() // SLOT_ROWS)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)))
    sizes = rows.groupBy(group, "part").count()
    before = F.sum("count").over(
        Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select(group, "part", F.coalesce(before, F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy(group, "part").orderBy("doc_id"))
    return rows.withColumn("number", number).join(starts, [group, "part"]).withColumn(
        into, (F.col("number") - 1 + F.col("start")).cast("long")).drop("part", "number", "start")


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Every document with its shard and its slot there; shards hold near-equal bytes."""
    rows = coordinates(docs)
    tree = Node(0, shards)
    while split_level(rows, tree):
        pass
    placed = rows.select("doc_id", "size", "text_crc32", tree.leaf_of_row().alias("shard"))
    return number_rows(placed, "shard", "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
        "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    return shard_documents(read_table(spark, data_dir, "documents"))
