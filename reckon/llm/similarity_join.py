"""N-gram Jaccard join: documents that share three quarters of their word shingles.

Shingles are ordered from rare to frequent.  Two similar documents share a shingle among the
first of each (the prefix), so only these are indexed: rare shingles one by one, frequent
ones, whose lists would be long, in pairs.  For the pairs the prefix is extended by one shingle
for each of ``PAIR_CLASSES`` hash classes; one class must then hold two shared shingles.

1. One pass over the texts gives every set's size and fingerprint, and the frequent shingles:
   those in ``COMMON_SHARE`` of all documents, so their number is bounded at any size.
2. A second pass deals the other shingles out by hash to be counted.  Only repeated ones
   return to their documents: a shingle that occurs once can't be shared.
3. Documents joined by index entries form candidate groups.  These are verified exactly in
   blocks of bounded size, which return spanning links in place of all pairs.  In a group of
   several blocks, common pivots join the blocks, and documents still outside the main
   component meet every other block.

Equal sets are one class from step 2 on, however many copies there are.

Defined cases: a null text or one without words has an empty set and is linked with nothing;
repeated rows are copies of each other; an empty table gives an empty result; other columns of
the input are ignored by the report and kept by ``keep_one_of_each``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from reckon.llm.shingles import TOKEN_BITS, mixed, shingle_sets
from reckon.operators.components import components
from reckon.session import temporary_tables, write_table
from reckon.sources.tables import read_table

SIMILAR_PERCENT = 75
COMMON_SHARE = 1 / 2000          # of all documents hold a frequent shingle,
COMMON_LEAST = 32                # and so many at least
PAIR_CLASSES = 32
COUNTED_TOKENS = 2 << 20         # different shingles that a task counts before it drops the rarest
DEALT_BYTES = 2 << 20            # of text are dealt out together
BUCKET_TOKENS = 2 << 20          # are counted together
LEAST_BUCKETS, MOST_BUCKETS = 256, 1 << (TOKEN_BITS - 32)
BLOCK_DOCS = 1024                # are compared with one another at once,
BLOCK_TOKENS = 4 << 20           # with so many shingles
PIVOTS = 64                      # documents of a large group that every block of it holds
MATRIX_TOKENS = 4096             # shingles in a step of the comparison

_COMMON = np.uint64(1 << 63)     # marks a frequent shingle
_PAIR = (np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25))


def needed(size: np.ndarray) -> np.ndarray:
    """Shingles that a set of this size shares with any similar set, at least."""
    return -(-SIMILAR_PERCENT * size // 100)


SMALL = PAIR_CLASSES * 100 // SIMILAR_PERCENT + 2       # from this size on, pairs are complete
BESIDE_SMALL = SMALL * 100 // SIMILAR_PERCENT + 1       # no set from this size on is similar to a smaller one


def _summed(tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct tokens with the sums of their counts."""
    order = np.argsort(tokens)
    tokens, counts = tokens[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]])) if len(tokens) else order
    return tokens[first], np.add.reduceat(counts, first) if len(first) else counts


def measure_sets(docs: DataFrame) -> DataFrame:
    """Per document its set's size and fingerprint; per task also rows of locally frequent shingles."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, counts, seen = np.zeros(0, np.uint64), np.zeros(0, np.int64), set()
        waiting, n = [], 0

        def row_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
            length = len(next(iter(columns.values())))
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[c], pa.int64()) if c in columns else pa.nulls(length, pa.int64()) for c in names],
                names)

        names = ["doc_id", "n_shingles", "class", "token", "holders"]
        for batch in batches:
            for sets in shingle_sets(batch.column("text")):
                classes = sets.fingerprints()
                yield row_batch(**{"doc_id": batch.column("doc_id")[sets.rows], "n_shingles": sets.sizes, "class": classes})
                fresh = np.array([not (c in seen or seen.add(c)) for c in classes.tolist()], bool)
                n += int(fresh.sum())
                waiting.append(sets.tokens[fresh[sets.owner]])
                if sum(map(len, waiting)) + len(tokens) > COUNTED_TOKENS:
                    tokens, counts = _merge(tokens, counts, waiting)
                    if len(tokens) > COUNTED_TOKENS // 2:
                        often = counts > max(1, n * COMMON_SHARE / 2)
                        tokens, counts = tokens[often], counts[often]
        tokens, counts = _merge(tokens, counts, waiting)
        often = counts >= max(2, n * COMMON_SHARE / 2)
        yield row_batch(token=tokens[often].view(np.int64), holders=counts[often])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        measure, "doc_id long, n_shingles long, class long, token long, holders long")


def _merge(tokens: np.ndarray, counts: np.ndarray, waiting: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    new = np.concatenate([np.zeros(0, np.uint64), *waiting])
    waiting.clear()
    return _summed(np.concatenate([tokens, new]), np.concatenate([counts, np.ones(len(new), np.int64)]))


def common_tokens(measured: DataFrame, documents: int) -> np.ndarray:
    """The frequent shingles, sorted: at most an average set's size divided by ``COMMON_SHARE``."""
    often = measured.filter("token IS NOT NULL").groupBy("token").agg(F.sum("holders").alias("n")).filter(
        F.col("n") >= max(COMMON_LEAST, documents * COMMON_SHARE)).select("token")
    return np.sort(often.toPandas()["token"].to_numpy("int64").view(np.uint64))


# Of a token, ``tokens`` hold the lower 32 bits, ``tops`` the upper 8, and the bucket's number the 8 between them.
BLOBS = "part long, bucket int, tokens binary, tops binary, owners binary, holders binary, classes binary, sizes binary, common binary"


def packed(numbers: np.ndarray) -> bytes:
    """16-bit numbers, all lower bytes before all upper ones, which are much alike and so compress well."""
    return numbers.view(np.uint8).reshape(-1, 2).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(2, len(data) // 2).T.copy().view(np.uint16).ravel()


def deal_tokens(docs: DataFrame, common: np.ndarray, buckets: int) -> DataFrame:
    """Shingles of all documents by hash bucket, packed, and one heading per part of the table."""
    known = docs.sparkSession.sparkContext.broadcast(common)
    names = ["part", "bucket", "tokens", "tops", "owners", "holders", "classes", "sizes", "common"]
    kinds = [pa.int64(), pa.int32()] + [pa.binary()] * 7

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId() << 32, set()
        for batch in batches:
            for sets in shingle_sets(batch.column("text"), DEALT_BYTES):
                classes, part = sets.fingerprints(), part + 1
                fresh = np.array([not (c in seen or seen.add(c)) for c in classes.tolist()], bool)
                mine = fresh[sets.owner]
                tokens, owner = sets.tokens[mine], sets.owner[mine].astype(np.uint16)
                at = np.searchsorted(known.value, tokens)
                often = known.value[np.minimum(at, len(known.value) - 1)] == tokens if len(known.value) else at < 0
                heading = (owner[often].astype(np.uint64) << np.uint64(TOKEN_BITS)) | tokens[often]
                tokens, owner = tokens[~often], owner[~often]
                bucket = ((tokens >> np.uint64(32)) & np.uint64(buckets - 1)).astype(np.uint16)
                order = np.argsort(bucket, kind="stable")
                edges = np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
                tokens, owner = tokens[order], owner[order]
                low, top = tokens.astype(np.uint32), (tokens >> np.uint64(TOKEN_BITS - 8)).astype(np.uint8)
                rows = [(part, b, low[i:j].tobytes(), top[i:j].tobytes(), packed(owner[i:j]), None, None, None, None)
                        for b, (i, j) in enumerate(zip(edges, edges[1:])) if j > i]
                rows.append((part, part % buckets, None, None, None, None, classes.tobytes(),
                             np.where(fresh, sets.sizes, 0).astype(np.int64).tobytes(), heading.tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select("text").mapInArrow(deal, BLOBS)


def _joined(row: dict) -> np.ndarray:
    """The whole tokens of a packed row."""
    upper = (np.frombuffer(row["tops"], np.uint8).astype(np.uint64) << np.uint64(8)) | np.uint64(row["bucket"] & 255)
    return (upper << np.uint64(32)) | np.frombuffer(row["tokens"], np.uint32).astype(np.uint64)


def count_holders(blobs: pa.Table) -> pa.Table:
    """Keep the shingles of one bucket that occur twice or more, with how often they do."""
    rows = blobs.to_pylist()
    bodies = [r for r in rows if r["tokens"] is not None]
    if bodies:
        tokens = [_joined(r) for r in bodies]
        _, place, counts = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
        holders, start = np.minimum(counts, 65535).astype(np.uint16)[place], 0
        for r, own in zip(bodies, tokens):
            n = holders[start:start + len(own)]
            start += len(own)
            r |= {"tokens": own[n > 1].astype(np.uint32).tobytes(), "tops": np.frombuffer(r["tops"], np.uint8)[n > 1].tobytes(),
                  "owners": packed(unpacked(r["owners"])[n > 1]), "holders": packed(n[n > 1])}
    return pa.Table.from_pylist([r for r in rows if r["tokens"] != b""], blobs.schema)


def signatures(size: int, first: int, tokens: np.ndarray) -> np.ndarray:
    """Index entries of a set whose shared shingles, from rare to frequent, begin at place ``first``."""
    prefix = size - int(needed(size)) + 1 - first
    often = tokens >= _COMMON
    head = tokens[:max(0, prefix)]
    single = head if size < BESIDE_SMALL else head[~often[:len(head)]]
    found = [mixed(single)]
    longer = tokens[:max(0, prefix + PAIR_CLASSES)]
    longer = longer[longer >= _COMMON]
    if size >= SMALL and len(longer) > 1:
        kind = mixed(longer) % np.uint64(PAIR_CLASSES)
        for k in np.unique(kind):
            group = np.sort(longer[kind == k])
            i, j = np.triu_indices(len(group), 1)
            found.append(mixed(group[i] * _PAIR[0] + group[j] * _PAIR[1]))
    return np.concatenate(found)


def index_part(blobs: pa.Table) -> pa.Table:
    """Index entries and shared shingles of the documents of one part of the table."""
    rows = blobs.to_pylist()
    head = next(r for r in rows if r["classes"] is not None)
    classes, sizes = np.frombuffer(head["classes"], np.int64), np.frombuffer(head["sizes"], np.int64)
    common = np.frombuffer(head["common"], np.uint64)
    bodies = [r for r in rows if r["tokens"] is not None]
    join = lambda column: np.concatenate([np.zeros(0, np.int64)] + [unpacked(r[column]).astype(np.int64) for r in bodies])
    tokens = np.concatenate([*map(_joined, bodies), (common & np.uint64((1 << TOKEN_BITS) - 1)) | _COMMON])
    owner = np.concatenate([join("owners"), (common >> np.uint64(TOKEN_BITS)).astype(np.int64)])
    holders = np.concatenate([join("holders"), np.full(len(common), 1 << 20)])
    order = np.lexsort((tokens, holders, owner))
    tokens, counts = tokens[order], np.bincount(owner, minlength=len(sizes))
    ends = np.cumsum(counts)
    out = []
    # A set that shares fewer shingles with all others together than it needs to share with one has no partner.
    for d in np.flatnonzero((counts > 0) & (counts >= needed(sizes))).tolist():
        own = tokens[ends[d] - counts[d]:ends[d]]
        found = signatures(int(sizes[d]), int(sizes[d] - counts[d]), own)
        if len(found):
            out.append((int(classes[d]), int(sizes[d]), np.sort(own).tobytes(), found.view(np.int64)))
    columns = list(zip(*out)) or [[]] * 4
    return pa.Table.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())))],
        ["class", "size", "tokens", "signatures"])


def index_sets(docs: DataFrame, common: np.ndarray, buckets: int) -> DataFrame:
    """``class``, ``size``, shared ``tokens`` and index ``signatures`` of every set that may have a partner."""
    counted = deal_tokens(docs, common, buckets).groupBy("bucket").applyInArrow(count_holders, BLOBS)
    return write_table(counted.groupBy("part").applyInArrow(
        index_part, "class long, size long, tokens binary, signatures array<long>"), "shingle-index")


def _linked(tokens: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Which sets are similar, as a matrix."""
    _, place, counts = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(tokens)), list(map(len, tokens)))
    shared = counts > 1
    number = np.cumsum(shared) - 1
    owner, place = owner[shared[place]], number[place[shared[place]]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    common = np.zeros((len(tokens), len(tokens)), np.float32)
    for first in range(0, int(shared.sum()), MATRIX_TOKENS):
        i, j = np.searchsorted(place, [first, first + MATRIX_TOKENS])
        held = np.zeros((len(tokens), min(MATRIX_TOKENS, int(shared.sum()) - first)), np.float32)
        held[owner[i:j], place[i:j] - first] = 1
        common += held @ held.T
    either = sizes[:, None] + sizes[None, :] - common
    return 100 * common.astype(np.float64) >= SIMILAR_PERCENT * either


def spanning_links(block: pa.Table) -> pa.Table:
    """Links that join the similar sets of each candidate group in a block: one fewer than sets."""
    group = block.column("group").to_numpy()
    classes, sizes = block.column("class").to_numpy(), block.column("size").to_numpy()
    tokens = [np.frombuffer(t, np.uint64) for t in block.column("tokens").to_pylist()]
    order, out = np.argsort(group, kind="stable"), []
    for members in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        if len(members) < 2:
            continue
        linked = _linked([tokens[m] for m in members], sizes[members])
        left = np.ones(len(members), bool)
        for root in range(len(members)):
            if not left[root]:
                continue
            reached = [root]
            left[root] = False
            for at in reached:
                new = np.flatnonzero(linked[at] & left)
                left[new] = False
                reached += new.tolist()
            out += [(classes[members[root]], classes[members[m]]) for m in reached[1:]]
    a, b = zip(*out) if out else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _compare(rows: DataFrame) -> DataFrame:
    return write_table(rows.select("block", "group", "class", "size", "tokens").groupBy("block").applyInArrow(
        spanning_links, "a long, b long"), "similar-sets")


def verify(index: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join all similar sets, found within the candidate groups."""
    entries = index.select("class", F.explode("signatures").alias("signature"))
    ends = entries.groupBy("signature").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high")
    groups = components(entries.join(ends, "signature"), "class", "low").select(
        F.col("node").alias("class"), F.col("component").alias("group"))
    sets = index.groupBy("class").agg(F.first("size").alias("size"), F.first("tokens").alias("tokens"))
    members = write_table(sets.join(groups, "class"), "candidate-groups")
    wide = F.greatest(F.count("*") / BLOCK_DOCS, F.sum(F.octet_length("tokens")) / (8 * BLOCK_TOKENS))
    plan = members.groupBy("group").agg(F.count("*").alias("sets"), F.ceil(wide).alias("blocks"))
    total = plan.agg(F.sum("sets"), F.max("blocks")).first()
    together = max(1, (total[0] or 0) // (BLOCK_DOCS // 2))     # small groups share blocks
    planned = members.join(plan, "group")
    own = F.pmod(F.xxhash64("class"), F.col("blocks"))
    pivot = F.pmod(F.xxhash64("class", F.lit(1)), F.col("sets")) < PIVOTS
    blocks = F.when(F.col("blocks") == 1, F.array(F.pmod(F.xxhash64("group"), F.lit(together)))).otherwise(
        F.transform(F.when(pivot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own)),
                    lambda b: F.xxhash64("group", b)))
    links = _compare(planned.withColumn("block", F.explode(blocks)))
    if (total[1] or 0) <= 1:
        return links
    # Large groups: what is still outside the main component meets every block.
    large = planned.filter("blocks > 1").join(
        components(links, "a", "b").withColumnRenamed("node", "class"), "class", "left").withColumn(
        "component", F.coalesce("component", "class"))
    main = large.groupBy("group", "component").count().groupBy("group").agg(
        F.max_by("component", "count").alias("main"), F.sum("count").alias("all"), F.max("count").alias("joined"))
    large = large.join(main, "group").withColumn("outer", F.ceil((F.col("all") - F.col("joined")) / BLOCK_DOCS)).filter("outer > 0")
    outer = F.pmod(F.xxhash64("class"), F.col("outer"))
    every = large.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("outer") - 1))).withColumn("j", own)
    others = large.filter("component != main").withColumn("i", outer).withColumn(
        "j", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return links.unionByName(_compare(every.unionByName(others).withColumn("block", F.xxhash64("group", "i", "j"))))


def similar_documents(docs: DataFrame) -> DataFrame:
    """Size of every document's set, and the smallest id that its links reach."""
    with temporary_tables(docs.sparkSession):
        return write_table(_similar_documents(docs), "similar-documents", keep=True)


def _similar_documents(docs: DataFrame) -> DataFrame:
    measured = write_table(measure_sets(docs), "shingle-sets")
    sets = measured.filter("token IS NULL").select("doc_id", "n_shingles", "class")
    documents, shingles = sets.agg(F.count("*"), F.sum("n_shingles")).first()
    buckets = LEAST_BUCKETS
    while buckets < MOST_BUCKETS and buckets * BUCKET_TOKENS < (shingles or 0):
        buckets *= 2
    links = verify(index_sets(docs, common_tokens(measured, documents), buckets))
    joined = components(links, "a", "b").withColumnRenamed("node", "class")
    placed = sets.join(joined, "class", "left").withColumn("component", F.coalesce("component", "class"))
    first = placed.filter("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("first"))
    return placed.join(first, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest id of each group of similar documents, all columns kept.

    Where ids repeat, rows are told apart, so that each text stays once; rows without an id stay.
    """
    if docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").isEmpty():
        # Written, so that Spark knows how few they are and needn't shuffle the texts to drop them.
        copies = write_table(similar_documents(docs).filter("doc_id != component_id").select("doc_id"), "copies")
        return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    whole = F.struct(*[docs[c] for c in docs.columns]).alias("doc")
    rows = write_table(docs.select(F.monotonically_increasing_id().alias("doc_id"), "text", whole), "numbered-rows", keep=True)
    placed = similar_documents(rows).select("doc_id", "component_id")
    own = rows.filter("doc.doc_id IS NOT NULL").select("doc_id", F.struct("doc.doc_id", "doc_id").alias("place")).join(placed, "doc_id")
    first = own.groupBy("component_id").agg(F.min("place").alias("first"))
    copies = own.join(first, "component_id").filter("place != first").select("doc_id")
    return rows.join(copies, "doc_id", "left_anti").select("doc.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar_documents(read_table(spark, data_dir, "documents"))
