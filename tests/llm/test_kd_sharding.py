import zlib
from collections import Counter, defaultdict

from reckon.llm.kd_sharding import shard_documents


def check(docs, shards):
    """Every row once, slots without gaps; returns the bytes of each shard."""
    want = Counter((r.doc_id, len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode())) for r in docs.collect())
    got = shard_documents(docs, shards).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == want
    slots, sizes = defaultdict(list), Counter({s: 0 for s in range(shards)})
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(sizes) == set(range(shards))
    return sizes


def test_shards_hold_near_equal_bytes_with_a_hot_source(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat('ab ', cast(id % 97 AS int)) AS text", "IF(id % 3 = 0, 'hot', concat('s', id % 50)) AS source",
        "'en' AS lang")
    for shards in (24, 7):
        sizes = check(docs, shards)
        assert max(sizes.values()) <= 1.02 * min(sizes.values())


def test_odd_rows(odd_documents):
    check(odd_documents, 24)
    check(odd_documents, 1)


def test_empty_table(no_documents):
    assert shard_documents(no_documents).collect() == []
