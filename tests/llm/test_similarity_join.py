import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from reckon.llm import similarity_join
from reckon.operators.components import components
from reckon.llm.shingles import TOKEN_BITS, shingle_sets
from reckon.llm.similarity_join import _joined, deal_tokens, keep_one_of_each, packed, similar_documents, unpacked
from reckon.sources.tables import read_table


def shingles(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def grouped(rows):
    """Size and group of every row, by comparing all sets that share a shingle."""
    sets = [shingles(t) for _, t in rows]
    distinct = {}
    for i, s in enumerate(sets):
        distinct.setdefault(frozenset(s), i)
    root = [distinct[frozenset(s)] if s else i for i, s in enumerate(sets)]

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = defaultdict(list)
    for i in distinct.values():
        for s in sets[i]:
            holders[s].append(i)
    several = [h for h in holders.values() if len(h) > 1]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for k in range(0, len(several), 2048):
        held = np.zeros((len(sets), 2048), np.float32)
        for column, h in enumerate(several[k:k + 2048]):
            held[h, column] = 1
        shared += held @ held.T
    sizes = np.array([len(s) for s in sets])
    similar = (shared > 0) & (100 * shared >= 75 * (sizes[:, None] + sizes - shared))
    for a, b in np.argwhere(np.triu(similar, 1)).tolist():
        a, b = sorted((find(a), find(b)))
        root[b] = a
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if sets[i] and doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return Counter((doc_id, len(s), least.get(find(i), doc_id) if s else doc_id) for i, ((doc_id, _), s) in enumerate(zip(rows, sets)))


def check(docs):
    got = Counter(map(tuple, similar_documents(docs).select("doc_id", "n_shingles", "component_id").collect()))
    assert got == grouped([(r.doc_id, r.text) for r in docs.collect()])


def edited(rng, words, share):
    out = list(words)
    for _ in range(int(share * len(words))):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10 ** 6)}"
    return out


def test_copies_near_the_threshold(spark):
    rng, rows = random.Random(5), []
    for size in (3, 6, 9, 20, 43, 60, 150, 400):
        for _ in range(12):
            base = [f"w{rng.randrange(5000)}" for _ in range(size)]
            rows.append(" ".join(base))
            rows += [" ".join(edited(rng, base, s)) for s in (0, 0.01, 0.02, 0.03, 0.04, 0.06)]
            cut = rng.randrange(size)
            rows += [" ".join(base[cut // 4:]), " ".join(base[:size - cut // 4]).upper()]
    rng.shuffle(rows)
    check(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))


def test_passages_that_many_documents_share(spark):
    """Frequent shingles are indexed in pairs: documents made mostly of common passages."""
    rng = random.Random(6)
    passages = [[f"p{k}x{i}" for i in range(60)] for k in range(8)]
    rows = []
    for _ in range(700):
        own = [f"w{rng.randrange(10 ** 6)}" for _ in range(rng.choice((0, 4, 20, 60, 200)))]
        chosen = rng.sample(passages, rng.choice((1, 2, 3)))
        rows.append(" ".join(sum(chosen, []) + own))
    check(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))


def test_a_large_group_of_near_copies(spark):
    """More near copies than are compared at once, all different, and some chains on their edge."""
    rng = random.Random(7)
    base = [f"w{i}" for i in range(100)]
    rows = [" ".join(edited(rng, base, 0.01 * rng.choice((1, 1, 1, 2, 3)))) for _ in range(2600)]
    chain = list(base)
    for i in range(30):
        chain = chain[2:] + [f"c{i}a", f"c{i}b"]
        rows.append(" ".join(chain))
    check(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))


def test_a_common_first_line_makes_no_candidates(spark, monkeypatch):
    """Else all documents with that line would be compared with one another."""
    line = " ".join(f"l{i}" for i in range(13))
    texts = [f"{line}\n" + " ".join(f"d{d}w{i}" for i in range(41)) for d in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    seen, verify = [], similarity_join.verify

    def watched(index):
        entries = index.select("class", F.explode("signatures").alias("signature")).distinct()
        seen.append(entries.groupBy("signature").count().filter("count > 1").count())
        return verify(index)

    monkeypatch.setattr(similarity_join, "verify", watched)
    check(docs)
    assert seen == [0]


def test_dropping_copies_shuffles_no_texts(spark):
    texts = [" ".join(f"d{d}w{i}" for i in range(6)) for d in range(5000)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:3])), "doc_id long, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    try:
        kept = keep_one_of_each(docs)
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
        assert kept.count() == 5000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_given_documents_and_odd_rows(spark, mid_dir, odd_dir, odd_documents, no_documents):
    for docs in (read_table(spark, mid_dir, "documents"), read_table(spark, odd_dir, "documents"), odd_documents):
        check(docs)
    assert similar_documents(no_documents).collect() == []


def test_one_of_each_group_stays(odd_documents, no_documents):
    kept = keep_one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = sorted(r.doc_id for r in kept.filter("doc_id IS NOT NULL").collect())
    every = {r.doc_id for r in odd_documents.collect()} - {None}
    assert ids == sorted(every - {10})      # its text equals that of 9; repeated rows stay once
    assert keep_one_of_each(no_documents).collect() == []


def test_repeated_ids_lose_no_text(spark):
    a, b, c = ("one two three four five six", "seven eight nine ten eleven twelve", "red green blue black white grey")
    rows = [(5, a), (3, a), (3, b), (4, b), (7, c), (7, c), (None, c), (2, None), (2, None)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0), r.text or "") for r in kept) == [(0, c), (2, ""), (2, ""), (3, a), (3, b), (7, c)]


def test_components_of_long_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1500)] + [(5, 5), (2001, 2000)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    want = {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1500)} | {2000: 2000, 2001: 2000}
    assert got == want


@pytest.mark.parametrize("buckets", (256, 4096, 65536))
def test_dealt_shingles_keep_all_bits(spark, buckets):
    text = " ".join(f"w{i}" for i in range(3000))
    (sets,) = shingle_sets(pa.array([text]))
    docs = spark.createDataFrame([(text,)], "text string").coalesce(1)
    dealt = [r.asDict() for r in deal_tokens(docs, np.zeros(0, np.uint64), buckets).filter("tokens IS NOT NULL").collect()]
    assert np.array_equal(np.sort(np.concatenate([_joined(r) for r in dealt])), sets.tokens)
    assert int(sets.tokens.max()).bit_length() == TOKEN_BITS


def test_packed_numbers_come_back():
    for numbers in (np.zeros(0, np.uint16), np.array([0, 255, 256, 65535], np.uint16)):
        assert np.array_equal(unpacked(packed(numbers)), numbers)
