import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from reckon.llm.collocations import HatTrie, collocations, document_collocations

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, top=2000):
    """All results by counting every phrase."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(SMALL)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                own.update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if a >= 30 and len(p) > 1}
        inside = set()
        for longer, n in often.items():
            for size in range(2, len(longer)):
                inside |= {p for i in range(len(longer) - size + 1) if 100 * n >= 80 * own[p := longer[i:i + size]]}
        found = []
        for phrase, a in often.items():
            if phrase not in inside:
                cuts = [(own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
                found.append((-score, -a, " ".join(phrase).encode(), l, r))
        out |= {(lang, rank, p.decode(), -a, l, r, totals[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)}
    return out


def test_made_up_texts(spark):
    pick = random.Random(5)
    words = ["the", "The", "of", "new", "york", "city", "hall", "Ä", "x-1", "|"]
    rows = []
    for i in range(400):
        text = "".join(pick.choice(words) + pick.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "!?", ","]) for _ in range(60))
        rows.append((pick.choice(["en", "de", None, "und"]), text + "New York City Hall. " * pick.choice([0, 1, 3])))
    rows += [("en", None), (None, ""), ("fr", " .. "), ("es", "ha " * 90), ("en", "long " * 50_000 + "end")]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("id", F.lit("another column")).repartition(5)
    for top in (2000, 7):
        got = collocations(docs, top).collect()
        assert {tuple(r) for r in got} == expected(rows, top) and len({(r.lang, r.rank) for r in got}) == len(got)


def test_given_documents(spark, mid_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{mid_dir}/documents.parquet").select("lang", "text").collect()]
    assert {tuple(r) for r in document_collocations(spark, mid_dir).collect()} == expected(rows)


def test_odd_and_empty_tables(odd_documents, no_documents):
    rows = [tuple(r) for r in odd_documents.select("lang", "text").collect()]
    assert {tuple(r) for r in collocations(odd_documents).collect()} == expected(rows)
    assert collocations(no_documents).collect() == []


def test_trie_counts_and_spills_whole_subtrees():
    pick = np.random.default_rng(4)
    for words in (2, 3, 4):
        trie, want, got = HatTrie(words), Counter(), Counter()
        for _ in range(6):
            phrases = pick.integers(0, 12, (20_000, words), dtype=np.uint64)
            want.update(map(tuple, phrases.tolist()))
            trie.add(phrases)
            runs, counts = trie.spill(trie.size // 2)
            left = {next(iter(path)) for path, _ in trie.containers(trie.root) if path}
            assert not left & set(runs[:, 0].tolist())
            for phrase, n in zip(runs.tolist(), counts.tolist()):
                got[tuple(phrase)] += n
        for phrase, n in zip(*[x.tolist() for x in trie.spill(0)]):
            got[tuple(phrase)] += n
        assert got == want and trie.size == 0
