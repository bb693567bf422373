import os
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from reckon.llm.packing import VOCABULARY, pack
from reckon.sources.tables import read_table

FOLDER = os.environ["TOKENIZER_DIR"]


def check(docs, length=1024):
    """Pieces of a document make up its ids, and sequences are full but for the last."""
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    want = Counter((r.doc_id, tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0])) for r in docs.collect())
    sequences = defaultdict(list)
    for r in pack(docs, os.path.join(FOLDER, VOCABULARY), length).collect():
        sequences[r.sequence_id].append(r)
    got, open_ids = Counter(), []
    for k in range(len(sequences)):
        at = 0
        for r in sorted(sequences[k], key=lambda r: r.offset):
            ids = np.frombuffer(r.ids, "<u4").tolist()
            assert r.offset == at and r.length == len(ids) and r.start == len(open_ids)
            at, open_ids = at + len(ids), open_ids + ids
            if len(open_ids) == r.doc_tokens:
                got[r.doc_id, tuple(open_ids)] += 1
                open_ids = []
        assert at == length or k == len(sequences) - 1
    assert got == want and not open_ids


def test_given_documents(spark, small_dir):
    check(read_table(spark, small_dir, "documents"))


def test_odd_rows(odd_documents, no_documents):
    check(odd_documents)
    check(odd_documents.filter("length(text) < 100"), 4)
    assert pack(no_documents, os.path.join(FOLDER, VOCABULARY)).collect() == []


def test_control_strings_are_one_id(spark):
    # Made-up texts that hold the control string.
    texts = ["<|endoftext|>", "one <|endoftext|> two", "a<|endoftext|><|endoftext|>\n b", "<|endoftext|", "<|ENDOFTEXT|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    check(docs)
    assert pack(docs.limit(1), os.path.join(FOLDER, VOCABULARY)).first().doc_tokens == 2


def test_very_long_gaps(spark):
    texts = [" " * 1_000_000 + "a", "a\n" + "\n \t" * 200_000 + "b c", "x" * 200_000 + " " * 150_000]
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
