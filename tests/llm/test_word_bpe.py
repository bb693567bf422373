import os
import random
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reckon.llm.word_bpe import VOCABULARY, decoded, encoded, load, token_digests
from reckon.sources.tables import read_table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
LIBRARY = Tokenizer.from_file(PATH)


def check(docs):
    """Ids and decoded texts are those of the public library."""
    ids = docs.select("text", encoded(F.col("text"), PATH).alias("ids"))
    rows = ids.withColumn("back", decoded(F.col("ids"), PATH)).collect()
    for row in rows:
        want = LIBRARY.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want, (row.text or "")[:80]
        assert row.back == LIBRARY.decode(want, skip_special_tokens=False)
    return rows


def test_odd_rows(odd_documents, no_documents):
    assert len(check(odd_documents)) == odd_documents.count()
    assert check(no_documents) == []


def test_made_up_words():
    bpe, pick = load(PATH), random.Random(3)
    words = ["".join(pick.choices("abeinrst", k=pick.choice((1, 3, 9, 30, 64, 65, 200, 3000)))) for _ in range(300)]
    words += ["ab" * 5000, "ΑΣ ΟΔΟΣ. İI ǅ ß", "é ﬁ ½ Ⅷ ²3 १२", "it's I'LL we'Ve '' 'S", "a\x1cb\x85c d　e",
              "<|startoftext|>Hi<|endoftext|><|endoftext", "\U0001f600퟿\x00\x7f"]
    for word in words:
        assert np.frombuffer(bpe.encode(word), "<u4").tolist() == LIBRARY.encode(word, add_special_tokens=False).ids, word[:50]


def test_digests(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, small_dir, "documents").collect()}
    rows = token_digests(spark, small_dir).collect()
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    for r in rows:
        ids = LIBRARY.encode(texts[r.doc_id], add_special_tokens=False).ids
        back = LIBRARY.decode(ids, skip_special_tokens=False)
        assert r[1:] == (len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(back.encode()).hexdigest())
