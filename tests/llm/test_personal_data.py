import re
from collections import Counter

from pyspark.sql import functions as F

from reckon.llm.personal_data import KINDS, find_personal_data, known_spans, luhn, personal_data, redact, written
from reckon.sources.tables import read_table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Made up for the test: forms on the edge of every pattern.
FORMS = ["a@b", "a@b.c", "x a.b%c@d-e.f.g.", "@x.y", "a@b.c@d.e", "1.2.3.4", "1.2.3.4.5.6.7.8", "256.1.1.1 1.1.1.1", "001.02.3.4",
         "1234.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112", "x4111111111111111y", "0000000000000", "1 2 3 4 5 6 7 8 9 0 1 2",
         "+1 (555) 010-9999.", "+12", "++49 30 1234567", "+1234567890123456", "+1.2.3.4.5.6.7.8.9", "a@b..c", "a@b.c-", "éa@b.cd",
         "١٢٣.1.1.1", "+49 30 12345678 and 10.0.0.1, b@c.de"]


def passes(kind, match):
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
        return 12 <= len(digits) <= 19 and (sum(doubled) + sum(digits[::-2])) % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def plain(text):
    found = [(m.start(), k, m.end()) for k, kind in enumerate(KINDS)
             for m in re.finditer(PATTERNS[kind], text or "") if passes(kind, m[0])]
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


def check(docs):
    got = find_personal_data(docs).select("doc.doc_id", written(F.col("known")), written(F.col("spans"))).collect()
    assert Counter((r[0], r[1]) for r in got) == Counter((r.doc_id, plain(r.text)) for r in docs.collect())
    for _, known, spans in got:
        assert not Counter(filter(None, known.split(","))) - Counter(spans.split(","))


def test_fixed_patterns(spark, mid_dir, odd_dir, odd_documents):
    forms = FORMS + [f"{a} {b}" for a in FORMS for b in FORMS]
    check(spark.createDataFrame(list(enumerate(forms)), "doc_id long, text string"))
    for docs in (read_table(spark, mid_dir, "documents"), read_table(spark, odd_dir, "documents"), odd_documents):
        check(docs)


def test_counts_per_kind(spark, tmp_path):
    # Made-up texts with different numbers of each kind.
    texts = [None, "a@b.cd", "1.2.3.4 and 5.6.7.8", "4111 1111 1111 1111", "+49 30 1234567, +49 30 1234568, +49 30 1234569 or a@b.cd"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in personal_data(spark, str(tmp_path)).collect()}
    assert got == {0: (0, 0, 0, 0), 1: (1, 0, 0, 0), 2: (0, 2, 0, 0), 3: (0, 0, 1, 0), 4: (1, 0, 0, 3)}


def test_contexts_discover_identifiers_that_no_pattern_knows(spark):
    # Made-up texts: a phrase that introduces known numbers also introduces one of another form.
    texts = [f"For help please dial +49 30 55501{i:02d} today." for i in range(12)]
    texts += ["For help please dial 030 555 0199 today.", "It took 030 555 0198 steps.", "Nothing to see here."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in redact(docs).collect()}
    assert all(clean[i] == "For help please dial <PHONE> today." for i in range(13))
    assert [clean[13], clean[14]] == texts[13:]


def test_loose_numbers_are_found_whole(spark):
    # Made-up numbers in forms that only their context gives away, in a sentence and at its end.
    phones = ["030 555 0199", "555-0199", "030 5550199", "0305550199", "(555) 555-0199", "(555)555-0199", "1-800-555-0199", "030 / 555 01 99"]
    cards = ["4111111111111112", "4111 1111 1111 1112", "4111-1111-1111-1112"]
    texts = [f"please dial +49 30 55501{i:02d} today" for i in range(80)]
    texts += [f"charge my card {n} today" for n in range(4000000000000000, 4000000000001200) if luhn(str(n))]
    known = len(texts)
    texts += [f"please dial {x}{end}" for x in phones for end in (" today", ".", ". Thanks", "!")]
    texts += [f"charge my card {x}{end}" for x in cards for end in (" today", ".", ". Thanks", "!")]
    clean = redact(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in clean:
        if r.doc_id >= known:
            start, kind = ("please dial", "PHONE") if texts[r.doc_id].startswith("please") else ("charge my card", "CARD")
            assert re.fullmatch(rf"{start} <{kind}>( today|\.|\. Thanks|!)", r.text), (texts[r.doc_id], r.text)


def test_frequent_unseen_forms_and_chains_of_contexts(spark):
    # Made-up texts: each phrase shares its numbers with the next one; only the first has known numbers.
    texts = [f"please dial +49 30 55501{i:02d} today" for i in range(12)]
    phrases = ["please dial", "our fax", "mobile line", "night desk", "front office"]
    for k, phrase in enumerate(phrases):
        texts += [f"{phrase} 030 555 {n:04d} today" for n in range(20 * k, 20 * k + 40)]
    hidden = len(texts)
    # Numbers of the same form where years and amounts stand as well are none.
    texts += [f"in about +49 30 55502{i:02d} cases" for i in range(6)] + [f"in about {n} cases" for n in range(1990, 2020)]
    texts += [f"in about 040 777 {n:04d} cases" for n in range(30)]
    clean = {r.doc_id: r.text for r in redact(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert all("<PHONE> today" in clean[i] for i in range(hidden))
    assert all(clean[i] == texts[i] for i in range(hidden + 6, len(texts)))


def test_redacted_rows_keep_their_columns(odd_documents, no_documents):
    clean = redact(odd_documents)
    assert clean.columns == odd_documents.columns
    assert Counter(clean.collect()) == Counter(odd_documents.collect())
    assert redact(no_documents).collect() == []


def test_addresses_with_thousands_of_zeros():
    assert known_spans("0" * 5000 + ".0.0.0 and " + "0" * 5000 + "256.0.0.0") == [(0, 1, 5006)]
