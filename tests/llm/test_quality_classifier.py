from reckon.llm.quality_classifier import keep_good_texts, quality_scores, score, train
from reckon.sources.tables import read_table


def test_held_out_documents_are_told_apart(spark, mid_dir):
    scores = quality_scores(spark, mid_dir)
    assert scores.count() == read_table(spark, mid_dir, "documents").count()
    rows = scores.filter("held_out").join(read_table(spark, mid_dir, "labels"), "doc_id").collect()
    good, bad = [r.score for r in rows if r.quality], [r.score for r in rows if not r.quality]
    area = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    right = sum(r.predicted == r.quality for r in rows) / len(rows)
    assert area >= 0.9 and right >= 0.9, (area, right)


def test_odd_rows(spark, mid_dir, odd_documents, no_documents):
    labels = read_table(spark, mid_dir, "labels")
    model = train(read_table(spark, mid_dir, "documents"), labels)
    rows = score(odd_documents, model).collect()
    assert sorted(r.doc_id or -1 for r in rows) == sorted(r.doc_id or -1 for r in odd_documents.collect())
    assert all(0 <= r.score <= 1 for r in rows)
    assert score(no_documents, model).collect() == []
    assert keep_good_texts(odd_documents, labels).columns == odd_documents.columns


def test_without_labels_every_score_is_the_prior(spark, odd_documents, no_documents):
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert {r.score for r in score(odd_documents, train(odd_documents, none)).collect()} == {train(odd_documents, none).prior}
    assert keep_good_texts(no_documents, none).collect() == []


def test_labels_of_absent_documents_do_not_count(spark, mid_dir):
    """Where most bad texts were removed before, the good ones that are left still score high."""
    labels = read_table(spark, mid_dir, "labels").select("doc_id", "quality")
    docs = read_table(spark, mid_dir, "documents").join(labels.filter("quality = 1"), "doc_id", "left_semi")
    absent = spark.range(1 << 40, (1 << 40) + 20 * labels.count()).selectExpr("id AS doc_id", "0 AS quality")
    assert keep_good_texts(docs, labels.unionByName(absent)).count() >= 0.95 * docs.count()
