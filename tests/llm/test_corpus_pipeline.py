import shutil

import corpus_pipeline
from reckon.sources.tables import read_table


def test_stages_keep_columns_and_drop_what_they_reject(spark, mid_dir):
    docs = read_table(spark, mid_dir, "documents")
    columns, left = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, mid_dir).persist()
        assert docs.columns == columns
        left.append(docs.count())
    assert left[0] > left[1] >= left[2] > left[3] == left[4] > left[0] / 3
    packed = corpus_pipeline.run(spark, mid_dir)
    assert packed.select("doc_id").distinct().count() == left[4]


def test_odd_and_empty_tables(spark, odd_dir, tmp_path):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
    read_table(spark, odd_dir, "documents").limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    shutil.copyfile(f"{odd_dir}/labels.parquet", tmp_path / "labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
