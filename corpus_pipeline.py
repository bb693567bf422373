"""From raw documents to packed training sequences, in five stages.

Every stage works on all documents that the one before it kept, and its result is written as
Parquet before the next one reads it, so a lost executor costs no more than a stage's work.
All stages but the last return the columns of ``documents``.

Defined cases are those of the operators: a null or empty text is rejected by the quality
rules, repeated rows count as copies of which one stays, and an empty table gives an empty
result.  Other columns of the input are kept up to the last stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reckon.llm import packing, personal_data, quality_classifier, quality_rules, similarity_join
from reckon.session import temporary_tables, write_table
from reckon.sources.tables import read_table


def by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that break a quality rule."""
    return quality_rules.keep_good_texts(docs)


def by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that score low; the classifier learns from the labelled documents."""
    return quality_classifier.keep_good_texts(docs, read_table(spark, sf_dir, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return similarity_join.keep_one_of_each(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.redact(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all texts, cut into sequences of equal length."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("quality rules", by_rules),
    ("quality classifier", by_classifier),
    ("near duplicates", one_of_each),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_tables(spark):
            docs = write_table(stage(spark, docs, sf_dir), name.replace(" ", "-"), keep=True)
    return docs
