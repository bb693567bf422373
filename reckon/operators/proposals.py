"""One-to-one proposals between people left over on both sides of a batch, closest first.

Key and name may differ by three edits together, so one of the two differs by one edit at most.
Two texts are that close only if they share a *variant*: the text itself, or the text without one
of its characters.  An equi-join on the variants therefore finds every candidate.

Proposals follow the order of all candidates, but needn't be made one after the other: a candidate
that comes first both for its person and for its record is proposed whatever happens elsewhere.
Each round proposes all of these at once and drops what they rule out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.operators.typos import one_deleted
from reckon.session import temporary_tables, work_folder, write_table

PERSON = ["batch_id", "left_file_id", "left_src_row"]
RECORD = ["batch_id", "record_no"]
RESULT = [*PERSON, "record_no", "left_key", "extra_key", "key_distance", "name_distance"]


def _by_variant(side: DataFrame, text: str) -> DataFrame:
    return side.withColumn("variant", F.explode(F.array_distinct(F.concat(F.array(text), one_deleted(text)))))


def candidates(people: DataFrame, records: DataFrame, most: int = 3) -> DataFrame:
    """Pairs of a batch whose keys and names differ by ``most`` edits together, three at most.

    ``people`` holds ``PERSON``, ``left_key`` and ``left_name``; ``records`` holds ``RECORD``, ``extra_key``
    and ``extra_name``.  No key or name is null or empty.
    """
    found = None
    for left, right in (("left_key", "extra_key"), ("left_name", "extra_name")):
        pairs = _by_variant(people, left).join(_by_variant(records, right), ["batch_id", "variant"]).select(
            *PERSON, "record_no", "left_key", "extra_key",
            F.levenshtein("left_key", "extra_key").cast("long").alias("key_distance"),
            F.levenshtein("left_name", "extra_name").cast("long").alias("name_distance"))
        pairs = pairs.filter(F.col("key_distance") + F.col("name_distance") <= most)
        found = pairs if found is None else found.unionByName(pairs)
    return found.dropDuplicates([*PERSON, "record_no"])


def propose(pairs: DataFrame) -> DataFrame:
    """Candidates in order of distance, each kept unless its person or record is taken already."""
    spark = pairs.sparkSession
    chosen = work_folder(spark, "proposals")
    order = F.struct((F.col("key_distance") + F.col("name_distance")).alias("distance"), "name_distance",
                     "left_file_id", "left_src_row", "record_no")
    with temporary_tables(spark):
        open_pairs = write_table(pairs.select(*RESULT, order.alias("order")), "open-pairs")
        open_pairs.limit(0).select(*RESULT).write.parquet(chosen)
        while not open_pairs.isEmpty():
            first = [open_pairs.groupBy(*side).agg(F.min("order").alias("order")) for side in (PERSON, RECORD)]
            now = write_table(open_pairs.join(first[0], [*PERSON, "order"], "left_semi").join(
                first[1], [*RECORD, "order"], "left_semi").select(*RESULT), "first-pairs")
            now.write.mode("append").parquet(chosen)
            open_pairs = write_table(open_pairs.join(now, PERSON, "left_anti").join(now, RECORD, "left_anti"), "open-pairs")
    return spark.read.schema(pairs.select(*RESULT).schema).parquet(chosen)
