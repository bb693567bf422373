"""Consecutive row numbers in a total order, without a single-task window.

``row_number()`` over a window puts a whole group (or, without
``partitionBy``, the whole table) into one task.  Here the rows are
range-partitioned on (group, order) so that even one huge group spans many
partitions, sorted within each partition, and then numbered as

    row_no = rows of the same group in earlier partitions + position in this partition + 1

The per-(partition, group) counts are a small summary (at most one row per
partition and group boundary).  The range-partitioned rows, with their
partition id and position as columns, are written once as a table below
the shared checkpoint root: the sampled range boundaries and therefore the
positions must not change if a task is re-run after an executor is lost,
and the written table is computed once and read back column-pruned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reckon.session import write_table

_POSITION_BITS = 33  # monotonically_increasing_id = (partition index << 33) + row index


def number_rows(df: DataFrame, order: list[Column], group: list[str] | None = None,
                out: str = "row_no", global_out: str | None = None,
                partitions: int | None = None) -> DataFrame:
    """Add ``out``: 1..n within each ``group`` in ``order`` (ties must be broken by ``order``).

    With ``global_out`` also add a number running over all rows, in the
    order (group, order).
    """
    group = list(group or [])
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), _POSITION_BITS)))
    ranged = write_table(ranged, "numbered")

    summary = ranged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"),
                                                 F.min("_idx").alias("_first"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    cols = ["_pid", *group, "_before", "_first"]
    if global_out:
        # Rows of all earlier partitions; the window spans one row per partition.
        totals = summary.groupBy("_pid").agg(F.sum("_n").alias("_pn"))
        all_earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
        totals = totals.withColumn("_part_offset",
                                   F.coalesce(F.sum("_pn").over(all_earlier), F.lit(0)))
        summary = summary.join(totals.select("_pid", "_part_offset"), "_pid")
        cols.append("_part_offset")
    numbered = ranged.join(summary.select(*cols), ["_pid", *group])
    numbered = numbered.withColumn(
        out, (F.col("_before") + F.col("_idx") - F.col("_first") + 1).cast("bigint"))
    if global_out:
        numbered = numbered.withColumn(
            global_out, (F.col("_part_offset") + F.col("_idx") + 1).cast("bigint"))
    return numbered.drop("_pid", "_idx", "_before", "_first", "_part_offset")
