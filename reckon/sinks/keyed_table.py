"""Kept tables that grow by merging: rows in buckets by key, of which a merge rewrites only those it touches.

Every merge writes the buckets of the keys it updates to a folder of its own, and then publishes
which folder holds the live version of each bucket.  Readers see all of a merge or nothing of it,
and a merge that breaks off changes nothing.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.sinks.files import list_names, publish, published

BUCKETS = 64     # of a new table; one task writes a bucket, so large tables want more


class KeyedTable:
    """A table in ``folder`` with rows of ``schema``, kept together by ``keys``."""

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], schema: str, buckets: int = BUCKETS):
        self.spark, self.folder, self.keys, self.schema = spark, folder, keys, schema
        state = json.loads(published(spark, folder) or "{}")
        self.buckets: int = state.get("buckets", buckets)
        self.live: dict[str, str] = state.get("live", {})

    def read(self, only: Iterable[str] | None = None) -> DataFrame:
        """The current rows; those of some buckets ``only``, whose files alone are read."""
        wanted = self.live if only is None else set(only) & set(self.live)
        paths = [os.path.join(self.folder, self.live[b], f"bucket={b}") for b in wanted]
        empty = self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(empty.schema).parquet(*paths) if paths else empty

    def merge(self, updates: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> list[str]:
        """Replace the rows of the updated keys' buckets by ``combine(current, updates)``; return these buckets."""
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("string")
        touched = [r[0] for r in updates.select(bucket).distinct().collect()]      # at most one row per bucket
        if not touched:
            return []
        version = f"v-{uuid.uuid4().hex}"
        columns = self.spark.createDataFrame([], self.schema).columns
        (combine(self.read(touched), updates).select(*columns, bucket.alias("bucket")).repartition("bucket")
         .write.partitionBy("bucket").parquet(os.path.join(self.folder, version)))
        written = {name.partition("=")[2] for name in list_names(self.spark, os.path.join(self.folder, version))}
        self.live = {b: v for b, v in self.live.items() if b not in touched} | {b: version for b in touched if b in written}
        publish(self.spark, self.folder, json.dumps({"buckets": self.buckets, "live": self.live}))
        return touched
