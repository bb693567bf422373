"""Staging tables that are replaced as a whole.

A staging table lives in a folder holding immutable versions and small state files, the last of
which names the live version.  Replacing it writes a complete new version first and only then
publishes its name, so readers see either the old content or the new, never a half-written
table, and a failed write leaves the old content live.  Old versions are left in place.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reckon.sinks.files import publish, published
from reckon.sinks.folders import write_new_folders


def replace_table(df: DataFrame, folder: str, by: str | None = None) -> str:
    """Write ``df`` as the new content of the staging table in ``folder``; return the version path.

    With ``by``, every value of that column gets a folder of its own.
    """
    version = f"v-{uuid.uuid4().hex}"
    path = os.path.join(folder, version)
    # Rebalancing keeps a value's rows together, but lets several tasks write a large one.
    if by:
        write_new_folders(df.hint("rebalance", by).sortWithinPartitions(by), [by], path)
    else:
        df.write.mode("errorifexists").parquet(path)
    publish(df.sparkSession, folder, version)
    return path


def read_table(spark: SparkSession, folder: str, schema: StructType | None = None) -> DataFrame:
    """The live content of a staging table; one written ``by`` a column needs its ``schema``."""
    version = published(spark, folder)
    if not version:
        raise FileNotFoundError(f"no staging table in {folder}")
    path = os.path.join(folder, version.strip())
    return spark.read.schema(schema).parquet(path).select(*schema.names) if schema else spark.read.parquet(path)
