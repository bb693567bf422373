"""Reading the inbound tables.

Every job takes the folder holding the tables as an argument; each table is
one Parquet dataset named after it.  Reading only declares the scan, so
Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("employers", "intake_files", "roster_rows", "registry_docs", "run_log")

# Columns of a staged roster row, in the order the staging table keeps them.
ROSTER_COLUMNS = ("row_id", "batch_id", "file_id", "src_row", "os_cislo", "rod_cislo",
                  "jmeno", "prijmeni", "poc_cisel", "name_1", "celk_odv")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the inbound tables of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
