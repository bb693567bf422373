"""Shared lazy plans of one reconciliation run over a folder of tables.

Building a :class:`Run` only declares DataFrames; its two shared tables are
written when a job first asks for them.  Every job below derives from the
same few steps:

registry documents ─parse, write─▶ profile ─┐
intake files ────────────────────────────────────┴▶ intake check ─▶ accepted batches
parsed documents ⋈ accepted batches ─explode─▶ registry side ─┐
roster lines ─filter, dedup─▶ survivors ⋉ accepted batches ───┴▶ comparison, extras

The parsed documents are written once per run as a Parquet table below the
shared checkpoint root, because both the intake check and the registry
side read them and parsing is the costliest step per byte.  A written
table (unlike an RDD checkpoint) is columnar: the intake check reads only
the small profile columns, never the records.  Acceptance is joined to
the documents (one row each) before their records are exploded.

Accepted batches are one row per batch and are written as a small table
too, so its size is known when a join with it is planned: the roster and
the documents are filtered before the roster is deduplicated.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.functions.keys import roster_key
from reckon.operators.intake import accepted_batches, intake_check
from reckon.operators.reconcile import (compare_detail, extras_detail, keyed_registry, prepared_registry,
                                        with_registry_names)
from reckon.operators.roster import survivors, with_roster_names
from reckon.session import write_table
from reckon.sources.registry_xml import (document_profile, document_records,
                                         parse_registry_docs)
from reckon.sources.tables import Tables


class Run:
    """The reconciliation plans over the tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str | None = None, left_key=roster_key,
                 shared_parse: bool = True, tables=None, parsed: DataFrame | None = None):
        """Plans over the tables in ``data_dir``, or over ``tables``.

        ``tables`` is any object with DataFrame attributes named like the
        inbound tables; ``parsed`` supplies already parsed registry
        documents (for example parsed as they arrived in a stream).
        """
        self.spark = spark
        self.data_dir = data_dir
        self.tables = tables if tables is not None else Tables(spark, data_dir)
        self.left_key = left_key
        self.shared_parse = shared_parse
        if parsed is not None:
            self.__dict__["parsed_once"] = parsed
            self.__dict__["parsed"] = parsed

    @classmethod
    def single(cls, spark: SparkSession, data_dir: str) -> "Run":
        """A run for jobs that read the parsed documents only once (no checkpoint)."""
        return cls(spark, data_dir, shared_parse=False)

    def part(self, batches: DataFrame) -> "Run":
        """The same run for some accepted ``batches`` only, whose rows alone are read."""
        part = Run(self.spark, left_key=self.left_key, tables=self.tables, parsed=self.parsed)
        part.__dict__["accepted"] = self.accepted.join(batches, "batch_id", "left_semi")
        return part

    # -- registry ---------------------------------------------------------
    @cached_property
    def parsed_once(self) -> DataFrame:
        """Parsed documents for jobs that read them once."""
        return parse_registry_docs(self.tables.registry_docs)

    @cached_property
    def parsed(self) -> DataFrame:
        """Parsed documents, written once for jobs that read them more than once."""
        if not self.shared_parse:
            return self.parsed_once
        return write_table(self.parsed_once, "parsed-docs")

    @cached_property
    def profile(self) -> DataFrame:
        return document_profile(self.parsed)

    @cached_property
    def records(self) -> DataFrame:
        """Records of every well-formed document."""
        return document_records(self.parsed)

    @cached_property
    def registry(self) -> DataFrame:
        """Every record with its padded key and name forms."""
        return prepared_registry(self.records)

    # -- intake -----------------------------------------------------------
    @cached_property
    def check(self) -> DataFrame:
        return intake_check(self.tables.intake_files, self.profile)

    @cached_property
    def accepted(self) -> DataFrame:
        """Accepted batches; written once when the run shares its parse."""
        batches = accepted_batches(self.check)
        if not self.shared_parse or batches.isStreaming:
            return batches
        return write_table(batches, "accepted")

    def _only_accepted(self, df: DataFrame, col: str, accepted_col: str) -> DataFrame:
        keys = self.accepted.select(F.col(accepted_col).alias(col))
        return df.join(keys, col, "left_semi")

    # -- the two sides of accepted batches --------------------------------
    @cached_property
    def right_records(self) -> DataFrame:
        """Records of the single registry file of each accepted batch, with their key."""
        docs = self._only_accepted(self.parsed, "file_id", "registry_file_id")
        return keyed_registry(document_records(docs))

    @cached_property
    def right(self) -> DataFrame:
        """The same records with their names."""
        return with_registry_names(self.right_records)

    @cached_property
    def roster(self) -> DataFrame:
        """Roster lines of accepted batches."""
        return self._only_accepted(self.tables.roster_rows, "batch_id", "batch_id")

    @cached_property
    def left(self) -> DataFrame:
        """Roster survivors of accepted batches with key and name forms."""
        return with_roster_names(survivors(self.roster), self.left_key)

    # -- results ----------------------------------------------------------
    @cached_property
    def detail(self) -> DataFrame:
        return compare_detail(self.left, self.right)

    @cached_property
    def extras(self) -> DataFrame:
        return extras_detail(self.left, self.right_records)
