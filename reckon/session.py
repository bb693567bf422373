"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around.  AQE re-plans joins from runtime
# sizes (broadcast only when a side is measured small, split skewed
# partitions) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "reckon",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Only a local-mode session without one gets a fresh
    temporary folder, because there every task shares one file system.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = sc._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster run needs a shared folder")
        root = tempfile.mkdtemp(prefix="reckon-ckpt-")
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder below the shared checkpoint root, unique to this call."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


# For each open ``temporary_tables`` block, the folders written in it.
_blocks: ContextVar[tuple[list[str], ...]] = ContextVar("temporary_tables", default=())


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Tables that ``write_table`` writes inside this block are removed at its end.

    Only a table written with ``keep`` outlives it, so a block ends by keeping its result.
    New folders made in another way are removed too once they are added to the list that it yields.
    """
    written: list[str] = []
    token = _blocks.set((*_blocks.get(), written))
    try:
        yield written
    finally:
        _blocks.reset(token)
        for path in written:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def write_table(df: DataFrame, purpose: str, keep: bool = False) -> DataFrame:
    """Write ``df`` as Parquet to a new folder below the shared root and read it back.

    This cuts the lineage like a checkpoint does, survives lost executors,
    and keeps the result columnar, so later reads prune columns.  ``keep`` hands
    the table to whatever surrounds the innermost ``temporary_tables`` block.
    """
    spark = df.sparkSession
    path = work_folder(spark, purpose)
    owner = _blocks.get()[:-1] if keep else _blocks.get()
    if owner:
        owner[-1].append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)
