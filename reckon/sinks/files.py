"""File-system helpers that go through Hadoop, so they work on any cluster store."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


STATE = "_CURRENT-"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def make_local_folder(spark: SparkSession, path: str) -> str | None:
    """Make the folder and return its plain path if it is a local or mounted one; None on any other store."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.getUri().getScheme() != "file":
        return None
    fs.mkdirs(hpath)
    return hpath.toUri().getPath()


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Write a small text file (a marker or pointer) atomically enough for a pointer."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.create(hpath, overwrite)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def publish(spark: SparkSession, folder: str, text: str) -> None:
    """Make ``text`` the current state of ``folder``: written aside, then renamed to the next number.

    A crash at any point leaves the old state or the new one.
    """
    number = 1 + max((int(name.rpartition("-")[2]) for name in _states(spark, folder)), default=0)
    aside = os.path.join(folder, f"_next-{uuid.uuid4().hex}")
    write_text(spark, aside, text)
    fs, source = _fs_and_path(spark, aside)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, f"{STATE}{number:012d}"))
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"another writer changed {folder} at the same time")


def published(spark: SparkSession, folder: str) -> str | None:
    """The current state of ``folder``, or None."""
    names = _states(spark, folder)
    return read_text(spark, os.path.join(folder, max(names))) if names else None


def _states(spark: SparkSession, folder: str) -> list[str]:
    return [name for name in list_names(spark, folder) if name.startswith(STATE)]


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        while (line := reader.readLine()) is not None:
            lines.append(line)
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]
