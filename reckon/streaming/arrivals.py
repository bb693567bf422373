"""Daily on-time and late roster arrivals, kept by a stateful stream.

A roster line is late when it is loaded a day or more after the first line
of its workbook.  The stream:

1. drops repeated ``row_id`` with ``dropDuplicatesWithinWatermark`` (state
   keyed by row id, so it spreads over all tasks);
2. keeps one small state per workbook with ``applyInPandasWithState``: the
   first load time, the load times of lines still within a day of it,
   and the number of late lines.  Only lines within the first day are
   kept, because an earlier arrival can only move that window earlier;
   a workbook's state is dropped 21 days after its first load, when the
   watermark says no more lines can come.
3. upserts each workbook's current counts by ``file_id``.

The day of a workbook is the UTC date of its first load.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from reckon.session import work_folder
from reckon.streaming.io import latest_per_key, read_log, run_available, table_stream, write_epoch

DAY_MICROS = 86_400_000_000
LATE_AFTER_MICROS = DAY_MICROS
KEEP_STATE_DAYS = 21

FILE_COUNTS_DDL = "file_id bigint, employer_id bigint, day date, on_time bigint, late bigint"
STATE_DDL = "payload string"


def _update_file(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    (file_id,) = key
    if state.hasTimedOut:
        state.remove()
        return
    saved = json.loads(state.get[0]) if state.exists else None
    first = saved["first"] if saved else None
    on_time = list(saved["on_time"]) if saved else []
    late = saved["late"] if saved else 0
    employer = saved["employer"] if saved else None
    for pdf in batches:
        if pdf.empty:
            continue
        micros = pdf["micros"].tolist()
        on_time.extend(micros)
        first = min([first, *micros]) if first is not None else min(micros)
        if employer is None:
            employer = int(pdf["employer_id"].iloc[0])
    keep = [t for t in on_time if t < first + LATE_AFTER_MICROS]
    late += len(on_time) - len(keep)
    state.update((json.dumps({"first": first, "on_time": keep, "late": late,
                              "employer": employer}),))
    state.setTimeoutTimestamp((first + KEEP_STATE_DAYS * DAY_MICROS) // 1000 + 1)
    day = pd.Timestamp(first, unit="us").date()
    yield pd.DataFrame({"file_id": [file_id], "employer_id": [employer], "day": [day],
                        "on_time": [len(keep)], "late": [late]})


def stream_daily_arrivals(spark: SparkSession, data_dir: str, out_root: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Per employer and day of first load: distinct roster lines that arrived on time and late."""
    root = out_root or work_folder(spark, "stream-arrivals")
    lines = (table_stream(spark, data_dir, "roster_rows", files_per_trigger)
             .select("row_id", "employer_id", "file_id", "loaded_at")
             .withWatermark("loaded_at", f"{KEEP_STATE_DAYS} days")
             .dropDuplicatesWithinWatermark(["row_id"])
             # As a number, a load time doesn't depend on the session's time zone.
             .withColumn("micros", F.unix_micros("loaded_at")))
    per_file = lines.groupBy("file_id").applyInPandasWithState(
        _update_file, FILE_COUNTS_DDL, STATE_DDL, "update", GroupStateTimeout.EventTimeTimeout)

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, root, "files", epoch)

    run_available(per_file.writeStream.outputMode("update").foreachBatch(handle),
                  os.path.join(root, "_checkpoint"))
    files = latest_per_key(read_log(spark, root, "files", FILE_COUNTS_DDL), ["file_id"])
    return (files.groupBy("employer_id", "day")
            .agg(F.sum("on_time").cast("bigint").alias("on_time"),
                 F.sum("late").cast("bigint").alias("late")))
