"""Tables with a folder per value: laid out as Spark does, without a process for every file."""

from pathlib import Path
from reckon.sinks.staging import replace_table


def folders(root):
    return {str(file.parent.relative_to(root)) for file in Path(root).rglob("*.parquet")}


def test_a_table_by_batch_needs_no_process_per_file(spark, tmp_path):
    path = replace_table(spark.range(40).selectExpr("id % 20 batch_id", "id"), str(tmp_path), by="batch_id")
    assert folders(path) == {f"batch_id={b}" for b in range(20)}
    # Hadoop leaves a checksum beside every file that it creates itself.
    assert not list(Path(path).rglob("batch_id=*/.*.crc"))
    assert spark.read.parquet(path).count() == 40
