import os

import pytest

from reckon.session import checkpoint_root, temporary_tables, write_table


def test_only_kept_tables_outlive_their_block(spark):
    root = checkpoint_root(spark)
    before = set(os.listdir(root))
    with temporary_tables(spark):
        with temporary_tables(spark):
            first = write_table(spark.range(5), "first")
            second = write_table(first.filter("id > 2"), "second", keep=True)
        assert second.count() == 2 and len(set(os.listdir(root)) - before) == 1
        third = write_table(second, "third", keep=True)
    assert third.count() == 2
    assert [name.split("-")[0] for name in set(os.listdir(root)) - before] == ["third"]


def test_tables_go_when_the_block_fails(spark):
    before = set(os.listdir(checkpoint_root(spark)))
    with pytest.raises(ValueError), temporary_tables(spark):
        write_table(spark.range(5), "first")
        raise ValueError
    assert set(os.listdir(checkpoint_root(spark))) == before
