"""Roster audits on hand-built lines, checked by hand and against their SQL statements.

All people and numbers are made up for the tests.
"""

import pytest
from golden import BATCH, write_tables
from sqlcheck import assert_same

from reckon.plans import roster_audit

# src_row, os_cislo, rod_cislo, jmeno, prijmeni, poc_cisel, name_1, celk_odv
LINES = [
    # one person typed three ways: padded and float-like personnel numbers
    (2, "1", "8001010001", "Jan", "Novak", 1.0, "1", 100.0),
    (3, " 1 ", "8001010001", "Jan", "Novak", 1.0, "1", 100.0),
    (4, "1.0", "8001010001", "Jan", "Novak", 1.0, "1", 100.0),
    # two personnel numbers under one birth number
    (5, "2", "8001010002", "Eva", "Mala", 1.0, "1", 100.0),
    (6, "3", "8001010002", "Iva", "Mala", 0.0, "1", 100.0),
    # the key typed as a float; a null personnel number is left out of the count
    (7, "4", "8001010003.0", "Ota", "Maly", 1.0, "1", 100.0),
    (8, "5 ", "8001010003", "Ida", "Maly", 1.0, "1", 100.0),
    (9, None, "8001010003", "Ivo", "Maly", 1.0, "1", 100.0),
    # a slash form cut to its last ten characters
    (10, "6", "800101/0014", "Ema", "Ticha", 1.0, "1", 100.0),
    (11, "7", "800101/0014", "Ela", "Ticha", 1.0, "1", 100.0),
    # null birth numbers never form a key
    (12, "8", None, "Adam", "Kral", 1.0, "1", 100.0),
    (13, "9", None, "Petr", "Kral", 1.0, "1", 100.0),
    # a line delivered twice, identical; another key holder beside it
    (20, "10", "8001010009", "Olga", "Pokorna", 1.0, "1", 100.0),
    (20, "10", "8001010009", "Olga", "Pokorna", 1.0, "1", 100.0),
    (21, "11", "8001010009", "Alena", "Pokorna", 1.0, "1", 100.0),
    # a line delivered twice with a changed name; one personnel number only
    (22, "12", "8001010010", "Ana", "Hora", 1.0, "1", 100.0),
    (22, "12", "8001010010", "Anna", "Hora", 1.0, "1", 100.0),
]


@pytest.fixture(scope="module")
def lines_dir(tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("lines")), roster=LINES)


def test_shared_birth_numbers(spark, lines_dir):
    got = roster_audit.shared_birth_numbers(spark, lines_dir)
    assert sorted(tuple(r) for r in got.collect()) == sorted([
        (BATCH, "8001010002", 2, 2), (BATCH, "8001010003", 2, 3),
        (BATCH, "00101/0014", 2, 2), (BATCH, "8001010009", 2, 2)])
    assert_same(got, lines_dir, roster_audit.SHARED_BIRTH_NUMBERS_SQL)


def test_redelivered_rows(spark, lines_dir):
    got = roster_audit.redelivered_rows(spark, lines_dir)
    assert sorted(tuple(r) for r in got.collect()) == [(1020, BATCH, 2, True),
                                                       (1022, BATCH, 2, False)]
    assert_same(got, lines_dir, roster_audit.REDELIVERED_ROWS_SQL)
