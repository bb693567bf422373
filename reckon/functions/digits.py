"""Reading run numbers written with decimal digits of any script."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def _decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII equivalent.

    The table is generated from the Unicode database rather than written out.
    """
    source, target = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            source.append(ch)
            target.append(str(unicodedata.decimal(ch)))
    return "".join(source), "".join(target)


def ascii_digits(col: Column) -> Column:
    """Replace decimal digits of any script by ASCII digits."""
    source, target = _decimal_digit_table()
    return F.translate(col, source, target)


def run_number(col: Column) -> Column:
    """The integer value of an all-digit entry name, null for anything else.

    ``'007'`` is 7 and Arabic-Indic ``'١٢'`` is 12; ``''``, ``'tmp'`` and
    ``'4_old'`` are null.
    """
    text = ascii_digits(col)
    return F.when(text.rlike(r"^[0-9]+\z"),
                  text.try_cast("decimal(38,0)").try_cast("bigint"))
