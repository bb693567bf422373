"""Name forms used to sort, compare and display people.

* ``full_name``     – given name, a space and surname; null if either part is null.
* ``sort_name``     – the report's sort form: ``-``/``_`` as spaces, double
  spaces merged once, each word's first ASCII letter upper-cased and its
  other ASCII letters lower-cased; accents are kept.
* ``compare_name``  – the form two names are compared in: ``-``/``_`` as
  spaces, compatibility-decomposed with combining marks dropped,
  lower-cased, white-space runs collapsed and trimmed; ``''`` for null.
* ``display_name``  – ``compare_name`` with every word capitalised.

Everything runs as built-in Spark expressions except the accent fold:
Spark has no Unicode normalisation, so that single step is an
Arrow-batched pandas UDF over Python's ``unicodedata``.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from reckon.functions.keys import WHITESPACE_CLASS

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def fold_text(text: str) -> str:
    """NFKD with every character of non-zero combining class removed.

    ``Šárka`` gives ``Sarka`` and ``ﬁ`` gives ``fi``; ``ł``, ``ø`` and ``ß``
    have no decomposition and stay.  Case and spaces are unchanged.
    """
    if text.isascii():
        return text
    return "".join(c for c in unicodedata.normalize("NFKD", text)
                   if not unicodedata.combining(c))


@pandas_udf(StringType())
def _fold_udf(values: pd.Series) -> pd.Series:
    # Names repeat heavily, so fold each distinct value of the batch once.
    cache: dict[str, str] = {}
    out = []
    for value in values:
        if not isinstance(value, str):
            out.append(None)
            continue
        folded = cache.get(value)
        if folded is None:
            folded = cache[value] = fold_text(value)
        out.append(folded)
    return pd.Series(out, dtype=object)


def fold_accents(col: Column) -> Column:
    """Accent-free form of a string column (null stays null)."""
    return _fold_udf(col)


def full_name(given: Column, surname: Column) -> Column:
    """``given + ' ' + surname``; null when either part is null."""
    return F.concat(given, F.lit(" "), surname)


def hyphens_to_spaces(col: Column) -> Column:
    return F.translate(col, "-_", "  ")


def collapse_whitespace(col: Column) -> Column:
    """Unicode white-space runs to one space, then trimmed."""
    return F.trim(F.regexp_replace(col, rf"(?U){WHITESPACE_CLASS}+", " "))


def compare_name_from_folded(folded: Column) -> Column:
    """Finish a comparison name from already folded text."""
    return F.coalesce(collapse_whitespace(F.lower(folded)), F.lit(""))


def compare_name(full: Column) -> Column:
    """The comparison form of a full name; ``''`` when the name is null."""
    return compare_name_from_folded(fold_accents(hyphens_to_spaces(full)))


def display_name(compare: Column) -> Column:
    """Capitalise each space-separated word of a comparison name."""
    return F.initcap(compare)


def sort_name(full: Column) -> Column:
    """The report's sort form of a full name (accents kept, ASCII title case)."""
    spaced = F.replace(hyphens_to_spaces(full), F.lit("  "), F.lit(" "))
    words = F.split(spaced, " ", -1)
    titled = F.transform(
        words,
        lambda w: F.concat(F.translate(F.substring(w, 1, 1), ASCII_LOWER, ASCII_UPPER),
                           F.translate(F.substring(w, 2, 1 << 30), ASCII_UPPER, ASCII_LOWER)))
    return F.array_join(titled, " ")


def non_ascii_count(col: Column) -> Column:
    """Number of characters above U+007F."""
    return F.length(F.regexp_replace(col, r"[\x00-\x7f]", ""))


def name_columns(given: Column, surname: Column, prefix: str = "") -> list[Column]:
    """``full_name``, ``sort_name``, ``compare_name`` and ``display_name`` columns."""
    full = full_name(given, surname)
    compare = compare_name(full)
    return [full.alias(f"{prefix}full_name"), sort_name(full).alias(f"{prefix}sort_name"),
            compare.alias(f"{prefix}compare_name"),
            display_name(compare).alias(f"{prefix}display_name")]
