"""Comparison keys built from typed identifiers.

Roster birth numbers arrive as typed in a workbook (``123``, ``123.0``,
``800101/0014``); registry numbers arrive as XML text.  Both sides are
brought to a fixed textual width before they are compared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_WIDTH = 10

# A Java regular expression for "white space" as Python's str.split() sees it:
# the Unicode White_Space property plus the four ASCII separators FS, GS, RS, US.
WHITESPACE_CLASS = r"[\s\x1c-\x1f]"


def drop_float_suffix(col: Column) -> Column:
    """Drop a trailing ``.0`` from an all-digit value (a whole number stored as a float)."""
    return F.regexp_replace(col, r"^([0-9]+)\.0\z", "$1")


def roster_key(col: Column, width: int = KEY_WIDTH) -> Column:
    """Roster key: zero-prefix and keep the *last* ``width`` characters.

    Nothing else is removed, so a long value loses its leading characters;
    null stays null.
    """
    text = drop_float_suffix(col.cast("string"))
    return F.right(F.concat(F.lit("0" * width), text), F.lit(width))


def zero_fill(col: Column, width: int = KEY_WIDTH) -> Column:
    """Left-pad with zeros to ``width`` characters, never truncating.

    Like a sign-aware zero fill: a leading ``+`` or ``-`` stays in front of
    the zeros.  ``''`` becomes all zeros and null stays null.
    """
    text = col.cast("string")
    n = F.length(text)
    signed = F.substring(text, 1, 1).isin("+", "-")
    body = F.substring(text, F.lit(2), n)
    signed_fill = F.concat(F.substring(text, 1, 1),
                           F.lpad(body, F.greatest(F.lit(width - 1), n - 1), F.lit("0")))
    plain_fill = F.lpad(text, F.greatest(F.lit(width), n), F.lit("0"))
    return F.when(text.isNull(), F.lit(None).cast("string")) \
        .when(signed, signed_fill).otherwise(plain_fill)


def registry_key(col: Column, width: int = KEY_WIDTH) -> Column:
    """Registry key: the number zero-filled to ``width``, never cut."""
    return zero_fill(col, width)


def unclipped_roster_key(col: Column, width: int = KEY_WIDTH) -> Column:
    """Roster key padded like the registry key, so long values keep every character."""
    return zero_fill(drop_float_suffix(col.cast("string")), width)


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, rf"(?U)^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z", "")


def personnel_number(col: Column) -> Column:
    """Personnel number for linking: trimmed, with a ``.0`` after digits dropped."""
    return drop_float_suffix(strip_whitespace(col))


def birth_number_format(col: Column) -> Column:
    """Class of a typed birth number, first that applies."""
    return (F.when(col.isNull(), "null")
            .when(col.rlike(r"^[0-9]{10}\z"), "digits10")
            .when(col.rlike(r"^[0-9]{9}\z"), "digits9")
            .when(col.rlike(r"^[0-9]{1,8}\z"), "short_digits")
            .when(col.rlike(r"^[0-9]{11,}\z"), "long_digits")
            .when(col.rlike(r"^[0-9]{6}/[0-9]{3,4}\z"), "slash")
            .when(col.rlike(r"^[0-9]+\.0\z"), "float")
            .when(col.rlike(rf"(?U)^{WHITESPACE_CLASS}+[0-9]+{WHITESPACE_CLASS}*\z"
                            rf"|^{WHITESPACE_CLASS}*[0-9]+{WHITESPACE_CLASS}+\z"), "padded")
            .otherwise("other"))
