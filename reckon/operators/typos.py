"""Pairs of keys that differ by one typing slip, found with equi-joins.

A slip is one substituted character (same length) or one inserted
character.  Instead of comparing every pair of candidates, each key emits
*variants* and two keys are candidates only when a variant matches:

* substitution – the key with position i masked; two same-length keys
  differ in exactly one position iff they share a masked variant at the
  same position and are not equal;
* insertion – the longer key with position i deleted equals the shorter key.

Both are exact (no pair is missed, none is invented) and every join is an
equi-join on (group, variant), so the work grows with the number of keys
times their length rather than with the square of a group.

Small tables grow manifold as variants, so their size says little about
the joins: both sides are always shuffled, never collected to be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MASK = "\u0000"


def _masked(key: str) -> F.Column:
    # One variant per position: the key with that character replaced by MASK.
    return F.transform(
        F.sequence(F.lit(1), F.length(key)),
        lambda i: F.concat(F.substring(F.col(key), F.lit(1), i - 1), F.lit(MASK),
                           F.substring(F.col(key), i + 1, F.length(key))))


def one_deleted(key: str) -> F.Column:
    # One variant per position: the key with that character removed.
    return F.transform(
        F.sequence(F.lit(1), F.length(key)),
        lambda i: F.concat(F.substring(F.col(key), F.lit(1), i - 1),
                           F.substring(F.col(key), i + 1, F.length(key))))


def one_slip_pairs(left: DataFrame, right: DataFrame, group: list[str],
                   left_key: str = "left_key", right_key: str = "right_key") -> DataFrame:
    """Rows of ``left`` × ``right`` with equal ``group`` columns whose keys differ by one slip.

    Output: all columns of both sides plus ``slip`` ('substitution' or
    'insertion').  Column names of the two sides must not clash except in
    ``group``.
    """
    lsub = left.withColumn("_v", F.explode(_masked(left_key))).hint("merge")
    rsub = right.withColumn("_v", F.explode(_masked(right_key)))
    subs = (lsub.join(rsub, [*group, "_v"])
            .filter(F.col(left_key) != F.col(right_key))
            .drop("_v").withColumn("slip", F.lit("substitution")))

    # Right key longer: delete one of its characters to reach the left key.
    rdel = right.withColumn("_v", F.explode(one_deleted(right_key)))
    ins_right = (left.withColumn("_v", F.col(left_key)).hint("merge").join(rdel, [*group, "_v"])
                 .drop("_v").withColumn("slip", F.lit("insertion")))
    # Left key longer.
    ldel = left.withColumn("_v", F.explode(one_deleted(left_key))).hint("merge")
    ins_left = (ldel.join(right.withColumn("_v", F.col(right_key)), [*group, "_v"])
                .drop("_v").withColumn("slip", F.lit("insertion")))
    cols = subs.columns
    return (subs.unionByName(ins_right.select(*cols)).unionByName(ins_left.select(*cols))
            .dropDuplicates())
