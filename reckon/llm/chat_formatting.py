"""Chat formatting: turns of a conversation rendered by a declarative template.

A finite-state machine over the roles checks the order of turns, and every turn becomes
three segments: opening marker, text, closing marker.  Each segment carries a flag that
says whether a training loss covers it.  Control strings inside a text are escaped by a
backslash after their first character, which ``read_back`` undoes exactly.

Defined cases: turns are ordered by turn number, then role and text (null first), and
repeated rows stay repeated turns; a null role or text counts as empty; roles that the
template doesn't name are written out by name; a conversation that breaks the turn order
is formatted too and marked by ``valid_order``; other columns of the input are ignored.
One conversation is one row of the result, so its turns meet in one task.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F

from reckon.llm.columns import text_or_empty

# For each role: the marker before and after its text, and whether the loss covers the text.
TEMPLATE = {
    "system": ("<sys>", "</sys>", False),
    "user": ("[INST]", "[/INST]", False),
    "assistant": ("<s>", "</s>", True),
}
# Any other role: its name stands between the first two markers, its text before the third.
NAMED_ROLE = ("<role>", "</role>", "<end>")

# Which role may follow which state; a state is the last role seen.
TURN_ORDER = {
    ("start", "system"), ("start", "user"), ("system", "user"),
    ("user", "assistant"), ("assistant", "user"),
}
FINAL_STATES = ("assistant",)


def _controls() -> list[str]:
    return [m for before, after, _ in TEMPLATE.values() for m in (before, after)] + list(NAMED_ROLE)


def _control_pattern(middle: str) -> str:
    firsts = "".join(sorted({re.escape(c[0]) for c in _controls()}))
    rests = "|".join(re.escape(c[1:]) for c in _controls())
    return rf"([{firsts}]){middle}(?=\\*(?:{rests}))"


def escape(text: Column) -> Column:
    """The text with one backslash more inside each control string, so that none is left whole."""
    return F.regexp_replace(text, _control_pattern(""), r"$1\\")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, _control_pattern(r"\\"), "$1")


def final_state(turns: Column) -> Column:
    """The state after all turns; ``invalid`` once a role comes out of order."""

    def step(state: Column, turn: Column) -> Column:
        allowed = F.lit(False)
        for before, role in sorted(TURN_ORDER):
            allowed = allowed | ((state == before) & (turn["role"] == role))
        return F.when(allowed, turn["role"]).otherwise("invalid")

    return F.aggregate(turns, F.lit("start"), step)


def _segment(text: Column | str, loss: bool = False) -> Column:
    text = F.lit(text) if isinstance(text, str) else text
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def turn_segments(turn: Column) -> Column:
    """A turn's segments by the template."""
    text = escape(turn["text"])
    before, middle, after = NAMED_ROLE
    named = F.concat(F.lit(before), escape(turn["role"]), F.lit(middle))
    out = F.array(_segment(named), _segment(text), _segment(after))
    for role, (before, after, loss) in TEMPLATE.items():
        out = F.when(turn["role"] == role,
                     F.array(_segment(before), _segment(text, loss), _segment(after))).otherwise(out)
    return out


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id``: its segments, the whole formatted text and ``valid_order``."""
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", text_or_empty(F.col("role")).alias("role"),
        text_or_empty(F.col("text")).alias("text")))).alias("turns"))
    segments = turns.select(
        "conv_id", final_state(F.col("turns")).isin(*FINAL_STATES).alias("valid_order"),
        F.flatten(F.transform("turns", turn_segments)).alias("segments"))
    return segments.select(
        "conv_id", "segments", F.array_join(F.col("segments.text"), "").alias("formatted"),
        "valid_order")


def read_back(formatted: Column) -> Column:
    """The turns (role and text) of a formatted conversation."""
    ends = [after for _, after, _ in TEMPLATE.values()] + [NAMED_ROLE[2]]
    pieces = F.array_remove(F.split(formatted, "(?<=" + "|".join(map(re.escape, ends)) + ")"), "")

    def turn(role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    def between(piece: Column, before: Column | int, after: str) -> Column:
        return F.substring(piece, F.lit(before) + 1, F.length(piece) - F.lit(before) - len(after))

    def parse(piece: Column) -> Column:
        before, middle, after = NAMED_ROLE
        name = F.substring_index(F.substring(piece, F.lit(len(before) + 1), F.length(piece)), middle, 1)
        out = turn(unescape(name), between(piece, F.length(name) + len(before) + len(middle), after))
        for role, (before, after, _) in TEMPLATE.items():
            out = F.when(piece.startswith(before),
                         turn(F.lit(role), between(piece, len(before), after))).otherwise(out)
        return out

    return F.transform(pieces, parse)


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format every conversation, then read turns and loss text back from the output.

    One row per conversation: number of turns, digest of all roles and texts, length and
    digest of the text under the loss mask, and length of the formatted text.
    """
    formatted = format_conversations(rows)
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                       lambda s: unescape(s["text"])), "")
    whole = F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        "conv_id", "valid_order", read_back(F.col("formatted")).alias("turns"),
        learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"),
    ).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars", "valid_order")
