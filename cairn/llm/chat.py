"""Chat conversations as single training strings with a loss mask, in Spark expressions only.

The template writes ``<turn role>text</turn>`` and a line break for each turn, and ``<next>`` between texts of one role that follow
each other. In roles and texts a backslash becomes ``\\b``, ``<`` becomes ``\\l`` and ``>`` becomes ``\\g``, so
no text can hold a mark of the template, and reading back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SIGNS = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


def escaped(text: Column) -> Column:
    """The text with the signs of the template spelled out."""
    for sign, spelled in _SIGNS:
        text = F.replace(text, F.lit(sign), F.lit(spelled))
    return text


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    for sign, spelled in reversed(_SIGNS):
        text = F.replace(text, F.lit(spelled), F.lit(sign))
    return text


def format_chats(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``id_col``, ``formatted``, and ``segments``, an array of ``text`` and ``loss``.

    The segments laid end to end are the formatted string; ``loss`` marks those to learn from, the texts of
    ``learned_role``. Adjacent turns of one role become one turn with several texts.

    Turns are sorted by number, then role and text; null numbers come first. Null roles and texts are empty,
    repeated rows are turns of their own, and turns with a null id form a conversation. A conversation is one
    row, so it must fit a string. Other columns are not read.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    chats = turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column, i: Column) -> Column:
        before = F.get("turns", i - 1)  # null before the first turn
        opening = F.concat(F.lit("<turn "), escaped(t["role"]), F.lit(">"))
        mark = (
            F.when(i == 0, opening)
            .when(before["role"] == t["role"], F.lit("<next>"))
            .otherwise(F.concat(F.lit("</turn>\n"), opening))
        )
        return F.array(
            F.struct(mark.alias("text"), F.lit(False).alias("loss")),
            F.struct(escaped(t["text"]).alias("text"), (t["role"] == learned_role).alias("loss")),
        )

    end = F.array(F.struct(F.lit("</turn>\n").alias("text"), F.lit(False).alias("loss")))
    marked = chats.select("id", F.concat(F.flatten(F.transform("turns", segments)), end).alias("segments"))
    return marked.select(F.col("id").alias(id_col), F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted string holds, as an array of ``role`` and ``text``."""
    merged = F.filter(F.split(formatted, "</turn>\n"), lambda t: t != "")

    def texts(turn: Column) -> Column:
        role = unescaped(F.regexp_extract(turn, "^<turn ([^>]*)>", 1))
        return F.transform(
            F.split(F.regexp_replace(turn, "^<turn [^>]*>", ""), "<next>"),
            lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")),
        )

    return F.flatten(F.transform(merged, texts))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
