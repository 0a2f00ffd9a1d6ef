"""Word counting over text lines.

A token is a maximal run of characters other than space, TAB, LF, CR and form feed; nothing
is normalised, so case, punctuation and every other Unicode character (a no-break space
included) stay part of the token.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The only five token separators: space, TAB, LF, CR and form feed.
SEPARATORS = r"[ \t\n\r\f]+"


def tokens(lines: DataFrame, line_col: str = "line", *keep: str) -> DataFrame:
    """One row per token occurrence, in a ``word`` column."""
    return (
        lines.select(*keep, F.explode(F.split(F.col(line_col), SEPARATORS)).alias("word"))
        .where(F.col("word") != "")
    )


def word_count(tokens_df: DataFrame, *keys: str) -> DataFrame:
    """Occurrences per distinct token (and per extra key), combined map-side."""
    return tokens_df.groupBy(*keys, "word").agg(F.count("*").alias("count"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent tokens, count descending then word ascending, numbered from 0.

    The limit runs as a per-partition top-k followed by one small merge; no global sort.
    """
    order = [F.col("count").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("position"),
        "word",
        "count",
    )


def word_lines(counts: DataFrame) -> DataFrame:
    """``word<TAB>count`` text lines."""
    return counts.select(F.concat(F.col("word"), F.lit("\t"), F.col("count").cast("string")).alias("line"))


def distinct_estimate(tokens_df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tokens, with the exact token total, in one pass."""
    return tokens_df.agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_estimate"),
        F.count("*").alias("tokens"),
    )


def frequent_words(tokens_df: DataFrame, support: float = 0.001) -> DataFrame:
    """Words that make up at least ``support`` of all tokens, with their approximate count, found in one pass.

    Spark's frequent-items sketch follows 20 words for each one that can be that frequent, in bounded memory, and
    errs by less than a quarter of ``support``. Words above three quarters of it are reported: all that reach
    ``support`` are among them, and none below half of it.
    """
    most = math.ceil(1 / support)
    found = tokens_df.agg(F.expr(f"approx_top_k(word, {2 * most}, {20 * most})").alias("top"), F.count("*").alias("total"))
    listed = found.select(F.explode("top").alias("t"), "total").select(F.col("t.item").alias("word"), F.col("t.count").alias("approx_count"), "total")
    return listed.where(F.col("approx_count") >= 0.75 * support * F.col("total")).select("word", "approx_count")
