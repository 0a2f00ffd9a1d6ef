"""Page dumps: one ``name:html`` record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sources.lines import read_lines


def split_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Cut each line at its first ``:`` into ``page`` and ``html``; lines without one are dropped.

    Nothing is trimmed or decoded, so ``page || ':' || html`` gives the line back.
    """
    line = F.col(line_col)
    colon = F.instr(line, ":")
    keep = [c for c in lines.columns if c != line_col]
    return lines.where(colon > 0).select(
        *keep,
        F.substring(line, F.lit(1), colon - 1).alias("page"),
        F.substring(line, colon + 1, F.length(line)).alias("html"),
    )


def is_article(page: F.Column) -> F.Column:
    """Article pages have a non-empty name without ``~``."""
    return (page != "") & ~page.contains("~")


def read_pages(spark: SparkSession, *paths: str) -> DataFrame:
    """``(file_name, page, html)`` records of dump files (``.bz2`` is read in parallel splits)."""
    return split_records(read_lines(spark, *paths))
