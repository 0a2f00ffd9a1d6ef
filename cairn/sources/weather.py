"""Schema-on-read of delivered weather CSV lines.

A line is ``station,yyyyMMdd,element,value[,m_flag,q_flag,s_flag,obs_time,...]`` with no header
and no quoting. Only the first four fields are used; everything is parsed with Column
expressions so the scan, the split and the casts stay in one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql import SparkSession

from cairn.functions.values import compact_date, strict_long
from cairn.sources.lines import read_lines

# Elements that carry temperatures, compared case-sensitively.
TEMPERATURE_ELEMENTS = ("TMIN", "TMAX")


def _fields(line_col: str = "line"):
    # limit -1 keeps trailing empty fields, so "a,b,c," has four fields
    return F.split(F.col(line_col), ",", -1)


def parse_readings(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed readings for every line with at least four fields.

    ``station`` and ``element`` are the exact field text; ``obs_date`` and ``value`` are NULL
    when the field does not parse. Other columns of ``lines`` are kept.
    """
    fields = _fields(line_col)
    keep = [c for c in lines.columns if c != line_col]
    return lines.where(F.size(fields) >= 4).select(
        *keep,
        F.get(fields, 0).alias("station"),
        compact_date(F.get(fields, 1)).alias("obs_date"),
        F.get(fields, 2).alias("element"),
        strict_long(F.get(fields, 3)).alias("value"),
    )


def temperature_readings(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines whose element is exactly TMIN or TMAX, before any validity check.

    Adds ``station``, ``element``, ``value`` (NULL when missing or not an integer) and
    ``obs_date`` (NULL when not a yyyyMMdd date). The element filter comes first, so a bad
    value on any other line never matters.
    """
    fields = _fields(line_col)
    element = F.get(fields, 2)
    return (
        lines.where(element.isin(*TEMPERATURE_ELEMENTS))
        .withColumn("station", F.get(fields, 0))
        .withColumn("element", element)
        .withColumn("value", strict_long(F.get(fields, 3)))
        .withColumn("obs_date", compact_date(F.get(fields, 1)))
    )


def read_readings(spark: SparkSession, *paths: str) -> DataFrame:
    """Typed readings from headerless CSV files or folders (see ``parse_readings``)."""
    return parse_readings(read_lines(spark, *paths))
