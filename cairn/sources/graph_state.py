"""Graph state in the text form ranking jobs exchange: ``name<TAB>rank: [a, b, c]``.

Names are joined with ``", "``, so a name containing ``", "`` cannot be written: the writer
fails instead of producing a line that reads back differently. Parquet is the lossless form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEPARATOR = ", "


def _refuse_comma_names(name: Column, neighbors: Column) -> Column:
    bad = name.contains(SEPARATOR) | F.exists(neighbors, lambda n: n.contains(SEPARATOR))
    return F.when(bad, F.raise_error(F.concat(F.lit("name contains ', ': "), name)))


def state_lines(state: DataFrame, id_col: str = "id", sort_neighbors: bool = False) -> DataFrame:
    """``id<TAB>rank: [neighbors]`` lines; the job fails on a name containing ``", "``."""
    neighbors = F.array_sort(F.col("neighbors")) if sort_neighbors else F.col("neighbors")
    line = F.concat(
        F.col(id_col),
        F.lit("\t"),
        F.col("rank").cast("string"),
        F.lit(": ["),
        F.array_join(neighbors, SEPARATOR),
        F.lit("]"),
    )
    checked = F.coalesce(_refuse_comma_names(F.col(id_col), F.col("neighbors")), line)
    return state.select(checked.alias("line"))


def parse_state_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse state lines back into ``(id, rank, neighbors)``; a malformed line fails the job."""
    line = F.col(line_col)
    tab = F.instr(line, "\t")
    rest = F.substring(line, tab + 1, 1 << 30)
    colon = F.instr(rest, ": [")
    rank_text = F.substring(rest, F.lit(1), colon - 1)
    listing = F.substring(rest, colon + 3, 1 << 30)
    ok = (tab > 0) & (colon > 0) & line.endswith("]") & rank_text.try_cast("double").isNotNull()
    body = F.substring(listing, F.lit(1), F.length(listing) - 1)
    neighbors = F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, SEPARATOR, -1))
    fail = F.raise_error(F.concat(F.lit("malformed graph state line: "), line))
    good = lines.where(F.when(ok, F.lit(True)).otherwise(fail.cast("boolean")))
    return good.select(
        F.substring(line, F.lit(1), tab - 1).alias("id"),
        rank_text.try_cast("double").alias("rank"),
        neighbors.alias("neighbors"),
    )


def read_state_text(spark: SparkSession, *paths: str) -> DataFrame:
    """Read graph state text files."""
    return parse_state_lines(spark.read.text(list(paths), lineSep="\n"), "value")


def leaderboard_lines(top: DataFrame, style: str = "tab") -> DataFrame:
    """Lines of a top-k list: ``position<TAB>id: rank`` (``style='tab'``) or ``(id,rank)``
    (``style='tuple'``), kept beside their position for ordered writing."""
    rank = F.col("rank").cast("string")
    if style == "tab":
        line = F.concat(F.col("position").cast("string"), F.lit("\t"), F.col("id"), F.lit(": "), rank)
    elif style == "tuple":
        line = F.concat(F.lit("("), F.col("id"), F.lit(","), rank, F.lit(")"))
    else:
        raise ValueError(f"style must be 'tab' or 'tuple', not {style!r}")
    return top.select("position", line.alias("line"))
