"""Plain text files read and written one line per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import state_folder


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Every line of the given text files or folders as ``(file_name, line)``.

    Compressed files (``.gz``, ``.bz2``) are decompressed by the Hadoop codecs; ``.bz2`` is
    splittable, so a single large dump file is still read by many tasks.
    """
    if not paths:
        raise ValueError("read_lines needs at least one path")
    return spark.read.text(list(paths)).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")
    )


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row, in parallel part files."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def delivered_lines(df: DataFrame, job: str) -> DataFrame:
    """Write a job's lines as text files under its state folder, and read them back from there."""
    path = f"{state_folder(df.sparkSession, job)}/lines"
    write_lines(df, path)
    return df.sparkSession.read.text(path, lineSep="\n").select(F.col("value").alias("line"))


def write_ordered_lines(df: DataFrame, path: str, order: str, column: str = "line") -> None:
    """Write a small, bounded result (a top-k list) as a single file ordered by ``order``."""
    (
        df.select(order, column)
        .coalesce(1)
        .sortWithinPartitions(order)
        .select(F.col(column).alias("value"))
        .write.mode("overwrite")
        .text(path)
    )
