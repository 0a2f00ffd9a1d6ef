"""A word index over a page dump, with page ranks to order the hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.links import escape_ampersands, scope_text
from cairn.operators.layout import spread
from cairn.plans.links import pagerank
from cairn.session import read_table, state_folder
from cairn.sources.dump import is_article, split_records

#: Letters, marks and numbers in a row.
WORD = r"[\p{L}\p{M}\p{N}]+"


def page_words(records: DataFrame) -> DataFrame:
    """``word, id, occurrences`` from ``page, html`` records: lower-case words of the body text, counted over all records of a page.

    Nothing is decoded, so ``R&amp;D`` holds ``amp``. Records that are not well-formed have no words. Counts are
    combined before the shuffle, and however frequent a word is, its pages don't meet in one task.
    """
    text = F.lower(scope_text(escape_ampersands(F.col("html"))))
    found = records.select(F.col("page").alias("id"), text.alias("text"))
    words = found.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"), "id")
    return words.groupBy("word", "id").agg(F.count("*").alias("occurrences"))


def write_index(index: DataFrame, path: str) -> None:
    """Write an index in order of its words, so that a look-up reads only the few row groups that can hold its word."""
    index.repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(path)


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The pages of a written index that hold ``word``, the highest-ranked first."""
    return spark.read.parquet(path).where(F.col("word") == word.lower()).orderBy(F.desc("rank"), "id")


def search_index(spark: SparkSession, folder: str) -> DataFrame:
    """The pages that hold each word, how often, and their ranks; written so that one word is found fast."""
    lines = spread(read_table(spark, folder, "wiki_dump").select("line"))
    words = page_words(split_records(lines).where(is_article(F.col("page"))))
    path = f"{state_folder(spark, 'search_index')}/index"
    write_index(words.join(pagerank(spark, folder), "id").select("word", "id", "occurrences", "rank"), path)
    return spark.read.parquet(path)
