"""Word-count jobs over text lines (table ``corpus_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import words
from cairn.operators.layout import spread
from cairn.session import read_table
from cairn.sources.lines import delivered_lines, read_lines, write_lines


def _tokens(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    lines = spread(read_table(spark, folder, "corpus_lines").select("line", *keep))
    return words.tokens(lines, "line", *keep)


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every whitespace-separated token, case and punctuation kept."""
    return words.word_count(_tokens(spark, folder))


def word_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts as ``word<TAB>count`` lines."""
    return delivered_lines(words.word_lines(word_count(spark, folder)), "word_count")


def top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The hundred most frequent tokens, numbered from 0."""
    return words.top_words(word_count(spark, folder), k)


def word_count_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts per text file."""
    return words.word_count(_tokens(spark, folder, "file_name"), "file_name").select(
        "file_name", "word", "count"
    )


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated vocabulary size with the exact number of tokens."""
    return words.distinct_estimate(_tokens(spark, folder))


def approx_top_words(spark: SparkSession, folder: str, support: float = 0.001) -> DataFrame:
    """Tokens that make up at least ``support`` of all tokens, found in one pass with bounded memory."""
    return words.frequent_words(_tokens(spark, folder), support)


def run_word_count(spark: SparkSession, inputs: list[str], output: str) -> None:
    """Read text files line by line and write ``word<TAB>count`` lines."""
    counts = words.word_count(words.tokens(spread(read_lines(spark, *inputs))))
    write_lines(words.word_lines(counts), output)


# -- reference SQL (DuckDB) --------------------------------------------------------------------

_TOKENS_SQL = """
WITH tok AS (
  SELECT file_name, unnest(regexp_split_to_array(line, '[ \\t\\n\\r\\f]+')) AS word FROM corpus_lines
), w AS (SELECT * FROM tok WHERE word <> '')
"""

WORD_COUNT_SQL = _TOKENS_SQL + "SELECT word, count(*) AS count FROM w GROUP BY word"

WORD_COUNT_LINES_SQL = _TOKENS_SQL + (
    "SELECT word || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM w GROUP BY word"
)

WORD_COUNT_BY_FILE_SQL = _TOKENS_SQL + (
    "SELECT file_name, word, count(*) AS count FROM w GROUP BY file_name, word"
)

TOP_WORDS_SQL = _TOKENS_SQL + """
, c AS (SELECT word, count(*) AS count FROM w GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) - 1 AS INTEGER) AS position, word, count
FROM c ORDER BY count DESC, word LIMIT 100
"""
