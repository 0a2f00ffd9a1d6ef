"""Word counts: reference SQL, token rules, approximate summaries and top-k."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cairn.plans import words as plans
from tests.oracle import assert_same

CASES = [
    (plans.word_count, plans.WORD_COUNT_SQL),
    (plans.word_count_lines, plans.WORD_COUNT_LINES_SQL),
    (plans.word_count_by_file, plans.WORD_COUNT_BY_FILE_SQL),
    (plans.top_words, plans.TOP_WORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def _corpus(spark, scratch, lines):
    rows = [("a.txt", i + 1, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.parquet(
        os.path.join(scratch, "corpus_lines.parquet")
    )
    return scratch


def test_token_rules(spark, scratch):
    folder = _corpus(spark, scratch, ["The the the.", "  a\tb\x0cc  ", "", "   ", "x y x   z", "Καλή 東京 Καλή"])
    got = {r.word: r["count"] for r in plans.word_count(spark, folder).collect()}
    assert got == {
        "The": 1, "the": 1, "the.": 1, "a": 1, "b": 1, "c": 1,
        "x y": 1, "x": 1, " ": 1, "z": 1, "Καλή": 2, "東京": 1,
    }


def test_approx_distinct(spark, sf001):
    exact = plans.word_count(spark, sf001).count()
    row = plans.approx_distinct_words(spark, sf001).first()
    assert abs(row.distinct_estimate - exact) <= 0.05 * exact
    assert row.tokens == plans.word_count(spark, sf001).agg(F.sum("count")).first()[0]


def test_approx_top_words_bounds(spark, sf001):
    counts = {r.word: r["count"] for r in plans.word_count(spark, sf001).collect()}
    total = sum(counts.values())
    got = {r.word: r.approx_count for r in plans.approx_top_words(spark, sf001).collect()}
    for word, n in counts.items():
        if n >= 0.001 * total:
            assert word in got
        if n < 0.0005 * total:
            assert word not in got
    for word, est in got.items():
        assert abs(est - counts[word]) <= 0.0005 * total


def test_frequent_words_of_skewed_tokens(spark):
    """Many different rare words around a few frequent ones, in several partitions."""
    from cairn.operators import words

    rare = spark.range(0, 60_000, 1, 4).select(F.concat(F.lit("w"), F.col("id").cast("string")).alias("word"))
    often = spark.range(0, 40_000, 1, 4).select(F.concat(F.lit("top"), F.expr("CAST(log2(id + 1) AS int)").cast("string")).alias("word"))
    tokens = rare.union(often)
    true = {r.word: r["count"] for r in tokens.groupBy("word").count().where("count > 1").collect()}
    got = {r.word: r.approx_count for r in words.frequent_words(tokens, 0.02).collect()}
    assert {w for w, n in true.items() if n >= 2000} <= got.keys()
    assert all(true.get(w, 1) >= 1000 and abs(n - true[w]) <= 1000 for w, n in got.items())
    assert words.frequent_words(tokens.limit(0)).collect() == []



def test_run_word_count(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "t.txt"), "w") as fh:
        fh.write("a b a\nb\tc\n")
    plans.run_word_count(spark, [src], os.path.join(scratch, "out"))
    got = {r.value for r in spark.read.text(os.path.join(scratch, "out")).collect()}
    assert got == {"a\t2", "b\t2", "c\t1"}
