"""Ranking over a saved graph state: reference SQL, text round trip and invariants."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cairn.plans import ranking as plans
from tests.oracle import assert_same

CASES = [
    (plans.pagerank_round, plans.PAGERANK_ROUND_SQL),
    (plans.pagerank_resume, plans.PAGERANK_RESUME_SQL),
    (plans.dangling_mass, plans.DANGLING_MASS_SQL),
    (plans.rank_contributions, plans.RANK_CONTRIBUTIONS_SQL),
    (plans.top_k_ranks, plans.TOP_K_RANKS_SQL),
    (plans.graph_state_roundtrip, plans.GRAPH_STATE_ROUNDTRIP_SQL),
    (plans.graph_state_validation, plans.GRAPH_STATE_VALIDATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql, digits=12)


def test_roundtrip_is_exact(spark, sf001):
    back = plans.graph_state_roundtrip(spark, sf001)
    state = spark.read.parquet(f"{sf001}/rank_state.parquet").withColumnRenamed("page", "id")
    assert back.exceptAll(state).count() == 0 and state.exceptAll(back).count() == 0


def test_resume_mass_law(spark, sf001):
    s = spark.read.parquet(f"{sf001}/rank_state.parquet").agg(F.sum("rank")).first()[0]
    total = plans.pagerank_resume(spark, sf001).agg(F.sum("rank")).first()[0]
    assert abs(total - (1 - 0.85**10 * (1 - s))) < 1e-9


def _state(spark, scratch, rows):
    spark.createDataFrame(rows, "page string, rank double, neighbors array<string>").write.parquet(
        os.path.join(scratch, "rank_state.parquet")
    )
    return scratch


def test_comma_names_are_refused(spark, scratch):
    folder = _state(spark, scratch, [("A, B", 0.5, ["C"]), ("C", 0.5, [])])
    with pytest.raises(Exception, match="contains"):
        plans.graph_state_lines(spark, folder).collect()
    problems = {(r.page, r.problem) for r in plans.graph_state_validation(spark, folder).collect()}
    assert problems == {("A, B", "comma_name")}


def test_validation_finds_every_problem(spark, scratch):
    rows = [("A", 0.5, ["A", "B", "Z"]), ("A", 0.1, []), ("B", float("nan"), []), ("C", -1.0, ["A"])]
    folder = _state(spark, scratch, rows)
    problems = {(r.page, r.problem) for r in plans.graph_state_validation(spark, folder).collect()}
    assert problems == {
        ("A", "duplicate_page"), ("A", "self_link"), ("Z", "missing_vertex"),
        ("B", "bad_rank"), ("C", "bad_rank"),
    }


def test_malformed_text_fails(spark):
    from cairn.sources.graph_state import parse_state_lines

    lines = spark.createDataFrame([("A\t0.5: [B, C]",), ("no tab here",)], "line string")
    with pytest.raises(Exception, match="malformed graph state line"):
        parse_state_lines(lines).collect()
    ok = parse_state_lines(spark.createDataFrame([("A\t2.5E-4: []",)], "line string")).first()
    assert (ok.id, ok.rank, ok.neighbors) == ("A", 2.5e-4, [])


def test_leaderboard_lines(spark, sf001):
    lines = plans.leaderboard_lines(spark, sf001).orderBy("position").collect()
    top = plans.top_k_ranks(spark, sf001).orderBy("position").collect()
    assert len(lines) == 100
    assert lines[0].line == f"0\t{top[0].id}: {top[0].rank!r}".replace("e-0", "E-").replace("e-", "E-")


def test_leaderboard_tuple_style(spark, sf001):
    from cairn.sources.graph_state import leaderboard_lines

    top = plans.top_k_ranks(spark, sf001, k=3)
    lines = leaderboard_lines(top, style="tuple").orderBy("position").collect()
    first = top.orderBy("position").first()
    assert lines[0].line == f"({first.id},{first.rank!r})".replace("e-0", "E-").replace("e-", "E-")
