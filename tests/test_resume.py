"""Stopped jobs: what a stop leaves behind never counts as finished."""

import os

import pytest

from cairn.operators import pagerank as pr
from cairn.plans import climate
from cairn.session import saved_step
from cairn.sources.graph_state import parse_state_lines

EDGES = [(f"p{i}", f"p{(i * 7 + k) % 40}") for i in range(40) for k in range(1, 4)]


def _ranks(spark, folder, alpha=0.15, rounds=4):
    weighted, spread = pr.weighted_edges(spark.createDataFrame(EDGES, "src string, dst string"))
    pages = spark.createDataFrame([(f"p{i}", 1 / 40) for i in range(40)], "id string, rank double")
    start = pages.join(pr.out_degrees(pages, weighted), "id")
    final, _ = pr.iterate(spark, weighted, spread, start, folder, rounds, alpha)
    return {r.id: r.rank for r in final.collect()}


def test_half_committed_round_is_done_again(spark, scratch):
    whole = _ranks(spark, f"{scratch}/whole")
    state = f"{scratch}/stopped"
    _ranks(spark, state, rounds=2)
    _, path = saved_step(spark, f"{state}/round-2")
    os.remove(f"{path}/_SUCCESS")  # as if the job had stopped while it committed
    part = next(f for f in os.listdir(path) if f.endswith(".parquet"))
    os.remove(f"{path}/{part}")
    os.makedirs(f"{state}/round-3/try-0/_temporary")  # as if it had stopped while it wrote
    again = _ranks(spark, state)
    assert again.keys() == whole.keys() and all(abs(again[p] - whole[p]) < 1e-12 for p in whole)
    with pytest.raises(ValueError, match="settings"):
        _ranks(spark, state, alpha=0.2)


def test_failure_checks_hold_when_no_column_is_read(spark, sf001):
    with pytest.raises(Exception, match="invalid temperature reading"):
        climate.station_means_strict(spark, sf001).count()
    lines = spark.createDataFrame([("a\t0.5: [b]",), ("damaged",)], "line string")
    with pytest.raises(Exception, match="malformed graph state line"):
        parse_state_lines(lines).select("rank").collect()
