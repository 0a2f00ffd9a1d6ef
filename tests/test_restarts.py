"""Jobs that go on from a saved graph: results, stops, and readers of the old state."""

import os

import pytest
from pyspark.sql import functions as F

from cairn.plans import links, restarts
from cairn.session import finished_step, newest_version
from tests.oracle import assert_same

STATE = "page string, rank double, neighbors array<string>"


def power_iteration(neighbors, ranks, rounds=10, alpha=0.15):
    """Ranks by the formula alone, over plain dictionaries."""
    n = len(ranks)
    out = {p: [q for q in neighbors.get(p, []) if q != p] for p in ranks}
    for _ in range(rounds):
        loose = sum(r for p, r in ranks.items() if not out[p])
        new = dict.fromkeys(ranks, (alpha + (1 - alpha) * loose) / n)
        for p, r in ranks.items():
            for q in out[p]:
                new[q] += (1 - alpha) * r / len(out[p])
        ranks = new
    return ranks


def test_top_pages_from_state_match_reference_sql(spark, sf001):
    assert_same(restarts.top_pages_from_state(spark, sf001), sf001, restarts.TOP_PAGES_FROM_STATE_SQL, digits=12)


def test_stopped_ranking_gives_the_same_list(spark, sf001, scratch):
    state = spark.read.parquet(f"{sf001}/rank_state.parquet")
    whole = restarts.run_top_pages_from_state(spark, state, f"{scratch}/a", f"{scratch}/whole", style="tuple").collect()
    restarts.run_top_pages_from_state(spark, state, f"{scratch}/b", f"{scratch}/stopped", rounds=4)
    _, path = finished_step(spark, f"{scratch}/stopped/round-4")
    os.remove(f"{path}/_SUCCESS")  # as if the job had stopped while it committed
    again = restarts.run_top_pages_from_state(spark, state, f"{scratch}/b", f"{scratch}/stopped").collect()
    assert again == whole
    lines = [r.value for r in spark.read.text(f"{scratch}/a").collect()]
    assert lines[0] == f"({whole[0].id},{whole[0].rank})" and len(lines) == len(whole)


def test_names_without_text_form_stop_the_job(spark, scratch):
    state = spark.createDataFrame([("A, B", 0.5, ["C"]), ("C", 0.5, [])], STATE)
    with pytest.raises(Exception, match="contains"):
        restarts.run_top_pages_from_state(spark, state, f"{scratch}/list", f"{scratch}/state")
    assert not os.path.exists(f"{scratch}/list")


def test_refresh_merges_ranks_and_switches_at_the_end(spark, scratch):
    saved = {"A": (0.4, ["B", "B", "A"]), "B": (0.3, ["C"]), "C": (0.2, []), "D": (0.1, ["A"])}
    state = spark.createDataFrame([(p, r, n) for p, (r, n) in saved.items()], STATE)
    records = spark.createDataFrame([("B", ["E", "A"]), ("B", ["A"]), ("D", []), ("F", ["F"])], "page string, targets array<string>")
    found = restarts.run_rank_refresh(spark, state, records, f"{scratch}/states", f"{scratch}/one").collect()
    start = {p: saved[p][0] if p in saved else 1 / 6 for p in "ABCDEF"}
    wanted = power_iteration({"A": ["B", "B"], "B": ["E", "A", "A"]}, start)
    assert {r.id: r.saved_rank for r in found} == {p: saved[p][0] if p in saved else None for p in "ABCDEF"}
    assert all(abs(r.rank - wanted[r.id]) < 1e-12 for r in found)

    first, _ = newest_version(spark, f"{scratch}/states")
    assert sorted(first.where("page = 'B'").first().neighbors) == ["A", "A", "E"]
    os.makedirs(f"{scratch}/states/version-1/_temporary")  # as if the next refresh had stopped while it wrote
    again, path = newest_version(spark, f"{scratch}/states")
    assert again.count() == 6 and path.endswith("version-2")
    restarts.run_rank_refresh(spark, again, records.limit(0), f"{scratch}/states", f"{scratch}/two")
    assert newest_version(spark, f"{scratch}/states")[1].endswith("version-3")
    assert first.count() == 6


def test_refresh_law_on_tables(spark, sf001):
    found = restarts.rank_refresh(spark, sf001)
    n = found.count()
    total = found.agg(F.sum("rank"), F.sum(F.coalesce("saved_rank", F.lit(1 / n)))).first()
    assert abs(total[0] - (1 - 0.85**10 * (1 - total[1]))) < 1e-9


def test_empty_dump_gives_no_pages(spark, scratch):
    spark.createDataFrame([], "file_name string, line string").write.parquet(f"{scratch}/wiki_dump.parquet")
    for job in (links.top_pages, links.pagerank, links.pagerank_converged, links.strong_components, links.page_reach):
        assert job(spark, scratch).collect() == []


def test_top_pages_writes_its_list_and_resumes(spark, sf001, scratch):
    top = links.top_pages(spark, sf001, state_dir=scratch).collect()
    lines = [r.value for r in spark.read.text(f"{scratch}/list").collect()]
    assert lines == [f"{r.position}\t{r.id}: {r.rank}" for r in top]
    assert links.top_pages(spark, f"{scratch}/gone", state_dir=scratch).collect() == top  # everything is saved already
