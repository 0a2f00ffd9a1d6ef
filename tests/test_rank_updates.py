"""Ranks after changes of the graph against a full power iteration."""

import random

from pyspark.sql import functions as F

from cairn.operators import rank_updates
from cairn.plans import links
from cairn.streaming import jobs


def settled(edges, names, alpha=0.15):
    """Ranks that a further round leaves unchanged, over plain dictionaries."""
    out = {v: [b for a, b in edges if a == v and b != v] for v in names}
    ranks = dict.fromkeys(names, 1 / len(names))
    for _ in range(250):
        loose = sum(r for v, r in ranks.items() if not out[v])
        new = dict.fromkeys(names, (alpha + (1 - alpha) * loose) / len(names))
        for v, r in ranks.items():
            for w in out[v]:
                new[w] += (1 - alpha) * r / len(out[v])
        ranks = new
    return ranks


def test_changed_graphs_equal_full_runs(spark):
    rng = random.Random(8)
    names = [f"v{i}" for i in range(40)]
    edges = [(rng.choice(names[:30]), rng.choice(names)) for _ in range(120)]
    known = spark.createDataFrame([], "id string, value double")
    for change in ([], [("v3", "v39"), ("v35", "v1")], []):  # the last time nothing changes
        edges = edges[len(change) :] + change
        vertices, table = spark.createDataFrame([(v,) for v in names], "id string"), spark.createDataFrame(edges, "src string, dst string")
        known = rank_updates.settle(vertices, table, known, tolerance=1e-9).checkpoint()
        found, wanted = {r.id: r.rank for r in rank_updates.ranks(known).collect()}, settled(edges, names)
        assert found.keys() == wanted.keys() and all(abs(found[v] - wanted[v]) < 1e-9 for v in names)


def test_ranks_of_a_stream_with_a_restart(spark, sf0001, scratch):
    dump = spark.read.parquet(f"{sf0001}/wiki_dump.parquet")
    exact = {r.id: r.rank for r in links.pagerank_converged(spark, sf0001).collect()}
    for part in dump.randomSplit([0.8, 0.2], seed=2):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        found = jobs.maintain_ranks(jobs.stream_table(spark, f"{scratch}/landing", jobs.DUMP_SCHEMA), f"{scratch}/state")
    got = {r.id: r.rank for r in found.collect()}
    assert got.keys() == exact.keys() and all(abs(got[v] - exact[v]) < 1e-6 for v in exact)
    assert abs(found.agg(F.sum("rank")).first()[0] - 1) < 1e-9
