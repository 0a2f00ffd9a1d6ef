"""Components and reach of small random graphs against plain searches."""

import random

import pytest

from cairn.operators import reach


def graph(seed, n=60, links=90):
    rng = random.Random(seed)
    edges = [(f"v{rng.randrange(n):02}", f"v{rng.randrange(n):02}") for _ in range(links)]
    ring = [(f"r{i:02}", f"r{(i + 1) % 25:02}") for i in range(25)]  # a long cycle with a way out
    return edges + edges[:10] + ring + [("r03", "v00"), ("t0", "t1"), ("t1", "t2")]


def reached(edges, start, steps):
    seen, newest = {start}, {start}
    for _ in range(steps):
        newest = {b for a, b in edges if a in newest} - seen
        seen |= newest
    return seen


@pytest.fixture(scope="module", params=[1, 2])
def tables(request, spark):
    edges = graph(request.param)
    names = sorted({v for e in edges for v in e} | {"alone"})
    return edges, names, spark.createDataFrame([(v,) for v in names], "id string"), spark.createDataFrame(edges, "src string, dst string")


def test_strong_components_equal_brute_force(tables):
    edges, names, vertices, links = tables
    to = {v: reached(edges, v, len(names)) for v in names}
    found = {r.id: r.component for r in reach.strong_components(vertices, links).collect()}
    assert found == {v: min(w for w in to[v] if v in to[w]) for v in names}


def test_reachable_counts_small_sets_exactly(tables):
    edges, names, vertices, links = tables
    for clicks in (0, 3):
        found = {r.id: r.pages for r in reach.reachable(vertices, links, clicks).collect()}
        assert found == {v: len(reached(edges, v, clicks)) for v in names}


def test_reachable_stays_within_its_error(spark):
    hubs = spark.range(3).selectExpr("concat('hub', id) AS src")
    links = hubs.crossJoin(spark.range(20_000).selectExpr("concat('leaf', id) AS dst"))
    vertices = links.selectExpr("src AS id").union(links.selectExpr("dst")).distinct()
    found = {r.id: r.pages for r in reach.reachable(vertices, links, 2).where("id LIKE 'hub%'").collect()}
    assert len(found) == 3 and all(abs(pages / 20_001 - 1) < 0.1 for pages in found.values())


def test_rounds_leave_the_links_in_place(spark):
    rows = [("hub", f"v{i:03}") for i in range(300)] + [(f"v{i:03}", "hub") for i in range(200)] + [("v001", "v002"), (None, "v001"), ("v001", None)]
    links = spark.createDataFrame(rows, "src string, dst string")
    newest = spark.createDataFrame([("hub", "a"), ("v001", "b"), ("v250", "c")], "id string, label string").checkpoint()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # the plan a large graph gets
    try:
        for end in ("src", "dst"):
            placed, heavy = reach._dealt(links, end)
            assert "hub" in {r[0] for r in heavy.collect()} and heavy.count() <= 16
            assert placed.where(f"{end} = 'hub'").select("part").distinct().count() > 1
            joined = placed.join(reach._for_each_part(newest, heavy, end), [end, "part"])
            plan = joined._jdf.queryExecution().executedPlan().toString()
            assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1  # only the newest vertices move
            plain = links.join(newest.withColumnRenamed("id", end), end)
            assert sorted(map(str, joined.select("src", "dst", "label").collect())) == sorted(map(str, plain.select("src", "dst", "label").collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_components_around_a_hub_with_odd_links(spark):
    edges = [("hub", f"v{i:02}") for i in range(60)] + [(f"v{i:02}", "hub") for i in range(40)] + [("v59", "v59"), ("hub", "v01")]
    links = spark.createDataFrame([*edges, (None, "v01"), ("v02", None)], "src string, dst string")
    vertices = spark.createDataFrame([(v,) for v in sorted({v for e in edges for v in e})], "id string")
    found = {r.id: r.component for r in reach.strong_components(vertices, links).collect()}
    assert found == {"hub": "hub"} | {f"v{i:02}": "hub" if i < 40 else f"v{i:02}" for i in range(60)}
    assert {r.component for r in reach.strong_components(vertices, links.where("src = 'x'")).collect()} == set(found)
