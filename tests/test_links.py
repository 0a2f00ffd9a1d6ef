"""Link extraction rules, graph build and PageRank on hand-made dumps."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.plans import links as plans


def _page(name, hrefs, extra=""):
    anchors = "".join(f'<a href="{h}">x</a>' for h in hrefs)
    return f'{name}:<html><body><a href="../n/Nav.html">n</a><div id="bodyContent"><p>{anchors}</p>{extra}</div></body></html>'


def _dump(spark, scratch, lines):
    rows = [("dump.txt", line) for line in lines]
    spark.createDataFrame(rows, "file_name string, line string").write.parquet(
        os.path.join(scratch, "wiki_dump.parquet")
    )
    return scratch


HREF_CASES = {
    "../../a/Beta.html": "Beta",
    "../a/Caf%C3%A9.html": "Café",
    "../a/A+B.html": "A B",
    "../a/A+%zz.html": "A+%zz",
    "../a/A&amp;B.html": "A&amp;B",
    "../~/Beta.html": "Beta",
    "../a/User~X.html": None,
    "../a/User%7EX.html": None,
    "../a/Beta.html#top": None,
    "http://x/Beta.html": None,
    "Beta.html": None,
}


def test_href_rules(spark, scratch):
    # in the line a literal '&amp;' is written as '&amp;amp;' after escaping, so write it raw
    hrefs = [h.replace("&amp;", "&amp;") for h in HREF_CASES]
    folder = _dump(spark, scratch, [_page("P", hrefs)])
    got = {r.href: r.target for r in plans.link_targets(spark, folder).collect()}
    assert got == HREF_CASES


def test_scope_and_malformed(spark, scratch):
    lines = [
        _page("A", ["../a/B.html"], extra='<div><a href="../a/C.html">c & d</a></div><a>no href</a>'),
        'B:<html><DIV id="BODYCONTENT"><a href="../a/D.html">d</a></DIV><a href="../a/Out.html">o</a>'
        '<div id="bodyContent"><a href="../a/E.html">e</a></div></html>',
        _page("Bad", ["../a/X.html"], extra="<br>"),
        "no colon here",
        _page("User~Me", ["../a/Y.html"]),
        _page("", ["../a/Y.html"]),
        _page("Lonely", []),
        'Cat:egory:<html><div id="bodyContent"><a href="../a/B.html">b & c</a></div></html>',
    ]
    folder = _dump(spark, scratch, lines)
    edges = sorted((r.src, r.dst) for r in plans.link_edges(spark, folder).collect())
    assert edges == [("A", "B"), ("A", "C"), ("B", "D"), ("B", "E")]
    reasons = {(r.page, r.reason) for r in plans.malformed_pages(spark, folder).collect()}
    assert reasons == {
        ("Bad", "not_well_formed"), (None, "no_colon"), ("User~Me", "bad_name"), ("", "bad_name"),
        ("Cat", "not_well_formed"),  # the html starts with text before the root element
    }
    names = {r.id for r in plans.vertices(spark, folder).collect()}
    assert names == {"A", "B", "C", "D", "E", "Lonely"}
    adj = {r.id: (r.neighbors, r.out_degree) for r in plans.adjacency(spark, folder).collect()}
    assert adj["Lonely"] == ([], 0) and adj["A"] == (["B", "C"], 2)


GRAPH = [("A", ["B", "B", "C"]), ("B", ["C", "B"]), ("D", ["D"])]


def _graph_dump(spark, scratch):
    return _dump(spark, scratch, [_page(src, [f"../x/{d}.html" for d in dsts]) for src, dsts in GRAPH])


@pytest.mark.parametrize(
    "alpha,expected",
    [
        (0.15, {"A": 0.14375, "B": 0.285416667, "C": 0.427083333, "D": 0.14375}),
        (0.2, {"A": 0.15, "B": 0.283333333, "C": 0.416666667, "D": 0.15}),
    ],
)
def test_one_round(spark, scratch, alpha, expected):
    folder = _graph_dump(spark, scratch)
    got = {r.id: r.rank for r in plans.pagerank(spark, folder, alpha=alpha, rounds=1).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_summary_and_top(spark, scratch):
    folder = _graph_dump(spark, scratch)
    s = plans.graph_summary(spark, folder).first().asDict()
    assert s == {"records": 3, "vertices": 4, "links": 6, "self_links": 2, "edges": 4, "distinct_edges": 3, "dangling": 2}
    top = [r.id for r in plans.top_pages(spark, folder).orderBy("position").collect()]
    assert top[:3] == ["C", "B", "A"] or top[:2] == ["C", "B"]
    ranks = plans.pagerank(spark, folder).agg(F.sum("rank")).first()[0]
    assert ranks == pytest.approx(1.0, abs=1e-9)


def test_resume_equals_one_run(spark, scratch):
    folder = _graph_dump(spark, scratch)
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "dump.txt"), "w") as fh:
        fh.write("\n".join(_page(s, [f"../x/{d}.html" for d in ds]) for s, ds in GRAPH) + "\n")
    state = os.path.join(scratch, "state")
    plans.run_top_pages(spark, [src], os.path.join(scratch, "top1"), state, rounds=4)
    top = plans.run_top_pages(spark, [src], os.path.join(scratch, "top2"), state, rounds=10)
    want = {r.id: r.rank for r in plans.pagerank(spark, folder).collect()}
    for r in top.collect():
        assert r.rank == pytest.approx(want[r.id], abs=1e-12)
    lines = [r.value for r in spark.read.text(os.path.join(scratch, "top2")).collect()]
    assert lines[0].startswith("0\tC: ")


def test_fixture_view_round_trip(spark, sf001, scratch):
    """Dump lines made from lineitem give back exactly the links they were made from."""
    li = spark.read.parquet(f"{sf001}/lineitem.parquet").where("l_partkey % 4 <> 0")
    links = li.select(
        F.concat(F.lit("P"), F.col("l_partkey").cast("string")).alias("src"),
        F.concat(F.lit("P"), (F.col("l_orderkey") % (1 + F.col("l_partkey") + F.col("l_suppkey"))).cast("string")).alias("dst"),
    )
    lines = links.select(
        F.lit("f").alias("file_name"),
        F.concat(
            "src", F.lit(':<html><body><a href="../n/Nav.html">n</a><div id="bodyContent"><p>'),
            F.lit('<a href="../../a/'), "dst", F.lit('.html">x: y & z</a>'),
            F.lit('<a href="../u/User~X.html">u</a></p></div></body></html>'),
        ).alias("line"),
    )
    lines.write.parquet(os.path.join(scratch, "wiki_dump.parquet"))
    got = plans.link_edges(spark, scratch)
    assert got.exceptAll(links).count() == 0 and links.exceptAll(got).count() == 0


def test_alpha_02_top(spark, scratch):
    folder = _graph_dump(spark, scratch)
    top = plans.top_pages_alpha_02(spark, folder).orderBy("position").collect()
    ranks = {r.id: r.rank for r in plans.pagerank(spark, folder, alpha=0.2).collect()}
    assert [r.id for r in top][:2] == ["C", "B"]
    assert all(r.rank == ranks[r.id] for r in top)


def _numpy_pagerank(vertices, edges, alpha, rounds=None, tolerance=None):
    index = {v: i for i, v in enumerate(sorted(vertices))}
    n = len(index)
    src = np.array([index[s] for s, d in edges if s != d], dtype=np.int64)
    dst = np.array([index[d] for s, d in edges if s != d], dtype=np.int64)
    degree = np.bincount(src, minlength=n).astype(float)
    rank = np.full(n, 1.0 / n)
    done = 0
    while True:
        share = np.where(degree[src] > 0, rank[src] / np.maximum(degree[src], 1), 0.0)
        incoming = np.bincount(dst, weights=share, minlength=n)
        delta = rank[degree == 0].sum()
        new = alpha / n + (1 - alpha) * (incoming + delta / n)
        change = np.abs(new - rank).sum()
        rank, done = new, done + 1
        if rounds is not None and done == rounds:
            break
        if tolerance is not None and (change < tolerance or done == 200):
            break
    return {v: rank[i] for v, i in index.items()}, done


def test_pagerank_brute_force(spark, sf001):
    edges = [(r.src, r.dst) for r in plans.link_edges(spark, sf001).collect()]
    names = {r.id for r in plans.vertices(spark, sf001).collect()}
    want, _ = _numpy_pagerank(names, edges, 0.15, rounds=10)
    got = {r.id: r.rank for r in plans.pagerank(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[k] - want[k]) for k in want) < 1e-12
    fixed, _ = _numpy_pagerank(names, edges, 0.15, tolerance=1e-12)
    conv = plans.pagerank_converged(spark, sf001).collect()
    assert len({r.rounds for r in conv}) == 1
    assert max(abs(r.rank - fixed[r.id]) for r in conv) < 1e-9
    top = plans.top_pages(spark, sf001).orderBy("position").collect()
    ranked = sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    assert [r.id for r in top] == [k for k, _ in ranked]


def test_hub_source_is_salted(spark, scratch):
    # made-up dump: one hub page links to 300 pages, a few pages link back
    hub = _page("Hub", [f"../x/T{i}.html" for i in range(300)] + ["../x/Hub.html"])
    others = [_page(f"T{i}", ["../x/Hub.html", f"../x/T{(i + 1) % 300}.html"]) for i in range(0, 300, 25)]
    folder = _dump(spark, scratch, [hub, *others, _page("Alone", [])])
    edges = [(r.src, r.dst) for r in plans.link_edges(spark, folder).collect()]
    names = {r.id for r in plans.vertices(spark, folder).collect()}
    from cairn.operators import pagerank as pr

    _, spread = pr.weighted_edges(spark.createDataFrame(edges, "src string, dst string"))
    assert {r.src for r in spread.collect()} == {"Hub"}
    _, none = pr.weighted_edges(spark.createDataFrame([("a", "b"), ("b", "a")], "src string, dst string"), 2)
    assert none is None
    want, _ = _numpy_pagerank(names, edges, 0.15, rounds=10)
    got = {r.id: r.rank for r in plans.pagerank(spark, folder).collect()}
    assert max(abs(got[k] - want[k]) for k in want) < 1e-12


def test_clicks_to_a_page(spark):
    from cairn.operators.linkgraph import clicks_to

    links = [("a", "b"), ("b", "c"), ("a", "c"), ("c", "a"), ("d", "a"), ("e", "d"), ("e", "e"), ("c", "x"), ("b", "c")]
    got = {r.id: r.clicks for r in clicks_to(spark.createDataFrame(links, "src string, dst string"), "c").collect()}
    assert got == {"c": 0, "a": 1, "b": 1, "d": 2, "e": 3}
