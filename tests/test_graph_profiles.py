"""Graph profiles and voxels checked against plain Python over the same extracted links."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd

from cairn.plans import links, volumes


def _graph(spark, folder):
    edges = [(r.src, r.dst) for r in links.link_edges(spark, folder).collect()]
    pages = {r.page for r in links._records(spark, folder).collect()}
    names = pages | {d for _, d in edges}
    kept = [(s, d) for s, d in edges if s != d]
    return edges, pages, names, kept


def test_profiles_brute_force(spark, sf001):
    edges, pages, names, kept = _graph(spark, sf001)
    out = Counter(s for s, _ in kept)
    into = Counter(d for _, d in kept)
    assert {r.id for r in links.vertices(spark, sf001).collect()} == names
    assert links.vertex_count(spark, sf001).first().n == len(names)
    adj = {r.id: (r.neighbors, r.out_degree) for r in links.adjacency(spark, sf001).collect()}
    assert adj == {v: (sorted(d for s, d in kept if s == v), out[v]) for v in names}
    summary = links.graph_summary(spark, sf001).first()
    assert summary.vertices == len(names) and summary.links == len(edges)
    assert summary.edges == len(kept) and summary.distinct_edges == len(set(kept))
    assert summary.dangling == sum(1 for v in names if out[v] == 0)
    dangling = {r.id: (r.in_dump, r.in_degree) for r in links.dangling_pages(spark, sf001).collect()}
    assert dangling == {v: (v in pages, into[v]) for v in names if out[v] == 0}
    dist = {r.out_degree: r.vertices for r in links.out_degree_distribution(spark, sf001).collect()}
    assert dist == Counter(out[v] for v in names)
    top = [(r.id, r.in_degree) for r in links.in_degree_top(spark, sf001).orderBy("position").collect()]
    assert top == sorted(((v, into[v]) for v in names), key=lambda t: (-t[1], t[0]))[:100]
    estimate = links.approx_vertex_count(spark, sf001).first().n_estimate
    assert abs(estimate - len(names)) <= 0.05 * len(names)
    graph = links.link_graph(spark, sf001).collect()
    assert len(graph) == len(names) and all(r.rank == 1.0 / len(names) for r in graph)
    lines = {r.line for r in links.link_graph_lines(spark, sf001).collect()}
    assert len(lines) == len(names) and all("\t" in line and line.endswith("]") for line in lines)


def test_voxels_brute_force(spark, sf001):
    pages = pd.read_parquet(f"{sf001}/stack_pages.parquet").drop_duplicates(["stack_id", "kind", "page"])
    valid = {r.stack_id for r in volumes.stack_validation(spark, sf001).collect() if r.valid}
    got = volumes.voxels(spark, sf001).toPandas().set_index(["stack_id", "x", "y", "z"]).sort_index()
    expected = 0
    for sid in valid:
        part = pages[pages.stack_id == sid]
        for _, row in part[part.kind == "image"].iterrows():
            w, h = row.width, row.height
            image = np.frombuffer(row.pixels, dtype=np.uint8).reshape(h, w)
            dist_row = part[(part.kind == "dist") & (part.page == row.page)].iloc[0]
            dist = np.frombuffer(dist_row.pixels, dtype=np.uint8).reshape(h, w)
            y, x = h // 2, w // 3
            cell = got.loc[(sid, x, y, row.page)]
            assert (cell.brightness, cell.distance) == (image[y, x], dist[y, x])
            expected += w * h
    assert len(got) == expected
