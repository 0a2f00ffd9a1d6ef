"""Physical plan checks: shuffles, top-k without a global sort, Python only where needed."""

from __future__ import annotations

from cairn.plans import climate, ranking, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_station_means_has_one_exchange_after_partial_aggregation(spark, sf001):
    plan = _plan(climate.station_means(spark, sf001))
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan and "partial_count" in plan


def test_scan_reads_only_the_line_column(spark, sf001):
    plan = climate.station_means(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan


def test_top_k_uses_no_global_sort(spark, sf001):
    for df in (words.top_words(spark, sf001), ranking.top_k_ranks(spark, sf001)):
        plan = _plan(df)
        assert "TakeOrderedAndProject" in plan
        assert "rangepartitioning" not in plan.lower()


def test_sql_only_jobs_run_no_python(spark, sf001):
    for df in (
        climate.station_year_series(spark, sf001),
        climate.station_totals_upsert(spark, sf001),
        words.word_count(spark, sf001),
        ranking.graph_state_validation(spark, sf001),
    ):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_pagerank_round_never_reshuffles_the_edges(spark, sf001):
    from cairn.operators import pagerank as pr

    weighted, spread, start = ranking._start(spark, sf001)
    weighted = pr.checkpoint_partitioned(weighted)
    start = start.checkpoint()
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # the plan a large graph gets
    try:
        plan = _plan(pr.step(weighted, spread, start, 1000, 0.0, 0.15))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    # the rank table moves to meet the edges, then the combined shares move once; the
    # edges keep the partitioning they were checkpointed with
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("HashAggregate") == 2
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "Scan ExistingRDD[src" in line)
    assert "Exchange" not in lines[scan - 1] and "Exchange" not in lines[scan - 2]


def test_pages_are_parsed_once(spark, sf001):
    from cairn.operators import linkgraph
    from cairn.plans import links

    lines = spark.read.parquet(f"{sf001}/wiki_dump.parquet")
    for df in (links.link_edges(spark, sf001), linkgraph.quarantine(linkgraph.classify(lines))):
        assert _plan(df).count("ArrowEvalPython") == 1


def test_samples_and_patches_of_large_stacks(spark, sf001):
    from cairn.operators import volumes as vol
    from cairn.plans import volumes

    layers = volumes._layers(spark, sf001)
    sampled = _plan(vol.sample_per_label(layers, (3, 3, 3), 5, 1))
    assert sampled.count("TakeOrderedAndProject(") == 2 and "place" not in sampled  # nothing sorts all centres
    assert "FlatMapGroupsInArrow" in _plan(vol.extract_all(layers))  # no Python object per patch


def test_links_of_many_pages_need_little_memory(spark):
    import tracemalloc

    import pyarrow as pa

    from cairn.functions import links

    page = '<html><div id="bodyContent"><a href="../a/B.html">' + "x" * 10_000 + "</a></div></html>"
    pages = pa.array([page, None, "<html>"] * 1000)
    read = links._make_scope_hrefs_udf("div", "bodyContent", "a").func
    tracemalloc.start()
    found = read(pages)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.to_pylist() == [["../a/B.html"], None, None] * 1000
    assert peak < 2_000_000 < pages.nbytes / 4
