"""Link-graph jobs over a page dump (table ``wiki_dump``: file_name, line)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.links import href_target
from cairn.operators import linkgraph as lg
from cairn.operators import pagerank as pr
from cairn.operators import reach
from cairn.operators.layout import spread
from cairn.session import delivered_table, keep_settings, read_table, saved_step, state_folder
from cairn.sources.dump import is_article, split_records
from cairn.sources.graph_state import leaderboard_lines, state_lines
from cairn.sources.lines import delivered_lines, read_lines, write_ordered_lines


def _dump(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wiki_dump").select("file_name", "line")


def parse_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Dump lines cut at the first colon into page name and HTML."""
    return split_records(_dump(spark, folder))


def article_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Records of article pages: non-empty names without ``~``."""
    return parse_dump(spark, folder).where(is_article(F.col("page")))


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Article records with their in-scope hrefs (NULL when the HTML is not well-formed)."""
    records = split_records(spread(_dump(spark, folder)).select("line")).where(is_article(F.col("page")))
    return lg.parse_links(records).select("page", "hrefs")


def _records(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed article records as ``(page, targets)``, parsed once and checkpointed:
    vertices and edges both read them."""
    return lg.with_targets(_parsed(spark, folder)).checkpoint()


def link_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Every in-scope link of every well-formed article record; repeats and self-links kept."""
    records = split_records(spread(_dump(spark, folder)).select("line")).where(is_article(F.col("page")))
    return lg.edges(lg.with_targets(lg.parse_links(records)))


def malformed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Dump lines the extraction discards, with the reason."""
    bad = lg.quarantine(lg.classify(spread(_dump(spark, folder)))).select("file_name", "line", "page", "reason")
    return delivered_table(bad, "malformed_pages")


def link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct in-scope href with the page name it resolves to, or NULL."""
    hrefs = _parsed(spark, folder).where(F.col("hrefs").isNotNull()).select(F.explode("hrefs").alias("href"))
    return hrefs.distinct().select("href", href_target(F.col("href")).alias("target"))


def vertices(spark: SparkSession, folder: str) -> DataFrame:
    """All pages of the link graph, link targets missing from the dump included."""
    return lg.vertices(_records(spark, folder))


def vertex_count(spark: SparkSession, folder: str) -> DataFrame:
    """The exact number of pages in the link graph."""
    return vertices(spark, folder).agg(F.count("*").alias("n"))


def approx_vertex_count(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of pages, without a distinct shuffle."""
    records = _records(spark, folder)
    names = records.select(F.col("page").alias("id")).union(lg.edges(records).select(F.col("dst").alias("id")))
    return names.agg(F.approx_count_distinct("id", 0.01).cast("bigint").alias("n_estimate"))


def adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Out-links of every vertex, sorted, repeats kept, self-links removed."""
    return lg.adjacency(_records(spark, folder))


def _graph(spark: SparkSession, folder: str) -> DataFrame:
    return lg.adjacency(_records(spark, folder)).checkpoint()


def link_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Initial graph state: every vertex with rank 1/N and its out-links."""
    graph = _graph(spark, folder)
    n = graph.count()
    return delivered_table(graph.select("id", F.lit(1.0 / n if n else 0.0).alias("rank"), "neighbors"), "link_graph")


def link_graph_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The initial graph state as ``id<TAB>rank: [neighbors]`` lines."""
    return delivered_lines(state_lines(link_graph(spark, folder), sort_neighbors=True), "link_graph")


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile: records, vertices, links, self-links, edges, distinct edges, dangling."""
    records = _records(spark, folder)
    links = lg.edges(records)
    link_stats = links.agg(
        F.count("*").alias("links"), F.count_if(F.col("src") == F.col("dst")).alias("self_links")
    ).first()
    graph = lg.adjacency(records).agg(
        F.count("*").alias("vertices"), F.count_if(F.col("out_degree") == 0).alias("dangling")
    ).first()
    distinct_edges = links.where(F.col("src") != F.col("dst")).distinct().count()
    row = (
        records.count(), graph.vertices, link_stats.links, link_stats.self_links,
        link_stats.links - link_stats.self_links, distinct_edges, graph.dangling,
    )
    schema = "records bigint, vertices bigint, links bigint, self_links bigint, edges bigint, distinct_edges bigint, dangling bigint"
    return spark.createDataFrame([row], schema)


def dangling_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices without out-links, whether the dump held a record for them, and their in-degree."""
    records = _records(spark, folder)
    pages = records.select(F.col("page").alias("id")).distinct().withColumn("in_dump", F.lit(True))
    dangling = lg.adjacency(records).where(F.col("out_degree") == 0).select("id")
    return (
        dangling.join(pages, "id", "left")
        .join(lg.in_degrees(records), "id", "left")
        .select("id", F.coalesce("in_dump", F.lit(False)).alias("in_dump"), "in_degree")
    )


def in_degree_top(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The hundred most linked-to pages."""
    return pr.top_k(lg.in_degrees(_records(spark, folder)), k, value="in_degree")


def click_distance(spark: SparkSession, folder: str, goal: str | None = None) -> DataFrame:
    """The fewest clicks from every page to ``goal``, by default the most linked-to page; null where no path leads."""
    records = _records(spark, folder)
    pages = lg.vertices(records)
    if goal is None:
        most = pr.top_k(lg.in_degrees(records), 1, value="in_degree").first()
        if most is None:
            return pages.select("id", F.lit(None).cast("int").alias("clicks"))
        goal = most.id
    return pages.join(lg.clicks_to(lg.edges(records), goal), "id", "left")


def out_degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Number of vertices per out-degree."""
    return lg.adjacency(_records(spark, folder)).groupBy("out_degree").agg(F.count("*").alias("vertices"))


# -- ranking ---------------------------------------------------------------------------------


def rank_graph(
    spark: SparkSession,
    records: DataFrame,
    state_dir: str,
    alpha: float = 0.15,
    rounds: int = 10,
    tolerance: float | None = None,
) -> tuple[DataFrame, int, int]:
    """PageRank from a uniform start over parsed records ``(page, targets)``.

    Works on links, never on lists of a page's links. Returns the final
    ``(id, rank, out_degree, change)`` table, N and the rounds run.
    """
    pages = lg.vertices(records).checkpoint()
    weighted, spread = pr.weighted_edges(lg.edges(records))
    n = pages.count()
    start = pr.out_degrees(pages, weighted).withColumn("rank", F.lit(1.0 / n) if n else F.lit(0.0))
    final, done = pr.iterate(spark, weighted, spread, start, f"{state_dir}/ranks", rounds, alpha, tolerance)
    return final, n, done


def pagerank(spark: SparkSession, folder: str, alpha: float = 0.15, rounds: int = 10) -> DataFrame:
    """Ten PageRank rounds over the link graph from a uniform start."""
    final, _, _ = rank_graph(spark, _records(spark, folder), state_folder(spark, "pagerank"), alpha, rounds)
    return final.select("id", "rank")


def pagerank_alpha_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks with the jump probabilities 0.15 and 0.2 side by side, from one parse of the dump."""
    records = _records(spark, folder)
    low, high = (
        rank_graph(spark, records, state_folder(spark, "pagerank_alpha_sweep"), alpha)[0].select("id", F.col("rank").alias(name))
        for alpha, name in ((0.15, "rank_015"), (0.2, "rank_020"))
    )
    return low.join(high, "id")


def page_rank_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Rank after ten rounds and its ratio to the uniform start (1.0 means unchanged)."""
    final, n, _ = rank_graph(spark, _records(spark, folder), state_folder(spark, "page_rank_gain"))
    return final.select("id", "rank", (F.col("rank") * F.lit(float(n))).alias("ratio"))


def pagerank_converged(
    spark: SparkSession, folder: str, tolerance: float = 1e-9, max_rounds: int = 200
) -> DataFrame:
    """PageRank until the total absolute change of a round is below ``tolerance``."""
    final, _, done = rank_graph(
        spark, _records(spark, folder), state_folder(spark, "pagerank_converged"), tolerance=tolerance, rounds=max_rounds
    )
    return final.select("id", "rank", F.lit(done).cast("int").alias("rounds"))


def top_pages(spark: SparkSession, folder: str, k: int = 100, state_dir: str | None = None) -> DataFrame:
    """The hundred highest-ranked pages after ten rounds, ties by id, numbered from 0.

    Saves the links, every round and, as one ordered text file, the list under ``state_dir``, by default a new folder;
    with the folder of a stopped run it goes on from the last finished step.
    """
    state_dir = state_dir or state_folder(spark, "top_pages")
    return rank_lines(spark, lambda: _dump(spark, folder), f"{state_dir}/list", state_dir, k=k)


def top_pages_alpha_02(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The top-k list with jump probability 0.2, the value of the MapReduce ranking job."""
    return pr.top_k(pagerank(spark, folder, alpha=0.2), k)


def run_top_pages(
    spark: SparkSession,
    inputs: list[str],
    output: str,
    state_dir: str,
    alpha: float = 0.15,
    rounds: int = 10,
    k: int = 100,
    style: str = "tab",
) -> DataFrame:
    """Dump files to the top-k list, written as one ordered ``position<TAB>id: rank`` file.

    The parsed links are saved to ``state_dir/links`` and the ranks after every round; run again
    with the same ``state_dir``, the job resumes from the last step that was finished. Other inputs
    or another ``alpha`` need another ``state_dir``. ``style`` is that of ``leaderboard_lines``.
    """
    keep_settings(spark, f"{state_dir}/settings", inputs=inputs, alpha=alpha)
    return rank_lines(spark, lambda: read_lines(spark, *inputs), output, state_dir, alpha, rounds, k, style)


def rank_lines(
    spark: SparkSession,
    dump: Callable[[], DataFrame],
    output: str,
    state_dir: str,
    alpha: float = 0.15,
    rounds: int = 10,
    k: int = 100,
    style: str = "tab",
) -> DataFrame:
    """The top-k list of the dump lines that ``dump`` returns, written to ``output`` too; see ``run_top_pages``."""
    records, path = saved_step(spark, f"{state_dir}/links")
    if records is None:
        lg.with_targets(lg.parse_articles(split_records(spread(dump()).select("line")))).write.parquet(path)
        records = spark.read.parquet(path)
    final, _, _ = rank_graph(spark, records, state_dir, alpha, rounds)
    top = pr.top_k(final, k).checkpoint()
    write_ordered_lines(leaderboard_lines(top, style), output, "position")
    return top


# -- shape of the graph ------------------------------------------------------------------------


def strong_components(spark: SparkSession, folder: str) -> DataFrame:
    """The pages among which a reader can click from each to every other, named by their smallest id, and their number."""
    records = _records(spark, folder)
    found = reach.strong_components(lg.vertices(records), lg.edges(records)).checkpoint()
    return found.join(found.groupBy("component").agg(F.count("*").alias("pages")), "component").select("id", "component", "pages")


def page_reach(spark: SparkSession, folder: str, clicks: int = 3) -> DataFrame:
    """About how many pages, itself included, a reader can reach from each page within ``clicks`` clicks."""
    records = _records(spark, folder)
    return reach.reachable(lg.vertices(records), lg.edges(records), clicks)
