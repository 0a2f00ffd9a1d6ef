"""Jobs that go on from a saved, ranked link graph (``page, rank, neighbors``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import linkgraph as lg
from cairn.operators import pagerank as pr
from cairn.operators.layout import spread
from cairn.plans.ranking import PAGERANK_RESUME_SQL
from cairn.session import finished_step, keep_settings, newest_version, read_table, state_folder
from cairn.sources.dump import split_records
from cairn.sources.graph_state import leaderboard_lines, read_state_text, state_lines
from cairn.sources.lines import write_lines, write_ordered_lines


def text_round(state: DataFrame, alpha: float = 0.15) -> DataFrame:
    """One PageRank round over a whole graph state ``(id, rank, neighbors)``; the neighbors stay as they are.

    Every neighbor must have a row of its own. Self-links don't count, repeated links do.
    """
    targets = F.filter("neighbors", lambda name: name != F.col("id"))
    state = state.select("id", "rank", "neighbors", targets.alias("targets"))
    totals = state.agg(F.count("*").alias("n"), F.sum(F.when(F.size("targets") == 0, F.col("rank"))).alias("dangling")).first()
    shares = state.select(F.explode("targets").alias("id"), (F.col("rank") / F.size("targets")).alias("share"))
    incoming = shares.groupBy("id").agg(F.sum("share").alias("share"))
    base = (alpha + (1 - alpha) * (totals.dangling or 0.0)) / max(totals.n, 1)
    return state.join(incoming, "id", "left").select(
        "id", (F.lit(base) + F.lit(1 - alpha) * F.coalesce("share", F.lit(0.0))).alias("rank"), "neighbors"
    )


def run_top_pages_from_state(
    spark: SparkSession, state: DataFrame, output: str, state_dir: str, alpha: float = 0.15, rounds: int = 10, k: int = 100, style: str = "tab"
) -> DataFrame:
    """Rank a saved graph again and write its ``k`` highest-ranked pages as one ordered text file.

    Each round reads the graph from text files, the form that ranking jobs exchange, and writes it as such, so other
    tools can take over after any round. Names that hold ``", "`` have no such form; the job then fails before it
    writes a list. Run again with the same ``state_dir``, it goes on from the last round that was saved as a whole.
    ``style`` is that of ``leaderboard_lines``.
    """
    keep_settings(spark, f"{state_dir}/settings", alpha=alpha)
    finished, path = finished_step(spark, f"{state_dir}/round-0")
    if not finished:
        named = state.select(F.explode("neighbors").alias("id")).distinct()
        missing = named.join(state.select(F.col("page").alias("id")), "id", "left_anti")
        rows = state.select(F.col("page").alias("id"), "rank", "neighbors")
        absent = missing.select("id", F.lit(0.0).alias("rank"), F.array().cast("array<string>").alias("neighbors"))
        write_lines(state_lines(rows.union(absent)), path)
    for number in range(1, rounds + 1):
        finished, following = finished_step(spark, f"{state_dir}/round-{number}")
        if not finished:
            write_lines(state_lines(text_round(read_state_text(spark, path), alpha)), following)
        path = following
    top = pr.top_k(read_state_text(spark, path), k).checkpoint()
    write_ordered_lines(leaderboard_lines(top, style), output, "position")
    return top


def top_pages_from_state(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred highest-ranked pages of the saved graph after ten more rounds through text files."""
    state_dir = state_folder(spark, "top_pages_from_state")
    return run_top_pages_from_state(spark, read_table(spark, folder, "rank_state"), f"{state_dir}/list", state_dir)


def merged_neighbors(state: DataFrame, records: DataFrame) -> DataFrame:
    """``(id, neighbors)`` of a saved graph after a newer dump's records ``(page, targets)``.

    A page with a record takes its links from all its records and loses its saved ones; the others keep theirs.
    """
    fresh = records.groupBy("page").agg(F.flatten(F.collect_list("targets")).alias("neighbors"))
    kept = state.select("page", "neighbors").join(fresh.select("page"), "page", "left_anti")
    return kept.union(fresh).withColumnRenamed("page", "id")


def run_rank_refresh(
    spark: SparkSession, state: DataFrame, records: DataFrame, states: str, state_dir: str, alpha: float = 0.15, rounds: int = 10
) -> DataFrame:
    """Merge a newer dump into a saved graph, rank it from the saved ranks and save it as the next state.

    The new state becomes the newest version in the folder ``states`` (see ``newest_version``) once it is complete;
    until then readers find the one before. Pages new to the graph start at 1/N. Returns ``id``, ``rank`` and
    ``saved_rank``, null for new pages. A stopped job goes on from the last saved round in ``state_dir``.
    """
    merged = merged_neighbors(state, records).checkpoint()
    links = merged.select(F.col("id").alias("src"), F.explode("neighbors").alias("dst"))
    vertices = state.select(F.col("page").alias("id")).union(merged.select("id")).union(links.select("dst")).distinct()
    pages = vertices.join(state.select(F.col("page").alias("id"), F.col("rank").alias("saved_rank")), "id", "left").checkpoint()
    weighted, hot = pr.weighted_edges(links)
    n = max(pages.count(), 1)
    start = pr.out_degrees(pages, weighted).join(pages.select("id", F.coalesce("saved_rank", F.lit(1.0 / n)).alias("rank")), "id")
    final, _ = pr.iterate(spark, weighted, hot, start, state_dir, rounds, alpha)
    ranked = pages.join(final.select("id", "rank"), "id").join(merged, "id", "left")
    _, path = newest_version(spark, states)
    ranked.select(
        F.col("id").alias("page"), "rank", F.coalesce("neighbors", F.array().cast("array<string>")).alias("neighbors"), "saved_rank"
    ).write.parquet(path)
    return spark.read.parquet(path).select(F.col("page").alias("id"), "rank", "saved_rank")


def rank_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The saved graph brought up to date with the page dump and ranked again from its saved ranks."""
    lines = spread(read_table(spark, folder, "wiki_dump").select("line"))
    records = lg.with_targets(lg.parse_articles(split_records(lines))).checkpoint()
    work = state_folder(spark, "rank_refresh")
    return run_rank_refresh(spark, read_table(spark, folder, "rank_state"), records, f"{work}/states", f"{work}/rounds")


TOP_PAGES_FROM_STATE_SQL = f"""
WITH r AS ({PAGERANK_RESUME_SQL})
SELECT CAST(row_number() OVER (ORDER BY rank DESC, id) - 1 AS INTEGER) AS position, id, rank
FROM r ORDER BY rank DESC, id LIMIT 100
"""
