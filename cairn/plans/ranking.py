"""Ranking jobs over a saved graph state (table ``rank_state``: page, rank, neighbors)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import pagerank as pr
from cairn.session import read_table, state_folder
from cairn.sources import graph_state
from cairn.sources.lines import delivered_lines, write_lines, write_ordered_lines


def _state(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rank_state")


def saved_graph(state: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Vertices, edges and starting ranks of a saved state.

    Vertices are all pages and all neighbor names; a neighbor without a row of its own has no
    out-links and starts at rank 0. Edges drop self-links and keep repeats.
    """
    edges = state.select(F.col("page").alias("src"), F.explode("neighbors").alias("dst")).where(
        F.col("src") != F.col("dst")
    )
    vertices = state.select(F.col("page").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    ranks = vertices.join(state.select(F.col("page").alias("id"), "rank"), "id", "left").select(
        "id", F.coalesce("rank", F.lit(0.0)).alias("rank")
    )
    return vertices, edges, ranks


def _start(spark: SparkSession, folder: str):
    vertices, edges, ranks = saved_graph(_state(spark, folder))
    weighted, spread = pr.weighted_edges(edges)
    start = ranks.join(pr.out_degrees(vertices, weighted), "id")
    return weighted, spread, start


def pagerank_resume(spark: SparkSession, folder: str, rounds: int = 10, alpha: float = 0.15) -> DataFrame:
    """Ten more PageRank rounds from the saved ranks; every round is saved again."""
    weighted, spread, start = _start(spark, folder)
    final, _ = pr.iterate(spark, weighted, spread, start, state_folder(spark, "pagerank_resume"), rounds, alpha)
    return final.select("id", "rank")


def pagerank_round(spark: SparkSession, folder: str, alpha: float = 0.15) -> DataFrame:
    """One PageRank round from the saved state, neighbors unchanged."""
    weighted, spread, start = _start(spark, folder)
    start = start.checkpoint()
    n = start.count()
    nxt = pr.step(weighted, spread, start, n, pr.dangling_mass(start), alpha)
    neighbors = _state(spark, folder).select(F.col("page").alias("id"), "neighbors")
    return nxt.join(neighbors, "id", "left").select(
        "id", "rank", F.coalesce("neighbors", F.array().cast("array<string>")).alias("neighbors")
    )


def dangling_mass(spark: SparkSession, folder: str) -> DataFrame:
    """Total rank of saved pages whose neighbors, self-links removed, are empty."""
    state = _state(spark, folder)
    dangling = F.size(F.filter("neighbors", lambda n: n != F.col("page"))) == 0
    return state.agg(
        F.coalesce(F.sum(F.when(dangling, F.col("rank"))), F.lit(0.0)).alias("dangling_mass"),
        F.count_if(dangling).alias("dangling_pages"),
    )


def rank_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each page receives along its in-links in one round, before jump and dangling terms."""
    weighted, spread, start = _start(spark, folder)
    return pr.incoming(weighted, spread, start).select("id", "incoming", F.col("in_degree").cast("bigint"))


def top_k_ranks(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k highest-ranked saved pages, ties by page, numbered from 0."""
    return pr.top_k(_state(spark, folder), k, id_col="page")


def leaderboard_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The top-100 list as ``position<TAB>id: rank`` lines."""
    lines = graph_state.leaderboard_lines(top_k_ranks(spark, folder)).checkpoint()
    write_ordered_lines(lines, f"{state_folder(spark, 'leaderboard')}/lines", "position")
    return lines


def graph_state_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The saved state as ``page<TAB>rank: [neighbors]`` lines, neighbors in stored order."""
    return delivered_lines(graph_state.state_lines(_state(spark, folder), id_col="page"), "graph_state")


def graph_state_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The state written as text files and read from them as ``(id, rank, neighbors)``."""
    path = f"{state_folder(spark, 'graph_state')}/lines"
    write_lines(graph_state.state_lines(_state(spark, folder), id_col="page"), path)
    return graph_state.read_state_text(spark, path)


def graph_state_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every problem of a saved state that would make resuming from it wrong."""
    state = _state(spark, folder)
    duplicate = (
        state.groupBy("page").count().where(F.col("count") > 1)
        .select("page", F.lit("duplicate_page").alias("problem"), F.concat(F.lit("rows="), F.col("count").cast("string")).alias("detail"))
    )
    rank = F.col("rank")
    bad = rank.isNull() | F.isnan(rank) | (F.abs(rank) == float("inf")) | (rank <= 0)
    bad_rank = state.where(bad).select("page", F.lit("bad_rank").alias("problem"), F.lit(None).cast("string").alias("detail"))
    self_link = state.where(F.array_contains("neighbors", F.col("page"))).select(
        "page", F.lit("self_link").alias("problem"), F.lit(None).cast("string").alias("detail")
    )
    targets = state.select(F.explode("neighbors").alias("page")).distinct()
    missing = targets.join(state.select("page"), "page", "left_anti").select(
        "page", F.lit("missing_vertex").alias("problem"), F.lit(None).cast("string").alias("detail")
    )
    names = state.select("page").union(targets)
    comma = names.where(F.col("page").contains(", ")).select(
        "page", F.lit("comma_name").alias("problem"), F.lit(None).cast("string").alias("detail")
    )
    problems = duplicate.unionByName(bad_rank).unionByName(self_link).unionByName(missing).unionByName(comma)
    return problems.dropDuplicates(["page", "problem"])


# -- reference SQL (DuckDB) --------------------------------------------------------------------

_SAVED_GRAPH_SQL = """
WITH e AS (
  SELECT page AS src, unnest(neighbors) AS dst FROM rank_state
), e2 AS (SELECT src, dst FROM e WHERE src <> dst),
v AS (SELECT page AS id FROM rank_state UNION SELECT dst FROM e2),
deg AS (
  SELECT v.id, coalesce((SELECT count(*) FROM e2 WHERE e2.src = v.id), 0) AS out_degree FROM v
),
n AS (SELECT count(*)::DOUBLE AS c FROM v),
r0 AS MATERIALIZED (
  SELECT v.id, coalesce(s.rank, 0.0) AS rank FROM v LEFT JOIN rank_state s ON s.page = v.id
)
"""


def _round_sql(k: int, alpha: float) -> str:
    prev = f"r{k - 1}"
    return f"""
, r{k} AS MATERIALIZED (
  SELECT d.id,
         {alpha} / n.c + (1 - {alpha}) * (coalesce(i.inc, 0.0) + dm.m / n.c) AS rank
  FROM deg d CROSS JOIN n
  CROSS JOIN (SELECT coalesce(sum(p.rank), 0.0) AS m FROM {prev} p JOIN deg USING (id) WHERE deg.out_degree = 0) dm
  LEFT JOIN (
    SELECT e2.dst, sum(p.rank / g.out_degree) AS inc
    FROM e2 JOIN {prev} p ON p.id = e2.src JOIN deg g ON g.id = e2.src GROUP BY e2.dst
  ) i ON i.dst = d.id
)"""


def pagerank_sql(rounds: int, alpha: float = 0.15) -> str:
    """Reference SQL for ``rounds`` PageRank rounds from the saved ranks."""
    body = _SAVED_GRAPH_SQL + "".join(_round_sql(k, alpha) for k in range(1, rounds + 1))
    return body + f"\nSELECT id, rank FROM r{rounds}"


PAGERANK_RESUME_SQL = pagerank_sql(10)

PAGERANK_ROUND_SQL = (
    _SAVED_GRAPH_SQL
    + _round_sql(1, 0.15)
    + """
SELECT r1.id, r1.rank, coalesce(s.neighbors, []::VARCHAR[]) AS neighbors
FROM r1 LEFT JOIN rank_state s ON s.page = r1.id
"""
)

DANGLING_MASS_SQL = """
SELECT coalesce(sum(rank) FILTER (WHERE len(list_filter(neighbors, lambda x: x <> page)) = 0), 0.0) AS dangling_mass,
       count(*) FILTER (WHERE len(list_filter(neighbors, lambda x: x <> page)) = 0) AS dangling_pages
FROM rank_state
"""

RANK_CONTRIBUTIONS_SQL = """
WITH e AS (SELECT page AS src, rank, unnest(neighbors) AS dst FROM rank_state),
e2 AS (SELECT * FROM e WHERE src <> dst),
deg AS (SELECT src, count(*) AS out_degree FROM e2 GROUP BY src)
SELECT dst AS id, sum(rank / out_degree) AS incoming, count(*) AS in_degree
FROM e2 JOIN deg USING (src) GROUP BY dst
"""

TOP_K_RANKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rank DESC, page) - 1 AS INTEGER) AS position, page AS id, rank
FROM rank_state ORDER BY rank DESC, page LIMIT 100
"""

GRAPH_STATE_ROUNDTRIP_SQL = "SELECT page AS id, rank, neighbors FROM rank_state"

GRAPH_STATE_VALIDATION_SQL = """
WITH t AS (SELECT DISTINCT unnest(neighbors) AS page FROM rank_state),
p AS (
  SELECT page, 'duplicate_page' AS problem, 'rows=' || CAST(count(*) AS VARCHAR) AS detail
  FROM rank_state GROUP BY page HAVING count(*) > 1
  UNION ALL
  SELECT page, 'bad_rank', NULL FROM rank_state WHERE rank IS NULL OR isnan(rank) OR isinf(rank) OR rank <= 0
  UNION ALL
  SELECT page, 'self_link', NULL FROM rank_state WHERE list_contains(neighbors, page)
  UNION ALL
  SELECT page, 'missing_vertex', NULL FROM t WHERE page NOT IN (SELECT page FROM rank_state)
  UNION ALL
  SELECT page, 'comma_name', NULL FROM (SELECT page FROM rank_state UNION SELECT page FROM t) WHERE contains(page, ', ')
)
SELECT page, problem, any_value(detail) AS detail FROM p GROUP BY page, problem
"""
