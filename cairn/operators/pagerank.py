"""PageRank over a directed multigraph with redistributed dangling mass.

Each round, from the ranks entering it::

    d        = sum of rank(u) over vertices u without out-edges
    rank'(v) = alpha/N + (1 - alpha) * (sum over edges u->v of rank(u)/out_degree(u) + d/N)

``alpha`` is the jump probability. Repeated links count in the degree and in the sum.

Plan per round: repeated links are collapsed once into weighted edges, hash-partitioned by
source and checkpointed, so the join with the ranks never reshuffles the edges; the shares are
summed per target map-side before the only large shuffle, so heavily linked pages do not make
hot partitions. ``d`` and ``N`` are scalars computed from the saved ranks. Ranks are written to
a table after every round, which cuts the lineage and lets a stopped job resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import keep_settings, saved_step


def weighted_edges(edges: DataFrame, partitions: int | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Collapse repeated (src, dst) links into one row with weight ``w``; self-links dropped.

    Returns ``(weighted, spread)``. ``weighted`` (``src, dst, w, salt``) is hash-partitioned
    by ``(src, salt)`` for the joins of every round. A source with more than E/P links (E all
    links, P partitions) is hot: its edges are spread over ceil(degree * P / E) salt buckets
    by a hash of the target, so a hub page cannot fill one partition. ``spread``
    (``src, salts``) lists the hot sources; there are at most P of them, since their degrees
    add up to at most E, so it is broadcast. Without hot sources ``spread`` is None, there is
    no ``salt`` column and the edges are partitioned by ``src`` alone.
    """
    parts = partitions or int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weighted = edges.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.count("*").alias("w"))
    weighted = weighted.checkpoint()  # degrees, hot sources and the rounds all start from it
    degree = weighted.groupBy("src").agg(F.sum("w").alias("degree"))
    total = degree.agg(F.sum("degree")).first()[0] or 0
    per_part = max(1, total // parts)
    spread = degree.where(F.col("degree") > per_part).select(
        "src", F.least(F.lit(parts), F.ceil(F.col("degree") / F.lit(per_part))).cast("int").alias("salts")
    )
    spread = spread.checkpoint()
    if spread.isEmpty():
        return weighted.repartition(parts, "src"), None
    salted = weighted.join(F.broadcast(spread), "src", "left").select(
        "src", "dst", "w",
        F.when(F.col("salts").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64("dst"), F.col("salts"))).cast("int").alias("salt"),
    )
    return salted.repartition(parts, "src", "salt"), spread


def _join_keys(spread: DataFrame | None) -> list[str]:
    return ["src"] if spread is None else ["src", "salt"]


def _salted_sources(state: DataFrame, spread: DataFrame | None) -> DataFrame:
    """``(src, [salt,] share)`` per vertex with out-edges; a hot source once per salt bucket."""
    sources = state.where(F.col("out_degree") > 0).select(
        F.col("id").alias("src"), (F.col("rank") / F.col("out_degree")).alias("share")
    )
    if spread is None:
        return sources
    with_salts = sources.join(F.broadcast(spread), "src", "left")
    salts = F.when(F.col("salts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("salts") - 1))
    return with_salts.select("src", F.explode(salts).alias("salt"), "share")


def out_degrees(vertices: DataFrame, weighted: DataFrame) -> DataFrame:
    """``(id, out_degree)`` for every vertex; 0 for vertices without out-edges."""
    degree = weighted.groupBy(F.col("src").alias("id")).agg(F.sum("w").alias("out_degree"))
    return vertices.select("id").join(degree, "id", "left").select(
        "id", F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree")
    )


def dangling_mass(state: DataFrame) -> float:
    """Total rank of vertices without out-edges, as a Python float."""
    value = state.where(F.col("out_degree") == 0).agg(F.sum("rank")).first()[0]
    return float(value or 0.0)


def incoming(weighted: DataFrame, spread: DataFrame | None, state: DataFrame) -> DataFrame:
    """``(id, incoming, in_degree)``: rank each vertex receives along its in-edges."""
    return (
        weighted.join(_salted_sources(state, spread), _join_keys(spread))
        .groupBy(F.col("dst").alias("id"))
        .agg(F.sum(F.col("share") * F.col("w")).alias("incoming"), F.sum("w").alias("in_degree"))
    )


def step(weighted: DataFrame, spread: DataFrame | None, state: DataFrame, n: int, delta: float, alpha: float) -> DataFrame:
    """One round: new ``(id, rank, out_degree, change)`` from the ranks entering it.

    The shares sent along edges and one carried row per vertex (its degree and entering
    rank) are unioned and summed per vertex in a single aggregation, which Spark combines
    map-side before its one exchange; vertices without in-edges keep their carried row.
    ``change`` is the absolute difference to the entering rank, for convergence tests.
    """
    flows = weighted.join(_salted_sources(state, spread), _join_keys(spread)).select(
        F.col("dst").alias("id"),
        (F.col("share") * F.col("w")).alias("incoming"),
        F.lit(None).cast("bigint").alias("out_degree"),
        F.lit(None).cast("double").alias("rank"),
    )
    carried = state.select("id", F.lit(0.0).alias("incoming"), "out_degree", "rank")
    merged = carried.unionByName(flows).groupBy("id").agg(
        F.sum("incoming").alias("incoming"), F.max("out_degree").alias("out_degree"), F.max("rank").alias("old")
    )
    base = alpha / n + (1.0 - alpha) * delta / n
    new = F.lit(base) + F.lit(1.0 - alpha) * F.col("incoming")
    return merged.select("id", new.alias("rank"), "out_degree", F.abs(new - F.col("old")).alias("change"))


def checkpoint_partitioned(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that later plans still see its hash partitioning.

    A plan built with adaptive execution reports no output partitioning when checkpointed, so
    every later join would shuffle the data again; this one checkpoint is taken with adaptive
    execution switched off and the setting is restored at once.
    """
    conf = df.sparkSession.conf
    before = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.checkpoint()
    finally:
        conf.set("spark.sql.adaptive.enabled", before)


def _save(df: DataFrame, path: str) -> tuple[float, float | None]:
    """Write a round and return its dangling mass and total change, observed by the write job
    itself (result-stage metrics count each task once, retries included)."""
    from pyspark.sql import Observation

    seen = Observation()
    observed = df.observe(
        seen,
        F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))), F.lit(0.0)).alias("dangling"),
        F.sum("change").alias("change"),
    )
    observed.write.parquet(path)
    metrics = seen.get
    return float(metrics["dangling"]), metrics["change"]


def iterate(
    spark: SparkSession,
    weighted: DataFrame,
    spread: DataFrame | None,
    start: DataFrame,
    state_dir: str,
    rounds: int = 10,
    alpha: float = 0.15,
    tolerance: float | None = None,
    max_rounds: int = 200,
) -> tuple[DataFrame, int]:
    """Run PageRank rounds from ``start`` (``id, rank, out_degree``), saving every round.

    Round k is saved under ``state_dir/round-k``; a round whose job committed there is read back
    instead of being recomputed, so a stopped job resumes from its last complete round. State that
    was saved with another ``alpha`` is refused. With
    ``tolerance`` the loop stops once the sum of absolute changes falls below it (at most
    ``max_rounds``); otherwise it runs exactly ``rounds`` rounds. Returns the final state and
    the number of rounds run, 0 for a graph without vertices.
    """
    weighted = checkpoint_partitioned(weighted)
    keep_settings(spark, f"{state_dir}/settings", alpha=alpha)
    state, path = saved_step(spark, f"{state_dir}/round-0")
    delta = None
    if state is None:
        first = start.select("id", "rank", "out_degree", F.lit(None).cast("double").alias("change"))
        delta, _ = _save(first, path)
        state = spark.read.parquet(path)
    n = state.count()
    limit = 0 if n == 0 else max_rounds if tolerance is not None else rounds
    done = 0
    for k in range(1, limit + 1):
        saved, path = saved_step(spark, f"{state_dir}/round-{k}")
        if saved is None:
            if delta is None:
                delta = dangling_mass(state)
            delta, change = _save(step(weighted, spread, state, n, delta, alpha), path)
            saved = spark.read.parquet(path)
        else:
            delta, change = None, saved.agg(F.sum("change")).first()[0]
        done = k
        state = saved
        if tolerance is not None and change is not None and change < tolerance:
            break
    return state, done


def top_k(ranks: DataFrame, k: int = 100, id_col: str = "id", value: str = "rank") -> DataFrame:
    """The k highest values, ties by ascending id, numbered from 0 as ``position``.

    Runs as a per-partition top-k and one merge of k rows per partition; no global sort.
    """
    from pyspark.sql import Window

    order = [F.col(value).desc(), F.col(id_col).asc()]
    top = ranks.orderBy(*order).limit(k)
    return top.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("position"),
        F.col(id_col).alias("id"),
        value,
    )
