"""PageRank brought up to date after a change of the graph, without ranking it all again.

Ranks that a further round leaves unchanged are in proportion to the values that solve, for every vertex::

    value(v) = 1 + (1 - alpha) * sum over edges u->v of value(u) / out_degree(u)

Neither the number of vertices nor the mass of those without links occurs in it, so a changed link disturbs only the
values around it. What is missing to a vertex's value is its residual. A vertex whose residual matters adds it to its
value and passes its share on along its links; the others wait.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rounds between two checkpoints.
ROUNDS = 4


def link_shares(links: DataFrame, alpha: float) -> DataFrame:
    """``src, dst, share``: what part of a vertex's value each different link passes on. Self-links don't count."""
    weighted = links.where("src <> dst").groupBy("src", "dst").agg(F.count("*").alias("w"))
    degree = weighted.groupBy("src").agg(F.sum("w").alias("degree"))
    return weighted.join(degree, "src").select("src", "dst", (F.lit(1 - alpha) * F.col("w") / F.col("degree")).alias("share"))


def settle(vertices: DataFrame, links: DataFrame, known: DataFrame, alpha: float = 0.15, tolerance: float = 5e-7) -> DataFrame:
    """``(id, value)`` for all ``vertices``, starting from the values ``known`` from an earlier graph.

    Ranks are the values divided by their sum (see ``ranks``); all their errors together stay below ``tolerance``.
    Known values of vertices that are gone don't matter; vertices without one start at 1. If nothing has changed, one
    pass over the links finds that out.
    """
    shares = link_shares(links, alpha).checkpoint()
    values = vertices.select("id").join(known.select("id", "value"), "id", "left").select("id", F.coalesce("value", F.lit(1.0)).alias("value")).checkpoint()
    least = tolerance * alpha  # residuals below it add up to less than the tolerance, as every value is at least 1

    def passed_on(rows: DataFrame) -> DataFrame:
        return shares.join(rows.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("r") * F.col("share")).alias("r"))

    heard = passed_on(values.withColumnRenamed("value", "r"))
    waiting = values.join(heard, "id", "left").select("id", (1 + F.coalesce("r", F.lit(0.0)) - F.col("value")).alias("r"))
    state = waiting.select("id", "r", F.lit(0.0).alias("added")).where(F.abs("r") > 0).checkpoint()
    while not state.where(F.abs("r") > least).isEmpty():
        for _ in range(ROUNDS):
            active = F.abs("r") > least
            taken = F.when(active, F.col("r")).otherwise(0.0)
            kept = state.select("id", (F.col("r") - taken).alias("r"), (F.col("added") + taken).alias("added"))
            moved = passed_on(state.where(active).select("id", "r")).select("id", "r", F.lit(0.0).alias("added"))
            state = kept.union(moved).groupBy("id").agg(F.sum("r").alias("r"), F.sum("added").alias("added"))
        state = state.checkpoint()
    return values.join(state, "id", "left").select("id", (F.col("value") + F.coalesce("added", F.lit(0.0))).alias("value"))


def ranks(values: DataFrame) -> DataFrame:
    """``(id, rank)``: the values divided by their sum."""
    total = values.agg(F.sum("value")).first()[0] or 1.0
    return values.select("id", (F.col("value") / F.lit(total)).alias("rank"))
