"""Which vertices of a directed graph reach which others.

Everything spreads along links in rounds. A round touches only the vertices that learned something new in the one
before, combines what a vertex hears before the shuffle, and is saved, so hubs and lost executors cost little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.pagerank import checkpoint_partitioned


def _dealt(links: DataFrame, end: str) -> tuple[DataFrame, DataFrame]:
    """``links`` saved in partitions by ``end`` (``src`` or ``dst``), so that joining them every round moves none of them.

    An end with more links than partitions hold on average is heavy: its links are dealt over several ``part``s by a
    hash of the other end. The heavy ends are returned with their number of ``parts``. There are at most twice as many
    as partitions, so they are broadcast.
    """
    count = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = max(1, links.count() // count)
    degrees = links.groupBy(end).agg(F.count("*").alias("links"))
    parts = F.least(F.lit(count), F.ceil(F.col("links") / share)).cast("int")
    heavy = degrees.where(F.col("links") > share).select(end, parts.alias("parts")).checkpoint()
    part = F.pmod(F.xxhash64("dst" if end == "src" else "src"), F.coalesce("parts", F.lit(1))).cast("int")
    placed = links.join(F.broadcast(heavy), end, "left").withColumn("part", part).drop("parts")
    return checkpoint_partitioned(placed.repartition(count, end, "part").sortWithinPartitions(end, "part")), heavy


def _for_each_part(rows: DataFrame, heavy: DataFrame, end: str) -> DataFrame:
    """``rows`` with their ``id`` as ``end``, once for every part that holds links of it."""
    parts = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    placed = rows.withColumnRenamed("id", end).join(F.broadcast(heavy), end, "left")
    return placed.withColumn("part", F.explode(parts)).drop("parts")


def smallest_reaching(links: DataFrame) -> DataFrame:
    """``(id, label)`` for every end of a link ``(src, dst)``: the smallest id from which links lead to it, or its own."""
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    labels = ends.select("id", F.col("id").alias("label")).checkpoint()
    newest = labels
    links, heavy = _dealt(links, "src")
    while not newest.isEmpty():
        told = links.join(_for_each_part(newest, heavy, "src"), ["src", "part"])
        heard = told.groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("heard"))
        both = labels.join(heard, "id", "left")
        lower = F.coalesce(F.col("heard") < F.col("label"), F.lit(False))
        told = both.select("id", F.when(lower, F.col("heard")).otherwise(F.col("label")).alias("label"), lower.alias("new")).checkpoint()
        labels, newest = told.select("id", "label"), told.where("new").select("id", "label")
    return labels


def _trimmed(links: DataFrame) -> DataFrame:
    """Drop links from vertices that no link enters, and to vertices that none leaves, while that removes many."""
    left, before = links.count(), None
    while left and (before is None or left < 0.9 * before):
        entered, leaving = links.select(F.col("dst").alias("src")).distinct(), links.select(F.col("src").alias("dst")).distinct()
        links = links.join(entered, "src", "left_semi").join(leaving, "dst", "left_semi").select("src", "dst").checkpoint()
        before, left = left, links.count()
    return links


def strong_components(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """``(id, component)``: the smallest id among the vertices that are reached from ``id`` and lead back to it.

    Forward, every vertex learns the smallest id that reaches it. A vertex that hears of none but itself is the
    smallest of its component; backward from there, the vertices with that label which lead to it are the rest.
    What is found leaves the graph, and the search goes on until no cycle is left. Any number of links may enter or
    leave a vertex; cycles may have any length, but take as many rounds.
    """
    links = _trimmed(links.select("src", "dst").where("src <> dst").distinct().checkpoint())
    found = vertices.sparkSession.createDataFrame([], vertices.select("id", F.col("id").alias("component")).schema)
    while not links.isEmpty():
        label = smallest_reaching(links)
        within = (
            links.join(label.withColumnRenamed("id", "src"), "src")
            .join(label.select(F.col("id").alias("dst"), F.col("label").alias("other")), "dst")
            .where("label = other").select("src", "dst", "label").checkpoint()
        )
        within, heavy = _dealt(within, "dst")
        newest = label.where("id = label").checkpoint()
        members = newest
        while not newest.isEmpty():
            newest = (
                within.join(_for_each_part(newest.select("id"), heavy, "dst"), ["dst", "part"], "left_semi")
                .select(F.col("src").alias("id"), "label").distinct()
                .join(members, "id", "left_anti").checkpoint()
            )
            members = members.union(newest)
        members = members.checkpoint()
        found = found.union(members.select("id", F.col("label").alias("component")))
        links = links.join(members.select(F.col("id").alias("src")), "src", "left_anti")
        links = _trimmed(links.join(members.select(F.col("id").alias("dst")), "dst", "left_anti").select("src", "dst").checkpoint())
    return vertices.select("id").join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def reachable(vertices: DataFrame, links: DataFrame, clicks: int, precision: int = 12) -> DataFrame:
    """``(id, pages)``: about how many vertices, itself included, links lead to from ``id`` in ``clicks`` steps at most.

    Every vertex keeps a sketch of the vertices it reaches; in each step it takes in the sketches of those it links
    to. A sketch holds few ids exactly and never takes more than 2**``precision`` slots, so no list of pages grows with
    the graph. The standard error is 1.04 / sqrt(2**``precision``), 1.6 % by default.
    """
    links = links.select("src", "dst").where("src <> dst").distinct().checkpoint()
    own = vertices.select("id").groupBy("id").agg(F.hll_sketch_agg("id", precision).alias("sketch")).checkpoint()
    reached = own
    for _ in range(clicks):
        heard = links.join(reached, links.dst == reached.id).select(F.col("src").alias("id"), "sketch")
        reached = own.union(heard).groupBy("id").agg(F.hll_union_agg("sketch").alias("sketch")).checkpoint()
    return reached.select("id", F.hll_sketch_estimate("sketch").alias("pages"))
