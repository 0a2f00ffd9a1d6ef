"""Mix sources in proportion to target weights with a Pfair schedule.

Time is a row of slots that take one block each. The i-th block of a source with weight w may start at
slot i / w and must be done by slot (i + 1) / w; of the blocks that may start, the one due first goes next.
So a source never runs a whole block ahead of its weight, nor behind it.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.tables import saved


def pfair(weights: Sequence[float], blocks: Sequence[int]) -> Iterator[tuple[int, int]]:
    """For each slot, the number of the source that it goes to, and which of the source's blocks it takes.

    When a source has no blocks left, the others share its slots by their weights. Earliest deadline first
    meets all deadlines, because sources that flow evenly at their weights would meet them too.
    """
    weight, count = np.array(weights, float), np.array(blocks, np.int64)
    order = np.argsort(count / weight, kind="stable")
    ends = (count / weight)[order]  # when each source runs out, in time that passes evenly for every weight
    gone = np.concatenate([[0], np.cumsum(count[order])])
    flow = np.concatenate([np.cumsum(weight[order][::-1])[::-1], [0]])

    def windows(k: int) -> Iterator[tuple[int, int]]:
        for first in range(0, int(count[k]), 256):
            time = np.arange(first, min(first + 256, count[k]) + 1) / weight[k]
            out = np.searchsorted(ends, time)
            slot = gone[out] + flow[out] * time
            yield from zip(np.floor(slot[:-1] + 1e-6).tolist(), np.ceil(slot[1:] - 1e-6).tolist(), strict=True)

    coming = [windows(k) for k in range(len(weight))]
    taken = [0] * len(weight)
    waiting = [(*next(coming[k]), k) for k in range(len(weight)) if count[k]]  # one block of each source at a time
    heapq.heapify(waiting)
    ready: list[tuple[float, int]] = []
    slot = 0
    while waiting or ready:
        while waiting and (waiting[0][0] <= slot or not ready):
            _, due, k = heapq.heappop(waiting)
            heapq.heappush(ready, (due, k))
        _, k = heapq.heappop(ready)
        yield k, taken[k]
        taken[k] += 1
        slot += 1
        if window := next(coming[k], None):
            heapq.heappush(waiting, (*window, k))


def _plan(weights: Sequence[float], blocks: Sequence[int]):
    def rows(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, first = pfair(weights, blocks), 0
        while len(some := np.fromiter(islice(slots, 1 << 16), np.dtype((np.int64, 2)))):
            columns = [pa.array(some[:, 0]), pa.array(some[:, 1]), pa.array(np.arange(first, first + len(some)))]
            yield pa.RecordBatch.from_arrays(columns, ["of_source", "turn", "slot"])
            first += len(some)

    return rows


def flattened_weights(docs: DataFrame, source_col: str = "source", power: float = 0.5) -> dict[str | None, float]:
    """Weights in proportion to each source's rows to a power, which favours small sources."""
    rows = docs.groupBy(F.col(source_col).alias("source")).count().toLocalIterator()
    return {r["source"]: r["count"] ** power for r in rows}


def mixing_order(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    id_col: str = "doc_id",
    source_col: str = "source",
    block: int = 16,
) -> DataFrame:
    """Place every row of ``docs`` in a stream whose sources keep to their ``weights``.

    Returns ``id_col``, ``source_col`` and ``position`` for each row. In order of ``position``, the blocks of
    ``block`` rows that any source has in a stretch from the start differ from its weight by less than one,
    until a source runs out; then the others go on in their proportions. No row is dropped or repeated.
    Within a source the rows stand in an order given by a hash of their ids.

    One task plans the order of all blocks, some 100,000 a second, in memory that grows with the number of
    sources only; take larger blocks for larger tables. Rows are
    numbered in a range-partitioned sort, so a source of any size spreads over all partitions. Null sources are
    a source of their own; rows may repeat ids. Each source of ``docs`` needs a weight. Other columns are not read.
    """
    keys = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"))
    rows = {r["source"]: r["count"] for r in keys.groupBy("source").count().toLocalIterator()}
    if missing := [s for s in rows if s not in weights]:
        raise ValueError(f"no weight for {missing[:5]}")
    if not all(0 < w < math.inf for w in weights.values()):
        raise ValueError("weights must be positive")
    names = sorted(rows, key=lambda s: (s is None, s))
    spark = docs.sparkSession
    plan = saved(
        spark.range(0, 1, 1, 1).mapInArrow(
            _plan([weights[s] for s in names], [-(-rows[s] // block) for s in names]), "of_source long, turn long, slot long"
        )
    )
    numbered = saved(
        keys.withColumn("draw", F.xxhash64("id"))
        .repartitionByRange(F.col("source"), F.col("draw"), F.col("id"))
        .sortWithinPartitions("source", "draw", "id")
        .select("id", "source", F.monotonically_increasing_id().alias("row"))
        .withColumn("part", F.shiftright("row", 33))
    )
    runs = numbered.groupBy("source", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.broadcast(  # a row per source and partition
        runs.select(F.col("source").alias("of"), F.col("part").alias("at"), "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    )
    numbers = F.broadcast(spark.createDataFrame([(s, k) for k, s in enumerate(names)], "name string, k long"))
    return (
        numbered.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
        .join(numbers, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("number", F.col("base") + F.col("row") - F.col("first"))
        .withColumn("block", F.floor(F.col("number") / block))
        .join(plan, (F.col("k") == F.col("of_source")) & (F.col("block") == F.col("turn")))
        .select(
            F.col("id").alias(id_col),
            F.col("source").alias(source_col),
            (F.col("slot") * block + F.col("number") % block).cast("long").alias("position"),
        )
    )


def mixed(docs: DataFrame, weights: Mapping[str | None, float], id_col: str = "doc_id", source_col: str = "source", **options) -> DataFrame:
    """All rows of ``docs`` with their columns, laid out and sorted in mixing order.

    Rows that repeat an id stay together.
    """
    order = mixing_order(docs, weights, id_col, source_col, **options).groupBy(F.col(id_col).alias("__id")).agg(
        F.min("position").alias("__position")
    )
    rows = docs.join(order, docs[id_col].eqNullSafe(order["__id"]), "left")
    return rows.repartitionByRange("__position").sortWithinPartitions("__position").drop("__id", "__position")
