"""Nearest vectors by cross-polytope hashing with several probes and exact ranking."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.vectors import dimensions, lists, matrix, unit

#: Indexed vectors of one bucket that one task compares with queries at a time.
BLOCK = 4096


def rotate(values: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Pseudo-random rotation: for each row of signs, flip signs and apply a fast Hadamard transform."""
    n, width = values.shape
    for flip in signs:
        values = values * flip
        half = 1
        while half < width:
            pairs = values.reshape(n, -1, 2, half)
            values = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
            half *= 2
        values = values / np.sqrt(width)
    return values


def _hashed(dims: int, tables: int, probes: int):
    width = 1 << max(0, dims - 1).bit_length()
    signs = np.random.default_rng(64).choice([-1.0, 1.0], (tables, 3, width))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, kept = matrix(batch.column(1), dims)
            if not len(kept):
                continue
            wide = np.zeros((len(kept), width))
            wide[:, :dims] = unit(values)
            near = []
            for flips in signs:
                turned = rotate(wide, flips)
                axes = np.concatenate([turned, -turned], axis=1)
                near.append(np.argsort(-axes, axis=1, kind="stable")[:, :probes])
            probed = np.concatenate(near, axis=1).astype(np.int32)
            ids = batch.column(0).take(pa.array(kept))
            yield pa.RecordBatch.from_arrays([ids, lists(values), lists(probed)], ["id", "vector", "buckets"])

    return rows


def _rank(tables: int, axes: int, k: int):
    def block(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks = table["asks"].to_numpy()
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if asks.all() or not asks.any():
            return empty
        ids = table["id"].to_numpy()
        vectors = table["vector"].chunk(0).flatten().to_numpy().reshape(len(ids), -1)
        number = table["number"][0].as_py()
        queries, others = np.flatnonzero(asks), np.flatnonzero(~asks)
        buckets = table["buckets"].chunk(0)
        probed = buckets.take(pa.array(queries)).flatten().to_numpy().reshape(len(queries), tables, -1)
        own = buckets.take(pa.array(others)).flatten().to_numpy().reshape(len(others), tables)
        score = vectors[queries] @ vectors[others].T
        score[ids[queries][:, None] == ids[others][None, :]] = -np.inf
        for earlier in range(number):  # a pair is ranked in the first table where it meets
            seen = np.zeros((len(queries), axes), bool)
            np.put_along_axis(seen, probed[:, earlier], True, axis=1)
            score[seen[:, own[:, earlier]]] = -np.inf
        few = min(k, len(others))
        least = -np.partition(-score, few - 1, axis=1)[:, few - 1 : few]
        q, x = np.nonzero((score >= least) & (score > -np.inf))  # ties with the last one stay
        return pa.table({"query_id": ids[queries][q], "vec_id": ids[others][x], "score": score[q, x]})

    return block


def _search(index: DataFrame, asked: DataFrame, tables: int, axes: int, k: int) -> DataFrame:
    places = index.withColumn("asks", F.lit(False)).select("*", F.posexplode("buckets").alias("number", "bucket"))
    probes = F.size("buckets") / tables
    asks = (
        asked.withColumn("asks", F.lit(True))
        .select("*", F.posexplode("buckets").alias("place", "bucket"))
        .withColumn("number", F.floor(F.col("place") / probes).cast("int"))
    )

    def split(side: DataFrame, name: str) -> DataFrame:  # at most tables x axes rows
        return F.broadcast(side.groupBy("number", "bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name)))

    def own(parts: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(parts)).cast("int")

    def every(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    # each block of vectors meets each part of the queries of its bucket once
    blocks, parts = split(places, "blocks"), split(asks, "parts")
    held = places.join(blocks, ["number", "bucket"]).join(parts, ["number", "bucket"]).withColumn("block", own("blocks")).withColumn("part", every("parts"))
    wanted = asks.join(blocks, ["number", "bucket"]).join(parts, ["number", "bucket"]).withColumn("part", own("parts")).withColumn("block", every("blocks"))
    columns = ["id", "vector", "buckets", "asks", "number", "bucket", "block", "part"]
    found = (
        held.select(columns).union(wanted.select(columns))
        .groupBy("number", "bucket", "block", "part")
        .applyInArrow(_rank(tables, axes, k), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(
    rows: DataFrame,
    is_query: str,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    tables: int = 8,
    probes: int = 24,
) -> DataFrame:
    """The ``k`` nearest other vectors, by inner product, of each row that satisfies ``is_query``.

    Returns ``query_id, rank, vec_id, score``, nearest first, ties to the smaller id. The score is
    the inner product of the original vectors in double precision.

    Every vector lies in one bucket of each table: the signed axis nearest to it after a
    pseudo-random rotation. A query looks into its ``probes`` nearest axes of each table and ranks all
    it finds there exactly. A query that finds fewer than ``k`` looks into all buckets of a table.
    Hashing sees directions only, so the vectors should have similar lengths. Large buckets are split
    into blocks of bounded size, their vectors as well as the queries that look into them.

    Vectors that are null, zero, of another length than most or hold null or non-finite components take no part.
    Of rows that repeat an id, the greatest vector counts. Rows with a null id are left out.
    """
    one = (
        rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.expr(is_query).alias("q"))
        .where("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"), F.max("q").alias("q"))
    )
    dims = dimensions(one, "vector")
    axes = 2 << max(0, dims - 1).bit_length()
    shape = "id long, vector array<double>, buckets array<int>"

    def hashed(some: DataFrame, n_tables: int, n_probes: int) -> DataFrame:
        return some.select("id", "vector").mapInArrow(_hashed(dims, n_tables, min(n_probes, axes)), shape)

    index, asked = hashed(one, tables, 1).checkpoint(), one.where("q")
    first = _search(index, hashed(asked, tables, probes), tables, axes, k).checkpoint()
    full = first.where(F.col("rank") == k).select("query_id")
    rest = asked.join(full, asked.id == full.query_id, "left_anti")
    one_table = index.withColumn("buckets", F.slice("buckets", 1, 1))
    second = _search(one_table, hashed(rest, 1, axes), 1, axes, k)
    found = first.join(full, "query_id", "left_semi").unionByName(second)
    return found.select("query_id", "rank", "vec_id", "score")
