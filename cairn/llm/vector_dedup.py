"""Near-duplicate vectors: Euclidean p-stable hashing finds candidates, the exact cosine decides."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.components import connected_components
from cairn.llm.kernels import mix, spanning_links
from cairn.llm.vectors import dimensions, lists, matrix, unit

#: Vectors of one side of a block of comparisons.
BLOCK = 1024


def _buckets(dims: int, tables: int, projections: int, width: float):
    rng = np.random.default_rng(717)
    lines = rng.standard_normal((dims, tables * projections))
    shifts = rng.uniform(0, width, tables * projections)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, kept = matrix(batch.column(1), dims)
            if not len(kept):
                continue
            cell = np.floor((unit(values) @ lines + shifts) / width).astype(np.int64).view(np.uint64)
            cell = cell.reshape(len(kept), tables, projections)
            code = np.zeros((len(kept), tables), np.uint64)
            for k in range(projections):
                code = mix(code * np.uint64(31) + cell[:, :, k] + np.uint64(k))
            ids = batch.column(0).take(pa.array(kept))
            yield pa.RecordBatch.from_arrays([ids, lists(values), lists(code.view(np.int64))], ["id", "vector", "codes"])

    return rows


def _compare(similarity: float):
    def tile(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, part = table["id"].to_numpy(), table["part"].to_numpy()
        vectors = unit(table["vector"].chunk(0).flatten().to_numpy().reshape(len(ids), -1))
        codes = table["codes"].chunk(0).flatten().to_numpy().reshape(len(ids), -1)
        number, tile_a, tile_b = (table[c][0].as_py() for c in ("number", "tile_a", "tile_b"))
        left, right = np.flatnonzero(part == tile_a), np.flatnonzero(part == tile_b)
        near = vectors[left] @ vectors[right].T >= similarity
        near &= ids[left][:, None] != ids[right][None, :]
        for earlier in range(number):  # a pair counts in the first table where it meets
            near &= codes[left, earlier][:, None] != codes[right, earlier][None, :]
        sides = [(ids[left], near.sum(axis=1))]
        if tile_a != tile_b:
            sides.append((ids[right], near.sum(axis=0)))
        a, b = spanning_links(ids[left], ids[right], near)
        return pa.table(
            {
                "a": np.concatenate([a, *(x[n > 0] for x, n in sides)]),
                "b": np.concatenate([b, *(x[n > 0] for x, n in sides)]),
                "links": np.concatenate([np.zeros(len(a), np.int64), *(n[n > 0] for _, n in sides)]),
            }
        )

    return tile


def cosine_groups(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    similarity: float = 0.9,
    tables: int = 16,
    projections: int = 8,
    width: float = 2.5,
) -> DataFrame:
    """Link vectors whose cosine is ``similarity`` or more, in double precision.

    Returns one row per id: ``id_col``; ``n_links``, the other vectors linked to it;
    ``component_id``, the smallest id that links reach; and ``kept``, whether it is that vector.

    Each table puts a normalised vector into the bucket of its ``projections`` random projections,
    cut into cells of ``width``. With the defaults, two vectors at cosine 0.9 share a bucket in one
    of 16 tables with probability 0.996, closer ones nearly always. The vectors of a bucket are
    compared in blocks, so that a bucket of any size spreads over many tasks; only counts and
    a few links per block are written, never the pairs.

    Vectors that are null, zero, of another length than most or hold null or non-finite components link with
    nothing. Of rows that repeat an id, the greatest vector counts. Rows with a null id are left out.
    """
    one = (
        rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        .where("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    dims = dimensions(one, "vector")
    hashed = one.mapInArrow(
        _buckets(dims, tables, projections, width), "id long, vector array<double>, codes array<long>"
    ).checkpoint()
    places = hashed.select("id", F.posexplode("codes").alias("number", "code"))
    shared = (
        places.groupBy("number", "code")
        .agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"), F.count("*").alias("size"))
        .where("size > 1")
        .checkpoint()
    )
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    tiles = (
        hashed.select("*", F.posexplode("codes").alias("number", "code"))
        .join(shared, ["number", "code"])
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("tile_a", F.least("part", "other"))
        .withColumn("tile_b", F.greatest("part", "other"))
    )
    found = (
        tiles.select("id", "vector", "codes", "number", "code", "part", "tile_a", "tile_b")
        .groupBy("number", "code", "tile_a", "tile_b")
        .applyInArrow(_compare(similarity), "a long, b long, links long")
        .checkpoint()
    )
    groups = connected_components(found.where("a <> b").select("a", "b"))
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    return (
        one.select("id")
        .join(groups, "id", "left")
        .join(links.withColumnRenamed("a", "id"), "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("links", F.lit(0)).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
            (F.coalesce("component", "id") == F.col("id")).alias("kept"),
        )
    )
