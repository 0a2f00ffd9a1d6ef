"""Near-duplicate texts: banded min-hashes find candidates, exact Jaccard similarity decides."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.components import connected_components
from cairn.llm.kernels import RollingHash, distinct, mix, runs, shingles, spanning_links, utf8
from cairn.llm.tables import saved

#: Texts of one side of a block of comparisons.
BLOCK = 256


def prefix_length(similarity: float, bands: int, longest: int, recall: float) -> int:
    """Shorten the bands from ``longest`` min-hashes until pairs at ``similarity`` are found often enough.

    Two texts agree in one min-hash with probability ``similarity``, so they agree in all d of one
    of the bands with probability 1 - (1 - similarity**d)**bands.
    """
    length = longest
    while length > 1 and 1 - (1 - similarity**length) ** bands < recall:
        length -= 1
    return length


def _factors(bands: int, length: int) -> np.ndarray:
    """The multipliers of the min-hashes; every band has its own, so that bands miss pairs independently."""
    return np.random.default_rng(20240).integers(0, 1 << 32, (length, bands), dtype=np.uint32) | np.uint32(1)


def measured_recall(similarity: float, bands: int, length: int, pairs: int = 20000, values: int = 100) -> float:
    """The share of random pairs of sets at ``similarity`` that agree in a whole band."""
    rng = np.random.default_rng(5)
    both = int(similarity * values + 1e-9)
    sets = rng.integers(0, 1 << 32, (values, pairs), dtype=np.uint32)
    met = np.zeros(pairs, bool)
    for band in _factors(bands, length).T:
        left = np.flatnonzero(~met)
        for factor in band:
            hashed = sets[:, left] * factor
            left = left[hashed[:both].min(axis=0, initial=2**32 - 1) < hashed[both:].min(axis=0, initial=2**32 - 1)]
        met[left] = True
    return float(met.mean())


@cache
def band_length(similarity: float, bands: int, longest: int, recall: float) -> int:
    """The longest bands whose measured recall reaches ``recall``."""
    length = prefix_length(similarity, bands, longest, recall)
    while length > 1 and measured_recall(similarity, bands, length) < recall:
        length -= 1
    return length


def _signatures(size: int, bands: int, length: int):
    factors = _factors(bands, length)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch in batches:
            buf, off = utf8(batch.column(1))
            for i, j in runs(off):
                found, at = shingles(buf[off[i] : off[j]], off[i : j + 1] - off[i], size, rolling)
                some = np.flatnonzero(np.diff(at))
                if not len(some):
                    continue
                value, at = distinct(found, at)
                begin = at[:-1][some]
                high = (value >> np.uint64(32)).astype(np.uint32)
                prefix = np.zeros((len(some), bands), np.uint64)
                for row in factors:
                    least = np.stack([np.minimum.reduceat(high * f, begin) for f in row], axis=1).astype(np.uint64)
                    prefix = mix(prefix * np.uint64(31) + least + np.uint64(1))
                prefix ^= np.arange(bands, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                same = [np.add.reduceat(mix(value + np.uint64(k)), begin).view(np.int64) for k in (1, 2)]
                flat = pa.array(prefix.view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(i, j - i).take(pa.array(some)),
                        pa.array(same[0]),
                        pa.array(same[1]),
                        pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, bands, dtype=np.int32)), flat),
                    ],
                    ["id", "set_a", "set_b", "prefixes"],
                )

    return rows


def overlaps(values: np.ndarray, at: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many distinct values each text of ``left`` has in common with each of ``right``."""
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    _, code, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count[code] > 1
    _, code = np.unique(code[shared], return_inverse=True)
    owner = owner[shared]
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    common = np.zeros((len(left), len(right)), np.float32)
    width = 4096
    for low in range(0, int(code[-1]) + 1 if len(code) else 0, width):
        a, b = np.searchsorted(code, [low, low + width])
        has = np.zeros((len(at) - 1, width), np.float32)
        has[owner[a:b], code[a:b] - low] = 1
        common += has[left] @ has[right].T
    return common


def _verify(size: int, similarity: float):
    def tile(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("text", "ascending")]).combine_chunks()
        ids, first = np.unique(table["id"].to_numpy(), return_index=True)
        table = table.take(pa.array(first)).combine_chunks()
        copies, side = table["copies"].to_numpy(), table["side"].to_numpy()
        buf, off = utf8(table["text"].chunk(0))
        value, at = distinct(*shingles(buf, off, size, RollingHash()))
        n = np.diff(at)
        left, right = np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)
        common = overlaps(value, at, left, right).astype(np.float64)
        linked = common >= similarity * (n[left][:, None] + n[right][None, :] - common) - 1e-9
        linked &= (common > 0) & (ids[left][:, None] != ids[right][None, :])
        sides = [(ids[left], linked @ copies[right])]
        if side.any():
            sides.append((ids[right], linked.T @ copies[left]))
        a, b = spanning_links(ids[left], ids[right], linked)
        return pa.table(
            {
                "a": np.concatenate([a, *(x[n > 0] for x, n in sides)]),
                "b": np.concatenate([b, *(x[n > 0] for x, n in sides)]),
                "links": np.concatenate([np.zeros(len(a), np.int64), *(n[n > 0] for _, n in sides)]),
            }
        )

    return tile


def _tiles(leaves: DataFrame) -> DataFrame:
    """Which texts to compare in which tasks, from the band prefixes of each text.

    A text joins the cluster of the smallest id it meets, or that this one meets. So texts that are all alike
    form one cluster, and a chain of texts falls into many small ones. Clusters are cut into blocks. A text is
    compared with all blocks of its own cluster and of those that it met a text of. Each pair of texts that met
    is compared once. ``side`` is -1 or 1 for the texts of the two blocks ``one`` and ``two``,
    and 0 for a block that is compared with itself.
    """
    least = leaves.groupBy("prefix").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    shared = leaves.join(least.drop("most"), "prefix").checkpoint()
    nearest = shared.groupBy("id").agg(F.min("least").alias("near")).checkpoint()
    further = nearest.select(F.col("id").alias("near"), F.col("near").alias("cluster"))
    clustered = nearest.join(further, "near").select("id", "cluster").checkpoint()
    sizes = clustered.groupBy("cluster").agg(F.count("*").alias("n"), F.ceil(F.count("*") / BLOCK).cast("int").alias("parts")).checkpoint()

    placed = shared.join(clustered, "id").select("id", "cluster", "prefix").checkpoint()
    other = placed.select("prefix", F.col("cluster").alias("other")).distinct()
    met = placed.join(other, "prefix").where("cluster <> other").select("id", "cluster", "other").distinct()
    within = clustered.join(sizes.where("n > 1"), "cluster").select("id", "cluster", F.col("cluster").alias("other"))
    partners = met.union(within).join(sizes.select(F.col("cluster").alias("other"), F.col("parts").alias("others")), "other")

    mine, theirs = F.struct("cluster", "part"), F.struct(F.col("other").alias("cluster"), F.col("of_other").alias("part"))
    return (
        partners.join(sizes, "cluster")
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        .withColumn("of_other", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
        .select(
            "id",
            F.least(mine, theirs).alias("one"),
            F.greatest(mine, theirs).alias("two"),
            F.when(mine < theirs, -1).when(mine > theirs, 1).otherwise(0).alias("side"),
        )
    )


def jaccard_join(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 5,
    similarity: float = 0.8,
    bands: int = 32,
    longest: int = 16,
    recall: float = 0.99,
) -> DataFrame:
    """Link texts whose sets of ``size``-word shingles have a Jaccard similarity of ``similarity`` or more.

    Returns one row per row of ``docs``: ``id_col``; ``copy_of``, the smallest id with the same
    set of shingles; ``n_links``, the other documents it is similar enough to; ``class_id``, the
    smallest id that links reach; and ``kept``, whether it is that document.

    Texts with the same set count once. Texts that agree in all min-hashes of one of the ``bands`` are
    candidates. A band has ``longest`` min-hashes at most, and fewer until a pair at ``similarity`` is found
    with probability ``recall``; closer pairs are found more often. Candidates are then compared exactly, in
    blocks of bounded size, so a group of any size spreads over many tasks and no pair is written out. Texts
    that only a chain of others connects aren't compared.

    Null texts and texts without words link with nothing. A text of fewer than ``size`` words is
    one shingle. Rows that repeat an id get the same answer each. Rows with a null id stay, linked
    with nothing. Other columns are not read, so any names may occur.
    """
    length = band_length(similarity, bands, longest, recall)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = rows.where("id IS NOT NULL")
    signed = saved(
        known.mapInArrow(_signatures(size, bands, length), "id long, set_a long, set_b long, prefixes array<long>")
    )
    sets = signed.groupBy("set_a", "set_b").agg(
        F.min("id").alias("copy_of"), F.count_distinct("id").alias("copies")
    ).checkpoint()
    members = signed.select("id", "set_a", "set_b").join(sets, ["set_a", "set_b"]).groupBy("id").agg(
        F.min(F.struct("copy_of", "copies")).alias("s")
    ).select("id", "s.*").checkpoint()
    ones = members.where("id = copy_of").select("id", "copies")

    leaves = signed.join(ones, "id", "left_semi").select("id", F.explode("prefixes").alias("prefix"))
    tiles = _tiles(leaves).join(ones, "id").join(known, "id")
    found = saved(tiles.groupBy("one", "two").applyInArrow(_verify(size, similarity), "a long, b long, links long"))
    groups = connected_components(found.where("a <> b").select("a", "b"))
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    near = saved(groups.join(links, groups.id == links.a, "left").select(F.col("id").alias("copy_of"), "component", "links"))

    answer = members.join(near, "copy_of", "left").select(
        "id",
        "copy_of",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "copy_of").alias("class_id"),
    )
    return (
        rows.select("id").join(answer, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("copy_of", "id").alias("copy_of"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("class_id", "id").alias("class_id"),
            F.coalesce(F.col("class_id") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
