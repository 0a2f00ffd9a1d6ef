"""Exact repeats: a depth-limited radix sort of all suffixes finds every repeated byte string.

Sorting suffixes by their first ``length`` bytes only puts equal strings of that length together, and
nothing else is needed to remove repeats. The passes of the sort are aggregations over fingerprints:

1. The leading digit of a suffix is the rarest-looking seed (the smallest hash of any 50 bytes) within
   its first ``length`` bytes. Neighbouring suffixes mostly share it, so one row stands for a stretch
   of them. Stretches that are equal as a whole are repeated; a digit with one stretch is finished.
2. Stretches that share the digit but differ are cut into groups of a few suffixes, and the bytes that
   all suffixes of a group have in common are the next digit.
3. The suffixes whose digits still agree are compared by all their ``length`` bytes.

Every pass drops what is unique, and only fingerprints are shuffled, never lists per group, so a string
that occurs in a third of all texts costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.kernels import RollingHash, mix, runs, utf8
from cairn.llm.tables import saved

#: Bytes of a seed.
SEED = 50
#: Suffixes that share a digit of the second pass.
GROUP = 16
#: Longer texts are worked on in overlapping pieces of this many suffixes.
PIECE = 1 << 21


def _pieces(off: np.ndarray, length: int) -> Iterator[tuple[int, int, np.ndarray, int]]:
    """Runs of texts as row range, offsets, and where the first text's piece starts."""
    for i, j in runs(off):
        size = int(off[j] - off[i])
        if size <= PIECE + length:
            yield i, j, off[i : j + 1], 0
        else:
            for begin in range(0, size - length + 1, PIECE):
                yield i, j, off[i] + np.array([begin, min(size, begin + PIECE + length - 1)]), begin


def _stretches(buf: np.ndarray, off: np.ndarray, length: int, rolling: RollingHash):
    """First and last suffix of each stretch, its seed's position and its two fingerprints."""
    width = length - SEED + 1
    rolling.load(buf)
    seeds = rolling.every(SEED)
    low = np.uint64((1 << 24) - 1)
    ranked = np.full((len(seeds) // width + 2) * width, np.iinfo(np.uint64).max)
    ranked[: len(seeds)] = (seeds & ~low) | np.arange(len(seeds), dtype=np.uint64)
    blocks = ranked.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = np.maximum(np.diff(off) - length + 1, 0)
    start = np.arange(n.sum()) + np.repeat(off[:-1] - np.cumsum(n) + n, n)
    seed = (np.minimum(behind[start], ahead[start + width - 1]) & low).astype(np.int64)
    new = np.ones(len(start), bool)
    new[1:] = (seed[1:] != seed[:-1]) | (start[1:] != start[:-1] + 1)
    begin = np.flatnonzero(new)
    first, last, seed = start[begin], start[np.append(begin[1:], len(start)) - 1], seed[begin]
    whole = mix(rolling.of(first, last + length) + (seed - first).astype(np.uint64))
    return first, last, seed, seeds[seed], whole


def _first_pass(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            buf, off = utf8(batch.column(1))
            for i, j, at, skipped in _pieces(off, length):
                own = at - at[0]
                first, last, seed, digit, whole = _stretches(buf[at[0] : at[-1]], own, length, rolling)
                text = np.searchsorted(own, first, "right") - 1
                shift = skipped - own[text]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[i:j][text]),
                        *(pa.array((x + shift).astype(np.int32)) for x in (first, last, seed)),
                        pa.array(digit.view(np.int64)),
                        pa.array(whole.view(np.int64)),
                    ],
                    ["key", "first", "last", "seed", "digit", "whole"],
                )

    return rows


def _cut(length: int):
    """Cut the bytes of open stretches out of their texts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buf, off = utf8(batch.column(1))
            stretches = batch.column(2)
            text = np.repeat(np.arange(len(batch)), stretches.value_lengths().to_numpy())
            fields = stretches.flatten()
            first, last, seed = (fields.field(c).to_numpy() for c in ("first", "last", "seed"))
            size = last - first + length
            for i in range(0, len(first), 4096):
                part = slice(i, i + 4096)
                at = np.concatenate([[0], np.cumsum(size[part])])
                take = np.arange(at[-1]) + np.repeat(off[text[part]] + first[part] - at[:-1], size[part])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(text[part])),
                        *(pa.array(x[part]) for x in (first, last, seed)),
                        pa.Array.from_buffers(
                            pa.binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(buf[take])]
                        ),
                    ],
                    ["key", "first", "last", "seed", "bytes"],
                )

    return rows


def _loaded(batch: pa.RecordBatch, rolling: RollingHash):
    """A batch of stretches: their columns, and where the bytes of each begin."""
    column = batch.column("bytes")
    size = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8) if size[-1] else np.zeros(0, np.uint8)
    rolling.load(data[size[0] : size[-1]])
    return *(batch.column(c).to_numpy().astype(np.int64) for c in ("key", "first", "last", "seed")), size[:-1] - size[0]


def _second_pass(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for whole in batches:
            for i in range(0, len(whole), 2048):
                key, first, last, seed, at = _loaded(whole.slice(i, 2048), rolling)
                for group in range(-(-(length - SEED + 1) // GROUP)):
                    near, far = group * GROUP, min((group + 1) * GROUP - 1, length - SEED)
                    some = np.flatnonzero((seed - far <= last) & (seed - near >= first))
                    begin = (at + seed - first)[some] - near
                    digit = mix(rolling.of(begin, begin + length - far + near) + np.uint64(group))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(key[some]),
                            pa.array(first[some].astype(np.int32)),
                            pa.array(np.full(len(some), group, np.int32)),
                            pa.array(digit.view(np.int64)),
                        ],
                        ["key", "first", "part", "digit"],
                    )

    return rows


def _last_pass(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for whole in batches:
            for i in range(0, len(whole), 2048):
                batch = whole.slice(i, 2048)
                key, first, last, seed, at = _loaded(batch, rolling)
                part = batch.column("part").to_numpy().astype(np.int64)
                low = np.maximum(first, seed - np.minimum((part + 1) * GROUP - 1, length - SEED))
                n = np.minimum(last, seed - part * GROUP) - low + 1
                row = np.repeat(np.arange(len(n)), n)
                start = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + low[row]
                begin = at[row] + start - first[row]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(key[row]),
                        pa.array(start.astype(np.int32)),
                        pa.array(rolling.of(begin, begin + length).view(np.int64)),
                    ],
                    ["key", "first", "string"],
                )

    return rows


def _keep(length: int):
    """Mark the bytes that repeated strings cover and lay the others together."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buf, off = utf8(batch.column(1))
            covers = batch.column(2)
            spans, kept = [], []
            for i in range(len(batch)):
                text = buf[off[i] : off[i + 1]]
                depth = np.zeros(len(text) + 1, np.int64)
                if covers[i].is_valid:
                    pairs = covers[i].values
                    np.add.at(depth, pairs.field("first").to_numpy(), 1)
                    np.add.at(depth, pairs.field("last").to_numpy() + length, -1)
                gone = np.cumsum(depth)[:-1] > 0
                turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                spans.append([{"start": a, "end": b} for a, b in turns.reshape(-1, 2).tolist()])
                kept.append(text[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(spans, SPANS), pa.array(kept, pa.binary())], ["id", "spans", "kept"]
            )

    return rows


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _repeated(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key occurs more than once; a frequent key may be split over several tasks."""
    return rows.join(saved(rows.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key)), key)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts anywhere else.

    The texts count as UTF-8 bytes; strings never cross texts, may overlap and may repeat within one
    text. All are judged on the input. Returns one row per row of ``docs``: ``id_col``; ``spans``, the
    maximal runs of removed bytes (``start``, ``end`` exclusive); and ``kept``, the other bytes laid
    together, which need not be valid UTF-8 at the seams.

    Null texts count as empty, and texts shorter than ``length`` lose nothing. Rows may
    repeat ids or texts, and ids may be null: each row is a text of its own. ``length`` must be
    at least 100. Strings are compared by 64-bit fingerprints.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    key: Column = F.xxhash64("id", "text").alias("key")
    position = "key long, first int, last int, seed int"
    long_texts = rows.where(F.octet_length("text") >= length).select(key, "text")

    stretches = saved(long_texts.mapInArrow(_first_pass(length), f"{position}, digit long, whole long"))
    digits = stretches.groupBy("digit").agg(F.count("*").alias("n"), (F.min("whole") < F.max("whole")).alias("mixed"))
    shared = saved(stretches.join(saved(digits.where("n > 1").drop("n")), "digit"))
    kinds = saved(
        shared.groupBy("digit", "whole")
        .agg(F.count("*").alias("n"), F.first("mixed").alias("mixed"), F.min(F.struct("key", "first", "last", "seed")).alias("one"))
    )
    equal = shared.join(kinds.where("n > 1").select("digit", "whole"), ["digit", "whole"]).select("key", "first", "last")

    cuts = kinds.where("mixed").select("one.*").groupBy("key").agg(
        F.collect_list(F.struct("first", "last", "seed")).alias("stretches")
    )
    pieces = saved(
        long_texts.join(cuts, "key").select("key", "text", "stretches")
        .mapInArrow(_cut(length), f"{position}, bytes binary")
    )
    parts = saved(pieces.mapInArrow(_second_pass(length), "key long, first int, part int, digit long"))
    agreeing = _repeated(parts, "digit").select("key", "first", "part")
    strings = saved(
        pieces.join(agreeing, ["key", "first"]).mapInArrow(_last_pass(length), "key long, first int, string long")
    )
    single = _repeated(strings, "string").select("key", "first", F.col("first").alias("last"))

    covers = equal.union(single).groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("covers"))
    return (
        rows.withColumn("key", key).join(covers, "key", "left").select("id", "text", "covers")
        .mapInArrow(_keep(length), f"id {dict(docs.select(id_col).dtypes)[id_col]}, spans array<struct<start:int,end:int>>, kept binary")
        .withColumnRenamed("id", id_col)
    )
