"""Objects and distances in 3-D image stacks of any depth.

A task never holds a whole stack: objects are found in slabs of a few layers and joined where slabs meet; distances
are found within each layer first, then across layers for a band of rows at a time.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.reach import smallest_reaching

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # the workers need no copy of this module

#: Layers of a slab; one more is shared with the next slab.
SLAB = 8
#: Voxels that a task takes at once when it measures distances across layers.
BAND_VOXELS = 8_000_000
#: Squared distances from here on round to more than 255 and count as 255.
FAR = 255 * 255 + 255


def _joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number that each of ``n`` numbers is joined with by the pairs ``a, b``."""
    label = np.arange(n)
    while True:
        one, other = label[a], label[b]
        if (one == other).all():
            return label
        np.minimum.at(label, np.maximum(one, other), np.minimum(one, other))
        while (label != label[label]).any():
            label = label[label]


def label_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows' runs of set voxels, as starts and ends, and for each the first run of its object.

    Places count over layers, rows and columns with one empty row and column after each. Voxels belong together if
    they share a face.
    """
    depth, height, width = mask.shape
    room = np.zeros((depth, height + 1, width + 1), np.int8)
    room[:, :height, :width] = mask
    edge = np.diff(room.ravel(), prepend=0)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    pairs = []
    for step in (width + 1, (height + 1) * (width + 1)):  # the next row, the next layer
        low = np.searchsorted(end, start + step, "right")
        count = np.maximum(np.searchsorted(start, end + step, "left") - low, 0)
        run = np.repeat(np.arange(len(start)), count)
        pairs.append((run, np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[run]))
    return start, end, _joined(len(start), *(np.concatenate(side) for side in zip(*pairs, strict=True)))


PART_SCHEMA = (
    "stack_id bigint, label bigint, border bigint, width int, height int, voxels bigint, sum_x bigint, sum_y bigint, sum_z bigint, light bigint"
)


def _slab_objects(group: pd.DataFrame) -> pd.DataFrame:
    """The objects of one slab, and the runs of its first and last layer if other slabs share them."""
    group = group.sort_values("z")
    width, height, z = int(group["width"].iloc[0]), int(group["height"].iloc[0]), group["z"].to_numpy(np.int64)
    mask, light = (np.stack([np.frombuffer(p, np.uint8, width * height).reshape(height, width) for p in group[c]]) for c in ("mask", "image"))
    start, end, label = label_runs(mask > 0)
    layer, rest = np.divmod(start, (height + 1) * (width + 1))
    y, x = np.divmod(rest, width + 1)
    place = (z[layer] * height + y) * width + x
    size = (end - start) * (z[layer] // SLAB == int(group["slab"].iloc[0]))  # each layer counts in its own slab only
    padded = np.pad(light.astype(np.int64), ((0, 0), (0, 1), (0, 1))).ravel()
    sums = np.concatenate([[0], np.cumsum(padded)])
    figures = [size, size * (2 * x + end - start - 1) // 2, size * y, size * z[layer], (sums[end] - sums[start]) * (size > 0)]
    roots, own = np.unique(label, return_inverse=True)
    totals = np.zeros((len(figures), len(roots)), np.int64)
    for total, figure in zip(totals, figures, strict=True):
        np.add.at(total, own, figure)
    shared = np.flatnonzero((z[layer] % SLAB == 0) & (z[layer] > 0))
    rows = pd.DataFrame({"label": np.concatenate([place[roots], place[label[shared]]])})
    rows.insert(0, "stack_id", int(group["stack_id"].iloc[0]))
    rows["border"] = pd.array([None] * len(roots) + place[shared].tolist(), "Int64")
    rows["width"], rows["height"] = width, height
    for name, total in zip(("voxels", "sum_x", "sum_y", "sum_z", "light"), totals, strict=True):
        rows[name] = np.concatenate([total, np.zeros(len(shared), np.int64)])
    return rows


def objects(layers: DataFrame) -> DataFrame:
    """One row per object of ``layers`` (``stack_id, z, width, height, image, mask``), a mask's bytes being 0 or not.

    ``x, y, z`` is the object's first voxel by z, then y, then x; then its number of voxels, their centre and their
    mean brightness. An object may wind through any number of layers. Stacks without set voxels have no row.
    """
    slab = F.floor(F.col("z") / SLAB).cast("int")
    slabs = F.when((F.col("z") % SLAB == 0) & (F.col("z") > 0), F.array(slab - 1, slab)).otherwise(F.array(slab))
    placed = layers.select("stack_id", "z", "width", "height", "image", "mask", F.explode(slabs).alias("slab"))
    parts = placed.groupBy("stack_id", "slab").applyInPandas(_slab_objects, PART_SCHEMA).checkpoint()
    met = parts.where("border IS NOT NULL").groupBy("stack_id", "border").agg(F.min("label").alias("a"), F.max("label").alias("b"))
    a, b = (F.struct("stack_id", F.col(c).alias("label")) for c in "ab")
    links = met.where("a <> b").select(F.explode(F.array(F.struct(a.alias("src"), b.alias("dst")), F.struct(b.alias("src"), a.alias("dst")))).alias("l"))
    first = smallest_reaching(links.select("l.src", "l.dst").distinct().checkpoint())
    first = first.select("id.stack_id", F.col("id.label").alias("label"), F.col("label.label").alias("first"))
    whole = (
        parts.where("border IS NULL").join(first, ["stack_id", "label"], "left")
        .groupBy("stack_id", F.coalesce("first", "label").alias("first"), "width", "height")
        .agg(*[F.sum(c).alias(c) for c in ("voxels", "sum_x", "sum_y", "sum_z", "light")])
    )
    return whole.select(
        "stack_id",
        F.expr("CAST(first % width AS int) AS x"),
        F.expr("CAST(first DIV width % height AS int) AS y"),
        F.expr("CAST(first DIV width DIV height AS int) AS z"),
        "voxels",
        *[(F.col(f"sum_{c}") / F.col("voxels")).alias(f"center_{c}") for c in "xyz"],
        (F.col("light") / F.col("voxels")).alias("brightness"),
    )


def nearest_along(square: np.ndarray) -> np.ndarray:
    """Add a dimension to squared distances: for each place on the first axis the least of ``square`` plus steps squared."""
    best = square.copy()
    for step in range(1, len(square)):
        if step * step >= best.max():
            break
        np.minimum(best[step:], square[:-step] + step * step, out=best[step:])
        np.minimum(best[:-step], square[step:] + step * step, out=best[:-step])
    return best


def _layer_squares(mask: np.ndarray) -> np.ndarray:
    """Squared distances of a layer's pixels to its own nearest set pixel, ``FAR`` at most."""
    place = np.arange(mask.shape[1])
    before = np.maximum.accumulate(np.where(mask, place, -FAR), axis=1)
    after = np.minimum.accumulate(np.where(mask, place, FAR)[:, ::-1], axis=1)[:, ::-1]
    return np.minimum(nearest_along(np.minimum(np.minimum(place - before, after - place), 256) ** 2), FAR)


def distances(layers: DataFrame) -> DataFrame:
    """The distance of each voxel to the nearest set one of its stack: ``stack_id, page, width, height, pixels``.

    ``layers`` has ``stack_id, z, width, height, depth, mask``. Distances are exact straight lines over all three axes,
    rounded to whole numbers of 255 at most; without set voxels all are 255.
    """

    def within(batches):
        for batch in batches:
            for row in batch.itertuples(index=False):
                mask = np.frombuffer(row.mask, np.uint8, row.width * row.height).reshape(row.height, row.width) > 0
                square = _layer_squares(mask).astype("<u2")
                rows = max(1, BAND_VOXELS // (row.depth * row.width))
                yield pd.DataFrame(
                    [(row.stack_id, k // rows, row.z, row.width, row.height, square[k : k + rows].tobytes()) for k in range(0, row.height, rows)],
                    columns=["stack_id", "band", "page", "width", "height", "square"],
                )

    def across(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("page")
        square = np.stack([np.frombuffer(p, "<u2") for p in group["square"]]).astype(np.int32)
        far = np.minimum(np.rint(np.sqrt(nearest_along(square))), 255).astype(np.uint8)
        return group.drop(columns="square").assign(pixels=[p.tobytes() for p in far])

    keys = "stack_id bigint, band int, page int, width int, height int"
    columns = layers.select("stack_id", "z", "width", "height", "depth", "mask")
    bands = columns.mapInPandas(within, f"{keys}, square binary").groupBy("stack_id", "band").applyInPandas(across, f"{keys}, pixels binary")
    pages = bands.groupBy("stack_id", "page", "width", "height").agg(F.array_sort(F.collect_list(F.struct("band", "pixels"))).alias("bands"))
    return pages.select("stack_id", "page", "width", "height", F.expr("aggregate(bands, X'', (all, b) -> concat(all, b.pixels))").alias("pixels"))
