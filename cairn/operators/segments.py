"""Foreground of image stacks, told from brightness alone.

A pixel is described by its own brightness and the mean of its surroundings, both in 64 steps. How often each of these
4,096 descriptions is foreground or background is summed up over all labelled layers; that small table is the model.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.volumes import BACKGROUND, FOREGROUND, label

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # the workers need no copy of this module

#: Steps of brightness, and how far the surroundings reach on each side.
STEPS, REACH = 64, 2


def descriptions(image: np.ndarray) -> np.ndarray:
    """The number of each pixel's description; beyond the border the outermost pixels go on."""
    side = 2 * REACH + 1
    sums = np.pad(np.pad(image.astype(np.int64), REACH, mode="edge").cumsum(axis=0).cumsum(axis=1), ((1, 0), (1, 0)))
    around = (sums[side:, side:] - sums[:-side, side:] - sums[side:, :-side] + sums[:-side, :-side]) // side**2
    return image.astype(np.int64) // (256 // STEPS) * STEPS + around // (256 // STEPS)


def learn(layers: DataFrame) -> DataFrame:
    """``description, foreground``: whether pixels of each description are more typical of foreground than of background.

    ``layers`` has ``width, height, image`` and ``dist``; unknown distances teach nothing, and both labels weigh the same
    however rare one is. Descriptions that never occurred follow those next to them.
    """
    labels = distance_labels(layers)

    def count(batches):
        for batch in batches:
            total = np.zeros((2, STEPS * STEPS), np.int64)
            for row in batch.itertuples(index=False):
                image, dist = (np.frombuffer(p, np.uint8, row.width * row.height).reshape(row.height, row.width) for p in (row.image, row.dist))
                found, known = descriptions(image), labels[dist]
                for k, value in enumerate((BACKGROUND, FOREGROUND)):
                    total[k] += np.bincount(found[known == value], minlength=STEPS * STEPS)
            kind, cell = np.nonzero(total)
            yield pd.DataFrame({"label": kind.astype(np.int32), "description": cell.astype(np.int32), "n": total[kind, cell]})

    columns = layers.select("width", "height", "image", "dist")
    counted = columns.mapInPandas(count, "label int, description int, n bigint").groupBy("label", "description").agg(F.sum("n").alias("n"))
    counts = np.zeros((2, STEPS * STEPS))
    for row in counted.collect():  # 8,192 rows at most
        counts[row.label, row.description] = row.n
    step = np.arange(STEPS)
    near = np.exp(-2.0 * np.abs(step[:, None] - step[None, :]))
    background, foreground = (near @ (c / max(c.sum(), 1)).reshape(STEPS, STEPS) @ near for c in counts)
    rows = [(i, bool(more)) for i, more in enumerate((foreground > background).ravel())]
    return layers.sparkSession.createDataFrame(rows, "description int, foreground boolean")


def distance_labels(layers: DataFrame) -> np.ndarray:
    """The label of each distance from 0 to 255, by the same rule as for single voxels."""
    rows = layers.sparkSession.range(256).select(label(F.col("id")).alias("label"), "id").orderBy("id").collect()
    return np.array([r.label for r in rows])


def marked(model: DataFrame, image: str, width: str, height: str) -> Column:
    """A byte for each pixel of a page: 1 for foreground, 0 for background."""
    table = np.array([r.foreground for r in model.orderBy("description").collect()], np.uint8)  # 4,096 rows

    @F.pandas_udf("binary")
    def mask(pixels: pd.Series, widths: pd.Series, heights: pd.Series) -> pd.Series:
        pages = (np.frombuffer(p, np.uint8, w * h).reshape(h, w) for p, w, h in zip(pixels, widths, heights))
        return pd.Series([table[descriptions(page)].tobytes() for page in pages], dtype=object)

    return mask(image, width, height)
