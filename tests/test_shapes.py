"""Objects, distances and balanced samples of small stacks against brute force."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.operators import shapes
from cairn.plans import volumes
from cairn.sources.tiff import read_stacks, write_stacks

SCHEMA = "stack_id bigint, z int, width int, height int, depth int, image binary, mask binary"


def stacks():
    """Random stacks of different shapes, one empty, one full, and one whose object winds through all layers."""
    rng = np.random.default_rng(4)
    masks = [rng.random(s) < share for s, share in (((20, 7, 9), 0.3), ((3, 12, 5), 0.5), ((1, 6, 6), 0.4), ((9, 4, 4), 0.0), ((17, 3, 3), 1.0))]
    winding = np.zeros((30, 9, 3), bool)
    for x in range(0, 9, 2):  # up one column, down the next
        winding[:, x, 1] = True
        if x < 8:
            winding[0 if x % 4 else -1, x + 1, 1] = True
    return {i: (m, rng.integers(0, 256, m.shape, np.uint8)) for i, m in enumerate([*masks, winding])}


@pytest.fixture(scope="module")
def layers(spark):
    rows = [
        (i, z, mask.shape[2], mask.shape[1], mask.shape[0], light[z].tobytes(), mask[z].astype(np.uint8).tobytes())
        for i, (mask, light) in stacks().items() for z in range(mask.shape[0])
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def flood_fill(mask):
    left = {tuple(map(int, p)) for p in np.argwhere(mask)}
    while left:
        todo, found = [min(left)], []
        left.discard(todo[0])
        while todo:
            z, y, x = todo.pop()
            found.append((z, y, x))
            for step in ((1, 0, 0), (-1, 0, 0), (0, 1, 0), (0, -1, 0), (0, 0, 1), (0, 0, -1)):
                near = (z + step[0], y + step[1], x + step[2])
                if near in left:
                    left.discard(near)
                    todo.append(near)
        yield np.array(sorted(found))


def test_objects_equal_flood_fill(layers):
    found = {(r.stack_id, r.x, r.y, r.z): tuple(r)[4:] for r in shapes.objects(layers).collect()}
    wanted = {}
    for i, (mask, light) in stacks().items():
        for voxels in flood_fill(mask):
            z, y, x = voxels.T
            wanted[i, int(x[0]), int(y[0]), int(z[0])] = (len(x), x.mean(), y.mean(), z.mean(), light[z, y, x].mean())
    assert found.keys() == wanted.keys()
    assert all(found[k] == pytest.approx(wanted[k], abs=1e-9) for k in wanted)
    assert sum(k[0] == 5 for k in found) == 1


def test_distances_equal_brute_force(layers, monkeypatch):
    monkeypatch.setattr(shapes, "BAND_VOXELS", 100)  # several bands even in small stacks
    found = {(r.stack_id, r.page): np.frombuffer(r.pixels, np.uint8).reshape(r.height, r.width) for r in shapes.distances(layers).collect()}
    for i, (mask, _) in stacks().items():
        places, every = np.argwhere(mask), np.indices(mask.shape).reshape(3, -1).T
        far = np.full(len(every), 255.0)
        if len(places):
            far = np.sqrt(((every[:, None] - places[None]) ** 2).sum(axis=2).min(axis=1))
        wanted = np.minimum(np.rint(far), 255).reshape(mask.shape)
        assert all((found[i, z] == wanted[z]).all() for z in range(mask.shape[0]))


def test_far_distances_end_at_255():
    line = np.zeros((1, 600), bool)
    line[0, 10] = True
    square = shapes._layer_squares(line)[0]
    assert np.minimum(np.rint(np.sqrt(square)), 255).tolist() == [min(abs(x - 10), 255) for x in range(600)]


def test_jobs_on_tables(spark, sf001, scratch):
    objects = volumes.stack_objects(spark, sf001).groupBy("stack_id").agg(F.sum("voxels")).collect()
    counts = volumes.label_counts(spark, sf001).where("label = 1").select("stack_id", "voxels").collect()
    assert sorted(map(tuple, objects)) == sorted(map(tuple, counts))
    pages = volumes.distance_stacks(spark, sf001)
    write_stacks(pages.withColumn("kind", F.lit("dist")), scratch)
    back = read_stacks(spark, scratch).select(pages.columns)
    assert back.exceptAll(pages).count() == 0 and back.count() == pages.count()


def test_balanced_patches(spark, sf001):
    shape, keys = (3, 3, 3), ["stack_id", "x", "y", "z"]
    every = volumes.extract_patches(spark, sf001, shape)
    some = volumes.balanced_patches(spark, sf001, shape, n=200)
    picked = {tuple(r[k] for k in keys): r for r in some.collect()}
    assert Counter(r.label for r in picked.values()) == {0: 200, 1: 200} and len(picked) == 400
    whole = {tuple(r[k] for k in keys): r for r in every.join(some.select(keys), keys, "left_semi").collect()}
    assert whole == picked
    assert picked == {tuple(r[k] for k in keys): r for r in volumes.balanced_patches(spark, sf001, shape, n=200).collect()}
    other = {tuple(r[k] for k in keys) for r in volumes.balanced_patches(spark, sf001, shape, n=200, seed=5).collect()}
    assert len(other & picked.keys()) < 200
    assert {r.label: r["count"] for r in volumes.balanced_patches(spark, sf001, shape, n=10**6).groupBy("label").count().collect()} == {
        r.label: r["count"] for r in every.groupBy("label").count().collect()
    }
