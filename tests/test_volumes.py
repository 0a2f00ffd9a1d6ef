"""Volumes: validation SQL, brute-force patch checks, augmentation, sampling and TIFF."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.operators import volumes as vol
from cairn.plans import volumes as plans
from cairn.sources import stacks, tiff
from tests.oracle import assert_same

PAGE_SCHEMA = "file_name string, stack_id bigint, kind string, page int, pages int, width int, height int, pixels binary"


def test_validation_matches_sql(spark, sf001):
    assert_same(plans.stack_validation(spark, sf001), sf001, plans.STACK_VALIDATION_SQL)


def test_validation_matches_sql_on_odd_rows(spark, data_root):
    odd = str(data_root / "odd")
    assert_same(plans.stack_validation(spark, odd), odd, plans.STACK_VALIDATION_SQL)


def _volume(seed, w, h, d):
    rng = np.random.default_rng(seed)
    image = rng.integers(0, 256, size=(d, h, w), dtype=np.uint8)
    dist = rng.choice(np.array([0, 1, 2, 3, 4, 127, 128, 255], dtype=np.uint8), size=(d, h, w))
    return image, dist


def _pages(spark, volumes, extra=()):
    rows = []
    for sid, (image, dist) in volumes.items():
        d, h, w = image.shape
        for z in range(d):
            rows.append((f"{sid}_image.tiff", sid, "image", z, d, w, h, image[z].tobytes()))
            rows.append((f"{sid}_dist.tiff", sid, "dist", z, d, w, h, dist[z].tobytes()))
    return spark.createDataFrame(rows + list(extra), PAGE_SCHEMA)


def _write(spark, scratch, pages):
    pages.write.parquet(os.path.join(scratch, "stack_pages.parquet"))
    return scratch


@pytest.fixture()
def small(spark, scratch):
    volumes = {1: _volume(1, 7, 9, 5), 2: _volume(2, 6, 6, 4)}
    # made-up broken stack 3: its distance file lacks the last page; plus an exact copy of a page
    image3, dist3 = _volume(3, 5, 5, 3)
    broken = [(f"3_image.tiff", 3, "image", z, 3, 5, 5, image3[z].tobytes()) for z in range(3)]
    broken += [(f"3_dist.tiff", 3, "dist", z, 3, 5, 5, dist3[z].tobytes()) for z in range(2)]
    copy = [("1_image.tiff", 1, "image", 0, 5, 7, 9, volumes[1][0][0].tobytes())]
    return _write(spark, scratch, _pages(spark, volumes, broken + copy)), volumes


def _label(d, signed=False):
    d = d.astype(int)
    if signed:
        d = np.where(d >= 128, d - 256, d)
    return np.where((d >= 0) & (d <= 1), 1, np.where(d > 3, 0, -1))


def test_labels(spark, small):
    folder, volumes = small
    v = {r.stack_id: (r.valid, r.reason) for r in plans.stack_validation(spark, folder).collect()}
    assert v == {1: (True, None), 2: (True, None), 3: (False, "missing_page")}
    assert plans.voxels(spark, folder).count() == 7 * 9 * 5 + 6 * 6 * 4
    for signed in (False, True):
        got = {(r.stack_id, r.x, r.y, r.z): r.label for r in plans.voxel_labels(spark, folder, signed).collect()}
        for sid, (image, dist) in volumes.items():
            want = _label(dist, signed)
            for (s, x, y, z), lab in got.items():
                if s == sid:
                    assert lab == want[z, y, x]
    counts = {(r.stack_id, r.label): r.voxels for r in plans.label_counts(spark, folder).collect()}
    for sid, (_, dist) in volumes.items():
        labels = _label(dist)
        for value in (1, 0, -1):
            assert counts.get((sid, value), 0) == int((labels == value).sum())


def test_label_values():
    d = np.array([0, 1, 2, 3, 4, 127, 128, 255])
    assert list(_label(d)) == [1, 1, -1, -1, 0, 0, 0, 0]
    assert list(_label(d, True)) == [1, 1, -1, -1, 0, 0, -1, -1]


@pytest.mark.parametrize("shape,limit", [((3, 5, 3), vol.MAX_VALUES_PER_GROUP), ((3, 3, 3), 60), ((1, 3, 1), 7)])
def test_patches_brute_force(spark, small, shape, limit):
    folder, volumes = small
    X, Y, Z = shape
    layers = stacks.layers(spark.read.parquet(os.path.join(folder, "stack_pages.parquet")))
    patches = vol.extract(layers, vol.centres(layers, shape), shape, limit=limit).collect()
    expected = 0
    for sid, (image, dist) in volumes.items():
        d, h, w = image.shape
        labels = _label(dist)
        for z in range(Z // 2, d - Z // 2):
            for y in range(Y // 2, h - Y // 2):
                for x in range(X // 2, w - X // 2):
                    expected += labels[z, y, x] != -1
    assert len(patches) == expected
    for p in patches:
        image, dist = volumes[p.stack_id]
        box = image[p.z - Z // 2 : p.z + Z // 2 + 1, p.y - Y // 2 : p.y + Y // 2 + 1, p.x - X // 2 : p.x + X // 2 + 1]
        want = box.transpose(2, 1, 0).reshape(-1)  # (a, b, c) with c fastest
        assert list(p.neighbours) == [int(v) for v in want]
        assert p.label == _label(dist)[p.z, p.y, p.x]


AUGMENTED = {
    0: "0 1 2 3 4 5 6 7 8",
    1: "6 7 8 3 4 5 0 1 2",
    2: "2 5 8 1 4 7 0 3 6",
    3: "0 3 6 1 4 7 2 5 8",
    4: "8 7 6 5 4 3 2 1 0",
    5: "2 1 0 5 4 3 8 7 6",
    6: "6 3 0 7 4 1 8 5 2",
    7: "8 5 2 7 4 1 6 3 0",
}


def test_augment_table(spark):
    df = spark.createDataFrame([(1, list(range(9)))], "label int, neighbours array<smallint>")
    got = {r.transform: " ".join(map(str, r.neighbours)) for r in vol.augment(df, (3, 3, 1)).collect()}
    assert got == AUGMENTED


def test_augmented_values_are_not_tested_for_null(spark, small):
    folder, _ = small
    examples = plans.augment_patches(spark, folder)
    assert examples.schema["neighbours"].dataType.containsNull is False
    patches = {(r.stack_id, r.x, r.y, r.z): r for r in plans.extract_patches(spark, folder).collect()}
    rows = examples.collect()
    assert len(rows) == 8 * len(patches) > 0
    for r in rows:
        patch = patches[r.stack_id, r.x, r.y, r.z]
        assert r.label == patch.label and r.neighbours == [patch.neighbours[i] for i in vol.permutations((3, 3, 3))[r.transform]]


def test_augment_reads_null_labels_repeated_and_no_rows(spark):
    patch = list(range(9))
    df = spark.createDataFrame([(None, patch), (1, patch), (1, patch)], "label int, neighbours array<smallint>")
    rows = vol.augment(df, (3, 3, 1)).collect()
    assert sorted((r.transform, r.label or 0) for r in rows) == sorted((t, k) for t in range(8) for k in (0, 1, 1))
    assert {(r.transform, " ".join(map(str, r.neighbours))) for r in rows} == set(AUGMENTED.items())
    assert vol.augment(df.where("label > 1"), (3, 3, 1)).count() == 0


def test_augment_matches_numpy_non_square(spark):
    X, Y, Z = 3, 5, 3
    p = np.arange(X * Y * Z).reshape(X, Y, Z)
    df = spark.createDataFrame([(1, p.reshape(-1).tolist())], "label int, neighbours array<smallint>")
    got = {r.transform: r.neighbours for r in vol.augment(df, (X, Y, Z)).collect()}
    for t in range(8):
        want = np.rot90(p, t // 2, axes=(0, 1))
        if t % 2:
            want = np.flip(want, axis=0)
        assert got[t] == want.reshape(-1).tolist()


def test_sample_is_repeatable(spark, sf001):
    a = plans.sample_patches(spark, sf001, seed=5).select("stack_id", "x", "y", "z").collect()
    b = plans.sample_patches(spark, sf001, seed=5).select("stack_id", "x", "y", "z").collect()
    assert sorted(a) == sorted(b)
    total = plans.patch_centres(spark, sf001).count()
    k = len(a)
    assert abs(k - 0.1 * total) <= 4 * (0.09 * total) ** 0.5
    small = plans.sample_patches(spark, sf001, n=10, seed=5).count()
    assert small == 10
    share_all = plans.patch_centres(spark, sf001).agg(F.avg((F.col("label") == 1).cast("double"))).first()[0]
    sampled = plans.sample_patches(spark, sf001, seed=5)
    share = sampled.agg(F.avg((F.col("label") == 1).cast("double"))).first()[0]
    assert abs(share - share_all) <= 4 * (share_all * (1 - share_all) / k) ** 0.5
    assert sampled.dropDuplicates(["stack_id", "x", "y", "z"]).count() == k


def test_previews_rebuild_exemplars(spark, sf001):
    ex = {r.label: r.neighbours for r in plans.patch_exemplars(spark, sf001).collect()}
    images = plans.patch_previews(spark, sf001).collect()
    assert {r.file_name for r in images} >= {"0output_image_fg.tiff", "0output_image_bg.tiff"}
    for label, neighbours in ex.items():
        rebuilt = np.zeros(27, dtype=int)
        for r in images:
            if r.label == label:
                px = np.frombuffer(r.pixels, dtype=np.uint8)
                for k, v in enumerate(px):
                    a, b = k % 3, k // 3
                    rebuilt[(a * 3 + b) * 3 + r.layer] = v
        assert rebuilt.tolist() == list(neighbours)


def test_tiff_round_trip(spark, small, scratch):
    folder, volumes = small
    pages = spark.read.parquet(os.path.join(folder, "stack_pages.parquet"))
    out = os.path.join(scratch, "tiffs")
    tiff.write_stacks(pages.where("stack_id < 3"), out)
    expected = spark.createDataFrame([(1, 5), (2, 4)], "stack_id bigint, pages int")
    back = tiff.read_stacks(spark, out, expected_pages=expected)
    assert back.exceptAll(pages.where("stack_id < 3").distinct()).count() == 0
    assert pages.where("stack_id < 3").distinct().exceptAll(back).count() == 0
    wrong = spark.createDataFrame([(1, 9)], "stack_id bigint, pages int")
    with pytest.raises(Exception, match="expected 9"):
        tiff.read_stacks(spark, out, expected_pages=wrong).collect()
    assert tiff.read_stacks(spark, out, expected_pages=wrong, on_error="skip").where("stack_id = 1").count() == 0


def test_tiff_rejects_unknown_formats():
    with pytest.raises(ValueError, match="not a TIFF"):
        tiff.decode(b"GIF89a.....")
    with pytest.raises(ValueError, match="empty"):
        tiff.decode(b"")
    pages = tiff.decode(tiff.encode([(2, 2, b"\x00\x01\x02\x03")]))
    assert pages == [(2, 2, b"\x00\x01\x02\x03")]


def test_examples_json(spark, small, scratch):
    folder, _ = small
    lines = plans.examples_json(spark, folder)
    first = lines.first()
    assert first.line.startswith('{"label":') and ',"neighbours":[' in first.line and " " not in first.line
    out = os.path.join(scratch, "json")
    lines.write.partitionBy("transform").text(out)
    back = spark.read.json(out)
    assert back.count() == lines.count() == 8 * plans.extract_patches(spark, folder).count()


def test_examples_become_lines_in_the_pass_that_augments_them(spark, small):
    folder, _ = small
    lines = plans.examples_json(spark, folder)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "array_join" not in plan
    examples = plans.augment_patches(spark, folder)
    text = F.to_json(F.struct("label", "neighbours"))
    wanted = examples.select("transform", text.alias("line"))
    assert sorted(map(tuple, lines.collect())) == sorted(map(tuple, wanted.collect()))
    assert sorted(map(tuple, vol.json_lines(examples).collect())) == sorted(map(tuple, wanted.collect()))


def test_class_balance(spark, small):
    folder, _ = small
    balance = {(r.transform, r.label): r.examples for r in plans.augmented_class_balance(spark, folder).collect()}
    per_label = {r.label: r["count"] for r in plans.extract_patches(spark, folder).groupBy("label").count().collect()}
    for (t, label), n in balance.items():
        assert n == per_label[label]


def test_class_balance_reads_no_patch_values_back(spark, small):
    folder, _ = small
    balance = plans.augmented_class_balance(spark, folder)
    plan = balance._jdf.queryExecution().optimizedPlan().toString()
    augmented = next(line for line in plan.splitlines() if "MapInArrow" in line)
    assert augmented.count("neighbours#") == 1 and "[transform#" in augmented  # the patches go in, only the keys come out
    whole = plans.augment_patches(spark, folder).groupBy("transform", "label").count()
    assert sorted(map(tuple, balance.collect())) == sorted(map(tuple, whole.collect()))


def test_augment_hands_on_chosen_columns_of_odd_rows(spark):
    df = spark.createDataFrame([(None, [1] * 9), (1, [2] * 9), (1, [2] * 9)], "label int, neighbours array<smallint>")
    whole = vol.augment(df, (3, 3, 1)).select("transform", "label").collect()
    chosen = vol.augment(df, (3, 3, 1), columns=["transform", "label"])
    assert chosen.columns == ["transform", "label"] and sorted(map(str, chosen.collect())) == sorted(map(str, whole))
    with pytest.raises(Exception, match="must hold 9 values"):
        vol.augment(df.selectExpr("label", "slice(neighbours, 1, 8) AS neighbours"), (3, 3, 1), columns=["label"]).collect()


def test_training_job_writes_everything(spark, small, scratch):
    folder, volumes = small
    pages = spark.read.parquet(os.path.join(folder, "stack_pages.parquet"))
    out, previews, rejected = (os.path.join(scratch, p) for p in ("examples", "previews", "rejected"))
    plans.run_training_set(spark, pages, out, previews, rejected, shape=(3, 3, 3), fraction=0.5, n=40, seed=1)
    assert sorted(d for d in os.listdir(out) if d.startswith("transform=")) == [f"transform={t}" for t in range(8)]
    examples = spark.read.json(out)
    counts = {r.transform: r["count"] for r in examples.groupBy("transform").count().collect()}
    assert len(set(counts.values())) == 1 and 0 < next(iter(counts.values())) <= 40
    assert {r.stack_id: r.reason for r in spark.read.parquet(rejected).collect()} == {3: "missing_page"}
    names = sorted(os.listdir(previews))
    assert names and all(n.endswith(("output_image_fg.tiff", "output_image_bg.tiff")) for n in names)
    with open(os.path.join(previews, names[0]), "rb") as fh:
        assert tiff.decode(fh.read())[0][:2] == (3, 3)


def test_rotate_and_mirror_compose_to_transforms(spark):
    X, Y, Z = 3, 5, 3
    patch = list(range(X * Y * Z))
    df = spark.createDataFrame([(1, patch)], "label int, neighbours array<smallint>")
    augmented = {r.transform: r.neighbours for r in vol.augment(df, (X, Y, Z)).collect()}
    for t in range(8):
        degrees = 90 * (t // 2)
        turned = vol.rotate(df, (X, Y, Z), degrees)
        turned_shape = (Y, X, Z) if (t // 2) % 2 else (X, Y, Z)
        if t % 2:
            turned = vol.mirror(turned, turned_shape)
        assert turned.first().neighbours == augmented[t]
    with pytest.raises(ValueError):
        vol.rotate(df, (X, Y, Z), 45)
    with pytest.raises(ValueError):
        vol.check_shape((2, 3, 3))


def test_generic_sample_is_repeatable_and_capped(spark):
    rows = spark.range(0, 5000).select(
        F.lit(1).cast("bigint").alias("stack_id"), (F.col("id") % 100).cast("int").alias("x"),
        (F.col("id") / 100).cast("int").alias("y"), F.lit(0).alias("z"),
    )
    a = sorted(vol.sample(rows.repartition(3), 0.1, 10_000, seed=3).collect())
    b = sorted(vol.sample(rows.repartition(7), 0.1, 10_000, seed=3).collect())
    assert a == b and abs(len(a) - 500) <= 4 * (0.09 * 5000) ** 0.5
    assert vol.sample(rows, 0.1, 20, seed=3).count() == 20


def test_classifier_accuracy_after_observed_jobs(spark, sf001, scratch):
    from pyspark.sql import Observation

    # a job with observed metrics first, as the ranking rounds do in the same session
    seen = Observation()
    spark.range(10).observe(seen, F.count("*").alias("n")).write.parquet(os.path.join(scratch, "o"))
    assert seen.get["n"] == 10
    scored = plans.patch_classifier(spark, sf001).cache()
    assert scored.count() == plans.patch_centres(spark, sf001).count()
    hit = (F.col("label") == F.col("predicted")).cast("double")
    assert scored.agg(F.avg(hit)).first()[0] >= 0.9
    for r in scored.groupBy("label").agg(F.avg(hit).alias("recall")).collect():
        assert r.recall >= 0.6
    assert scored.where("p_foreground < 0 or p_foreground > 1").count() == 0
    scored.unpersist()
