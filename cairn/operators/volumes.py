"""Voxels, labels and patches of 3-D image stacks.

Per-layer array work (unpacking bytes, labelling, cutting neighbourhoods) runs as NumPy inside
Arrow-batched Python tasks, one layer or one band of layers at a time; all keys, joins,
sampling and the eight augmentations are Spark expressions.

Patch shape (X, Y, Z): offset (a, b, c) of a patch is stored at ``(a*Y + b)*Z + c``, so c
varies fastest. A centre needs ``X//2 <= x < width - X//2`` and likewise for y and z.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FOREGROUND, BACKGROUND, UNKNOWN = 1, 0, -1
# The greatest distance of a foreground voxel.
FOREGROUND_DISTANCE = 1
VOXEL_SCHEMA = "stack_id bigint, x int, y int, z int, brightness int, distance int"
CENTRE_SCHEMA = "stack_id bigint, x int, y int, z int, label int, brightness int, width int"
PATCH_SCHEMA = "stack_id bigint, x int, y int, z int, label int, neighbours array<smallint>"
LINE_SCHEMA = "transform int, line string"
# Upper bound on patch values one cutting task builds at once; bands of rows keep it there.
MAX_VALUES_PER_GROUP = 16_000_000


def check_shape(shape: tuple[int, int, int]) -> tuple[int, int, int]:
    """Patch sizes must be positive and odd so that a centre exists."""
    if len(shape) != 3 or any(int(s) < 1 or int(s) % 2 == 0 for s in shape):
        raise ValueError(f"patch sizes must be positive odd numbers, not {shape}")
    return tuple(int(s) for s in shape)


def label(distance: Column, signed_bytes: bool = False, fg_max: int = 1, bg_above: int = 3) -> Column:
    """1 (foreground) for distance 0..fg_max, 0 (background) above bg_above, -1 (unknown)
    otherwise.

    With ``signed_bytes`` the byte is read as -128..127, so 128..255 become unknown.
    """
    d = F.when(distance >= 128, distance - 256).otherwise(distance) if signed_bytes else distance
    return (
        F.when((d >= 0) & (d <= fg_max), F.lit(FOREGROUND))
        .when(d > bg_above, F.lit(BACKGROUND))
        .otherwise(F.lit(UNKNOWN))
    )


def voxels(layers: DataFrame) -> DataFrame:
    """One row per voxel: ``stack_id, x, y, z, brightness, distance`` (unsigned)."""

    def unpack(batches):
        import numpy as np
        import pandas as pd

        for batch in batches:
            for row in batch.itertuples(index=False):
                w, h = int(row.width), int(row.height)
                image = np.frombuffer(row.image, dtype=np.uint8, count=w * h)
                dist = np.frombuffer(row.dist, dtype=np.uint8, count=w * h)
                idx = np.arange(w * h)
                yield pd.DataFrame({
                    "stack_id": np.full(w * h, row.stack_id, dtype=np.int64),
                    "x": (idx % w).astype(np.int32),
                    "y": (idx // w).astype(np.int32),
                    "z": np.full(w * h, row.z, dtype=np.int32),
                    "brightness": image.astype(np.int32),
                    "distance": dist.astype(np.int32),
                })

    return layers.select("stack_id", "z", "width", "height", "image", "dist").mapInPandas(unpack, VOXEL_SCHEMA)


def _labeller():
    """The NumPy label rule, built in a closure so executors receive it by value."""
    fg, bg, unknown = FOREGROUND, BACKGROUND, UNKNOWN

    def labels_of(np, dist, signed_bytes):
        d = dist.astype(np.int16)
        if signed_bytes:
            d = np.where(d >= 128, d - 256, d)
        out = np.full(d.shape, unknown, dtype=np.int8)
        out[(d >= 0) & (d <= 1)] = fg
        out[d > 3] = bg
        return out

    return labels_of


_numpy_labels = _labeller()


def label_counts(layers: DataFrame, signed_bytes: bool = False) -> DataFrame:
    """Voxels per stack and label, counted per layer in NumPy and summed per stack."""
    label_of = _numpy_labels

    def count(batches):
        import numpy as np
        import pandas as pd

        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                n = int(row.width) * int(row.height)
                labels = label_of(np, np.frombuffer(row.dist, dtype=np.uint8, count=n), signed_bytes)
                for value in (FOREGROUND, BACKGROUND, UNKNOWN):
                    rows.append((row.stack_id, value, int((labels == value).sum())))
            yield pd.DataFrame(rows, columns=["stack_id", "label", "voxels"])

    per_layer = layers.select("stack_id", "width", "height", "dist").mapInPandas(
        count, "stack_id bigint, label int, voxels bigint"
    )
    totals = per_layer.groupBy("stack_id", "label").agg(F.sum("voxels").alias("voxels"))
    return totals.where(F.col("voxels") > 0)


def _keep_draw():
    """A repeatable uniform draw in [0, 1) per voxel position, in NumPy (splitmix64 finaliser)."""

    def draw(np, seed, stack_id, xs, ys, zs):
        with np.errstate(over="ignore"):
            h = np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(stack_id) * np.uint64(0xBF58476D1CE4E5B9)
            h = h + (xs.astype(np.uint64) | (ys.astype(np.uint64) << np.uint64(21)) | (zs.astype(np.uint64) << np.uint64(42)))
            h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            h = h ^ (h >> np.uint64(31))
        return (h >> np.uint64(11)).astype(np.float64) / float(1 << 53)

    return draw


_numpy_draw = _keep_draw()


def centres(
    layers: DataFrame,
    shape=(3, 3, 3),
    signed_bytes: bool = False,
    keep_fraction: float | None = None,
    seed: int = 0,
    only: int | None = None,
) -> DataFrame:
    """Voxels with a known label whose whole neighbourhood lies inside the volume.

    Columns ``stack_id, x, y, z, label, brightness, width``. Border layers are dropped by a
    Spark filter before any Python runs. With ``keep_fraction`` each centre is kept
    independently with that probability, decided by a hash of seed and position inside the
    same NumPy pass, so discarded centres never leave the Python worker. With ``only`` the
    same holds for centres of another label.
    """
    X, Y, Z = check_shape(shape)
    label_of = _numpy_labels
    draw = _numpy_draw
    interior = (F.col("z") >= Z // 2) & (F.col("z") < F.col("depth") - Z // 2)

    def find(batches):
        import numpy as np
        import pandas as pd

        for batch in batches:
            for row in batch.itertuples(index=False):
                w, h = int(row.width), int(row.height)
                if w - 2 * (X // 2) <= 0 or h - 2 * (Y // 2) <= 0:
                    continue
                dist = np.frombuffer(row.dist, dtype=np.uint8, count=w * h).reshape(h, w)
                image = np.frombuffer(row.image, dtype=np.uint8, count=w * h).reshape(h, w)
                labels = label_of(np, dist, signed_bytes)
                mask = np.zeros((h, w), dtype=bool)
                mask[Y // 2 : h - Y // 2, X // 2 : w - X // 2] = True
                mask &= labels != UNKNOWN if only is None else labels == only
                ys, xs = np.nonzero(mask)
                if keep_fraction is not None:
                    zs = np.full(len(xs), row.z, dtype=np.int64)
                    keep = draw(np, seed, row.stack_id, xs, ys, zs) < keep_fraction
                    ys, xs = ys[keep], xs[keep]
                yield pd.DataFrame({
                    "stack_id": np.full(len(xs), row.stack_id, dtype=np.int64),
                    "x": xs.astype(np.int32),
                    "y": ys.astype(np.int32),
                    "z": np.full(len(xs), row.z, dtype=np.int32),
                    "label": labels[ys, xs].astype(np.int32),
                    "brightness": image[ys, xs].astype(np.int32),
                    "width": np.full(len(xs), w, dtype=np.int32),
                })

    cols = layers.where(interior).select("stack_id", "z", "width", "height", "image", "dist")
    return cols.mapInPandas(find, CENTRE_SCHEMA)


def _band_height(width: Column, values_per_patch: int, limit: int) -> Column:
    return F.greatest(F.lit(1), F.floor(F.lit(limit) / (width * F.lit(values_per_patch)))).cast("int")


# Largest request-key set that is broadcast to prune layer slices before the cut.
MAX_BROADCAST_KEYS = 1_000_000


def _slices(layers: DataFrame, shape, limit: int) -> DataFrame:
    """Each brightness layer once for every centre layer ``zc`` and band of centre rows that needs it, cut to the rows
    of the band's neighbourhoods. The centre layer itself comes with the same rows of its distances."""
    X, Y, Z = check_shape(shape)
    n = X * Y * Z
    band = _band_height(F.col("width"), n, limit)
    lo = F.greatest(F.col("z") - Z // 2, F.lit(Z // 2))
    hi = F.least(F.col("z") + Z // 2, F.col("depth") - 1 - Z // 2)
    centre_layers = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))
    first_band = F.lit(Y // 2) / F.col("B")
    last_band = (F.col("height") - 1 - Y // 2) / F.col("B")
    bands = F.when(
        F.floor(first_band) <= F.floor(last_band),
        F.sequence(F.floor(first_band).cast("int"), F.floor(last_band).cast("int")),
    ).otherwise(F.array().cast("array<int>"))
    first, size = F.col("r0") * F.col("width") + 1, (F.col("r1") - F.col("r0") + 1) * F.col("width")
    return (
        layers.select("stack_id", "z", "width", "height", "depth", "image", "dist")
        .withColumn("B", band)
        .withColumn("zc", F.explode(centre_layers))
        .withColumn("band", F.explode(bands))
        .withColumn("r0", F.greatest(F.lit(0), F.col("band") * F.col("B") - Y // 2))
        .withColumn("r1", F.least(F.col("height") - 1, F.col("band") * F.col("B") + F.col("B") - 1 + Y // 2))
        .select(
            "stack_id", "zc", "band", "B", "z", "width", "height", "r0",
            (F.col("r1") - F.col("r0") + 1).alias("rows"),
            F.substring("image", first, size).alias("slice"),
            F.when(F.col("z") == F.col("zc"), F.substring("dist", first, size)).alias("dist"),
        )
    )


def _patch_cutter(shape):
    """Cut neighbourhoods out of the slices of one group, built in a closure so that executors receive it by value."""
    X, Y, Z = check_shape(shape)

    def patches(np, group, zc, xs, ys):
        """Flat neighbourhoods around the centres at ``xs`` and at the rows ``ys`` of the slices."""
        w, rows = int(group["width"].iloc[0]), int(group["rows"].iloc[0])
        vol = np.zeros((Z, rows, w), dtype=np.uint8)
        for zl, piece in zip(group["z"], group["slice"]):
            vol[int(zl) - zc + Z // 2] = np.frombuffer(piece, dtype=np.uint8, count=rows * w).reshape(rows, w)
        ix = xs[:, None] - X // 2 + np.arange(X)
        iy = ys[:, None] - Y // 2 + np.arange(Y)
        found = vol[np.arange(Z)[None, None, None, :], iy[:, None, :, None], ix[:, :, None, None]]
        return found.reshape(len(xs), X * Y * Z).astype(np.int16)

    return patches


def extract_all(layers: DataFrame, shape=(3, 3, 3), limit: int = MAX_VALUES_PER_GROUP, signed_bytes: bool = False) -> DataFrame:
    """The neighbourhood of every centre there is, as ``extract`` gives it for the rows of ``centres``.

    The centres are found by the tasks that cut, so no row per voxel is shuffled, only slices of layers.
    """
    X, Y, Z = check_shape(shape)
    label_of, patches = _numpy_labels, _patch_cutter(shape)

    def cut(slices):
        import numpy as np
        import pyarrow as pa

        group = slices.to_pandas()
        zc, band, step = (int(group[c].iloc[0]) for c in ("zc", "band", "B"))
        w, r0, rows, height = (int(group[c].iloc[0]) for c in ("width", "r0", "rows", "height"))
        dist = group.loc[group["z"] == zc, "dist"].iloc[0]
        labels = label_of(np, np.frombuffer(dist, dtype=np.uint8, count=rows * w).reshape(rows, w), signed_bytes)
        low, high = max(band * step, Y // 2) - r0, min((band + 1) * step, height - Y // 2) - r0
        inside = np.zeros((rows, w), dtype=bool)
        inside[max(low, 0) : max(high, 0), X // 2 : max(w - X // 2, 0)] = True
        ys, xs = np.nonzero(inside & (labels != UNKNOWN))
        n = X * Y * Z
        values = pa.array(patches(np, group, zc, xs, ys).reshape(-1))
        return pa.table({
            "stack_id": np.full(len(xs), group["stack_id"].iloc[0], dtype=np.int64),
            "x": xs.astype(np.int32),
            "y": (ys + r0).astype(np.int32),
            "z": np.full(len(xs), zc, dtype=np.int32),
            "label": labels[ys, xs].astype(np.int32),
            "neighbours": pa.ListArray.from_arrays(np.arange(0, len(xs) * n + 1, n, dtype=np.int32), values),
        })

    return _slices(layers, shape, limit).groupBy("stack_id", "zc", "band").applyInArrow(cut, PATCH_SCHEMA)


def extract(
    layers: DataFrame,
    centre_rows: DataFrame,
    shape=(3, 3, 3),
    limit: int = MAX_VALUES_PER_GROUP,
    max_requests: int | None = None,
) -> DataFrame:
    """Cut the brightness neighbourhood of every centre (``stack_id, x, y, z, label, width``).

    Each brightness layer is sent to the centre layers within Z//2 of it and, within those,
    to bands of B centre rows, sliced to the rows the band needs; each (stack, centre layer,
    band) group then holds at most Z slices and ``limit`` output values, however large the
    stacks are. The cut runs in NumPy on the co-grouped slices and centre requests.

    ``max_requests`` is a proven bound on the number of centres (a sample's cap). Then the
    slices are first semi-joined with the requested group keys, broadcast since there are at
    most that many, so only slices some centre needs are shuffled.
    """
    X, Y, Z = check_shape(shape)
    band = _band_height(F.col("width"), X * Y * Z, limit)
    replicas = _slices(layers, shape, limit).drop("dist")
    requests = centre_rows.select(
        "stack_id", F.col("z").alias("zc"),
        (F.col("y") / band).cast("int").alias("band"), "x", "y", "label",
    )
    patches = _patch_cutter(shape)

    def cut(left, right):
        import numpy as np
        import pandas as pd

        if left.empty or right.empty:
            return pd.DataFrame({
                "stack_id": pd.Series([], dtype="int64"), "x": pd.Series([], dtype="int32"),
                "y": pd.Series([], dtype="int32"), "z": pd.Series([], dtype="int32"),
                "label": pd.Series([], dtype="int32"), "neighbours": pd.Series([], dtype=object),
            })
        zc = int(right["zc"].iloc[0])
        flat = patches(np, left, zc, right["x"].to_numpy(np.int64), right["y"].to_numpy(np.int64) - int(left["r0"].iloc[0]))
        return pd.DataFrame({
            "stack_id": right["stack_id"].to_numpy(np.int64),
            "x": right["x"].to_numpy(np.int32),
            "y": right["y"].to_numpy(np.int32),
            "z": np.full(len(right), zc, dtype=np.int32),
            "label": right["label"].to_numpy(np.int32),
            "neighbours": list(flat),
        })

    keys = ["stack_id", "zc", "band"]
    if max_requests is not None:
        wanted = requests.select(*keys).distinct()
        if max_requests <= MAX_BROADCAST_KEYS:
            wanted = F.broadcast(wanted)
        replicas = replicas.join(wanted, keys, "left_semi")
    return replicas.groupBy(*keys).cogroup(requests.groupBy(*keys)).applyInPandas(cut, PATCH_SCHEMA)


def permutations(shape) -> list[list[int]]:
    """For each transform 0..7, the input index read by every output index."""
    X, Y, Z = check_shape(shape)
    out = []
    for t in range(8):
        B = X if t in (2, 3, 6, 7) else Y
        table = []
        for i in range(X * Y * Z):
            a, b, c = i // (B * Z), (i // Z) % B, i % Z
            x, y = {
                0: (a, b), 1: (X - 1 - a, b), 2: (b, Y - 1 - a), 3: (b, a),
                4: (X - 1 - a, Y - 1 - b), 5: (a, Y - 1 - b), 6: (X - 1 - b, a), 7: (X - 1 - b, Y - 1 - a),
            }[t]
            table.append((x * Y + y) * Z + c)
        out.append(table)
    return out


def _apply_permutation(patches: DataFrame, table: list[int], n: int) -> DataFrame:
    others = [c for c in patches.columns if c != "neighbours"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in patches.schema.fields if f.name != "neighbours")
    schema = f"{schema}, neighbours array<smallint>" if schema else "neighbours array<smallint>"

    def run(batches):
        import numpy as np
        import pyarrow as pa

        index = np.asarray(table, dtype=np.int64)
        for batch in batches:
            rows = batch.num_rows
            if rows == 0:
                continue
            lists = batch.column(batch.schema.get_field_index("neighbours"))
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int16, copy=False).reshape(rows, n)
            offsets = pa.array(np.arange(0, rows * n + 1, n, dtype=np.int32))
            moved = pa.ListArray.from_arrays(offsets, pa.array(values[:, index].reshape(-1), pa.int16()))
            kept = [batch.column(batch.schema.get_field_index(c)) for c in others]
            yield pa.RecordBatch.from_arrays(kept + [moved], names=others + ["neighbours"])

    return patches.select(*others, "neighbours").mapInArrow(run, schema)


def rotate(patches: DataFrame, shape, degrees: int) -> DataFrame:
    """Turn every patch by 0, 90, 180 or 270 degrees in the x-y plane; 0 is the identity.

    A 90 or 270 degree turn of an X by Y patch gives a Y by X patch.
    """
    if degrees not in (0, 90, 180, 270):
        raise ValueError(f"rotation must be 0, 90, 180 or 270 degrees, not {degrees}")
    if degrees == 0:
        return patches
    X, Y, Z = check_shape(shape)
    return _apply_permutation(patches, permutations(shape)[2 * (degrees // 90)], X * Y * Z)


def mirror(patches: DataFrame, shape) -> DataFrame:
    """Reverse the first axis of every patch of the given (possibly rotated) shape."""
    X, Y, Z = check_shape(shape)
    return _apply_permutation(patches, permutations(shape)[1], X * Y * Z)


def augment(patches: DataFrame, shape=(3, 3, 3), as_lines: bool = False, columns: list[str] | None = None) -> DataFrame:
    """Eight rows per patch: four quarter-turns in x-y, each with and without a mirror.

    Each transform is a fixed permutation of the flat patch, applied to a whole Arrow batch
    at once with one NumPy gather over the list values (no per-element interpreted lambdas).
    Output columns: those of ``patches`` with ``transform`` inserted before ``neighbours``.
    With ``as_lines`` the rows are those that ``json_lines`` makes of them, written by the same
    tasks, so that the eight arrays of a patch are never handed on. With ``columns`` only those
    columns of the augmented rows are handed on.
    """
    X, Y, Z = check_shape(shape)
    n = X * Y * Z
    perms = permutations(shape)
    others = [c for c in patches.columns if c != "neighbours"]
    fields = [f for f in patches.schema.fields if f.name != "neighbours"]
    # no value of a patch is null; without this in the schema Spark tests every one of them
    values = T.ArrayType(T.ShortType(), containsNull=False)
    schema = T.StructType([*fields, T.StructField("transform", T.IntegerType()), T.StructField("neighbours", values)])

    def run(batches):
        import numpy as np
        import pyarrow as pa

        tables = [np.asarray(p, dtype=np.int64) for p in perms]
        for batch in batches:
            rows = batch.num_rows
            if rows == 0:
                continue
            lists = batch.column(batch.schema.get_field_index("neighbours"))
            if lists.null_count or not (lists.value_lengths().to_numpy() == n).all():
                raise ValueError(f"every patch must hold {n} values")
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int16, copy=False).reshape(rows, n)
            offsets = pa.array(np.arange(0, rows * n + 1, n, dtype=np.int32))
            kept = [batch.column(batch.schema.get_field_index(c)) for c in others]
            for t in range(8):
                moved = pa.ListArray.from_arrays(offsets, pa.array(values[:, tables[t]].reshape(-1), pa.int16()))
                label = pa.array(np.full(rows, t, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(kept + [label, moved], names=others + ["transform", "neighbours"])

    rows = patches.select(*others, "neighbours")
    if as_lines:
        write = _line_writer()
        return rows.mapInArrow(lambda batches: write(run(batches)), LINE_SCHEMA)
    if columns:
        kept_schema = T.StructType([schema[c] for c in columns])
        return rows.mapInArrow(lambda batches: (batch.select(columns) for batch in run(batches)), kept_schema)
    return rows.mapInArrow(run, schema)


def uniform(seed: int, salt: str, *keys: str) -> Column:
    """A repeatable uniform number in [0, 1) from a hash of the seed, a salt and the keys."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(k) for k in keys])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def sample(rows: DataFrame, fraction: float, n: int, seed: int, keys=("stack_id", "x", "y", "z")) -> DataFrame:
    """Keep each row with probability ``fraction``, then at most ``n`` of those at random.

    Both draws are hashes of the row's key, so the same seed gives the same rows whatever the
    partitioning. The cap is a per-partition top-n and one merge of n rows.
    """
    kept = rows.where(uniform(seed, "keep", *keys) < fraction)
    return kept.orderBy(uniform(seed, "pick", *keys), *keys).limit(n)


def sample_centres(
    layers: DataFrame, shape, fraction: float, n: int, seed: int, signed_bytes: bool = False
) -> DataFrame:
    """Patch centres kept with probability ``fraction``, then at most ``n`` of those.

    The first draw happens while the centres are found; the cap orders the kept centres by a
    second seeded hash (a per-partition top-n and one merge of n rows).
    """
    kept = centres(layers, shape, signed_bytes, keep_fraction=fraction, seed=seed)
    keys = ("stack_id", "x", "y", "z")
    return kept.orderBy(uniform(seed, "pick", *keys), *keys).limit(n)


def sample_per_label(layers: DataFrame, shape, n: int, seed: int) -> DataFrame:
    """``n`` random patch centres of each label, or all of one that has fewer.

    The order is a seeded hash of the position, so it doesn't depend on the partitioning. Each partition keeps no more
    than the first ``n`` centres of a label while it reads them, and sorts only those.
    """
    keys = ("stack_id", "x", "y", "z")
    background, foreground = (
        centres(layers, shape, only=value).orderBy(uniform(seed, "balance", *keys), *keys).limit(n) for value in (BACKGROUND, FOREGROUND)
    )
    return background.union(foreground)


def exemplars(patches: DataFrame, seed: int, keys=("stack_id", "x", "y", "z")) -> DataFrame:
    """One patch per label, chosen by a seeded hash, without collecting any group."""
    cols = [c for c in patches.columns]
    picked = patches.groupBy("label").agg(
        F.min_by(F.struct(*cols), uniform(seed, "exemplar", *keys)).alias("p")
    )
    return picked.select(*[F.col(f"p.{c}").alias(c) for c in cols])


def previews(exemplar_rows: DataFrame, shape=(3, 3, 3)) -> DataFrame:
    """One grey image per layer c of each exemplar: X by Y bytes in raster order."""
    X, Y, Z = check_shape(shape)
    with_layer = exemplar_rows.withColumn("layer", F.explode(F.sequence(F.lit(0), F.lit(Z - 1))))
    values = F.expr(f"transform(sequence(0, {X * Y - 1}), k -> neighbours[((k % {X}) * {Y} + k div {X}) * {Z} + layer])")
    as_bytes = F.unhex(F.array_join(F.transform(values, lambda v: F.lpad(F.hex(v), 2, "0")), ""))
    suffix = F.when(F.col("label") == FOREGROUND, F.lit("output_image_fg.tiff")).otherwise(F.lit("output_image_bg.tiff"))
    return with_layer.select(
        F.concat(F.col("layer").cast("string"), suffix).alias("file_name"),
        "label",
        F.col("layer").cast("int").alias("layer"),
        F.lit(X).alias("width"),
        F.lit(Y).alias("height"),
        as_bytes.alias("pixels"),
    )


def _line_writer():
    """Turn Arrow batches of examples into lines, built in a closure so that executors receive it by value."""

    def write(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        for batch in batches:
            transforms, labels, patches = (batch.column(batch.schema.get_field_index(c)) for c in ("transform", "label", "neighbours"))
            coded = patches.flatten().dictionary_encode()  # so each distinct value is written as text only once
            texts = pa.ListArray.from_arrays(patches.offsets, coded.dictionary.cast(pa.string()).take(coded.indices))
            values = pc.binary_join(texts, ",")
            lines = pc.binary_join_element_wise('{"label":', labels.cast(pa.string()), ',"neighbours":[', values, "]}", "")
            yield pa.RecordBatch.from_arrays([transforms, lines], names=["transform", "line"])

    return write


def json_lines(examples: DataFrame) -> DataFrame:
    """``{"label":L,"neighbours":[...]}`` per example, kept beside its transform.

    A whole Arrow batch becomes text at once; the values are integers, so no escaping is needed.
    """
    return examples.select(F.col("transform").cast("int"), "label", "neighbours").mapInArrow(_line_writer(), LINE_SCHEMA)
