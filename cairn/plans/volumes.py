"""Training-data jobs over 3-D image stacks (table ``stack_pages``: one row per decoded page)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import segments, shapes
from cairn.operators import volumes as vol
from cairn.session import read_table, state_folder
from cairn.sources import stacks
from cairn.sources.tiff import decode_contents, write_images, write_stacks

TRAINING_SHAPE = (21, 21, 7)
DEFAULT_SEED = 1234
PATCH_COLUMNS = ["stack_id", "x", "y", "z", "label", "neighbours"]


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stack_pages")


def _layers(spark: SparkSession, folder: str) -> DataFrame:
    return stacks.layers(_pages(spark, folder))


def stack_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per stack: shape, whether it is valid and the first failing check."""
    return stacks.validate(_pages(spark, folder))


def voxels(spark: SparkSession, folder: str) -> DataFrame:
    """One row per voxel of every valid stack with its brightness and distance."""
    return vol.voxels(_layers(spark, folder))


def voxel_labels(spark: SparkSession, folder: str, signed_bytes: bool = False) -> DataFrame:
    """Foreground (1), background (0) or unknown (-1) for every voxel of the valid stacks."""
    return voxels(spark, folder).select(
        "stack_id", "x", "y", "z", vol.label(F.col("distance"), signed_bytes).alias("label")
    )


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Voxels per stack and label."""
    return vol.label_counts(_layers(spark, folder))


def patch_centres(spark: SparkSession, folder: str, shape=(3, 3, 3)) -> DataFrame:
    """Voxels with a known label and a whole neighbourhood inside the volume."""
    return vol.centres(_layers(spark, folder), shape).drop("width")


def extract_patches(spark: SparkSession, folder: str, shape=(3, 3, 3)) -> DataFrame:
    """The brightness neighbourhood of every patch centre, labelled by its distance class."""
    return vol.extract_all(_layers(spark, folder), shape)


def augment_patches(spark: SparkSession, folder: str, shape=(3, 3, 3)) -> DataFrame:
    """Eight augmented rows per patch."""
    return vol.augment(extract_patches(spark, folder, shape), shape).select(
        "stack_id", "x", "y", "z", "transform", "label", "neighbours"
    )


def sampled_patches(
    layers: DataFrame, shape, fraction: float = 0.1, n: int = 12500, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample centres first, then cut only their patches: the same rows as cutting all
    patches and sampling them, at a tenth of the work or less."""
    picked = vol.sample_centres(layers, shape, fraction, n, seed)
    return vol.extract(layers, picked, shape, max_requests=n)


def sample_patches(
    spark: SparkSession, folder: str, shape=(3, 3, 3), fraction: float = 0.1, n: int = 12500, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Repeatable random sample: each patch with probability ``fraction``, then at most n."""
    return sampled_patches(_layers(spark, folder).checkpoint(), shape, fraction, n, seed)


def patch_exemplars(
    spark: SparkSession, folder: str, shape=(3, 3, 3), seed: int = DEFAULT_SEED
) -> DataFrame:
    """One sampled foreground and one sampled background patch."""
    return vol.exemplars(sample_patches(spark, folder, shape, seed=seed), seed).select(*PATCH_COLUMNS)


def patch_previews(spark: SparkSession, folder: str, shape=(3, 3, 3), seed: int = DEFAULT_SEED) -> DataFrame:
    """Grey preview images, one per layer, of the two exemplar patches."""
    return vol.previews(patch_exemplars(spark, folder, shape, seed), shape)


def training_set(
    spark: SparkSession, folder: str, shape=TRAINING_SHAPE, fraction: float = 0.1, n: int = 12500, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sampled, eight-fold augmented, labelled brightness neighbourhoods."""
    sampled = sample_patches(spark, folder, shape, fraction, n, seed)
    return vol.augment(sampled, shape).select("transform", "label", "neighbours")


def augmented_class_balance(spark: SparkSession, folder: str, shape=(3, 3, 3)) -> DataFrame:
    """Training examples per transform and label, counted over the augmented patches themselves."""
    return (
        vol.augment(extract_patches(spark, folder, shape), shape, columns=["transform", "label"])
        .groupBy("transform", "label")
        .agg(F.count("*").alias("examples"))
        .select(F.col("transform").cast("int"), "label", "examples")
    )


def _decoded(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """Pages of all usable files of ``tiff_files``; the others are listed under the job's state folder."""
    files = read_table(spark, folder, "tiff_files")
    found = decode_contents(files.select(F.col("file_name").alias("path"), "content")).withColumnRenamed("pages", "held")
    wrong = F.when(F.col("held") != F.col("pages"), F.concat_ws(" ", "held", F.lit("pages, expected"), "pages"))
    checked = found.join(files.select("file_name", "pages"), "file_name").withColumn("error", F.coalesce("error", wrong))
    checked = checked.drop("held").checkpoint()
    rejected = checked.where("error IS NOT NULL").select("file_name", "error").distinct()
    rejected.write.parquet(f"{state_folder(spark, job)}/rejected")
    return checked.where("error IS NULL").select(
        "file_name", "stack_id", "kind", "page", "pages", "width", "height", "pixels"
    )


def stack_pages_from_tiff(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page of every complete and readable TIFF file; the rejected ones are recorded with the reason."""
    return _decoded(spark, folder, "stack_pages_from_tiff")


def training_set_from_tiff(
    spark: SparkSession, folder: str, shape=TRAINING_SHAPE, fraction: float = 0.1, n: int = 12500, seed: int = DEFAULT_SEED
) -> DataFrame:
    """The training set of the delivered TIFF files: decoded, validated, sampled, augmented and written by transform.

    Runs ``run_training_set`` under the job's state folder and reads its examples back.
    """
    out = state_folder(spark, "training_set_from_tiff")
    pages = _decoded(spark, folder, "training_set_from_tiff")
    run_training_set(spark, pages, f"{out}/examples", f"{out}/previews", f"{out}/rejected_stacks", shape, fraction, n, seed)
    lines = spark.read.schema("value string, transform int").text(f"{out}/examples")
    example = F.from_json("value", "label int, neighbours array<smallint>")
    return lines.select("transform", example.alias("e")).select("transform", "e.label", "e.neighbours")


def examples_json(spark: SparkSession, folder: str, shape=(3, 3, 3)) -> DataFrame:
    """Augmented examples as JSON lines beside their transform."""
    return vol.augment(extract_patches(spark, folder, shape), shape, as_lines=True)


def patch_classifier(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Logistic regression on the 3x3x3 training set, scoring every patch centre.

    Features are the 27 brightness values only. The fitted model is saved under the
    checkpoint root and read back for scoring.
    """
    from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
    from pyspark.ml.functions import array_to_vector, vector_to_array

    shape = (3, 3, 3)
    layers = _layers(spark, folder).checkpoint()
    train = vol.augment(sampled_patches(layers, shape, seed=seed), shape).select(
        F.col("label").cast("double").alias("label"),
        array_to_vector(F.col("neighbours").cast("array<double>")).alias("features"),
    )
    train = train.cache()
    model = LogisticRegression(maxIter=30, regParam=1e-4).fit(train)
    train.unpersist()
    path = f"{state_folder(spark, 'patch_classifier')}/model"
    model.write().overwrite().save(path)
    # score with the saved model: it carries no training summary, which would tie the model
    # (and every task that uses it) to the driver's session
    model = LogisticRegressionModel.load(path)
    patches = vol.extract_all(layers, shape).withColumn(
        "features", array_to_vector(F.col("neighbours").cast("array<double>"))
    )
    scored = model.transform(patches)
    p = vector_to_array("probability")[1]
    return scored.select(
        "stack_id", "x", "y", "z", "label",
        p.alias("p_foreground"),
        F.when(p >= 0.5, F.lit(1)).otherwise(F.lit(0)).alias("predicted"),
    )


def run_training_set(
    spark: SparkSession,
    pages: DataFrame,
    output: str,
    previews_out: str,
    rejected_out: str,
    shape=TRAINING_SHAPE,
    fraction: float = 0.1,
    n: int = 12500,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Whole training-data job over decoded stack pages.

    Writes rejected stacks with their reason, the examples as JSON lines in one folder per
    transform, and layer previews of one foreground and one background patch. Returns the
    validation table.
    """
    validation = stacks.validate(pages).checkpoint()
    validation.where(~F.col("valid")).write.mode("overwrite").parquet(rejected_out)
    layers = stacks.layers(pages, validation).checkpoint()
    sampled = sampled_patches(layers, shape, fraction, n, seed).checkpoint()
    vol.augment(sampled, shape, as_lines=True).write.mode("overwrite").partitionBy("transform").text(output)
    write_images(vol.previews(vol.exemplars(sampled, seed), shape), previews_out)
    return validation


# -- objects, distances and balanced samples ---------------------------------------------------


def _with_mask(layers: DataFrame, nearest: int) -> DataFrame:
    """Add ``mask``, a byte per voxel that is 1 where its distance is ``nearest`` at most."""

    @F.pandas_udf("binary")
    def mask(dist: pd.Series) -> pd.Series:
        return dist.map(lambda p: (np.frombuffer(p, np.uint8) <= nearest).tobytes())

    return layers.withColumn("mask", mask("dist"))


def stack_objects(spark: SparkSession, folder: str) -> DataFrame:
    """The separate foreground objects of every valid stack: where each one lies, how large and how bright it is."""
    return shapes.objects(_with_mask(_layers(spark, folder), vol.FOREGROUND_DISTANCE))


def distance_stacks(spark: SparkSession, folder: str) -> DataFrame:
    """Distance images made from the masks of all valid stacks, each also written as one TIFF file ``<stack_id>_dist.tiff``."""
    out = state_folder(spark, "distance_stacks")
    shapes.distances(_with_mask(_layers(spark, folder), 0)).write.parquet(f"{out}/pages")
    pages = spark.read.parquet(f"{out}/pages")
    write_stacks(pages.withColumn("kind", F.lit("dist")), f"{out}/files")
    return pages


def balanced_patches(spark: SparkSession, folder: str, shape=TRAINING_SHAPE, n: int = 6250, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` random foreground and ``n`` random background patches, or all of a label that has fewer."""
    layers = _layers(spark, folder).checkpoint()
    picked = vol.sample_per_label(layers, shape, n, seed).checkpoint()
    return vol.extract(layers, picked, shape, max_requests=2 * n)


def segment_stacks(spark: SparkSession, folder: str) -> DataFrame:
    """Foreground masks of all newly delivered image files, learned from the labelled stacks.

    Only the brightness of the new stacks is used. The model is saved under the job's state folder, and so is the list
    of rejected files with the reason.
    """
    path = f"{state_folder(spark, 'segment_stacks')}/model"
    segments.learn(_layers(spark, folder)).write.parquet(path)
    images = _decoded(spark, folder, "segment_stacks").where("kind = 'image'")
    mask = segments.marked(spark.read.parquet(path), "pixels", "width", "height")
    return images.select("stack_id", "page", "width", "height", mask.alias("mask"))


# -- reference SQL (DuckDB) --------------------------------------------------------------------

STACK_VALIDATION_SQL = """
WITH m AS (
  SELECT DISTINCT stack_id, kind, page, pages, width, height, file_name, octet_length(pixels) AS nbytes, md5(pixels) AS digest
  FROM stack_pages
), s AS (
  SELECT stack_id,
    count(*) FILTER (WHERE kind = 'image') AS image_rows, count(*) FILTER (WHERE kind = 'dist') AS dist_rows,
    count(DISTINCT pages) AS nd, count(DISTINCT width) AS nw, count(DISTINCT height) AS nh, min(pages) AS d,
    count(DISTINCT page) FILTER (WHERE kind = 'image') AS ip, count(DISTINCT page) FILTER (WHERE kind = 'dist') AS dp,
    min(page) AS lo, max(page) AS hi,
    count(*) FILTER (WHERE nbytes <> width * height) AS bad,
    count(DISTINCT width) FILTER (WHERE kind = 'image') AS iw, count(DISTINCT height) FILTER (WHERE kind = 'image') AS ih,
    count(DISTINCT pages) FILTER (WHERE kind = 'image') AS id,
    min(width) FILTER (WHERE kind = 'image') AS w, min(height) FILTER (WHERE kind = 'image') AS h,
    min(pages) FILTER (WHERE kind = 'image') AS dd
  FROM m GROUP BY stack_id
), r AS (
  SELECT *, CASE
    WHEN image_rows = 0 OR dist_rows = 0 THEN 'missing_file'
    WHEN nd <> 1 OR nw <> 1 OR nh <> 1 OR d < 1 THEN 'shape_mismatch'
    WHEN NOT (image_rows = d AND dist_rows = d AND ip = d AND dp = d AND lo = 0 AND hi = d - 1) THEN 'missing_page'
    WHEN bad > 0 THEN 'bad_page_length' END AS reason
  FROM s
)
SELECT stack_id, CASE WHEN iw = 1 THEN w END AS width, CASE WHEN ih = 1 THEN h END AS height,
       CASE WHEN id = 1 THEN dd END AS depth, reason IS NULL AS valid, reason
FROM r
"""
