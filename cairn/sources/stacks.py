"""Pages of 3-D image stacks: validation and pairing of brightness and distance layers.

A stack has an ``image`` (brightness) and a ``dist`` (distance) file with one page per layer
z; a page holds one unsigned byte per pixel, pixel (x, y) at ``y*width + x``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def page_metadata(pages: DataFrame) -> DataFrame:
    """Distinct pages described by their shape, byte length and digest, without the bytes.

    Exact copies collapse into one row; two different pages for one layer stay two rows.
    """
    return pages.select(
        "stack_id", "kind", "page", "pages", "width", "height", "file_name",
        F.octet_length("pixels").alias("nbytes"),
        F.xxhash64("pixels").alias("digest"),
    ).distinct()


def validate(pages: DataFrame) -> DataFrame:
    """One row per stack: ``stack_id, width, height, depth, valid, reason``.

    Checks in order: both files present (``missing_file``); one page count d >= 1, one width
    and one height (``shape_mismatch``); exactly one page per layer 0..d-1 in each file
    (``missing_page``); every page holds width*height bytes (``bad_page_length``).
    """
    meta = page_metadata(pages)
    image = F.col("kind") == "image"
    dist = F.col("kind") == "dist"
    stats = meta.groupBy("stack_id").agg(
        F.count_if(image).alias("image_rows"),
        F.count_if(dist).alias("dist_rows"),
        F.count_distinct("pages").alias("n_depths"),
        F.count_distinct("width").alias("n_widths"),
        F.count_distinct("height").alias("n_heights"),
        F.min("pages").alias("d"),
        F.count_distinct(F.when(image, F.col("page"))).alias("image_pages"),
        F.count_distinct(F.when(dist, F.col("page"))).alias("dist_pages"),
        F.min("page").alias("min_page"),
        F.max("page").alias("max_page"),
        F.count_if(F.col("nbytes") != F.col("width") * F.col("height")).alias("bad_lengths"),
        F.count_distinct(F.when(image, F.col("width"))).alias("image_widths"),
        F.count_distinct(F.when(image, F.col("height"))).alias("image_heights"),
        F.count_distinct(F.when(image, F.col("pages"))).alias("image_depths"),
        F.min(F.when(image, F.col("width"))).alias("image_width"),
        F.min(F.when(image, F.col("height"))).alias("image_height"),
        F.min(F.when(image, F.col("pages"))).alias("image_depth"),
    )
    d = F.col("d")
    pages_ok = (
        (F.col("image_rows") == d) & (F.col("dist_rows") == d)
        & (F.col("image_pages") == d) & (F.col("dist_pages") == d)
        & (F.col("min_page") == 0) & (F.col("max_page") == d - 1)
    )
    reason = (
        F.when((F.col("image_rows") == 0) | (F.col("dist_rows") == 0), F.lit("missing_file"))
        .when(
            (F.col("n_depths") != 1) | (F.col("n_widths") != 1) | (F.col("n_heights") != 1) | (d < 1),
            F.lit("shape_mismatch"),
        )
        .when(~pages_ok, F.lit("missing_page"))
        .when(F.col("bad_lengths") > 0, F.lit("bad_page_length"))
    )
    return stats.select(
        "stack_id",
        F.when(F.col("image_widths") == 1, F.col("image_width")).alias("width"),
        F.when(F.col("image_heights") == 1, F.col("image_height")).alias("height"),
        F.when(F.col("image_depths") == 1, F.col("image_depth")).alias("depth"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def layers(pages: DataFrame, validation: DataFrame | None = None) -> DataFrame:
    """Brightness and distance pages of valid stacks paired per layer.

    Columns ``stack_id, z, width, height, depth, image, dist`` (bytes). Exact copies of a
    page count once. One shuffle brings the two pages of a layer together.
    """
    checked = validation if validation is not None else validate(pages)
    valid = checked.where("valid").select("stack_id")
    kept = pages.join(valid, "stack_id", "left_semi")
    return kept.groupBy("stack_id", F.col("page").alias("z")).agg(
        F.first("width").alias("width"),
        F.first("height").alias("height"),
        F.first("pages").alias("depth"),
        F.first(F.when(F.col("kind") == "image", F.col("pixels")), ignorenulls=True).alias("image"),
        F.first(F.when(F.col("kind") == "dist", F.col("pixels")), ignorenulls=True).alias("dist"),
    )
