"""Connected components of a link table, as repeated joins and minimum aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component``: for each end of a link ``a, b``, the smallest id that links reach.

    Each round passes the smallest known label along the links and then replaces a label by its
    own label, which halves long chains. Rounds end when no label changes. Hubs are combined
    map-side; the label tables lie in the checkpoint folder, so lost executors cost no round.
    Null ends are ignored; an empty table gives an empty result.
    """
    both = (
        links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l"))
        .select("l.a", "l.b")
        .where("a IS NOT NULL AND b IS NOT NULL")
        .distinct()
        .checkpoint()
    )
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("label")).checkpoint()
    while True:
        heard = both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("label").alias("heard"))
        nearer = labels.join(heard, labels.id == heard.a).select(
            "id", F.least("label", "heard").alias("next"), F.col("label").alias("old")
        )
        known = labels.select(F.col("id").alias("next"), F.col("label").alias("further"))
        moved = nearer.join(known, "next").select("id", F.least("next", "further").alias("label"), "old").checkpoint()
        labels = moved.select("id", "label")
        if moved.where("label <> old").isEmpty():
            return labels.withColumnRenamed("label", "component")
