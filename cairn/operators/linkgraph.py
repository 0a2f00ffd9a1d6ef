"""Link graph from page records: vertices, edges and adjacency lists.

Skew: a few hundred popular pages receive a large share of all links. Every aggregation keyed
by link target (distinct vertices, in-degrees) is combined map-side first, so a hot target
costs one partial row per task; adjacency lists are grouped by source page, whose size is
bounded by one page's links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions.links import escape_ampersands, href_target, scope_hrefs
from cairn.session import state_folder
from cairn.sources.dump import is_article

EMPTY_NAMES = "array<string>"


def parse_links(records: DataFrame) -> DataFrame:
    """Add ``hrefs``: the in-scope hrefs of each record, NULL when its HTML is not well-formed."""
    return records.withColumn("hrefs", scope_hrefs(escape_ampersands(F.col("html"))))


def parse_articles(records: DataFrame) -> DataFrame:
    """Article records with their in-scope hrefs (``hrefs`` NULL when not well-formed)."""
    return parse_links(records.where(is_article(F.col("page"))))


def with_targets(parsed: DataFrame) -> DataFrame:
    """Well-formed records as ``(page, targets)``: linked page names in document order."""
    targets = F.filter(F.transform("hrefs", lambda h: href_target(h)), lambda t: t.isNotNull())
    return parsed.where(F.col("hrefs").isNotNull()).select("page", targets.alias("targets"))


def edges(records: DataFrame) -> DataFrame:
    """One ``(src, dst)`` row per link; repeats and self-links kept."""
    return records.select(F.col("page").alias("src"), F.explode("targets").alias("dst"))


def vertices(records: DataFrame) -> DataFrame:
    """Every parsed page and every link target, once."""
    names = records.select(F.col("page").alias("id")).union(edges(records).select(F.col("dst").alias("id")))
    return names.distinct()


def adjacency(records: DataFrame) -> DataFrame:
    """``(id, neighbors, out_degree)`` per vertex; neighbors sorted, repeats kept, self-links dropped."""
    links = edges(records).where(F.col("src") != F.col("dst"))
    out = links.groupBy(F.col("src").alias("id")).agg(
        F.sort_array(F.collect_list("dst")).alias("neighbors"), F.count("*").alias("out_degree")
    )
    return vertices(records).join(out, "id", "left").select(
        "id",
        F.coalesce("neighbors", F.array().cast(EMPTY_NAMES)).alias("neighbors"),
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
    )


def in_degrees(records: DataFrame) -> DataFrame:
    """``(id, in_degree)`` for every vertex, self-links excluded, repeats counted."""
    links = edges(records).where(F.col("src") != F.col("dst"))
    counts = links.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_degree"))
    return vertices(records).join(counts, "id", "left").select(
        "id", F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree")
    )


def classify(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every dump line with ``page``, ``hrefs`` and ``reason``, parsing each line once.

    ``reason`` is the first that applies of ``no_colon``, ``bad_name`` and ``not_well_formed``,
    NULL for a record the graph keeps. Only article records reach the XML parser.
    """
    line = F.col(line_col)
    colon = F.instr(line, ":")
    page = F.when(colon > 0, F.substring(line, F.lit(1), colon - 1))
    html = F.substring(line, colon + 1, F.length(line))
    early = F.when(colon == 0, F.lit("no_colon")).when(~is_article(page), F.lit("bad_name"))
    staged = lines.select(*lines.columns, page.alias("page"), html.alias("html"), early.alias("early"))
    parsed = staged.withColumn(
        "hrefs", scope_hrefs(F.when(F.col("early").isNull(), escape_ampersands(F.col("html"))))
    )
    reason = F.coalesce(F.col("early"), F.when(F.col("hrefs").isNull(), F.lit("not_well_formed")))
    return parsed.select(*lines.columns, "page", "hrefs", reason.alias("reason"))


def quarantine(classified: DataFrame) -> DataFrame:
    """Lines that give no record, with their reason."""
    return classified.where(F.col("reason").isNotNull()).drop("hrefs")


def clicks_to(links: DataFrame, goal: str) -> DataFrame:
    """``(id, clicks)`` for every page from which links ``(src, dst)`` lead to ``goal``.

    A breadth-first search against the links: each round finds the pages one click further away, saves
    them and goes on from these alone, until there are none.
    """
    spark = links.sparkSession
    links = links.select("src", "dst").distinct().checkpoint()
    state = state_folder(spark, "clicks")
    pages = spark.read.schema("id string, clicks int")
    found, clicks = spark.createDataFrame([(goal,)], "id string"), 0
    while True:
        found.write.parquet(f"{state}/clicks={clicks}")
        newest, reached = pages.parquet(f"{state}/clicks={clicks}"), pages.parquet(state)
        if newest.isEmpty():
            return reached
        clicks += 1
        found = (
            links.join(newest.select(F.col("id").alias("dst")), "dst", "left_semi")
            .select(F.col("src").alias("id")).distinct()
            .join(reached, "id", "left_anti")
        )
