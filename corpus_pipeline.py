"""Turn raw documents into sampled subword ids: five stages, each written before the next one reads it.

Each stage takes ``(spark, docs, folder)``, where ``folder`` also holds the table of labels, and works on
all documents that the stage before it kept. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import mixing, pieces, quality, queries, secrets, shingle_join
from cairn.session import read_table, state_folder


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    score = quality.quality_score(F.col("text"), queries.quality_model(spark, docs, folder))
    return docs.where(score >= queries.LEAST_QUALITY)


def different_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates.

    Ids may be null or repeat: a document is known by its id and text, and rows that repeat both count once.
    """
    keyed = docs.withColumn("__key", F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text"))
    rows = keyed.groupBy("__key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("times")).checkpoint()
    groups = shingle_join.jaccard_join(keyed, "__key").select("__key", "class_id").distinct().join(rows, "__key").checkpoint()
    first = groups.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__key"))["__key"].alias("first"))
    dropped = groups.select("__key").join(first, F.col("__key") == F.col("first"), "left_anti")
    kept = keyed.join(dropped, "__key", "left_anti")
    repeated = rows.where("times > 1").select("__key")
    if not repeated.isEmpty():
        once = kept.join(repeated, "__key", "left_semi").dropDuplicates(["__key"])
        kept = kept.join(repeated, "__key", "left_anti").unionByName(once)
    return kept.select(docs.columns)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cover passwords, keys and tokens, and count the characters anew."""
    detector = secrets.learned_detector(docs)
    clean = docs.withColumn("text", secrets.redacted(F.col("text"), detector))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def documents_in_order(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents out so that every source keeps to its flattened weight from the start."""
    return mixing.mixed(docs, mixing.flattened_weights(docs))


def documents_as_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the sampled subword ids that a model trains on."""
    return pieces.with_pieces(docs, queries.piece_model())


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", different_documents),
    ("secret scans", documents_without_secrets),
    ("mixing sources", documents_in_order),
    ("SentencePiece encoding", documents_as_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage's table lies in the checkpoint folder."""
    docs, state = read_table(spark, folder, "documents"), state_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{state}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
