"""The operators with production parameters over a folder of parquet tables: name(spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import (
    fill_middle, html_text, mixing, pieces, quality, repeats, secrets, shingle_join, token_alignment, toxicity, vector_dedup,
    vector_search,
)
from cairn.session import read_table

#: Texts with a lower quality score are rejected.
LEAST_QUALITY = 0.3
#: Texts with at least this score count as toxic.
LEAST_TOXICITY = 0.5


def piece_model() -> str:
    """The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_level_model() -> str:
    """The byte-level tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels are kept for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> dict:
    """Learn quality from the documents labelled good, without the held-out ones."""
    good = read_table(spark, folder, "labels").where("quality = 1").where(~held_out(F.col("doc_id")))
    return quality.fit_quality(docs.where(~held_out(F.col("doc_id"))), good)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document, to keep poor web text out of training data."""
    docs = read_table(spark, folder, "documents")
    score = quality.quality_score(F.col("text"), quality_model(spark, docs, folder))
    return docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= LEAST_QUALITY).cast("int")
    )


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled subword ids of every document, and whether they decode to exactly its text."""
    docs = read_table(spark, folder, "documents")
    coded = docs.select("doc_id", pieces.encode(spark, F.col("text"), F.col("doc_id"), piece_model()).alias("coded"))
    return coded.select("doc_id", "coded.pieces", F.size("coded.pieces").alias("n_pieces"), "coded.lossless")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, to inspect what lies close together."""
    return vector_search.nearest(read_table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate vectors, with the one of each group to keep."""
    return vector_dedup.cosine_groups(read_table(spark, folder, "embeddings"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their five-word runs, with the one of each group to keep."""
    return shingle_join.jaccard_join(read_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """A training order of all documents in which every source keeps to its flattened weight."""
    docs = read_table(spark, folder, "documents")
    return mixing.mixing_order(docs, mixing.flattened_weights(docs))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in every document, as counts, places and a digest of the fixed patterns' finds."""
    docs = read_table(spark, folder, "documents")
    detector = secrets.learned_detector(docs)
    found = docs.select("doc_id", secrets.secret_spans(F.col("text"), detector).alias("found"))
    fixed = F.filter("found", lambda s: s["kind"] != "token")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    text = html_text.main_text(read_table(spark, folder, "pages"))
    return text.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated strings of 400 bytes takes from every document, with a digest of the rest."""
    done = repeats.remove_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return done.select(
        "doc_id",
        (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def middle_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, as sizes and digests of the output and of the text restored from it."""
    docs = read_table(spark, folder, "documents")
    done = docs.select("doc_id", fill_middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("f"))
    return done.select(
        "doc_id", "f.n", "f.form", "f.prefix_chars", "f.middle_chars",
        F.sha2("f.output", 256).alias("output_sha256"),
        F.sha2(fill_middle.original_text(F.col("f.output"), F.col("f.form")), 256).alias("restored_sha256"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document, to move a model from one to the other."""
    return token_alignment.align_documents(read_table(spark, folder, "documents"), byte_level_model(), piece_model())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the toxicity of every document, to keep insults out of training data."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    score = toxicity.toxicity_score(F.col("text"), model)
    return docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= LEAST_TOXICITY).cast("int")
    )
