"""The operators of this package over a folder of tables.

Each function takes ``(spark, folder)``.  Tokenizer files are looked up in the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispersa.llm import (
    clustering, language, line_quality, near_duplicates, nearest, packing, pieces, repeated_spans, sharding, token_counts, toxicity,
    url_filter, whitening,
)
from dispersa.llm.text import small_batches
from dispersa.tables import load

#: Whole sections of the web that are allowed or blocked whatever the address says.
SECTION_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"),
                 ("net/fr/", "block"))
SHARDS = 24


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, to budget training and find texts over the context length."""
    return token_counts.count_tokens(load(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled
    ones; the rest is held out to measure accuracy."""
    docs = load(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.fit(docs, learn_from=~held_out)
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which web pages to fetch or drop, by their addresses alone."""
    return url_filter.filter_urls(load(spark, folder, "pages"), SECTION_RULES)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that an earlier document has."""
    found = repeated_spans.remove_repeats(load(spark, folder, "documents"))
    return found.select("row.doc_id", "row.text", "n_removed")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    small_batches(spark)
    model = tokenizer("piece_bpe_32k.model")
    docs = load(spark, folder, "documents").select("doc_id", "text")
    encoded = docs.withColumn("ids", pieces.encode(F.col("text"), model))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                          F.col("text").eqNullSafe(pieces.decode(F.col("ids"), model)).alias("round_trip"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, with the one of each that stays."""
    return near_duplicates.group_duplicates(load(spark, folder, "documents")).drop("text_hash")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is worth keeping."""
    return line_quality.judge(load(spark, folder, "documents")).drop("text_hash", "boilerplate")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens go when training sequences are packed."""
    return packing.pack(load(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), with_ids=False)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return nearest.nearest(load(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, and its shard once one more is added."""
    tree = sharding.regular_tree(SHARDS)
    return sharding.assign_shards(load(spark, folder, "documents"), tree, sharding.add_shards(tree))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of the embeddings, to balance topics or to search one cluster only."""
    return clustering.cluster_vectors(load(spark, folder, "embeddings"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings' coordinates on their 16 main components, a row for each, so that distances weigh all directions alike."""
    found = whitening.whiten(load(spark, folder, "embeddings"))
    return found.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.col("explained")[F.col("place")].alias("explained"), "identity_error")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the
    labelled ones; the rest is held out to measure accuracy."""
    docs = load(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit(docs, load(spark, folder, "labels"), learn_from=~held_out)
    return toxicity.mark_toxic(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
