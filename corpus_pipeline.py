"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the
one before kept.  Between stages the documents are written as Parquet and read
again, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dispersa.llm import language, line_quality, near_duplicates, packing, repeated_spans
from dispersa.session import work_dir
from dispersa.tables import load


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop poor documents, and boilerplate lines from the others."""
    return line_quality.clean(docs)


def language_identification(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are in one of the labelled languages."""
    return language.keep_identified(docs, language.fit(docs))


def near_deduplication(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: 0.8 or more of their five-word shingles in common."""
    return near_duplicates.drop_duplicates(docs, percent=80)


def substring_deduplication(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document has, and documents that consist of nothing else."""
    left = repeated_spans.remove_repeats(docs)
    return left.where("n_removed = 0 or row.text rlike '\\\\S'").select("row.*")


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents' tokens into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("language identification", language_identification),
    ("near-duplicate removal", near_deduplication),
    ("repeated-passage removal", substring_deduplication),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the ``documents`` of a folder; returns the packed sequences."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
