"""Questions about the classes themselves: spellings, settled labels, drift."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispersa.session import reliable_checkpoint


def same_spelling(labels: pd.Series) -> pd.Series:
    """Labels without outer white space, in lower case, composed to NFC."""
    return pd.Series([None if s is None else unicodedata.normalize("NFC", s.strip().lower()) for s in labels], dtype=object)


def merge_spellings(records: DataFrame, label: str = "label") -> DataFrame:
    """``label, n, class_name, class_n``: each spelling that occurs, and the
    most frequent spelling of its class (ties to the lowest).

    Rows are counted per spelling first, so the rest works on one row for each.
    The null label is a class of its own.
    """
    spellings = records.groupBy(F.col(label).alias("label")).agg(F.count("*").alias("n")).withColumn(
        "class", F.pandas_udf(same_spelling, "string")("label"))
    classes = spellings.groupBy("class").agg(
        F.min(F.struct((-F.col("n")).alias("most"), "label")).alias("top"), F.sum("n").alias("class_n"))
    return spellings.join(classes.withColumnRenamed("class", "of"), F.col("class").eqNullSafe(F.col("of"))).select(
        "label", "n", F.col("top.label").alias("class_name"), "class_n")


def label_pairs(records: DataFrame, id_col: str = "record_id", label: str = "label", time_col: str = "loaded_at") -> DataFrame:
    """``id, label, n, latest``: rows of each id with each label, and when the last of them was loaded."""
    return records.groupBy(F.col(id_col).alias("id"), F.col(label).alias("label")).agg(
        F.count("*").alias("n"), F.max(time_col).alias("latest"))


def settled_labels(pairs: DataFrame) -> DataFrame:
    """``id, settled``: the label of each id that was loaded last (ties to the
    lowest), null if it never had one.  ``pairs`` comes from :func:`label_pairs`."""
    order = F.struct((-F.unix_micros("latest")).alias("newest"), "label")
    return pairs.groupBy("id").agg(F.min(F.when(F.col("label").isNotNull(), order)).alias("best")).select(
        "id", F.col("best.label").alias("settled"))


def settled_counts(pairs: DataFrame, settled: DataFrame) -> DataFrame:
    """``label, n_records, n_overruled`` for each label that occurs: ids that
    settled on it, and rows with it whose id settled on another."""
    # an id's settled label is always among its own, except that null may stand for it
    known = pairs.join(settled, "id").withColumn("same", F.col("label").eqNullSafe(F.col("settled")))
    return known.groupBy("label").agg(
        F.count(F.when(F.col("same"), 1)).alias("n_records"),
        F.sum(F.when(F.col("same"), 0).otherwise(F.col("n"))).alias("n_overruled"))


def source_drift(records: DataFrame, source: str = "source", label: str = "label") -> DataFrame:
    """``source, n_rows, drift``: how far the class mix of each source is from
    the overall mix, as half the summed differences of shares (0 to 1)."""
    counts = reliable_checkpoint(
        records.groupBy(F.col(source).alias("source"), F.col(label).alias("label")).agg(F.count("*").alias("n")))
    rows = F.lit(counts.agg(F.sum("n")).first()[0] or 0)
    totals = counts.groupBy(F.col("label").alias("of")).agg(F.sum("n").alias("overall"))
    sources = counts.groupBy("source").agg(F.sum("n").alias("n_rows"))
    shares = counts.join(totals, F.col("label").eqNullSafe(F.col("of"))).join(sources, "source")
    # labels that a source lacks differ by their whole overall share
    return shares.groupBy("source", "n_rows").agg(
        F.sum(F.abs(F.col("n") / F.col("n_rows") - F.col("overall") / rows)).alias("differences"),
        F.sum("overall").alias("covered")).select(
        "source", "n_rows", ((F.col("differences") + (rows - F.col("covered")) / rows) / 2).alias("drift"))
