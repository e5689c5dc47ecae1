"""Quality rules for documents, with boilerplate lines found across the corpus.

A line that many different documents of one host carry is boilerplate: a
licence notice, a menu, a call to subscribe.  Such lines stay in the first
document that has them and are removed from the others.  A document that loses
most of its words with them is rejected, as are documents that fail the rules
on their own text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispersa.llm.text import WordHashes, attach, column, replaced, small_batches, window_hashes
from dispersa.session import reliable_checkpoint

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"


def line_hash(line: bytes) -> int:
    """Hash of a line without regard to case, spacing and the digits in it."""
    line = b" ".join(line.lower().split()).translate(bytes.maketrans(b"123456789", b"000000000"))
    return xxhash.xxh3_64_intdigest(line) - (1 << 63)


def measure(text: str, hashes: WordHashes) -> tuple:
    """Words, their characters, symbols, repeated lines and words in repeated
    three-word windows; then the different lines with their words."""
    data = text.encode()
    words = data.split()
    windows = window_hashes(hashes.of(words), 3)
    _, group, size = np.unique(windows, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    for k in range(3 if len(windows) else 0):
        covered[k:k + len(windows)] |= size[group] > 1
    lines = [line for line in data.split(b"\n") if line.strip()]
    line_words: dict[int, int] = {}
    for line in lines:
        h = line_hash(line)
        line_words[h] = line_words.get(h, 0) + len(line.split())
    return (len(words), len(text) - len(data) + len(data.translate(None, SPACES)), len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), int(covered.sum()), list(line_words), list(line_words.values()))


FACTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
         "lines array<long>, line_words array<long>")


def measured(texts: pd.Series) -> pd.DataFrame:
    hashes = WordHashes()
    return pd.DataFrame([measure(t, hashes) for t in texts], columns=[fact.split()[0] for fact in FACTS.split(", ")])


def judge(docs: DataFrame, max_documents: int = 20, max_share: float = 0.005, min_left: float = 0.5,
          host_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure every whole text and decide which documents to keep.

    A line is boilerplate if more than ``max_documents`` different texts of its
    host have it, and more than ``max_share`` of them: in a large host, many
    texts share ordinary short lines.  Exact copies count once.  The document with the smallest id
    keeps the line, so that of many copies with small edits one stays whole;
    documents that fail on their own text are passed over.  A document is kept
    if it has 50 words or more, at most half of them in repeated three-word
    windows, and at least ``min_left`` of them outside the boilerplate lines
    that it loses.

    Returns a row for each row of ``docs``: ``doc_id``, ``text_hash``,
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and ``boilerplate`` (hashes
    of the boilerplate lines that it loses).  A null text has no words; null
    hosts are one host.  Rows that repeat an id are one document, and so are
    rows without id, which come last.
    """
    small_batches(docs.sparkSession)
    text = column(text_col)
    facts = reliable_checkpoint(docs.select(
        column(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
        F.coalesce(column(host_col).cast("string"), F.lit("")).alias("host"), F.pandas_udf(measured, FACTS)(F.coalesce(text, F.lit(""))).alias("facts"),
    ).select("doc_id", "text_hash", "host", "facts.*")).withColumn("row", F.monotonically_increasing_id())
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    lines = facts.select("row", "doc_id", "host", "text_hash", F.when(~failed, F.col("doc_id")).alias("sound_id"),
                         F.explode(F.arrays_zip("lines", "line_words")).alias("line")).select(
        "row", "doc_id", "host", "text_hash", "sound_id", F.col("line.lines").alias("line"), F.col("line.line_words").alias("words"))
    large = (facts.select("host", "text_hash").distinct().groupBy("host").agg((max_share * F.count("*")).alias("limit"))
             .where(F.col("limit") > max_documents))
    frequent = (lines.groupBy("host", "line", "text_hash").agg(F.min("sound_id").alias("first")).groupBy("host", "line")
                .agg(F.count("*").alias("documents"), F.min("first").alias("first"))
                .where(F.col("documents") > max_documents).join(large, "host", "left")
                .where(F.col("documents") > F.coalesce("limit", F.lit(0))).select("host", "line", "first"))
    lost = lines.join(reliable_checkpoint(frequent), ["host", "line"]).where(~F.col("doc_id").eqNullSafe(F.col("first"))).groupBy("row").agg(
        F.sum("words").alias("lost"), F.collect_list("line").alias("boilerplate"))
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    return facts.join(lost, "row", "left").select(
        "doc_id", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (left >= min_left * F.col("n_words"))).alias("kept"),
        F.coalesce("boilerplate", F.array().cast("array<long>")).alias("boilerplate"))


def without_lines(texts: pd.Series, boilerplate: pd.Series) -> pd.Series:
    """The texts without the lines whose hashes are listed."""
    return pd.Series([
        text if text is None or not len(gone) else "\n".join(
            line for line in text.split("\n") if line_hash(line.encode()) not in gone)
        for text, gone in ((t, set(b)) for t, b in zip(texts, boilerplate, strict=True))], dtype=object)


def clean(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **rules) -> DataFrame:
    """The documents that pass ``judge``, without their boilerplate lines and
    with the columns of ``docs``; an ``n_chars`` column follows the new text."""
    verdicts = judge(docs, id_col=id_col, text_col=text_col, **rules).where("kept").groupBy("doc_id", "text_hash").agg(
        F.first("boilerplate").alias("boilerplate"))
    kept = attach(docs, verdicts, id_col, text_col, "inner").withColumn(
        "text", F.pandas_udf(without_lines, "string")(F.col("row").getField(text_col), F.col("boilerplate")))
    return kept.select(*replaced(docs.columns, {text_col: F.col("text"), "n_chars": F.length("text").cast("long")}))
