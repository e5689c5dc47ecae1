"""Removing passages that occur again in other documents, or in the same one.

Texts are cut into sentences.  Every run of consecutive sentences that
together have enough words is hashed, and the hashes are matched across the
corpus.  The first occurrence of a run stays; sentences that any later
occurrence covers go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispersa.llm.text import chunks, column, replaced, small_batches, written
from dispersa.session import reliable_checkpoint

#: A sentence with the white space after it.
SENTENCE = re.compile(r"[^\n]*?(?:[.!?…]['\")\]]*\s+|[。！？]\s*|\n\s*|$)", re.S)
#: Sentences with more spaces are cut further, after one word in four.  The
#: word decides, so a passage inside a long sentence has the same cuts wherever
#: it stands.
LONG_SENTENCE = 20
#: Characters of scripts that put no spaces between words: Thai to Burmese, Khmer, kana and Chinese;
#: with the punctuation after them.
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
                      "[\u3001-\u303f\uff01-\uff0f\uff1a-\uff1f]*")


@lru_cache(maxsize=50_000)
def ends_phrase(word: str) -> bool:
    return xxhash.xxh3_64_intdigest(word) % 4 == 0


def phrases(sentence: str) -> list[str]:
    words = [f"{w} " for w in sentence.split(" ")]
    words[-1] = words[-1][:-1]
    cuts = [0, *(i for i, w in enumerate(words, 1) if ends_phrase(w)), len(words)]
    return ["".join(words[a:b]) for a, b in pairwise(cuts) if a < b]


def sentences(text: str) -> list[str]:
    """The text in pieces that add up to it."""
    out = []
    for sentence in SENTENCE.findall(text):
        if sentence.count(" ") > LONG_SENTENCE:
            out += filter(None, phrases(sentence))
        elif sentence:
            out.append(sentence)
    return out


def count_words(words: list[str]) -> int:
    """Number of words, where each character of an unspaced script is one."""
    text = " ".join(words)
    if text.isascii() or not UNSPACED.search(text):
        return len(words)
    return len(UNSPACED.findall(text)) + len(UNSPACED.sub(" ", text).split())


def runs(parts: list[str], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first sentence and end of each shortest run of two sentences or
    more, or one long one, that has min_words words."""
    words = [p.split() for p in parts]
    hashes = np.array([xxhash.xxh3_64_intdigest(" ".join(w)) for w in words], "<u8").tobytes()
    total = np.cumsum([0, *map(count_words, words)])
    ends = np.searchsorted(total, total[:-1] + min_words)
    starts = np.flatnonzero((ends <= len(parts)) & (np.diff(total) > 0))
    found = [xxhash.xxh3_64_intdigest(hashes[8 * a:8 * b]) - (1 << 63) for a, b in zip(starts, ends[starts], strict=True)]
    return np.array(found, np.int64), starts, ends[starts]


def remove_spans(text: str, repeated: np.ndarray, min_words: int) -> tuple[str, int]:
    """The text without the sentences of runs that are listed or that it had
    before, and how many sentences went."""
    parts = sentences(text)
    found, starts, ends = runs(parts, min_words)
    again = np.ones(len(found), bool)
    again[np.unique(found, return_index=True)[1]] = False
    again |= np.isin(found, repeated)
    edges = np.zeros(len(parts) + 1, int)
    np.add.at(edges, starts[again], 1)
    np.add.at(edges, ends[again], -1)
    gone = np.cumsum(edges)[:-1] > 0
    return "".join(p for p, g in zip(parts, gone, strict=True) if not g) if gone.any() else text, int(gone.sum())


def remove_repeats(docs: DataFrame, min_words: int = 25, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove sentences in every repeated run but the first.

    The first occurrence is the one in the document with the smallest id, and
    the earliest there.  Returns struct ``row`` with the columns of ``docs``
    (an ``n_chars`` column follows the new text) and ``n_removed``, the number
    of sentences that went.  Null and empty texts stay as they are, and so do
    documents without id.  Rows that repeat an id are one document, whose
    first occurrences stay in all of them.
    """
    small_batches(docs.sparkSession)

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [np.unique(runs(sentences(t), min_words)[0], return_counts=True) for t in frame["text"]]
            yield pd.DataFrame({
                "run": np.concatenate([np.empty(0, np.int64), *(f for f, _ in found)]),
                "doc_id": np.repeat(frame["doc_id"].to_numpy(), [len(f) for f, _ in found]),
                "again": np.concatenate([np.empty(0, np.int64), *(n for _, n in found)]) > 1})

    texts = docs.select(column(id_col).cast("long").alias("doc_id"), column(text_col).alias("text")).dropna()
    spans = written(texts.mapInPandas(hashed, "run long, doc_id long, again boolean"), "sentence-runs")
    repeated = reliable_checkpoint(
        spans.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.max("again").alias("within"))
        .where("first < last or within").select("run", "first"))
    # a document that only repeats itself is listed too, with no runs of others
    later = spans.join(repeated, "run").where("doc_id > first or again").groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("doc_id") > F.col("first"), F.col("run"))).alias("runs"))

    @F.pandas_udf("text string, n_removed long")
    def removed(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, runs in parts:
            runs = iter(runs)
            for chunk in chunks(texts):
                yield pd.DataFrame([(None, 0) if t is None else remove_spans(t, r, min_words) for t, r in zip(chunk, runs)],
                                   columns=["text", "n_removed"])

    rows = docs.select(F.struct(*[column(c) for c in docs.columns]).alias("row"), column(id_col).cast("long").alias("doc_id"))
    text = F.col("row").getField(text_col)
    new = rows.join(later, "doc_id", "left").select(
        "row", removed(F.when(F.col("runs").isNotNull(), text), F.coalesce("runs", F.array().cast("array<long>"))).alias("new")
    ).select("row", F.coalesce("new.text", text).alias("text"), "new.n_removed")
    return new.select(F.struct(*replaced(docs.columns, {text_col: F.col("text"), "n_chars": F.length("text").cast("long")})).alias("row"),
                      "n_removed")
