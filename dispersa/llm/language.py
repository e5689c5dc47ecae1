"""Language identification by known words, with character n-grams behind them.

A word seen in training scores by how frequent it is in each language.  An
unseen word backs off to its character n-grams: the longest length of which
training knows any decides, down to single letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispersa.llm.text import REMEMBERED_WORDS, chunks, column, small_batches

LETTERS = regex.compile(r"\p{L}+")
LONGEST_GRAM = 4


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word between marks for its start and end."""
    marked = f"<{word}>"
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


@dataclass
class LanguageModel:
    """Log frequencies by language.  ``rows`` says where in ``logs`` each known
    word (under 0) and each known n-gram (under its length) stands."""

    languages: list[str]
    rows: dict[int, dict[str, int]]
    logs: np.ndarray

    def score(self, words: list[str]) -> np.ndarray:
        """Evidence of each word (row) for each language; its exponentials add up to 1."""
        found = [self.find(w) for w in words]
        sizes = np.array([len(f) for f in found])
        sums = np.add.reduceat(self.logs[[r for f in found for r in f]], np.cumsum(sizes) - sizes)
        means = sums / sizes[:, None]
        return means - np.logaddexp.reduce(means, axis=1)[:, None]

    def find(self, word: str) -> list[int]:
        """Rows that speak for a word: its own, or those of its longest known n-grams."""
        if (own := self.rows[0].get(word)) is not None:
            return [own]
        for n in range(LONGEST_GRAM, 0, -1):
            known = self.rows[n]
            if found := [known[g] for g in grams(word, n) if g in known]:
                return found
        return [0]  # the marks for start and end are known to every model, so this is for an empty one


def fit(docs: DataFrame, learn_from: Column | None = None, documents_per_language: int = 2000,
        words_per_language: int = 12_500, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> LanguageModel:
    """Learn from labelled documents.

    ``learn_from`` is a condition on the rows that may be learned from.  About
    ``documents_per_language`` documents are drawn for each language by a hash
    of their id.  Each language keeps its ``words_per_language`` most frequent
    words, whatever other languages there are.  These two bound the model for
    each language, however many documents there are.  Rows without text or
    language teach nothing.
    """
    usable = column(lang_col).isNotNull() & column(text_col).isNotNull()
    labelled = docs.where(usable if learn_from is None else usable & learn_from).select(
        column(lang_col).alias("lang"), column(text_col).alias("text"), F.xxhash64(column(id_col), F.lit(17)).alias("draw"))
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    # the draw of a row is uniform over all 64-bit numbers
    drawn = labelled.join(F.broadcast(sizes), "lang").where(
        F.col("draw") / F.lit(2.0**64) + 0.5 <= documents_per_language / F.col("n"))
    frequency = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    counted = (
        drawn.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
        .groupBy("word", "lang").agg(F.count("*").alias("n"))
        .withColumn("place", F.row_number().over(frequency)).where(F.col("place") <= words_per_language)
        .orderBy(F.desc("n"), "word", "lang").collect())
    languages = sorted({r.lang for r in counted})
    rows: dict[int, dict[str, int]] = {n: {} for n in range(LONGEST_GRAM + 1)}
    tables, langs, counts = [], np.array([languages.index(r.lang) for r in counted], int), np.array([r.n for r in counted], int)
    for n, known in rows.items():
        entries = [grams(r.word, n) if n else [r.word] for r in counted]
        sizes = [len(e) for e in entries]
        at = np.fromiter((known.setdefault(entry, len(known)) for e in entries for entry in e), int)
        table = np.full((len(known), len(languages)), 0.1)  # what was never seen still has a small chance
        np.add.at(table, (at, np.repeat(langs, sizes)), np.repeat(counts, sizes))
        tables.append(np.log(table / table.sum(axis=0)))
        first = sum(map(len, tables[:-1]))
        known.update({entry: first + row for entry, row in known.items()})
    return LanguageModel(languages, rows, np.concatenate(tables).astype(np.float32))


class Scorer:
    """Sums the evidence of a text's words; remembers words scored before."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.rows: dict[str, int] = {}
        self.table = np.empty((0, len(model.languages)))

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        if not self.model.languages:
            return [("und", 0.0)] * len(texts)
        words = [LETTERS.findall(t.lower()) for t in texts]
        needed = set().union(*words)
        if len(self.rows) + len(needed) > REMEMBERED_WORDS:
            self.rows, self.table = {}, self.table[:0]
        if new := list(needed.difference(self.rows)):
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
            self.table = np.concatenate([self.table, self.model.score(new)])
        return [self.decide(np.fromiter(map(self.rows.__getitem__, w), int, len(w))) for w in words]

    def decide(self, rows: np.ndarray) -> tuple[str, float]:
        if not len(rows):
            return "und", 0.0
        mean = self.table[rows].mean(axis=0)
        best = int(mean.argmax())
        return self.model.languages[best], float(np.exp(mean[best] - np.logaddexp.reduce(mean)))


def predict(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score`` for each whole text.

    The score says how clearly the average word speaks for that language, from
    0 to 1.  Texts that are null or have no letter are ``und`` with score 0, as
    are all texts if there was nothing to learn from.  Ties go to the language
    that sorts first.
    """
    small_batches(spark)
    shared = spark.sparkContext.broadcast(model)  # bounded by fit's words_per_language

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value)
        for part in texts:
            yield pd.DataFrame([found for chunk in chunks(part.fillna("")) for found in scorer.predict(chunk)],
                               columns=["lang_pred", "score"])

    return predicted(text)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (see ``predict``), a row for each row of ``docs``."""
    found = predict(docs.sparkSession, column(text_col), model)
    return docs.select(column(id_col).alias("doc_id"), found.alias("found")).select("doc_id", "found.*")


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.4, text_col: str = "text") -> DataFrame:
    """The documents in one of the model's languages, as they are; those
    without a letter, and those whose words speak for no language, go."""
    rows = docs.select(F.struct(*[column(c) for c in docs.columns]).alias("row"),
                       predict(docs.sparkSession, column(text_col), model).alias("found"))
    return rows.where((F.col("found.lang_pred") != "und") & (F.col("found.score") >= min_score)).select("row.*")
