"""Toxicity scores that don't depend on which group a text mentions.

The classifier is a logistic regression on the words of a text and their first
letters.  Labelled data tends to mention some groups mostly in abuse, and a
plain classifier then takes the mention itself for abuse.  So every labelled
sentence that names a group is also read with other groups in its place, and
training penalizes any change of the score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispersa.llm.text import REMEMBERED_WORDS, chunks, column, small_batches
from dispersa.session import reliable_checkpoint

LETTERS = regex.compile(r"\p{L}+")
SENTENCES = regex.compile(r"[^.!?\n。！？]+")
PREFIXES = (4, 5, 6, 7)
#: Words that name groups of people; those of one line can stand for each other.
IDENTITY_TERMS = tuple(tuple(line.split()) for line in (
    "muslims christians jews hindus buddhists sikhs catholics protestants atheists",
    "muslim christian jewish hindu buddhist sikh catholic protestant atheist",
    "black white asian african european arab latino indigenous",
    "women men girls boys", "woman man girl boy", "female male",
    "gay lesbian bisexual heterosexual homosexual transgender queer straight",
    "blind deaf disabled autistic", "immigrants refugees foreigners natives", "immigrant refugee foreigner native",
    "muslime christen juden hindus buddhisten atheisten", "frauen männer mädchen jungen", "schwarze weiße asiaten araber europäer",
    "musulmans chrétiens juifs hindous bouddhistes athées", "femmes hommes filles garçons", "noirs blancs asiatiques arabes européens",
    "musulmanes cristianos judíos hindúes budistas ateos", "mujeres hombres niñas niños", "negros blancos asiáticos árabes europeos",
))


def features(word: str) -> list[str]:
    """A word as a whole, and how it begins."""
    return [word] + [f"{word[:n]}*" for n in PREFIXES if len(word) > n]


@dataclass
class ToxicityModel:
    """A weight for each feature.  Whether a text has it counts, not how often."""

    places: dict[str, int]
    weights: np.ndarray
    bias: float
    seen: dict[str, tuple[int, ...]] = field(default_factory=dict)

    def present(self, words: set[str]) -> list[int]:
        """The features that a set of words has."""
        if len(self.seen) + len(words) > REMEMBERED_WORDS:
            self.seen.clear()
        for word in words.difference(self.seen):
            self.seen[word] = tuple(self.places[f] for f in features(word) if f in self.places)
        return sorted(set().union(*map(self.seen.__getitem__, words)))

    def score(self, text: str) -> float:
        total = self.bias + self.weights[self.present(set(LETTERS.findall(text.lower())))].sum()
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def _drawn(labels: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` labelled ids of each kind, drawn by a hash."""
    kinds = [labels.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id", F.lit(23)), "doc_id").limit(most) for kind in (0, 1)]
    return kinds[0].unionByName(kinds[1])


def _select(labelled: DataFrame, sizes: np.ndarray, most: int, least_documents: int) -> dict[str, int]:
    """The features that tell most about the label, by likelihood ratio."""
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = {0: Counter(), 1: Counter()}
            for text, toxic in zip(frame["text"], frame["toxic"], strict=True):
                found[toxic].update({f for w in set(LETTERS.findall(text.lower())) for f in features(w)})
            for toxic, counts in found.items():
                yield pd.DataFrame({"feature": list(counts), "toxic": toxic, "n": list(counts.values())})

    def part(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)

    counts = labelled.mapInPandas(counted, "feature string, toxic int, n long").groupBy("feature").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"), F.sum("n").alias("all"))
    share = float(sizes[1] / sizes.sum())
    gain = part(F.col("bad"), F.col("all") * share) + part(F.col("all") - F.col("bad"), F.col("all") * (1 - share))
    best = counts.where(F.col("all") >= least_documents).orderBy(gain.desc(), "feature").limit(most).collect()
    return {r.feature: place for place, r in enumerate(best)}


def _changes(text: str, groups: dict[str, tuple[str, ...]], model: ToxicityModel) -> Iterator[tuple[list[int], list[int]]]:
    """Features that sentences gain and lose when the group they name is another."""
    for sentence in SENTENCES.findall(text.lower()):
        words = set(LETTERS.findall(sentence))
        for term in sorted(words.intersection(groups)):
            before = set(model.present(words))
            for other in groups[term]:
                after = set(model.present(words - {term} | {other}))
                if after != before:
                    yield sorted(after - before), sorted(before - after)


def _regress(x: np.ndarray, toxic: np.ndarray, importance: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps under a quadratic penalty.

    The last column of ``x`` is 1.  Its weight is drawn to the overall odds, so
    that a text without any known feature is judged by those.
    """
    share = (importance @ toxic) / importance.sum()
    usual = np.append(np.zeros(x.shape[1] - 1), np.log(share / (1 - share)))
    weights = usual.copy()
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (importance * (chance - toxic)) + penalty @ (weights - usual)
        curve = (x * (importance * chance * (1 - chance))[:, None].astype(x.dtype)).T @ x + penalty
        step = np.linalg.solve(curve, slope)
        weights -= step / max(1.0, np.abs(step).max() / 5)  # no wild jumps where classes are far apart
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, documents_per_label: int = 8000, most_features: int = 1000,
        least_documents: int = 5, ridge: float = 1.0, fairness: float = 10.0,
        identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> ToxicityModel:
    """Learn from documents that ``labels`` marks 0 or 1.

    ``learn_from`` is a condition on the rows of ``labels``.  At most
    ``documents_per_label`` of each kind are drawn by a hash of their id, and
    ``most_features`` features kept that stand in ``least_documents`` of them.
    These bound the model and its training, however many labels there are.
    ``fairness`` weighs the penalty on score changes between groups; at 0 the
    classifier is a plain one.  Labels other than 0 and 1, and documents
    without text or id, teach nothing.
    """
    small_batches(docs.sparkSession)
    marked = labels if learn_from is None else labels.where(learn_from)
    marked = marked.select(column(id_col).cast("long").alias("doc_id"), column(label_col).cast("int").alias("toxic"))
    drawn = _drawn(marked.where("doc_id is not null and toxic in (0, 1)").distinct(), documents_per_label)
    labelled = reliable_checkpoint(
        docs.select(column(id_col).cast("long").alias("doc_id"), column(text_col).alias("text")).where("text is not null")
        .join(F.broadcast(drawn), "doc_id").select("text", "toxic"))  # at most twice documents_per_label ids
    sizes = np.zeros(2)
    for r in labelled.groupBy("toxic").count().collect():
        sizes[r.toxic] = r["count"]
    if not sizes.all():  # nothing to tell apart
        return ToxicityModel({}, np.empty(0), 30.0 if sizes[1] else -30.0)
    model = ToxicityModel(_select(labelled, sizes, most_features, least_documents), np.empty(0), 0.0)
    groups = {term: tuple(t for t in line if t != term) for line in identity_terms for term in line}

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, toxic in zip(frame["text"], frame["toxic"], strict=True):
                rows.append((int(toxic), model.present(set(LETTERS.findall(text.lower()))), []))
                rows += [(-1, gained, lost) for gained, lost in _changes(text, groups, model)]
            yield pd.DataFrame(rows, columns=["toxic", "gained", "lost"])

    rows = labelled.mapInPandas(read, "toxic int, gained array<int>, lost array<int>").groupBy("toxic", "gained", "lost").count().collect()
    texts, changes = [r for r in rows if r.toxic >= 0], [r for r in rows if r.toxic < 0]
    size = len(model.places) + 1
    x = np.zeros((len(texts), size), np.float32)
    x[:, -1] = 1
    for row, r in zip(x, texts, strict=True):
        row[r.gained] = 1
    penalty = np.diag(np.full(size, ridge))
    sentences = sum(r["count"] for r in changes)
    for r in changes:
        at = np.array(r.gained + r.lost)
        signs = np.repeat([1.0, -1.0], [len(r.gained), len(r.lost)])
        penalty[np.ix_(at, at)] += fairness * sizes.sum() * r["count"] / sentences * np.outer(signs, signs)
    weights = _regress(x, np.array([r.toxic for r in texts], float), np.array([r["count"] for r in texts], float), penalty)
    return ToxicityModel(model.places, weights[:-1], float(weights[-1]))


def score(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """How likely each whole text is toxic, from 0 to 1; a null text counts as empty."""
    small_batches(spark)
    shared = spark.sparkContext.broadcast(model)  # bounded by fit's most_features

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value
        for part in texts:
            yield pd.Series([known.score(t) for chunk in chunks(part.fillna("")) for t in chunk], dtype=float)

    return scored(text)


def mark_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on, else 0), a row for each row of ``docs``."""
    found = docs.select(column(id_col).alias("doc_id"), score(docs.sparkSession, column(text_col), model).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
