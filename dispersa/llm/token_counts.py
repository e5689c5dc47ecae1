"""Counting the tokens of documents without encoding every word.

A SentencePiece vocabulary whose pieces hold the word mark only in front lets
a text be cut before every run of spaces: no merge ever crosses such a cut.
Many of the words between the cuts are vocabulary entries that the model
encodes as one token.  These are proven once, before the job, and from then on
counted by looking them up; only the other words are merged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispersa.llm.text import KnownWords, chunks, column, small_batches

#: How SentencePiece writes a space.
MARK = "▁"
WORDS = re.compile(" ( *[^ ]*)")


@lru_cache(maxsize=4)
def load(model_file: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def pieces_of(model: sentencepiece.SentencePieceProcessor) -> list[str]:
    return [model.id_to_piece(i) for i in range(model.vocab_size())]


def cuts_before_words(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether texts may be cut before each run of spaces: the model changes
    nothing but spaces, marks the start, and no piece goes on into a new word."""
    return (model.normalize(" A  éａ ") == f"{MARK}{MARK}A{MARK}{MARK}éａ{MARK}"
            and not any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces_of(model)))


def whole_tokens(model_file: str) -> frozenset[str] | None:
    """The words (without their leading space) that are one token by
    themselves; None if this model's texts can't be cut into words."""
    model = load(model_file)
    if not cuts_before_words(model):
        return None
    words = [p[1:] for p in pieces_of(model) if p.startswith(MARK) and MARK not in p[1:] and len(p) > 1]
    return frozenset(w for w, ids in zip(words, model.encode(words, num_threads=1), strict=True) if len(ids) == 1)


def split_words(text: str) -> list[str]:
    """The text's words, each without the one space (or start) before it."""
    if MARK in text:
        text = text.replace(MARK, " ")
    if not text:
        return []
    return WORDS.findall(f" {text}") if "  " in text or text[0] == " " else text.split(" ")


def joined_characters(pieces: list[str]) -> set[str]:
    """All pairs of characters that meet in a piece.  Texts can be cut between any other two."""
    return {piece[i:i + 2] for piece in pieces for i in range(len(piece) - 1)}


class Counter:
    """Token counts of texts; remembers the counts of words already merged."""

    def __init__(self, model_file: str, whole: frozenset[str] | None):
        self.model, self.whole = load(model_file), whole
        pieces = pieces_of(self.model)
        self.starts = np.array([p.startswith(MARK) for p in pieces])
        joined = joined_characters(pieces)
        # a character between two others that never join it counts as many tokens as it has alone
        self.counts = KnownWords(self.merge, lambda w: w[-1] != " " and w[-2:] not in joined and w[-2] != " ",
                                 lambda c: len(self.model.encode(f"\n{c}")) - len(self.model.encode("\n")))
        self.counts.update(dict.fromkeys(whole or (), 1))
        self.counts[""] = 1

    def count(self, texts: list[str]) -> list[int]:
        if self.whole is None:
            return [len(ids) for ids in self.model.encode(texts, num_threads=1)]
        words = [split_words(t) for t in texts]
        self.counts.learn(set().union(*words))
        return [sum(map(self.counts.__getitem__, w)) for w in words]

    def merge(self, words: list[str]) -> list[int]:
        """Count words that aren't known to be whole tokens."""
        # all in one text: each word's tokens begin with the one that has the mark
        ids = self.model.encode(" ".join(w for w in words if " " not in w))
        counts = iter(np.diff(np.flatnonzero(self.starts[ids]), append=len(ids)).tolist() if ids else [])
        return [len(self.model.encode(w)) if " " in w else next(counts) for w in words]


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 4096) -> DataFrame:
    """Tokens of every whole text as the SentencePiece model gives them,
    without begin or end tokens.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens), one row for each row of ``docs``.  A null
    text counts as empty; ids may be null or repeat.
    """
    small_batches(docs.sparkSession)
    whole = whole_tokens(model_file)  # at most as many words as the vocabulary has

    @F.pandas_udf("long")
    def counted(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = Counter(model_file, whole)
        for chunk in (c for part in parts for c in chunks(part)):
            yield pd.Series(counter.count(chunk), dtype="int64")

    text = F.coalesce(column(text_col), F.lit(""))
    return docs.select(
        column(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), counted(text).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)
