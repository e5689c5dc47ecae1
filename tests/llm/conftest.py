"""Small made-up tables for the text operators."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, run long, row string"


def words(seed: int, n: int) -> list[str]:
    """Made-up words, the same for each seed."""
    rng = random.Random(seed)
    return ["".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(n)]


def prose(seed: int, n: int = 120) -> str:
    """Made-up sentences of four to twelve words, three to a line."""
    rng, left, out = random.Random(seed), words(seed, n), []
    while left:
        k = rng.randint(4, 12)
        out.append(" ".join(left[:k]).capitalize() + "." + ("\n" if len(out) % 3 == 2 else " "))
        left = left[k:]
    return "".join(out).strip()


@pytest.fixture
def make_docs(spark):
    """Documents from (id, text) pairs, with further columns whose names the operators use themselves."""
    def make(*rows):
        return spark.createDataFrame(
            [(i, t, "xx", "a", None if t is None else len(t), False, 7, "r") for i, t in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Made-up texts that are unusual in one way each."""
    return [None, "", " ", "  a  b ", "\n\n \n", "\t", "▁a▁ b", "a\x00b\x01", "é\u00e9 日本語。" * 9, "🙂 <s>", "x" * 3000, "a\nb \n c",
            "<|endoftext|>x <|endoftext|>", "Don't, won't... (ok), 3.14 1,000!", prose(5, 6000), prose(5, 6000)]


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
