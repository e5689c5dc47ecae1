"""Packing documents into training sequences without padding.

Each document's token stream is cut into pieces whose lengths are powers of
two: as many of the longest length as fit, then one for each bit of the rest.
Every piece is a sequence of its own, so none crosses documents or needs
padding; pieces of equal length belong to one bucket, from which training
draws its batches.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispersa.llm.text import KnownWords, chunks, column, small_batches

#: A space that follows something else than white space begins a new word.
WORD_START = re.compile(r"(?<=\S) ")
#: How byte-level tokenizers cut texts before they merge.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOOSE_SPACE = re.compile(r"\s ")
#: Words remembered by a task: fewer than elsewhere, as each comes with its token ids.
PACKED_WORDS = 150_000


@lru_cache(maxsize=4)
def load(tokenizer_file: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(tokenizer_file)


def byte_ranks(model: dict) -> dict[bytes, int] | None:
    """A byte-level vocabulary as bytes with their merge order; None if its
    tokens aren't numbered in that order."""
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    if [model["vocab"].get(m) for m in merged] != list(range(256, 256 + len(merged))):
        return None
    # these tokenizers write each byte as a character: printable ones as themselves, the others from U+0100 on
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if i < 256 + len(merged)}


class Encoder:
    """Token ids of texts, as bytes of little-endian 32-bit numbers.

    Byte-level tokenizers never join a word with what stands before its space,
    so that each different word has to be encoded only once.  Other tokenizers
    get the whole texts.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = load(tokenizer_file)
        settings = json.loads(self.tokenizer.to_str())
        split, model = settings["pre_tokenizer"] or {}, settings["model"]
        self.special = [t["content"] for t in settings["added_tokens"]]
        plain = (settings["normalizer"] is None and split.get("type") == "ByteLevel" and split["use_regex"]
                 and not split["add_prefix_space"] and not any(" " in t for t in self.special)
                 and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in settings["added_tokens"])
                 and model["type"] == "BPE" and not (model["dropout"] or model["ignore_merges"]))
        ranks = byte_ranks(model) if plain else None
        self.by_word = ranks is not None
        if self.by_word:
            self.merger = tiktoken.Encoding("words", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
            self.starts = np.zeros(max(ranks.values()) + 1, bool)
            self.starts[[i for token, i in ranks.items() if token.startswith(b" ")]] = True
        self.known = KnownWords(self.merge, lambda w: w[-1] in ".," and w[-2].isalpha(), lambda c: self.whole([c])[0],
                                room=PACKED_WORDS)

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self.whole(texts)
        words = [WORD_START.split(t) if LOOSE_SPACE.search(t) else t.split(" ") for t in texts]
        first = self.whole([w[0] for w in words])
        self.known.learn(set().union(*(w[1:] for w in words)))
        return [b"".join([head, *map(self.known.__getitem__, w[1:])]) for head, w in zip(first, words, strict=True)]

    def whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]

    def merge(self, words: list[str]) -> list[bytes]:
        """Encode words, each with a space before it."""
        odd = {w for w in words if " " in w or not w or w[-1].isspace() or any(t in w for t in self.special)}
        # all others in one text: each word's ids begin with the one that has the space
        ids = np.array(self.merger.encode_ordinary("".join(f" {w}" for w in words if w not in odd)), "<u4")
        cuts, data = [*(4 * np.flatnonzero(self.starts[ids])).tolist(), 4 * len(ids)], ids.tobytes()
        parts = map(data.__getitem__, map(slice, cuts[:-1], cuts[1:]))
        return [self.whole([f" {w}"])[0] if w in odd else next(parts) for w in words]


@lru_cache(maxsize=1)
def encoder_for(tokenizer_file: str) -> Encoder:
    """The encoder that all tasks of a Python worker use, one after the other.
    With one for each task, the words of earlier ones would stay in memory."""
    return Encoder(tokenizer_file)


@contextmanager
def lent_encoder(tokenizer_file: str) -> Iterator[Encoder]:
    """The worker's encoder for one task.  Its words are forgotten at the end,
    as the worker goes on to other work that needs the memory."""
    encoder = encoder_for(tokenizer_file)
    try:
        yield encoder
    finally:
        encoder.known.clear()
        pa.default_memory_pool().release_unused()


def piece_lengths(n: int, longest: int) -> list[int]:
    """Powers of two that add up to n, longest first."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
         longest: int = 1024, end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """Cut every whole document into sequences of at most ``longest`` tokens.

    ``longest`` is a power of two.  A document's stream is its token ids and
    ``end_id``; a null or empty text gives only that.  Returns, for each piece:
    ``doc_id``, ``start`` (the document's tokens before it), ``length`` (its
    bucket), ``ids`` if asked for, ``ids_crc32`` (over little-endian 32-bit
    ids), ``doc_tokens``, ``sequence_id`` and ``offset`` (always 0, as no two
    pieces share a sequence).  Rows that repeat are packed again.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")
    small_batches(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    @F.pandas_udf("length array<long>, start array<long>, ids_crc32 array<long>, doc_tokens long" + ", ids array<int>" * with_ids)
    def cut(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        with lent_encoder(tokenizer_file) as encoder:
            for chunk in (c for part in parts for c in chunks(part)):
                rows = []
                for stream in encoder.encode(chunk):
                    stream += end
                    lengths = piece_lengths(len(stream) // 4, longest)
                    starts = [0, *accumulate(lengths)][:-1]
                    crcs = [zlib.crc32(stream[4 * a:4 * (a + n)]) for a, n in zip(starts, lengths, strict=True)]
                    rows.append((lengths, starts, crcs, len(stream) // 4, *[np.frombuffer(stream, "<i4")] * with_ids))
                yield pd.DataFrame(rows, columns=["length", "start", "ids_crc32", "doc_tokens", *["ids"] * with_ids])

    pieces = docs.select(column(id_col).alias("doc_id"), cut(F.coalesce(column(text_col), F.lit(""))).alias("doc")).select(
        "doc_id", "doc", F.explode(F.arrays_zip("doc.start", "doc.length", "doc.ids_crc32")).alias("piece"))
    ids = [F.slice("doc.ids", (F.col("piece.start") + 1).cast("int"), F.col("piece.length").cast("int")).alias("ids")]
    return pieces.select("doc_id", "piece.start", "piece.length", *ids * with_ids, "piece.ids_crc32", "doc.doc_tokens",
                         F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
