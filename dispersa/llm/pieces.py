"""SentencePiece encoding and decoding by suffix-array matching.

The different words of a batch are laid out as one text and its suffixes are
sorted.  A binary search for each vocabulary piece gives the range of suffixes
that begin with it, and so all its occurrences at once.  Each occurrence is an
edge from its start to its end.  The edges are taken in order of their ends:
an edge extends the encoding that ends where it starts if the model would keep
the two pieces apart.  For byte-pair merges exactly one edge into each
position does, which gives the model's own encoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from dispersa.llm.text import REMEMBERED_WORDS, KnownWords, chunks
from dispersa.llm.token_counts import MARK, cuts_before_words, joined_characters, load, pieces_of, split_words

#: A control character that no longer piece holds, so that nothing merges across it.
BORDER = "\x01"
#: Words up to this length are relaxed together, longer ones edge by edge.
TOGETHER = 64


class PieceEncoder:
    """Encodes texts with a SentencePiece byte-pair model."""

    def __init__(self, model_file: str):
        self.model = load(model_file)
        self.pieces = pieces_of(self.model)
        self.border_id = self.model.encode(BORDER)[-1]
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not cuts_before_words(self.model) or min(self.bytes) == self.model.unk_id() or any(
                BORDER in p and p != BORDER for p in self.pieces):
            raise ValueError("the model must keep texts as they are, cut them at spaces and fall back to bytes")
        ids = np.array([i for i in range(len(self.pieces)) if not (
            self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i)
            or i == self.border_id)])
        alone = self.split(self.model.encode(BORDER.join(["", *(self.pieces[i] for i in ids)])))
        self.ids = np.array([i for i, found in zip(ids, alone, strict=True) if found == [i]])
        self.vocabulary = np.array([self.pieces[i] for i in self.ids])
        self.width = self.vocabulary.dtype.itemsize // 4
        self.single = {p: i for i, p in enumerate(self.pieces) if len(p) == 1}
        self.lengths = np.char.str_len(self.vocabulary)
        self.last = np.array([p + "\U0010ffff" * (self.width - len(p)) for p in self.vocabulary])
        self.apart: dict[int, bool] = {}
        joined = joined_characters(self.pieces)
        self.known = KnownWords(self.encode_words, lambda w: w[-1] != " " and w[-2:] not in joined and w[-2] != " ",
                                lambda c: np.array(self.alone(c), "<u4").tobytes())

    def split(self, ids: list[int]) -> list[list[int]]:
        """Ids between borders, without what stands before the first one."""
        at = np.flatnonzero(np.array(ids) == self.border_id).tolist()
        return [ids[a + 1:b] for a, b in zip(at, [*at[1:], len(ids)], strict=True)]

    def edges(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of every occurrence of a piece in the text."""
        padded = np.frombuffer((text + "\0" * self.width).encode("utf-32-le"), f"<U{self.width}", 1)  # keeps the buffer alive
        suffixes = np.lib.stride_tricks.as_strided(padded, (len(text),), (4,))
        order = np.argsort(suffixes)
        ranked = suffixes[order]
        low, high = np.searchsorted(ranked, self.vocabulary), np.searchsorted(ranked, self.last, "right")
        counts = high - low
        places = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        piece, start = np.repeat(np.arange(len(counts)), counts), order[places]
        return start, start + self.lengths[piece], self.ids[piece]

    def keeps_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the model encodes each two pieces, put together, as these two."""
        pairs, place = np.unique(left * len(self.pieces) + right, return_inverse=True)
        new = [p for p in pairs.tolist() if p not in self.apart]
        if new:
            if len(self.apart) + len(new) > 4 * REMEMBERED_WORDS:
                self.apart = {}
                new = pairs.tolist()
            two = [divmod(p, len(self.pieces)) for p in new]
            found = self.split(self.model.encode(BORDER.join(["", *(self.pieces[a] + self.pieces[b] for a, b in two)])))
            self.apart.update(zip(new, (f == [a, b] for f, (a, b) in zip(found, two, strict=True)), strict=True))
        return np.fromiter(map(self.apart.__getitem__, pairs.tolist()), bool, len(pairs))[place]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words, each with a space before it, as little-endian 32-bit numbers."""
        words = [MARK + w.replace(" ", MARK) for w in words]
        text = "\0".join(words) + "\0"
        sizes = np.array([len(w) + 1 for w in words])
        base = np.cumsum(sizes) - sizes
        start, end, piece = self.edges(text)
        # a character that no piece holds stands alone, as its bytes (-2)
        unknown = np.ones(len(text), bool)
        unknown[start[end - start == 1]] = False
        alone = np.flatnonzero(unknown)
        start, end = np.concatenate([start, alone]), np.concatenate([end, alone + 1])
        piece = np.concatenate([piece, np.full(len(alone), -2)])
        depth = end - np.repeat(base, sizes)[start]
        order = np.argsort(depth, kind="stable")
        start, end, piece, depth = start[order], end[order], piece[order], depth[order]
        # last[i]: piece that ends before character i in its word's encoding so far; back[i]: where that piece starts
        last, back = np.full(len(text) + 1, -1), np.zeros(len(text) + 1, np.int64)
        last[base] = -2
        fresh = np.zeros(len(text) + 1, bool)
        fresh[base] = True
        limits = np.searchsorted(depth, np.arange(1, TOGETHER + 2))
        for a, b in [*zip(limits[:-1], limits[1:], strict=True), *((i, i + 1) for i in range(limits[-1], len(depth)))]:
            if a == b:
                continue
            s, e, p = start[a:b], end[a:b], piece[a:b]
            before = np.where(fresh[s], -2, last[s])
            good = (before == -2) | (p == -2)
            ask = np.flatnonzero(~good & (before >= 0))
            if len(ask):
                good[ask] = self.keeps_apart(before[ask], p[ask])
            good &= (e < len(text)) & ~fresh[e]
            last[e[good]], back[e[good]] = p[good], s[good]
        return self.paths(text, last, back, base, base + sizes - 1)

    def paths(self, text: str, last: np.ndarray, back: np.ndarray, start: np.ndarray, at: np.ndarray) -> list[bytes]:
        """Ids on the way back from each word's end to its start."""
        ends, on_path = at, np.zeros(len(last), bool)
        while len(at):
            on_path[at] = True
            start, at = start[back[at] > start], back[at][back[at] > start]
        places = np.flatnonzero(on_path)
        ids = last[places]
        repeats = np.ones(len(ids), np.int64)
        bare = {int(i): self.alone(text[places[i] - 1]) for i in np.flatnonzero(ids == -2)}
        for i, own in bare.items():
            repeats[i] = len(own)
        flat = np.repeat(ids, repeats).astype("<u4")
        begins = np.cumsum(repeats) - repeats
        for i, own in bare.items():
            flat[begins[i]:begins[i] + len(own)] = own
        data, cuts = flat.tobytes(), 4 * np.append(begins, len(flat))[np.searchsorted(places, ends, "right")]
        return [data[a:b] for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist(), strict=True)]

    def alone(self, character: str) -> list[int]:
        """Ids of a character that joins nothing: its own or those of its bytes."""
        own = self.single.get(character)
        return [self.bytes[b] for b in character.encode()] if own is None else [own]

    def path(self, text: str, last: np.ndarray, back: np.ndarray, start: int, at: int) -> bytes:
        out = []
        while at > start:
            piece = int(last[at])
            out += [piece] if piece >= 0 else self.alone(text[at - 1])[::-1]
            at = int(back[at])
        return np.array(out[::-1], "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian 32-bit numbers."""
        words = [split_words(t) for t in texts]
        self.known.learn(set().union(*words))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


class PieceDecoder:
    """Texts of ids: pieces with spaces for marks, bytes joined to characters."""

    def __init__(self, model_file: str):
        self.model = load(model_file)
        self.texts = [p.replace(MARK, " ") for p in pieces_of(self.model)]
        self.byte_of = {self.model.piece_to_id(f"<0x{b:02X}>"): b for b in range(256)}

    def decode(self, ids: list[int]) -> str:
        try:
            text = "".join(map(self.texts.__getitem__, ids))
            if "<0x" in text:
                text = b"".join(bytes([self.byte_of[i]]) if i in self.byte_of else self.texts[i].encode() for i in ids).decode()
        except UnicodeDecodeError:  # bytes that are no character
            return self.model.decode(ids)
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=1)
def shared_encoder(model_file: str) -> PieceEncoder:
    """A Python worker's encoder, which keeps the words it knows from task to task."""
    return PieceEncoder(model_file)


@lru_cache(maxsize=1)
def shared_decoder(model_file: str) -> PieceDecoder:
    return PieceDecoder(model_file)


def encode(texts: Column, model_file: str) -> Column:
    """Token ids of whole texts (``array<int>``), as the model's library gives
    them without begin or end tokens.  Null for null, empty for empty texts."""
    @F.pandas_udf("array<int>")
    def encoded(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = shared_encoder(model_file)
        for chunk in (c for part in parts for c in chunks(part)):
            ids = encoder.encode([t or "" for t in chunk])
            yield pd.Series([None if t is None else np.frombuffer(i, "<i4") for t, i in zip(chunk, ids, strict=True)], dtype=object)

    return encoded(texts)


def decode(ids: Column, model_file: str) -> Column:
    """Texts of token ids.  Null for null, empty for no ids.  Where a text held
    the mark itself, its place has a space."""
    @F.pandas_udf("string")
    def decoded(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = shared_decoder(model_file)
        for part in parts:
            for i in range(0, len(part), 500):
                yield pd.Series([None if ids is None else decoder.decode(ids.tolist()) for ids in part[i:i + 500]], dtype=object)

    return decoded(ids)
