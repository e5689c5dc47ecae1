"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice
from typing import Any

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispersa.session import work_dir

#: Words remembered by a Python worker, and characters handled at a time.
REMEMBERED_WORDS = 400_000
CHUNK_CHARS = 2_000_000
#: Documents in an Arrow batch.
BATCH_ROWS = 1000
#: Size of the filters that precede joins with few rows (2 MB).
FILTER_BITS = 1 << 24


class WordHashes(dict):
    """64-bit hashes of words (bytes), remembering the first ones seen."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


class KnownWords(dict):
    """What an encoder found out about words, for as many as there is room for.

    ``encode`` takes new words and returns a value for each.  Where
    ``ends_apart`` says that a word's last character is always encoded by
    itself, the word is known as soon as the rest of it is: its value is that
    of the rest plus ``value_of`` the character.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], ends_apart: Callable[[str], bool], value_of: Callable[[str], Any],
                 room: int = REMEMBERED_WORDS):
        super().__init__()
        self.room = room
        self.encode, self.ends_apart, self.value_of = encode, ends_apart, lru_cache(maxsize=1000)(value_of)

    def learn(self, words: set[str]) -> None:
        new = words.difference(self)
        if len(self) + len(new) > self.room:  # those met first are the frequent ones
            stay = dict(islice(self.items(), self.room // 2)) | {w: self[w] for w in words.difference(new)}
            self.clear()
            self.update(stay)
        ends = [w for w in new if len(w) > 1 and self.ends_apart(w)]
        rest = list(new.difference(ends).union(w[:-1] for w in ends).difference(self))
        if rest:
            self.update(zip(rest, self.encode(rest), strict=True))
        self.update((w, self[w[:-1]] + self.value_of(w[-1])) for w in ends)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` consecutive values, in order."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = mixed(out + hashes[k:k + n] + np.uint64(k + 1))
    return out


def chunks(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """Split texts into lists of about CHUNK_CHARS characters."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or "")
        if size >= CHUNK_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def column(name: str) -> Column:
    """The column of exactly that name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def small_batches(spark: SparkSession) -> None:
    """Have Spark hand at most BATCH_ROWS rows at a time to Python.

    Its usual number suits short rows; with whole documents a batch would take
    much of a worker's memory.  The setting stays, as queries run later.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


def written(table: DataFrame, name: str) -> DataFrame:
    """The table, written as Parquet to the session's shared folder and read again."""
    path = work_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def may_be_among(rows: DataFrame, key: Column, ids: DataFrame) -> DataFrame:
    """The rows with a new column ``among``: true if ``key`` is among ``ids`` (one
    column), false for nearly all others.

    The ids are hashed to FILTER_BITS bits, so what is broadcast is no larger
    with more of them; the filter only lets more through.  It saves most of the
    shuffle when few rows take part in a join.
    """
    def place(c: Column) -> Column:
        return F.pmod(F.xxhash64(c), F.lit(FILTER_BITS))

    bits = ids.select(place(F.col(ids.columns[0])).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    at = rows.withColumn("place", place(key)).withColumn("bucket", F.bitmap_bucket_number("place"))
    byte = F.conv(F.hex(F.expr("substring(bits, cast(bitmap_bit_position(place) div 8 as int) + 1, 1)")), 16, 10).cast("long")
    bit = F.getbit(byte, (F.bitmap_bit_position("place") % 8).cast("int"))
    return at.join(F.broadcast(bits), "bucket", "left").withColumn("among", F.coalesce(bit == 1, F.lit(False))).drop("place", "bucket", "bits")


def attach(docs: DataFrame, facts: DataFrame, id_col: str, text_col: str, how: str = "left") -> DataFrame:
    """Join facts about documents to the documents.

    ``facts`` has ``doc_id`` and ``text_hash`` (``xxhash64`` of the text), at
    most once each.  The result has the document as struct ``row`` and the
    columns of ``facts``; ids that are null match each other.
    """
    rows = docs.select(
        F.struct(*[column(c) for c in docs.columns]).alias("row"),
        column(id_col).alias("row_id"), F.xxhash64(column(text_col)).alias("row_hash"))
    return rows.join(
        facts, F.col("row_id").eqNullSafe(F.col("doc_id")) & (F.col("row_hash") == F.col("text_hash")), how
    ).drop("row_id", "row_hash")


def replaced(columns: list[str], new: dict[str, Column]) -> list[Column]:
    """The document's columns out of ``row``, some of them with new values."""
    return [new.get(c, F.col("row").getField(c)).alias(c) for c in columns]
