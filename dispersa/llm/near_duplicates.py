"""Near-duplicate documents by min-max hashing.

A document is its set of five-word shingles.  Each of a few permutations gives
two signature values, the smallest and the largest hash in the set, so that a
signature needs half the hashing.  Documents that agree on a band of values are
likely alike.  They meet in a family, in which every pair is compared on the
full sets, and links decide the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispersa.llm.components import connected_components
from dispersa.llm.text import WordHashes, attach, column, may_be_among, mixed, small_batches, window_hashes
from dispersa.session import reliable_checkpoint

SHINGLE_WORDS = 5
#: Each permutation gives two values.
PERMUTATIONS = 60
#: Share of the pairs at the limit that may have no band in common.
MISSED = 1e-6
FACTORS = mixed(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
SHIFTS = mixed(np.arange(1001, PERMUTATIONS + 1001, dtype=np.uint64))
#: A document that agrees this much with another brings its own duplicates into
#: the same family: they can differ from it by no more than the rest.
SETTLED_AGREEMENT = 0.9


def shingles(text: str, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the text's different shingles; the whole text is one if it is shorter."""
    words = hashes.of(text.encode().lower().split())
    return np.unique(window_hashes(words, min(SHINGLE_WORDS, len(words)))) if len(words) else np.empty(0, np.uint64)


def signature(found: np.ndarray) -> np.ndarray:
    """Smallest and largest value of the set under each permutation."""
    low, high = np.full(PERMUTATIONS, ~np.uint64(0)), np.zeros(PERMUTATIONS, np.uint64)
    for i in range(0, len(found), 2000):
        values = found[None, i:i + 2000] * FACTORS[:, None] + SHIFTS[:, None]
        values ^= values >> np.uint64(32)
        low, high = np.minimum(low, values.min(axis=1)), np.maximum(high, values.max(axis=1))
    return np.concatenate([low, high])


def band_width(percent: int) -> int:
    """Values in a band: as many as let all but MISSED of the pairs at the limit meet."""
    similarity = percent / 100
    return max([1] + [w for w in range(1, 7) if (1 - similarity**w) ** (2 * PERMUTATIONS // w) <= MISSED])


def least_agreement(percent: int) -> float:
    """Documents whose signatures agree less can't be linked: it lies seven standard errors below the limit."""
    similarity = percent / 100
    return similarity - 7 * (similarity * (1 - similarity) / (2 * PERMUTATIONS)) ** 0.5


def bands(values: np.ndarray, width: int) -> np.ndarray:
    """One key for each band of the signature; minima and maxima never mix."""
    rows = values.reshape(-1, width)
    keys = np.arange(len(rows), dtype=np.uint64)
    for k in range(width):
        keys = mixed(keys + rows[:, k])
    return keys.view(np.int64)


SKETCH = "n_shingles long, name_a long, name_b long, bands array<long>, signature binary"


def sketch(texts: pd.Series, width: int) -> pd.DataFrame:
    """Set size, a 128-bit name of the set, band keys and a short signature."""
    hashes, rows = WordHashes(), []
    for text in texts:
        found = shingles(text, hashes)
        name = np.frombuffer(xxhash.xxh3_128_digest(found.tobytes()), np.int64)
        values = signature(found)
        rows.append((len(found), name[0], name[1], bands(values, width), (values & np.uint64(0xFFFF)).astype("<u2").tobytes()))
    return pd.DataFrame(rows, columns=["n_shingles", "name_a", "name_b", "bands", "signature"])


def agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of signature values that two documents have in common."""
    if not len(a):
        return pd.Series([], dtype=float)
    left, right = (np.frombuffer(b"".join(x), "<u2").reshape(len(x), -1) for x in (a, b))
    return pd.Series((left == right).mean(axis=1))


def families(sketches: DataFrame, least: float) -> DataFrame:
    """Candidate groups: ``node`` and ``component`` of documents joined by bands.

    Each bucket of a band links its members to its smallest and its largest
    id.  Links whose signatures agree less than ``least`` are chance meetings and go.  Members
    that are not close to either id may still be duplicates of each other, so
    they meet once more without them; who is left after that is linked as it
    is, and the comparison on full sets sorts them out.
    """
    signatures = sketches.select("doc_id", "signature")
    waiting = sketches.select("doc_id", F.explode("bands").alias("band"))
    links = None
    for last in (False, False, True):
        buckets = waiting.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
        members = waiting.join(buckets, "band")
        met = members.select("doc_id", F.explode(F.array("low", "high")).alias("center")).where("doc_id <> center").select(
            F.least("doc_id", "center").alias("a"), F.greatest("doc_id", "center").alias("b")).distinct()
        if last:
            return connected_components(links.unionByName(met))
        alike = reliable_checkpoint(
            met.join(signatures.toDF("a", "signature_a"), "a").join(signatures.toDF("b", "signature_b"), "b")
            .select("a", "b", F.pandas_udf(agreement, "double")("signature_a", "signature_b").alias("agreement"))
            .where(F.col("agreement") >= least))
        links = alike.select("a", "b") if links is None else links.unionByName(alike.select("a", "b"))
        close = alike.where(F.col("agreement") >= SETTLED_AGREEMENT)
        others = members.where("doc_id <> low and doc_id <> high")
        for pair in (["low", "doc_id"], ["doc_id", "high"]):
            others = others.join(close.select("a", "b").toDF(*pair), pair, "left_anti")
        waiting = reliable_checkpoint(others.select("doc_id", "band"))


def linked(sets: list[np.ndarray], percent: int, new_from: int = 0) -> list[tuple[int, int]]:
    """Links among sets, as pairs of positions: enough to join all that belong
    together, fewer than there are sets.  Two sets before ``new_from`` aren't
    compared with each other."""
    group = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    values, owners = np.concatenate(sets), np.repeat(group, sizes)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    out = []
    for i in range(new_from, len(sets)):
        if (group == group[0]).all():
            break
        start = np.searchsorted(values, sets[i])
        length = np.searchsorted(values, sets[i], "right") - start
        shared = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
        common = np.bincount(owners[shared], minlength=len(sets))
        for j in np.flatnonzero(100 * common >= percent * (sizes + sizes[i] - common)):
            if group[i] != group[j]:
                out.append((i, int(j)))
                group[group == group[j]] = group[i]
    return out


def compare(texts: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between documents that meet in a task.

    ``members`` has ``doc_id``, ``task`` and ``new``.  The documents of a task
    are compared on their full sets, but for pairs of which neither is new.
    """
    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()

        def found(rows: pd.DataFrame) -> pd.DataFrame:
            ids = rows["doc_id"].to_numpy()
            pairs = linked([np.frombuffer(s, np.uint64) for s in rows["shingles"]], percent, int((~rows["new"]).sum()))
            return pd.DataFrame([(ids[i], ids[j]) for i, j in pairs], columns=["a", "b"], dtype=np.int64)

        held = None
        for frame in frames:  # in order of the tasks; the last one may go on in the next frame
            frame["shingles"] = [shingles(t, hashes).tobytes() for t in frame.pop("text")]
            held = frame if held is None else pd.concat([held, frame], ignore_index=True)
            goes_on = held["task"] == held["task"].iloc[-1]
            for _, rows in held[~goes_on].groupby("task"):
                yield found(rows)
            held = held[goes_on]
        if held is not None:
            yield found(held)

    met = texts.join(members, "doc_id").select("doc_id", "task", "new", "text")
    return met.repartition("task").sortWithinPartitions("task", "new").mapInPandas(links, "a long, b long")


def link_families(texts: DataFrame, members: DataFrame, percent: int, block: int) -> DataFrame:
    """Links within families; ``members`` has ``doc_id`` and ``family``.

    A family of up to ``block`` documents is one task.  A larger one is first
    joined in blocks that have a few members in common.  That leaves a main
    group and some outsiders, and only outsiders still meet all the others.
    """
    def blocks(n: str) -> Column:
        return F.ceil(F.col(n) / block).cast("int")

    def part(n: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), blocks(n)).cast("int")

    texts = reliable_checkpoint(  # few documents have a family; only theirs are shuffled
        may_be_among(texts, F.col("doc_id"), members).where("among").join(members.select("doc_id"), "doc_id").select("doc_id", "text"))
    sized = reliable_checkpoint(members.join(members.groupBy("family").agg(F.count("*").alias("n")), "family"))
    everywhere = (F.col("n") > block) & (F.pmod(F.xxhash64("doc_id", F.lit(1)), "n") < 16)
    first = sized.select("doc_id", "family", F.explode(
        F.when(everywhere, F.sequence(F.lit(0), blocks("n") - 1)).otherwise(F.array(part("n")))).alias("part"))
    links = reliable_checkpoint(
        compare(texts, first.select("doc_id", F.xxhash64("family", "part").alias("task"), F.lit(True).alias("new")), percent))
    large = sized.where(F.col("n") > block)
    if large.isEmpty():
        return links
    grouped = reliable_checkpoint(large.join(connected_components(links).toDF("doc_id", "group"), "doc_id", "left").withColumn(
        "group", F.coalesce("group", "doc_id")))
    main = grouped.groupBy("family", "group").agg(F.count("*").alias("size")).groupBy("family").agg(
        F.max(F.struct("size", "group")).alias("main"), F.sum("size").alias("all")).select(
        "family", F.col("main.group").alias("main"), (F.col("all") - F.col("main.size")).alias("outside")).where("outside > 0")
    known = grouped.join(main, "family")
    others = known.select("doc_id", "family", part("n").alias("part"), F.explode(
        F.sequence(F.lit(0), blocks("outside") - 1)).alias("outer"), F.lit(False).alias("new"))
    outsiders = known.where(F.col("group") != F.col("main")).select("doc_id", "family", F.explode(
        F.sequence(F.lit(0), blocks("n") - 1)).alias("part"), part("outside").alias("outer"), F.lit(True).alias("new"))
    met = others.unionByName(outsiders).select("doc_id", F.xxhash64("family", "part", "outer").alias("task"), "new")
    return links.unionByName(compare(texts, met, percent))


def group_duplicates(docs: DataFrame, percent: int = 85, block: int = 500, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Groups of documents that are linked, directly or through others.

    Two documents are linked if they share at least ``percent`` hundredths of
    the union of their shingles.  Returns a row for each row of ``docs``:
    ``doc_id``, ``text_hash`` (``xxhash64`` of the text), ``n_shingles``,
    ``component_id`` (smallest id of the group) and ``kept`` (whether that is
    this one).  Texts that are null or have no word are alone in their group.
    Documents without id take no part: they are kept, their ``component_id``
    is null.  Rows that repeat an id are each judged by their own text.

    ``block`` bounds the documents that one task compares, not the groups.
    """
    small_batches(docs.sparkSession)
    width = band_width(percent)

    @F.pandas_udf(SKETCH)
    def sketched(texts: pd.Series) -> pd.DataFrame:
        return sketch(texts, width)

    texts = docs.select(column(id_col).cast("long").alias("doc_id"), F.xxhash64(column(text_col)).alias("text_hash"),
                        F.coalesce(column(text_col), F.lit("")).alias("text"))
    sketches = reliable_checkpoint(texts.select("doc_id", "text_hash", sketched("text").alias("s")).select(
        "doc_id", "text_hash", "s.*"))
    named = sketches.where("doc_id is not null and n_shingles > 0")
    # texts with equal sets go on as one, so that copies cost no more than their row
    firsts = reliable_checkpoint(named.groupBy("name_a", "name_b").agg(F.min("doc_id").alias("first")))
    single = named.join(firsts.select(F.col("first").alias("doc_id")).distinct(), "doc_id")
    family = reliable_checkpoint(families(single, least_agreement(percent)))
    members = family.toDF("doc_id", "family").union(family.select("component", "component").distinct())
    linked_to = connected_components(link_families(texts.select("doc_id", "text"), members, percent, block))
    groups = reliable_checkpoint(firsts.join(linked_to.toDF("first", "component"), "first", "left").select(
        "name_a", "name_b", F.coalesce("component", "first").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sketches.join(groups, ["name_a", "name_b"], "left").select(
        "doc_id", "text_hash", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """One document of each group, with the columns of ``docs``; rows that
    repeat both id and text count as one document."""
    found = group_duplicates(docs, id_col=id_col, text_col=text_col, **settings)
    facts = found.groupBy("doc_id", "text_hash").agg(F.count("*").alias("times"), F.first("kept").alias("kept"))
    # documents that are neither repeated nor dropped pass without a shuffle
    changed = reliable_checkpoint(facts.where("times > 1 or not kept").select("doc_id", "text_hash", "kept"))
    rows = may_be_among(docs.select(F.struct(*[column(c) for c in docs.columns]).alias("row"), column(id_col).alias("id")), F.col("id"),
                        changed.select("doc_id"))
    others = attach(rows.where("among").select("row.*"), changed, id_col, text_col)
    repeated = others.where("kept").dropDuplicates(["doc_id", "text_hash"])
    return rows.where("not among").select("row.*").unionByName(
        others.where("text_hash is null").unionByName(repeated).select("row.*"))
