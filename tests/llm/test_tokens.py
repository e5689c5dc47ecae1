"""Token counts, piece encoding and packing against the tokenizer libraries."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from dispersa.llm import packing, pieces, text, token_counts


@pytest.fixture(scope="module")
def model_file(tokenizer_dir):
    return f"{tokenizer_dir}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def texts(odd_texts):
    rng = random.Random(3)
    return odd_texts + ["".join(rng.choice("ab▁ é\n.,1\x00<>xyzthe") for _ in range(rng.randint(1, 80))) for _ in range(300)]


def test_counts_equal_the_library(make_docs, texts, model_file):
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    docs = make_docs(*enumerate(texts), (None, "no id"), (3, texts[3]))
    got = token_counts.count_tokens(docs, model_file, limit=100).collect()
    want = [(i, len((t or "").encode()), len(model.encode(t or "")), len(model.encode(t or "")) > 100)
            for i, t in [*enumerate(texts), (None, "no id"), (3, texts[3])]]
    assert sorted(map(repr, (tuple(r) for r in got))) == sorted(map(repr, want))
    assert token_counts.count_tokens(docs.limit(0), model_file).count() == 0


def test_pieces_equal_the_library_and_decode(make_docs, texts, model_file):
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    docs = make_docs(*enumerate(texts)).withColumn("ids", pieces.encode(F.col("text"), model_file))
    for row in docs.withColumn("again", pieces.decode(F.col("ids"), model_file)).collect():
        if row.text is None:
            assert row.ids is None and row.again is None
        else:
            assert row.ids == model.encode(row.text), row.doc_id
            assert row.again == row.text.replace("▁", " "), row.doc_id


def test_decoding_bytes_that_are_no_character(spark, model_file):
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [model.piece_to_id("<0xE3>"), model.piece_to_id("▁a")]
    got = spark.createDataFrame([(ids,)], "ids array<int>").select(pieces.decode(F.col("ids"), model_file)).first()[0]
    assert got == model.decode(ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_packing_cuts_each_document_into_powers_of_two(make_docs, texts, tokenizer_dir, name):
    tokenizer = tokenizers.Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    rows = packing.pack(make_docs(*enumerate(texts), (3, texts[3])), f"{tokenizer_dir}/{name}", longest=256).collect()
    assert len({r.sequence_id for r in rows}) == len(rows) and {r.offset for r in rows} == {0}
    by_doc = {}
    for r in sorted(rows, key=lambda r: r.start):
        assert r.length == len(r.ids) <= 256 and r.length & (r.length - 1) == 0
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        by_doc.setdefault(r.doc_id, []).append(r)
    twice = by_doc.pop(3)
    assert len(twice) % 2 == 0
    for doc, found in by_doc.items():
        want = tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [0]
        assert [i for r in found for i in r.ids] == want and {r.doc_tokens for r in found} == {len(want)}


def test_packing_needs_a_power_of_two(make_docs, tokenizer_dir):
    with pytest.raises(ValueError, match="power of two"):
        packing.pack(make_docs((1, "a")), f"{tokenizer_dir}/byte_bpe_50k.json", longest=1000)
    assert packing.pack(make_docs(), f"{tokenizer_dir}/byte_bpe_50k.json").count() == 0


def test_tasks_of_a_worker_share_one_encoder(tokenizer_dir):
    """Otherwise the words that earlier tasks remembered pile up in its memory."""
    first = packing.encoder_for(f"{tokenizer_dir}/byte_bpe_50k.json")
    ids = first.encode(["one more word", "word, word"])
    again = packing.encoder_for(f"{tokenizer_dir}/byte_bpe_50k.json")
    assert again is first and again.encode(["one more word", "word, word"]) == ids == first.whole(["one more word", "word, word"])


def test_a_task_forgets_its_words_when_it_ends(tokenizer_dir):
    """Otherwise they take memory from whatever the worker does next."""
    file = f"{tokenizer_dir}/byte_bpe_50k.json"
    with packing.lent_encoder(file) as encoder:
        encoder.encode(["one more word, and another"])
        assert encoder.known
    assert not encoder.known
    with packing.lent_encoder(file) as again:
        assert again is encoder and again.encode(["one more word"]) == again.whole(["one more word"])


def test_remembered_words_stay_within_their_room():
    known = text.KnownWords(lambda words: [len(w) for w in words], lambda w: False, len, room=10)
    for i in range(0, 100, 5):
        words = {f"w{i + j}" for j in range(5)}
        known.learn(words)
        assert len(known) <= 10 and all(known[w] == len(w) for w in words)
