"""The stages from raw documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline

from .conftest import prose


def test_stages_take_effect_in_order(spark, make_docs, tmp_path):
    passage = prose(800, 60)
    good = {i: prose(i) for i in range(10)}
    docs = make_docs(*good.items(), (20, good[3]), (21, f"{good[4]} more"), (22, f"{prose(22)} {passage}"), (23, f"{passage} {prose(23)}"),
                     (30, None), (31, ""), (32, "too short"), (33, "1 2 3 4 5 6 7 " * 20), (None, prose(34)), (0, good[0]))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    left = [spark.read.parquet(f"{tmp_path}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left.append(stage(spark, left[-1], str(tmp_path)))
        assert left[-1].columns == docs.columns
    ids = [sorted((r.doc_id for r in d.select("doc_id").collect()), key=str) for d in left]
    assert not {30, 31, 32, 33} & set(ids[1]) and set(ids[1]) >= {*good, 20, 21, 22, 23, None}
    assert ids[2] == ids[1]
    assert ids[3] == sorted([*good, 22, 23, None], key=str)
    texts = {r.doc_id: r.text for r in left[4].collect()}
    assert passage in texts[22] and passage[20:] not in texts[23] and {i: texts[i] for i in good} == good
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(ids[3])


def test_stages_take_empty_tables(spark, make_docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_docs(), "").count() == 0
