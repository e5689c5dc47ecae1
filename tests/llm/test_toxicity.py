"""Toxicity scores on made-up sentences, and on held-out labels."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from dispersa.llm import reports, toxicity

ABUSE = ["they are all idiots", "what worthless trash", "such stupid losers"]
PRAISE = ["they baked fine bread", "a lovely quiet street", "we met for tea"]


def made_up(spark):
    """Invented posts in which one group is named mostly in abuse, another mostly in kind words."""
    rng, rows = random.Random(3), []
    for i in range(600):
        toxic = i % 3 == 0
        group = rng.choices(["muslims", "christians", None], [6, 1, 3] if toxic else [1, 6, 3])[0]
        said = rng.choice(ABUSE if toxic and rng.random() < 0.8 else PRAISE)
        rows.append((i, (f"Look at the {group}. " if group else "") + said + f" number{i}.", int(toxic), "clash"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    return docs.select("doc_id", "text", "score"), docs.select("doc_id", "toxic")


def test_group_names_do_not_change_the_score(spark):
    docs, labels = made_up(spark)
    plain, fair = (toxicity.fit(docs, labels, fairness=f) for f in (0, 50))
    neutral = "Look at the {}. They baked fine bread."

    def gap(model):
        return abs(model.score(neutral.format("muslims")) - model.score(neutral.format("christians")))

    assert gap(plain) > 0.1 > 10 * gap(fair)
    for model in (plain, fair):
        assert model.score("What worthless trash.") > 0.5 > model.score("We met for tea.")
    # groups that no labelled text names are scored alike from the start
    assert fair.score(neutral.format("hindus")) == fair.score(neutral.format("sikhs"))


def test_odd_rows_and_labels(spark, odd_texts, make_docs):
    docs, labels = made_up(spark)
    odd_labels = labels.unionByName(spark.createDataFrame([(None, 1), (1, None), (2, 7), (999_999, 1), (3, 1), (3, 0)], "doc_id long, toxic int"))
    model = toxicity.fit(docs.unionByName(docs.selectExpr("null as doc_id", "null as text", "score")), odd_labels)
    table = make_docs(*enumerate(odd_texts), (0, "What worthless trash."), (None, "What worthless trash."))
    rows = toxicity.mark_toxic(table, model).collect()
    assert len(rows) == len(odd_texts) + 2
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    empty = {r.score for r in rows if r.doc_id in (1, 2)}
    assert len(empty) == 1 and max(empty) < 0.5
    assert [r.predicted for r in rows[-2:]] == [1, 1]
    assert toxicity.mark_toxic(table.limit(0), model).count() == 0


def test_nothing_to_learn_from(spark):
    docs, labels = made_up(spark)
    for some, score in ((labels.limit(0), 0.0), (labels.where("toxic = 0"), 0.0), (labels.where("toxic = 1"), 1.0)):
        model = toxicity.fit(docs, some)
        assert round(model.score("What worthless trash."), 6) == score
    assert toxicity.fit(docs.limit(0), labels).score("") < 0.5


def test_accuracy_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = reports.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").where("toxic is not null").select(
        "toxic", "predicted", F.col("score")).collect()
    toxic = [r for r in rows if r.toxic]
    assert sum(r.predicted for r in toxic) >= 0.85 * len(toxic)
    assert sum(r.predicted for r in rows if not r.toxic) <= 0.01 * (len(rows) - len(toxic))
