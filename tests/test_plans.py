"""Physical-plan checks: counting stays in the JVM with partial aggregation,
scans read only the needed columns, and probe distances need no join."""

from __future__ import annotations

import os

from dispersa.plans import counting, points


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_class_counts_partial_aggregate_and_pruned_scan(spark, data_root):
    df = counting.class_counts(spark, os.path.join(data_root, "sf0.01"))
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "partial_count" in text
    assert "ReadSchema: struct<label:string>" in text
    assert "Python" not in text and "ArrowEval" not in text


def test_bucketed_counts_read_two_columns(spark, data_root):
    df = counting.class_counts_bucketed(spark, os.path.join(data_root, "sf0.01"))
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "ReadSchema: struct<record_id:bigint,label:string>" in text
    assert "Python" not in text


def test_nearest_probe_is_a_single_projection(spark, data_root):
    df = points.nearest_probe(spark, os.path.join(data_root, "sf0.01"))
    text = plan_of(df)
    assert "Join" not in text and "Exchange" not in text
    assert "Python" not in text
