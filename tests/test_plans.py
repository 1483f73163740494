"""Plan shape: built-in expressions only, pushed-down filters, partial aggregation."""

import os

import pytest

from linetally.plans import access, corpus, purchases


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_word_count_pre_aggregates_before_shuffle(spark, small):
    plan = plan_text(corpus.word_count(spark, small))
    assert "partial_count" in plan
    assert plan.index("partial_count") > plan.index("Exchange")


def test_scan_prunes_columns_and_pushes_null_filter(spark, small):
    plan = plan_text(access.host_mean_bytes(spark, small))
    assert "PushedFilters: [IsNotNull(line)" in plan or "IsNotNull(line)" in plan
    assert "ReadSchema: struct<file_path:string,line:string>" in plan


def test_shares_join_pre_aggregated_totals(spark, small):
    plan = plan_text(purchases.relative_freq_pairs(spark, small))
    assert "partial_count" in plan and "partial_sum" in plan
    assert "Window" not in plan
