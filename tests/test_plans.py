"""Physical plans: filters reach the scans, rank filters become group limits, and no
plan uses a Python UDF or a Cartesian product."""

from __future__ import annotations

import os

import pytest

from basketflow.plans import jobs


def plan(df) -> str:
    """The text ``df.explain("extended")`` prints."""
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "extended")


BAD = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture(scope="module")
def folder(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", ["generate_candidates_batch", "rank_recommendations",
                                  "recommend_next_purchases", "publish_from_history",
                                  "evaluate_list_hits", "support_threshold_sweep", "build_item_model",
                                  "list_coverage", "replay_daily_runs", "two_hop_next_items",
                                  "daily_order_funnel", "ingest_shop_orders", "model_drift",
                                  "list_diversity", "list_rebuy_share", "hit_rate_by_rank"])
def test_no_python_and_no_cartesian(spark, folder, name):
    text = plan(getattr(jobs, name)(spark, folder))
    for bad in BAD:
        assert bad not in text, f"{name} plans {bad}"


def test_nightly_window_is_pushed_to_the_scan(spark, folder):
    text = plan(jobs.generate_candidates_batch(spark, folder))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "shop_orders" in line][0]
    assert "GreaterThanOrEqual(created_at" in scan and "LessThan(created_at" in scan
    assert "ingested_at" not in scan.split("ReadSchema")[1]


def test_rank_filters_become_group_limits(spark, folder):
    assert "WindowGroupLimit" in plan(jobs.top_next_items(spark, folder))
    text = plan(jobs.rank_recommendations(spark, folder, "2025-03-04", "2025-04-01"))
    assert "WindowGroupLimit" in text
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "updated_at" in scan and "GreaterThanOrEqual(updated_at" in scan
    assert "name" not in scan.split("ReadSchema")[1]


def test_model_and_catalog_are_broadcast(spark, folder):
    text = plan(jobs.generate_candidates_batch(spark, folder))
    assert text.count("BroadcastHashJoin") >= 2


def test_broadcast_only_within_the_size_check(spark):
    from basketflow.operators import joins
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(50).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        within = big.join(joins.broadcast_if_bounded(small, max_rows=50), "k")
        beyond = big.join(joins.broadcast_if_bounded(small, max_rows=49), "k")
        assert "BroadcastHashJoin" in plan(within) and "BroadcastHashJoin" not in plan(beyond)
        assert within.count() == beyond.count() == 50
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert joins.broadcast_row_limit(small) == joins.BROADCAST_BYTE_LIMIT // (16 + 8)
