"""Approximate monitoring aggregates that stay cheap at any scale.

Distinct counts use HyperLogLog++ sketches and quantiles Greenwald-Khanna summaries,
both merged across tasks, so no group is ever collected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow import config
from basketflow.operators.ranking import filter_batch_range, score_candidates, usable

# Relative standard deviation of the distinct-count sketches: a 5% tolerance is five
# standard deviations.
DISTINCT_RSD = 0.01
# Logarithm of the registers of the per-item sketches; their deviation is below 1%.
REACH_REGISTERS_LOG2 = 14

# Accuracy of the quantile summaries: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_item_reach(history: DataFrame, begin=None, end=None) -> DataFrame:
    """Per recommended item, the approximate number of distinct customers that had it
    as a candidate in the range.

    There is a sketch per item, and most items reach few customers, so these sketches
    start as short lists of hashes and grow only with the customers they count."""
    rows = usable(filter_batch_range(history, begin, end))
    reach = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", REACH_REGISTERS_LOG2))
    return rows.groupBy("next_sku").agg(reach.cast("double").alias("approx_customers"))


def approx_daily_buyers(purchases: DataFrame) -> DataFrame:
    """Approximate distinct buyers per order date among purchase lines."""
    return purchases.groupBy(F.to_date("created_at").alias("order_date")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("approx_buyers"))


def approx_weight_quantiles(history: DataFrame,
                            threshold: float = config.SUPPORT_THRESHOLD) -> DataFrame:
    """Per batch date: the exact count of weights and their approximate median, 90th
    and 99th percentiles (each an actual weight of that date)."""
    w = score_candidates(history, threshold).filter(F.col("weight").isNotNull())
    agg = w.groupBy(F.to_date("updated_at").alias("batch_date")).agg(
        F.count("weight").alias("n"),
        F.percentile_approx("weight", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"))
    return agg.select("batch_date", F.col("n").cast("bigint"), F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_top_items(history: DataFrame, begin=None, end=None, k: int = 100) -> DataFrame:
    """The ``k`` most frequent candidate items of the range with their counts.

    Items are bounded by the catalog, so the counts are an exact partial aggregate
    (each task pre-counts its rows before the shuffle) and the top ``k`` is taken with
    a bounded per-task heap; the result is within any error allowance.
    """
    rows = filter_batch_range(history, begin, end).filter(F.col("next_sku").isNotNull())
    counts = rows.groupBy("next_sku").agg(F.count(F.lit(1)).cast("double").alias("approx_count"))
    return counts.orderBy(F.col("approx_count").desc(), F.col("next_sku").asc()).limit(k)
