"""Ranking candidate history into per-customer recommendation lists.

The nightly ranking keeps each customer's newest batch in a date range, weighs every
row by the support-damped rule, keeps the heaviest row per recommended item, ranks the
items and joins the best ``k`` into a comma-joined list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow import config
from basketflow.functions import as_date, damped_weight, in_range, join_ids


def _midnight(value) -> Column | None:
    return None if value is None else as_date(value).cast("timestamp_ntz")


def filter_batch_range(history: DataFrame, begin=None, end=None) -> DataFrame:
    """History rows stamped in ``[midnight(begin), midnight(end))``; a missing bound is open.

    When the history carries its ``batch_date`` partition column the same range is put
    on it as well, so only the partitions of the range are listed and read.
    """
    b, e = _midnight(begin), _midnight(end)
    out = history.filter(in_range(F.col("updated_at"), b, e))
    if "batch_date" in history.columns:
        out = out.filter(in_range(F.col("batch_date"),
                                  None if begin is None else as_date(begin),
                                  None if end is None else as_date(end)))
    return out


def score_candidates(df: DataFrame, threshold: float | Column = config.SUPPORT_THRESHOLD) -> DataFrame:
    """Every row plus ``weight``, the support-damped score."""
    return df.withColumn("weight", damped_weight(F.col("score"), F.col("support"), threshold))


def usable(df: DataFrame) -> DataFrame:
    """Rows a ranking can use: with a customer and a recommended item."""
    return df.filter(F.col("customer_id").isNotNull() & F.col("next_sku").isNotNull())


def latest_batch(history: DataFrame, begin=None, end=None, by: tuple[str, ...] = ()) -> DataFrame:
    """Every usable row of each customer's newest batch within the range.

    The newest stamp is a partial aggregate per customer and rows are kept by a semi-join
    on ``(customer, stamp)``; rows tied on the stamp and repeated rows all stay.
    """
    rows = usable(filter_batch_range(history, begin, end))
    keys = [*by, "customer_id"]
    newest = rows.groupBy(*keys).agg(F.max("updated_at").alias("updated_at"))
    return rows.join(newest, [*keys, "updated_at"], "left_semi").select(*rows.columns)


def _best_row_key(*leading: Column) -> Column:
    """Sort key whose maximum is the preferred row: ``leading`` first, then the greatest
    weight with NULL above every number, then the smaller order_id, then the smaller sku.
    ``bitwise_not`` turns "smaller id first" into "greater first" without overflow."""
    return F.struct(
        *leading,
        F.col("weight").isNull().alias("w_null"),
        F.col("weight").alias("w"),
        F.bitwise_not(F.col("order_id")).alias("o"),
        F.bitwise_not(F.col("sku")).alias("s"),
    )


def best_per_item(latest: DataFrame, threshold: float | Column = config.SUPPORT_THRESHOLD,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``(customer, next_sku)``: the heaviest, weights never summed.

    A NULL weight counts above every number; ties go to the smaller order_id, then the
    smaller sku. Written as a grouped maximum, so each task reduces its rows before the
    shuffle and a customer with a huge batch never fills one partition.
    """
    scored = latest if "weight" in latest.columns else score_candidates(latest, threshold)
    best = (scored.groupBy(*by, "customer_id", "next_sku")
            .agg(F.max(_best_row_key()).alias("k")))
    return best.select(*by, "customer_id", "next_sku",
                       F.col("k.w").alias("weight"),
                       F.bitwise_not(F.col("k.o")).alias("order_id"),
                       F.bitwise_not(F.col("k.s")).alias("sku"))


def _item_order() -> list[Column]:
    return [F.col("weight").desc_nulls_first(), F.col("next_sku").asc()]


def top_per_customer(best: DataFrame, k: int = config.ITEMS_PER_LIST,
                     by: tuple[str, ...] = ()) -> DataFrame:
    """Each customer's ``k`` heaviest items ranked from 1: weight descending with NULL
    first, then the smaller next_sku. The rank filter becomes a per-task group limit,
    so at most ``k`` rows per customer leave each task."""
    w = Window.partitionBy(*by, "customer_id").orderBy(*_item_order())
    return (best.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select(*by, "customer_id", "rank", "next_sku", "weight"))


def collect_lists(ranked: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per customer: ``recommends``, the item ids joined by ',' in rank order,
    and ``n_items``. Groups hold at most ``k`` rows."""
    agg = ranked.groupBy(*by, "customer_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "next_sku"))).alias("items"))
    return agg.select(*by, "customer_id",
                      join_ids(F.transform("items", lambda x: x["next_sku"])).alias("recommends"),
                      F.size("items").cast("int").alias("n_items"))


def ranked_items(history: DataFrame, begin=None, end=None,
                 threshold: float | Column = config.SUPPORT_THRESHOLD,
                 k: int = config.ITEMS_PER_LIST, by: tuple[str, ...] = ()) -> DataFrame:
    """Top ``k`` ranked items per customer of the newest batch in the range, in one pass.

    Same result as ``top_per_customer(best_per_item(latest_batch(...)))`` with fewer
    shuffles. Rows are dealt by customer and item before the heaviest is chosen: few repeat,
    and a task that expands baskets would otherwise hold all the candidates it makes. The
    number of parts is given, as Spark would merge them by their much smaller compressed size. Ranked
    by stamp first, a customer's ``k`` first items hold the best of the newest batch, and
    those of older ones are then left out.
    """
    rows = usable(filter_batch_range(history, begin, end))
    weight = damped_weight(F.col("score"), F.col("support"), threshold)
    parts = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    best = (rows.select(*by, "customer_id", "next_sku", "updated_at", weight.alias("weight"))
            .repartition(parts, "customer_id", "next_sku")
            .groupBy(*by, "customer_id", "next_sku", "updated_at")
            .agg(F.max("weight").alias("heaviest"), F.max(F.col("weight").isNull()).alias("missing"))
            .select(*by, "customer_id", "next_sku", "updated_at", F.when(~F.col("missing"), F.col("heaviest")).alias("weight")))
    order = Window.partitionBy(*by, "customer_id").orderBy(F.desc("updated_at"), *_item_order())
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .withColumn("newest", F.first("updated_at").over(order))
            .filter(F.col("updated_at") == F.col("newest"))
            .select(*by, "customer_id", "rank", "next_sku", "weight"))


def rank_recommendations(history: DataFrame, begin=None, end=None,
                         threshold: float | Column = config.SUPPORT_THRESHOLD,
                         k: int = config.ITEMS_PER_LIST, by: tuple[str, ...] = ()) -> DataFrame:
    """``(customer_id, recommends)`` for every customer with a candidate in the range."""
    lists = collect_lists(ranked_items(history, begin, end, threshold, k, by), by)
    return lists.select(*by, "customer_id", "recommends")
