"""Monitoring and offline evaluation reports over orders, history and lists.

Reports over many run days compute every day in one pass, keyed by the run date,
instead of looping over days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow import config
from basketflow.functions import as_date, damped_weight, in_range, run_stamp
from basketflow.operators import ranking
from basketflow.operators.candidates import top_next_items
from basketflow.operators.joins import broadcast_if_bounded
from basketflow.operators.purchases import latest_basket, purchase_lines, source_ok, status_ok


def _day_list(spark: SparkSession, first_day: dt.date, last_day: dt.date, name: str) -> DataFrame:
    """One row per date from ``first_day`` to ``last_day`` inclusive."""
    return spark.range(1).select(F.explode(F.sequence(as_date(first_day), as_date(last_day),
                                                      F.expr("INTERVAL 1 DAY"))).alias(name))


def late_order_report(orders: DataFrame, run_time: dt.time = config.RUN_TIME) -> DataFrame:
    """Per order date: orders, and orders that first reached the feed at or after the
    nightly run that should have read them (``date + 1 day + run_time``)."""
    per_order = orders.groupBy("order_id").agg(
        F.min("ingested_at").alias("first_seen"),
        F.collect_set(F.to_date("created_at")).alias("dates"))
    per_day = per_order.select("order_id", "first_seen", F.explode("dates").alias("order_date"))
    late = F.col("first_seen") >= run_stamp(F.date_add("order_date", 1), run_time)
    return per_day.groupBy("order_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum(F.coalesce(late, F.lit(False)).cast("long")).cast("bigint").alias("late_orders"))


def daily_order_funnel(orders: DataFrame, lines: DataFrame, products: DataFrame,
                       cfg: config.RecommendConfig = config.DEFAULTS) -> DataFrame:
    """Per order date: orders, orders passing the status and channel filters, valid
    purchase lines (repeats counted) and distinct buyers among them."""
    kept = status_ok(cfg.excluded_statuses) & source_ok(cfg.allowed_sources)
    heads = orders.groupBy(F.to_date("created_at").alias("order_date")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(F.when(kept, F.col("order_id"))).alias("kept_orders"))
    paid = purchase_lines(orders, lines, products, cfg=cfg).groupBy(
        F.to_date("created_at").alias("order_date")).agg(
        F.count(F.lit(1)).alias("paid_lines"),
        F.count_distinct("customer_id").alias("buyers"))
    j = heads.join(paid, "order_date", "left")
    return j.select("order_date", F.col("orders").cast("bigint"), F.col("kept_orders").cast("bigint"),
                    F.coalesce("paid_lines", F.lit(0)).cast("bigint").alias("paid_lines"),
                    F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"))


def run_day_baskets(orders: DataFrame, lines: DataFrame, products: DataFrame,
                    first_day: dt.date, last_day: dt.date,
                    cfg: config.RecommendConfig = config.DEFAULTS) -> DataFrame:
    """Latest baskets of every run date's one-day window, keyed by ``run_date``."""
    begin = as_date(first_day - dt.timedelta(days=1)).cast("timestamp_ntz")
    end = as_date(last_day).cast("timestamp_ntz")
    o = (orders.filter(in_range(F.col("created_at"), begin, end))
         .withColumn("run_date", F.date_add(F.to_date("created_at"), 1)))
    pl = purchase_lines(o, lines, products, cfg=cfg, extra_order_columns=("run_date",))
    return latest_basket(pl, by=("run_date",))


def list_coverage(spark: SparkSession, orders: DataFrame, lines: DataFrame, products: DataFrame,
                  model: DataFrame, first_day: dt.date, last_day: dt.date,
                  cfg: config.RecommendConfig = config.DEFAULTS) -> DataFrame:
    """Per run date: customers with a valid basket, those whose basket holds a SKU the
    model knows, and the covered share (NULL without buyers). Every date is listed."""
    baskets = run_day_baskets(orders, lines, products, first_day, last_day, cfg)
    model_skus = top_next_items(model, cfg.successors_per_sku).select("sku").distinct()
    known = broadcast_if_bounded(model_skus.withColumn("known", F.lit(True)), bound=model)
    per_customer = (baskets.join(known, "sku", "left")
                    .groupBy("run_date", "customer_id")
                    .agg(F.max(F.coalesce("known", F.lit(False))).alias("known")))
    counts = per_customer.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum(F.col("known").cast("long")).alias("covered"))
    days = _day_list(spark, first_day, last_day, "run_date")
    j = days.join(counts, "run_date", "left")
    buyers = F.coalesce("buyers", F.lit(0)).cast("bigint")
    covered = F.coalesce("covered", F.lit(0)).cast("bigint")
    return j.select("run_date", buyers.alias("buyers"), covered.alias("covered"),
                    F.when(buyers > 0, covered.cast("double") / buyers.cast("double")).alias("coverage"))


def item_exposure(ranked: DataFrame) -> DataFrame:
    """Per recommended item: lists holding it, lists ranking it first, mean rank."""
    return ranked.groupBy("next_sku").agg(
        F.count(F.lit(1)).cast("bigint").alias("lists"),
        F.sum((F.col("rank") == 1).cast("long")).cast("bigint").alias("top1"),
        F.avg(F.col("rank").cast("double")).alias("mean_rank"))


def history_batches(history: DataFrame) -> DataFrame:
    """One row per batch stamp: date, rows, customers, and whether an earlier batch ran
    the same day (a rerun)."""
    per_stamp = history.filter(F.col("updated_at").isNotNull()).groupBy("updated_at").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"))
    first = F.min("updated_at").over(Window.partitionBy(F.to_date("updated_at")))
    return per_stamp.select("updated_at", F.to_date("updated_at").alias("batch_date"), "rows",
                            "customers", (F.col("updated_at") > first).alias("rerun"))


def daily_ranked_items(history: DataFrame, first_day: dt.date, last_day: dt.date,
                       threshold: float | Column = config.SUPPORT_THRESHOLD,
                       extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Ranked items of each run date ``d``'s lists (the ranking over ``[d, d + 1)``),
    for every date from ``first_day`` to ``last_day``, keyed by ``run_date``."""
    h = ranking.filter_batch_range(history, first_day, last_day + dt.timedelta(days=1)) \
        .withColumn("run_date", F.to_date("updated_at"))
    return ranking.ranked_items(h, threshold=threshold, by=(*extra_keys, "run_date"))


def mark_bought(ranked: DataFrame, orders, lines, products, first_day, last_day, horizon_days,
                cfg: config.RecommendConfig = config.DEFAULTS) -> DataFrame:
    """``ranked`` with ``hit``: whether the customer bought the item on
    ``[run_date, run_date + horizon_days)``.

    Purchases are reduced to the set of days per customer and item, so the join adds no
    rows whatever the horizon."""
    begin = as_date(first_day).cast("timestamp_ntz")
    end = as_date(last_day + dt.timedelta(days=horizon_days)).cast("timestamp_ntz")
    bought = (purchase_lines(orders, lines, products, cfg=cfg)
              .filter(in_range(F.col("created_at"), begin, end))
              .groupBy("customer_id", F.col("sku").alias("next_sku"))
              .agg(F.collect_set(F.to_date("created_at")).alias("days")))
    in_horizon = F.exists("days", lambda day: in_range(day, F.col("run_date"),
                                                       F.date_add("run_date", horizon_days)))
    return (ranked.join(bought, ["customer_id", "next_sku"], "left")
            .withColumn("hit", F.coalesce(in_horizon, F.lit(False))).drop("days"))


def list_hits(ranked: DataFrame, orders, lines, products, first_day, last_day, horizon_days,
              keys: tuple[str, ...] = (), cfg: config.RecommendConfig = config.DEFAULTS) -> DataFrame:
    """Per ``(keys, run_date, customer)`` list: whether the customer bought a listed item
    within ``horizon_days`` of the run date."""
    marked = mark_bought(ranked, orders, lines, products, first_day, last_day, horizon_days, cfg)
    return marked.groupBy(*keys, "run_date", "customer_id").agg(F.max("hit").alias("hit"))


def evaluate_list_hits(history: DataFrame, orders, lines, products, first_day: dt.date,
                       last_day: dt.date, horizon_days: int = 7,
                       cfg: config.RecommendConfig = config.DEFAULTS) -> DataFrame:
    """Per run date with lists: customers listed, those who bought a listed item within
    the horizon, and the hit rate."""
    ranked = daily_ranked_items(history, first_day, last_day, cfg.support_threshold)
    per_list = list_hits(ranked, orders, lines, products, first_day, last_day, horizon_days, cfg=cfg)
    agg = per_list.groupBy("run_date").agg(F.count(F.lit(1)).cast("bigint").alias("customers"),
                                           F.sum(F.col("hit").cast("long")).cast("bigint").alias("hits"))
    return agg.withColumn("hit_rate", F.col("hits").cast("double") / F.col("customers").cast("double"))


def support_threshold_sweep(spark: SparkSession, history: DataFrame, orders, lines, products,
                            first_day: dt.date, last_day: dt.date, horizon_days: int = 7,
                            thresholds: tuple[int, ...] = (50, 100, 200, 300, 500, 1000),
                            cfg: config.RecommendConfig = config.DEFAULTS) -> DataFrame:
    """Offline hit rate of the daily lists for each candidate support threshold.

    One scan reduces the history to a row per run date, customer and item that holds the
    greatest weight under every threshold; only these rows are repeated per threshold."""
    newest = ranking.latest_batch(history.withColumn("run_date", F.to_date("updated_at")), first_day,
                                  last_day + dt.timedelta(days=1), by=("run_date",))

    def heaviest(threshold: int) -> Column:
        weight = damped_weight(F.col("score"), F.col("support"), threshold)
        return F.max(F.struct(weight.isNull().alias("missing"), weight.alias("weight")))["weight"]

    best = (newest.groupBy("run_date", "customer_id", "next_sku")
            .agg(F.array(*[F.struct(F.lit(int(t)).alias("threshold"), heaviest(t).alias("weight"))
                           for t in thresholds]).alias("weights"))
            .select("run_date", "customer_id", "next_sku", F.inline("weights")))
    ranked = ranking.top_per_customer(best, by=("threshold", "run_date"))
    per_list = list_hits(ranked, orders, lines, products, first_day, last_day, horizon_days,
                         keys=("threshold",), cfg=cfg)
    agg = per_list.groupBy("threshold").agg(F.count(F.lit(1)).alias("customers"),
                                            F.sum(F.col("hit").cast("long")).alias("hits"))
    all_t = spark.createDataFrame([(int(t),) for t in thresholds], "threshold int")
    j = all_t.join(agg, "threshold", "left")
    customers = F.coalesce("customers", F.lit(0)).cast("bigint")
    hits = F.coalesce("hits", F.lit(0)).cast("bigint")
    return j.select(F.col("threshold").cast("int"), customers.alias("customers"), hits.alias("hits"),
                    F.when(customers > 0, hits.cast("double") / customers.cast("double")).alias("hit_rate"))


def list_churn(history: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per run date with lists: listed customers, those also listed the day before,
    those whose list text changed, and new customers."""
    ranked = daily_ranked_items(history, first_day - dt.timedelta(days=1), last_day)
    lists = ranking.collect_lists(ranked, by=("run_date",)).select("run_date", "customer_id", "recommends")
    before = lists.select(F.date_add("run_date", 1).alias("run_date"), "customer_id",
                          F.col("recommends").alias("before"))
    today = lists.filter(in_range(F.col("run_date"), as_date(first_day),
                                  as_date(last_day + dt.timedelta(days=1))))
    j = today.join(before, ["run_date", "customer_id"], "left")
    rep = F.col("before").isNotNull()
    agg = j.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("listed"),
        F.sum(rep.cast("long")).alias("repeat"),
        F.sum((rep & (F.col("before") != F.col("recommends"))).cast("long")).alias("changed"))
    return agg.select("run_date", F.col("listed").cast("bigint"), F.col("repeat").cast("bigint"),
                      F.col("changed").cast("bigint"),
                      (F.col("listed") - F.col("repeat")).cast("bigint").alias("new_customers"))


def list_diversity(history: DataFrame, first_day: dt.date, last_day: dt.date,
                   top_items: int = 10) -> DataFrame:
    """Per run date with lists: listed customers, list slots (listed items, one per
    customer and item), distinct items, the distinct share of slots, and the share of
    slots taken by the ``top_items`` most listed items (ties to the smaller id).

    Slot counts per ``(run_date, item)`` are partial aggregates, so an item on most
    lists costs one row per task; the top items of a day are a per-task group limit.
    """
    ranked = daily_ranked_items(history, first_day, last_day)
    per_item = ranked.groupBy("run_date", "next_sku").agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("rank") == 1).cast("long")).alias("firsts"))
    per_day = per_item.groupBy("run_date").agg(
        F.sum("firsts").alias("listed"), F.sum("n").alias("slots"),
        F.count(F.lit(1)).alias("distinct_items"))
    w = Window.partitionBy("run_date").orderBy(F.col("n").desc(), F.col("next_sku").asc())
    top = (per_item.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= top_items)
           .groupBy("run_date").agg(F.sum("n").alias("top_slots")))
    j = per_day.join(top, "run_date")
    slots = F.col("slots").cast("double")
    return j.select("run_date", F.col("listed").cast("bigint"), F.col("slots").cast("bigint"),
                    F.col("distinct_items").cast("bigint"),
                    (F.col("distinct_items").cast("double") / slots).alias("distinct_share"),
                    (F.col("top_slots").cast("double") / slots).alias("top_items_share"))


def list_rebuy_share(history: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per run date with lists: how much of the lists repeats the customer's own basket.

    Lists keep items the customer just bought. For each run date: listed customers,
    list slots, slots holding a SKU of the customer's basket (the SKUs of the newest
    batch the list was ranked from), their share, lists with at least one such item and
    lists that put one first. A basket SKU is found by comparing its newest stamp with
    the customer's newest stamp, both partial aggregates, so a hot customer's rows are
    reduced in every task before any shuffle.
    """
    ranked = daily_ranked_items(history, first_day, last_day)
    rows = ranking.usable(ranking.filter_batch_range(history, first_day, last_day + dt.timedelta(days=1))) \
        .withColumn("run_date", F.to_date("updated_at"))
    per_sku = rows.groupBy("run_date", "customer_id", "sku").agg(F.max("updated_at").alias("t"))
    newest = per_sku.groupBy("run_date", "customer_id").agg(F.max("t").alias("t"))
    basket = (per_sku.join(newest, ["run_date", "customer_id", "t"], "left_semi")
              .select("run_date", "customer_id", F.col("sku").alias("next_sku"), F.lit(True).alias("rebuy")))
    marked = ranked.join(basket, ["run_date", "customer_id", "next_sku"], "left")
    rebuy = F.coalesce(F.col("rebuy"), F.lit(False))
    per_list = marked.groupBy("run_date", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(rebuy.cast("long")).alias("r"),
        F.max(rebuy & (F.col("rank") == 1)).alias("top"))
    agg = per_list.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("listed"), F.sum("n").alias("slots"), F.sum("r").alias("rebuy_slots"),
        F.count(F.when(F.col("r") > 0, 1)).alias("lists_with_rebuy"),
        F.count(F.when(F.col("top"), 1)).alias("top_rebuys"))
    return agg.select("run_date", F.col("listed").cast("bigint"), F.col("slots").cast("bigint"),
                      F.col("rebuy_slots").cast("bigint"),
                      (F.col("rebuy_slots").cast("double") / F.col("slots").cast("double")).alias("rebuy_share"),
                      F.col("lists_with_rebuy").cast("bigint"), F.col("top_rebuys").cast("bigint"))


def hit_rate_by_rank(history: DataFrame, orders, lines, products, first_day: dt.date,
                     last_day: dt.date, horizon_days: int = 7,
                     cfg: config.RecommendConfig = config.DEFAULTS) -> DataFrame:
    """Per list position: items listed at that rank over all run dates of the range,
    those the customer bought within ``horizon_days`` of the run date, and the share.
    Shows whether the lower ranks of a list earn their place."""
    ranked = daily_ranked_items(history, first_day, last_day, cfg.support_threshold)
    marked = mark_bought(ranked, orders, lines, products, first_day, last_day, horizon_days, cfg)
    agg = marked.groupBy("rank").agg(F.count(F.lit(1)).alias("items"),
                                     F.count_if("hit").alias("bought"))
    return agg.select(F.col("rank").cast("int"), F.col("items").cast("bigint"),
                      F.col("bought").cast("bigint"),
                      (F.col("bought").cast("double") / F.col("items").cast("double")).alias("hit_rate"))
