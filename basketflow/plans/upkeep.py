"""Jobs that keep published data right, and jobs that measure what it was worth.

Like the jobs in ``basketflow.plans.jobs`` they take ``(spark, tables_dir, **parameters)``.
Those that change several tables publish all changes at one moment. Without explicit
locations they start from the tables in ``tables_dir`` and write their changes to fresh
folders under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow import config, schemas
from basketflow.operators import credit, ingest, model as model_ops, ranking, serving as serving_ops, together
from basketflow.operators.candidates import expand_candidates, stamp_candidates, top_next_items
from basketflow.operators.joins import broadcast_if_bounded
from basketflow.operators.purchases import best_sellers, latest_basket, purchase_lines
from basketflow.plans import defaults
from basketflow.plans.pipelines import stage
from basketflow.sources.history import PARTITION, CandidateHistory
from basketflow.sources.serving_store import TableSnapshots
from basketflow.sources.tables import Tables, shared_work_dir
from basketflow.sources.versions import publish

# The account that all guest checkouts share.
GUEST_ACCOUNT = 9990001


def _history(spark: SparkSession, t: Tables, path: str | None) -> CandidateHistory:
    if path is not None:
        return CandidateHistory(spark, path)
    return CandidateHistory(spark, shared_work_dir(spark, "history"), base=t.candidate_history)


def _snapshots(spark: SparkSession, t: Tables, name: str, root: str | None) -> TableSnapshots:
    if root is not None:
        return TableSnapshots(spark, root, schemas.TABLE_SCHEMAS[name])
    return TableSnapshots(spark, shared_work_dir(spark, name), schemas.TABLE_SCHEMAS[name], base=t.get(name))


# ---------------------------------------------------------------- what lists were worth


def list_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's lists with the period in which each one held."""
    return credit.list_periods(Tables(spark, tables_dir).candidate_history)


def recommendation_revenue(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Per order date, how much revenue came from items that their buyers' lists held at the
    time of the sale.

    All sale lines are written to ``output_root`` in two parts: ``credited=true`` names for
    each line the stamp of its list and the item's rank there. Repeated deliveries of an
    order count once, repeated order lines each.
    """
    t = Tables(spark, tables_dir)
    root = output_root or shared_work_dir(spark, "credited-sales")
    orders, _ = ingest.clean_shop_orders(t.shop_orders)
    sales = stage(purchase_lines(orders, t.order_lines, t.products)
                  .select("order_id", "customer_id", "created_at", "sku", "amount"), shared_work_dir(spark, "sales"))
    credited = credit.credit_sales(sales, t.candidate_history)
    (credited.withColumn("credited", F.col("rank").isNotNull())
     .write.mode("errorifexists").partitionBy("credited").parquet(root))
    return credit.daily_revenue(spark.read.schema(credited.schema).parquet(root))


def backtest_item_model(spark: SparkSession, tables_dir: str, cutoff=None, horizon_days: int = 7) -> DataFrame:
    """Hits of three ways to list all buyers before ``cutoff`` among their purchases in the
    ``horizon_days`` after it: the item model in use, one rebuilt from earlier orders, and the
    best sellers for everybody. Default cutoff: ``horizon_days`` before the end of the feed.
    """
    t = Tables(spark, tables_dir)
    if cutoff is None:
        cutoff = defaults.order_date_span(t.shop_orders)[1] - dt.timedelta(days=horizon_days - 1)
    begin = dt.datetime.combine(dt.date.fromisoformat(str(cutoff)[:10]), dt.time())
    end = begin + dt.timedelta(days=horizon_days)
    past = stage(purchase_lines(t.shop_orders, t.order_lines, t.products, None, begin), shared_work_dir(spark, "past"))
    future = purchase_lines(t.shop_orders, t.order_lines, t.products, begin, end).select("customer_id", "sku").distinct()
    bought = stage(future.join(past.select("customer_id").distinct(), "customer_id", "left_semi"), shared_work_dir(spark, "future"))
    customers = bought.select("customer_id").distinct()
    baskets = latest_basket(past).join(customers, "customer_id", "left_semi")

    def listed(method: str, model: DataFrame) -> DataFrame:
        joined = expand_candidates(baskets, top_next_items(model), model)
        items = ranking.ranked_items(stamp_candidates(joined, "1970-01-01"))
        return items.select(F.lit(method).alias("method"), "customer_id", F.col("next_sku").alias("sku"))

    rebuilt = stage(model_ops.build_item_model(t.shop_orders, t.order_lines, t.products, begin), shared_work_dir(spark, "model"))
    lists = listed("current_model", t.item_model).union(listed("rebuilt_model", rebuilt))
    hits = lists.join(bought.withColumn("hit", F.lit(True)), ["customer_id", "sku"], "left").groupBy("method", "customer_id").agg(
        F.coalesce(F.max("hit"), F.lit(False)).alias("hit"))
    top = best_sellers(past)
    popular = bought.groupBy("customer_id").agg(F.max(F.col("sku").isin(top) if top else F.lit(False)).alias("hit")).filter(F.lit(bool(top)))
    hits = hits.union(popular.select(F.lit("best_sellers"), "customer_id", "hit"))
    counts = hits.groupBy("method").agg(F.count(F.lit(1)).alias("listed"), F.count(F.when(F.col("hit"), 1)).alias("hits"))
    n = customers.count()
    methods = spark.createDataFrame([(m,) for m in ("current_model", "rebuilt_model", "best_sellers")], "method string")
    known = methods.join(F.broadcast(counts), "method", "left").select(
        "method", F.lit(n).cast("long").alias("customers"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("listed", "hits")])
    return known.withColumn("hit_rate", F.try_divide(F.col("hits").cast("double"), F.col("customers").cast("double")))


# ---------------------------------------------------------------- keeping published data right


def refresh_bought_together(spark: SparkSession, tables_dir: str, k: int = config.SUCCESSORS_PER_SKU,
                            item_lists_root: str | None = None) -> DataFrame:
    """The item-list table after every item's list was replaced by the ``k`` items most often
    bought in the same order. The new table becomes current as a whole."""
    t = Tables(spark, tables_dir)
    snapshots = _snapshots(spark, t, "item_lists", item_lists_root)
    items = stage(purchase_lines(t.shop_orders, t.order_lines, t.products).select("order_id", "sku").distinct(),
                  shared_work_dir(spark, "order-items"))
    pairs = stage(together.pair_counts(items), shared_work_dir(spark, "pairs"))
    return snapshots.publish(together.replace_item_lists(snapshots.current(), together.together_lists(pairs, k)))


def repair_serving_lists(spark: SparkSession, tables_dir: str, as_of=None, serving_root: str | None = None) -> DataFrame:
    """The serving table after items that left the catalog were dropped from all lists and
    empty lists were filled with the best sellers; changed rows are stamped ``as_of`` (default:
    the catch-up run of the order feed)."""
    t = Tables(spark, tables_dir)
    snapshots = _snapshots(spark, t, "serving", serving_root)
    top = best_sellers(purchase_lines(t.shop_orders, t.order_lines, t.products))
    return snapshots.publish(serving_ops.repair_lists(snapshots.current(), t.products, top, as_of or defaults.catch_up_run(t.shop_orders)))


def erase_customers(spark: SparkSession, tables_dir: str, customer_ids: Iterable[int] = (GUEST_ACCOUNT,),
                    history_path: str | None = None, list_lines_root: str | None = None,
                    serving_root: str | None = None) -> DataFrame:
    """Remove customers from the candidate history, the exported list lines and the serving
    table, and report per table how many rows went and how many stay.

    The three tables change at one moment or not at all. Tables without a row of these
    customers, and days of the history without one, are not written. Earlier versions keep
    the rows until their folders are deleted, which an erasure needs done afterwards.
    """
    t = Tables(spark, tables_dir)
    ids = spark.createDataFrame([(int(i),) for i in set(customer_ids)], "erased long")
    history = _history(spark, t, history_path)
    stores = {name: _snapshots(spark, t, name, root) for name, root in (("list_lines", list_lines_root), ("serving", serving_root))}
    user = {"candidate_history": F.col("customer_id"), "serving": F.col("user_id"),
            "list_lines": serving_ops.line_user(F.col("line"))}

    def rows_of(name: str, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(broadcast_if_bounded(ids), user[name] == F.col("erased"), how)

    report, changes = [], []
    for name in user:
        rows = history.read(with_partition=True) if name == "candidate_history" else stores[name].current()
        gone = rows_of(name, rows, "left_semi")
        if name == "candidate_history":
            per_day = gone.groupBy(PARTITION).count().collect()
            removed = sum(r["count"] for r in per_day)
            change = lambda: history.rewritten([r[PARTITION] for r in per_day], lambda old: rows_of(name, old, "left_anti"))
        else:
            removed = gone.count()
            change = lambda: stores[name].replaced(rows_of(name, rows, "left_anti"))
        report.append((name, removed, rows.count() - removed))
        if removed:
            changes.append(change())
    if changes:
        publish(*changes)
    return spark.createDataFrame(report, "table_name string, removed long, kept long")


def roll_back_runs(spark: SparkSession, tables_dir: str, first_day=None, last_day=None, as_of=None,
                   history_path: str | None = None, serving_root: str | None = None) -> DataFrame:
    """Take the batches of ``first_day`` to ``last_day`` (default: the newest run day) out of the
    history and give every customer they listed the newest other list, or the placeholder 0;
    returns the new serving table. History and serving change at one moment or not at all."""
    t = Tables(spark, tables_dir)
    history, snapshots = _history(spark, t, history_path), _snapshots(spark, t, "serving", serving_root)
    newest = defaults.history_date_span(history.read())[1] if None in (first_day, last_day) else None
    first, last = (dt.date.fromisoformat(str(day or newest)[:10]) for day in (first_day, last_day))
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    rows = history.read(with_partition=True)
    bad = F.coalesce(F.col(PARTITION).between(F.lit(first), F.lit(last)), F.lit(False))
    affected = stage(ranking.usable(rows.filter(bad)).select(F.col("customer_id").alias("user_id")).distinct(), shared_work_dir(spark, "affected"))
    rest = rows.filter(~bad).join(affected, F.col("customer_id") == F.col("user_id"), "left_semi").drop(PARTITION)
    lists = ranking.rank_recommendations(rest).withColumnRenamed("customer_id", "user_id")
    stamp = as_of or defaults.catch_up_run(t.shop_orders)
    serving = serving_ops.take_back_lists(snapshots.current(), affected, lists, stamp)
    publish(history.rewritten(days, lambda old: old.limit(0)), snapshots.replaced(serving))
    return snapshots.current()
