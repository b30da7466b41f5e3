"""Valid purchase lines and each customer's latest basket.

A purchase line is an order line with a positive amount, of an order whose status is
known and not excluded, placed through an allowed channel, for a SKU in the catalog.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow import config
from basketflow.functions import as_timestamp, day_start, days_after, in_range
from basketflow.operators.joins import broadcast_if_bounded

PURCHASE_COLUMNS = ("order_id", "customer_id", "created_at", "sku", "name", "quantity",
                    "amount", "net_amount", "source")


def status_ok(excluded: Iterable[int] = config.EXCLUDED_STATUSES) -> Column:
    return F.col("status").isNotNull() & ~F.col("status").isin(list(excluded))


def source_ok(allowed: Iterable[int] = config.ALLOWED_SOURCES) -> Column:
    return F.col("source").isin(list(allowed))


def filter_order_status(orders: DataFrame, excluded: Iterable[int] = config.EXCLUDED_STATUSES) -> DataFrame:
    """Orders whose status is known and not excluded; a NULL status is dropped."""
    return orders.filter(status_ok(excluded))


def filter_order_source(orders: DataFrame, allowed: Iterable[int] = config.ALLOWED_SOURCES) -> DataFrame:
    """Orders placed through an allowed sales channel; a NULL channel is dropped."""
    return orders.filter(source_ok(allowed))


def filter_paid_lines(lines: DataFrame) -> DataFrame:
    """Order lines with a strictly positive amount; zero, negative and NULL are dropped."""
    return lines.filter(F.col("amount") > 0)


def previous_days_window(as_of, lookback_days: int = config.LOOKBACK_DAYS) -> tuple[Column, Column]:
    """``[midnight(as_of) - lookback_days, midnight(as_of))`` as two timestamp columns."""
    m = day_start(as_timestamp(as_of))
    return days_after(m, -lookback_days), m


def filter_previous_day(orders: DataFrame, as_of, lookback_days: int = config.LOOKBACK_DAYS) -> DataFrame:
    """Orders created in the whole calendar days before the run day (by default yesterday).

    The window is a typed half-open range on ``created_at``, which Parquet and JDBC
    sources receive as a pushed filter.
    """
    begin, end = previous_days_window(as_of, lookback_days)
    return orders.filter(in_range(F.col("created_at"), begin, end))


def _bound(value) -> Column | None:
    return None if value is None else as_timestamp(value)


def purchase_lines(orders: DataFrame, lines: DataFrame, products: DataFrame,
                   begin=None, end=None, cfg: config.RecommendConfig = config.DEFAULTS,
                   extra_order_columns: tuple[str, ...] = ()) -> DataFrame:
    """Valid purchase lines of orders created in ``[begin, end)`` (a missing bound is open).

    Order filters run before the join so they push into the scan; the catalog is a
    bounded dimension and is broadcast when small, which keeps a hot SKU (a gift-wrap
    service on a tenth of all lines) from landing in one shuffle partition.
    """
    o = (orders
         .filter(status_ok(cfg.excluded_statuses) & source_ok(cfg.allowed_sources)
                 & in_range(F.col("created_at"), _bound(begin), _bound(end)))
         .select("order_id", "customer_id", "created_at", "source", "net_amount",
                 *extra_order_columns))
    li = filter_paid_lines(lines).select("order_id", "sku", "quantity", "amount")
    p = broadcast_if_bounded(products.select("sku", "name"))
    joined = o.join(li, "order_id").join(p, "sku")
    return joined.select(*PURCHASE_COLUMNS, *extra_order_columns)


def latest_basket(purchases: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Every purchase line at its customer's latest ``created_at``; tied orders all stay.

    ``by`` adds grouping keys (such as a run stamp) so one pass serves many runs. The
    latest time is a partial aggregate per customer and the lines are joined back on
    ``(customer, time)``: a customer with a large share of all orders is spread over
    many join keys instead of filling one window partition.
    """
    keys = [*by, "customer_id"]
    latest = (purchases.groupBy(*keys).agg(F.max("created_at").alias("created_at")))
    return purchases.join(latest, [*keys, "created_at"], "left_semi").select(*purchases.columns)


def best_sellers(purchases: DataFrame, k: int = config.ITEMS_PER_LIST) -> list[int]:
    """The ``k`` SKUs with the most distinct customers, ties by smaller SKU."""
    buyers = purchases.select("sku", "customer_id").distinct().groupBy("sku").agg(F.count("customer_id").alias("buyers"))
    return [r["sku"] for r in buyers.orderBy(F.desc("buyers"), "sku").limit(k).collect()]
