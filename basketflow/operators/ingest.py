"""Validating raw inputs before a run uses them.

Each check tags rows with the first reason they cannot be used instead of dropping
them silently, so the quarantined rows can be written aside and counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.operators.joins import broadcast_if_bounded

ORDER_COLUMNS = ("order_id", "customer_id", "created_at", "status", "source", "net_amount", "ingested_at")


def clean_shop_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)`` of the raw order feed.

    Rows without ``order_id``, ``customer_id`` or ``created_at`` are quarantined as
    'null_key'. Repeated deliveries (rows equal in every column) count once; of the
    remaining rows of an order the one with the latest ``ingested_at`` wins (NULL
    counts as earliest). When two or more distinct rows tie for the latest, the whole
    order is quarantined as 'conflict' instead.
    """
    keyed = (F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
             & F.col("created_at").isNotNull())
    bad = orders.filter(~keyed).withColumn("reason", F.lit("null_key"))
    good = orders.filter(keyed).distinct()
    seen = F.struct(F.col("ingested_at").isNotNull().alias("known"), F.col("ingested_at").alias("at"))
    latest = good.groupBy("order_id").agg(F.max(seen).alias("latest"))
    top = (good.join(latest, "order_id")
           .filter(seen.eqNullSafe(F.col("latest")))
           .drop("latest"))
    counted = top.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.first(F.struct(*ORDER_COLUMNS)).alias("row"))
    clean = counted.filter(F.col("n") == 1).select("row.*")
    conflicts = top.join(counted.filter(F.col("n") > 1).select("order_id"), "order_id", "left_semi") \
        .select(*ORDER_COLUMNS).withColumn("reason", F.lit("conflict"))
    return clean, bad.select(*ORDER_COLUMNS, "reason").unionByName(conflicts)


def tag_order_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line with ``reason``, the first check it fails, or NULL if usable:
    'null_key', 'unknown_order', 'unknown_sku', 'not_paid'. Repeated lines stay."""
    known_orders = orders.select("order_id").distinct().withColumn("has_order", F.lit(True))
    known_skus = broadcast_if_bounded(products.select("sku").distinct().withColumn("has_sku", F.lit(True)))
    j = lines.join(known_orders, "order_id", "left").join(known_skus, "sku", "left")
    reason = (F.when(F.col("order_id").isNull() | F.col("sku").isNull(), F.lit("null_key"))
              .when(F.col("has_order").isNull(), F.lit("unknown_order"))
              .when(F.col("has_sku").isNull(), F.lit("unknown_sku"))
              .when(F.coalesce(F.col("amount") <= 0, F.lit(True)), F.lit("not_paid")))
    return j.select("order_id", "sku", "quantity", "amount", reason.alias("reason"))


def check_item_model(model: DataFrame, products: DataFrame) -> DataFrame:
    """Every model row with ``problem``, the first failing check or NULL:
    'duplicate_pair' (another row with the same sku and next_sku), 'bad_count'
    (negative counts, frequency above not_last_count, or not_last_count above
    support; NULL passes each comparison), 'unknown_next' (next_sku not in products)."""
    pairs = model.groupBy("sku", "next_sku").agg(F.count(F.lit(1)).alias("pair_rows"))
    names = broadcast_if_bounded(products.select(F.col("sku").alias("next_sku")).distinct()
                                 .withColumn("known_next", F.lit(True)))
    j = model.join(pairs, ["sku", "next_sku"], "left").join(names, "next_sku", "left")

    def fails(cond):
        return F.coalesce(cond, F.lit(False))

    bad_count = (fails(F.col("support") < 0) | fails(F.col("not_last_count") < 0)
                 | fails(F.col("frequency") < 0)
                 | fails(F.col("frequency") > F.col("not_last_count"))
                 | fails(F.col("not_last_count") > F.col("support")))
    problem = (F.when(F.col("pair_rows") > 1, F.lit("duplicate_pair"))
               .when(bad_count, F.lit("bad_count"))
               .when(F.col("known_next").isNull(), F.lit("unknown_next")))
    return j.select("sku", "support", "not_last_count", "next_sku", "next_name", "frequency",
                    "score", problem.alias("problem"))


def problem_counts(checked: DataFrame, column: str = "problem") -> DataFrame:
    """Rows per problem (NULL: rows without a problem), for a validation report."""
    return checked.groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
