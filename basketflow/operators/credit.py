"""What customers were recommended at any time, and which sales followed from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow import config
from basketflow.operators import ranking


def stamped_items(history: DataFrame, k: int = config.ITEMS_PER_LIST) -> DataFrame:
    """``customer_id, listed_at, rank, next_sku``: the ranked items of every list, one list
    per customer and run stamp. Rows without a stamp are in no list."""
    rows = history.filter(F.col("updated_at").isNotNull()).withColumn("listed_at", F.col("updated_at"))
    return ranking.ranked_items(rows, k=k, by=("listed_at",))


def list_periods(history: DataFrame, k: int = config.ITEMS_PER_LIST) -> DataFrame:
    """``customer_id, valid_from, valid_to, recommends``: every customer's lists one after
    the other. A list equal to the one before prolongs it; the last has no end."""
    lists = ranking.collect_lists(stamped_items(history, k), by=("listed_at",))
    order = Window.partitionBy("customer_id").orderBy("listed_at")
    changes = (lists.withColumn("before", F.lag("recommends").over(order))
               .filter(~F.col("recommends").eqNullSafe(F.col("before"))))
    return changes.select("customer_id", F.col("listed_at").alias("valid_from"),
                          F.lead("listed_at").over(order).alias("valid_to"), "recommends")


def credit_sales(sales: DataFrame, history: DataFrame, k: int = config.ITEMS_PER_LIST) -> DataFrame:
    """``sales`` with ``listed_at`` and ``rank``: the stamp of the list that its customer had at
    ``created_at`` and the item's rank in it, both NULL if the item wasn't in it.

    A list holds from its stamp until the customer's next one. Which list held is looked up
    per customer and calendar day: the stamps of that day, and the last one before it. So an
    account with a large share of all sales is dealt out by days, and only its days are put
    in order, not its sales. ``sales`` is read twice; hand over a stored table.
    """
    keys = ["customer_id", "day"]
    stamps = (ranking.usable(history).filter(F.col("updated_at").isNotNull())
              .groupBy("customer_id", F.to_date("updated_at").alias("day")).agg(F.collect_set("updated_at").alias("stamps")))
    days = sales.select("customer_id", F.to_date("created_at").alias("day")).distinct().join(stamps, keys, "full")
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("carried", F.max(F.array_max("stamps")).over(earlier))
    today = F.array_max(F.filter("stamps", lambda t: t <= F.col("created_at")))
    items = stamped_items(history, k).select("customer_id", "listed_at", F.col("next_sku").alias("sku"), "rank")
    return (sales.withColumn("day", F.to_date("created_at")).join(days, keys, "left")
            .withColumn("listed_at", F.coalesce(today, "carried")).drop("day", "stamps", "carried")
            .join(items, ["customer_id", "listed_at", "sku"], "left")
            .withColumn("listed_at", F.when(F.col("rank").isNotNull(), F.col("listed_at")))
            .select(*sales.columns, "listed_at", "rank"))


def daily_revenue(credited: DataFrame) -> DataFrame:
    """Per order date, number and amount of all sales and of those that were recommended."""
    hit = F.col("rank").isNotNull()
    return credited.groupBy(F.to_date("created_at").alias("order_date")).agg(
        F.count(F.lit(1)).alias("sale_lines"), F.sum("amount").alias("amount"),
        F.count(F.when(hit, 1)).alias("credited_lines"),
        F.coalesce(F.sum(F.when(hit, F.col("amount"))), F.lit(0.0)).alias("credited_amount"))
