"""Items bought in the same order, and the item lists made from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow import config
from basketflow.functions import join_ids

# Items of an order that one task pairs with others; larger orders are dealt to several.
ORDER_PORTION = 1_000


def pair_counts(items: DataFrame, portion: int = ORDER_PORTION) -> DataFrame:
    """``sku, other_sku, orders`` for every two items that share an order, once with ``sku <
    other_sku``. ``items`` has distinct ``order_id, sku`` rows and is read three times.

    An order of n items has n * (n - 1) / 2 pairs. One with more than ``portion`` items is
    dealt out by item, each portion meeting the whole order, so that many tasks share its
    pairs. Pairs are counted in each task before they are shuffled.
    """
    large = (items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > portion)
             .select("order_id", F.ceil(F.col("n") / portion).cast("int").alias("portions")))
    dealt = items.join(large, "order_id", "left").withColumn("portions", F.coalesce("portions", F.lit(1)))
    one = dealt.withColumn("portion", F.pmod(F.xxhash64("sku"), "portions").cast("int")).select("order_id", "portion", "sku")
    all_of = dealt.select("order_id", F.explode(F.sequence(F.lit(0), F.col("portions") - 1)).alias("portion"),
                          F.col("sku").alias("other_sku"))
    return (one.join(all_of, ["order_id", "portion"]).filter("sku < other_sku")
            .groupBy("sku", "other_sku").agg(F.count(F.lit(1)).alias("orders")))


def together_lists(pairs: DataFrame, k: int = config.SUCCESSORS_PER_SKU) -> DataFrame:
    """``item_id, recommends``: the ``k`` items most often bought with each item, ties by
    smaller sku. At most ``k`` rows per item leave a task."""
    both = pairs.union(pairs.select("other_sku", "sku", "orders"))
    order = Window.partitionBy("sku").orderBy(F.desc("orders"), "other_sku")
    top = both.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    items = F.array_sort(F.collect_list(F.struct("rank", "other_sku")))["other_sku"]
    return top.groupBy(F.col("sku").alias("item_id")).agg(join_ids(items).alias("recommends"))


def replace_item_lists(item_lists: DataFrame, lists: DataFrame) -> DataFrame:
    """The item-list table with new ``item_id, recommends`` lists.

    Every row of an item with a new list gets it; such an item without any row gets an
    active one on the default site. All other rows stay as they are, repeats included.
    """
    new = lists.select("item_id", F.col("recommends").alias("new_list"))
    kept = item_lists.join(new, "item_id", "left").select(
        "site_id", "item_id", F.coalesce("new_list", "recommends").alias("recommends"), "status")
    added = new.join(item_lists.select("item_id").distinct(), "item_id", "left_anti").select(
        F.lit(config.NEW_USER_SITE_ID).alias("site_id"), "item_id", F.col("new_list").alias("recommends"),
        F.lit(config.ACTIVE_STATUS).alias("status"))
    return kept.unionByName(added)
