"""Pruning the item model and expanding baskets into candidate next items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow import config
from basketflow.functions import as_timestamp
from basketflow.operators.joins import broadcast_if_bounded

MODEL_COLUMNS = ("sku", "support", "not_last_count", "next_sku", "next_name", "frequency", "score")
CANDIDATE_COLUMNS = ("customer_id", "order_id", "sku", "name", "support", "model_sku",
                     "not_last_count", "next_sku", "next_name", "frequency", "score", "updated_at")


def top_next_items(model: DataFrame, k: int = config.SUCCESSORS_PER_SKU) -> DataFrame:
    """Each SKU's ``k`` most frequent successors, ranked from 1.

    Order: frequency descending with NULL first, then the smaller ``next_sku``. Spark
    plans the rank filter as a group limit, so each task keeps at most ``k`` rows per
    SKU before the shuffle.
    """
    w = Window.partitionBy("sku").orderBy(F.col("frequency").desc_nulls_first(),
                                          F.col("next_sku").asc_nulls_last())
    return (model.select(*MODEL_COLUMNS)
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k))


def expand_candidates(baskets: DataFrame, top_model: DataFrame, model: DataFrame | None = None) -> DataFrame:
    """Inner many-to-many join of basket lines to the pruned model on SKU.

    Repeated basket lines repeat their candidates and a just-bought SKU may be its own
    candidate. The pruned model holds at most ``k`` rows per catalog SKU, so it is
    broadcast when its size check passes (counted on the unpruned ``model`` when given);
    that keeps a SKU on a large share of all baskets from skewing a shuffle join.
    """
    pruned = broadcast_if_bounded(top_model.select(*MODEL_COLUMNS), bound=model)
    return baskets.join(pruned, "sku")


def fold_candidates(baskets: DataFrame, top_model: DataFrame, as_of: Column, model: DataFrame | None = None,
                    portions: int = 4) -> DataFrame:
    """The stamped candidates of ``expand_candidates`` for rows that are moved before they are
    written: a SKU's basket lines of one stamp share a row, and so one list of successors.
    Its lines are dealt over ``portions`` rows. ``model`` is as there."""
    per_sku = top_model.groupBy("sku", "support", "not_last_count").agg(
        F.collect_list(F.struct("next_sku", "next_name", "frequency", "score")).alias("successors"))
    lines = (baskets.groupBy("sku", "name", as_of.alias("updated_at"), F.pmod(F.xxhash64("customer_id"), F.lit(portions)).alias("portion"))
             .agg(F.collect_list(F.struct("customer_id", "order_id")).alias("lines")))
    return lines.join(broadcast_if_bounded(per_sku, bound=model), "sku").drop("portion")


def unfold_candidates(folded: DataFrame) -> DataFrame:
    """The history rows of ``fold_candidates``."""
    lines = folded.select("*", F.inline("lines")).drop("lines")
    return stamp_candidates(lines.select("*", F.inline("successors")), F.col("updated_at"))


def stamp_candidates(joined: DataFrame, as_of: Column | object) -> DataFrame:
    """The twelve history columns, with one ``updated_at`` stamp for the whole batch."""
    stamp = as_of if isinstance(as_of, Column) else as_timestamp(as_of)
    return joined.select(
        "customer_id", "order_id", "sku", "name", "support",
        F.col("sku").alias("model_sku"), "not_last_count", "next_sku", "next_name",
        "frequency", "score", stamp.alias("updated_at"))
