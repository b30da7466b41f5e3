"""Generating nightly candidate batches: one night, or many nights in one pass."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow import config
from basketflow.functions import as_date, in_range, run_stamp
from basketflow.operators.candidates import expand_candidates, fold_candidates, stamp_candidates, top_next_items
from basketflow.operators.purchases import latest_basket, previous_days_window, purchase_lines


def generate_candidates(orders: DataFrame, lines: DataFrame, products: DataFrame,
                        model: DataFrame, as_of, cfg: config.RecommendConfig = config.DEFAULTS) -> DataFrame:
    """The candidate batch of the run stamped ``as_of``.

    Each customer's latest valid basket of the ``lookback_days`` whole days before the
    run day is expanded into its SKUs' top model successors; every row carries the
    same ``updated_at = as_of``.
    """
    begin, end = previous_days_window(as_of, cfg.lookback_days)
    purchases = purchase_lines(orders, lines, products, begin, end, cfg)
    baskets = latest_basket(purchases)
    joined = expand_candidates(baskets, top_next_items(model, cfg.successors_per_sku), model)
    return stamp_candidates(joined, as_of)


def generate_for_run_days(orders: DataFrame, lines: DataFrame, products: DataFrame,
                          model: DataFrame, first_day: dt.date | None, last_day: dt.date | None,
                          run_time: dt.time = config.RUN_TIME, only_arrived: bool = False,
                          cfg: config.RecommendConfig = config.DEFAULTS,
                          only_days: list[dt.date] | None = None, folded: bool = False) -> DataFrame:
    """The batches of every nightly run from ``first_day`` to ``last_day``, in one job.

    With a one-day lookback each order feeds exactly one run, the one of the day after
    it was created, so all runs are computed together by keying baskets on the run
    stamp instead of looping over days. ``only_arrived`` keeps an order row only when it
    reached the feed (``ingested_at``) before its run's stamp, which replays what each
    night actually saw. ``only_days`` restricts the runs to the listed run days. A missing
    bound is open. ``folded`` gives the rows of ``fold_candidates`` instead.
    """
    if cfg.lookback_days != 1:
        raise ValueError("multi-day batches need a one-day lookback; run nights one by one")
    run_date = F.date_add(F.to_date("created_at"), 1)
    begin = None if first_day is None else as_date(first_day - dt.timedelta(days=1)).cast("timestamp_ntz")
    end = None if last_day is None else as_date(last_day).cast("timestamp_ntz")
    o = (orders.filter(in_range(F.col("created_at"), begin, end))
         .withColumn("run_at", run_stamp(run_date, run_time)))
    if only_days is not None:
        o = o.filter(run_date.isin([as_date(d) for d in only_days]))
    if only_arrived:
        o = o.filter(F.col("ingested_at") < F.col("run_at"))
    purchases = purchase_lines(o, lines, products, cfg=cfg, extra_order_columns=("run_at",))
    baskets = latest_basket(purchases, by=("run_at",))
    if folded:
        return fold_candidates(baskets, top_next_items(model, cfg.successors_per_sku), F.col("run_at"), model)
    joined = expand_candidates(baskets, top_next_items(model, cfg.successors_per_sku), model)
    return stamp_candidates(joined, F.col("run_at"))
