"""Default run parameters taken from the data, for jobs started without explicit ones.

A nightly job run without a date catches up with the feed: it runs for the day after
the newest order. Range reports run without dates cover everything the table holds.
Each default costs one small aggregate over a single column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow import config


def order_date_span(orders: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last calendar dates of ``created_at`` in the order feed."""
    row = orders.agg(F.min(F.to_date("created_at")).alias("a"),
                     F.max(F.to_date("created_at")).alias("b")).first()
    if row is None or row["a"] is None:
        raise ValueError("the order feed is empty; pass explicit dates")
    return row["a"], row["b"]


def history_date_span(history: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last calendar dates of ``updated_at`` in the candidate history."""
    row = history.agg(F.min(F.to_date("updated_at")).alias("a"),
                      F.max(F.to_date("updated_at")).alias("b")).first()
    if row is None or row["a"] is None:
        raise ValueError("the candidate history is empty; pass explicit dates")
    return row["a"], row["b"]


def catch_up_run(orders: DataFrame, run_time: dt.time = config.RUN_TIME) -> dt.datetime:
    """Stamp of the run that reads the newest order day: the next day at ``run_time``."""
    _, last = order_date_span(orders)
    return dt.datetime.combine(last + dt.timedelta(days=1), run_time)


def order_run_days(orders: DataFrame) -> tuple[dt.date, dt.date]:
    """Run days whose one-day window holds orders: the day after the first to the day
    after the last order date."""
    a, b = order_date_span(orders)
    return a + dt.timedelta(days=1), b + dt.timedelta(days=1)


def serving_stamp(serving: DataFrame) -> dt.datetime:
    """The newest ``update_date`` of the serving table: the last publish it holds."""
    row = serving.agg(F.max("update_date").alias("t")).first()
    if row is None or row["t"] is None:
        raise ValueError("the serving table holds no stamps; pass an explicit as_of")
    return row["t"]
