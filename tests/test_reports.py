"""Monitoring reports and the publish preview on small tables with results worked out by
hand: nulls, repeated rows and times on a boundary included."""

from __future__ import annotations

import datetime as dt

from basketflow.operators import reports, serving
from tests.helpers import assert_same_bag, table, ts

DAY1, DAY2, DAY3 = dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(2025, 3, 3)

ORDERS = [  # order_id, customer_id, created_at, status, source, net_amount, ingested_at
    (1, 10, "2025-03-01 00:00:00", 1, 1, 5.0, "2025-03-02 01:59:59"),   # just in time
    (2, 10, "2025-03-01 23:59:59", 1, 2, 5.0, "2025-03-02 02:00:00"),   # late by the boundary
    (3, 11, "2025-03-01 12:00:00", 10, 1, 5.0, "2025-03-01 12:00:01"),  # excluded status
    (4, 12, "2025-03-01 12:00:00", None, 1, 5.0, "2025-03-05 12:00:00"),
    (4, 12, "2025-03-01 12:00:00", None, 1, 5.0, "2025-03-01 13:00:00"),  # first seen in time
    (5, 13, "2025-03-02 08:00:00", 1, 3, 5.0, "2025-03-02 08:00:01"),   # channel not allowed
]


def test_late_orders_by_first_arrival(spark):
    got = reports.late_order_report(table(spark, "shop_orders", ORDERS)).collect()
    assert_same_bag(got, [(DAY1, 4, 1), (DAY2, 1, 0)])


def test_order_funnel(spark):
    lines = [(1, 7, 1.0, 5.0), (1, 7, 1.0, 5.0), (2, 8, 1.0, 5.0), (3, 7, 1.0, 5.0), (5, 7, 1.0, 5.0),
             (2, 99, 1.0, 5.0)]  # the repeat counts, the SKU outside the catalog doesn't
    got = reports.daily_order_funnel(table(spark, "shop_orders", ORDERS), table(spark, "order_lines", lines),
                                     table(spark, "products", [(7, "a"), (8, "b")])).collect()
    assert_same_bag(got, [(DAY1, 4, 2, 3, 1), (DAY2, 1, 0, 0, 0)])


def test_list_coverage(spark):
    lines = [(1, 7, 1.0, 5.0), (2, 8, 1.0, 5.0), (6, 7, 1.0, 5.0)]
    orders = [*ORDERS, (6, 14, "2025-03-01 09:00:00", 1, 1, 5.0, "2025-03-01 09:00:01")]
    got = reports.list_coverage(
        spark, table(spark, "shop_orders", orders), table(spark, "order_lines", lines),
        table(spark, "products", [(7, "a"), (8, "b")]),
        table(spark, "item_model", [(7, 9, 9, 8, "b", 3, 0.3), (7, 9, 9, 7, "a", 2, 0.2)]), DAY2, DAY3).collect()
    # customer 10's latest basket holds only SKU 8, which the model lacks
    assert_same_bag(got, [(DAY2, 2, 1, 0.5), (DAY3, 0, 0, None)])


def test_history_batches(spark):
    first, rerun, other = "2025-03-01 02:00:00", "2025-03-01 05:00:00", "2025-03-02 00:00:00"
    rows = [(customer, 1, 7, "a", 9, 7, 9, 8, "b", 3, 0.3, stamp) for customer, stamp in
            [(10, first), (10, first), (None, first), (11, first), (10, rerun), (None, other), (10, None)]]
    got = reports.history_batches(table(spark, "candidate_history", rows)).collect()
    assert_same_bag(got, [(ts(first), DAY1, 4, 2, False), (ts(rerun), DAY1, 1, 1, True), (ts(other), DAY2, 1, 0, False)])


def test_publish_preview(spark):
    stored = table(spark, "serving", [(1, 10, "1", 1, "2025-03-01 00:00:00"), (2, 10, "1", 0, None),
                                      (2, 10, "1", 0, None), (1, None, "1", 1, None)])
    lists = spark.createDataFrame([(10, "5,6"), (11, "7")], "user_id long, recommends string")
    assert_same_bag(serving.classify_existing(lists, stored).collect(), [(10, "5,6", True), (11, "7", False)])
    assert_same_bag(serving.publish_change_set(lists, stored).collect(), [(10, "update", 3, "5,6"), (11, "insert", 1, "7")])
