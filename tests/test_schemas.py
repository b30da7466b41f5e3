"""Column checks of input tables and strict id parsing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketflow import schemas
from basketflow.functions.idtext import parse_item_id, parse_user_id


def _conform(df):
    return schemas.conform(df, schemas.SHOP_ORDERS, "shop_orders", schemas.REQUIRED["shop_orders"])


@pytest.mark.parametrize("column", ["status", "source", "net_amount", "created_at"])
def test_a_column_that_a_filter_reads_must_exist(spark, column):
    orders = spark.createDataFrame([], schemas.SHOP_ORDERS)
    with pytest.raises(schemas.SchemaError, match=column):
        _conform(orders.drop(column))


def test_text_ids_are_numbers_or_an_error(spark):
    orders = spark.createDataFrame([], schemas.SHOP_ORDERS).drop("order_id")
    ids = spark.createDataFrame([("12",), (None,), ("13",)], "order_id string")
    good = _conform(ids.join(orders.drop("order_id"), F.lit(True), "left"))
    assert sorted(r.order_id or 0 for r in good.collect()) == [0, 12, 13]
    bad = ids.union(spark.createDataFrame([("A7",)], "order_id string"))
    with pytest.raises(Exception, match="order_id holds text that is no id: A7"):
        _conform(bad.join(orders, F.lit(True), "left")).collect()


def test_ids_end_where_the_text_ends(spark):
    texts = spark.createDataFrame([("5",), ("6\r",), ("7\n",), ("8\u2028",)], "t string")
    got = texts.select(parse_item_id(F.col("t")), parse_user_id(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(5, 5)] + [(None, None)] * 3
