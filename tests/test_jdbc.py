"""JDBC helpers: range-read options keep every row and declare types; publish statements
are set-based and refuse anything but plain table names."""

from __future__ import annotations

import pytest

from basketflow import schemas
from basketflow.sources import jdbc


def test_range_read_options():
    opts = jdbc.range_read_options("om.shop_orders", "order_id", 1, 1000, 16, schemas.SHOP_ORDERS)
    assert opts["partitionColumn"] == "order_id" and opts["numPartitions"] == "16"
    assert opts["lowerBound"] == "1" and opts["upperBound"] == "1000"
    assert opts["preferTimestampNTZ"] == "true"
    assert "created_at TIMESTAMP_NTZ" in opts["customSchema"] and "order_id BIGINT" in opts["customSchema"]
    assert not any(k in opts for k in ("user", "password"))


@pytest.mark.parametrize("name", ["serving; DROP TABLE x", "a.b.c", "x y", "1abc", ""])
def test_table_names_are_checked(name):
    with pytest.raises(ValueError):
        jdbc.checked_table_name(name)


def test_publish_statements_are_set_based():
    update, insert = jdbc.publish_statements("shop_lists", "stage_1")
    assert update.startswith("UPDATE shop_lists SET recommends =")
    assert "WHERE user_id IN (SELECT user_id FROM stage_1)" in update
    assert "NOT EXISTS" in insert and insert.count("?") == 3
