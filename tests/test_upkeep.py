"""Jobs that repair, erase, refresh or take back published data, and jobs that credit sales
to lists, on hand-worked rows; and what they leave behind when they are stopped."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest

from basketflow import schemas
from basketflow.operators import credit, together
from basketflow.plans import upkeep
from basketflow.sources.history import CandidateHistory
from basketflow.sources.serving_store import ServingSnapshots, TableSnapshots
from tests.helpers import assert_same_bag, table, ts
from tests.test_history_store import hist
from tests.test_writes import stop_writing_versions

GUEST = upkeep.GUEST_ACCOUNT
STAMP = "2025-03-09 02:00:00"


def write_tables(spark, folder, **tables):
    """Parquet tables of hand-made rows; those not given are empty."""
    for name in schemas.TABLE_SCHEMAS:
        table(spark, name, tables.get(name, [])).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def order(order_id, customer, created, status=1):
    return (order_id, customer, created, status, 1, 10.0, created)


def test_sales_are_credited_to_the_list_held_at_the_time(spark, tmp_path):
    history = [hist(1, 20, "2025-03-04 02:00:00"), hist(1, 21, "2025-03-04 02:00:00"),
               hist(1, 22, "2025-03-04 12:00:00"), hist(1, 20, "2025-03-07 02:00:00"),
               hist(2, 20, "2025-03-05 02:00:00"), hist(None, 20, "2025-03-01 02:00:00")]
    sales = {  # order: customer, time, sku, credited rank
        1: (1, "2025-03-04 01:59:59", 20, None),   # before the first list
        2: (1, "2025-03-04 02:00:00", 20, 1),      # exactly at a list's stamp
        3: (1, "2025-03-04 11:59:59", 21, 2),      # just before the next list of the day
        4: (1, "2025-03-04 12:00:00", 21, None),   # only the older list had it
        5: (1, "2025-03-06 23:00:00", 22, 1),      # two days without a list later
        6: (1, "2025-06-01 00:00:00", 20, 1),      # long after the last list
        7: (2, "2025-03-04 12:00:00", 20, None),
        8: (3, "2025-03-05 12:00:00", 20, None)}   # a customer without lists
    orders = [order(i, c, at) for i, (c, at, _, _) in sales.items()]
    folder = write_tables(spark, tmp_path / "in", candidate_history=history, products=[(s, "n") for s in (20, 21, 22)],
                          shop_orders=orders + orders[1:2], order_lines=[(i, s, 1.0, 5.0) for i, (_, _, s, _) in sales.items()] + [(2, 20, 1.0, 5.0)])
    got = {r.order_date.isoformat(): tuple(r)[1:] for r in upkeep.recommendation_revenue(spark, folder, str(tmp_path / "out")).collect()}
    assert got == {"2025-03-04": (6, 30.0, 3, 15.0), "2025-03-05": (1, 5.0, 0, 0.0),
                   "2025-03-06": (1, 5.0, 1, 5.0), "2025-06-01": (1, 5.0, 1, 5.0)}
    written = spark.read.parquet(str(tmp_path / "out" / "credited=true")).collect()
    assert sorted((r.order_id, r.rank) for r in written) == [(2, 1), (2, 1), (3, 2), (5, 1), (6, 1)]
    assert {r.order_id: r.listed_at for r in written}[5] == ts("2025-03-04 12:00:00")


def test_equal_lists_in_a_row_are_one_period(spark):
    history = table(spark, "candidate_history", [
        hist(1, 20, "2025-03-04 02:00:00"), hist(1, 20, "2025-03-08 02:00:00"), hist(1, 21, "2025-03-09 02:00:00"),
        hist(1, 20, "2025-03-10 02:00:00"), hist(1, 20, "2025-03-10 02:00:00"), hist(2, 30, None), hist(3, None, STAMP)])
    assert sorted(map(tuple, credit.list_periods(history).collect())) == [
        (1, ts("2025-03-04 02:00:00"), ts("2025-03-09 02:00:00"), "20"),
        (1, ts("2025-03-09 02:00:00"), ts("2025-03-10 02:00:00"), "21"),
        (1, ts("2025-03-10 02:00:00"), None, "20")]


@pytest.mark.parametrize("portion", [2, 1000])
def test_pairs_of_large_orders_are_counted_once(spark, portion):
    baskets = {1: range(9), 2: range(3, 12), 3: [5], 4: [5, 1]}
    items = spark.createDataFrame([(o, s) for o, skus in baskets.items() for s in skus], "order_id long, sku long")
    expected = Counter(pair for skus in baskets.values() for pair in combinations(sorted(skus), 2))
    assert {(r.sku, r.other_sku): r.orders for r in together.pair_counts(items, portion).collect()} == expected


def test_refreshed_item_lists_are_stable(spark, tmp_path):
    lines = [(1, 10), (1, 11), (1, 12), (2, 10), (2, 12), (3, 13), (4, 10), (4, 10)]
    folder = write_tables(spark, tmp_path / "in", products=[(s, "n") for s in (10, 11, 12, 13)],
                          shop_orders=[order(i, 1, "2025-03-04 10:00:00") for i in (1, 2, 3, 4)],
                          order_lines=[(o, s, 1.0, 2.0) for o, s in lines],
                          item_lists=[(1, 10, "9", 1), (2, 10, None, 0), (2, 10, None, 0), (1, 13, "8", 1)])
    root = str(tmp_path / "lists")
    TableSnapshots(spark, root, schemas.ITEM_LISTS).publish(spark.read.parquet(f"{folder}/item_lists.parquet"))
    first = upkeep.refresh_bought_together(spark, folder, item_lists_root=root).collect()
    assert_same_bag(first, [(1, 10, "12,11", 1), (2, 10, "12,11", 0), (2, 10, "12,11", 0), (1, 13, "8", 1),
                            (1, 11, "10,12", 1), (1, 12, "10,11", 1)])
    assert_same_bag(upkeep.refresh_bought_together(spark, folder, item_lists_root=root).collect(), first)


def test_repaired_serving_lists_are_stable(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "in", products=[(s, "n") for s in (10, 11, 12)],
                          shop_orders=[order(1, 1, "2025-03-04 10:00:00"), order(2, 2, "2025-03-04 10:00:00")],
                          order_lines=[(1, 12, 1.0, 2.0), (2, 12, 1.0, 2.0), (2, 11, 1.0, 2.0)])
    old = "2025-01-01 00:00:00"
    rows = [(1, 1, "11,99,10,11", 1, old), (1, 2, "12,10", 0, old), (2, 3, "0", 1, old), (1, 4, None, 1, None),
            (1, 5, " 011 ,x", 1, old), (1, 2, "12,10", 0, old)]
    root = str(tmp_path / "serving")
    ServingSnapshots(spark, root).publish(table(spark, "serving", rows))
    new, kept = ts(STAMP), ts(old)
    expected = [(1, 1, "11,10,11", 1, new), (1, 2, "12,10", 0, kept), (1, 2, "12,10", 0, kept), (2, 3, "12,11", 1, new),
                (1, 4, "12,11", 1, new), (1, 5, "11", 1, new)]
    assert_same_bag(upkeep.repair_serving_lists(spark, folder, STAMP, root).collect(), expected)
    assert_same_bag(upkeep.repair_serving_lists(spark, folder, "2025-04-01 02:00:00", root).collect(), expected)


def stores(spark, tmp_path):
    """Stores of the history, list lines and serving that hold rows of the guest account."""
    history = [hist(GUEST, 20, "2025-03-04 02:00:00"), hist(1, 20, "2025-03-04 02:00:00"), hist(2, 21, "2025-03-05 02:00:00"),
               hist(GUEST, 20, None), hist(None, 20, None), hist(GUEST, 22, STAMP), hist(1, 23, STAMP)]
    lines = [("a", 1, f"{GUEST}\t1,2"), ("a", 2, f" 00{GUEST}"), ("a", 3, "1\t5"), ("a", 4, "x\t5"), ("a", 5, f"{GUEST}\t7\r")]
    serving = [(1, GUEST, "1", 1, None), (2, GUEST, "1", 0, None), (1, 1, "5", 1, None)]
    places = {name: str(tmp_path / name) for name in ("history_path", "list_lines_root", "serving_root")}
    CandidateHistory.create(spark, places["history_path"], table(spark, "candidate_history", history))
    TableSnapshots(spark, places["list_lines_root"], schemas.LIST_LINES).publish(table(spark, "list_lines", lines))
    ServingSnapshots(spark, places["serving_root"]).publish(table(spark, "serving", serving))
    read = lambda: [sorted(map(repr, df.collect())) for df in (
        CandidateHistory(spark, places["history_path"]).read(), ServingSnapshots(spark, places["serving_root"]).current(),
        TableSnapshots(spark, places["list_lines_root"], schemas.LIST_LINES).current())]
    return places, read


def test_erasure_changes_all_tables_or_none(spark, tmp_path, monkeypatch):
    folder = write_tables(spark, tmp_path / "in")
    places, read = stores(spark, tmp_path)
    before = read()
    for written in range(3):
        with monkeypatch.context() as patch:
            stop_writing_versions(patch, after=written)
            with pytest.raises(OSError, match="made up"):
                upkeep.erase_customers(spark, folder, **places)
        assert read() == before
    report = sorted(map(tuple, upkeep.erase_customers(spark, folder, **places).collect()))
    assert report == [("candidate_history", 3, 4), ("list_lines", 3, 2), ("serving", 2, 1)]
    after = read()
    assert after == [[row for row in rows if str(GUEST) not in row] for rows in before]
    report = upkeep.erase_customers(spark, folder, **places).collect()
    assert {r.removed for r in report} == {0} and read() == after
    assert {r.removed for r in upkeep.erase_customers(spark, folder, [], **places).collect()} == {0}


def test_rolled_back_runs_bring_back_earlier_lists(spark, tmp_path, monkeypatch):
    folder = write_tables(spark, tmp_path / "in")
    places, read = stores(spark, tmp_path)
    run = lambda: upkeep.roll_back_runs(spark, folder, "2025-03-05", "2025-03-09", "2025-03-10 02:00:00",
                                        places["history_path"], places["serving_root"])
    before = read()
    with monkeypatch.context() as patch:
        stop_writing_versions(patch, after=1)
        with pytest.raises(OSError, match="made up"):
            run()
    assert read() == before
    stamp = ts("2025-03-10 02:00:00")
    expected = [(1, GUEST, "20", 1, stamp), (2, GUEST, "20", 0, stamp), (1, 1, "20", 1, stamp)]
    assert_same_bag(run().collect(), expected)
    assert CandidateHistory(spark, places["history_path"]).partitions() == [dt.date(2025, 3, 4)]
    assert_same_bag(run().collect(), expected)


def test_backtest_compares_three_ways_to_list(spark, tmp_path):
    """Two customers buy again: one what the model in use lists, both a best seller."""
    sales = [(1, 1, "2025-03-01 10:00:00", 10), (2, 2, "2025-03-01 10:00:00", 11), (3, 3, "2025-03-02 10:00:00", 11),
             (4, 1, "2025-03-08 00:00:00", 12), (5, 1, "2025-03-09 10:00:00", 11), (6, 2, "2025-03-14 23:59:59", 10),
             (7, 3, "2025-03-15 00:00:00", 10), (8, 4, "2025-03-09 10:00:00", 10)]
    folder = write_tables(spark, tmp_path / "in", products=[(s, "n") for s in (10, 11, 12)],
                          shop_orders=[order(i, c, at) for i, c, at, _ in sales], order_lines=[(i, s, 1.0, 2.0) for i, _, _, s in sales],
                          item_model=[(10, 400, 9, 12, "n", 5, 0.5)])
    got = upkeep.backtest_item_model(spark, folder, "2025-03-08").collect()
    assert sorted(map(tuple, got)) == [("best_sellers", 2, 2, 2, 1.0), ("current_model", 2, 1, 1, 0.5), ("rebuilt_model", 2, 0, 0, 0.0)]
    got = upkeep.backtest_item_model(spark, folder, "2025-02-01").collect()
    assert {tuple(r)[1:] for r in got} == {(0, 0, 0, None)}
