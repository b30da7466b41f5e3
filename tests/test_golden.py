"""A hand-checked nightly run through candidate generation, ranking, export and publish."""

from __future__ import annotations

import datetime as dt

import pytest

from basketflow.operators import purchases, ranking, serving
from basketflow.plans import nightly, pipelines
from basketflow.sources import list_files
from basketflow.sources.history import CandidateHistory
from basketflow.sources.serving_store import ServingSnapshots
from tests.helpers import assert_same_bag, table, ts

AS_OF = dt.datetime(2015, 8, 11, 2, 0, 0)
DAY, NEXT = dt.date(2015, 8, 11), dt.date(2015, 8, 12)
OLD = "2015-01-01 00:00:00"

ORDERS = [  # order_id, customer_id, created_at, status, source, net_amount, ingested_at
    (1, 1, "2015-08-10 09:00:00", 1, 1, 5.0, "2015-08-10 09:00:01"),    # valid, not the latest
    (2, 1, "2015-08-10 23:59:59", 1, 2, 10.0, "2015-08-10 23:59:59"),   # last second of the window
    (3, 1, "2015-08-11 00:00:00", 1, 1, 5.0, "2015-08-11 00:00:00"),    # upper bound is exclusive
    (4, 2, "2015-08-10 00:00:00", 1, 13, 5.0, "2015-08-10 00:00:00"),   # lower bound is inclusive
    (5, 2, "2015-08-10 00:00:00", 1, 21, 5.0, "2015-08-10 00:00:00"),   # ties with order 4
    (6, 2, "2015-08-10 12:00:00", 10, 1, 5.0, "2015-08-10 12:00:00"),   # later, excluded status
    (7, 3, "2015-08-09 23:59:59", 1, 1, 5.0, "2015-08-09 23:59:59"),    # too early
    (8, 3, "2015-08-10 10:00:00", 1, 3, 5.0, "2015-08-10 10:00:00"),    # channel not allowed
    (9, 3, "2015-08-10 11:00:00", None, 1, 5.0, "2015-08-10 11:00:00"), # NULL status
    (10, 4, "2015-08-10 08:00:00", 1, 20, 5.0, "2015-08-10 08:00:00"),  # wins: order 11 has no valid line
    (11, 4, "2015-08-10 09:00:00", 1, 1, 5.0, "2015-08-10 09:00:00"),   # free line and unknown SKU
    (12, 5, "2015-08-10 10:00:00", 1, 14, 5.0, "2015-08-10 10:00:00"),  # SKU missing from the model
    (13, 3, "2015-08-10 12:00:00", 0, 15, 5.0, "2015-08-10 12:00:00"),  # excluded status
]
LINES = [(1, 30, 1.0, 5.0), (2, 10, 1.0, 5.0), (2, 20, 1.0, 5.0), (3, 30, 1.0, 5.0),
         (4, 10, 1.0, 5.0), (5, 30, 1.0, 5.0), (6, 20, 1.0, 5.0), (7, 10, 1.0, 5.0),
         (8, 10, 1.0, 5.0), (9, 10, 1.0, 5.0), (10, 20, 1.0, 5.0), (11, 10, 1.0, 0.0),
         (11, 99, 1.0, 5.0), (12, 40, 1.0, 5.0), (13, 10, 1.0, 5.0)]
PRODUCTS = [(10, "ten"), (20, "twenty"), (30, "thirty"), (40, "forty")]
MODEL = [  # sku, support, not_last_count, next_sku, next_name, frequency, score
    (10, 600, 400, 20, "twenty", 200, 0.5), (10, 600, 400, 30, "thirty", 100, 0.25),
    (10, 600, 400, 40, "forty", 40, 0.1), (20, 150, 100, 30, "thirty", 75, 0.75),
    (20, 150, 100, 40, "forty", 25, 0.25), (30, 300, 200, 10, "ten", 100, 0.5),
]
EXPECTED_LISTS = [(1, "20,30,40"), (2, "10,20,30,40"), (4, "30,40")]


@pytest.fixture()
def inputs(spark):
    return pipelines.Inputs(table(spark, "shop_orders", ORDERS), table(spark, "order_lines", LINES),
                            table(spark, "products", PRODUCTS), table(spark, "item_model", MODEL))


def test_counts_through_the_run(inputs):
    begin, end = purchases.previous_days_window(AS_OF)
    pl = purchases.purchase_lines(inputs.orders, inputs.lines, inputs.products, begin, end)
    assert pl.count() == 7
    baskets = purchases.latest_basket(pl)
    assert sorted((r.customer_id, r.order_id, r.sku) for r in baskets.collect()) == [
        (1, 2, 10), (1, 2, 20), (2, 4, 10), (2, 5, 30), (4, 10, 20), (5, 12, 40)]
    batch = nightly.generate_candidates(inputs.orders, inputs.lines, inputs.products, inputs.model, AS_OF)
    assert batch.count() == 11
    assert {r.updated_at for r in batch.collect()} == {AS_OF}
    best = ranking.best_per_item(ranking.latest_batch(batch, DAY, NEXT))
    assert best.count() == 9


def test_lists_and_serving(spark, inputs, tmp_path):
    history = CandidateHistory.create(spark, str(tmp_path / "history"),
                                      spark.createDataFrame([], "customer_id bigint, order_id bigint, sku bigint, "
                                                                "name string, support bigint, model_sku bigint, "
                                                                "not_last_count bigint, next_sku bigint, "
                                                                "next_name string, frequency bigint, "
                                                                "score double, updated_at timestamp_ntz"))
    pipelines.append_nightly_batch(inputs, history, AS_OF, str(tmp_path / "work"))
    lists = ranking.rank_recommendations(history.read(with_partition=True), DAY, NEXT)
    assert_same_bag(lists.collect(), EXPECTED_LISTS)

    folder = list_files.export_lists(spark, lists, str(tmp_path / "lists"), DAY, NEXT)
    assert folder.endswith("2015-08-11_2015-08-12")
    lines = list_files.read_list_files(spark, folder)
    assert sorted(r.line for r in lines.collect()) == ["1\t20,30,40", "2\t10,20,30,40", "4\t30,40"]

    store = ServingSnapshots(spark, str(tmp_path / "serving"))
    store.publish(table(spark, "serving", [(1, 1, "99", 0, OLD), (2, 1, "98", 1, OLD), (1, 7, "97", 1, OLD)]))
    after = pipelines.publish_lists(lines, store, AS_OF, str(tmp_path / "rejects"))
    assert_same_bag(after.collect(), [
        (1, 1, "20,30,40", 0, AS_OF), (2, 1, "20,30,40", 1, AS_OF), (1, 7, "97", 1, ts(OLD)),
        (1, 2, "10,20,30,40", 1, AS_OF), (1, 4, "30,40", 1, AS_OF)])
    assert store.versions() == [1, 2]
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == 0


def test_daily_run_matches_the_steps(spark, inputs, tmp_path):
    empty = spark.createDataFrame([], table(spark, "candidate_history", []).schema)
    history = CandidateHistory.create(spark, str(tmp_path / "history"), empty)
    store = ServingSnapshots(spark, str(tmp_path / "serving"))
    store.publish(table(spark, "serving", [(1, 1, "99", 0, OLD), (2, 1, "98", 1, OLD), (1, 7, "97", 1, OLD)]))
    out = pipelines.daily_run(spark, inputs, history, store, str(tmp_path / "lists"), AS_OF,
                              str(tmp_path / "stage"))
    assert_same_bag(out.collect(), [
        (1, 1, "20,30,40", 0, AS_OF), (2, 1, "20,30,40", 1, AS_OF), (1, 7, "97", 1, ts(OLD)),
        (1, 2, "10,20,30,40", 1, AS_OF), (1, 4, "30,40", 1, AS_OF)])
    assert history.read().count() == 11
    assert spark.read.text(str(tmp_path / "lists" / "2015-08-11_2015-08-12")).count() == 3


def test_serving_upsert_leaves_other_rows(spark):
    srv = table(spark, "serving", [(1, 7, None, 0, None), (1, 7, None, 0, None), (3, 8, "", 1, OLD)])
    lists = spark.createDataFrame([(8, "5,6")], "user_id bigint, recommends string")
    out = serving.upsert_serving(srv, lists, AS_OF)
    assert_same_bag(out.collect(), [(1, 7, None, 0, None), (1, 7, None, 0, None), (3, 8, "5,6", 1, AS_OF)])
