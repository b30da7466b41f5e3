"""Edge cases of each rule: windows, ranking ties and NULLs, the weight rule, list import,
upserts and active-list lookup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from basketflow.operators import candidates, ranking, serving
from basketflow.operators.purchases import filter_previous_day
from tests.helpers import assert_same_bag, table

STAMP = "2025-03-04 02:00:00"


def hist_row(customer, next_sku, score=0.5, support=400, order_id=1, sku=10, stamp=STAMP):
    return (customer, order_id, sku, "n", support, sku, 1, next_sku, "m", 1, score, stamp)


def test_previous_day_window_is_half_open(spark):
    rows = [(1, 1, "2025-03-02 23:59:59", 1, 1, 1.0, "2025-03-03 00:00:00"),
            (2, 1, "2025-03-03 00:00:00", 1, 1, 1.0, "2025-03-03 00:00:00"),
            (3, 1, "2025-03-03 23:59:59", 1, 1, 1.0, "2025-03-04 00:00:00"),
            (4, 1, "2025-03-04 00:00:00", 1, 1, 1.0, "2025-03-04 00:00:00")]
    got = filter_previous_day(table(spark, "shop_orders", rows), dt.datetime(2025, 3, 4, 2, 0))
    assert sorted(r.order_id for r in got.collect()) == [2, 3]
    got3 = filter_previous_day(table(spark, "shop_orders", rows), "2025-03-04 02:00:00", 3)
    assert sorted(r.order_id for r in got3.collect()) == [1, 2, 3]


def test_top_next_items_ties_and_nulls(spark):
    rows = [(1, 9, 9, n, "x", 7, 0.1) for n in range(100, 121)] + [(2, 9, 9, 5, "x", None, 0.1),
                                                                   (2, 9, 9, 6, "x", 100, 0.1)]
    top = candidates.top_next_items(table(spark, "item_model", rows))
    got = {(r.sku, r.rank): r.next_sku for r in top.collect()}
    assert [got[(1, k)] for k in range(1, 21)] == list(range(100, 120))
    assert (1, 21) not in got
    assert got[(2, 1)] == 5 and got[(2, 2)] == 6


def test_weight_rule(spark):
    rows = [hist_row(1, n, 0.6, s) for n, s in zip(range(5), [0, 150, 300, 301, None])] + [
        hist_row(1, 9, None, 10)]
    got = {r.next_sku: r.weight for r in ranking.score_candidates(table(spark, "candidate_history", rows)).collect()}
    assert got == {0: 0.0, 1: 0.3, 2: 0.6, 3: 0.6, 4: 0.6, 9: None}
    assert got[1] == 0.6 * 150 / 300


def test_top_thirty_and_null_weight_first(spark):
    rows = [hist_row(1, n, 0.01 * n, 400) for n in range(1, 32)] + [hist_row(1, 99, None, 400)]
    ranked = ranking.top_per_customer(ranking.best_per_item(
        ranking.latest_batch(table(spark, "candidate_history", rows))))
    got = sorted((r.rank, r.next_sku) for r in ranked.collect())
    assert len(got) == 30 and got[0] == (1, 99) and got[1] == (2, 31) and got[-1] == (30, 3)


def test_newest_batch_within_range(spark):
    rows = [hist_row(1, 10, stamp="2025-03-04 02:00:00"), hist_row(1, 11, stamp="2025-03-04 05:00:00"),
            hist_row(1, 12, stamp="2025-03-05 00:00:00"), hist_row(2, 13, stamp="2025-03-04 00:00:00")]
    df = table(spark, "candidate_history", rows)
    lists = ranking.rank_recommendations(df, dt.date(2025, 3, 4), dt.date(2025, 3, 5))
    assert_same_bag(lists.collect(), [(1, "11"), (2, "13")])


def test_repeats_and_nulls(spark):
    rows = [hist_row(1, 20, 0.5, 400, 1, 10), hist_row(1, 20, 0.5, 400, 1, 10),
            hist_row(1, 20, 0.9, 400, 2, 30), hist_row(None, 20), hist_row(1, None)]
    df = table(spark, "candidate_history", rows)
    best = ranking.best_per_item(ranking.latest_batch(df))
    assert [(r.customer_id, r.next_sku, r.weight, r.order_id, r.sku) for r in best.collect()] == [
        (1, 20, 0.9, 2, 30)]
    assert_same_bag(ranking.rank_recommendations(df).collect(), [(1, "20")])
    assert ranking.rank_recommendations(df.limit(0)).count() == 0
    assert ranking.rank_recommendations(df.limit(0)).columns == ["customer_id", "recommends"]


def test_tie_break_of_best_row(spark):
    rows = [hist_row(1, 20, 0.5, 400, 5, 30), hist_row(1, 20, 0.5, 400, 3, 40),
            hist_row(1, 20, 0.5, 400, 3, 35)]
    best = ranking.best_per_item(table(spark, "candidate_history", rows))
    assert [(r.order_id, r.sku) for r in best.collect()] == [(3, 35)]


def test_fused_ranking_equals_the_steps(spark):
    rows = [hist_row(c, n, (c * 7 + n * 13) % 10 / 10 or None, 100 + n * 37 % 400, o, s, st)
            for c in range(1, 6) for n in range(1, 40, 3) for o, s in [(1, 10), (2, 20)]
            for st in ["2025-03-04 02:00:00", "2025-03-05 02:00:00" if (c + n) % 3 else STAMP]]
    df = table(spark, "candidate_history", rows)
    fused = ranking.ranked_items(df).collect()
    steps = ranking.top_per_customer(ranking.best_per_item(ranking.latest_batch(df))).collect()
    assert_same_bag(fused, steps)


def test_list_import_rules(spark):
    # made-up list lines for the test, including deliberately broken ones
    lines = [("f1", 1, "7\t1"), ("f1", 2, "007\t2\textra"), ("f1", 3, "8"), ("f1", 4, "8\t"),
             ("f1", 5, "x\t1"), ("f1", 6, ""), ("f1", 7, " 9 \t5,\r"), ("f1", 8, "１\t3"),
             ("f1", 9, "99999999999999999999\t1"), ("f1", 10, "-3\t4")]
    df = table(spark, "list_lines", lines)
    good = serving.import_lists(df)
    assert_same_bag(good.collect(), [(7, "1", "f1", 1), (7, "2", "f1", 2), (9, "5,", "f1", 7),
                                     (-3, "4", "f1", 10)])
    rejects = {r.line_no: r.reason for r in serving.import_list_rejects(df).collect()}
    assert rejects == {3: "no_list", 4: "no_list", 5: "bad_id", 6: "bad_id", 8: "bad_id", 9: "bad_id"}
    last = serving.last_list_per_user(good)
    assert_same_bag(last.collect(), [(7, "2", "f1", 2), (9, "5,", "f1", 7), (-3, "4", "f1", 10)])


def test_last_line_order_is_file_then_line(spark):
    df = table(spark, "list_lines", [("b", 1, "7\tB1"), ("a", 9, "7\tA9"), ("a", 10, "7\tA10")])
    assert [r.recommends for r in serving.last_list_per_user(serving.import_lists(df)).collect()] == ["B1"]


def test_empty_lists_leave_serving_unchanged(spark):
    srv = table(spark, "serving", [(1, 1, "5", 1, None), (1, 1, "5", 1, None)])
    lists = spark.createDataFrame([], "user_id bigint, recommends string")
    assert_same_bag(serving.upsert_serving(srv, lists, "2025-01-01").collect(), srv.collect())


def test_lookup_active_list(spark):
    rows = [(1, 5, "9,8", 1), (1, 5, "1,2", 1), (1, 5, "0", 0), (2, 5, None, 1), (3, 6, "4", 0)]
    got = serving.lookup_active_list(table(spark, "item_lists", rows))
    assert_same_bag(got.collect(), [(1, 5, "1,2"), (2, 5, None)])


def test_explode_serving_lists(spark):
    srv = table(spark, "serving", [(1, 1, "5, 0,x,,7,5,00012,-3", 1, None), (1, 2, None, 1, None)])
    got = serving.explode_serving_lists(srv)
    assert_same_bag(got.collect(), [(1, 1, 1, 1, 5), (1, 1, 1, 5, 7), (1, 1, 1, 6, 5), (1, 1, 1, 7, 12)])


def test_serving_staleness_boundaries(spark):
    rows = [(1, 1, "5", 1, "2025-03-04 02:00:01"),   # after the stamp: counts as refreshed
            (1, 2, "5", 1, "2025-03-03 02:00:01"),   # just under a day old
            (1, 3, "5", 1, "2025-03-03 02:00:00"),   # exactly a day old
            (1, 4, "5", 1, "2025-02-25 02:00:01"),   # just under a week old
            (1, 5, "5", 1, "2025-02-25 02:00:00"),   # exactly a week old
            (1, 6, "5", 1, None),
            (1, 7, "5", 0, "2020-01-01 00:00:00"),   # disabled: not counted
            (1, 8, "5", None, "2020-01-01 00:00:00"),
            (2, 9, "5", 0, "2025-03-04 00:00:00")]   # a site with no active rows
    got = serving.serving_staleness(table(spark, "serving", rows), "2025-03-04 02:00:00").collect()
    assert_same_bag(got, [(1, 6, 2, 2, 1, 1, dt.datetime(2025, 2, 25, 2, 0)),
                          (2, 0, 0, 0, 0, 0, None)])


def test_ranking_in_one_pass_equals_its_steps_without_sorting_candidates(spark):
    # made-up candidates: several batches, missing weights, ties and a row without a stamp
    rows = [(c, o, 10 + o % 3, "a", [None, 100, 400][o % 3], 10, 1, s, "b", 1, [None, 0.5, 0.25, 0.5][(o + s) % 4],
             [f"2025-03-0{1 + (o + c) % 3} 02:00:00", None][o == 7]) for c in range(6) for o in range(9) for s in range(o % 4, 12, 3)]
    history = table(spark, "candidate_history", rows)
    got = ranking.ranked_items(history, k=3)
    steps = ranking.top_per_customer(ranking.best_per_item(ranking.latest_batch(history)), 3)
    assert_same_bag(got.collect(), steps.collect())
    assert "SortAggregate" not in got._jdf.queryExecution().executedPlan().toString()


def test_folded_candidates_unfold_to_the_same_rows_and_share_their_successors(spark):
    # made-up basket lines, some of them repeated, and a model with missing values
    baskets = spark.createDataFrame([(c % 40, c, c % 3, None if c % 3 == 1 else "n") for c in range(90)] * 2,
                                    "customer_id long, order_id long, sku long, name string")
    model = table(spark, "item_model", [(s, None if s == 2 else 300, 9, n, None if n == 4 else "m", n % 3, 0.5) for s in range(3) for n in range(6)])
    top, stamp = candidates.top_next_items(model, 5), F.lit(dt.datetime(2025, 3, 4, 2)).cast("timestamp_ntz")
    folded = candidates.fold_candidates(baskets, top, stamp, portions=2)
    assert folded.count() <= 3 * 2
    assert_same_bag(candidates.unfold_candidates(folded).collect(),
                    candidates.stamp_candidates(candidates.expand_candidates(baskets, top), stamp).collect())
