"""The candidate history store: appends, partition rewrites, range deletes, compaction,
reruns and backfills."""

from __future__ import annotations

import datetime as dt

from basketflow.plans import nightly, pipelines
from basketflow.sources.history import CandidateHistory
from tests.helpers import assert_same_bag, table
from tests.test_golden import LINES, MODEL, ORDERS, PRODUCTS


def hist(customer, next_sku, stamp, score=0.5):
    return (customer, 1, 10, "n", 400, 10, 1, next_sku, "m", 1, score, stamp)


ROWS = [hist(1, 20, "2025-03-04 02:00:00"), hist(1, 21, "2025-03-04 02:00:00"),
        hist(2, 22, "2025-03-05 00:00:00"), hist(2, 23, "2025-03-05 02:00:00"),
        hist(3, 24, "2025-03-06 02:00:00"), hist(3, 24, "2025-03-06 02:00:00"), hist(4, 25, None)]


def make(spark, tmp_path, rows=ROWS):
    return CandidateHistory.create(spark, str(tmp_path / "history"), table(spark, "candidate_history", rows))


def parts(h):
    """Day partitions that the newest version reads."""
    files = h.read(with_partition=True).inputFiles()
    return sorted({f.split("/")[-2] for f in files if f"/{h.path.strip('/')}/" in f})


def test_append_keeps_repeats_and_partitions(spark, tmp_path):
    h = make(spark, tmp_path)
    h.append(table(spark, "candidate_history", ROWS[:2]))
    got = h.read(with_partition=True)
    assert got.count() == len(ROWS) + 2
    assert {r.batch_date for r in got.collect()} == {dt.date(2025, 3, 4), dt.date(2025, 3, 5),
                                                     dt.date(2025, 3, 6), None}


def test_delete_time_range(spark, tmp_path):
    h = make(spark, tmp_path)
    h.delete_time_range(dt.datetime(2025, 3, 5, 0, 0), dt.datetime(2025, 3, 5, 2, 0))
    assert_same_bag(h.read().collect(), [r for r in table(spark, "candidate_history", ROWS).collect()
                                         if r.customer_id != 2 or r.next_sku != 22])
    h.delete_time_range(dt.datetime(2025, 3, 4), dt.datetime(2025, 3, 5))
    assert "batch_date=2025-03-04" not in parts(h)
    assert h.read().count() == len(ROWS) - 3
    before = sorted(map(tuple, h.read().collect()), key=str)
    h.delete_time_range(dt.datetime(2025, 3, 9), dt.datetime(2025, 3, 9))
    assert sorted(map(tuple, h.read().collect()), key=str) == before


def test_compaction_keeps_every_list(spark, tmp_path):
    rows = ROWS + [hist(1, 30, "2025-03-04 05:00:00"), hist(None, 30, "2025-03-04 05:00:00"),
                   hist(1, None, "2025-03-04 05:00:00")]
    h = make(spark, tmp_path, rows)
    from basketflow.operators import ranking
    days = [(dt.date(2025, 3, 4), dt.date(2025, 3, 5)), (dt.date(2025, 3, 4), dt.date(2025, 3, 7)),
            (dt.date(2025, 3, 5), dt.date(2025, 3, 6))]
    before = {d: ranking.rank_recommendations(h.read(), *d).collect() for d in days}
    pipelines.compact(h)
    after = h.read()
    assert after.count() == 4
    for d in days:
        assert_same_bag(ranking.rank_recommendations(after, *d).collect(), before[d])


def test_rerun_is_idempotent_and_backfill_equals_reruns(spark, tmp_path):
    inputs = pipelines.Inputs(table(spark, "shop_orders", ORDERS), table(spark, "order_lines", LINES),
                              table(spark, "products", PRODUCTS), table(spark, "item_model", MODEL))
    seed = [hist(9, 20, "2015-08-11 01:00:00"), hist(9, 21, "2015-08-12 02:00:00"), hist(9, 22, None)]
    as_of = dt.datetime(2015, 8, 11, 2, 0)
    h1 = CandidateHistory.create(spark, str(tmp_path / "h1"), table(spark, "candidate_history", seed))
    pipelines.rerun_day(inputs, h1, as_of)
    once = h1.read().collect()
    pipelines.rerun_day(inputs, h1, as_of)
    assert_same_bag(h1.read().collect(), once)
    assert len(once) == 11 + 2

    h2 = CandidateHistory.create(spark, str(tmp_path / "h2"), table(spark, "candidate_history", seed))
    pipelines.backfill(inputs, h2, dt.date(2015, 8, 10), dt.date(2015, 8, 12))
    h3 = CandidateHistory.create(spark, str(tmp_path / "h3"), table(spark, "candidate_history", seed))
    for d in [dt.date(2015, 8, 12), dt.date(2015, 8, 10), dt.date(2015, 8, 11)]:
        pipelines.rerun_day(inputs, h3, dt.datetime.combine(d, dt.time(2, 0)))
    assert_same_bag(h2.read().collect(), h3.read().collect())
    assert h2.read().filter("customer_id = 9").count() == 1
    pipelines.backfill(inputs, h2, dt.date(2015, 8, 10), dt.date(2015, 8, 12))
    assert_same_bag(h2.read().collect(), h3.read().collect())


def test_resume_appends_only_missing_days(spark, tmp_path):
    inputs = pipelines.Inputs(table(spark, "shop_orders", ORDERS), table(spark, "order_lines", LINES),
                              table(spark, "products", PRODUCTS), table(spark, "item_model", MODEL))
    h = CandidateHistory.create(spark, str(tmp_path / "h"), table(spark, "candidate_history",
                                                                  [hist(9, 20, "2015-08-10 02:00:00")]))
    new = pipelines.resume_missing(inputs, h, dt.date(2015, 8, 10), dt.date(2015, 8, 11))
    expected = nightly.generate_candidates(inputs.orders, inputs.lines, inputs.products, inputs.model,
                                           dt.datetime(2015, 8, 11, 2, 0))
    assert_same_bag(new.collect(), expected.collect())
    again = pipelines.resume_missing(inputs, h, dt.date(2015, 8, 10), dt.date(2015, 8, 11))
    assert again.count() == 0
    assert h.read().count() == 12
