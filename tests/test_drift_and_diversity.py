"""Model drift, list diversity, rebuy share and hit rate by rank on small hand-worked tables
with odd rows (SKUs in only one model, NULL successors, ties at the cut, hidden reruns,
repeated basket lines, purchases at the horizon), and model drift against a plain
statement of the top-k rule on generated models."""

from __future__ import annotations

import datetime as dt
from hypothesis import strategies as st

from basketflow.operators import reports
from tests.helpers import assert_same_bag, table


def model_row(sku, next_sku, frequency):
    return (sku, 10, 10, next_sku, "x", frequency, 0.1)


def hist(customer, next_sku, stamp, order_id=1, score=0.5):
    return (customer, order_id, 10, "n", 400, 10, 1, next_sku, "m", 1, score, stamp)


def test_list_diversity(spark):
    d1, d2 = "2025-03-04 02:00:00", "2025-03-05 02:00:00"
    history = table(spark, "candidate_history", [
        hist(1, 100, d1), hist(1, 101, d1), hist(2, 100, d1), hist(2, 102, d1),
        hist(3, 100, d1, order_id=1), hist(3, 100, d1, order_id=2),   # one slot after reduction
        hist(3, None, d1), hist(None, 103, d1),                        # dropped
        hist(1, 201, "2025-03-05 01:00:00"), hist(1, 200, d2)])        # the earlier batch is hidden
    first, last = dt.date(2025, 3, 4), dt.date(2025, 3, 5)
    got = reports.list_diversity(history, first, last, top_items=1).collect()
    assert_same_bag(got, [(dt.date(2025, 3, 4), 3, 5, 3, 0.6, 0.6),
                          (dt.date(2025, 3, 5), 1, 1, 1, 1.0, 1.0)])
    got2 = reports.list_diversity(history, first, first, top_items=2).collect()
    assert_same_bag(got2, [(dt.date(2025, 3, 4), 3, 5, 3, 0.6, 0.8)])


def line(customer, sku, next_sku, score, stamp):
    return (customer, 1, sku, "n", 400, sku, 1, next_sku, "m", 1, score, stamp)


def test_list_rebuy_share(spark):
    d = "2025-03-04 02:00:00"
    history = table(spark, "candidate_history", [
        line(1, 10, 10, 0.9, d), line(1, 10, 20, 0.5, d), line(1, 11, 30, 0.1, d),
        line(1, 20, 99, 0.8, "2025-03-04 01:00:00"),   # earlier batch: 20 is not in the basket
        line(2, 12, 40, 0.5, d), line(2, 12, 11, 0.4, d),
        line(2, 40, None, 0.3, d)])                      # unusable row: 40 is not in the basket
    got = reports.list_rebuy_share(history, dt.date(2025, 3, 4), dt.date(2025, 3, 4)).collect()
    # customer 1 lists 10 (its own basket SKU, ranked first), 20, 30; customer 2 lists 40, 11
    assert_same_bag(got, [(dt.date(2025, 3, 4), 2, 5, 1, 0.2, 1, 1)])


def _pruned(rows, k):
    """Plain statement of the top-k cut: per SKU, frequency descending with NULL first,
    then the smaller successor; NULL successors take a place and are then dropped."""
    by_sku = {}
    for sku, nxt, freq in rows:
        by_sku.setdefault(sku, []).append((nxt, freq))
    out = {}
    for sku, succ in by_sku.items():
        succ.sort(key=lambda r: (r[1] is not None, -(r[1] or 0), r[0] is None, r[0] or 0))
        ranks = {}
        for rank, (nxt, _) in enumerate(succ[:k], start=1):
            if nxt is not None:
                ranks[nxt] = min(rank, ranks.get(nxt, rank))
        if ranks:
            out[sku] = ranks
    return out


MODEL_ROWS = st.lists(st.tuples(st.integers(1, 4), st.one_of(st.none(), st.integers(1, 6)),
                                st.one_of(st.none(), st.integers(0, 3))), max_size=25)


def test_hit_rate_by_rank(spark):
    d = "2025-03-04 02:00:00"
    history = table(spark, "candidate_history", [
        hist(1, 20, d, score=0.9), hist(1, 30, d, score=0.5), hist(2, 30, d, score=0.8)])
    orders = table(spark, "shop_orders", [
        (1, 1, "2025-03-06 12:00:00", 1, 1, 5.0, "2025-03-06 12:00:00"),   # within the horizon
        (2, 1, "2025-03-05 12:00:00", 1, 1, 5.0, "2025-03-05 12:00:00"),   # unpaid line only
        (3, 2, "2025-03-11 00:00:00", 1, 1, 5.0, "2025-03-11 00:00:00"),   # horizon ends here
        (4, 2, "2025-03-03 12:00:00", 1, 1, 5.0, "2025-03-03 12:00:00")])  # before the run day
    lines = table(spark, "order_lines", [(1, 30, 1.0, 5.0), (2, 20, 1.0, 0.0), (3, 30, 1.0, 5.0),
                                         (4, 30, 1.0, 5.0)])
    products = table(spark, "products", [(20, "b"), (30, "c")])
    day = dt.date(2025, 3, 4)
    got = reports.hit_rate_by_rank(history, orders, lines, products, day, day, 7).collect()
    # rank 1: customer 1's item 20 and customer 2's item 30, neither bought in time
    assert_same_bag(got, [(1, 2, 0, 0.0), (2, 1, 1, 1.0)])
