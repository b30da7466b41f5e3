"""Properties checked on generated inputs: the ranking equals a plain Python statement of
its rules whatever the partitioning, list files round-trip, upserts are idempotent, and
the latest basket equals its window form."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketflow.operators import purchases, ranking, serving
from basketflow.sources import list_files
from tests.helpers import assert_same_bag, table

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
STAMPS = [dt.datetime(2025, 3, 4, 2), dt.datetime(2025, 3, 4, 3), dt.datetime(2025, 3, 5, 2)]

history_rows = st.lists(st.tuples(
    st.sampled_from([1, 2, 3, None]),              # customer
    st.integers(1, 3),                              # order
    st.integers(10, 12),                            # sku
    st.one_of(st.none(), st.integers(0, 600)),      # support
    st.one_of(st.none(), st.integers(1, 40)),       # next sku
    st.one_of(st.none(), st.sampled_from([0.0, 0.1, 0.25, 0.5, 1.0])),  # score
    st.sampled_from(STAMPS)), min_size=0, max_size=60)


def python_ranking(rows, k=30):
    """The ranking rules written out in plain Python."""
    usable = [r for r in rows if r[0] is not None and r[4] is not None]
    newest = {}
    for r in usable:
        newest[r[0]] = max(newest.get(r[0], r[6]), r[6])
    best = {}
    for c, _, _, sup, nxt, score, stamp in usable:
        if stamp != newest[c]:
            continue
        w = None if score is None else (score * sup / 300.0 if sup is not None and sup <= 300 else score)
        key = (c, nxt)
        if key not in best or (best[key] is not None and (w is None or w > best[key])):
            best[key] = w
    lists = {}
    for (c, nxt), w in best.items():
        lists.setdefault(c, []).append((w is not None, -(w or 0.0), nxt))
    return [(c, ",".join(str(x[2]) for x in sorted(items)[:k])) for c, items in lists.items()]


def to_history(spark, rows):
    full = [(c, o, s, "n", sup, s, 1, nxt, "m", 1, score, stamp) for c, o, s, sup, nxt, score, stamp in rows]
    return spark.createDataFrame(full, table(spark, "candidate_history", []).schema)


@SETTINGS
@given(rows=history_rows, parts=st.integers(1, 7))
def test_ranking_matches_python_rules(spark, rows, parts):
    df = to_history(spark, rows)
    expected = python_ranking(rows)
    assert_same_bag(ranking.rank_recommendations(df).collect(), expected)
    assert_same_bag(ranking.rank_recommendations(df.repartition(parts)).collect(), expected)
    assert_same_bag(ranking.rank_recommendations(df, k=2).collect(), python_ranking(rows, 2))


@SETTINGS
@given(lists=st.dictionaries(st.integers(1, 10**12), st.lists(st.integers(1, 10**9), min_size=1, max_size=30),
                             max_size=20))
def test_list_files_round_trip(spark, tmp_path_factory, lists):
    rows = [(c, ",".join(map(str, ids))) for c, ids in lists.items()]
    df = spark.createDataFrame(rows, "customer_id bigint, recommends string")
    root = str(tmp_path_factory.mktemp("lists"))
    folder = list_files.export_lists(spark, df, root, dt.date(2025, 3, 4), dt.date(2025, 3, 5))
    back = serving.last_list_per_user(serving.import_lists(list_files.read_list_files(spark, folder)))
    assert_same_bag(back.select("user_id", "recommends").collect(), rows)


serving_rows = st.lists(st.tuples(st.sampled_from([1, 2, 3]), st.integers(1, 6), st.sampled_from(["0", "", None, "5"]),
                                  st.sampled_from([0, 1]), st.just(None)), max_size=15)


@SETTINGS
@given(srv=serving_rows, users=st.sets(st.integers(1, 9), max_size=6))
def test_upsert_is_idempotent(spark, srv, users):
    s = table(spark, "serving", srv)
    lists = spark.createDataFrame([(u, f"{u},{u + 1}") for u in users], "user_id bigint, recommends string")
    once = serving.upsert_serving(s, lists, "2025-03-04 02:00:00")
    twice = serving.upsert_serving(once, lists, "2025-03-04 02:00:00")
    assert_same_bag(twice.collect(), once.collect())
    assert once.count() == len(srv) + len(users - {r[1] for r in srv})


order_rows = st.lists(st.tuples(st.integers(1, 20), st.integers(1, 4),
                                st.sampled_from(["2025-03-03 10:00:00", "2025-03-03 11:00:00", "2025-03-04 09:00:00"]),
                                st.sampled_from([1, 5, 0, None]), st.sampled_from([1, 3]), st.just(1.0),
                                st.just("2025-03-05 00:00:00")), max_size=25)


@SETTINGS
@given(orders=order_rows)
def test_latest_basket_equals_window_form(spark, orders):
    o = table(spark, "shop_orders", orders)
    lines = table(spark, "order_lines", [(i, 10 + i % 3, 1.0, float(i % 4)) for i in range(1, 21)])
    products = table(spark, "products", [(10, "a"), (11, "b"), (12, "c")])
    pl = purchases.purchase_lines(o, lines, products)
    w = Window.partitionBy("customer_id")
    window_form = pl.withColumn("mx", F.max("created_at").over(w)).filter("created_at = mx").drop("mx")
    assert_same_bag(purchases.latest_basket(pl).collect(), window_form.collect())


def test_line_numbers_span_file_splits(spark, tmp_path):
    lengths = {"a.txt": 5000, "b.txt": 3, "c.txt": 0}
    for name, n in lengths.items():
        (tmp_path / name).write_text("".join(f"{i + 1}\t{'x' * (i % 37)}\n" for i in range(n)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        rows = list_files.read_list_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(rows) == 5003
    assert all(int(r.line.split("\t")[0]) == r.line_no for r in rows)
