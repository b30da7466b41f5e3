"""Graph views of the model against brute force, and approximate aggregates against exact
counts within their allowed error."""

from __future__ import annotations

import os

import duckdb
import numpy as np
from pyspark.sql import functions as F

from basketflow.operators import approx, graph
from basketflow.plans import jobs
from tests.helpers import table

MODEL = [  # sku, support, not_last_count, next_sku, next_name, frequency, score
    (1, 9, 9, 2, "b", 3, 0.3), (2, 9, 9, 3, "c", 1, 0.1), (3, 9, 9, 1, "a", 2, 0.2),
    (4, 9, 9, 5, "e", 5, 0.5), (5, 9, 9, 5, "e", 4, 0.4), (6, 9, 9, 6, "f", 1, 0.1),
    (7, 9, 9, 8, "h", None, 0.9), (8, 9, 9, 9, "i", 0, 0.2), (1, 9, 9, 4, "d", 1, 0.1),
]


def brute_rank(rows, d=0.85):
    nodes = sorted({r[0] for r in rows} | {r[3] for r in rows})
    ix = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m, out = np.zeros((n, n)), np.zeros(n)
    for sku, _, _, nxt, _, f, _ in rows:
        if sku != nxt and f:
            m[ix[nxt], ix[sku]] += f
            out[ix[sku]] += f
    p = m / np.where(out > 0, out, 1)
    r = np.full(n, 1 / n)
    for _ in range(5000):
        r = (1 - d) / n + d * (p @ r + r[out == 0].sum() / n)
    return {v: r[ix[v]] for v in nodes}


def test_item_rank_matches_dense_power_iteration(spark):
    got = {r.sku: r.score for r in graph.item_rank(spark, table(spark, "item_model", MODEL)).collect()}
    want = brute_rank(MODEL)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[k] - want[k]) for k in want) < 1e-10


def test_components_match_union_find(spark):
    got = {r.sku: (r.component, r.size) for r in
           graph.item_graph_components(spark, table(spark, "item_model", MODEL)).collect()}
    assert got == {1: (1, 5), 2: (1, 5), 3: (1, 5), 4: (1, 5), 5: (1, 5), 6: (6, 1),
                   7: (7, 3), 8: (7, 3), 9: (7, 3)}


def test_two_hop_excludes_direct_and_self(spark):
    got = graph.two_hop_next_items(table(spark, "item_model", MODEL)).collect()
    pairs = {(r.sku, r.next_sku): r.path_score for r in got}
    assert (1, 3) in pairs and abs(pairs[(1, 3)] - 0.03) < 1e-12
    assert (1, 5) in pairs and abs(pairs[(1, 5)] - 0.05) < 1e-12
    assert (3, 1) not in pairs and (1, 2) not in pairs and (1, 4) not in pairs


def _duck(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW candidate_history AS SELECT * FROM read_parquet('{folder}/candidate_history.parquet')")
    return con


def test_approx_reach_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r.next_sku: r.approx_customers for r in jobs.approx_item_reach(spark, folder).collect()}
    exact = dict(_duck(folder).execute(
        "SELECT next_sku, count(DISTINCT customer_id) FROM candidate_history WHERE customer_id IS NOT NULL "
        "AND next_sku IS NOT NULL AND updated_at IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_weight_quantiles_within_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r.batch_date: r for r in jobs.approx_weight_quantiles(spark, folder).collect()}
    rows = _duck(folder).execute(
        "SELECT CAST(updated_at AS DATE), list(w ORDER BY w) FROM (SELECT updated_at, CASE WHEN support <= 300 "
        "THEN score * support / 300.0 ELSE score END AS w FROM candidate_history) WHERE w IS NOT NULL GROUP BY 1"
    ).fetchall()
    for day, ws in rows:
        g = got[day]
        assert g.n == len(ws)
        for q, v in [(0.5, g.p50), (0.9, g.p90), (0.99, g.p99)]:
            positions = [i + 1 for i, w in enumerate(ws) if abs(w - v) < 1e-12]
            assert positions and min(abs(p - q * len(ws)) for p in positions) <= 0.01 * len(ws) + 1


def test_top_items_rule(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r.next_sku: r.approx_count for r in jobs.approx_top_items(spark, folder, k=20).collect()}
    counts = dict(_duck(folder).execute(
        "SELECT next_sku, count(*) FROM candidate_history WHERE next_sku IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    ck = sorted(counts.values(), reverse=True)[19]
    assert len(got) == 20
    assert all(abs(got[k] - counts[k]) <= 0.001 * n for k in got)
    assert all(k in got for k, c in counts.items() if c > ck + 0.002 * n)
    assert all(counts[k] >= ck - 0.002 * n for k in got)


def test_daily_buyers_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r.order_date: r.approx_buyers for r in jobs.approx_daily_buyers(spark, folder).collect()}
    exact = {r.d: r.n for r in jobs.purchase_lines(spark, folder)
             .groupBy(F.to_date("created_at").alias("d")).agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert approx.DISTINCT_RSD <= 0.01
