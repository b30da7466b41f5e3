"""Vector operators against brute force over all pairs."""

import random

import numpy as np
import pytest

from basketflow.llm import epsilon_join, jobs, top_k
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    """Random directions with chains of near copies, equal vectors and unusable ones."""
    rng = np.random.default_rng(1)
    vectors = list(rng.normal(size=(150, 8)))
    for _ in range(40):
        vectors.append(vectors[-1] + 0.25 * rng.normal(size=8))
    vectors += [vectors[3]] * 30 + [2 * vectors[3]]
    vectors = [v.astype(np.float32).tolist() for v in vectors]
    vectors += [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7]
    return [(i, v, i % 3) for i, v in enumerate(random.Random(2).sample(vectors, len(vectors)))]


def usable(v):
    return v is not None and all(x is not None and np.isfinite(x) for x in v)


@pytest.mark.parametrize("interval,stretch", [(8192, 1024), (40, 8)])
def test_near_vectors_equal_all_pairs(spark, rows, monkeypatch, interval, stretch):
    monkeypatch.setattr(epsilon_join, "INTERVAL_ROWS", interval)
    monkeypatch.setattr(epsilon_join, "STRETCH_ROWS", stretch)
    got = {r.vec_id: r for r in epsilon_join.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    known = [(i, np.array(v) / np.linalg.norm(v)) for i, v, _ in rows if usable(v) and any(v)]
    near = {i: {j for j, b in known if j != i and a @ b >= 0.9} for i, a in known}
    assert len(got) == len(rows)
    for i, _, _ in rows:
        reach, todo = {i}, [i]
        while todo:
            new = near.get(todo.pop(), set()) - reach
            reach |= new
            todo += new
        r = got[i]
        assert (r.n_links, r.component_id, r.kept) == (len(near.get(i, ())), min(reach), i == min(reach))


def test_top_k_equals_all_products(spark, rows, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATE_BLOCK", 60)
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 20)
    vectors = spark.createDataFrame(rows, SCHEMA).select("vec_id", jobs.integer_vector(F.col("embedding")).alias("vector"))
    got = top_k.top_k_by_product(vectors.filter("vec_id % 3 = 0"), vectors).collect()
    known = {i: [int(np.floor(256 * float(x))) for x in v] for i, v, _ in rows if usable(v)}
    want = [(q, rank, i, s) for q, a in known.items() if q % 3 == 0 for rank, (s, i) in enumerate(sorted(
        ((sum(x * y for x, y in zip(a, b)), i) for i, b in known.items() if i != q), key=lambda x: (-x[0], x[1]))[:5], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_empty_and_tiny_tables(spark):
    vectors = spark.createDataFrame([], "vec_id long, vector array<bigint>")
    assert top_k.top_k_by_product(vectors, vectors).collect() == []
    assert epsilon_join.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    one = spark.createDataFrame([(4, [1.0, 2.0], 1)], SCHEMA)
    assert [tuple(r) for r in epsilon_join.near_duplicate_vectors(one).collect()] == [(4, 0, 4, True)]


def test_repeated_rows_take_one_place(spark):
    """A query row that comes three times finds five different vectors, none its own."""
    rows = [(1, [9, 9])] * 3 + [(i, [i, 1]) for i in range(2, 9)] + [(8, [8, 1])] * 4
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = sorted(map(tuple, top_k.top_k_by_product(vectors.filter("vec_id = 1"), vectors).collect()))
    assert got == [(1, rank, i, 9 * i + 9) for rank, i in enumerate([8, 7, 6, 5, 4], 1)]


def test_distant_blocks_are_not_sent(spark, monkeypatch):
    """Of all pairs of blocks, only those with near parts have their vectors sent."""
    monkeypatch.setattr(epsilon_join, "INTERVAL_ROWS", 50)
    sent = []
    keep = epsilon_join.stored
    monkeypatch.setattr(epsilon_join, "stored", lambda df, name: sent.append((name, found := keep(df, name))) or found)
    rng = np.random.default_rng(4)
    for clusters in (8, 16):
        middles = np.linalg.qr(rng.normal(size=(16, 16)))[0][:clusters]
        rows = [(i, (middles[i % clusters] + 0.02 * rng.normal(size=16)).tolist()) for i in range(50 * clusters)]
        found = epsilon_join.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
        assert found.filter(F.col("component_id") != F.col("vec_id") % clusters).count() == 0
        met = [df for name, df in sent if name == "near-intervals"][-1].count()
        assert clusters <= met < 0.6 * clusters * (clusters + 1) / 2
