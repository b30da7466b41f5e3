"""K-means against a plain version that compares every vector with every centroid."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.llm import clustering, jobs

SCHEMA = "vec_id long, vector array<long>"


def plain(vectors, starts, rounds):
    at = np.array(starts, np.int64)

    def assigned():
        apart = np.stack([((vectors - c) ** 2).sum(1) for c in at], 1)
        return apart.argmin(1), apart.min(1)

    for _ in range(rounds):
        own, _ = assigned()
        for c in np.unique(own):
            at[c] = vectors[own == c].sum(0) // (own == c).sum()
    return *assigned(), at


@pytest.mark.parametrize("spread,k,rounds", [(2, 7, 4), (40, 12, 6), (500, 1, 2)])
def test_clusters_equal_plain_search(spark, spread, k, rounds):
    """A small spread gives ties between centroids, equal vectors and empty clusters."""
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread + 1, (600, 5)) + 3 * spread * rng.integers(0, 3, (600, 1))
    vectors[100:140] = vectors[99]
    starts = vectors[:k].tolist()
    starts[-1] = starts[0]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)
    got = sorted(clustering.cluster_vectors(rows.repartition(3), starts, rounds).collect())
    own, distance, at = plain(vectors, starts, rounds)
    assert [(r["vec_id"], r["cluster"], r["distance"], r["centroid"]) for r in got] == [
        (i, own[i], distance[i], at[own[i]].tolist()) for i in range(len(vectors))]


def test_odd_vectors(spark):
    rows = spark.createDataFrame([(1, [0, 0]), (1, [0, 0]), (2, None), (3, [1]), (None, [9, 9]), (4, [1, None]), (5, [])], SCHEMA)
    got = clustering.cluster_vectors(rows, [[0, 0], [9, 8]], 1).collect()
    assert sorted((r["vec_id"] or 0, r["cluster"], r["distance"]) for r in got) == [(0, 1, 0), (1, 0, 0), (1, 0, 0)]
    assert clustering.cluster_vectors(rows, [], 3).collect() == []
    assert clustering.cluster_vectors(rows.limit(0), [[0, 0], [1, 1]], 3).collect() == []
    with pytest.raises(Exception, match="don't fit"):
        clustering.cluster_vectors(spark.createDataFrame([(1, [1 << 40])], SCHEMA), [[0]], 1)


def test_embedding_clusters(spark, tmp_path):
    """The job over a folder: unusable vectors are left out, sums and checksums fit."""
    rng = np.random.default_rng(3)
    vectors = [v.tolist() for v in rng.normal(size=(300, 64))] + [None, [1.0], [float("nan")] * 64, [None] * 64]
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").withColumn(
        "cluster", F.lit("a column of its own")).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = sorted(jobs.embedding_clusters(spark, str(tmp_path)).collect())
    whole = np.floor(256 * np.array(vectors[:300], np.float32).astype(float)).astype(np.int64)
    order = sorted(range(300), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    own, distance, at = plain(whole, whole[order[:40]], 5)
    for i, row in enumerate(got):
        name = hashlib.sha256(",".join(map(str, at[own[i]])).encode()).hexdigest()
        assert tuple(row) == (i, own[i], distance[i], distance[own == own[i]].sum(), distance.sum(), name)
    assert len(got) == 300
