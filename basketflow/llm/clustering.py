"""K-means clustering of integer vectors with few distance computations.

Each vector remembers its centroid, its second nearest one, and bounds on the distances to
them and to all others. While the bounds prove that the assignment holds, nothing is
computed. Otherwise the search starts at the closer of the two remembered centroids and
goes through that centroid's neighbours by distance. Only neighbours inside a ball around it
can be as near as the second nearest found so far, and the ball shrinks with every better
one. Distances are compared as integers, so ties and results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.sources import fs
from basketflow.sources.tables import shared_work_dir

#: Squared distances of vectors with components up to this size fit 64 bits.
LARGEST = 1 << 27
SLACK = 1e-9
STATE = "vec_id long, vector array<long>, cluster int, second int, near double, far double, distance long"


def first_by_hash(vectors: DataFrame, k: int, salt: str) -> list[list[int]]:
    """``k`` vectors to start from: those with the smallest SHA-256 of ``<salt>:<vec_id>``."""
    order = F.sha2(F.concat(F.lit(f"{salt}:"), F.col("vec_id").cast("string")), 256)
    return [row["vector"] for row in vectors.orderBy(order.asc_nulls_last(), "vector").select("vector").limit(k).collect()]


def squared(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances, row by row."""
    apart = vectors - others
    return np.einsum("ij,ij->i", apart, apart)


class Centroids:
    """The centroids of one round and how far each has moved since the round before."""

    def __init__(self, at: np.ndarray, before: np.ndarray):
        self.at = at
        self.between = np.sqrt([squared(at, c) for c in at])
        self.neighbours = np.argsort(self.between, axis=1, kind="stable")
        nearest = np.sort(self.between, axis=1)
        self.safe = nearest[:, 1] / 2 if len(at) > 1 else np.full(1, np.inf)
        self.moved = np.sqrt(squared(at, before))
        self.others_moved = np.array([np.delete(self.moved, i).max(initial=0) for i in range(len(at))])

    def assign(self, vectors: np.ndarray, own: np.ndarray, second: np.ndarray, near: np.ndarray, far: np.ndarray) -> None:
        """Bring the assignment up to date: ``own`` is the nearest centroid (ties: the smaller
        number), ``near`` at least its distance, ``far`` at most that of any other."""
        near += self.moved[own]
        far -= self.others_moved[own]
        unsure = lambda rows: near[rows] * (1 + SLACK) >= np.maximum(far[rows], self.safe[own[rows]]) * (1 - SLACK)
        todo = np.flatnonzero(unsure(slice(None)))
        first = squared(vectors[todo], self.at[own[todo]])
        near[todo] = np.sqrt(first)
        left = unsure(todo)
        todo, first = todo[left], first[left]
        if len(self.at) == 1 or not len(todo):
            return
        a, b = own[todo], second[todo]
        other = squared(vectors[todo], self.at[b])
        swap = (other < first) | (other == first) & (b < a)
        a, b = np.where(swap, b, a), np.where(swap, a, b)
        first, other = np.where(swap, other, first), np.where(swap, first, other)
        for start in np.unique(a):
            at = np.flatnonzero(a == start)
            self._search(vectors[todo[at]], start, at, a, b, first, other)
        own[todo], second[todo], near[todo], far[todo] = a, b, np.sqrt(first), np.sqrt(other)

    def _search(self, vectors: np.ndarray, start: int, at: np.ndarray, a: np.ndarray, b: np.ndarray,
                first: np.ndarray, other: np.ndarray) -> None:
        """Nearest and second nearest centroid of vectors whose search starts at ``start``."""
        centre, known = np.sqrt(first[at]), b[at]
        for c in self.neighbours[start]:
            if c == start:
                continue
            inside = self.between[start, c] * (1 - SLACK) <= (centre + np.sqrt(other[at])) * (1 + SLACK)
            if not inside.all():
                vectors, at, centre, known = vectors[inside], at[inside], centre[inside], known[inside]
            if not len(at):
                return
            new = known != c
            rows = at[new]
            found = squared(vectors[new], self.at[c])
            best = (found < first[rows]) | (found == first[rows]) & (c < a[rows])
            better = ~best & ((found < other[rows]) | (found == other[rows]) & (c < b[rows]))
            b[rows] = np.where(best, a[rows], np.where(better, c, b[rows]))
            other[rows] = np.where(best, first[rows], np.where(better, found, other[rows]))
            a[rows], first[rows] = np.where(best, c, a[rows]), np.where(best, found, first[rows])


def _assigned(rows: DataFrame, centroids: Centroids) -> DataFrame:
    """``rows`` after one round of assignments, with exact distances to the own centroid."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            flat = batch["vector"].flatten().to_numpy()
            if max(flat.max(initial=0), -flat.min(initial=0)) > LARGEST:
                raise ValueError(f"a vector has components beyond {LARGEST}, so distances don't fit 64 bits")
            vectors = flat.reshape(batch.num_rows, -1)
            own, second, near, far = (batch[c].to_numpy().copy() for c in ("cluster", "second", "near", "far"))
            centroids.assign(vectors, own, second, near, far)
            distance = squared(vectors, centroids.at[own])
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], *map(pa.array, (own, second, near, far, distance))],
                ["vec_id", "vector", "cluster", "second", "near", "far", "distance"])

    return rows.mapInArrow(of, STATE)


def cluster_vectors(vectors: DataFrame, starts: list[list[int]], rounds: int) -> DataFrame:
    """``vec_id, vector, cluster, distance, centroid`` of every vector after ``rounds`` rounds.

    ``vectors`` has ``vec_id`` and ``vector``, an array of longs as long as each of
    ``starts``; rows with any other vector are left out, and a vector with components beyond
    ``LARGEST`` is an error. A round assigns all vectors to the nearest centroid (ties: the
    smaller number) and moves each centroid to the floor of its vectors' mean; a centroid
    without vectors stays. At the end the vectors are assigned once more. ``distance`` is
    squared. Rows that repeat count as often as they come. Without starts the result is empty.

    The vectors with their bounds are written once a round and the table of the round before
    is removed. Only sums per cluster reach the driver.
    """
    spark = vectors.sparkSession
    dimensions = len(starts[0]) if starts else 0
    fits = (F.size("vector") == dimensions) & ~F.exists("vector", lambda x: x.isNull())
    rows = (vectors.filter("vector is not null").filter(fits if starts else F.lit(False))
            .select(F.col("vec_id").cast("long"), "vector", F.lit(0).alias("cluster"), F.lit(min(1, len(starts) - 1)).alias("second"),
                    F.lit(float("inf")).alias("near"), F.lit(0.0).alias("far")))
    centroid = "cluster int, centroid array<long>"
    if not starts:
        return rows.select("vec_id", "vector", "cluster", F.lit(0).cast("long").alias("distance"),
                           F.lit(None).cast("array<long>").alias("centroid"))
    at = before = np.array(starts, np.int64)
    folder = shared_work_dir(spark, "clusters")
    for i in range(rounds + 1):
        _assigned(rows, Centroids(at, before)).write.parquet(f"{folder}/{i}")
        rows = spark.read.schema(STATE).parquet(f"{folder}/{i}")
        if i:
            fs.remove_own_folder(spark, f"{folder}/{i - 1}")
        if i < rounds:
            sums = rows.groupBy("cluster").agg(F.count("*"), *[F.sum(F.get("vector", F.lit(d))) for d in range(dimensions)]).collect()
            before, at = at, at.copy()
            for cluster, n, *total in sums:
                at[cluster] = [x // n for x in total]
    found = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(at)], centroid)
    return rows.join(F.broadcast(found), "cluster").select("vec_id", "vector", "cluster", "distance", "centroid")
