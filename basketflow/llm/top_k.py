"""Exact top-k search by inner product over sorted lists, without random access.

Per dimension, candidates are sorted by value. A query reads all lists from the end where
they add most to its score. What a candidate has been seen to score, plus the least and
the most that its unread entries can add, bounds its final score. Reading stops when no
candidate outside a small set can reach the k-th lower bound; the set's scores are then
completed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANDIDATE_BLOCK = 16_384
QUERY_BLOCK = 512
READS, OPEN_SHARE = 4, 4
ROUNDING = 1e-5


class SortedLists:
    """The sorted lists of one block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(vectors.T, self.order, axis=1)

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors, ties to the smaller id."""
        n = len(self.ids)
        used = np.flatnonzero(query)
        score, unread = np.zeros(n), np.ones((len(used), n), np.float32)
        worst = np.array([query[d] * self.values[d, 0 if query[d] > 0 else -1] for d in used], float)
        done, goal = 0, max(k, n // READS)
        left = np.arange(n)
        while done < n and len(used):
            goal = min(n, goal)
            edge = np.empty(len(used))
            for i, d in enumerate(used):
                part = slice(n - goal, n - done) if query[d] > 0 else slice(done, goal)
                rows = self.order[d, part]
                score[rows] += self.values[d, part] * query[d]
                unread[i][rows] = 0
                edge[i] = query[d] * self.values[d, n - goal if query[d] > 0 else goal - 1]
            if n > k:
                lower, upper = np.stack([worst, edge]).astype(np.float32) @ unread
                slack = ROUNDING * (np.abs(worst).sum() + np.abs(edge).sum())
                lower, upper = score + lower - slack, score + upper + slack
                left = np.flatnonzero(upper >= np.partition(lower, n - k)[n - k])
            if len(left) <= max(k, n // OPEN_SHARE):
                break
            done, goal = goal, goal + max(k, n // READS)
        final = self.vectors[left] @ query
        best = np.lexsort((self.ids[left], -final))[:k]
        return self.ids[left][best], final[best]


def top_k_by_product(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, itself left out.

    ``queries`` and ``vectors`` hold ``vec_id`` and ``vector``, an array of longs of one
    length; rows with a null in either take no part, and rows that repeat count once. Returns ``query_id, rank`` (from 1),
    ``vec_id, score``, ties to the smaller vec_id, and fewer rows where there are fewer
    vectors. Blocks of candidates meet blocks of queries in tasks of bounded size; each
    returns its own best ``k``, of which the best overall are kept.
    """

    def portions(df: DataFrame, rows: int) -> int:
        return max(1, -(-df.count() // rows))

    queries, vectors = (df.select("vec_id", "vector").dropna() for df in (queries, vectors))
    query_blocks, blocks = portions(queries, QUERY_BLOCK), portions(vectors, CANDIDATE_BLOCK)

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))))
                .groupBy("q", "c"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        asked, held = (rows[~rows.assign(vector=rows["vector"].map(bytes)).duplicated(["vec_id", "vector"])] for rows in (asked, held))
        if len(asked) and len(held):
            lists = SortedLists(held["vec_id"].to_numpy(), np.stack(held["vector"]).astype(np.int64))
            for query_id, query in zip(asked["vec_id"], asked["vector"]):
                own = np.count_nonzero(lists.ids == query_id)
                ids, scores = lists.search(query.astype(np.int64), k + own)
                found += [(query_id, i, s) for i, s in zip(ids, scores) if i != query_id]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (dealt(queries, "q", query_blocks, "c", blocks)
            .cogroup(dealt(vectors, "c", blocks, "q", query_blocks))
            .applyInPandas(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
