"""Near-duplicate embeddings by a similarity join in epsilon grid order.

Unit vectors with cosine c lie sqrt(2 - 2c) apart. Space is cut into cells of that width
along the directions in which the vectors vary most, and vectors are sorted by cell. The
sorted sequence is cut into intervals. Two intervals whose bounding boxes lie further
apart hold no near pair and are skipped; others are halved and compared again, down to
short stretches in which all cosines are computed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.components import connected_components, merge_links
from basketflow.llm.storage import stored
from basketflow.llm.vectors import is_finite

MIN_COSINE = 0.9
GRID_DIMENSIONS = 6
DIRECTION_ROWS = 10_000
INTERVAL_ROWS = 8_192
STRETCH_ROWS = 1_024
BOXES = 8
SLACK = 1e-9


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_directions(vectors: DataFrame, rows: int = DIRECTION_ROWS) -> np.ndarray:
    """Directions by falling variance, as columns, from at most ``rows`` sampled vectors.
    They only steer how well the order prunes; the join's result doesn't depend on them."""
    share = min(1.0, 2 * rows / max(1, vectors.count()))
    sample = vectors.select("vector").sample(share, seed=7).limit(rows).toPandas()
    if not len(sample):
        return np.zeros((0, 0))
    _, directions = np.linalg.eigh(np.cov(unit_rows(sample["vector"]).T).reshape(2 * [len(sample["vector"][0])]))
    return directions[:, ::-1].copy()


def _apart(a: np.ndarray, b: np.ndarray) -> float:
    """Least distance between the bounding boxes of two stretches."""
    gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    return float(np.sqrt(gap @ gap))


def near_pairs(a: np.ndarray, b: np.ndarray, same: bool, min_cosine: float):
    """Index arrays of near pairs between two sorted intervals of unit vectors; with
    ``same`` the intervals are one and each pair comes once."""
    reach = np.sqrt(2 - 2 * min_cosine) + SLACK
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        if a0 == a1 or b0 == b1 or same and b1 <= a0 or _apart(a[a0:a1], b[b0:b1]) > reach:
            continue
        if max(a1 - a0, b1 - b0) > STRETCH_ROWS:
            am, bm = (a0 + a1) // 2, (b0 + b1) // 2
            todo += [(a0, am, b0, bm), (a0, am, bm, b1), (am, a1, b0, bm), (am, a1, bm, b1)]
            continue
        i, j = np.nonzero(a[a0:a1] @ b[b0:b1].T >= min_cosine)
        i, j = i + a0, j + b0
        yield (i[i < j], j[i < j]) if same else (i, j)


def near_duplicate_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vec_id, embedding``.

    ``n_links`` counts the other rows with a cosine of at least ``min_cosine``,
    ``component_id`` is the smallest vec_id that links lead to, and ``kept`` marks the row
    that bears it. Rows with equal vectors are compared once and counted by number.
    Vectors that are null, all zero or not finite link with nothing. Vectors of different
    length are an error.
    """
    embeddings = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
    usable = F.coalesce(is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0), F.lit(False))
    classes = stored(embeddings.filter(usable).groupBy("vector")
                     .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    directions = principal_directions(classes)
    reach = float(np.sqrt(2 - 2 * min_cosine))

    @F.pandas_udf("array<long>")
    def cell(vectors: pd.Series) -> pd.Series:
        leading = unit_rows(vectors) @ directions[:, :GRID_DIMENSIONS]
        return pd.Series(list(np.floor(leading / reach).astype(np.int64)))

    intervals = max(1, -(-classes.count() // INTERVAL_ROWS))
    # the interval number is written down, as a repeated range partitioning may cut elsewhere
    ordered = stored(classes.withColumn("cell", cell("vector")).repartitionByRange(intervals, "cell", "node")
                     .withColumn("interval", F.spark_partition_id()), "intervals")

    def box(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(cell=rows["cell"].map(tuple)).sort_values(["cell", "node"])
        parts = np.array_split(unit_rows(rows["vector"]) @ directions, min(BOXES, len(rows)))
        return pd.DataFrame({"of": key[0], "least": [part.min(0) for part in parts], "most": [part.max(0) for part in parts]})

    boxes = stored(ordered.groupBy("interval").applyInPandas(box, "of int, least array<double>, most array<double>"), "boxes")
    first = F.col("cell")[0]
    spans = ordered.groupBy("interval").agg(F.min(first).alias("low"), F.max(first).alias("high"))
    touched = spans.select("interval", F.explode(F.sequence("low", F.col("high") + 1)).alias("at"))
    # intervals are in order of their first cell: a later one is near if it begins at most one cell on
    pairs = (touched.select(F.col("interval").alias("i"), "at").join(touched.select(F.col("interval").alias("j"), "at"), "at")
             .filter("i <= j").select("i", "j").distinct())
    # of these, only pairs with parts whose bounding boxes are near each other have their vectors sent
    a, b = (boxes.select(*[F.col(c).alias(f"{c}_{side}") for c in boxes.columns]) for side in "ij")
    gaps = F.zip_with(F.zip_with("least_i", "most_j", lambda x, y: x - y), F.zip_with("least_j", "most_i", lambda x, y: x - y),
                      lambda x, y: F.greatest(x, y, F.lit(0.0)))
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    pairs = stored(pairs.join(a, F.col("i") == F.col("of_i")).join(b, F.col("j") == F.col("of_j"))
                   .filter(F.sqrt(apart) <= reach + SLACK).select("i", "j").distinct(), "near-intervals")
    sides = [ordered.join(pairs, F.col("interval") == F.col(side))
             .select(*[F.col(c).alias(c) for c in ("i", "j", "node", "vector", "copies", "cell")])
             for side in ("i", "j")]

    def join(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        same = key[0] == key[1]
        left, right = (side.assign(cell=side["cell"].map(tuple)).sort_values(["cell", "node"], ignore_index=True)
                       for side in (left, right))
        a, b = (unit_rows(side["vector"]) @ directions for side in (left, right))
        nodes = left if same else pd.concat([left, right], ignore_index=True)
        copies, shift = nodes["copies"].to_numpy(), 0 if same else len(left)
        links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        for i, j in near_pairs(a, b, same, min_cosine):
            links += np.bincount(i, copies[j + shift], len(nodes)).astype(np.int64)
            links += np.bincount(j + shift, copies[i], len(nodes)).astype(np.int64)
            merge_links(root, i, j + shift)
        ids, linked = nodes["node"].to_numpy(), links > 0
        return pd.DataFrame({"node": ids[linked], "links": links[linked], "root": ids[root[linked]]})

    found = stored(sides[0].groupBy("i", "j").cogroup(sides[1].groupBy("i", "j"))
                   .applyInPandas(join, "node long, links long, root long"), "near-vectors")
    labels = connected_components(found.select("node", "root")).withColumnRenamed("node", "linked")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (classes.join(links, "node", "left").join(labels, F.col("node") == F.col("linked"), "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    single = F.when(usable, F.col("vector"))
    return (embeddings.withColumn("vector", single).join(known, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
