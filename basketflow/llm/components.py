"""Connected components of a link table too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.storage import stored

MAX_ROUNDS = 60


def merge_links(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of linked positions; ``root`` leads each to the least of its set."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(nxt := root[root], root):
            root[:] = nxt


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of one orderable type; direction, repeats and self links
    don't matter, and links with a null end are left out. Returns ``node, component``
    for nodes with at least one link to another node.

    Each round hangs the larger neighbours of every node on its smallest neighbour and
    then its smaller ones, which shortens chains and gathers each component into a star
    around its smallest node. Minima are taken before the shuffle, so a node with very
    many links costs no more than its share of rows.
    """
    a, b = links.columns
    pair = stored(
        links.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(), "links")
    before = None
    for _ in range(MAX_ROUNDS):
        both = pair.union(pair.select("lo", "hi")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.filter("v > u").join(least, "u")
                 .select(F.col("v").alias("hi"), F.least("u", "m").alias("lo")).distinct())
        low = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(low, "hi").filter("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .union(low.select("hi", F.col("m").alias("lo"))).distinct())
        pair = stored(small, "links")
        # an unchanged set of links has an unchanged count and sum of hashes
        now = tuple(pair.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
        if now == before:
            return pair.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                pair.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
        before = now
    raise RuntimeError(f"no stable components after {MAX_ROUNDS} rounds")
