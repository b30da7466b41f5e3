"""Graph views of the pruned item model: two-hop successors, connected clusters and a
random-walk importance score.

The pruned model keeps at most ``k`` successors per SKU, so its size is bounded by the
catalog. Iterative algorithms materialize each step with ``checkpoint()`` into the
session's shared checkpoint folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow import config
from basketflow.operators.candidates import top_next_items
from basketflow.operators.joins import broadcast_if_bounded
from basketflow.sources.tables import checkpoint_dir

DAMPING = 0.85
STEPS_PER_CHECKPOINT = 8


def _require_checkpoint_dir(spark: SparkSession) -> None:
    """Iterative jobs cut their lineage with checkpoints into the shared folder."""
    checkpoint_dir(spark)


def two_hop_next_items(model: DataFrame, k: int = config.SUCCESSORS_PER_SKU) -> DataFrame:
    """Items two hops away: ``a -> b -> c`` over the top-``k`` model rows with a score.

    ``path_score = score(a, b) * score(b, c)``; targets equal to ``a`` or already a
    direct successor of ``a`` are left out; per ``(a, c)`` the best path counts, and
    each SKU keeps its ``k`` best targets (ties by smaller ``c``), ranked from 1.
    Every ``a -> b`` edge extends by at most ``k`` successors of ``b``, so the path
    count is at most ``k`` times the edge count.
    """
    top = (top_next_items(model, k)
           .filter(F.col("score").isNotNull() & F.col("next_sku").isNotNull())
           .select("sku", "next_sku", "score"))
    first = top.select(F.col("sku").alias("a"), F.col("next_sku").alias("b"), F.col("score").alias("s1"))
    second = broadcast_if_bounded(
        top.select(F.col("sku").alias("b"), F.col("next_sku").alias("c"), F.col("score").alias("s2")),
        bound=model)
    direct = top.select(F.col("sku").alias("a"), F.col("next_sku").alias("c"))
    paths = (first.join(second, "b")
             .filter(F.col("c") != F.col("a"))
             .groupBy("a", "c").agg(F.max(F.col("s1") * F.col("s2")).alias("path_score"))
             .join(direct, ["a", "c"], "left_anti"))
    w = Window.partitionBy("a").orderBy(F.col("path_score").desc(), F.col("c").asc())
    ranked = paths.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(F.col("a").alias("sku"), F.col("rank").cast("int"),
                         F.col("c").alias("next_sku"), "path_score")


def _nodes(top: DataFrame) -> DataFrame:
    return top.select(F.col("sku").alias("node")).union(
        top.select(F.col("next_sku").alias("node"))).filter(F.col("node").isNotNull()).distinct()


def item_graph_components(spark: SparkSession, model: DataFrame,
                          k: int = config.SUCCESSORS_PER_SKU, max_iterations: int = 200) -> DataFrame:
    """Connected components of the pruned model taken as undirected.

    Every node starts with its own id as label; each step takes the smallest label among
    a node and its neighbours, then jumps each label to its own label's label, which
    halves distances. At the fixpoint every node holds the smallest SKU of its
    component. Output: ``sku, component, size``.
    """
    _require_checkpoint_dir(spark)
    top = top_next_items(model, k).select("sku", "next_sku")
    nodes = _nodes(top)
    links = top.filter(F.col("next_sku").isNotNull() & (F.col("sku") != F.col("next_sku")))
    edges = (links.select(F.col("sku").alias("src"), F.col("next_sku").alias("dst"))
             .union(links.select(F.col("next_sku").alias("src"), F.col("sku").alias("dst")))
             .distinct().checkpoint())
    labels = nodes.select("node", F.col("node").alias("comp")).checkpoint()
    for _ in range(max_iterations):
        spread = edges.join(labels, edges.src == labels.node).select(F.col("dst").alias("node"), "comp")
        low = spread.union(labels).groupBy("node").agg(F.min("comp").alias("comp"))
        parent = low.select(F.col("node").alias("p"), F.col("comp").alias("pc"))
        jumped = (low.join(parent, low.comp == parent.p, "left")
                  .select("node", F.least("comp", F.coalesce("pc", "comp")).alias("comp"))
                  .checkpoint())
        changed = (jumped.join(labels.withColumnRenamed("comp", "old"), "node")
                   .filter(F.col("comp") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    sizes = labels.groupBy("comp").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return labels.join(sizes, "comp").select(F.col("node").alias("sku"),
                                             F.col("comp").alias("component"), "size")


def item_rank(spark: SparkSession, model: DataFrame, k: int = config.SUCCESSORS_PER_SKU,
              damping: float = DAMPING, tolerance: float = 1e-12,
              max_iterations: int = 1000) -> DataFrame:
    """Damped random-walk score of every node of the pruned model (PageRank).

    Edges run ``sku -> next_sku`` weighted by frequency; self pairs and NULL or zero
    frequencies are left out. A node without out-weight spreads its score evenly over
    all nodes, so the scores sum to 1. Output: ``sku, score``.

    What such nodes spread adds the same amount to every node, as the random jumps do.
    It therefore only scales the result: the steps leave it out and the final scores are
    divided by their sum. That makes a step one join and one sum, and
    ``STEPS_PER_CHECKPOINT`` of them run as one job. Iterates until the total absolute
    change over such a job falls below ``tolerance``.
    """
    _require_checkpoint_dir(spark)
    top = top_next_items(model, k)
    nodes = _nodes(top.select("sku", "next_sku")).checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "sku bigint, score double")
    links = top.filter(F.col("next_sku").isNotNull() & (F.col("sku") != F.col("next_sku"))
                       & F.col("frequency").isNotNull() & (F.col("frequency") > 0))
    out_w = links.groupBy("sku").agg(F.sum(F.col("frequency").cast("double")).alias("out"))
    edges = (links.join(out_w, "sku")
             .select(F.col("sku").alias("src"), F.col("next_sku").alias("dst"),
                     (F.lit(damping) * F.col("frequency").cast("double") / F.col("out")).alias("p"))
             .checkpoint())
    jumps = nodes.select("node", F.lit(1.0 / n).alias("r"))
    state = jumps
    for _ in range(0, max_iterations, STEPS_PER_CHECKPOINT):
        nxt = state
        for _ in range(STEPS_PER_CHECKPOINT):
            flow = edges.join(nxt, F.col("src") == F.col("node")).select(
                F.col("dst").alias("node"), (F.col("r") * F.col("p")).alias("r"))
            nxt = flow.union(jumps).groupBy("node").agg(F.sum("r").alias("r"))
        nxt = nxt.checkpoint()
        change = nxt.join(state.withColumnRenamed("r", "old"), "node").agg(
            F.sum(F.abs(F.col("r") - F.col("old"))).alias("change"), F.sum("r").alias("total")).first()
        state = nxt
        if change["change"] < tolerance * change["total"]:
            break
    else:
        raise RuntimeError("item rank did not converge")
    return state.select(F.col("node").alias("sku"), (F.col("r") / F.lit(change["total"])).alias("score"))
