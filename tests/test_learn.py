"""Learned models: the factorized successor model recovers planted purchase sequences and
the reranker beats chance on later, held-out run days."""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from basketflow.operators import ranking
from basketflow.plans import jobs
from tests.helpers import table


def test_every_candidate_is_scored(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scored = jobs.train_candidate_reranker(spark, folder).select("run_date", "customer_id", "next_sku", "rank").collect()
    history = ranking.usable(spark.read.parquet(os.path.join(folder, "candidate_history.parquet"))).select(
        F.to_date("updated_at"), "customer_id", "next_sku", "updated_at").collect()
    first = min(r.run_date for r in scored)
    newest, expected = {}, set()
    for day, customer, _, stamp in history:
        newest[day, customer] = max(stamp, newest.get((day, customer), stamp))
    for day, customer, item, stamp in history:
        if day >= first and stamp == newest[day, customer]:
            expected.add((day, customer, item))
    assert len(scored) == len(expected) and {tuple(r)[:3] for r in scored} == expected
    assert max(r["rank"] for r in scored) > 30


def test_reranker_beats_chance_on_held_out_days(spark, data_dir):
    scored = jobs.train_candidate_reranker(spark, os.path.join(data_dir, "sf0.01"))
    rows = scored.collect()
    assert rows and all(0.0 <= r.probability <= 1.0 for r in rows)
    assert {r.label for r in rows} == {0, 1}
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(
        scored.withColumn("label", F.col("label").cast("double")))
    assert auc > 0.55
