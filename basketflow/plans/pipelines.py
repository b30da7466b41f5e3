"""The nightly pipelines with their sinks: candidate history, list files and serving.

Every pipeline computes and stages its results before it changes any table, and tables
that change together are published together, so a job that fails or stops leaves history
and serving as they were.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow import config, schemas
from basketflow.functions import as_date
from basketflow.operators import ranking, serving as serving_ops
from basketflow.operators.candidates import unfold_candidates
from basketflow.operators.ranking import filter_batch_range
from basketflow.plans import nightly
from basketflow.sources import list_files
from basketflow.sources.history import PARTITION, CandidateHistory
from basketflow.sources.serving_store import ServingSnapshots
from basketflow.sources.versions import publish


@dataclass(frozen=True)
class Inputs:
    """The order feed, its lines, the catalog and the item model."""

    orders: DataFrame
    lines: DataFrame
    products: DataFrame
    model: DataFrame


def _days(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def stage(df: DataFrame, folder: str) -> DataFrame:
    """Materialize ``df`` as Parquet in ``folder`` (a fresh work folder) and read it back."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def append_nightly_batch(inputs: Inputs, history: CandidateHistory, as_of: dt.datetime,
                         work_dir: str, cfg: config.RecommendConfig = config.DEFAULTS) -> DataFrame:
    """Generate the batch of run ``as_of``, append it to the history and return it.

    The batch is staged in ``work_dir`` first, so the append copies finished rows and the
    returned batch is exactly what was appended. No duplicate check: a rerun appends again.
    """
    batch = nightly.generate_candidates(inputs.orders, inputs.lines, inputs.products,
                                        inputs.model, as_of, cfg)
    staged = stage(batch, f"{work_dir}/batch-{uuid.uuid4().hex[:8]}")
    history.append(staged)
    return staged


def rerun_day(inputs: Inputs, history: CandidateHistory, as_of: dt.datetime,
              cfg: config.RecommendConfig = config.DEFAULTS) -> None:
    """Idempotent rerun: the run day's partition is replaced by a fresh batch."""
    history.rewrite_days([as_of.date()], lambda _old: nightly.generate_candidates(
        inputs.orders, inputs.lines, inputs.products, inputs.model, as_of, cfg))


def backfill(inputs: Inputs, history: CandidateHistory, first_day: dt.date, last_day: dt.date,
             run_time: dt.time = config.RUN_TIME, cfg: config.RecommendConfig = config.DEFAULTS) -> None:
    """Replace every run day from ``first_day`` to ``last_day`` with a regenerated batch.

    All days are generated in one job and change together; a day whose window has no
    basket ends up without a partition. An interrupted backfill changes nothing.
    """
    history.rewrite_days(_days(first_day, last_day), lambda _old: nightly.generate_for_run_days(
        inputs.orders, inputs.lines, inputs.products, inputs.model, first_day, last_day,
        run_time, cfg=cfg, folded=True), unfold_candidates)


def missing_days(history: CandidateHistory, first_day: dt.date, last_day: dt.date) -> list[dt.date]:
    """Run days of the range without any history row. Reads only partition values."""
    present = (history.read(with_partition=True)
               .filter(F.col(PARTITION).between(as_date(first_day), as_date(last_day)))
               .select(PARTITION).distinct().collect())
    have = {r[PARTITION] for r in present}
    return [d for d in _days(first_day, last_day) if d not in have]


def resume_missing(inputs: Inputs, history: CandidateHistory, first_day: dt.date, last_day: dt.date,
                   run_time: dt.time = config.RUN_TIME,
                   cfg: config.RecommendConfig = config.DEFAULTS) -> DataFrame:
    """Generate and append batches only for run days without any batch; returns the new
    rows. Days whose window has no basket stay missing; a second resume appends nothing."""
    todo = missing_days(history, first_day, last_day)
    if not todo:
        return history.spark.createDataFrame([], schemas.CANDIDATES)
    todo_lits = [as_date(d) for d in todo]
    batches = nightly.generate_for_run_days(inputs.orders, inputs.lines, inputs.products,
                                            inputs.model, first_day, last_day, run_time, cfg=cfg,
                                            only_days=todo, folded=True)
    history.append(batches, unfold_candidates)
    return history.read(with_partition=True).filter(F.col(PARTITION).isin(todo_lits)).drop(PARTITION)


def compact_rows(rows: DataFrame) -> DataFrame:
    """Rows any ranking can use: with a customer and an item, of the customer's newest
    batch of each day, exact repeats collapsed."""
    usable = ranking.usable(rows).withColumn("_day", F.to_date("updated_at"))
    newest = usable.groupBy("customer_id", "_day").agg(F.max("updated_at").alias("updated_at"))
    kept = usable.join(newest, ["customer_id", "_day", "updated_at"], "left_semi").drop("_day")
    return kept.select(*schemas.CANDIDATES.fieldNames()).distinct()


def compact(history: CandidateHistory) -> None:
    """Rewrite every partition of the history with ``compact_rows``."""
    history.rewrite_days(history.partitions(), compact_rows)


def rank_and_export(spark: SparkSession, history_rows: DataFrame, begin: dt.date, end: dt.date,
                    lists_root: str, work_dir: str) -> DataFrame:
    """Rank ``[begin, end)``, write its list file folder and return the lists.

    They are staged in ``work_dir``, a fresh folder, so the ranking runs once."""
    lists = stage(ranking.rank_recommendations(history_rows, begin, end), work_dir)
    list_files.export_lists(spark, lists, lists_root, begin, end)
    return lists


def publish_lists(list_lines: DataFrame, snapshots: ServingSnapshots, as_of: dt.datetime,
                  rejects_path: str, cfg: config.RecommendConfig = config.DEFAULTS) -> DataFrame:
    """Import list lines, keep each user's last good list, upsert into serving.

    Rejected lines are written to ``rejects_path`` with their file, line number and
    reason; the new serving snapshot becomes current only after it is complete.
    """
    serving_ops.import_list_rejects(list_lines).write.mode("errorifexists").parquet(rejects_path)
    lists = serving_ops.last_list_per_user(serving_ops.import_lists(list_lines))
    new = serving_ops.upsert_serving(snapshots.current(), lists.select("user_id", "recommends"),
                                     as_of, cfg)
    return snapshots.publish(new)


def daily_run(spark: SparkSession, inputs: Inputs, history: CandidateHistory,
              snapshots: ServingSnapshots, lists_root: str, as_of: dt.datetime, work_dir: str,
              cfg: config.RecommendConfig = config.DEFAULTS) -> DataFrame:
    """One night: generate and append yesterday's candidates, rank the run day, export
    the day's list file and publish the lists to serving; returns the new serving.

    The batch, the lists and the new serving table are all computed and staged before
    the first write to history, files or serving. History and serving have one commit; the
    list file is taken back if that fails. If the process dies, a rerun starts from the same
    history and serving and replaces the list file.
    """
    day = as_of.date()
    nxt = day + dt.timedelta(days=1)
    batch = stage(nightly.generate_candidates(inputs.orders, inputs.lines, inputs.products,
                                              inputs.model, as_of, cfg), f"{work_dir}/batch")
    rows = filter_batch_range(history.read(with_partition=True), day, nxt).drop(PARTITION) \
        .unionByName(batch)
    lists = stage(ranking.rank_recommendations(rows, day, nxt, cfg.support_threshold,
                                               cfg.items_per_list), f"{work_dir}/lists")
    new_serving = stage(serving_ops.upsert_serving(
        snapshots.current(), lists.withColumnRenamed("customer_id", "user_id"), as_of, cfg),
        f"{work_dir}/serving")
    changes = snapshots.replaced(new_serving), history.appended(batch)
    with list_files.exporting(spark, lists, lists_root, day, nxt):
        publish(*changes)
    return snapshots.current()
