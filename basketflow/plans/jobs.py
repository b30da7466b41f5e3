"""Runnable jobs over a folder of tables: ``job(spark, tables_dir, **parameters)``.

Each job reads the tables it needs from ``tables_dir`` (``<name>.parquet`` datasets),
runs one query of the recommendation system and returns its result as a DataFrame.
Parameters left out take data-derived defaults (see ``basketflow.plans.defaults``):
nightly jobs catch up with the newest order day, range reports cover the whole table.
Jobs that write (history, list files, serving snapshots) do so in a fresh folder under
the session's shared checkpoint folder unless given explicit locations, and return
what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow import config
from basketflow.operators import candidates as cand_ops
from basketflow.operators import purchases as purch_ops
from basketflow.operators import ranking as rank_ops
from basketflow.operators import serving as serving_ops
from basketflow.plans import defaults, nightly
from basketflow.sources.tables import Tables

CANDIDATE_COLUMNS = cand_ops.CANDIDATE_COLUMNS


def _date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value)[:10])


def _stamp(value) -> dt.datetime | None:
    if value is None or isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    return dt.datetime.fromisoformat(str(value))


def _history_range(t: Tables, begin, end) -> tuple[dt.date, dt.date]:
    begin, end = _date(begin), _date(end)
    if begin is None or end is None:
        a, b = defaults.history_date_span(t.candidate_history)
        begin = begin or a
        end = end or b + dt.timedelta(days=1)
    return begin, end


def _as_of(t: Tables, as_of) -> dt.datetime:
    return _stamp(as_of) or defaults.catch_up_run(t.shop_orders)


# ---------------------------------------------------------------- order filters


def filter_order_status(spark: SparkSession, tables_dir: str, excluded=config.EXCLUDED_STATUSES) -> DataFrame:
    """Orders whose status is known and not one of ``excluded``."""
    return purch_ops.filter_order_status(Tables(spark, tables_dir).shop_orders, excluded)


def filter_order_source(spark: SparkSession, tables_dir: str, allowed=config.ALLOWED_SOURCES) -> DataFrame:
    """Orders placed through the ``allowed`` sales channels."""
    return purch_ops.filter_order_source(Tables(spark, tables_dir).shop_orders, allowed)


def filter_paid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with a strictly positive amount."""
    return purch_ops.filter_paid_lines(Tables(spark, tables_dir).order_lines)


def filter_previous_day(spark: SparkSession, tables_dir: str, as_of=None,
                        lookback_days: int = config.LOOKBACK_DAYS) -> DataFrame:
    """Orders of the whole days before the run day; default run: the catch-up run."""
    t = Tables(spark, tables_dir)
    return purch_ops.filter_previous_day(t.shop_orders, _as_of(t, as_of), lookback_days)


def purchase_lines(spark: SparkSession, tables_dir: str, begin=None, end=None) -> DataFrame:
    """Valid purchase lines of orders created in ``[begin, end)``; default: all time."""
    t = Tables(spark, tables_dir)
    return purch_ops.purchase_lines(t.shop_orders, t.order_lines, t.products,
                                    _stamp(begin), _stamp(end))


def latest_basket(spark: SparkSession, tables_dir: str, begin=None, end=None) -> DataFrame:
    """Each customer's latest valid basket in ``[begin, end)``; default: all time."""
    t = Tables(spark, tables_dir)
    return purch_ops.latest_basket(purch_ops.purchase_lines(
        t.shop_orders, t.order_lines, t.products, _stamp(begin), _stamp(end)))


# ---------------------------------------------------------------- model and candidates


def top_next_items(spark: SparkSession, tables_dir: str, k: int = config.SUCCESSORS_PER_SKU) -> DataFrame:
    """Each SKU's ``k`` most frequent successors, ranked from 1."""
    top = cand_ops.top_next_items(Tables(spark, tables_dir).item_model, k)
    return top.withColumn("rank", F.col("rank").cast("int"))


def expand_candidates(spark: SparkSession, tables_dir: str, begin=None, end=None) -> DataFrame:
    """Latest baskets of ``[begin, end)`` joined to their SKUs' top-20 successors."""
    t = Tables(spark, tables_dir)
    baskets = purch_ops.latest_basket(purch_ops.purchase_lines(
        t.shop_orders, t.order_lines, t.products, _stamp(begin), _stamp(end)))
    joined = cand_ops.expand_candidates(baskets, cand_ops.top_next_items(t.item_model), t.item_model)
    return joined.select("customer_id", "order_id", "sku", "name", "support", "not_last_count",
                         "next_sku", "next_name", "frequency", "score")


def generate_candidates_batch(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The candidate batch of the nightly run stamped ``as_of`` (default: catch-up run),
    without writing it anywhere."""
    t = Tables(spark, tables_dir)
    return nightly.generate_candidates(t.shop_orders, t.order_lines, t.products, t.item_model,
                                       _as_of(t, as_of))


def recommend_next_purchases(spark: SparkSession, tables_dir: str, begin=None, end=None) -> DataFrame:
    """In-memory lists from the latest baskets of orders in ``[begin, end)`` (default:
    all time): candidates are ranked directly, nothing is written."""
    t = Tables(spark, tables_dir)
    baskets = purch_ops.latest_basket(purch_ops.purchase_lines(
        t.shop_orders, t.order_lines, t.products, _stamp(begin), _stamp(end)))
    joined = cand_ops.expand_candidates(baskets, cand_ops.top_next_items(t.item_model), t.item_model)
    return rank_ops.rank_recommendations(cand_ops.stamp_candidates(joined, "1970-01-01"))


# ---------------------------------------------------------------- ranking


def filter_batch_range(spark: SparkSession, tables_dir: str, begin=None, end=None) -> DataFrame:
    """History rows stamped in ``[begin, end)``; default: the newest run day."""
    t = Tables(spark, tables_dir)
    if begin is None and end is None:
        _, last = defaults.history_date_span(t.candidate_history)
        begin, end = last, last + dt.timedelta(days=1)
    return rank_ops.filter_batch_range(t.candidate_history, _date(begin), _date(end)) \
        .select(*CANDIDATE_COLUMNS)


def score_candidates(spark: SparkSession, tables_dir: str,
                     threshold: float = config.SUPPORT_THRESHOLD) -> DataFrame:
    """Every history row with its support-damped weight."""
    return rank_ops.score_candidates(Tables(spark, tables_dir).candidate_history, threshold)


def latest_batch(spark: SparkSession, tables_dir: str, begin=None, end=None) -> DataFrame:
    """Each customer's newest batch in ``[begin, end)``; default: the whole history."""
    t = Tables(spark, tables_dir)
    b, e = _history_range(t, begin, end)
    return rank_ops.latest_batch(t.candidate_history, b, e).select(*CANDIDATE_COLUMNS)


def best_per_item(spark: SparkSession, tables_dir: str, begin=None, end=None) -> DataFrame:
    """Heaviest row per (customer, item) of the newest batches in the range."""
    t = Tables(spark, tables_dir)
    b, e = _history_range(t, begin, end)
    return rank_ops.best_per_item(rank_ops.latest_batch(t.candidate_history, b, e))


def top_per_customer(spark: SparkSession, tables_dir: str, begin=None, end=None,
                     k: int = config.ITEMS_PER_LIST) -> DataFrame:
    """Each customer's ``k`` heaviest items of the range, ranked from 1."""
    t = Tables(spark, tables_dir)
    b, e = _history_range(t, begin, end)
    ranked = rank_ops.top_per_customer(
        rank_ops.best_per_item(rank_ops.latest_batch(t.candidate_history, b, e)), k)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def collect_lists(spark: SparkSession, tables_dir: str, begin=None, end=None) -> DataFrame:
    """``(customer_id, recommends, n_items)`` for the range's ranked items."""
    t = Tables(spark, tables_dir)
    b, e = _history_range(t, begin, end)
    return rank_ops.collect_lists(rank_ops.ranked_items(t.candidate_history, b, e))


def rank_recommendations(spark: SparkSession, tables_dir: str, begin=None, end=None) -> DataFrame:
    """Per-customer lists of the newest batches in ``[begin, end)``; default: the whole
    history."""
    t = Tables(spark, tables_dir)
    b, e = _history_range(t, begin, end)
    return rank_ops.rank_recommendations(t.candidate_history, b, e)


# ---------------------------------------------------------------- list import and serving


def import_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed exported list lines as typed user lists."""
    return serving_ops.import_lists(Tables(spark, tables_dir).list_lines)


def import_list_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List lines that cannot be used, with the reason."""
    return serving_ops.import_list_rejects(Tables(spark, tables_dir).list_lines)


def last_list_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's last good list line."""
    return serving_ops.last_list_per_user(
        serving_ops.import_lists(Tables(spark, tables_dir).list_lines))


def classify_existing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each incoming user flagged as present in serving or new."""
    t = Tables(spark, tables_dir)
    lists = serving_ops.last_list_per_user(serving_ops.import_lists(t.list_lines))
    return serving_ops.classify_existing(lists.select("user_id", "recommends"), t.serving)


def publish_change_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview of which serving rows a publish of the list lines updates or inserts."""
    t = Tables(spark, tables_dir)
    lists = serving_ops.last_list_per_user(serving_ops.import_lists(t.list_lines))
    return serving_ops.publish_change_set(lists.select("user_id", "recommends"), t.serving)


def lookup_active_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The active bought-together list of every (site, item)."""
    return serving_ops.lookup_active_list(Tables(spark, tables_dir).item_lists)


def explode_serving_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table's lists as one row per shown item."""
    return serving_ops.explode_serving_lists(Tables(spark, tables_dir).serving)


def audit_serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-site health report of the serving table."""
    return serving_ops.audit_serving(Tables(spark, tables_dir).serving)


def serving_staleness(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per site, active serving rows by the age of their list at ``as_of`` (default: the
    newest stamp in serving)."""
    t = Tables(spark, tables_dir)
    stamp = _stamp(as_of) or defaults.serving_stamp(t.serving)
    return serving_ops.serving_staleness(t.serving, stamp)


def _lists_to_publish(t: Tables, begin, end, as_of) -> tuple[DataFrame, dt.datetime]:
    if begin is None and end is None:
        _, last = defaults.history_date_span(t.candidate_history)
        begin, end = last, last + dt.timedelta(days=1)
    b, e = _history_range(t, begin, end)
    stamp = _stamp(as_of) or dt.datetime.combine(e - dt.timedelta(days=1), config.RUN_TIME)
    lists = rank_ops.rank_recommendations(t.candidate_history, b, e) \
        .withColumnRenamed("customer_id", "user_id")
    return lists, stamp


def publish_from_history(spark: SparkSession, tables_dir: str, begin=None, end=None,
                         as_of=None) -> DataFrame:
    """Serving after upserting the ranked lists of ``[begin, end)`` (default: the newest
    run day), stamped ``as_of`` (default: the end of the range at the run time), computed
    without writing."""
    t = Tables(spark, tables_dir)
    return serving_ops.upsert_serving(t.serving, *_lists_to_publish(t, begin, end, as_of))


def publish_recommendations_result(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Serving after upserting each user's last good list line, stamped ``as_of``
    (default: the catch-up run), computed without writing."""
    t = Tables(spark, tables_dir)
    lists = serving_ops.last_list_per_user(serving_ops.import_lists(t.list_lines))
    return serving_ops.upsert_serving(t.serving, lists.select("user_id", "recommends"),
                                      _as_of(t, as_of))


# ---------------------------------------------------------------- model


def build_item_model(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Item-to-next-item model from purchases before ``cutoff`` (default: all time)."""
    from basketflow.operators import model as model_ops
    t = Tables(spark, tables_dir)
    return model_ops.build_item_model(t.shop_orders, t.order_lines, t.products, _stamp(cutoff))


def build_item_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bought-together lists per item from the model's top successors."""
    from basketflow.operators import model as model_ops
    return model_ops.build_item_lists(Tables(spark, tables_dir).item_model)


def model_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-SKU profile of the item model."""
    from basketflow.operators import model as model_ops
    return model_ops.model_profile(Tables(spark, tables_dir).item_model)


def model_drift(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Per SKU, how the top-20 successors of the item model in use differ from those of
    a model rebuilt from purchases before ``cutoff`` (default: all time)."""
    from basketflow.operators import model as model_ops
    t = Tables(spark, tables_dir)
    rebuilt = model_ops.build_item_model(t.shop_orders, t.order_lines, t.products, _stamp(cutoff))
    return model_ops.model_drift(t.item_model, rebuilt)


# ---------------------------------------------------------------- reports


def _order_days(t: Tables, first_day, last_day) -> tuple[dt.date, dt.date]:
    first_day, last_day = _date(first_day), _date(last_day)
    if first_day is None or last_day is None:
        a, b = defaults.order_run_days(t.shop_orders)
        first_day, last_day = first_day or a, last_day or b
    return first_day, last_day


def _history_days(t: Tables, first_day, last_day) -> tuple[dt.date, dt.date]:
    first_day, last_day = _date(first_day), _date(last_day)
    if first_day is None or last_day is None:
        a, b = defaults.history_date_span(t.candidate_history)
        first_day, last_day = first_day or a, last_day or b
    return first_day, last_day


def late_order_report(spark: SparkSession, tables_dir: str, run_time: dt.time = config.RUN_TIME) -> DataFrame:
    """Per order date, orders that reached the feed only after their nightly run."""
    from basketflow.operators import reports
    return reports.late_order_report(Tables(spark, tables_dir).shop_orders, run_time)


def daily_order_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order date: orders, kept orders, valid purchase lines and buyers."""
    from basketflow.operators import reports
    t = Tables(spark, tables_dir)
    return reports.daily_order_funnel(t.shop_orders, t.order_lines, t.products)


def list_coverage(spark: SparkSession, tables_dir: str, first_day=None, last_day=None) -> DataFrame:
    """Per run date, the share of customers with a basket who got candidates; default:
    every run date whose window holds orders."""
    from basketflow.operators import reports
    t = Tables(spark, tables_dir)
    a, b = _order_days(t, first_day, last_day)
    return reports.list_coverage(spark, t.shop_orders, t.order_lines, t.products, t.item_model, a, b)


def item_exposure(spark: SparkSession, tables_dir: str, begin=None, end=None) -> DataFrame:
    """How often each item is listed, ranked first, and its mean rank; default: the
    whole history."""
    from basketflow.operators import reports
    t = Tables(spark, tables_dir)
    b, e = _history_range(t, begin, end)
    return reports.item_exposure(rank_ops.ranked_items(t.candidate_history, b, e))


def history_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory of the candidate batches in the history."""
    from basketflow.operators import reports
    return reports.history_batches(Tables(spark, tables_dir).candidate_history)


def evaluate_list_hits(spark: SparkSession, tables_dir: str, first_day=None, last_day=None,
                       horizon_days: int = 7) -> DataFrame:
    """Per run date, the share of listed customers who bought a listed item within the
    horizon; default: every run date of the history."""
    from basketflow.operators import reports
    t = Tables(spark, tables_dir)
    a, b = _history_days(t, first_day, last_day)
    return reports.evaluate_list_hits(t.candidate_history, t.shop_orders, t.order_lines,
                                      t.products, a, b, horizon_days)


def hit_rate_by_rank(spark: SparkSession, tables_dir: str, first_day=None, last_day=None,
                     horizon_days: int = 7) -> DataFrame:
    """Per list rank, the share of listed items bought within the horizon; default:
    every run date of the history."""
    from basketflow.operators import reports
    t = Tables(spark, tables_dir)
    a, b = _history_days(t, first_day, last_day)
    return reports.hit_rate_by_rank(t.candidate_history, t.shop_orders, t.order_lines,
                                    t.products, a, b, horizon_days)


def list_churn(spark: SparkSession, tables_dir: str, first_day=None, last_day=None) -> DataFrame:
    """Per run date, listed customers seen the day before and lists that changed."""
    from basketflow.operators import reports
    t = Tables(spark, tables_dir)
    a, b = _history_days(t, first_day, last_day)
    return reports.list_churn(t.candidate_history, a, b)


def list_diversity(spark: SparkSession, tables_dir: str, first_day=None, last_day=None,
                   top_items: int = 10) -> DataFrame:
    """Per run date, how varied the lists are: distinct items per list slot and the
    share of slots the most listed items take; default: every run date of the history."""
    from basketflow.operators import reports
    t = Tables(spark, tables_dir)
    a, b = _history_days(t, first_day, last_day)
    return reports.list_diversity(t.candidate_history, a, b, top_items)


def list_rebuy_share(spark: SparkSession, tables_dir: str, first_day=None, last_day=None) -> DataFrame:
    """Per run date, how much of the lists repeats SKUs of the customers' own baskets;
    default: every run date of the history."""
    from basketflow.operators import reports
    t = Tables(spark, tables_dir)
    a, b = _history_days(t, first_day, last_day)
    return reports.list_rebuy_share(t.candidate_history, a, b)


def support_threshold_sweep(spark: SparkSession, tables_dir: str, first_day=None, last_day=None,
                            horizon_days: int = 7,
                            thresholds: tuple[int, ...] = (50, 100, 200, 300, 500, 1000)) -> DataFrame:
    """Offline hit rate of the daily lists per candidate support threshold."""
    from basketflow.operators import reports
    t = Tables(spark, tables_dir)
    a, b = _history_days(t, first_day, last_day)
    return reports.support_threshold_sweep(spark, t.candidate_history, t.shop_orders, t.order_lines,
                                           t.products, a, b, horizon_days, thresholds)


# ---------------------------------------------------------------- validation of inputs


def ingest_shop_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned order feed: one row per usable order id."""
    from basketflow.operators import ingest
    clean, _ = ingest.clean_shop_orders(Tables(spark, tables_dir).shop_orders)
    return clean


def ingest_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line tagged with the first reason it cannot be used, or NULL."""
    from basketflow.operators import ingest
    t = Tables(spark, tables_dir)
    return ingest.tag_order_lines(t.order_lines, t.shop_orders, t.products)


def ingest_item_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item model row with the first problem found, or NULL."""
    from basketflow.operators import ingest
    t = Tables(spark, tables_dir)
    return ingest.check_item_model(t.item_model, t.products)


# ---------------------------------------------------------------- approximate monitoring


def approx_item_reach(spark: SparkSession, tables_dir: str, begin=None, end=None) -> DataFrame:
    """Approximate distinct customers per candidate item; default: the whole history."""
    from basketflow.operators import approx
    t = Tables(spark, tables_dir)
    b, e = _history_range(t, begin, end)
    return approx.approx_item_reach(t.candidate_history, b, e)


def approx_daily_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct buyers per order date among valid purchase lines."""
    from basketflow.operators import approx
    t = Tables(spark, tables_dir)
    return approx.approx_daily_buyers(
        purch_ops.purchase_lines(t.shop_orders, t.order_lines, t.products))


def approx_weight_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate weight quantiles per batch date."""
    from basketflow.operators import approx
    return approx.approx_weight_quantiles(Tables(spark, tables_dir).candidate_history)


def approx_top_items(spark: SparkSession, tables_dir: str, begin=None, end=None, k: int = 100) -> DataFrame:
    """The most frequent candidate items of the range; default: the whole history."""
    from basketflow.operators import approx
    t = Tables(spark, tables_dir)
    b, e = _history_range(t, begin, end)
    return approx.approx_top_items(t.candidate_history, b, e, k)


# ---------------------------------------------------------------- graph views of the model


def two_hop_next_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best two-hop successors per SKU over the pruned model."""
    from basketflow.operators import graph
    return graph.two_hop_next_items(Tables(spark, tables_dir).item_model)


def item_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of items linked by pruned model edges."""
    from basketflow.operators import graph
    return graph.item_graph_components(spark, Tables(spark, tables_dir).item_model)


def item_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-walk importance of every item of the pruned model."""
    from basketflow.operators import graph
    return graph.item_rank(spark, Tables(spark, tables_dir).item_model)


# ---------------------------------------------------------------- jobs that write


def _inputs(t: Tables):
    from basketflow.plans.pipelines import Inputs
    return Inputs(t.shop_orders, t.order_lines, t.products, t.item_model)


def _work_history(spark: SparkSession, t: Tables, history_path: str | None):
    """The history store to work on: ``history_path`` if given, else the folder's
    candidate history with its changes in a fresh shared work folder."""
    from basketflow.sources.history import CandidateHistory
    from basketflow.sources.tables import shared_work_dir
    if history_path is not None:
        return CandidateHistory(spark, history_path)
    return CandidateHistory(spark, shared_work_dir(spark, "history"), base=t.candidate_history)


def _work_serving(spark: SparkSession, t: Tables, serving_root: str | None):
    from basketflow.sources.serving_store import ServingSnapshots
    from basketflow.sources.tables import shared_work_dir
    if serving_root is not None:
        return ServingSnapshots(spark, serving_root)
    return ServingSnapshots(spark, shared_work_dir(spark, "serving"), base=t.serving)


def generate_candidates(spark: SparkSession, tables_dir: str, as_of=None,
                        history_path: str | None = None) -> DataFrame:
    """Nightly run: generate the batch of ``as_of`` (default: catch-up run), append it to
    the candidate history at ``history_path`` (default: a new history in a fresh work
    folder) and return the appended batch."""
    from basketflow.plans import pipelines
    from basketflow.sources.history import CandidateHistory
    from basketflow.sources.tables import shared_work_dir
    t = Tables(spark, tables_dir)
    history = CandidateHistory(spark, history_path or shared_work_dir(spark, "history"))
    return pipelines.append_nightly_batch(_inputs(t), history, _as_of(t, as_of),
                                          shared_work_dir(spark, "stage"))


def append_candidates(spark: SparkSession, tables_dir: str, as_of=None,
                      history_path: str | None = None) -> DataFrame:
    """The history, with ``batch_date``, after appending the batch of ``as_of``."""
    from basketflow.plans import pipelines
    from basketflow.sources.tables import shared_work_dir
    t = Tables(spark, tables_dir)
    history = _work_history(spark, t, history_path)
    pipelines.append_nightly_batch(_inputs(t), history, _as_of(t, as_of),
                                   shared_work_dir(spark, "stage"))
    return history.read(with_partition=True)


def rerun_candidates_day(spark: SparkSession, tables_dir: str, as_of=None,
                         history_path: str | None = None) -> DataFrame:
    """The history after replacing the run day of ``as_of`` with a fresh batch."""
    from basketflow.plans import pipelines
    t = Tables(spark, tables_dir)
    history = _work_history(spark, t, history_path)
    pipelines.rerun_day(_inputs(t), history, _as_of(t, as_of))
    return history.read()


def backfill_candidates(spark: SparkSession, tables_dir: str, first_day=None, last_day=None,
                        run_time: dt.time = config.RUN_TIME,
                        history_path: str | None = None) -> DataFrame:
    """The history after regenerating every run day of the range (default: every run
    day whose window holds orders)."""
    from basketflow.plans import pipelines
    t = Tables(spark, tables_dir)
    a, b = _order_days(t, first_day, last_day)
    history = _work_history(spark, t, history_path)
    pipelines.backfill(_inputs(t), history, a, b, run_time)
    return history.read()


def resume_missing_batches(spark: SparkSession, tables_dir: str, first_day=None, last_day=None,
                           run_time: dt.time = config.RUN_TIME,
                           history_path: str | None = None) -> DataFrame:
    """The rows appended for run days of the range that had no batch (default range: the
    history's first to last run day)."""
    from basketflow.plans import pipelines
    t = Tables(spark, tables_dir)
    a, b = _history_days(t, first_day, last_day)
    history = _work_history(spark, t, history_path)
    return pipelines.resume_missing(_inputs(t), history, a, b, run_time)


def replay_daily_runs(spark: SparkSession, tables_dir: str, first_day=None, last_day=None,
                      run_time: dt.time = config.RUN_TIME) -> DataFrame:
    """Every nightly batch of the range as the feed looked at each run's stamp."""
    t = Tables(spark, tables_dir)
    a, b = _order_days(t, first_day, last_day)
    return nightly.generate_for_run_days(t.shop_orders, t.order_lines, t.products, t.item_model,
                                         a, b, run_time, only_arrived=True)


def delete_time_range(spark: SparkSession, tables_dir: str, begin=None, end=None,
                      history_path: str | None = None) -> DataFrame:
    """The history after removing rows stamped in ``[begin, end)`` (default: the newest
    run day)."""
    t = Tables(spark, tables_dir)
    if begin is None and end is None:
        _, last = defaults.history_date_span(t.candidate_history)
        begin, end = last, last + dt.timedelta(days=1)
    history = _work_history(spark, t, history_path)
    history.delete_time_range(_stamp(begin), _stamp(end))
    return history.read()


def compact_candidate_history(spark: SparkSession, tables_dir: str,
                              history_path: str | None = None) -> DataFrame:
    """The history after dropping rows no ranking can use."""
    from basketflow.plans import pipelines
    t = Tables(spark, tables_dir)
    history = _work_history(spark, t, history_path)
    pipelines.compact(history)
    return history.read()


def export_lists(spark: SparkSession, tables_dir: str, begin=None, end=None,
                 lists_root: str | None = None) -> DataFrame:
    """The lines of the list folder written for ``[begin, end)`` (default: the whole
    history), read back."""
    from basketflow.sources import list_files
    from basketflow.sources.tables import shared_work_dir
    t = Tables(spark, tables_dir)
    b, e = _history_range(t, begin, end)
    root = lists_root or shared_work_dir(spark, "lists")
    folder = list_files.export_lists(spark, rank_ops.rank_recommendations(t.candidate_history, b, e),
                                     root, b, e)
    return spark.read.text(folder).select(F.col("value").alias("line"))


def rank_and_export(spark: SparkSession, tables_dir: str, begin=None, end=None,
                    lists_root: str | None = None) -> DataFrame:
    """The lists of ``rank_recommendations``, also written to the range's list folder."""
    from basketflow.plans import pipelines
    from basketflow.sources.tables import shared_work_dir
    t = Tables(spark, tables_dir)
    b, e = _history_range(t, begin, end)
    return pipelines.rank_and_export(spark, t.candidate_history, b, e,
                                     lists_root or shared_work_dir(spark, "lists"),
                                     shared_work_dir(spark, "stage"))


def publish_ranked_lists(spark: SparkSession, tables_dir: str, begin=None, end=None, as_of=None,
                         serving_root: str | None = None) -> DataFrame:
    """The new serving snapshot after publishing the ranked lists of ``[begin, end)``;
    parameters as in ``publish_from_history``."""
    t = Tables(spark, tables_dir)
    snapshots = _work_serving(spark, t, serving_root)
    lists, stamp = _lists_to_publish(t, begin, end, as_of)
    return snapshots.publish(serving_ops.upsert_serving(snapshots.current(), lists, stamp))


def load_shop_orders(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Write the cleaned order feed to ``clean`` and the rows that can't be used, with
    their reason, to ``quarantine`` under ``output_root``; returns the cleaned feed."""
    from basketflow.operators import ingest
    from basketflow.plans import pipelines
    from basketflow.sources.tables import shared_work_dir
    clean, quarantine = ingest.clean_shop_orders(Tables(spark, tables_dir).shop_orders)
    root = output_root or shared_work_dir(spark, "shop-orders")
    pipelines.stage(quarantine, f"{root}/quarantine")
    return pipelines.stage(clean, f"{root}/clean")


def load_order_lines(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Write usable lines to ``table=clean`` and the others, with their reason, to
    ``table=quarantine`` under ``output_root``; returns all lines with their reason."""
    from basketflow.sources.tables import shared_work_dir
    tagged = ingest_order_lines(spark, tables_dir)
    root = output_root or shared_work_dir(spark, "order-lines")
    table = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    tagged.withColumn("table", table).write.mode("errorifexists").partitionBy("table").parquet(root)
    return spark.read.schema(tagged.schema).parquet(root).select(*tagged.columns)


def load_item_model(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Write the checked item model to ``checked`` and its number of rows per problem to
    ``report`` under ``output_root``; returns the checked model."""
    from basketflow.operators import ingest
    from basketflow.plans import pipelines
    from basketflow.sources.tables import shared_work_dir
    root = output_root or shared_work_dir(spark, "item-model")
    checked = pipelines.stage(ingest_item_model(spark, tables_dir), f"{root}/checked")
    pipelines.stage(ingest.problem_counts(checked), f"{root}/report")
    return checked


def publish_recommendations(spark: SparkSession, tables_dir: str, as_of=None,
                            serving_root: str | None = None) -> DataFrame:
    """The new serving snapshot after publishing the list lines, stamped ``as_of``
    (default: the catch-up run of the order feed); rejected lines are kept aside."""
    from basketflow.plans import pipelines
    from basketflow.sources.tables import shared_work_dir
    t = Tables(spark, tables_dir)
    snapshots = _work_serving(spark, t, serving_root)
    return pipelines.publish_lists(t.list_lines, snapshots, _as_of(t, as_of),
                                   shared_work_dir(spark, "rejects"))


def daily_recommendation_run(spark: SparkSession, tables_dir: str, as_of=None,
                             history_path: str | None = None, serving_root: str | None = None,
                             lists_root: str | None = None) -> DataFrame:
    """One whole night (default: the catch-up run): candidates appended, the run day
    ranked and exported, lists published; returns the new serving snapshot."""
    from basketflow.plans import pipelines
    from basketflow.sources.tables import shared_work_dir
    t = Tables(spark, tables_dir)
    history = _work_history(spark, t, history_path)
    snapshots = _work_serving(spark, t, serving_root)
    return pipelines.daily_run(spark, _inputs(t), history, snapshots,
                               lists_root or shared_work_dir(spark, "lists"), _as_of(t, as_of),
                               shared_work_dir(spark, "stage"))


# ---------------------------------------------------------------- learned models


def learn_next_item_model(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Learned top-20 successors per SKU from purchase sequences (default: all time)."""
    from basketflow.operators import learn
    t = Tables(spark, tables_dir)
    return learn.learn_next_item_model(t.shop_orders, t.order_lines, t.products, _stamp(cutoff))


def train_candidate_reranker(spark: SparkSession, tables_dir: str, first_day=None, last_day=None,
                             split_day=None, horizon_days: int = 7) -> DataFrame:
    """All candidates of the later run days ranked by a reranker trained on earlier days
    (default: the history's run days, split after four fifths of them)."""
    from basketflow.operators import learn
    t = Tables(spark, tables_dir)
    a, b = _history_days(t, first_day, last_day)
    split = _date(split_day) or a + dt.timedelta(days=(b - a).days * 4 // 5)
    return learn.train_candidate_reranker(t.candidate_history, t.shop_orders, t.order_lines, t.products,
                                          a, b, split, horizon_days)
