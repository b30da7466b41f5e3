"""Importing list lines and maintaining the serving table of published lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow import config
from basketflow.functions import as_timestamp, days_after, join_ids, parse_item_id, parse_user_id
from basketflow.operators.joins import broadcast_if_bounded

SERVING_COLUMNS = ("site_id", "user_id", "recommends", "status", "update_date")

# What a serving row shows without any recommendation.
EMPTY_LIST = "0"


def _fields(line: Column) -> Column:
    return F.split(F.regexp_replace(line, "\\r\\z", ""), "\t", -1)


def line_user(line: Column) -> Column:
    """The user id of a list line, or NULL; the line need not have a list."""
    return parse_user_id(F.get(_fields(line), 0))


def _parsed(list_lines: DataFrame) -> DataFrame:
    return list_lines.select("file_name", "line_no", "line", line_user(F.col("line")).alias("user_id"),
                             F.get(_fields(F.col("line")), 1).alias("recommends"))


def _good(df: DataFrame) -> Column:
    return (F.col("user_id").isNotNull() & F.col("recommends").isNotNull()
            & (F.length("recommends") > 0))


def import_lists(list_lines: DataFrame) -> DataFrame:
    """Well-formed list lines as ``(user_id, recommends, file_name, line_no)``.

    A line loses one trailing carriage return and splits on TAB: field 1 is the user id
    (optional sign and ASCII digits within 64 bits, spaces trimmed, leading zeros
    allowed), field 2 the list, kept verbatim; further fields are ignored.
    """
    p = _parsed(list_lines)
    return p.filter(_good(p)).select("user_id", "recommends", "file_name", "line_no")


def import_list_rejects(list_lines: DataFrame) -> DataFrame:
    """Every unusable line, unchanged, with ``reason`` 'bad_id' or 'no_list'."""
    p = _parsed(list_lines)
    return (p.filter(~_good(p))
            .select("file_name", "line_no", "line",
                    F.when(F.col("user_id").isNull(), F.lit("bad_id"))
                    .otherwise(F.lit("no_list")).alias("reason")))


def last_list_per_user(lists: DataFrame) -> DataFrame:
    """One row per user from the good line appearing last, by file name (binary text
    order) and then line number. A grouped maximum, reduced in each task first."""
    last = lists.groupBy("user_id").agg(
        F.max(F.struct("file_name", "line_no", "recommends")).alias("last"))
    return last.select("user_id", "last.recommends", "last.file_name", "last.line_no")


def classify_existing(lists: DataFrame, serving: DataFrame) -> DataFrame:
    """Each incoming user with ``is_existing``: whether serving has any row for the user,
    on any site and with any status."""
    known = serving.select("user_id").distinct().withColumn("is_existing", F.lit(True))
    return (lists.join(known, "user_id", "left")
            .select("user_id", "recommends",
                    F.coalesce("is_existing", F.lit(False)).alias("is_existing")))


def publish_change_set(lists: DataFrame, serving: DataFrame) -> DataFrame:
    """Preview of a publish: per incoming user 'update' (with the number of serving rows
    it rewrites) or 'insert' (one new row), and the list to publish."""
    counts = serving.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    j = lists.join(counts, "user_id", "left")
    return j.select(
        "user_id",
        F.when(F.col("n").isNotNull(), F.lit("update")).otherwise(F.lit("insert")).alias("action"),
        F.coalesce("n", F.lit(1)).cast("bigint").alias("rows_changed"),
        "recommends")


def upsert_serving(serving: DataFrame, lists: DataFrame, as_of,
                   cfg: config.RecommendConfig = config.DEFAULTS,
                   new_user: tuple[int, int] | None = None) -> DataFrame:
    """The serving table after publishing ``lists`` (``user_id, recommends``, one row per user).

    Every row of a listed user, on any site and with any status, gets the new list and
    ``update_date = as_of``; a listed user without rows gets one row on the default
    site with the active status; every other row stays as it was, repeats included.
    A night's lists are usually far smaller than serving: adaptive execution then
    broadcasts them into both joins, so the serving table is read once and never
    shuffled; only the listed users' ids are de-duplicated. ``as_of`` may be a column of
    ``lists``; ``new_user`` gives another site and status for inserted rows.
    """
    stamp = as_timestamp(as_of)
    site, status = new_user or (cfg.new_user_site_id, cfg.new_user_status)
    incoming = lists.select("user_id", F.col("recommends").alias("new_list"), stamp.alias("new_date"),
                            F.lit(True).alias("hit"))
    kept = serving.select(*SERVING_COLUMNS).join(incoming, "user_id", "left").select(
        "site_id", "user_id",
        F.when(F.col("hit"), F.col("new_list")).otherwise(F.col("recommends")).alias("recommends"),
        "status",
        F.when(F.col("hit"), F.col("new_date")).otherwise(F.col("update_date")).alias("update_date"))
    known = (serving.select("user_id").join(lists.select("user_id"), "user_id", "left_semi")
             .distinct())
    new_users = lists.join(known, "user_id", "left_anti").select(
        F.lit(site).cast("int").alias("site_id"), "user_id", "recommends",
        F.lit(status).cast("int").alias("status"), stamp.alias("update_date"))
    return kept.unionByName(new_users)


def lookup_active_list(item_lists: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """The one active bought-together list per ``(site_id, item_id)``: the smallest
    non-NULL text among its active rows, NULL when all are NULL. Keys with only inactive
    rows have no row. ``keys`` restricts the lookup to the given pairs."""
    active = item_lists.filter(F.col("status") == config.ACTIVE_STATUS)
    if keys is not None:
        active = active.join(keys.select("site_id", "item_id").distinct(), ["site_id", "item_id"],
                             "left_semi")
    return active.groupBy("site_id", "item_id").agg(F.min("recommends").alias("recommends"))


def explode_serving_lists(serving: DataFrame) -> DataFrame:
    """One row per shown item: ``(site_id, user_id, status, position, item_id)``.

    Elements are numbered from 1 in text order; elements that are not a positive id
    (empty, the placeholder 0, letters) keep their position but yield no row.
    """
    exploded = serving.select(
        "site_id", "user_id", "status",
        F.posexplode(F.split(F.col("recommends"), ",", -1)).alias("pos", "element"))
    return (exploded
            .select("site_id", "user_id", "status",
                    (F.col("pos") + 1).cast("int").alias("position"),
                    parse_item_id(F.col("element")).alias("item_id"))
            .filter(F.col("item_id").isNotNull()))


def repair_lists(serving: DataFrame, products: DataFrame, fallback: list[int], as_of) -> DataFrame:
    """The serving table with only catalog items in its lists.

    Items are read as in ``explode_serving_lists``; those whose SKU is in ``products`` stay, in
    their order. A row left without items, a NULL list included, gets the ``fallback`` items,
    or stays as it was without any. Changed rows are stamped ``as_of``. Each different list is
    repaired once, however many rows show it.
    """
    texts = serving.select("recommends").filter(F.col("recommends").isNotNull()).distinct()
    items = texts.select("recommends", F.posexplode(F.split("recommends", ",", -1)).alias("pos", "element"))
    items = items.select("recommends", "pos", parse_item_id(F.col("element")).alias("sku"))
    known = items.join(broadcast_if_bounded(products.select("sku").distinct()), "sku")
    kept = F.array_sort(F.collect_list(F.struct("pos", "sku")))["sku"]
    repaired = known.groupBy("recommends").agg(join_ids(kept).alias("repaired"))
    spare = F.lit(",".join(map(str, fallback)) or None).cast("string")
    old, new = F.col("recommends"), F.coalesce("repaired", spare, "recommends")
    return serving.join(repaired, "recommends", "left").select(
        "site_id", "user_id", new.alias("recommends"), "status",
        F.when(new.eqNullSafe(old), F.col("update_date")).otherwise(as_timestamp(as_of)).alias("update_date"))


def take_back_lists(serving: DataFrame, affected: DataFrame, lists: DataFrame, as_of) -> DataFrame:
    """The serving table with the ``user_id, recommends`` of ``lists`` for the ``affected``
    users, or the placeholder 0 for those without one. All their rows are stamped ``as_of``."""
    found = affected.select("user_id").distinct().join(lists, "user_id", "left").select(
        "user_id", F.coalesce("recommends", F.lit(EMPTY_LIST)).alias("back"))
    return serving.join(found, "user_id", "left").select(
        "site_id", "user_id", F.coalesce("back", "recommends").alias("recommends"), "status",
        F.when(F.col("back").isNull(), F.col("update_date")).otherwise(as_timestamp(as_of)).alias("update_date"))


def audit_serving(serving: DataFrame) -> DataFrame:
    """Per-site health: rows, users, users with several rows, empty lists, disabled rows."""
    rec = F.col("recommends")
    empty = rec.isNull() | (F.trim(rec, F.lit(" ")) == "") | (rec == "0")
    per_user = serving.groupBy("site_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(empty.cast("long")).alias("empty"),
        F.sum((~F.col("status").eqNullSafe(1)).cast("long")).alias("disabled"))
    return per_user.groupBy("site_id").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count("user_id").cast("bigint").alias("users"),
        F.sum(F.when(F.col("n") >= 2, 1).otherwise(0)).cast("bigint").alias("repeated_users"),
        F.sum("empty").cast("bigint").alias("empty_lists"),
        F.coalesce(F.sum("disabled"), F.lit(0)).cast("bigint").alias("disabled"))


def serving_staleness(serving: DataFrame, as_of) -> DataFrame:
    """Per site: active rows and how old their lists are at ``as_of``.

    Active rows (status 1) are counted by the age of ``update_date``: refreshed less
    than a day before ``as_of`` (later stamps included), one to seven days before,
    seven days or more before, and never stamped; with the oldest stamp among them.
    Users whose lists stop being refreshed show up as a growing ``older`` count. One
    grouped pass, partially aggregated per site in every task.
    """
    stamp = as_timestamp(as_of)
    u = F.col("update_date")
    active = F.col("status") == config.ACTIVE_STATUS
    day_ago, week_ago = days_after(stamp, -1), days_after(stamp, -7)
    return serving.groupBy("site_id").agg(
        F.count(F.when(active, 1)).alias("active_rows"),
        F.count(F.when(active & (u > day_ago), 1)).alias("refreshed_day"),
        F.count(F.when(active & (u <= day_ago) & (u > week_ago), 1)).alias("refreshed_week"),
        F.count(F.when(active & (u <= week_ago), 1)).alias("older"),
        F.count(F.when(active & u.isNull(), 1)).alias("unstamped"),
        F.min(F.when(active, u)).alias("oldest_update"))
