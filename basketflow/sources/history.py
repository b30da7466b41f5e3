"""The append-only candidate history, stored as Parquet partitioned by ``batch_date``.

``batch_date`` is the calendar date of ``updated_at``, so each nightly batch lands in
the partition of its run day and range reads prune to the partitions they need.
Appends never check for duplicates. Every write puts its rows into a folder of its own. A
version of the history is a list of day partitions of such folders, and readers follow
the newest version. Appends add partitions to it; rewrites (idempotent reruns, backfills,
deleting a time range, compaction) replace those of the days they concern. Either becomes
visible as a whole when its version is published.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from basketflow import schemas
from basketflow.operators.candidates import CANDIDATE_COLUMNS
from basketflow.sources import fs
from basketflow.sources.versions import Change, Versions, publish

PARTITION = "batch_date"
WRITE = "write"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # Spark's name for the partition of rows without a stamp
Unfold = Callable[[DataFrame], DataFrame]
HISTORY_SCHEMA = T.StructType(schemas.CANDIDATES.fields + [T.StructField(PARTITION, T.DateType(), True)])


def with_batch_date(rows: DataFrame) -> DataFrame:
    """The twelve history columns plus ``batch_date``, the date of ``updated_at``."""
    return rows.select(*CANDIDATE_COLUMNS, F.to_date("updated_at").alias(PARTITION))


def _as_they_are(rows: DataFrame) -> DataFrame:
    return rows


def _by_day(rows: DataFrame) -> DataFrame:
    """Rows grouped for a partitioned write: adaptive execution sizes the write tasks and
    keeps each day's rows in few files, splitting a large day over several tasks."""
    return rows.hint("rebalance", PARTITION)


def _in_days(names: set[str]) -> Column:
    """Whether a row lies in one of the partitions, named by their dates or ``NO_DAY``."""
    days = [F.lit(name).cast("date") for name in sorted(names - {NO_DAY})]
    dated = F.coalesce(F.col(PARTITION).isin(days), F.lit(False)) if days else F.lit(False)
    return dated | F.col(PARTITION).isNull() if NO_DAY in names else dated


def _day_of(partition: str) -> str:
    return partition.split(f"/{PARTITION}=")[1]


class CandidateHistory:
    """A candidate history table at ``path``.

    ``base`` holds rows to start from without copying them: ``path`` then receives only
    appended rows and days that a rewrite replaces, and reads put both together. Read
    ``path`` through this class: plain Parquet readers would also see replaced days.
    """

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = None if base is None else with_batch_date(base)
        self.versions = Versions(spark, path)

    @classmethod
    def create(cls, spark: SparkSession, path: str, rows: DataFrame) -> "CandidateHistory":
        """Write ``rows`` as a new history at ``path``; fails if there is one already."""
        history = cls(spark, path)
        if history.versions.newest()[0]:
            raise FileExistsError(f"{path} already holds a candidate history")
        history.append(schemas.conform(rows, schemas.CANDIDATES, "candidate_history"))
        return history

    def _newest(self) -> tuple[int, list[str], set[str]]:
        """Number, partitions and replaced days of ``base`` of the newest version."""
        number, content = self.versions.newest()
        return (number, content["partitions"], set(content["replaced"])) if content else (0, [], set())

    def exists(self) -> bool:
        """Whether any version has been published."""
        return self.versions.newest()[0] > 0

    def read(self, with_partition: bool = False) -> DataFrame:
        """The history rows; ``with_partition`` keeps the ``batch_date`` column."""
        _, partitions, replaced = self._newest()
        if self.base is None and not partitions:
            df = self.spark.createDataFrame([], HISTORY_SCHEMA)
        elif partitions:
            df = (self.spark.read.schema(HISTORY_SCHEMA).option("basePath", self.path)
                  .parquet(*[f"{self.path}/{p}" for p in partitions]).select(*HISTORY_SCHEMA.fieldNames()))
        if self.base is not None:
            kept = self.base.filter(~_in_days(replaced)) if replaced else self.base
            df = kept.unionByName(df) if partitions else kept
        return df if with_partition else df.drop(PARTITION)

    def _write(self, rows: DataFrame, unfold: Unfold) -> list[str]:
        """Write rows into a fresh folder and return its day partitions.

        ``unfold`` makes the history's rows of those given. It is applied after they are dealt
        to the writing tasks, so that what it repeats isn't moved."""
        folder = f"{WRITE}={uuid.uuid4().hex}"
        with_batch_date(unfold(_by_day(rows.withColumn(PARTITION, F.to_date("updated_at"))))).write.mode("errorifexists").partitionBy(PARTITION).parquet(f"{self.path}/{folder}")
        return [f"{folder}/{day}" for day in fs.list_dirs(self.spark, f"{self.path}/{folder}") if day.startswith(PARTITION)]

    def _change(self, after: int, partitions: list[str], replaced: set[str]) -> Change:
        replaced = [] if self.base is None else sorted(replaced)
        return self.versions.change({"partitions": partitions, "replaced": replaced}, after)

    def appended(self, batch: DataFrame, unfold: Unfold = _as_they_are) -> Change:
        """Write a batch, unfolded; it joins the history when the returned change is published."""
        number, partitions, replaced = self._newest()
        return self._change(number, partitions + self._write(batch, unfold), replaced)

    def append(self, batch: DataFrame, unfold: Unfold = _as_they_are) -> None:
        """Append a batch as it is: no duplicate check, so a rerun appends again."""
        publish(self.appended(batch, unfold))

    def rewritten(self, days: Iterable[dt.date | None], rewrite: Callable[[DataFrame], DataFrame],
                  unfold: Unfold = _as_they_are) -> Change:
        """Write ``rewrite(current rows of days)``, unfolded, the complete new content of those days
        (history columns; rows for other days are left out). It takes their place when the
        returned change is published; a day without rows then has no partition. None stands
        for the rows without a stamp."""
        named = {day.isoformat() if day else NO_DAY for day in days}
        number, partitions, replaced = self._newest()
        current = self.read(with_partition=True).filter(_in_days(named)).drop(PARTITION)
        new = self._write(rewrite(current).withColumn(PARTITION, F.to_date("updated_at")).filter(_in_days(named)), unfold) if named else []
        return self._change(number, [p for p in partitions if _day_of(p) not in named] + new, replaced | named)

    def rewrite_days(self, days: Iterable[dt.date | None], rewrite: Callable[[DataFrame], DataFrame],
                     unfold: Unfold = _as_they_are) -> None:
        """``rewritten``, published at once."""
        days = list(days)
        if days:
            publish(self.rewritten(days, rewrite, unfold))

    def without(self, condition: Column) -> Change:
        """Write the days that hold rows for which ``condition`` is true anew, without those rows."""
        rows = self.read(with_partition=True)
        days = [r[PARTITION] for r in rows.filter(condition).select(PARTITION).distinct().collect()]
        return self.rewritten(days, lambda old: old.filter(~F.coalesce(condition, F.lit(False))))

    def delete_time_range(self, begin: dt.datetime, end: dt.datetime) -> None:
        """Remove rows with ``begin <= updated_at < end``; rows without a stamp stay."""
        if end <= begin:
            return
        last = (end - dt.timedelta(microseconds=1)).date()
        days = [begin.date() + dt.timedelta(days=i) for i in range((last - begin.date()).days + 1)]
        b = F.lit(begin.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
        e = F.lit(end.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
        self.rewrite_days(days, lambda old: old.filter(
            ~F.coalesce((F.col("updated_at") >= b) & (F.col("updated_at") < e), F.lit(False))))

    def partitions(self) -> list[dt.date]:
        """Days with rows, oldest first."""
        _, partitions, replaced = self._newest()
        days = {dt.date.fromisoformat(_day_of(p)) for p in partitions if _day_of(p) != NO_DAY}
        if self.base is not None:
            known = self.base.select(PARTITION).filter(F.col(PARTITION).isNotNull()).distinct().collect()
            days |= {r[PARTITION] for r in known if r[PARTITION].isoformat() not in replaced}
        return sorted(days)
