"""Versioned snapshots of tables that are rewritten as a whole, such as serving.

Each publish writes a complete new snapshot into a folder of its own, which becomes
current when its version is published. A failed publish leaves the previous snapshot
current and readers never see a partial table. Old snapshots stay until the operator's
retention policy removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketflow import config, schemas
from basketflow.functions import as_timestamp
from basketflow.operators.serving import upsert_serving
from basketflow.sources import fs
from basketflow.sources.versions import Change, Versions, publish

# Folders of lists on top of one serving snapshot.
MOST_LISTS = 100


class TableSnapshots:
    """The snapshots of one table under ``root``.

    ``base`` is the table to start from while no snapshot is published; it isn't copied.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.base = base
        self._versions = Versions(spark, root)

    def versions(self) -> list[int]:
        """Numbers of all published snapshots, oldest first."""
        return list(range(1, self._versions.newest()[0] + 1))

    def _read(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/{folder}")

    def current(self) -> DataFrame:
        """The newest published snapshot."""
        number, folder = self._versions.newest()
        if number:
            return self._read(folder)
        if self.base is None:
            raise FileNotFoundError(f"no published snapshot under {self.root}")
        return self.base

    def replaced(self, rows: DataFrame) -> Change:
        """Write ``rows`` as a snapshot; it becomes current when the returned change is published."""
        number, folder = self._versions.newest()[0], f"snapshot-{uuid.uuid4().hex}"
        schemas.conform(rows, self.schema, "snapshot").write.mode("errorifexists").parquet(f"{self.root}/{folder}")
        return self._versions.change(folder, number)

    def publish(self, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the current snapshot and return it, read back. Raises
        ChangedMeanwhile if another publish came in between."""
        change = self.replaced(rows)
        publish(change)
        return self._read(change.content)


class ServingSnapshots(TableSnapshots):
    """The snapshots of the serving table.

    ``upsert`` adds a few lists without writing the table anew: a version may be a snapshot
    with folders of lists on top, which readers put into it.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        super().__init__(spark, root, schemas.SERVING, base)

    def _read(self, content: str | dict) -> DataFrame:
        if isinstance(content, str):
            return super()._read(content)
        added = self.spark.read.parquet(*[f"{self.root}/{folder}" for folder in content["lists"]])
        last = added.groupBy("user_id").agg(F.max(F.struct("version", "recommends", "applied_at")).alias("last"))
        return upsert_serving(super()._read(content["snapshot"]), last.select("user_id", "last.*"), F.col("applied_at"),
                              new_user=tuple(content["new_user"]))

    def upsert(self, lists: DataFrame, as_of, cfg: config.RecommendConfig = config.DEFAULTS) -> None:
        """Publish ``upsert_serving(current(), lists, as_of, cfg)``.

        The whole table is written only when the lists on top of the last snapshot have
        outgrown it or have become many, so the cost follows the size of the lists.
        """
        number, content = self._versions.newest()
        new_user = [cfg.new_user_site_id, cfg.new_user_status]
        folder = f"lists-{uuid.uuid4().hex}"
        lists.select("user_id", "recommends", as_timestamp(as_of).alias("applied_at"), F.lit(number).alias("version")) \
            .write.mode("errorifexists").parquet(f"{self.root}/{folder}")
        if number:
            top = content if isinstance(content, dict) else {"snapshot": content, "lists": [], "new_user": new_user}
            top = {**top, "lists": [*top["lists"], folder]}
            sizes = [fs.size(self.spark, f"{self.root}/{part}") for part in (top["snapshot"], *top["lists"])]
            if top["new_user"] == new_user and len(top["lists"]) <= MOST_LISTS and sum(sizes[1:]) <= sizes[0]:
                return publish(self._versions.change(top, number))
        rows = upsert_serving(self._read(content) if number else self.current(),
                              self.spark.read.parquet(f"{self.root}/{folder}"), as_of, cfg)
        publish(self._versions.change(self.replaced(rows).content, number))
