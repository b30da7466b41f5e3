"""Load the job's input tables from a folder of Parquet datasets with declared schemas."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from basketflow import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet table and conform it to its declared schema.

    Fails with SchemaError when a required column is missing or mistyped. Only the
    declared columns are selected, so column pruning reaches the scan.
    """
    df = spark.read.parquet(path)
    return schemas.conform(df, schemas.TABLE_SCHEMAS[name], name, schemas.REQUIRED.get(name, ()))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).shop_orders``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, table_path(self.dir, name), name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLE_SCHEMAS:
            return self.get(name)
        raise AttributeError(name)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, for checkpoints and intermediate tables.

    It comes from ``SparkContext.setCheckpointDir`` or ``spark.checkpoint.dir``, which on
    a cluster names storage every executor can reach; without it a cluster job raises
    rather than fall back to a machine-local folder. A local-mode session (one machine,
    as in tests) without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running jobs that write intermediate tables")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketflow-checkpoints-"))
    return sc.getCheckpointDir()


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for intermediate tables under the session's checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), f"basketflow-{purpose}-{uuid.uuid4().hex[:12]}")
