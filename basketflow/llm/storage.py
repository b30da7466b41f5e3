"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketflow.sources.tables import shared_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    The result no longer depends on the steps that made it, so a lost executor costs a
    reread instead of a recomputation, and several readers share one computation.
    """
    path = shared_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
