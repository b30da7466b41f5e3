"""Shared pieces of the streaming jobs: idempotent sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.sources import fs

EPOCH = "epoch"
STREAM = "stream"  # number of the first micro-batch of the stream that wrote a row


def first_epoch(spark: SparkSession, path: str, checkpoint: str) -> int:
    """Number of a stream's first micro-batch in the output at ``path``.

    A stream with a new checkpoint counts its micro-batches from 0 again; they follow
    those that earlier streams left in the output. The number is kept in the checkpoint.
    """
    kept = f"{checkpoint.rstrip('/')}/first_epoch"
    if not fs.exists(spark, kept):
        left = [int(d.split("=")[1]) for d in fs.list_dirs(spark, path) if d.startswith(f"{EPOCH}=")]
        first = max(left, default=-1) + 1
        spark.range(first, first + 1, 1, 1).toDF("epoch").write.mode("overwrite").parquet(kept)
    return spark.read.parquet(kept).first()[0]


def epoch_writer(spark: SparkSession, path: str, checkpoint: str, partition_by: tuple[str, ...] = ()):
    """A ``foreachBatch`` function writing each micro-batch to ``<path>/epoch=<id>``.

    A retried micro-batch overwrites its own folder, so the output is exactly once.
    """
    first = first_epoch(spark, path, checkpoint)

    def write(df: DataFrame, epoch_id: int) -> None:
        epoch_id += first
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{path.rstrip('/')}/{EPOCH}={epoch_id}")
    return write


def latest_per_key(spark: SparkSession, path: str, keys: list[str], by: tuple[str, ...] = (EPOCH,)) -> DataFrame:
    """The rows of each key's newest micro-batch in an epoch-partitioned output, or those
    with the key's greatest values of the columns ``by``."""
    out = spark.read.parquet(path)
    newest = out.groupBy(*keys).agg(F.max(F.struct(*by)).alias("newest")).select(*keys, "newest.*")
    return out.join(newest, [*keys, *by], "left_semi").drop(EPOCH)


def run_to_end(writer, checkpoint: str):
    """Start a stream over everything available now and wait for it to finish."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q
