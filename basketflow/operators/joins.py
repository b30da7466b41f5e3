"""Join helpers that broadcast a side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest side broadcast to every executor, in estimated bytes of rows in memory.
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024

# Estimated in-memory bytes per value: fixed-width types, short text, nested values.
_FIXED_BYTES = 8
_TEXT_BYTES = 48
_NESTED_BYTES = 128
_ROW_OVERHEAD = 16


def row_bytes(schema: T.StructType) -> int:
    """A generous estimate of one row's size once collected into a broadcast table."""
    size = _ROW_OVERHEAD
    for field in schema.fields:
        t = field.dataType
        if isinstance(t, (T.StringType, T.BinaryType)):
            size += _TEXT_BYTES
        elif isinstance(t, (T.ArrayType, T.MapType, T.StructType)):
            size += _NESTED_BYTES
        else:
            size += _FIXED_BYTES
    return size


def broadcast_row_limit(df: DataFrame, byte_limit: int = BROADCAST_BYTE_LIMIT) -> int:
    """Most rows of ``df`` that fit the broadcast byte budget."""
    return max(1, byte_limit // row_bytes(df.schema))


def broadcast_if_bounded(df: DataFrame, max_rows: int | None = None,
                         bound: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows (by default as
    many as fit ``BROADCAST_BYTE_LIMIT`` at ``df``'s estimated row size).

    The check counts at most ``max_rows + 1`` rows of ``bound`` (by default ``df``
    itself); pass the table ``df`` is derived from when that is cheaper to count, such as
    a Parquet table whose count comes from file footers. Beyond the limit the side is
    returned unmarked and Spark plans a shuffle join, where adaptive execution splits
    skewed keys.
    """
    limit = broadcast_row_limit(df) if max_rows is None else max_rows
    n = (df if bound is None else bound).limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
