"""Building small typed tables for tests and comparing results as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from basketflow import schemas


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """A DataFrame of table ``name``'s declared schema; timestamps are given as text."""
    schema = schemas.TABLE_SCHEMAS[name]
    fixed = []
    for r in rows:
        vals = []
        for f, v in zip(schema.fields, r):
            if isinstance(v, str) and f.dataType == schemas.TS:
                v = ts(v)
            vals.append(v)
        fixed.append(tuple(vals))
    return spark.createDataFrame(fixed, schema)


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_bag(actual, expected):
    a, b = bag(actual), bag(expected)
    assert a == b, f"only in actual: {list((a - b).items())[:5]}; only in expected: {list((b - a).items())[:5]}"
