"""Declared schemas of every table the jobs read or write, and column checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LONG, INT, DOUBLE, STRING = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
TS, DATE, BOOL = T.TimestampNTZType(), T.DateType(), T.BooleanType()

SHOP_ORDERS = _schema(
    ("order_id", LONG), ("customer_id", LONG), ("created_at", TS), ("status", INT),
    ("source", INT), ("net_amount", DOUBLE), ("ingested_at", TS),
)
ORDER_LINES = _schema(("order_id", LONG), ("sku", LONG), ("quantity", DOUBLE), ("amount", DOUBLE))
PRODUCTS = _schema(("sku", LONG), ("name", STRING))
ITEM_MODEL = _schema(
    ("sku", LONG), ("support", LONG), ("not_last_count", LONG), ("next_sku", LONG),
    ("next_name", STRING), ("frequency", LONG), ("score", DOUBLE),
)
CANDIDATES = _schema(
    ("customer_id", LONG), ("order_id", LONG), ("sku", LONG), ("name", STRING),
    ("support", LONG), ("model_sku", LONG), ("not_last_count", LONG), ("next_sku", LONG),
    ("next_name", STRING), ("frequency", LONG), ("score", DOUBLE), ("updated_at", TS),
)
LIST_LINES = _schema(("file_name", STRING), ("line_no", LONG), ("line", STRING))
SERVING = _schema(
    ("site_id", INT), ("user_id", LONG), ("recommends", STRING), ("status", INT),
    ("update_date", TS),
)
ITEM_LISTS = _schema(("site_id", INT), ("item_id", LONG), ("recommends", STRING), ("status", INT))
PURCHASES = _schema(
    ("order_id", LONG), ("customer_id", LONG), ("created_at", TS), ("sku", LONG),
    ("name", STRING), ("quantity", DOUBLE), ("amount", DOUBLE), ("net_amount", DOUBLE),
    ("source", INT),
)
LISTS = _schema(("customer_id", LONG), ("recommends", STRING))

TABLE_SCHEMAS = {
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "products": PRODUCTS,
    "item_model": ITEM_MODEL,
    "candidate_history": CANDIDATES,
    "list_lines": LIST_LINES,
    "serving": SERVING,
    "item_lists": ITEM_LISTS,
}


# Descriptive columns that no filter, join or ranking reads; every other one is required.
OPTIONAL = {"name", "next_name", "quantity"}
REQUIRED = {table: tuple(c for c in schema.fieldNames() if c not in OPTIONAL)
            for table, schema in TABLE_SCHEMAS.items()}


class SchemaError(ValueError):
    """A table lacks a declared column or holds it with an incompatible type."""


_WIDENS_TO = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (T.DoubleType, T.FloatType, T.DecimalType, T.LongType, T.IntegerType),
    T.StringType: (T.StringType,),
    T.TimestampNTZType: (T.TimestampNTZType,),
    T.DateType: (T.DateType,),
    T.BooleanType: (T.BooleanType,),
}


def conform(df: DataFrame, schema: T.StructType, name: str = "table",
            required: tuple[str, ...] = ()) -> DataFrame:
    """Select ``schema``'s columns from ``df`` in declared order and types.

    Raises SchemaError when a required column is missing or any present column has a
    type that cannot be widened safely to the declared one. Optional columns that are
    missing are added as typed NULLs. Ids stored as text are accepted and cast; text that
    is no 64-bit number fails the job when it is read.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in required if c not in have]
    if missing:
        raise SchemaError(f"{name}: missing required columns {missing}")
    cols = []
    for field in schema.fields:
        if field.name not in have:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        actual = have[field.name]
        ok = isinstance(actual, _WIDENS_TO.get(type(field.dataType), (type(field.dataType),)))
        if not ok and isinstance(field.dataType, T.LongType) and isinstance(actual, T.StringType):
            ok = True
        if not ok:
            raise SchemaError(
                f"{name}: column {field.name} has type {actual.simpleString()}, "
                f"expected {field.dataType.simpleString()}")
        c = F.col(field.name)
        if isinstance(actual, T.StringType) and not isinstance(field.dataType, T.StringType):
            number = c.try_cast(field.dataType)
            problem = F.raise_error(F.concat(F.lit(f"{name}: column {field.name} holds text that is no id: "), c))
            c = F.when(c.isNotNull() & number.isNull(), problem.cast(field.dataType)).otherwise(number)
        elif actual != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)
