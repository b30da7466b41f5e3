"""Relational databases over JDBC: parallel range reads and a transactional publish.

Connection options and credentials always come from the caller.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def checked_table_name(name: str) -> str:
    """A table name made of identifier parts only; anything else is refused, so no value
    from data or arguments is pasted into SQL text."""
    if not _IDENT.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def custom_schema(schema: T.StructType) -> str:
    """The ``customSchema`` text declaring column types for a JDBC read."""
    def sql_type(t: T.DataType) -> str:
        if isinstance(t, T.TimestampNTZType):
            return "TIMESTAMP_NTZ"
        return t.simpleString().upper()
    return ", ".join(f"{f.name} {sql_type(f.dataType)}" for f in schema.fields)


def range_read_options(table: str, partition_column: str, lower: int, upper: int,
                       num_partitions: int, schema: T.StructType | None = None) -> dict[str, str]:
    """Options for a parallel read in ``num_partitions`` ranges of ``partition_column``.

    Spark's range partitioning keeps every row: the first range also takes values below
    ``lower`` and NULLs, the last values at or above ``upper``. Timestamps are read as
    wall-clock values (``timestamp_ntz``), unchanged by any time zone.
    """
    opts = {
        "dbtable": checked_table_name(table),
        "partitionColumn": partition_column,
        "lowerBound": str(lower),
        "upperBound": str(upper),
        "numPartitions": str(num_partitions),
        "preferTimestampNTZ": "true",
        "fetchsize": "10000",
    }
    if schema is not None:
        opts["customSchema"] = custom_schema(schema)
    return opts


def scan(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
         num_partitions: int, connection: dict[str, str], schema: T.StructType | None = None) -> DataFrame:
    """Read ``table`` in parallel key ranges with declared column types."""
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in {**connection, **range_read_options(table, partition_column, lower, upper,
                                                    num_partitions, schema)}.items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.select(*schema.fieldNames()) if schema is not None else df


def publish_statements(target: str, staging: str) -> list[str]:
    """Set-based statements applying staged ``(user_id, recommends)`` lists to ``target``:
    update every row of a listed user, insert one row per unlisted user. The stamp and
    the new user's site and status are bound as parameters."""
    t, s = checked_table_name(target), checked_table_name(staging)
    return [
        f"UPDATE {t} SET recommends = (SELECT s.recommends FROM {s} s WHERE s.user_id = {t}.user_id), "
        f"update_date = ? WHERE user_id IN (SELECT user_id FROM {s})",
        f"INSERT INTO {t} (site_id, user_id, recommends, status, update_date) "
        f"SELECT ?, s.user_id, s.recommends, ?, ? FROM {s} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {t} x WHERE x.user_id = s.user_id)",
    ]


def publish(spark: SparkSession, lists: DataFrame, url: str, target: str, as_of: dt.datetime,
            connection: dict[str, str], site_id: int = 1, status: int = 1,
            staging_partitions: int = 8) -> None:
    """Apply one night's lists to a serving table in a single transaction.

    The lists (one row per user) are staged in parallel into a new staging table, then
    one transaction runs the update and the insert; on any failure it rolls back, drops
    the staging table and raises, leaving the target as it was.
    """
    staging = checked_table_name(f"{target.split('.')[-1]}_stage_{uuid.uuid4().hex[:8]}")
    (lists.select("user_id", "recommends").repartition(staging_partitions).write.format("jdbc")
     .option("url", url).option("dbtable", staging)
     .option("createTableColumnTypes", "recommends VARCHAR(4000)")
     .options(**connection).mode("errorifexists").save())
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in connection.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stamp = jvm.java.sql.Timestamp.valueOf(as_of.strftime("%Y-%m-%d %H:%M:%S.%f"))
        update, insert = publish_statements(target, staging)
        st = conn.prepareStatement(update)
        st.setTimestamp(1, stamp)
        st.executeUpdate()
        st = conn.prepareStatement(insert)
        st.setInt(1, site_id)
        st.setInt(2, status)
        st.setTimestamp(3, stamp)
        st.executeUpdate()
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        try:
            conn.setAutoCommit(True)
            conn.createStatement().executeUpdate(f"DROP TABLE {staging}")
        finally:
            conn.close()
