"""Exported list files: ``customer_id<TAB>id,id,...`` lines, one folder per date range."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.operators.joins import broadcast_if_bounded
from basketflow.sources import fs

# Lines per exported file, so readers of the export get files of a bounded size.
LINES_PER_FILE = 1_000_000


def range_folder(root: str, begin: dt.date, end: dt.date) -> str:
    """Folder of the lists of date range ``[begin, end)``: ``<root>/<begin>_<end>``."""
    return f"{root.rstrip('/')}/{begin.isoformat()}_{end.isoformat()}"


def list_lines_text(lists: DataFrame) -> DataFrame:
    """One ``line`` per list: the customer id in decimal, a TAB, the list as it is."""
    return lists.select(F.concat_ws("\t", F.col("customer_id").cast("string"),
                                    F.col("recommends")).alias("line"))


@contextmanager
def exporting(spark: SparkSession, lists: DataFrame, root: str,
              begin: dt.date, end: dt.date) -> Iterator[str]:
    """``export_lists`` that is taken back if the ``with`` block fails."""
    target, run = range_folder(root, begin, end), uuid.uuid4().hex
    staging, earlier = (f"{root.rstrip('/')}/_{kind}-{run}" for kind in ("staging", "earlier"))
    (list_lines_text(lists).write.mode("errorifexists")
     .option("maxRecordsPerFile", LINES_PER_FILE).text(staging))
    replaces = fs.exists(spark, target)
    if replaces:
        fs.move(spark, target, earlier)
    try:
        fs.move(spark, staging, target)
        yield target
    except BaseException:
        if not fs.exists(spark, staging):
            fs.move(spark, target, staging)
        if replaces:
            fs.move(spark, earlier, target)
        raise


def export_lists(spark: SparkSession, lists: DataFrame, root: str,
                 begin: dt.date, end: dt.date) -> str:
    """Write the lists of ``[begin, end)`` as headerless TSV lines into the range's folder.

    The complete output is written to a staging folder first and then takes the place of
    earlier output of the same range by a rename; other ranges are untouched. The earlier
    output stays in an ``_earlier`` folder beside it, which readers skip.
    Commas stay unquoted: the text writer adds no quoting or escaping. Returns the
    range folder.
    """
    with exporting(spark, lists, root, begin, end) as folder:
        return folder


def read_list_files(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` of every line of the text files under ``path``.

    ``line_no`` is the 1-based line number within its file. A file is read in splits by
    many tasks; a split's lines are numbered by their scan position within the split,
    and each split is offset by the lines of the file's earlier splits. Only the small
    table of split sizes (one row per split) is ranked per file, so a large file is
    never gathered into one task.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"))
    splits = raw.groupBy("file_name", "block").agg(
        F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "block", "first_pos",
                            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    j = raw.join(broadcast_if_bounded(offsets), ["file_name", "block"])
    line_no = F.col("offset") + (F.col("pos") - F.col("first_pos")) + 1
    return j.select("file_name", line_no.cast("bigint").alias("line_no"), "line")
