"""Flat binary token files with document offsets, for memory-mapped training readers.

A data set is a folder of shards in ascending doc_id order. Shard ``x`` is two files:
``x.bin`` holds the token ids of its documents end to end as little-endian unsigned
integers, ``x.idx`` the place of each document's first id and of the shard's end, as
little-endian 64-bit integers counted from the shard's start. ``x.doc`` names the
documents in the same order, a 64-bit doc_id each, where the smallest integer stands for
null. The table ``index`` lists the shards with their first place in the whole data set, a prefix sum of their lengths.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.llm.bpe import encoder
from basketflow.llm.portions import for_python, in_portions

END_ID = 2
SHARD_ROWS = 50_000
ROWS_SENT = 500
NO_ID = np.iinfo(np.int64).min
SHARD = "shard string, first_doc long, last_doc long, docs long, tokens long"


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI such as hdfs:, s3:, file: or a plain absolute path."""
    return fs.FileSystem.from_uri(path)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID,
                      dtype: str = "<u4") -> DataFrame:
    """Encode ``doc_id, text`` rows into a new data set at ``path`` and return its index.

    Every document ends with ``end_id``; null and empty texts are that id alone. Rows with
    equal or null doc_id stay separate documents; nulls come first. A task writes shards
    under names of its own, and only shards of tasks that succeeded reach the index, so
    repeated attempts leave no trace in the data set. ``dtype`` may be ``<u2`` for
    vocabularies below 65,536 ids.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, (store, root) = encoder(tokenizer_path).encode, _storage(path)
        out, name, places, doc_ids = None, uuid.uuid4().hex, [0], []
        for batch in batches:
            doc_ids += [NO_ID if i is None else i for i in batch["doc_id"].to_pylist()]
            if out is None and batch.num_rows:
                out = store.open_output_stream(f"{root}/{name}.bin")
            for _, texts in in_portions(batch["text"]):
                for ids in encode(texts):
                    ids = np.frombuffer(ids + end, "<u4")
                    if ids.max() > np.iinfo(dtype).max:
                        raise ValueError(f"token id {ids.max()} doesn't fit {dtype}")
                    out.write(ids.astype(dtype).tobytes())
                    places.append(places[-1] + len(ids))
        if out is not None:
            out.close()
            for kind, numbers in (("idx", places), ("doc", doc_ids)):
                with store.open_output_stream(f"{root}/{name}.{kind}") as file:
                    file.write(np.array(numbers, "<i8").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (
                name, doc_ids[0], doc_ids[-1], len(doc_ids), places[-1])],
                ["shard", "first_doc", "last_doc", "docs", "tokens"])

    spark = docs.sparkSession
    store, root = _storage(path)
    store.create_dir(root, recursive=True)
    shards = max(1, docs.count() // SHARD_ROWS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    (for_python(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange(shards, F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
     .sortWithinPartitions(F.col("doc_id").asc_nulls_first())
     .mapInArrow(write, SHARD).write.parquet(f"{path}/shards"))
    before = Window.orderBy("first_doc", "last_doc", "shard").rowsBetween(Window.unboundedPreceding, -1)
    (spark.read.schema(SHARD).parquet(f"{path}/shards")
     .withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
     .withColumn("dtype", F.lit(dtype)).write.parquet(f"{path}/index"))
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """``shard, first_doc, last_doc, docs, tokens, base, dtype`` of each shard of a data set."""
    return spark.read.schema(f"{SHARD}, base long, dtype string").parquet(f"{path}/index")


def map_shard(path: str, shard: str, dtype: str = "<u4") -> tuple[np.ndarray, ...]:
    """Ids, document places and doc_ids of a shard, mapped into memory where the storage allows."""
    store, root = _storage(path)

    def mapped(name: str, kind: str) -> np.ndarray:
        if isinstance(store, fs.LocalFileSystem):
            return np.memmap(f"{root}/{name}", kind, "r")
        with store.open_input_file(f"{root}/{name}") as file:
            return np.frombuffer(file.read_buffer(), kind)

    return mapped(f"{shard}.bin", dtype), mapped(f"{shard}.idx", "<i8"), mapped(f"{shard}.doc", "<i8")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a data set, read from its files: ``doc_id, start`` (ids of all documents before it), ``n_tokens, ids`` (as unsigned 32-bit)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, places, doc_ids = map_shard(path, row["shard"], row["dtype"])
                for at in range(0, row["docs"], ROWS_SENT):
                    cut = places[at:at + ROWS_SENT + 1]
                    lengths = np.diff(cut)
                    named = np.asarray(doc_ids[at:at + ROWS_SENT])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(named, mask=named == NO_ID), pa.array(cut[:-1] + row["base"]), pa.array(lengths),
                         pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(cut, cut[1:])], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    index = read_index(spark, path)
    return (index.repartition(max(1, index.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))
