"""From raw documents to packed training sequences.

`STAGES` lists the steps in order. Each takes `(spark, docs, tables_dir)` and returns a
DataFrame; all but the last return the columns of `documents`. `run` writes each step's
result as Parquet to the folder that all executors share and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow.llm import jobs, language, mixing, packing, quality, simhash
from basketflow.llm.storage import stored
from basketflow.sources.tables import table_path


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set each document's language and drop documents in none that is known."""
    return language.keep_known_languages(docs)


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that read unlike the trusted ones of their language."""
    return quality.keep_fluent(docs, jobs.trusted_ids(spark, tables_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat, cut and order documents so that sources meet their shares."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents in training sequences, a row per piece."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", identify_languages),
    ("quality", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table of a folder."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
