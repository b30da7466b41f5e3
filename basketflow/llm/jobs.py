"""The operators of this package over a folder of tables, with production parameters.

Every job takes ``(spark, tables_dir)``, works on a whole table and returns one row per
record, piece or result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.llm import (clustering, epsilon_join, language, mixing, packing, quality, simhash, slots, token_files, top_k)
from basketflow.llm.vectors import is_finite
from basketflow.sources.tables import shared_work_dir, table_path

SHARDS = 24
QUERY_EVERY = 50
HELD_OUT = 2
CLUSTERS, ROUNDS, DIMENSIONS = 40, 5, 64


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def integer_vector(vector: Column) -> Column:
    """``floor(256 * x)`` of each component, or null for a vector that isn't finite."""
    return F.when(is_finite(vector), F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("long")))


def nearest_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 highest integer inner products of every 50th embedding with all others."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", integer_vector(F.col("embedding")).alias("vector"))
    return top_k.top_k_by_product(vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document and whether it reads like the trusted ones."""
    found = quality.classify_quality(_table(spark, tables_dir, "documents"), trusted_ids(spark, tables_dir))
    return found.select("doc_id", "lang", "perplexity", "limit", "accepted")


def trusted_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id of documents labelled good and not toxic."""
    return _table(spark, tables_dir, "labels").filter("quality = 1 and toxic = 0").select("doc_id")


def training_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the training mix takes of every document, in training order."""
    mixed = mixing.mix_sources(_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken",
                        F.get("positions", F.lit(0)).alias("position")).orderBy("position", "doc_id")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of every document, with shards of near equal bytes.

    The slot-to-shard map is stored as version 1 and read back for placing.
    """
    records = _table(spark, tables_dir, "documents").select(
        "doc_id", slots.record_size(F.col("text")).alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "utf-8")).alias("text_crc32"),
        slots.virtual_slot(F.col("doc_id")).alias("virtual_slot"))
    path = shared_work_dir(spark, "slot-map")
    slots.save_map(spark, path, slots.assign_slots(slots.slot_loads(records), SHARDS), version=1)
    placed = slots.place_records(records, slots.load_map(spark, path, version=1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token files and returns what the files hold of each."""
    path = shared_work_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"),
                                  dtype="<u2")  # the vocabulary has 50,257 ids
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding by cosine."""
    return epsilon_join.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out of the profiles."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == HELD_OUT, F.lit(False)))
    profiles = language.learn_profiles(docs.filter("not held_out"))
    return language.identify_language(docs.select("doc_id", "held_out", "text"), profiles).drop("text")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document in training sequences of 2,048 tokens."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding after five rounds of k-means with 40 centroids."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", integer_vector(F.col("embedding")).alias("vector"))
    vectors = vectors.filter(F.size("vector") == DIMENSIONS)
    found = clustering.cluster_vectors(vectors, clustering.first_by_hash(vectors, CLUSTERS, "2"), ROUNDS)
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return found.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
