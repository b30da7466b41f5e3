"""Near-duplicate texts by SimHash fingerprints and a hierarchical index in Gray order.

Two texts are near copies when their 64-bit fingerprints differ in few bits. If at most
d of b bit blocks can hold a difference, the other b - d blocks agree, so every
fingerprint is filed once under each choice of b - d blocks. Within such a bucket the
fingerprints are sorted by Gray rank, which puts those with few differing bits side by
side. Runs of neighbours form the nodes of a tree; a node keeps the bits that all its
members share, and two nodes are compared member by member only if the shared bits alone
don't already differ too often.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.components import connected_components, merge_links
from basketflow.llm.portions import for_python, in_portions
from basketflow.llm.storage import stored

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
LEAF, FANOUT = 32, 8
BUCKET_ROWS = 50_000
CHUNK_PAIRS = 4096


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text: bit i is set if it is set in over half of the shingle hashes.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words than
    a shingle is one shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    k = min(shingle_words, len(words))
    starts = [0, *(ends[:len(words) - k] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[s:e], HASH_SEED) for s, e in zip(starts, ends[k - 1:].tolist())),
                         np.uint64, len(starts))
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed long) of every row of ``doc_id, text``."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.array([fingerprint(t, shingle_words) for _, part in in_portions(b["text"]) for t in part], np.uint64)
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return (for_python(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(of, "doc_id long, fingerprint long"))


def shared_block_masks(max_bits: int, blocks: int) -> list[int]:
    """Masks of ``blocks - max_bits`` of the blocks: fingerprints with at most
    ``max_bits`` differing bits agree under at least one of them."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(parts, blocks - max_bits)]


def gray_rank(column) -> F.Column:
    """Place of a 64-bit value in the sequence of Gray codes."""
    for shift in (1, 2, 4, 8, 16, 32):
        column = column.bitwiseXOR(F.shiftrightunsigned(column, shift))
    return column


def link_sorted(prints: np.ndarray, bucket: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the first position reachable by links inside its bucket.

    Rows are sorted by bucket and Gray rank. The tree is walked from the top in pairs of
    nodes; a pair goes on if their buckets overlap and the bits that each node's members
    share differ in at most ``max_bits`` places.
    """
    n = len(prints)
    root = np.arange(n)
    sizes = [LEAF]
    while sizes[-1] < n:
        sizes.append(sizes[-1] * FANOUT)
    levels = []
    for size in sizes:
        at = np.arange(0, n, size)
        every, some = np.bitwise_and.reduceat(prints, at), np.bitwise_or.reduceat(prints, at)
        levels.append((every, ~(every ^ some), bucket[at], bucket[np.minimum(at + size, n) - 1]))
    zero = np.zeros(1, np.int64)
    todo = [(len(levels) - 1, zero, zero)]
    while todo:
        level, i, j = todo.pop()
        bits, shared, first, last = levels[level]
        near = (np.bitwise_count((bits[i] ^ bits[j]) & shared[i] & shared[j]) <= max_bits) & (last[i] >= first[j])
        i, j = i[near], j[near]
        if len(i) > CHUNK_PAIRS:
            todo += [(level, i[k:k + CHUNK_PAIRS], j[k:k + CHUNK_PAIRS]) for k in range(0, len(i), CHUNK_PAIRS)]
            continue
        width, below = (FANOUT, len(levels[level - 1][0])) if level else (LEAF, n)
        step = np.arange(width)
        a = np.broadcast_to((i[:, None] * width + step)[:, :, None], (len(i), width, width)).ravel()
        b = np.broadcast_to((j[:, None] * width + step)[:, None, :], (len(i), width, width)).ravel()
        inside = (a <= b if level else a < b) & (a < below) & (b < below)
        a, b = a[inside], b[inside]
        if level:
            todo.append((level - 1, a, b))
        else:
            near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
            a, b = a[near], b[near]
            same = bucket[a] == bucket[b]
            merge_links(root, a[same], b[same])
    return root


def _bucket_links(max_bits: int):
    """Links of a partition's buckets, read bucket by bucket as the rows arrive."""

    def links(prints: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
        root = link_sorted(prints.view(np.uint64), bucket, max_bits)
        linked = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays(
            [pa.array(prints[linked]), pa.array(prints[root[linked]])], ["a", "b"])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = bucket = np.empty(0, np.int64)
        for batch in batches:
            prints = np.concatenate([prints, batch["fingerprint"].to_numpy()])
            bucket = np.concatenate([bucket, batch["bucket"].to_numpy()])
            if len(prints) >= BUCKET_ROWS:
                cut = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on
                if cut:
                    yield links(prints[:cut], bucket[:cut])
                    prints, bucket = prints[cut:], bucket[cut:]
        if len(prints):
            yield links(prints, bucket)

    return of


def near_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS, blocks: int | None = None) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_bits`` of each other.

    ``distinct`` holds one long column of different fingerprints. Not every near pair is
    returned, but each is connected through returned links, which number at most one per
    fingerprint and bucket. A bucket above ``BUCKET_ROWS`` is dealt into portions, and
    each pair of portions goes to a task of its own.
    """
    (name,) = distinct.columns
    if blocks is None:  # more blocks give more copies but smaller buckets
        n = distinct.count()
        blocks = max_bits + (1 if n < 1 << 26 else 2 if n < 1 << 32 else 3)
    masks = F.array(*[F.lit(m - (1 << BITS) if m >> (BITS - 1) else m).cast("long")
                      for m in shared_block_masks(max_bits, blocks)])
    filed = (distinct.select(F.col(name).alias("fingerprint"), F.posexplode(masks).alias("k", "mask"))
             .select("fingerprint", F.xxhash64("k", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key")))
    portions = F.ceil(F.col("n") / BUCKET_ROWS).cast("int")
    large = (filed.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > BUCKET_ROWS)
             .select("key", portions.alias("portions")))
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), "portions").cast("int")
    dealt = (filed.join(large, "key", "left").withColumn("portions", F.coalesce("portions", F.lit(1)))
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("portions") - 1)))
             .select("fingerprint", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
                     .alias("bucket")))
    return (dealt.repartition("bucket").sortWithinPartitions("bucket", gray_rank(F.col("fingerprint")))
            .mapInArrow(_bucket_links(max_bits), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest doc_id that links lead to, the document's own
    included. Null and empty texts have fingerprint zero and link like any other. Rows
    with a null doc_id take part; they get the smallest known doc_id of their group.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "classes")
    labels = connected_components(near_fingerprints(classes.select("fingerprint"), max_bits))
    member = classes.join(labels, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    least = member.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = member.join(least, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with the smallest doc_id of their near-duplicate group, all columns
    kept. Rows with a null doc_id stay, as they can't be told apart; rows that repeat a
    kept doc_id are reduced to one."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    copies = groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti")
    return kept.filter("doc_id is not null").dropDuplicates(["doc_id"]).union(kept.filter("doc_id is null"))
