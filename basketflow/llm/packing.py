"""Packing documents into training windows by the sum-of-squares rule.

A document goes to the fill level for which the sum of squared numbers of partly filled
windows per level becomes smallest. That keeps all levels about equally common, so a
window that the next document completes is nearly always at hand.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.bpe import encoder
from basketflow.llm.portions import for_python, in_portions

WINDOW = 2048
GRAIN = 16
END_ID = 1
TASK_BITS = 36
FIELDS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


class Packer:
    """Packs pieces of at most ``window`` ids; levels count ``grain`` ids each.

    ``level_counts`` holds the number of partly filled windows per level. A window with
    less than a grain of room counts as full.
    """

    def __init__(self, window: int = WINDOW, grain: int = GRAIN):
        self.window, self.grain = window, grain
        self.top = -(-window // grain)
        self.level_counts = np.zeros(self.top + 1, np.int64)
        self.open: defaultdict[int, list[list]] = defaultdict(list)

    def add(self, piece: tuple, length: int) -> list | None:
        """Place one piece; returns the window's pieces if that fills it."""
        steps, counts = -(-length // self.grain), self.level_counts
        # change of the sum of squares when level h becomes h + steps, halved
        levels = np.flatnonzero(counts[:self.top + 1 - steps])
        change = counts[levels + steps] - counts[levels] + 1.0
        change[levels + steps == self.top] -= 0.5
        new = 0.5 * (steps < self.top) + counts[steps] * (steps < self.top)
        if len(levels) and change.min() <= new:
            level = int(levels[np.argmin(change)])
            used, pieces = self.open[level].pop()
            counts[level] -= 1
        else:
            used, pieces = 0, []
        pieces.append(piece)
        used += length
        level = -(-used // self.grain)
        if level >= self.top:
            return pieces
        counts[level] += 1
        self.open[level].append([used, pieces])
        return None

    def rest(self) -> list[tuple]:
        """Pieces of all partly filled windows, fullest first."""
        return [piece for level in sorted(self.open, reverse=True) for _, pieces in self.open[level] for piece in pieces]


def _windows(docs: Iterator[tuple[int, bytes]], window: int, grain: int) -> Iterator[list[tuple]]:
    """Pieces ``(doc_id, start, ids, doc_tokens)`` of each window."""
    packer = Packer(window, grain)
    for doc_id, ids in docs:
        total = len(ids) // 4
        whole = total - total % window
        for start in range(0, whole, window):
            yield [(doc_id, start, ids[4 * start:4 * (start + window)], total)]
        if whole < total and (full := packer.add((doc_id, whole, ids[4 * whole:], total), total - whole)):
            yield full
    # windows still open are merged by cutting at the border, so one stays partly filled
    held, room = [], window
    for doc_id, start, ids, total in packer.rest():
        while len(ids) >= 4 * room:
            yield [*held, (doc_id, start, ids[:4 * room], total)]
            ids, start, held, room = ids[4 * room:], start + room, [], window
        if ids:
            held.append((doc_id, start, ids, total))
            room -= len(ids) // 4
    if held:
        yield held


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID,
                   grain: int = GRAIN) -> DataFrame:
    """Cut and pack all token ids of ``doc_id, text`` rows into windows of ``window`` ids.

    Returns a row per piece: ``doc_id, start`` (ids of its document before it), ``length,
    ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (with the end id), ``sequence_id``
    and ``offset`` in that sequence. Each task packs the documents it reads as they come
    and leaves one window partly filled. Null and empty texts are a single end id; rows
    that repeat are packed again. Documents longer than a window fill whole windows first.
    """
    end = np.array([end_id], "<u4").tobytes()

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
        encode = encoder(tokenizer_path).encode
        for batch in batches:
            names = batch["doc_id"].to_pylist()
            for at, texts in in_portions(batch["text"]):
                yield from zip(names[at:], (ids + end for ids in encode(texts)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << TASK_BITS
        rows: list[tuple] = []
        for pieces in _windows(tokens(batches), window, grain):
            offset = 0
            for doc_id, start, ids, total in pieces:
                rows.append((doc_id, start, len(ids) // 4, ids, total, sequence, offset))
                offset += len(ids) // 4
            sequence += 1
            if len(rows) >= 2_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), FIELDS)], schema=FIELDS)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), FIELDS)], schema=FIELDS)

    return (for_python(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(pack, "doc_id long, start long, length long, ids binary, doc_tokens long, "
                              "sequence_id long, offset long"))
