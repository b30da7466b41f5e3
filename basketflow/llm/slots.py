"""Sharding by fixed virtual slots and a versioned slot-to-shard map.

A record's slot follows from its key alone and never changes. Only the map from slots to
shards is edited when the number of shards or the load changes, so a new layout moves
whole slots and leaves the rest where it is. The map has one row per slot, a few thousand
at any data size.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096
HEADER_BYTES = 8
TOLERANCE = 0.01


def virtual_slot(key: Column, slots: int = SLOTS) -> Column:
    """Slot of a key, the same for every layout."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame, slots: int = SLOTS) -> list[int]:
    """Bytes per slot of ``virtual_slot, size`` rows; at most ``slots`` sums are fetched."""
    loads = [0] * slots
    for slot, size in records.groupBy("virtual_slot").agg(F.sum("size")).collect():
        loads[slot] = size
    return loads


def assign_slots(loads: list[int], shards: int) -> list[int]:
    """A first map: the heaviest slot left goes to the lightest shard."""
    heap, layout = [(0, 0, s) for s in range(shards)], [0] * len(loads)
    for slot in sorted(range(len(loads)), key=lambda s: (-loads[s], s)):
        load, count, shard = heapq.heappop(heap)
        layout[slot] = shard
        heapq.heappush(heap, (load + loads[slot], count + 1, shard))
    return layout


def rebalance(layout: list[int], loads: list[int], shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Edit a map for new loads or a new number of shards, moving few slots.

    Slots of shards that no longer exist move to the lightest shard. Then the heaviest
    shard gives the lightest one the largest slot that narrows their gap, until they are
    within ``tolerance`` of the mean load or no single move helps.
    """
    layout, total, own = list(layout), [0] * shards, [set() for _ in range(shards)]
    homeless = []
    for slot, shard in enumerate(layout):
        if shard < shards:
            own[shard].add(slot)
            total[shard] += loads[slot]
        else:
            homeless.append(slot)

    def put(slot: int, shard: int) -> None:
        layout[slot] = shard
        own[shard].add(slot)
        total[shard] += loads[slot]

    for slot in sorted(homeless, key=lambda s: (-loads[s], s)):
        put(slot, min(range(shards), key=lambda s: (total[s], s)))
    while True:
        high, low = max(range(shards), key=total.__getitem__), min(range(shards), key=total.__getitem__)
        gap = total[high] - total[low]
        movable = [s for s in own[high] if 0 < loads[s] < gap]
        if gap <= tolerance * sum(total) / shards or not movable:
            return layout
        slot = min(movable, key=lambda s: (abs(gap - 2 * loads[s]), s))
        own[high].remove(slot)
        total[high] -= loads[slot]
        put(slot, low)


def save_map(spark: SparkSession, path: str, layout: list[int], version: int) -> None:
    """Store a map as the folder of its version; earlier versions stay readable."""
    rows = spark.createDataFrame(list(enumerate(layout)), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """``virtual_slot, shard`` of one version."""
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{path}/version={version}")


def record_size(text: Column) -> Column:
    """Bytes a text takes in a shard: its UTF-8 length, none for null, and a header."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + HEADER_BYTES).cast("long")


def place_records(records: DataFrame, layout: DataFrame) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard counted from 0.

    ``records`` has ``doc_id, size, virtual_slot`` and may have more columns. Places are
    counted inside each virtual slot and moved on by the slots before it in the shard.
    """
    counts = records.groupBy("virtual_slot").agg(F.count("*").alias("n"))
    ahead = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    bases = (layout.join(counts, "virtual_slot")
             .withColumn("base", F.coalesce(F.sum("n").over(ahead), F.lit(0))).drop("n"))
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "size"))
    return (records.withColumn("rank", rank).join(F.broadcast(bases), "virtual_slot")
            .withColumn("slot", (F.col("base") + F.col("rank") - 1).cast("long")).drop("rank", "base"))
