"""Shards a corpus through fixed virtual slots.

Records hash into some thousands of slots that never change.  A small map,
kept as a table with versions, says which shard holds each slot.  Rebalancing
edits the map: it moves as few slots as even loads ask for, and all other
records stay where they are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.frames import number_within, settled
from cohortlens.sources.sinks import committed_versions, read_version, write_version
from cohortlens.sources.workspace import job_dir

SLOTS = 8192
SHARDS = 24


def rebalanced(loads: dict[int, int], shards: int, current: dict[int, int] | None = None, tolerance: float = 0.002) -> dict[int, int]:
    """A shard for every slot, with near-equal total ``loads`` and few changes to ``current``.

    Slots without a shard go, heaviest first, to the lightest shard.  Then
    slots move from the heaviest shard to the lightest until these differ by at
    most ``tolerance`` of the mean, or no single move narrows the gap.
    """
    placed = {slot: shard for slot, shard in (current or {}).items() if slot in loads and shard < shards}
    held: list[set[int]] = [set() for _ in range(shards)]
    for slot, shard in placed.items():
        held[shard].add(slot)
    total = [sum(loads[s] for s in slots) for slots in held]
    heap = [(load, shard) for shard, load in enumerate(total)]
    heapq.heapify(heap)
    for slot in sorted(loads.keys() - placed.keys(), key=lambda s: (-loads[s], s)):
        load, shard = heapq.heappop(heap)
        held[shard].add(slot)
        total[shard] = load + loads[slot]
        heapq.heappush(heap, (total[shard], shard))
    while True:
        low, high = min(range(shards), key=total.__getitem__), max(range(shards), key=total.__getitem__)
        gap = total[high] - total[low]
        movable = [s for s in held[high] if 0 < loads[s] < gap]
        if gap <= tolerance * sum(total) / shards or not movable:
            return {slot: shard for shard, slots in enumerate(held) for slot in slots}
        slot = min(movable, key=lambda s: (abs(2 * loads[s] - gap), s))
        held[high].remove(slot)
        held[low].add(slot)
        total[high] -= loads[slot]
        total[low] += loads[slot]


def save_map(spark: SparkSession, folder: str, slot_map: dict[int, int]) -> int:
    """Stores the map as one more version and returns its number; earlier versions stay readable."""
    rows = spark.createDataFrame(sorted(slot_map.items()), "virtual_slot int, shard int")
    return write_version(rows.coalesce(1), folder)


def updated_map(spark: SparkSession, folder: str, loads: dict[int, int], shards: int) -> DataFrame:
    """The map (``virtual_slot``, ``shard``) for these loads: the last version, edited and stored anew if they are no longer even."""
    stored = committed_versions(spark, folder)
    current = {r["virtual_slot"]: r["shard"] for r in read_version(spark, folder).collect()} if stored else {}  # a row per slot
    slot_map = rebalanced(loads, shards, current)
    if slot_map != current:
        save_map(spark, folder, slot_map)
    return read_version(spark, folder)


def with_slots(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """Key, ``size`` (bytes of the text plus 8), ``text_crc32`` and virtual slot of each record, settled.

    The slot follows from key and text, so that rows which share a null or
    repeated key still spread.  A null text has no bytes.
    """
    text = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    sized = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"))
    return settled(sized.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int")))


def slot_loads(records: DataFrame, slots: int = SLOTS) -> dict[int, int]:
    """Total ``size`` of every slot, 0 where a slot is empty: a fixed number of entries."""
    return dict.fromkeys(range(slots), 0) | {r[0]: r[1] for r in records.groupBy("virtual_slot").agg(F.sum("size")).collect()}


def assign(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Adds ``shard`` and the record's gapless place ``slot`` in it to settled records."""
    return number_within(records.join(F.broadcast(slot_map), "virtual_slot"), "shard", "slot")  # the map has a fixed size


def sharded_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, through a map of virtual slots that is kept from run to run."""
    records = with_slots(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    slot_map = updated_map(spark, job_dir(spark, "slot_map", sf_dir), slot_loads(records), SHARDS)
    return assign(records, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
