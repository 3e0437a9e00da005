"""Sharding by fixed virtual slots.

Documents are hashed by id into a few thousand virtual slots, which never
change. A small table maps slots to shards: it is built from the bytes in each
slot, stored under a version number, and edited when shards are added or grow
uneven, so that only the documents of the moved slots change their shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.llm.tables import corpus_table
from reelframe.operators.materialize import materialize
from reelframe.sources.lake import Lake, lake_for

# Number of virtual slots. It bounds the slot map (rows on the driver, broadcast size).
SLOTS = 8192
SHARDS = 24
# Difference between shards, as a share of their mean, that is not worth moving slots for.
MAX_GAP = 0.02
# Bytes that each record costs besides its text.
RECORD_BYTES = 8
# Where the lake keeps all versions of the slot map.
MAPS = "shard-maps"

SlotMap = dict[int, int]


def virtual_slot(key: str = "doc_id") -> Column:
    """Virtual slot of a record: a hash of its id; a null id has a slot too."""
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")


def record_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of the text (none for null) plus the fixed record cost."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_BYTES


def plan_slots(slot_bytes: dict[int, int], shards: int) -> SlotMap:
    """Give every slot a shard so that the shards' bytes are near equal:
    the largest slot not yet placed goes to the shard with the fewest bytes."""
    loads = [(0, s) for s in range(shards)]
    placed: SlotMap = {}
    for slot in sorted(range(SLOTS), key=lambda s: (-slot_bytes.get(s, 0), s)):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + slot_bytes.get(slot, 0), shard))
        placed[slot] = shard
    return placed


def rebalance(current: SlotMap, slot_bytes: dict[int, int], shards: int) -> SlotMap:
    """Edit a slot map for new sizes or a larger number of shards.

    Slots leave the fullest shard for the emptiest one until the two differ by
    at most ``MAX_GAP`` of a shard, or no move brings them closer; all other
    slots stay where they are.
    """
    members: dict[int, list[int]] = {s: [] for s in range(shards)}
    for slot, shard in current.items():
        members[shard].append(slot)
    load = {s: sum(slot_bytes.get(x, 0) for x in slots) for s, slots in members.items()}
    edited = dict(current)
    while True:
        full, empty = max(load, key=load.get), min(load, key=load.get)
        gap = load[full] - load[empty]
        movable = [x for x in members[full] if 0 < slot_bytes.get(x, 0) < gap]
        if not movable or gap <= MAX_GAP * sum(load.values()) / shards:
            return edited
        slot = min(movable, key=lambda x: (abs(2 * slot_bytes[x] - gap), x))
        members[full].remove(slot)
        members[empty].append(slot)
        load[full] -= slot_bytes[slot]
        load[empty] += slot_bytes[slot]
        edited[slot] = empty


def slot_sizes(documents: DataFrame) -> dict[int, int]:
    """Bytes in each used slot; at most ``SLOTS`` sums reach the driver."""
    sums = documents.groupBy(virtual_slot().alias("slot")).agg(F.sum(record_bytes()).alias("bytes"))
    return {r["slot"]: r["bytes"] for r in sums.collect()}


def store_map(spark: SparkSession, slot_map: SlotMap, version: int, path: str | None = None) -> DataFrame:
    """Write a slot map as one version and return it as (version, slot, shard).

    ``path`` is the folder of all versions; a version that exists is never
    overwritten. Without it the map goes to the shared work folder.
    """
    rows = spark.createDataFrame(sorted(slot_map.items()), "v_slot int, shard int").coalesce(1)
    rows = rows.withColumn("map_version", F.lit(version))
    if path is None:
        return materialize(rows, f"slot-map-v{version}")
    target = f"{path.rstrip('/')}/version={version}"
    rows.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def current_map(lake: Lake, slot_bytes: dict[int, int], shards: int = SHARDS) -> SlotMap:
    """The lake's latest slot map, brought in line with today's bytes per slot.

    The first call plans the map. Later ones read it and edit it only if shards
    have grown uneven or were added; an edited map is stored as the next version
    and earlier versions stay. Fewer shards than before need a new plan. A
    version that was not fully written does not count and is written again.
    """
    versions = [int(n.removeprefix("version-")) for n in lake.children(MAPS) if lake.committed(f"{MAPS}/{n}")]
    latest = max(versions, default=0)
    stored: SlotMap = {}
    if latest:
        rows = lake.read(f"{MAPS}/version-{latest}", "v_slot int, shard int").collect()  # SLOTS rows
        stored = {r["v_slot"]: r["shard"] for r in rows}
    if stored and max(stored.values()) < shards:
        edited = rebalance(stored, slot_bytes, shards)
    else:
        edited = plan_slots(slot_bytes, shards)
    if edited != stored:
        table = lake.spark.createDataFrame(sorted(edited.items()), "v_slot int, shard int").coalesce(1)
        lake.write(table, f"{MAPS}/version-{latest + 1}")
    return edited


def assign_shards(documents: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add ``shard`` to every document by its virtual slot, without a shuffle;
    an input column of that name is replaced."""
    slots = slot_map.select(F.col("v_slot").alias("_slot"), "shard")
    keyed = documents.drop("shard").withColumn("_slot", virtual_slot())
    return keyed.join(F.broadcast(slots), "_slot").drop("_slot")


def run_shard_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard and its place in that shard, to write shards of
    near equal bytes that training workers read in order.

    The slot map is kept in the lake, so that a later run moves only the slots
    that even out the shards again. Places count up from 0 in each shard: first by
    virtual slot, then by id.
    An empty table gives no rows; repeated ids share a slot and get places of
    their own; a null text counts as empty.
    """
    documents = corpus_table(spark, source_dir, "documents").select("doc_id", "text")
    records = materialize(
        documents.select(
            "doc_id", record_bytes().alias("size"), virtual_slot().alias("v_slot"),
            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        ),
        "shard-records",
    )
    sums = {
        r["v_slot"]: (r["bytes"], r["rows"])
        for r in records.groupBy("v_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    }
    slot_map = current_map(lake_for(spark, source_dir), {s: b for s, (b, _) in sums.items()})
    filled = dict.fromkeys(range(SHARDS), 0)
    starts = []
    for slot, shard in sorted(slot_map.items()):
        starts.append((slot, shard, filled[shard]))
        filled[shard] += sums.get(slot, (0, 0))[1]
    starts = spark.createDataFrame(starts, "v_slot int, shard int, first long")
    in_slot = F.row_number().over(Window.partitionBy("v_slot").orderBy("doc_id", "text_crc32", "size"))
    return records.join(F.broadcast(starts), "v_slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("first") + in_slot - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
