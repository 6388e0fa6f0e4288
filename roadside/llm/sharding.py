"""Assign records to shards through a fixed set of virtual slots.

Every record hashes into one of thousands of slots for good. Only the small
slot-to-shard map knows about shards: it is planned from the bytes per slot,
stored under a version number, and edited when the data or the number of shards
changes, so that rebalancing moves few slots instead of all records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RECORD_OVERHEAD = 16
SLOTS = 4096


def slotted_records(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """`doc_id`, `size` (UTF-8 bytes of the text and 16), `text_crc32` and `virtual_slot` of each row.

    A null text counts as empty. The slot depends on the whole record, so rows
    that share an id or a text still spread over the slots.
    """
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        "doc_id",
        (F.octet_length(text).cast("long") + RECORD_OVERHEAD).alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(slots)))


def plan_slot_map(
    records: DataFrame, shards: int, previous: DataFrame | None = None, tolerance: float = 0.02
) -> DataFrame:
    """The slot-to-shard map: `virtual_slot`, `shard`, `first_row` (rows of the shard before it), `version`.

    Slots are placed by falling size, each on the shard with the fewest bytes so
    far. With a `previous` map a slot stays where it was unless that would take
    its shard more than `tolerance` above the mean, so only the surplus moves.
    No records give an empty map.
    """
    sizes = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    if previous is None:
        sizes = sizes.withColumns({"old_shard": F.lit(-1), "version": F.lit(1)})
    else:
        old = previous.select("virtual_slot", F.col("shard").alias("old_shard"), (F.col("version") + 1).alias("version"))
        sizes = sizes.join(F.broadcast(old), "virtual_slot", "left").fillna(-1, ["old_shard"])
        sizes = sizes.withColumn("version", F.max("version").over(Window.partitionBy()))

    # At most one row per virtual slot is left here, whatever the input's size.
    ordered = sizes.agg(
        F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "rows", "old_shard", "version")), asc=False)
        .alias("slots"),
        (F.sum("bytes") * (1 + tolerance) / shards).alias("limit"),
    )

    def place(state: Column, slot: Column) -> Column:
        loads = state["loads"]
        lightest = F.array_position(loads, F.array_min(loads)).cast("int") - 1
        old = slot["old_shard"]
        stays = (old >= 0) & (old < shards) & (F.get(loads, old) + slot["bytes"] <= F.col("limit"))
        shard = F.when(stays, old).otherwise(lightest)
        return F.struct(
            F.transform(loads, lambda load, at: F.when(at == shard, load + slot["bytes"]).otherwise(load)).alias("loads"),
            F.concat(state["placed"], F.array(shard)).alias("placed"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), F.array().cast("array<int>").alias("placed")
    )
    placed = ordered.select(
        "slots", F.aggregate("slots", start, place, lambda state: state["placed"]).alias("placed")
    )
    slot_map = placed.select(F.explode(F.arrays_zip("slots", "placed")).alias("s")).select(
        "s.slots.virtual_slot", F.col("s.placed").alias("shard"), "s.slots.rows", "s.slots.bytes", "s.slots.version"
    )
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    return slot_map.withColumn("first_row", F.coalesce(F.sum("rows").over(earlier), F.lit(0).cast("long")))


def store_slot_map(slot_map: DataFrame, map_dir: str) -> DataFrame:
    """Add the map to the folder as a new version and return it as stored."""
    slot_map.write.mode("append").parquet(map_dir)
    stored = slot_map.sparkSession.read.schema(slot_map.schema).parquet(map_dir)
    return stored.join(F.broadcast(stored.agg(F.max("version").alias("version"))), "version")


def assign_shards(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add `shard` and `slot`, the record's place in its shard, counted from 0 without gaps.

    `records` must be the ones that the map was planned from. The map has one
    row per virtual slot at most, which bounds the broadcast.
    """
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    numbered = records.withColumn("place", F.row_number().over(in_slot) - 1)
    found = numbered.join(F.broadcast(slot_map.select("virtual_slot", "shard", "first_row")), "virtual_slot")
    return found.withColumn("slot", F.col("first_row") + F.col("place")).drop("first_row", "place")
