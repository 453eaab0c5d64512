"""Sharding through fixed virtual slots and an editable slot-to-shard map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.running import with_total_before
from tarmac.llm.tables import stored

SLOTS = 4096


def with_virtual_slot(rows: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """Hash `rows` (doc_id, text_hash, size) into virtual slots.

    Equal texts share a slot. Only copies that together outweigh an average
    shard, of which there are fewer than `shards`, are spread over all slots.
    """
    average = F.col("total") / shards
    total = rows.agg(F.sum("size").alias("total"))
    heavy = rows.groupBy("text_hash").agg(F.sum("size").alias("bytes")).join(F.broadcast(total)).where(
        F.col("bytes") > average).select("text_hash", F.lit(True).alias("spread"))
    key = F.when(F.col("spread"), F.xxhash64("text_hash", "doc_id")).otherwise(F.col("text_hash"))
    return rows.join(F.broadcast(heavy), "text_hash", "left").withColumn(
        "virtual_slot", F.pmod(key, F.lit(slots)).cast("int")).drop("spread")


def slot_map(sizes: DataFrame, shards: int, earlier: DataFrame | None = None, slack: float = 0.002) -> DataFrame:
    """Give every virtual slot of `sizes` (virtual_slot, bytes) a shard.

    Slots are placed from the largest to the smallest. A slot stays where the
    `earlier` map has it while that shard is within `slack` of the average;
    otherwise it goes to the shard with the fewest bytes. Returns version,
    virtual_slot and shard; each edit raises the version by one.
    """
    if earlier is None:
        known = sizes.withColumns({"shard": F.lit(-1), "version": F.lit(0)})
    else:
        known = sizes.join(earlier, "virtual_slot", "left").fillna({"shard": -1, "version": 0})
    listed = known.agg(
        F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "shard")), asc=False).alias("slots"),
        (F.sum("bytes") / shards * (1 + slack)).alias("room"), (F.max("version") + 1).alias("version"))
    placed = listed.withColumn("shards", F.expr(f"""
        aggregate(slots, named_struct('loads', array_repeat(0L, {shards}), 'shards', cast(array() as array<int>)),
            (done, slot) -> transform(array(
                    case when slot.shard between 0 and {shards - 1} and
                        try_element_at(done.loads, slot.shard + 1) + slot.bytes <= room then slot.shard
                    else cast(array_position(done.loads, array_min(done.loads)) - 1 as int) end),
                shard -> named_struct(
                    'loads', transform(done.loads, (x, i) -> x + if(i = shard, slot.bytes, 0L)),
                    'shards', concat(done.shards, array(shard))))[0]).shards"""))
    return placed.select("version", F.explode(F.arrays_zip(
        F.col("slots.virtual_slot").alias("virtual_slot"), F.col("shards").alias("shard"))).alias("slot")).select(
        "version", "slot.*")


def with_shard(docs: DataFrame, shards: int = 16) -> DataFrame:
    """`docs`, whole, with the shard that the slot map gives each row."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumns({"text_hash": F.xxhash64(text), "size": F.octet_length(text) + 1})
    slotted = with_virtual_slot(rows, shards)
    placed = stored(slot_map(slotted.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")), shards), "slot-map")
    return slotted.join(F.broadcast(placed), "virtual_slot").select(*docs.columns, "shard")


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Put documents into `shards` shards of nearly equal bytes.

    `docs` needs doc_id and text; other columns are ignored. The size of a
    document is its UTF-8 length plus 1. Returns doc_id, size, text_crc32 (of
    no bytes for a null text), law ('bytes': shards have nearly equal sizes),
    shard, slot (the document's place in its shard, without gaps from 0),
    grown_shard (null, since adding a shard edits the slot map), virtual_slot
    and map_version. Equal texts share a shard unless they outweigh one. A
    repeated doc_id gives one row for each of its rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("text_hash")), "shards")
    slotted = with_virtual_slot(rows, shards)
    placed = stored(slot_map(slotted.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")), shards), "slot-map")
    sharded = slotted.join(F.broadcast(placed), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "shard", "virtual_slot", "version",
        F.xxhash64("doc_id").alias("draw"), F.lit(1).alias("one"))
    return with_total_before(sharded, "shard", "draw", "one", "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", F.col("version").alias("map_version"))
