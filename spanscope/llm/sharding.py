"""Sharding by fixed virtual slots.

Records are hashed into some thousands of slots, whose number never changes.  A small
versioned map says which shard holds each slot.  Rebalancing edits that map: only the
records of slots that change hands move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanscope.tables import load, work_dir

SLOTS = 4096


def assign_slots(slot_bytes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """``virtual_slot`` and ``shard``: the next version of a slot map, for shards of nearly equal bytes.

    ``slot_bytes`` has a row for each slot in use, with its ``bytes``.  Shards of the
    ``current`` map keep their slots, largest first, up to an equal share of all bytes.
    The other slots follow, largest first, each to the shard with the fewest bytes.
    """
    slots = slot_bytes.withColumn("shard", F.lit(None).cast("int"))
    if current is not None:
        slots = slot_bytes.join(current.select("virtual_slot", "shard"), "virtual_slot", "left")
    everything, own = Window.partitionBy(), Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    stays = (F.col("shard") < shards) & (F.sum("bytes").over(own) * shards <= F.sum("bytes").over(everything))
    entry = F.struct(F.coalesce(stays, F.lit(False)).alias("stays"), "bytes", "virtual_slot", "shard")

    def assign(state: Column, slot: Column) -> Column:
        lightest = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        shard = F.when(slot["stays"], slot["shard"]).otherwise(lightest)
        loads = F.transform(state["loads"], lambda size, i: F.when(i == shard, size + slot["bytes"]).otherwise(size))
        chosen = F.struct(slot["virtual_slot"].alias("virtual_slot"), shard.alias("shard"))
        return F.struct(loads.alias("loads"), F.array_append(state["chosen"], chosen).alias("chosen"))

    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
        F.expr("cast(array() as array<struct<virtual_slot: int, shard: int>>)").alias("chosen"),
    )
    # One array with an entry for each slot, however many records there are.
    listed = slots.select(entry.alias("slot")).agg(F.sort_array(F.collect_list("slot"), asc=False).alias("slots"))
    return listed.select(F.inline(F.aggregate("slots", start, assign, lambda state: state["chosen"])))


def store_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Write a version of the slot map to ``folder``, never over an earlier one, and read it back."""
    path = f"{folder.rstrip('/')}/version={version}"
    slot_map.coalesce(1).write.mode("error").parquet(path)
    return slot_map.sparkSession.read.parquet(path)


def slotted_records(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS
) -> DataFrame:
    """``id_col``, ``size`` (UTF-8 bytes of the text and one more), ``text_crc32`` and ``virtual_slot``.

    The slot follows from the other three, so records that share an id but not a text
    spread.  Null texts count as empty; null ids are hashed like others.
    """
    text = F.coalesce(text_col, F.lit(""))
    return docs.select(
        F.col(id_col),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    ).withColumn("virtual_slot", F.pmod(F.xxhash64(id_col, "size", "text_crc32"), F.lit(slots)).cast("int"))


def shard_records(records: DataFrame, slot_map: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``records`` with their ``shard`` and ``slot``, their place in the shard without gaps from 0."""
    counts = records.groupBy("virtual_slot").count().join(slot_map, "virtual_slot")
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "virtual_slot", "shard", F.coalesce(F.sum("count").over(earlier), F.lit(0).cast("long")).alias("before")
    )
    own = Window.partitionBy("virtual_slot").orderBy(id_col, "size", "text_crc32")
    return (
        records.withColumn("place", F.row_number().over(own) - 1)
        .join(starts, "virtual_slot")
        .withColumn("slot", F.col("before") + F.col("place"))
        .drop("before", "place")
    )


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Every document's shard, for shards of nearly equal bytes, and its place there."""
    work = work_dir(spark, "sharding")
    slotted_records(load(spark, data_dir, "documents")).write.parquet(f"{work}/records")
    records = spark.read.parquet(f"{work}/records")
    sizes = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    slot_map = store_map(assign_slots(sizes, shards), f"{work}/maps", version=1)
    return shard_records(records, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
