"""Balanced shards by fixed virtual slots.

Every record hashes into one of a few thousand slots, whatever the number of shards.  The bytes of
each slot are added up, and a map from slot to shard, stored with a version, evens out the shards.
Rebalancing edits the map: a slot stays on its shard while that shard has room, so few records move
when data grow or a shard is added.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from emporia.lineage import shared_folder, stage
from emporia.llm.texts import read_documents

SLOTS = 4096
SHARDS = 16


def slot_of(doc_id: str = "doc_id", text: str = "text", slots: int = SLOTS) -> Column:
    """The slot of a record, by its id; records without an id spread by their text."""
    return F.pmod(F.when(F.col(doc_id).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(doc_id)), F.lit(slots)).cast("int")


def sized_records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot); a record's size is the UTF-8 bytes of its text plus 1."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    return docs.select("doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), slot_of(slots=slots).alias("virtual_slot"))


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """(virtual_slot, bytes, records) of every slot; those not in use have 0 of both."""
    used = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("records"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(used, "virtual_slot", "left").fillna(0)


def assign_slots(sizes: DataFrame, shards: int = SHARDS, current: DataFrame | None = None) -> DataFrame:
    """(virtual_slot, bytes, records, shard): slots dealt largest first.

    A slot keeps its shard of the ``current`` map if that stays within an even share; otherwise it
    goes to the emptiest shard.  Empty slots are dealt in turn, so that records yet to come spread
    too.  The whole map is one row with an entry per slot, so its size does not depend on the data.
    """
    if current is None:
        before = sizes.withColumn("before", F.lit(None).cast("int"))
    else:
        before = sizes.join(F.broadcast(current.select("virtual_slot", F.col("shard").alias("before"))), "virtual_slot", "left")
    entry = F.struct(-F.col("bytes"), "virtual_slot", "bytes", "records", "before")
    slots = before.agg(F.array_sort(F.collect_list(entry)).alias("slots"), (F.sum("bytes") / shards).alias("share"))
    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), F.array().cast("array<int>").alias("chosen"))

    def deal(state: Column, slot: Column) -> Column:
        loads = state["loads"]
        emptiest = F.array_position(loads, F.array_min(loads)).cast("int") - 1
        stays = (slot["before"] < shards) & (F.get(loads, slot["before"]) + slot["bytes"] <= F.col("share"))
        in_turn = F.when(slot["bytes"] == 0, slot["virtual_slot"] % shards)
        shard = F.when(stays, slot["before"]).otherwise(F.coalesce(in_turn, emptiest))
        return F.struct(
            F.transform(loads, lambda load, i: load + F.when(i == shard, slot["bytes"]).otherwise(0)).alias("loads"),
            F.concat(state["chosen"], F.array(shard)).alias("chosen"),
        )

    dealt = slots.select("slots", F.aggregate("slots", start, deal)["chosen"].alias("chosen"))
    rows = dealt.select(F.explode(F.arrays_zip("slots", "chosen")).alias("row"))
    return rows.select("row.slots.virtual_slot", "row.slots.bytes", "row.slots.records", F.col("row.chosen").alias("shard"))


def store_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Store a map as one version below a folder; versions are never overwritten.  Returns it as stored."""
    path = f"{folder}/version={version}"
    slot_map.coalesce(1).write.parquet(path)
    return slot_map.sparkSession.read.parquet(path)


def read_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """A stored version of a map, by default the latest."""
    maps = spark.read.parquet(folder)
    wanted = maps.agg(F.max("version")).first()[0] if version is None else version
    return maps.where(F.col("version") == wanted).drop("version")


def place(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """The records with their ``shard`` and their ``position`` in it, from 0 without gaps.

    The map may have been made from other records.  Slots follow one another inside a shard, so only
    the records of one slot are ever numbered together.  Records of a slot stand in the order of id,
    size and checksum.
    """
    ahead = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    sizes = slot_map.select("virtual_slot", "shard").join(slot_sizes(records, slot_map.count()), "virtual_slot")
    offsets = sizes.select("virtual_slot", "shard", F.coalesce(F.sum("records").over(ahead), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32")) - 1
    numbered = records.withColumn("inside", inside)
    return numbered.join(F.broadcast(offsets), "virtual_slot").withColumn("position", F.col("offset") + F.col("inside")).drop("offset", "inside")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard of 16, from a first version of the slot map that makes their bytes equal."""
    records = stage(sized_records(read_documents(spark, sf_dir)), "records")
    folder = f"{shared_folder(spark)}/slot-map-{uuid.uuid4().hex}"
    slot_map = store_map(assign_slots(slot_sizes(records)), folder, version=1)
    return place(records, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
