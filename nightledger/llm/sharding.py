"""Shards of near-equal size through fixed virtual slots.

Every record belongs to one of ``slots`` virtual slots for good: the slot is a hash of its id. Slots, not
records, are dealt to shards. The slot-to-shard map is a small versioned table; rebalancing edits the map, so
only the records of the slots it moves change their shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192
MAP_SCHEMA = "virtual_slot int, bytes long, shard int"


def virtual_slot(doc_id: Column, text: Column, slots: int = SLOTS) -> Column:
    """The record's slot: from its id alone; records without an id are spread by their text."""
    return F.pmod(F.when(doc_id.isNull(), F.xxhash64(text)).otherwise(F.xxhash64(doc_id)), F.lit(slots)).cast("int")


def slot_bytes(records: DataFrame) -> DataFrame:
    """Total ``size`` per ``virtual_slot``: at most one row a slot, however many records there are."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))


def deal_slots(sizes: DataFrame, shards: int, current: DataFrame | None = None, slack: float = 0.0) -> DataFrame:
    """Map slots to shards so that the shards' bytes come near to equal.

    Slots go, largest first, to the shard that holds least so far. With a ``current`` map, a shard first keeps
    its slots, in slot order, as long as they fit into the mean load times ``1 + slack``; only slots beyond it,
    new slots and slots of shards that no longer exist are dealt anew. An empty table gives an empty map.
    """
    if current is None:
        placed = sizes.withColumn("shard", F.lit(None).cast("int"))
    else:
        placed = sizes.join(current.select("virtual_slot", "shard"), "virtual_slot", "left")
    # at most one row a slot: both windows and the fold below see no more than the fixed number of slots
    load = F.sum("bytes").over(Window.partitionBy("shard").orderBy("virtual_slot"))
    mean = F.sum("bytes").over(Window.partitionBy(F.lit(0))) / F.lit(shards)
    stays = (F.col("shard") < shards) & (load <= mean * (1 + slack))
    placed = placed.withColumn("shard", F.when(stays, F.col("shard")))
    one = placed.agg(F.sort_array(F.collect_list(F.struct(
        F.col("shard").isNull().alias("free"), (-F.col("bytes")).alias("less"), "virtual_slot", "shard"))).alias("todo"))
    start = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(
        F.lit(0).cast("long").alias("load"), s.cast("int").alias("shard")))
    none = F.array().cast("array<struct<virtual_slot:int,bytes:bigint,shard:int>>")

    def place(state: Column, slot: Column) -> Column:
        to = F.coalesce(slot["shard"], F.array_min(state["loads"])["shard"])
        grown = F.transform(state["loads"], lambda x: F.struct(
            F.when(x["shard"] == to, x["load"] - slot["less"]).otherwise(x["load"]).alias("load"), x["shard"].alias("shard")))
        done = F.concat(state["done"], F.array(F.struct(
            slot["virtual_slot"].alias("virtual_slot"), (-slot["less"]).alias("bytes"), to.alias("shard"))))
        return F.struct(grown.alias("loads"), done.alias("done"))

    folded = F.aggregate("todo", F.struct(start.alias("loads"), none.alias("done")), place, lambda s: s["done"])
    return one.select(F.inline(folded))


def store_map(slot_map: DataFrame, path: str, version: int) -> None:
    """Write one version of the map; a version that exists is never overwritten."""
    slot_map.coalesce(1).write.mode("errorifexists").parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema(MAP_SCHEMA).parquet(f"{path}/version={version}")


def assign_shards(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard, without gaps from 0.

    Places follow (virtual slot, doc_id). A shard is never sorted as a whole: records are counted within their
    virtual slot, and the slots' own counts give where each begins.
    """
    counts = records.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("_rows"))
    begin = F.coalesce(F.sum("_rows").over(Window.partitionBy("shard").orderBy("virtual_slot")
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slots = slot_map.join(counts, "virtual_slot").select("virtual_slot", "shard", begin.alias("_begin"))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32"))
    # one row a slot, so the broadcast has a fixed bound
    return (records.withColumn("_place", place - 1).join(F.broadcast(slots), "virtual_slot")
            .withColumn("slot", (F.col("_begin") + F.col("_place")).cast("long")).drop("_begin", "_place"))


def measured_records(docs: DataFrame, slots: int = SLOTS, overhead: int = 16) -> DataFrame:
    """Per record: id, stored size (UTF-8 bytes, none for a null text, plus ``overhead``), checksum and slot."""
    text = F.col("text")
    return docs.select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        virtual_slot(F.col("doc_id"), text, slots).alias("virtual_slot"))
