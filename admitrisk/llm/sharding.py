"""Sharding by fixed virtual slots and a versioned slot-to-shard map.

Records hash into a fixed number of slots by their id.  Bytes and rows are
summed per slot, and a small map, one row per slot and version, names the shard
of each slot.  Rebalancing appends a new version that moves as few slots as it
takes to even out the shards' bytes; records never need to be hashed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SLOTS = 4096


def virtual_slot(key: Column, slots: int = SLOTS) -> Column:
    """The slot of a record, decided by its id and the number of slots alone."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_totals(records: DataFrame) -> DataFrame:
    """Bytes and rows per slot, from records with ``virtual_slot`` and ``size``."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("slot_bytes"), F.count("*").alias("slot_rows"))


def first_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 0: slots dealt to the shards in turn, whatever they hold."""
    return spark.range(slots).select(F.lit(0).alias("version"), F.col("id").cast("int").alias("virtual_slot"),
                                     (F.col("id") % shards).cast("int").alias("shard"))


def rebalance(slot_map: DataFrame, totals: DataFrame, shards: int) -> DataFrame:
    """The next version of ``slot_map``, with near equal bytes in each of ``shards`` shards.

    Each shard keeps its largest slots while they fit into an equal share of all
    bytes.  The rest, largest first, go to whichever shard is then the lightest.
    ``shards`` may be more or fewer than before.  The slots are a fixed few
    thousand rows, so that this step stays the same size however large the corpus.
    """
    version = slot_map.agg(F.max("version")).first()[0] + 1
    share = (totals.agg(F.sum("slot_bytes")).first()[0] or 0) / shards
    slot = F.struct((-F.col("bytes")).alias("order"), "virtual_slot", "bytes")
    largest_first = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    marked = slot_map.join(totals, "virtual_slot", "left").select(
        "virtual_slot", "shard", F.coalesce("slot_bytes", F.lit(0)).alias("bytes")).withColumn(
        "stays", (F.col("shard") < shards) & (F.sum("bytes").over(largest_first) <= share))

    by_shard = marked.groupBy("shard").agg(F.coalesce(F.sum(F.when(F.col("stays"), F.col("bytes"))), F.lit(0)).alias("load"),
                                           F.collect_list(F.when(~F.col("stays"), slot)).alias("loose"))
    whole = by_shard.agg(F.map_from_entries(F.collect_list(F.struct("shard", "load"))).alias("kept"),
                         F.array_sort(F.flatten(F.collect_list("loose"))).alias("loose"))
    loads = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                        lambda s: F.coalesce(F.element_at("kept", s), F.lit(0)).cast("bigint"))

    def place(state: Column, item: Column) -> Column:
        lightest = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int")
        return F.struct(
            F.transform(state["loads"], lambda load, i: F.when(i == lightest - 1, load + item["bytes"]).otherwise(load))
            .alias("loads"),
            F.array_append(state["placed"], F.struct(item["virtual_slot"].alias("virtual_slot"),
                                                     (lightest - 1).alias("shard"))).alias("placed"))

    start = F.struct(loads.alias("loads"), F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("placed"))
    moved = whole.select(F.inline(F.aggregate("loose", start, place, lambda state: state["placed"])))
    return marked.where("stays").select("virtual_slot", "shard").unionByName(moved).select(
        F.lit(version).alias("version"), "virtual_slot", "shard")


def assign_shards(records: DataFrame, slot_map: DataFrame, totals: DataFrame) -> DataFrame:
    """Each record's ``shard`` and its place in it, ``slot``: gapless from 0, in order of virtual slot and id.

    ``records`` has ``doc_id``, ``virtual_slot`` and any other columns.  Places
    come from the row totals of the slots before, so no shard is ever sorted whole.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(totals, "virtual_slot").select(
        "version", "virtual_slot", "shard", F.coalesce(F.sum("slot_rows").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (records.withColumn("row", F.row_number().over(within))
            .join(F.broadcast(starts), "virtual_slot")
            .withColumn("slot", F.col("first") + F.col("row") - 1)
            .drop("row", "first"))


def measured_records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Id, size in bytes (one more than the text's UTF-8 bytes), checksum and virtual slot of each document.

    A null text counts as an empty one; a null id has a slot like any other.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), virtual_slot(F.col("doc_id"), slots).alias("virtual_slot"))
