"""Sharding through fixed virtual slots.

Records hash into a fixed number of slots. Only the slots are placed on
shards, by the bytes they hold, in a small versioned table. Rebalancing edits
that table: a slot moves when its shard is over its fair share, all others
stay, and no record is ever hashed anew.

Edge cases: a NULL text counts as empty; a NULL doc_id is hashed with the
text, so rows without an id spread over all slots; repeated rows share a slot
and get positions of their own; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewatch.llm.common import documents as read_documents
from tidewatch.llm.common import stored
from tidewatch.sources.keyed import table_exists

#: Enough slots to balance thousands of shards, few enough to place in one step.
SLOTS = 8192
#: Bytes a record takes beside its text.
RECORD_OVERHEAD = 16
SLOT_MAP = "virtual_slot int, shard int, version int"


def records(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Per document: doc_id, size in bytes, CRC-32 of the text and its virtual slot."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        "doc_id",
        (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    ).withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(slots)).cast("int"))


def place_slots(records: DataFrame, shards: int, previous: DataFrame | None = None, slack: float = 0.02, slots: int = SLOTS) -> DataFrame:
    """The slot map (virtual_slot, shard, version) of all slots, balanced by bytes.

    Slots are taken from the largest down; empty ones, which may fill later, are
    dealt out in turn. A slot stays on the shard that
    ``previous`` gives it while that shard is within ``slack`` of its fair
    share; otherwise, or without a previous map, it goes to the shard with the
    fewest bytes so far. At most one row per slot is gathered.
    """
    totals = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    if previous is None:
        every = every.withColumns({"shard": F.lit(None).cast("int"), "version": F.lit(0)})
    else:
        every = every.join(previous, "virtual_slot", "left").fillna(0, ["version"])
    totals = every.join(totals, "virtual_slot", "left").fillna(0, ["bytes"])
    placing = totals.agg(
        F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "shard")), asc=False).alias("slots"),
        F.max("version").alias("version"),
        (F.sum("bytes") / shards * (1 + slack)).alias("limit"),
    )
    placed = F.expr(f"""
        aggregate(slots, struct(array_repeat(0L, {shards}) AS loads, cast(array() AS array<int>) AS shards),
            (state, slot) -> transform(array(
                if(slot.shard < {shards} AND state.loads[slot.shard] + slot.bytes <= limit, slot.shard,
                   cast(if(slot.bytes = 0, slot.virtual_slot % {shards}, array_position(state.loads, array_min(state.loads)) - 1) AS int))),
                chosen -> struct(
                    transform(state.loads, (load, i) -> load + if(i = chosen, slot.bytes, 0L)) AS loads,
                    concat(state.shards, array(chosen)) AS shards))[0]).shards""")
    return (
        placing.select("slots", (F.col("version") + 1).alias("version"), placed.alias("shards"))
        .select("version", F.explode(F.arrays_zip("slots", "shards")).alias("s"))
        .select("s.slots.virtual_slot", F.col("s.shards").alias("shard"), "version")
    )


def assign(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add each record's shard and its position there, gapless from 0.

    Records are numbered inside their virtual slot, and each slot starts after
    the slots before it on the same shard, so no task holds a whole shard.
    """
    counts = records.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(counts, "virtual_slot", "left").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        records.withColumn("rank", F.row_number().over(inside) - 1)
        .join(F.broadcast(starts), "virtual_slot")  # one row per slot
        .withColumn("slot", F.col("start") + F.col("rank"))
        .drop("rank", "start")
    )


def rebalanced(records: DataFrame, shards: int, path: str) -> DataFrame:
    """The slot map kept at ``path``, edited for today's records and stored there as its next version."""
    spark = records.sparkSession
    versions = spark.read.schema(SLOT_MAP).parquet(path) if table_exists(spark, path) else None
    newest = versions.agg(F.max("version")).scalar() if versions else None
    previous = versions.where(F.col("version") == F.lit(newest)) if versions else None
    place_slots(records, shards, previous).write.mode("append").partitionBy("version").parquet(path)
    versions = spark.read.schema(SLOT_MAP).parquet(path)
    return versions.where(F.col("version") == F.lit(versions.agg(F.max("version")).scalar()))


def shard_documents(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Every document's shard and position when all shards hold nearly equal bytes."""
    rows = stored(records(read_documents(spark, root)), "shard_records")
    slot_map = stored(place_slots(rows, shards), "slot_map")
    return assign(rows, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
