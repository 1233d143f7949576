"""Sharding by fixed virtual slots.

Every record hashes into one of a few thousand slots for good. A small table maps
slots to shards; rebalancing edits that table, so only the records of the slots
that it reassigns move. The table is stored in versions, and every step is a
DataFrame operation.

Nulls and repeated keys are allowed: a null text has no bytes, records that are
equal in every hashed column share a slot, and an empty table gives an empty map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.session import new_work_dir

N_SLOTS = 4096


def slot_of(*keys: Column | str, n_slots: int = N_SLOTS) -> Column:
    """The virtual slot of a record, 0 to ``n_slots - 1``."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_slots)).cast("int")


def slot_totals(records: DataFrame, slot: str, size: str) -> DataFrame:
    """Rows and bytes of each slot that holds records."""
    return records.groupBy(F.col(slot).alias("slot")).agg(F.sum(size).alias("bytes"), F.count("*").alias("rows"))


def assign_slots(totals: DataFrame, n_shards: int, current: DataFrame | None = None) -> DataFrame:
    """Map slots to shards of near-equal bytes: ``slot, bytes, rows, shard``.

    With a ``current`` map, each shard keeps its largest slots up to an equal share of
    the bytes; only slots beyond that, slots of dropped shards and new slots are
    assigned again. They go, largest first, to the shard that then has the fewest bytes.
    The input has one row for each slot, so one task can hold it.
    """
    if current is None:
        slots = totals.withColumn("old", F.lit(None).cast("int"))
    else:
        slots = totals.join(current.select("slot", F.col("shard").alias("old")), "slot", "left")
    share = F.sum("bytes").over(Window.partitionBy()) / n_shards
    held = F.sum("bytes").over(Window.partitionBy("old").orderBy(F.desc("bytes"), "slot"))
    slots = slots.withColumn("stays", F.coalesce((F.col("old") < n_shards) & (held <= share), F.lit(False)))

    record = F.struct((-F.col("bytes")).alias("order"), "slot", "bytes", "rows", F.col("old").alias("shard"))
    gathered = slots.groupBy().agg(
        F.collect_list(F.when(F.col("stays"), record)).alias("kept"),
        F.sort_array(F.collect_list(F.when(~F.col("stays"), record))).alias("loose"))
    loads = F.transform(F.sequence(F.lit(0), F.lit(n_shards - 1)), lambda s: F.aggregate(
        "kept", F.lit(0).cast("long"), lambda total, k: total + F.when(k["shard"] == s, k["bytes"]).otherwise(0)))

    def give(state: Column, slot: Column) -> Column:
        least = F.array_position(state["loads"], F.array_min(state["loads"]))
        grown = F.transform(state["loads"], lambda load, i: load + F.when(i + 1 == least, slot["bytes"]).otherwise(0))
        return F.struct(grown.alias("loads"),
                        F.concat(state["to"], F.array((least - 1).cast("int"))).alias("to"))

    start = F.struct(F.col("loads"), F.array().cast("array<int>").alias("to"))
    dealt = gathered.withColumn("loads", loads).withColumn("to", F.aggregate("loose", start, give)["to"])
    loose = F.transform("loose", lambda s, i: s.withField("shard", F.get("to", i)))
    return (dealt.select(F.explode(F.concat("kept", loose)).alias("s"))
            .select("s.slot", "s.bytes", "s.rows", "s.shard"))


def save_map(slot_map: DataFrame, path: str, version: int) -> None:
    """Store a version of the map. A version is written once and never changed."""
    slot_map.coalesce(1).write.parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{path}/version={version}")


def place_records(records: DataFrame, slot_map: DataFrame, slot: str, order: list[str]) -> DataFrame:
    """Add ``shard`` and ``position``, the record's place in its shard, gapless from 0.

    A slot's records are numbered on their own and start where the shard's earlier slots
    end, so no task sees a whole shard. The map has at most one row for each virtual slot.
    """
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.select(F.col("slot").alias(slot), "shard",
                             F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(slot).orderBy(*order))
    return (records.withColumn("_inside", inside).join(F.broadcast(starts), slot)
            .withColumn("position", F.col("_start") + F.col("_inside") - 1).drop("_start", "_inside"))


def document_shards(spark: SparkSession, base_dir: str, n_shards: int = 16) -> DataFrame:
    """Deal all documents into shards of near-equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes and one), ``text_crc32``, the ``law`` that the
    shards obey, ``shard``, ``slot`` (the place in the shard), ``grown_shard`` (null under this
    law) and ``virtual_slot``. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    records = spark.read.parquet(f"{base_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    records = records.withColumn("virtual_slot", slot_of("doc_id", "text_crc32"))
    path = new_work_dir(spark, "slot-map")
    save_map(assign_slots(slot_totals(records, "virtual_slot", "size"), n_shards), path, 1)
    placed = place_records(records, load_map(spark, path, 1), "virtual_slot", ["doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                         "virtual_slot")
