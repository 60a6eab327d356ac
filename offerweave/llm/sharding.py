"""Balanced shards from fixed virtual slots.

Every record hashes into one of a few thousand slots that never change. The bytes of each
slot are summed, and a small table maps slots to shards. Rebalancing writes a new version of
that table which moves only the slots that overfull shards must give up; records keep their
slot. All steps are Spark expressions; the map is assigned by one higher-order expression
over an array with one entry per slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerweave.sources.tables import job_dir, read_table, stored

SLOTS = 4096


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus one), ``text_crc32`` and ``virtual_slot``.

    The slot follows from ``doc_id`` alone; rows with a null id are spread by their text.
    A null text has size one and the checksum of an empty text.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    return (
        docs.withColumn("size", F.octet_length(text).cast("long") + 1)
        .withColumn("text_crc32", F.crc32(text))
        .withColumn("virtual_slot", F.pmod(key, F.lit(slots)).cast("int"))
    )


def slot_sizes(placed: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Rows and bytes of every virtual slot, 0 for empty ones, so that a map has a place for later rows too."""
    used = placed.groupBy("virtual_slot").agg(F.sum("size").alias("slot_bytes"), F.count("*").alias("slot_rows"))
    every = placed.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(used, "virtual_slot", "left").fillna(0, ["slot_bytes", "slot_rows"])


def slot_map(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """A new version of the map: ``version, virtual_slot, shard`` for every slot in ``sizes``.

    Without ``current``, slots go in descending size to the shard with the fewest bytes.
    With the map of an earlier version, a shard below ``shards`` first keeps its largest slots
    up to the mean load, and only the others are dealt out anew.
    """
    total = F.sum("slot_bytes").over(Window.partitionBy())
    if current is None:
        known = sizes.withColumn("version", F.lit(1)).withColumn("held", F.lit(None).cast("int"))
    else:
        version = current.agg((F.coalesce(F.max("version"), F.lit(0)) + 1).cast("int").alias("version"))
        before = Window.partitionBy("shard").orderBy(F.desc("slot_bytes"), "virtual_slot")
        known = (
            sizes.join(current.select("virtual_slot", "shard"), "virtual_slot", "left")
            .withColumn("fits", F.sum("slot_bytes").over(before) <= total / shards)
            .withColumn("held", F.when(F.col("fits") & (F.col("shard") < shards), F.col("shard")))
            .join(F.broadcast(version))
        )
    # One array entry per slot: bounded by the number of slots.
    queue = F.array_sort(F.collect_list(F.struct(
        F.col("held").isNull().alias("moves"), (-F.col("slot_bytes")).alias("less"), "virtual_slot", "held")))
    none = F.array().cast("array<struct<virtual_slot:int,shard:int>>")
    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), none.alias("dealt"))

    def deal(state, slot):
        emptiest = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        shard = F.coalesce(slot["held"], emptiest)
        loads = F.transform(state["loads"], lambda b, i: F.when(i == shard, b - slot["less"]).otherwise(b))
        pair = F.struct(slot["virtual_slot"].alias("virtual_slot"), shard.alias("shard"))
        return F.struct(loads.alias("loads"), F.concat(state["dealt"], F.array(pair)).alias("dealt"))

    return (
        known.groupBy("version").agg(queue.alias("queue"))
        .select("version", F.inline(F.aggregate("queue", start, deal, lambda s: s["dealt"])))
    )


def store_map(mapped: DataFrame, folder: str) -> None:
    """Store a map as its version below ``folder``; earlier versions stay."""
    mapped.write.partitionBy("version").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(folder)


def stored_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """The map of a version that :func:`store_map` stored below ``folder``, the newest by default."""
    maps = spark.read.schema("virtual_slot int, shard int, version int").parquet(folder)
    version = maps.agg(F.max("version")).first()[0] if version is None else version
    return maps.filter(F.col("version") == version).select("version", "virtual_slot", "shard")


def assign_shards(placed: DataFrame, sizes: DataFrame, mapped: DataFrame) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's position in its shard, gapless from 0.

    Positions are numbered inside each virtual slot, after the rows of the shard's lower slots,
    so no task holds a whole shard.
    """
    lower = Window.partitionBy("shard").orderBy("virtual_slot")
    offsets = (
        sizes.join(mapped, "virtual_slot")
        .withColumn("before", F.sum("slot_rows").over(lower) - F.col("slot_rows"))
        .select("virtual_slot", "shard", "before")
    )
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("__row", F.row_number().over(inside) - 1)
        .join(F.broadcast(offsets), "virtual_slot")  # one row per slot
        .withColumn("slot", F.col("before") + F.col("__row"))
        .drop("__row", "before")
    )


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Place every document in one of ``shards`` shards of nearly equal bytes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    placed = stored(with_slots(docs).drop("text"), "slotted")
    sizes = slot_sizes(placed)
    folder = f"{job_dir(spark, 'shard_documents', None, tables_dir)}/slot_map"
    store_map(slot_map(sizes, shards), folder)
    mapped = stored_map(spark, folder, version=1)
    return assign_shards(placed, sizes, mapped).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
