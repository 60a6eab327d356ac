"""Surrogate keys of (url, node_id) pairs.

A pair's key is the line number of its first record, so keys are unique, have
gaps, and do not depend on how lines are split into files, partitions or
batches. Building the key table is one aggregation with map-side combining:
repeated pairs collapse before the shuffle, so a pair that occurs on a third of
all lines costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ["url", "node_id"]


def build_key_table(records: DataFrame) -> DataFrame:
    """One row per distinct (url, node_id): key = smallest line_no of a record with it."""
    return records.groupBy(*PAIR).agg(F.min("line_no").alias("key")).select("key", *PAIR)


def attach_keys(records: DataFrame, keys: DataFrame) -> DataFrame:
    """Records whose (url, node_id) is in ``keys``, with that key; unknown pairs drop out.

    Keys are one row per pair; Spark broadcasts them when their measured size is
    under the broadcast threshold and otherwise shuffles both sides on the pair.
    """
    return records.join(keys.select("key", *PAIR), PAIR, "inner")


def largest_key(keys: DataFrame) -> int:
    """The largest key of a key table, 0 when it is empty (one scalar on the driver)."""
    value = keys.agg(F.max("key").alias("m")).first()["m"]
    return int(value) if value is not None else 0


def upsert_keys(keys: DataFrame, batch_records: DataFrame, base: int | None = None) -> DataFrame:
    """Key table after adding the pairs of a batch; existing keys never change.

    A new pair gets ``base`` (default: the largest existing key) plus the smallest
    line_no of a batch record with that pair.
    """
    m = largest_key(keys) if base is None else base
    new_pairs = (
        build_key_table(batch_records)
        .join(keys.select(*PAIR), PAIR, "left_anti")
        .select((F.col("key") + F.lit(m)).alias("key"), *PAIR)
    )
    return keys.select("key", *PAIR).unionByName(new_pairs)


def new_pairs_only(keys: DataFrame, batch_records: DataFrame, base: int) -> DataFrame:
    """Only the pairs of a batch that ``keys`` lacks, keyed ``base + first line_no``."""
    return (
        build_key_table(batch_records)
        .join(keys.select(*PAIR), PAIR, "left_anti")
        .select((F.col("key") + F.lit(base)).alias("key"), *PAIR)
    )
