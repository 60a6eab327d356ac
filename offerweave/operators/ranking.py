"""Distributed numbering of rows in a total order.

``row_number()`` over a window without ``PARTITION BY`` moves every row into one
task, and a window partitioned by a hot key does the same for that key. Both are
avoided here. Rows are range-partitioned on the order columns (Spark samples the
data to pick the bounds, so one hot cluster spreads over many partitions), sorted
inside each partition, and numbered locally. These rows are stored, because Spark may
sample other bounds each time it makes them. A table with one row per partition, counted
on the stored rows, then gives each partition its starting offset; it holds at most
``spark.sql.shuffle.partitions`` rows, so broadcasting it is bounded.

The order must be total (unique on the order columns), which keeps the numbers
stable when a task is retried after an executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerweave.sources.tables import stored

_PARTITION = "__rank_pid"
_LOCAL = "__rank_local"
_OFFSET = "__rank_offset"

# Lower 33 bits of monotonically_increasing_id() hold the row index within a partition.
_ROW_BITS = 33


def _order_columns(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def global_row_number(df: DataFrame, order_by: Sequence[str | Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N over the total order ``order_by`` (ascending, nulls first)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _order_columns(order_by)
    ranged = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn(_PARTITION, F.spark_partition_id())
        .withColumn(
            _LOCAL,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PARTITION).cast("long"), _ROW_BITS),
        )
    )
    ranged = stored(ranged, "numbered")
    # One row per non-empty partition: bounded by the partition count.
    sizes = ranged.groupBy(_PARTITION).agg(F.count(F.lit(1)).alias("__rank_rows"))
    offsets = sizes.select(
        _PARTITION,
        (F.sum("__rank_rows").over(Window.orderBy(_PARTITION)) - F.col("__rank_rows")).alias(_OFFSET),
    )
    return (
        ranged.join(F.broadcast(offsets), _PARTITION)
        .withColumn(name, F.col(_OFFSET) + F.col(_LOCAL) + 1)
        .drop(_PARTITION, _LOCAL, _OFFSET)
    )


def rank_within_groups(df: DataFrame, group_by: Sequence[str], order_by: Sequence[str],
                       name: str = "rank", int_type: bool = True) -> DataFrame:
    """``row_number()`` within each group by ``order_by``, without moving a hot group
    into one task: the global number minus the group's first global number.

    ``group_by + order_by`` must be unique.
    """
    numbered = global_row_number(df, list(group_by) + list(order_by), "__grank")
    firsts = numbered.groupBy(*group_by).agg(F.min("__grank").alias("__gfirst"))
    out = numbered.join(firsts, list(group_by)).withColumn(name, F.col("__grank") - F.col("__gfirst") + 1)
    if int_type:
        out = out.withColumn(name, F.col(name).cast("int"))
    return out.drop("__grank", "__gfirst")


def top_k(df: DataFrame, k: int, order_by: Sequence[Column], name: str = "rank") -> DataFrame:
    """The first ``k`` rows of a total order with their rank 1..k.

    Each partition keeps only its own best ``k`` (a bounded per-task heap), so only
    ``k`` rows per partition reach the final single-task step.
    """
    return (
        df.orderBy(*order_by).limit(k)
        .withColumn(name, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
    )
