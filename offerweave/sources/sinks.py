"""Writing tables: replace, append, publish as a snapshot, and load into a database."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerweave.operators.ranking import global_row_number
from offerweave.sources.tables import scratch_removed, stored

JDBC_BATCH_SIZE = 1024
SLOTS = 3  # versions of a snapshot on disk


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet, replacing what was there, and read it back.

    Reading back cuts the lineage: later steps start from the stored files
    instead of recomputing the plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty table of ``schema`` when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # the path does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _versions(spark: SparkSession, base: str) -> dict[int, int]:
    """Version number held by each slot below ``base``."""
    rows = read_or_empty(spark, f"{base}/_versions", "version bigint, slot int").collect()
    return {row["slot"]: row["version"] for row in rows}


@contextmanager
def next_version(spark: SparkSession, base: str) -> Iterator[str]:
    """A folder for the next version of what ``base`` holds; it becomes the newest when the block ends.

    Versions take ``SLOTS`` folders in turn, so disk use stays flat and a reader can go on with the
    version that it opened while the next ones are written. A version that fails half-way is never
    seen: its folder is the one with the oldest version, which the log still names.
    """
    held = _versions(spark, base)
    slot = min(range(SLOTS), key=lambda s: held.get(s, -1))
    yield f"{base}/slot={slot}"
    row = spark.createDataFrame([(max(held.values(), default=0) + 1,)], "version bigint")
    row.coalesce(1).write.mode("overwrite").parquet(f"{base}/_versions/slot={slot}")


def newest_version(spark: SparkSession, base: str) -> str | None:
    """The folder of the newest complete version below ``base``, None before the first."""
    held = _versions(spark, base)
    return f"{base}/slot={max(held, key=held.get)}" if held else None


def publish_snapshot(df: DataFrame, base: str, name: str) -> DataFrame:
    """Store ``df`` as the newest snapshot under ``base`` and point the view ``name`` at it.

    Readers see the old rows or the new ones, never a mix.
    """
    with next_version(df.sparkSession, base) as folder:
        df.write.mode("overwrite").parquet(folder)
    return read_snapshot(df.sparkSession, base, name)


def read_snapshot(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The newest published snapshot under ``base``, registered as the view ``name``."""
    folder = newest_version(spark, base)
    if folder is None:
        raise ValueError(f"no snapshot under {base}")
    spark.read.parquet(folder).createOrReplaceTempView(name)
    return spark.table(name)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_size: int = JDBC_BATCH_SIZE) -> None:
    """Replace ``table`` in a relational database with the rows of ``df``, ``batch_size`` in each transaction.

    Spark commits once for each partition, so the rows are numbered and dealt into partitions of
    ``batch_size`` rows. The table is dropped and created first; a rerun replaces earlier contents.
    """
    with scratch_removed(df.sparkSession):
        numbered = stored(global_row_number(df, df.columns[:1], "__row"), "numbered")
        batches = -(-numbered.count() // batch_size) or 1
        part = F.floor((F.col("__row") - 1) / batch_size).cast("int")
        numbered.repartitionById(batches, part).drop("__row").write.jdbc(
            url, table, "overwrite", {"isolationLevel": "READ_COMMITTED", "batchsize": str(batch_size)} | (properties or {}))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              column: str | None = None) -> DataFrame:
    """Read a database table; with a whole-number ``column`` in as many ranges of it as Spark has cores."""
    whole = spark.read.jdbc(url, table, properties=properties)
    if column is None or (span := whole.agg(F.min(column), F.max(column)).first())[0] is None:
        return whole
    return spark.read.jdbc(url, table, column=column, lowerBound=span[0], upperBound=span[1] + 1,
                           numPartitions=spark.sparkContext.defaultParallelism, properties=properties)
