"""Loads in commits: they can stop anywhere and go on, and no batch is added twice.

A commit takes some lines and writes their keys, offers and quarantined lines into folders of its own
(``commit=<name>``) of three tables. Then a row with its name and last line goes into a log, and readers
take only commits that the log names. A commit that stopped half-way has no such row and is written again
with overwrite, so nothing is lost and nothing comes twice. Earlier rows are never copied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerweave.operators import keys as K
from offerweave.plans.ingest_jobs import offers_from_staged, stage_offer_lines
from offerweave.schemas import KEY_TABLE_SCHEMA, OFFER_TABLE_SCHEMA, QUARANTINE_SCHEMA
from offerweave.sources.sinks import read_or_empty, replace_table

TABLES = {"keys": KEY_TABLE_SCHEMA, "offers": OFFER_TABLE_SCHEMA, "quarantine": QUARANTINE_SCHEMA}


def commits(spark: SparkSession, out: str) -> dict[str, int]:
    """Last line of each logged commit, by name; one small row for each."""
    return {r["name"]: r["last_line_no"] for r in read_or_empty(spark, f"{out}/_log", "name string, last_line_no bigint").collect()}


def committed(spark: SparkSession, out: str, table: str) -> DataFrame:
    """The rows of ``keys``, ``offers`` or ``quarantine`` from all logged commits."""
    paths = [f"{out}/{table}/commit={name}" for name in commits(spark, out)]
    return spark.read.schema(TABLES[table]).parquet(*paths) if paths else spark.createDataFrame([], TABLES[table])


def commit_lines(spark: SparkSession, lines: DataFrame, out: str, name: str, labels: Sequence[str], columns: Sequence[str],
                 base_keys: DataFrame | None = None, offset: int = 0) -> None:
    """Load ``lines`` as the commit ``name``. Pairs known from ``base_keys`` or earlier commits keep their
    keys, new ones get ``offset`` plus their first line."""
    staged = replace_table(stage_offer_lines(lines, labels, columns), f"{out}/_staged")
    records = staged.where("is_record")
    known = committed(spark, out, "keys")
    if base_keys is not None:
        known = known.unionByName(base_keys.select("key", *K.PAIR))
    new = replace_table(K.new_pairs_only(known, records, offset), f"{out}/keys/commit={name}")
    # A pair that the key table holds twice keeps its first key.
    keys = known.unionByName(new).groupBy(*K.PAIR).agg(F.min("key").alias("key"))
    replace_table(offers_from_staged(staged.where("is_record"), keys, columns), f"{out}/offers/commit={name}")
    replace_table(staged.where("NOT is_record").select("line_no", "file", "line", "reason"), f"{out}/quarantine/commit={name}")
    log = staged.agg(F.lit(name).alias("name"), F.max("line_no").alias("last_line_no"))
    log.coalesce(1).write.mode("append").parquet(f"{out}/_log")


def continue_load(spark: SparkSession, lines: DataFrame, out: str, labels: Sequence[str], columns: Sequence[str],
                  upto: int | None = None, parts: int = 2) -> DataFrame:
    """Load the lines after the last committed one, or those of them up to line ``upto``; returns the offer table.

    They are committed in about ``parts`` ranges of line numbers, in order, so that a pair's key is its
    first line whatever the ranges are. A range is named after the line that it follows.
    """
    last = max((n for n in commits(spark, out).values() if n is not None), default=None)
    rest = lines if last is None else lines.where(F.col("line_no") > last)
    rest = rest if upto is None else rest.where(F.col("line_no") <= upto)
    ends = rest.agg(F.percentile_approx("line_no", [(i + 1) / parts for i in range(parts)], 10_000)).first()[0] or []
    for end in sorted(set(ends)):
        part = rest.where(F.col("line_no") <= end)
        part = part if last is None else part.where(F.col("line_no") > last)
        commit_lines(spark, part, out, "first" if last is None else f"after-{last}", labels, columns)
        last = end
    return committed(spark, out, "offers")


def append_once(spark: SparkSession, lines: DataFrame, out: str, labels: Sequence[str], columns: Sequence[str],
                base_keys: DataFrame) -> DataFrame:
    """Add a batch of lines to what ``out`` holds, unless a batch with the same lines is there; returns the offers of all batches.

    ``base_keys`` is the key table of the offers loaded before the first batch.
    """
    n, total = lines.agg(F.count("*"), F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)"))).first()
    name = f"batch-{n}-{total or 0}"
    if n and name not in commits(spark, out):
        largest = max(K.largest_key(base_keys), K.largest_key(committed(spark, out, "keys")))
        commit_lines(spark, lines, out, name, labels, columns, base_keys, largest)
    return committed(spark, out, "offers")
