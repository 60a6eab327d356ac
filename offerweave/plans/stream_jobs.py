"""Stream jobs over stored tables: each reads its table as a stream until all of it is processed.

A job starts with a fresh checkpoint, so it processes the whole table. To go on with files that
arrive later, call the functions of :mod:`offerweave.streaming.offer_streams` with a folder that
stays the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerweave.operators.keys import largest_key
from offerweave.plans.ingest_jobs import property_list
from offerweave.schemas import KEY_TABLE_SCHEMA, OFFER_TABLE_SCHEMA
from offerweave.sources.tables import read_table, run_dir
from offerweave.streaming import offer_streams


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` as a stream of the files that it has and gets."""
    schema = read_table(spark, tables_dir, name).schema
    # A stream takes a table that is a single file only by a pattern.
    return spark.readStream.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{{{name}}}.parquet")


def stream_ingest_offers_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer table of the nested-format lines, equal to that of a batch load."""
    out = run_dir(spark, "stream_ingest_offers_v1")
    labels, columns = property_list(spark, tables_dir)
    lines = table_stream(spark, tables_dir, "offer_lines")
    offer_streams.ingest_offer_stream(lines, out, labels, columns).awaitTermination()
    return offer_streams.read_batches(spark, f"{out}/offers", OFFER_TABLE_SCHEMA)


def stream_upsert_offer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored key table with the pairs that the lines add; known pairs keep their keys."""
    out = run_dir(spark, "stream_upsert_offer_keys")
    labels, columns = property_list(spark, tables_dir)
    known = read_table(spark, tables_dir, "offer_keys").select("key", "url", "node_id")
    lines = table_stream(spark, tables_dir, "offer_lines")
    offer_streams.ingest_offer_stream(
        lines, out, labels, columns, base_keys=known, key_base=largest_key(known)).awaitTermination()
    return known.unionByName(offer_streams.read_batches(spark, f"{out}/keys", KEY_TABLE_SCHEMA))


def stream_node_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node ids on two or more records, with the number of records."""
    out = run_dir(spark, "stream_node_audit")
    labels, _ = property_list(spark, tables_dir)
    offer_streams.node_count_stream(table_stream(spark, tables_dir, "offer_lines"), out, labels).awaitTermination()
    return offer_streams.current_node_counts(spark, out)


def stream_parse_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are not one JSON object, each once."""
    out = run_dir(spark, "stream_parse_quarantine")
    offer_streams.quarantine_stream(table_stream(spark, tables_dir, "offer_lines"), out).awaitTermination()
    return spark.read.schema("line_no bigint, file string, line string").parquet(f"{out}/quarantine")


def stream_probabilistic_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The uncertain name and price table once all offer rows have arrived."""
    out = run_dir(spark, "stream_probabilistic_merge")
    offer_streams.merge_stream(table_stream(spark, tables_dir, "loaded_offers"), out).awaitTermination()
    return spark.read.parquet(f"{out}/uncertain")
