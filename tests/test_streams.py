"""Streams end equal to batch jobs, also if they stop and go on whenever new files arrive."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from offerweave.plans import ingest_jobs, merge_jobs, stream_jobs
from offerweave.schemas import KEY_TABLE_SCHEMA, OFFER_TABLE_SCHEMA
from offerweave.sources.tables import read_table
from offerweave.streaming import offer_streams


def bag(df):
    return Counter(tuple(r) for r in df.select(*sorted(df.columns)).collect())


@pytest.fixture(scope="module")
def arrivals(spark, sf001, tmp_path_factory):
    """Calls ``start`` after each third of a table has arrived in a folder of files."""

    def deliver(name, part, start):
        folder = str(tmp_path_factory.mktemp(name))
        rows = read_table(spark, sf001, name).withColumn("part", part)
        for i in range(3):
            rows.filter(F.col("part") == i).drop("part").repartition(3).write.mode("append").parquet(f"{folder}/{name}.parquet")
            start(stream_jobs.table_stream(spark, folder, name), f"{folder}/out").awaitTermination()
        return f"{folder}/out"

    return deliver


def test_load_goes_on_with_new_lines(spark, sf001, arrivals):
    labels, columns = ingest_jobs.property_list(spark, sf001)
    lines = read_table(spark, sf001, "offer_lines")
    third = (lines.agg(F.max("line_no")).first()[0] + 3) // 3
    out = arrivals("offer_lines", F.floor(F.col("line_no") / third),
                   lambda stream, out: offer_streams.ingest_offer_stream(stream, out, labels, columns))
    offers = offer_streams.read_batches(spark, f"{out}/offers", OFFER_TABLE_SCHEMA)
    assert bag(offers) == bag(ingest_jobs.ingest_offers_v1(spark, sf001))
    assert bag(offer_streams.read_batches(spark, f"{out}/keys", KEY_TABLE_SCHEMA)) == bag(ingest_jobs.build_key_table(spark, sf001))
    assert spark.read.parquet(f"{out}/offers").select("batch").distinct().count() == 3


def test_merge_takes_rows_in_any_order(spark, sf001, arrivals):
    out = arrivals("loaded_offers", F.pmod(F.xxhash64("key", "p_name"), F.lit(3)), offer_streams.merge_stream)
    assert bag(spark.read.parquet(f"{out}/uncertain")) == bag(merge_jobs.probabilistic_merge(spark, sf001))


def test_streamed_tables_equal_batch_jobs(spark, sf001):
    assert bag(stream_jobs.stream_upsert_offer_keys(spark, sf001)) == bag(ingest_jobs.upsert_offer_keys(spark, sf001))
    assert bag(stream_jobs.stream_parse_quarantine(spark, sf001)) == bag(ingest_jobs.corpus_parse_check(spark, sf001))
    records = Counter(r["node_id"] for r in ingest_jobs.project_offers_v1(spark, sf001).collect())
    assert bag(stream_jobs.stream_node_audit(spark, sf001)) == Counter({(n, node): 1 for node, n in records.items() if n > 1})
