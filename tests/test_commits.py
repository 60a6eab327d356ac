"""Loads in commits: stopped anywhere, continued, and given the same batch twice."""

from __future__ import annotations

import pytest
from oracle import rows_of
from pyspark.sql import functions as F

from offerweave.plans.restart import append_once, commits, committed, continue_load
from offerweave.schemas import OFFER_PROPERTIES, PROPERTY_COLUMNS
from offerweave.sources.sinks import read_jdbc, write_jdbc

NAMES = (list(OFFER_PROPERTIES), list(PROPERTY_COLUMNS))


@pytest.fixture(scope="module")
def lines(spark):
    # Made-up corpus lines: every third repeats a page, every tenth is broken.
    line = F.format_string('{"url":"http://a.test/%d","nodeID":"_:n","cluster_id":1,"identifiers":[],"schema.org_properties":[]}', F.col("id") % 33)
    line = F.when(F.col("id") % 10 == 0, "{broken").otherwise(line)
    return spark.range(1, 101).select(F.col("id").alias("line_no"), F.lit("f").alias("file"), line.alias("line"))


def test_continued_load_equals_one_load(spark, lines, tmp_path):
    want = rows_of(continue_load(spark, lines, f"{tmp_path}/whole", *NAMES, parts=1))
    out = f"{tmp_path}/parts"
    assert continue_load(spark, lines, out, *NAMES, upto=0).count() == 0
    continue_load(spark, lines, out, *NAMES, upto=37, parts=1)
    # A stopped commit leaves rows that the log does not name; they are written again.
    spark.createDataFrame([(5, 5, None)], "key long, cluster_id long, prop string").write.parquet(f"{out}/offers/commit=after-37")
    assert committed(spark, out, "offers").count() == 34
    for _ in range(2):  # the second finds nothing left to do
        assert rows_of(continue_load(spark, lines, out, *NAMES)) == want
    for table in ("keys", "quarantine"):
        assert rows_of(committed(spark, out, table)) == rows_of(committed(spark, f"{tmp_path}/whole", table))


def test_batch_is_appended_once(spark, lines, tmp_path):
    keys = spark.createDataFrame([(7, "http://a.test/1", "_:n"), (9, "http://a.test/1", "_:n")], "key long, url string, node_id string")
    first, second = lines.where("line_no <= 50"), lines.where("line_no > 50")
    for batch, rows in ((first, 45), (first, 45), (second, 90), (first.repartition(3), 90)):
        added = append_once(spark, batch, str(tmp_path), *NAMES, keys)
        assert added.count() == rows
    assert len(commits(spark, str(tmp_path))) == 2
    assert added.where("key = 7").count() == 3 and added.where("key = 9").count() == 0
    assert added.agg(F.min("key"), F.max("key")).first()[:] == (7, 9 + 43 + 63)


def test_database_rows_in_small_transactions(spark, tmp_path):
    url = f"jdbc:derby:{tmp_path}/offers;create=true"
    rows = spark.range(70).select((F.col("id") % 60).alias("key"), F.when(F.col("id") % 2 == 0, " É ").alias("text"))
    write_jdbc(rows.limit(5), url, "offers")
    write_jdbc(rows, url, "offers", batch_size=16)
    assert rows_of(read_jdbc(spark, url, "offers", column="key")) == rows_of(rows)
