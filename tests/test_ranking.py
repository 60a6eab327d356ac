"""Distributed numbering."""

from __future__ import annotations

from pyspark.sql import functions as F

from offerweave.operators.ranking import global_row_number


def test_numbers_of_many_rows_match_their_order(spark):
    n = 400_000
    rows = spark.range(n).select(
        F.xxhash64("id").alias("k"), F.col("id"), F.repeat(F.lit("x"), F.pmod(F.col("id"), F.lit(40)).cast("int")).alias("extra"))
    numbered = global_row_number(rows, ["k"], "rank")
    assert numbered.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()[:] == (n, n, 1, n)
    # Equal ranks and orders: each next rank has a larger key, seen through neighbours joined by rank.
    after = numbered.select((F.col("rank") - 1).alias("rank"), F.col("k").alias("next"))
    assert numbered.join(after, "rank").filter("next <= k").isEmpty()
