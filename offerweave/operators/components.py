"""Connected components of a graph that no machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerweave.sources.tables import discard, stored


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` for the ends of ``edges`` (``a, b``): the smallest id that each can reach.

    Alternates two steps that link all neighbours of a vertex to the smallest, until nothing
    changes; each round is stored. A vertex with very many neighbours is a sum before the shuffle
    and a join after it.
    """
    edges = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.col("a").alias("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        before, edges = edges, stored(small.select("e.*").filter("a != b").distinct(), "edges")
        discard(before)
    out = edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "id")
    return out.unionByName(out.select(F.col("component").alias("id"), "component").distinct())
