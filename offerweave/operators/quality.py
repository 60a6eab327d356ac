"""Integrity checks and audits that return the offending rows.

Each check is an aggregation or anti join; the result is empty when the data
is clean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerweave.functions.properties import url_host
from offerweave.operators.ranking import global_row_number


def check_unique(df: DataFrame, key_cols: Sequence[str], count_name: str = "count") -> DataFrame:
    """Key values occurring on more than one row, with their count."""
    return df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def check_foreign_key(child: DataFrame, parent: DataFrame, on: Sequence[str] | dict[str, str]) -> DataFrame:
    """Child rows whose key has no parent row."""
    if isinstance(on, dict):
        cond = [child[c] == parent[p] for c, p in on.items()]
        return child.join(parent, cond, "left_anti")
    return child.join(parent.select(*on).distinct(), list(on), "left_anti")


def offers_with_nodes(offers: DataFrame, keys: DataFrame) -> DataFrame:
    """Offer rows with the url and node id of their key; unknown keys drop out."""
    return offers.join(keys.select("key", "url", "node_id"), "key", "inner")


def repeated_nodes(joined: DataFrame) -> DataFrame:
    """Node ids on more than one row with a cluster id, counting rows (not clusters),
    ranked by count descending then node id."""
    counts = (
        joined.groupBy("node_id").agg(F.count("cluster_id").alias("count_cluster"))
        .where(F.col("count_cluster") > 1)
    )
    return global_row_number(counts, [F.desc("count_cluster"), F.asc("node_id")], "rank").withColumn(
        "rank", F.col("rank").cast("int")
    )


def url_style_nodes(joined: DataFrame) -> DataFrame:
    """Node ids that are urls in angle brackets, with their row counts."""
    return (
        joined.where(F.col("node_id").startswith("<http://") | F.col("node_id").startswith("<https://"))
        .groupBy("node_id").agg(F.count(F.lit(1)).alias("offers"))
    )


def nodes_in_many_clusters(joined: DataFrame) -> DataFrame:
    """Node ids whose rows carry two or more distinct cluster ids.

    Distinct (node, cluster) pairs are combined map-side before counting, so a
    node shared by many pages does not move all its rows into one task.
    """
    per_pair = joined.groupBy("node_id", "cluster_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_pair.groupBy("node_id")
        .agg(F.count("cluster_id").alias("clusters"), F.sum("n").alias("rows"))
        .where(F.col("clusters") >= 2)
    )


def offers_per_host(keys: DataFrame, offers: DataFrame) -> DataFrame:
    """Per lower-case url host: key pairs, offer rows, distinct clusters."""
    hosted = keys.select("key", url_host(F.col("url")).alias("host"))
    pairs = hosted.groupBy("host").agg(F.count(F.lit(1)).alias("pairs"))
    rows = offers.select("key", "cluster_id").join(hosted, "key")
    per_cluster = rows.groupBy("host", "cluster_id").agg(F.count(F.lit(1)).alias("n"))
    stats = per_cluster.groupBy("host").agg(F.sum("n").alias("offers"), F.count("cluster_id").alias("clusters"))
    return (
        pairs.join(stats, pairs["host"].eqNullSafe(stats["host"]), "left")
        .select(pairs["host"], "pairs", F.coalesce("offers", F.lit(0)).cast("long").alias("offers"),
                F.coalesce("clusters", F.lit(0)).cast("long").alias("clusters"))
    )

