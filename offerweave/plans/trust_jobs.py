"""Jobs that weigh, search and draw from the conflicting values of product clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerweave.functions.prices import price_amount
from offerweave.functions.properties import url_host
from offerweave.operators import merge as M
from offerweave.schemas import MERGE_PREFIXES
from offerweave.sources.tables import discard, read_table, stored


def value_trust(claims: DataFrame, rounds: int = 10) -> DataFrame:
    """Per value of each question: ``hosts`` that claim it and its probability ``prob``.

    ``claims`` has one row per ``host, attr, cluster_id, value``; attribute and cluster make the question. A
    value is as likely as its hosts are trusted, and a host is trusted as far as its values are
    likely, next to the best value of the same question. Both are worked out in turns, starting
    from equal trust. Each turn is stored, and sums before every shuffle keep large clusters small.
    """
    question = ["attr", "cluster_id"]
    values = claims.groupBy(*question, "value").agg(F.count("*").alias("hosts"))
    disputed = values.groupBy(*question).count().filter("count >= 2").drop("count")
    claims = stored(claims.join(disputed, question), "claims")
    trust = stored(claims.groupBy("host").agg(F.count("*").alias("claims"), F.lit(1.0).alias("trust")), "trust")
    for turn in range(rounds):
        support = claims.join(trust, "host").groupBy(*question, "value").agg(F.count("*").alias("hosts"), F.sum("trust").alias("support"))
        support = stored(support, "support")
        best = support.groupBy(*question).agg(F.sum("support").alias("all"), F.max("support").alias("best"))
        if turn == rounds - 1:
            break
        likely = support.join(best, question).select(*question, "value", (F.col("support") / F.col("best")).alias("share"))
        before, trust = trust, stored(claims.join(likely, [*question, "value"]).groupBy("host").agg(
            F.count("*").alias("claims"), ((1 + F.sum("share")) / (1 + F.count("*"))).alias("trust")), "trust")
        discard(before, support)
    return support.join(best, question).select(*question, "value", "hosts", (F.col("support") / F.col("all")).alias("prob"))


def trusted_value_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities of conflicting names and prices by how far their hosts agree with others."""
    keys = read_table(spark, tables_dir, "offer_keys").select("key", url_host(F.col("url")).alias("host")).filter("host IS NOT NULL")
    offers = read_table(spark, tables_dir, "loaded_offers").join(keys, "key")
    given = F.explode(F.array(*[F.struct(F.lit(a).alias("attr"), F.col(a).alias("value")) for a in MERGE_PREFIXES]))
    claims = offers.select("host", "cluster_id", given.alias("c")).select("host", "c.attr", "cluster_id", "c.value")
    return value_trust(claims.filter("value IS NOT NULL").distinct())


def uncertain_offer_search(spark: SparkSession, tables_dir: str, word: str = "portable", limit: float = 50) -> DataFrame:
    """Clusters whose product may have ``word`` in its name and cost at most ``limit``, with that probability.

    Names and prices are independent, so the shares of matching values are multiplied and the
    combinations never built.
    """
    offers = read_table(spark, tables_dir, "loaded_offers")
    conditions = {"p_name": F.contains(F.lower("value"), F.lit(word.lower())), "p_price": price_amount(F.col("value")) <= limit}
    shares = [
        M.distinct_values(offers, attr).groupBy("cluster_id").agg((F.count_if(matches) / F.count("*")).alias(attr)).filter(F.col(attr) > 0)
        for attr, matches in conditions.items()]
    return shares[0].join(shares[1], "cluster_id").select("cluster_id", (F.col("p_name") * F.col("p_price")).alias("prob"))


def sample_possible_worlds(spark: SparkSession, tables_dir: str, worlds: int = 10, seed: int = 1) -> DataFrame:
    """One name and price for every cluster in each of ``worlds`` possible catalogues.

    The draw is a hash of seed, world, attribute and cluster, so it does not depend on how rows
    are stored, and picks one of the cluster's values in ascending order.
    """
    offers = read_table(spark, tables_dir, "loaded_offers")
    drawn = None
    for attr in MERGE_PREFIXES:
        values = stored(M.number_values(M.distinct_values(offers, attr)), attr)
        clusters = values.groupBy("cluster_id").agg(F.count("*").alias("n"), F.min("value_key").alias("first"))
        draw = F.pmod(F.xxhash64(F.lit(seed), "world", F.lit(attr), "cluster_id"), F.col("n"))
        wanted = clusters.withColumn("world", F.explode(F.sequence(F.lit(1), F.lit(worlds)))).select("world", (F.col("first") + draw).alias("value_key"))
        part = wanted.join(values, "value_key").select("world", "cluster_id", F.col("value").alias(attr))
        drawn = part if drawn is None else drawn.join(part, ["world", "cluster_id"], "full")
    return drawn
