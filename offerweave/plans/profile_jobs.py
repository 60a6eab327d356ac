"""Audits and profiles of a loaded offer table and its key table.

All are aggregations whose groups are combined map-side before the shuffle, so a
hot cluster or a node id shared by many pages costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerweave.functions.prices import price_amount
from offerweave.functions.properties import WHITESPACE, has_padding
from offerweave.operators import quality as Q
from offerweave.operators.ranking import top_k
from offerweave.plans.ingest_jobs import property_list
from offerweave.schemas import OFFER_COLUMNS
from offerweave.sources.offers import classify_offer_lines
from offerweave.sources.products import loaded_records
from offerweave.sources.tables import read_table


def _offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loaded_offers")


def _keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "offer_keys")


def _joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.offers_with_nodes(_offers(spark, tables_dir).select("key", "cluster_id", "p_name", "p_price"),
                               _keys(spark, tables_dir))


def offers_with_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer rows with the url and node id of their key."""
    return _joined(spark, tables_dir).select("key", "url", "node_id", "cluster_id", "p_name", "p_price")


def node_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node ids on more than one offer row, most frequent first."""
    return Q.repeated_nodes(_joined(spark, tables_dir)).select("node_id", "count_cluster", "rank")


def url_style_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.url_style_nodes(_joined(spark, tables_dir))


def nodes_in_many_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.nodes_in_many_clusters(_joined(spark, tables_dir)).select("node_id", "clusters", "rows")


def loaded_offer_key_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of offer rows that the key table lacks, with their row counts."""
    per_key = _offers(spark, tables_dir).groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
    return per_key.join(_keys(spark, tables_dir).select("key"), "key", "left_anti")


def repeated_offer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer row values (all eighteen columns, null equal to null) occurring twice or more."""
    offers = _offers(spark, tables_dir).select(*OFFER_COLUMNS)
    return (
        offers.groupBy(*OFFER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2).select("key", "cluster_id", "p_name", "p_price", "copies")
    )


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster: rows, distinct keys, distinct names and prices, conflict flags."""
    offers = _offers(spark, tables_dir)
    stats = offers.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("offers"), F.count_distinct("key").alias("keys"),
        F.count_distinct("p_name").alias("names"), F.count_distinct("p_price").alias("prices"),
    )
    return stats.select("cluster_id", "offers", "keys", "names", "prices",
                        (F.col("names") >= 2).alias("name_conflict"), (F.col("prices") >= 2).alias("price_conflict"))


def attribute_conflict_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per property column: clusters with a value, clusters with two or more, and the share."""
    _, columns = property_list(spark, tables_dir)
    offers = _offers(spark, tables_dir)
    stacked = offers.select(
        "cluster_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("v")) for c in columns])).alias("e"),
    ).select("cluster_id", "e.column", "e.v").where(F.col("v").isNotNull()).distinct()
    per_cluster = stacked.groupBy("column", "cluster_id").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_cluster.groupBy("column").agg(
        F.count(F.lit(1)).alias("clusters_with_value"), F.count_if(F.col("n") >= 2).alias("clusters_in_conflict")
    )
    names = spark.createDataFrame([(c,) for c in columns], "column string")
    out = names.join(per_column, "column", "left").fillna(0, ["clusters_with_value", "clusters_in_conflict"])
    return out.select(
        "column", "clusters_with_value", "clusters_in_conflict",
        F.when(F.col("clusters_with_value") > 0,
               F.col("clusters_in_conflict") / F.col("clusters_with_value")).alias("conflict_share"),
    )


def property_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per property column: non-null, empty and padded rows, and the non-null share."""
    _, columns = property_list(spark, tables_dir)
    offers = _offers(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"nn{i}"), F.count_if(F.col(c) == "").alias(f"em{i}"),
                 F.count_if(has_padding(F.col(c))).alias(f"pd{i}")]
    wide = offers.agg(*aggs)
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"nn{i}").alias("non_null"), F.col(f"em{i}").alias("empty"),
                 F.col(f"pd{i}").alias("padded"), F.col("__rows").alias("rows"))
        for i, c in enumerate(columns)
    ])).alias("e")).select("e.*")
    return stacked.select("column", "non_null", "empty", "padded",
                          F.when(F.col("rows") > 0, F.col("non_null") / F.col("rows")).alias("fill_share"))


def _cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _offers(spark, tables_dir).groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))


def cluster_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many clusters have each size in rows."""
    return _cluster_sizes(spark, tables_dir).groupBy("size").agg(F.count(F.lit(1)).alias("clusters"))


def top_clusters_by_offers(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` largest clusters by rows, ties by cluster id."""
    sizes = _cluster_sizes(spark, tables_dir).withColumnRenamed("size", "offers")
    return top_k(sizes, k, [F.desc("offers"), F.asc("cluster_id")]).select("rank", "cluster_id", "offers")


def offers_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.offers_per_host(_keys(spark, tables_dir), _offers(spark, tables_dir))


def approx_distinct_values(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per cluster: exact rows and HyperLogLog++ estimates of distinct names and prices."""
    return _offers(spark, tables_dir).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("offers"),
        F.approx_count_distinct("p_name", rsd).alias("names_est"),
        F.approx_count_distinct("p_price", rsd).alias("prices_est"),
    )


QUANTILES = (0.5, 0.9, 0.99, 0.999, 1.0)


def approx_cluster_size_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of cluster size (rows); the 1.0 quantile is the exact maximum."""
    sizes = _cluster_sizes(spark, tables_dir)
    qs = [q for q in QUANTILES if q < 1.0]
    stats = sizes.agg(F.percentile_approx("size", qs, accuracy).alias("q"), F.max("size").alias("mx"))
    pairs = [F.struct(F.lit(q).alias("q"), F.col("q")[i].alias("size")) for i, q in enumerate(qs)]
    pairs.append(F.struct(F.lit(1.0).alias("q"), F.col("mx").alias("size")))
    return stats.select(F.explode(F.array(*pairs)).alias("e")).select(
        F.col("e.q").cast("double").alias("q"), F.col("e.size").cast("long").alias("size"))


def export_offers_jdbc(spark: SparkSession, tables_dir: str, url: str | None = None,
                       table: str = "offers", properties: dict[str, str] | None = None) -> DataFrame:
    """Replace a database table with the loaded offers in batches of 1,024; returns the rows read back.

    Without ``url`` the rows go to an embedded Derby database in the shared folder.
    """
    from offerweave.sources.sinks import read_jdbc, write_jdbc
    from offerweave.sources.tables import job_dir
    if url is None:
        url = f"jdbc:derby:{job_dir(spark, 'export_offers_jdbc', None, tables_dir)}/derby;create=true"
    offers = _offers(spark, tables_dir).select(*OFFER_COLUMNS)
    write_jdbc(offers, url, table, properties)
    return read_jdbc(spark, url, table, properties, column="key")


def quarantine_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that the two corpus loads set aside, with all its reasons in order."""
    labels, _ = property_list(spark, tables_dir)
    offers = classify_offer_lines(read_table(spark, tables_dir, "offer_lines"), labels).where(~F.col("is_record"))
    products = loaded_records(read_table(spark, tables_dir, "product_lines"), columns=()).where(~F.col("is_loaded"))
    reasons = F.array_sort(F.array_distinct("reasons")).alias("reasons")
    return offers.select(F.lit("offer_lines").alias("corpus"), "line_no", reasons).unionByName(
        products.select(F.lit("product_lines").alias("corpus"), "line_no", reasons))


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines per corpus and reason."""
    return quarantine_lines(spark, tables_dir).select("corpus", F.explode("reasons").alias("reason")).groupBy(
        "corpus", "reason").agg(F.count(F.lit(1)).alias("lines"))


def price_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster and currency: offers with an amount, lowest and highest amount, cheapest page.

    Only the cheapest offers are joined to their pages.
    """
    group = ["cluster_id", "currency"]
    currency = F.upper(F.btrim(F.coalesce("p_pricecurrency", F.lit("")), F.lit(WHITESPACE)))
    priced = read_table(spark, tables_dir, "loaded_offers").select(
        "key", "cluster_id", currency.alias("currency"), price_amount(F.col("p_price")).alias("amount")).where("amount IS NOT NULL")
    spans = priced.groupBy(*group).agg(
        F.count(F.lit(1)).alias("offers"), F.min("amount").alias("min_price"), F.max("amount").alias("max_price"))
    cheapest = priced.join(spans.select(*group, F.col("min_price").alias("amount")), [*group, "amount"]).select(*group, "key").distinct()
    pages = cheapest.join(read_table(spark, tables_dir, "offer_keys").select("key", "url"), "key").groupBy(*group).agg(
        F.min("url").alias("cheapest_url"))
    return spans.join(pages, group, "left").withColumn("currency", F.nullif("currency", F.lit("")))
