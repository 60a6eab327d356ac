"""Jobs that tell products apart, or find them again, by their names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerweave.functions.prices import price_amount
from offerweave.functions.properties import WHITESPACE
from offerweave.operators import names as N
from offerweave.operators.components import components
from offerweave.operators.identifiers import explode_identifiers
from offerweave.operators.ranking import global_row_number
from offerweave.plans.ingest_jobs import property_list
from offerweave.sources import offers as O
from offerweave.sources.products import loaded_records
from offerweave.sources.tables import read_table, stored


def match_new_offers(spark: SparkSession, tables_dir: str, percent: int = 60) -> DataFrame:
    """The product cluster of each offer in the corpus, judged by its name alone.

    An offer gets the cluster of the loaded name that shares most words with its own, if that is at
    least ``percent`` in a hundred of the words of both.
    """
    labels, columns = property_list(spark, tables_dir)
    lines = O.classify_offer_lines(read_table(spark, tables_dir, "offer_lines"), labels)
    usable = lines.where(F.size(F.array_remove("reasons", O.REASON_CLUSTER)) == 0)
    names = dict(zip(columns, O.property_columns(labels, columns)))
    offers = stored(usable.select("line_no", N.name_words(names["p_name"]).alias("words")), "new_names")
    known = read_table(spark, tables_dir, "loaded_offers").select("cluster_id", N.name_words(F.col("p_name")).alias("words"))
    best = N.most_alike(offers.where(F.size("words") > 0), known.where(F.size("words") > 0), percent)
    return offers.join(best, "words", "left").select("line_no", "cluster_id", "score")


def split_mixed_clusters(spark: SparkSession, tables_dir: str, percent: int = 75) -> DataFrame:
    """The names of each cluster in groups that share words, one group for each product."""
    names = read_table(spark, tables_dir, "loaded_offers").select("cluster_id", "p_name").distinct().withColumn("words", N.name_words(F.col("p_name")))
    names = stored(names.where(F.size("words") > 0), "names")
    sets = stored(global_row_number(names.groupBy("cluster_id", "words").agg(F.min("p_name").alias("first")), ["cluster_id", "first"], "id"), "name_words")
    groups = components(N.linked_names(sets, percent))
    named = sets.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    # Ids follow the names of a cluster in order, so a group's smallest id has its first name.
    first = sets.select(F.col("id").alias("component"), F.col("first").alias("group_name"))
    count = named.groupBy("cluster_id").agg(F.count_distinct("component").alias("groups"))
    return names.join(named.join(first, "component").join(count, "cluster_id"), ["cluster_id", "words"]).select(
        "cluster_id", "p_name", "group_name", "groups")


def product_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One entry per product cluster of both corpora, with the values that most of its sources give."""
    offers = read_table(spark, tables_dir, "loaded_offers")
    products = stored(loaded_records(read_table(spark, tables_dir, "product_lines")).where("is_loaded").select(
        "id", "cluster_id", "title", "brand", "category", "price", "identifiers"), "products")

    def given(source: str, key: str, **columns: str):
        text = {field: F.btrim(F.col(column), F.lit(WHITESPACE)) for field, column in columns.items()}
        text["price"] = price_amount(F.col(columns["price"])).cast("string")
        return F.explode(F.array(*[F.struct(F.lit(f).alias("field"), c.alias("value")) for f, c in text.items()])), F.struct(
            F.lit(source).alias("of"), F.col(key).alias("id"))

    sides = []
    for table, (each, source) in (
            (offers, given("offer", "key", title="p_name", brand="p_brand", price="p_price", sku="p_sku", productid="p_productid")),
            (products, given("product", "id", title="title", brand="brand", category="category", price="price"))):
        sides.append(table.select("cluster_id", source.alias("source"), each.alias("v")).select("cluster_id", "source", "v.field", "v.value"))
    votes = sides[0].unionByName(sides[1]).where("value != ''").distinct().groupBy("cluster_id", "field", "value").agg(F.count("*").alias("n"))
    votes = stored(votes, "votes")
    # Most sources first, then the lowest amount or the first text.
    order = F.struct((-F.col("n")).alias("n"), F.when(F.col("field") == "price", F.col("value").cast("double")).alias("amount"), "value")
    best = votes.where("field NOT IN ('sku', 'productid')").groupBy("cluster_id").pivot("field", ["title", "brand", "category", "price"]).agg(
        F.min(order)["value"]).withColumn("price", F.col("price").cast("double"))
    listed = explode_identifiers(products).join(products.select(F.col("id").alias("prod_id"), "cluster_id"), "prod_id").select(
        "cluster_id", F.btrim("id_val", F.lit(WHITESPACE)).alias("value")).where("value != ''")
    ids = votes.where("field IN ('sku', 'productid')").select("cluster_id", "value").unionByName(listed).distinct().groupBy("cluster_id").agg(
        F.sort_array(F.collect_list("value")).alias("identifiers"))
    sizes = offers.select("cluster_id", "key", F.lit(None).cast("long").alias("id")).unionByName(
        products.select("cluster_id", F.lit(None).cast("long").alias("key"), "id")).distinct().groupBy("cluster_id").agg(
        F.count("key").alias("offers"), F.count("id").alias("products"))
    return sizes.join(best, "cluster_id", "left").join(ids, "cluster_id", "left").select(
        "cluster_id", "title", "brand", "category", "price", F.coalesce("identifiers", F.array().cast("array<string>")).alias("identifiers"),
        "offers", "products")
