"""Jobs over the flat-format product corpus (the ``product_lines`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerweave.operators import identifiers as ID
from offerweave.operators.components import components
from offerweave.plans.ingest_jobs import first_lines, line_cutoff
from offerweave.sources import products as P
from offerweave.sources.corpus import read_corpus
from offerweave.sources.sinks import replace_table
from offerweave.sources.tables import job_dir, read_table, scratch_removed

PRODUCT_MERGE_PREFIXES: dict[str, str] = {"title": "pt", "brand": "pb", "price": "pp"}


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_lines")


def ingest_products(spark: SparkSession, lines: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Load product lines into ``out_dir``: products, identifiers and quarantine (overwrite)."""
    with scratch_removed(spark):
        staged = replace_table(
            P.loaded_records(lines).select(
                "line_no", "file", "is_loaded", "is_valid", "reasons", "id", "cluster_id", *P.TEXT_FIELDS,
                "key_value_pairs", "identifiers", F.when(~F.col("is_loaded"), F.col("line")).alias("line"),
            ),
            f"{out_dir}/_staged",
        )
    loaded = staged.where("is_loaded")
    products = replace_table(P.product_rows(loaded), f"{out_dir}/products")
    identifiers = replace_table(ID.explode_identifiers(loaded), f"{out_dir}/identifiers")
    reason = F.array_join("reasons", ";")
    quarantine = replace_table(
        staged.where(~F.col("is_loaded")).select("line_no", "file", "line", reason.alias("reason")),
        f"{out_dir}/quarantine",
    )
    report = replace_table(
        staged.agg(
            F.count(F.lit(1)).alias("lines_read"),
            F.count_if("is_loaded").alias("records_loaded"),
            F.count_if(~F.col("is_loaded")).alias("lines_quarantined"),
        ),
        f"{out_dir}/report",
    )
    return {"staged": staged, "products": products, "identifiers": identifiers, "quarantine": quarantine,
            "report": report}


def ingest_product_files(spark: SparkSession, paths: str | list[str], output_dir: str | None = None,
                         limit: int | None = None) -> DataFrame:
    """Load plain or gzip JSON-lines files of products; returns the stored product table.

    Lines count from 1 over all files in path order. Identifiers, quarantined lines and a
    report of line counts are stored beside the products; a rerun replaces them all.
    """
    out = job_dir(spark, "ingest_product_files", output_dir, str(paths))
    return ingest_products(spark, first_lines(read_corpus(spark, paths), limit), out)["products"]


def ingest_products_v2(spark: SparkSession, tables_dir: str, limit: int | None = None,
                       output_dir: str | None = None) -> DataFrame:
    """Load the product corpus, or its first ``limit`` lines; returns the stored product table."""
    out = ingest_products(spark, first_lines(_lines(spark, tables_dir), limit), job_dir(spark, "ingest_products_v2", output_dir, tables_dir))
    return out["products"]


def _loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.loaded_records(_lines(spark, tables_dir)).where("is_loaded")


def read_products_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.read_products_v2(_lines(spark, tables_dir))


def check_required_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object lines with missing fields or bad ids or identifier lists, per line and reason."""
    p = P.parse_product_lines(_lines(spark, tables_dir)).where("is_object")
    return p.select("line_no", F.explode(P.product_problems()).alias("reason"))


def product_corpus_parse_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    from offerweave.plans.ingest_jobs import corpus_parse_check
    return corpus_parse_check(spark, tables_dir, "product_lines")


def duplicate_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids on two or more object lines, with line count, first line and distinct texts."""
    p = P.parse_product_lines(_lines(spark, tables_dir)).where(F.col("is_object") & F.col("id").isNotNull())
    per_text = p.groupBy("id", "line").agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first"))
    return per_text.groupBy("id").agg(
        F.sum("n").alias("lines"), F.min("first").alias("first_line_no"), F.count(F.lit(1)).alias("distinct_texts")
    ).where(F.col("lines") >= 2)


def explode_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ID.explode_identifiers(_loaded(spark, tables_dir))


def duplicate_identifier_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifier items listed two or more times by one loaded record."""
    items = ID.identifier_items(_loaded(spark, tables_dir))
    return items.groupBy("prod_id", "id_type", "id_val").agg(F.count(F.lit(1)).alias("occurrences")) \
        .where(F.col("occurrences") >= 2)


def orphan_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifier rows of object lines with a valid id and list whose product was not loaded."""
    c = P.loaded_records(_lines(spark, tables_dir))
    candidates = c.where(F.col("is_object") & F.col("id").isNotNull() & F.col("ids_ok"))
    loaded_ids = c.where("is_loaded").select(F.col("id").alias("prod_id"))
    return ID.explode_identifiers(candidates).join(loaded_ids, "prod_id", "left_anti")


def product_load_report(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """Lines read, capped, loaded, quarantined, and identifier rows of a capped load."""
    lines = _lines(spark, tables_dir)
    cutoff = line_cutoff(lines, n)
    capped = lines if cutoff is None else lines.where(F.col("line_no") <= F.lit(cutoff))
    c = P.loaded_records(capped)
    counts = c.agg(
        F.count(F.lit(1)).alias("lines_capped"), F.count_if("is_loaded").alias("records_loaded"),
        F.count_if(~F.col("is_loaded")).alias("lines_quarantined"),
    ).first()
    ids = ID.explode_identifiers(c.where("is_loaded")).count()
    total = lines.count()
    return spark.createDataFrame(
        [(total, counts["lines_capped"], counts["records_loaded"], counts["lines_quarantined"], ids)],
        "lines_read bigint, lines_capped bigint, records_loaded bigint, lines_quarantined bigint, identifier_rows bigint",
    )


def first_product_records(spark: SparkSession, tables_dir: str, n: int = 50_000) -> DataFrame:
    return first_lines(_lines(spark, tables_dir), n)


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category (null its own group): products, clusters, with price, with brand."""
    products = P.product_rows(_loaded(spark, tables_dir))
    per_cluster = products.groupBy("category", "cluster_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("price").alias("wp"), F.count("brand").alias("wb")
    )
    return per_cluster.groupBy("category").agg(
        F.sum("n").alias("products"), F.count(F.lit(1)).alias("clusters"),
        F.sum("wp").alias("with_price"), F.sum("wb").alias("with_brand"),
    )


def identifier_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per identifier type: rows, distinct values, distinct products, empty values."""
    ids = ID.explode_identifiers(_loaded(spark, tables_dir))
    return ids.groupBy("id_type").agg(
        F.count(F.lit(1)).alias("identifier_rows"), F.count_distinct("id_val").alias("distinct_values"),
        F.count_distinct("prod_id").alias("products"), F.count_if(F.col("id_val") == "").alias("empty_values"),
    )


def shared_identifier_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty (id_type, id_val) carried by products of two or more clusters."""
    loaded = _loaded(spark, tables_dir)
    ids = ID.explode_identifiers(loaded).where(F.col("id_val") != "")
    with_cluster = ids.join(loaded.select(F.col("id").alias("prod_id"), "cluster_id"), "prod_id")
    per_cluster = with_cluster.groupBy("id_type", "id_val", "cluster_id").agg(F.count_distinct("prod_id").alias("p"))
    return per_cluster.groupBy("id_type", "id_val").agg(
        F.count(F.lit(1)).alias("clusters"), F.sum("p").alias("products")
    ).where(F.col("clusters") >= 2)


def identifier_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of loaded products linked by a shared non-empty id_val."""
    return _components(_loaded(spark, tables_dir))


def _components(loaded: DataFrame) -> DataFrame:
    pv = ID.explode_identifiers(loaded).where(F.col("id_val") != "").select("prod_id", "id_val").distinct()
    # Each value links its products to the smallest of them: a star, not all pairs.
    hub = pv.groupBy("id_val").agg(F.min("prod_id").alias("b"))
    groups = components(pv.join(hub, "id_val").select(F.col("prod_id").alias("a"), "b"))
    labels = loaded.select("id").join(groups, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    return labels.join(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "component").select("id", "component", "size")


def cluster_split_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster: products, components among them, and components shared with other clusters."""
    loaded = _loaded(spark, tables_dir)
    products = loaded.select("id", "cluster_id").join(_components(loaded), "id")
    pairs = products.groupBy("cluster_id", "component").agg(F.count(F.lit(1)).alias("n"))
    spread = pairs.groupBy("component").agg(F.count(F.lit(1)).alias("nclusters"))
    return pairs.join(spread, "component").groupBy("cluster_id").agg(
        F.sum("n").alias("products"), F.count(F.lit(1)).alias("components"),
        F.count_if(F.col("nclusters") >= 2).alias("shared_components"),
    )


def merge_products_v2(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The probabilistic merge of loaded products over title, brand and price.

    The product table is loaded and stored first, so the merge reads stored rows
    instead of parsing the corpus once per attribute.
    """
    from offerweave.plans.merge_jobs import write_merge
    out = job_dir(spark, "merge_products_v2", output_dir, tables_dir)
    products = ingest_products(spark, _lines(spark, tables_dir), out)["products"]
    merged, _ = write_merge(products.select("cluster_id", *PRODUCT_MERGE_PREFIXES), f"{out}/merge",
                            prefixes=PRODUCT_MERGE_PREFIXES, dictionary_name="product_dict")
    return merged
