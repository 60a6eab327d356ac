"""Flat-format product corpus: parsing lines into typed product records.

A line is a record when it is exactly one JSON object holding all ten fields,
with ``id`` and ``cluster_id`` JSON integers or digit strings within BIGINT and
``identifiers`` a list of objects. ``keyValuePairs`` is read a second time with
``from_json`` into a map, because that keeps the keys in their original order
for the stored JSON text; the VARIANT used for everything else sorts them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerweave.functions import json as J
from offerweave.schemas import PRODUCT_FIELDS
from offerweave.sources.tables import stored

TEXT_FIELDS = ("category", "title", "description", "brand", "price", "specTableContent")


def parse_product_lines(lines: DataFrame) -> DataFrame:
    """Lines with their parsed fields.

    Added: is_object; id_text, cluster_text and the six text fields (string as is,
    number as its JSON text, NULL when absent or null); id, cluster_id (BIGINT or NULL);
    key_value_pairs (map, original key order); identifiers (list of maps); ids_ok;
    present_<field> flags for the ten fields; ``null_<field>`` for id, cluster_id and
    identifiers.
    """
    from offerweave.sources.offers import spread
    obj = spread(lines).withColumn("__obj", J.parse_object(F.col("line"))).withColumn(
        "__texts", F.try_parse_json(J.quote_numbers(F.col("line"))))
    o, texts = F.col("__obj"), F.col("__texts")
    kv = F.from_json(J.quote_numbers(F.col("line")), "keyValuePairs map<string,string>")["keyValuePairs"]
    cols: list[Column] = [
        o.isNotNull().alias("is_object"),
        J.field_text(o, texts, "id").alias("id_text"),
        J.field_text(o, texts, "cluster_id").alias("cluster_text"),
        *[J.field_text(o, texts, f).alias(f) for f in TEXT_FIELDS],
        J.integer_id(o, "id").alias("id"),
        J.integer_id(o, "cluster_id").alias("cluster_id"),
        F.when(J.field_type(o, "keyValuePairs").startswith("OBJECT"), kv).alias("key_value_pairs"),
        J.object_list(texts, "identifiers").alias("identifiers"),
        (o.isNotNull() & J.all_objects(J.object_list(texts, "identifiers"))).alias("ids_ok"),
        *[J.is_present(o, f).alias(f"present_{f}") for f in PRODUCT_FIELDS],
    ]
    return obj.select(*lines.columns, *cols)


def read_products_v2(lines: DataFrame) -> DataFrame:
    """Typed records of every line that is one JSON object, with the absent fields listed."""
    p = parse_product_lines(lines).where("is_object")
    missing = F.array_compact(F.array(*[
        F.when(~F.col(f"present_{f}"), F.lit(f)) for f in PRODUCT_FIELDS
    ]))
    return p.select(
        "line_no", "file", F.col("id_text").alias("id"), F.col("cluster_text").alias("cluster_id"),
        "category", "title", "description", "brand", "price",
        F.col("specTableContent").alias("spec_table_content"),
        "key_value_pairs", "identifiers", missing.alias("missing_fields"),
    )


def product_problems() -> Column:
    """Reasons why a parsed object line is not a product record (empty array if none)."""
    reasons = [F.when(~F.col(f"present_{f}"), F.lit(f"missing:{f}")) for f in PRODUCT_FIELDS]
    reasons += [
        F.when(F.col("present_id") & F.col("id").isNull(), F.lit("invalid:id")),
        F.when(F.col("present_cluster_id") & F.col("cluster_id").isNull(), F.lit("invalid:cluster_id")),
        F.when(F.col("present_identifiers") & ~F.col("ids_ok"), F.lit("invalid:identifiers")),
    ]
    return F.array_compact(F.array(*reasons))


def classify_product_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``reasons`` ('parse' when not one JSON object) and ``is_valid``."""
    p = parse_product_lines(lines)
    reasons = F.when(F.col("is_object"), product_problems()).otherwise(F.array(F.lit("parse")))
    return p.withColumn("reasons", reasons).withColumn("is_valid", F.size("reasons") == 0)


def loaded_records(lines: DataFrame, columns: Sequence[str] = ("*",)) -> DataFrame:
    """Classified lines with ``is_loaded``: valid and the first such line of its id.

    A line whose id an earlier line has loaded gets the further reason 'repeated_id'. The
    smallest line per id is one aggregation with map-side combining, so an id repeated on
    many lines costs one row per task before the shuffle. Parsed lines are stored, so that each is
    parsed once; ``columns`` names those to keep of them besides line_no, id, is_valid and reasons.
    """
    kept = ["*"] if "*" in columns else ["line_no", "id", "is_valid", "reasons", *columns]
    c = stored(classify_product_lines(lines).select(*kept), "parsed_products")
    firsts = c.where("is_valid").groupBy("id").agg(F.min("line_no").alias("__first"))
    repeated = F.coalesce(F.col("__first") < F.col("line_no"), F.lit(False))
    return c.join(firsts, "id", "left").withColumns({
        "is_loaded": F.col("is_valid") & ~repeated,
        "reasons": F.when(repeated, F.array_append("reasons", F.lit("repeated_id"))).otherwise(F.col("reasons")),
    }).drop("__first")


def keyvaluepairs_text(kv: Column) -> Column:
    """Compact JSON text of the pairs in original key order; NULL when null or empty."""
    return F.when(F.size(kv) > 0, F.to_json(kv))


def product_rows(loaded: DataFrame) -> DataFrame:
    """The stored product row of each loaded record."""
    return loaded.select(
        "id", "cluster_id", "category", "title", "description", "brand", "price",
        F.col("specTableContent").alias("spectablecontent"),
        keyvaluepairs_text(F.col("key_value_pairs")).alias("keyvaluepairs"),
    )
