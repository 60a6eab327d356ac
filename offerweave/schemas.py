"""Column names, property lists and fixed schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The fifteen schema.org offer properties extracted by the nested-format loader,
# in their output order. The output column is "p_" plus the label in lower case.
OFFER_PROPERTIES: tuple[str, ...] = (
    "name", "price", "offers", "priceCurrency", "image",
    "description", "availability", "url", "ratingValue", "sku",
    "reviewCount", "aggregateRating", "brand", "productID", "manufacturer",
)


def property_column(label: str) -> str:
    """Output column of a property label: 'priceCurrency' -> 'p_pricecurrency'."""
    return "p_" + label.lower()


PROPERTY_COLUMNS: tuple[str, ...] = tuple(property_column(p) for p in OFFER_PROPERTIES)

# Variable prefixes of the attributes merged by default: name and price.
MERGE_PREFIXES: dict[str, str] = {"p_name": "pn", "p_price": "pp"}

# Key and offer table columns of the nested-format load.
KEY_COLUMNS: tuple[str, ...] = ("key", "url", "node_id")
OFFER_COLUMNS: tuple[str, ...] = ("key", "cluster_id", "prop") + PROPERTY_COLUMNS

# The ten fields of a flat-format product record, with their JSON names, in order.
PRODUCT_FIELDS: tuple[str, ...] = (
    "id", "cluster_id", "category", "title", "description", "brand", "price",
    "specTableContent", "keyValuePairs", "identifiers",
)
PRODUCT_COLUMNS: tuple[str, ...] = (
    "id", "cluster_id", "category", "title", "description", "brand", "price",
    "spectablecontent", "keyvaluepairs",
)
IDENTIFIER_COLUMNS: tuple[str, ...] = ("prod_id", "id_type", "id_val")

LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType(), False),
    T.StructField("file", T.StringType(), False),
    T.StructField("line", T.StringType(), False),
])

OFFER_TABLE_SCHEMA = T.StructType(
    [T.StructField("key", T.LongType()), T.StructField("cluster_id", T.LongType()),
     T.StructField("prop", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in PROPERTY_COLUMNS]
)

KEY_TABLE_SCHEMA = T.StructType([
    T.StructField("key", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("node_id", T.StringType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])

DICTIONARY_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("var", T.StringType()),
    T.StructField("alt", T.IntegerType()),
    T.StructField("prob", T.DecimalType(21, 20)),
])
