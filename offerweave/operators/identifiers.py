"""Product identifiers, one row each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerweave.functions.properties import split_id_list


def identifier_items(products: DataFrame, id_col: str = "id") -> DataFrame:
    """(prod_id, id_type, id_val) for every item of every identifier text, repeats kept.

    Objects are taken in list order and entries in map order; a text loses its first
    and last characters and is split on ', '. A null text gives nothing.
    """
    objs = products.select(F.col(id_col).alias("prod_id"), F.explode("identifiers").alias("m"))
    entries = objs.select("prod_id", F.explode("m").alias("id_type", "text")).where(F.col("text").isNotNull())
    return entries.select("prod_id", "id_type", F.explode(split_id_list(F.col("text"))).alias("id_val"))


def explode_identifiers(products: DataFrame, id_col: str = "id") -> DataFrame:
    """Distinct (prod_id, id_type, id_val) rows of the products' identifier lists."""
    return identifier_items(products, id_col).distinct()
