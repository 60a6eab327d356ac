"""Jobs that compare a new crawl with the offers loaded before, and bring these up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerweave.operators import keys as K
from offerweave.plans.ingest_jobs import offers_from_staged, property_list, stage_offer_lines
from offerweave.schemas import OFFER_COLUMNS
from offerweave.sources.sinks import replace_table
from offerweave.sources.tables import job_dir, read_table, stored


def recrawl_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Properties whose values differ between the loaded offers of a key and the records that found it again."""
    labels, columns = property_list(spark, tables_dir)
    loaded = read_table(spark, tables_dir, "loaded_offers")
    records = stage_offer_lines(read_table(spark, tables_dir, "offer_lines"), labels, columns).where("is_record")
    known = read_table(spark, tables_dir, "offer_keys").join(loaded.select("key"), "key", "left_semi")
    found = stored(records.join(known, K.PAIR).select("key", *columns), "found_again")
    again = loaded.join(found.select("key").distinct(), "key", "left_semi")

    def values(offers: DataFrame, side: str) -> DataFrame:
        each = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
        return offers.select("key", each.alias("v")).select("key", "v.column", F.col("v.value").alias(side)).where(F.col(side).isNotNull()).distinct()

    both = values(again, "old").unionByName(values(found, "new"), allowMissingColumns=True)
    return both.groupBy("key", "column").agg(
        F.sort_array(F.collect_set("old")).alias("old_values"), F.sort_array(F.collect_set("new")).alias("new_values"),
    ).where("old_values != new_values")


def apply_recrawl(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The offer table after a new crawl: pages found again have the offers of the crawl only.

    The key table with the new pairs and the lines set aside are stored beside it.
    """
    labels, columns = property_list(spark, tables_dir)
    out = job_dir(spark, "apply_recrawl", output_dir, tables_dir)
    staged = replace_table(stage_offer_lines(read_table(spark, tables_dir, "offer_lines"), labels, columns), f"{out}/_staged")
    replace_table(staged.where("NOT is_record").select("line_no", "file", "line", "reason"), f"{out}/quarantine")
    records = staged.where("is_record")
    old_keys = read_table(spark, tables_dir, "offer_keys")
    keys = replace_table(K.upsert_keys(old_keys, records), f"{out}/keys")
    crawled = old_keys.join(records.select("url").distinct(), "url", "left_semi").select("key")
    kept = read_table(spark, tables_dir, "loaded_offers").join(crawled, "key", "left_anti").select(*OFFER_COLUMNS)
    # A pair that the key table holds twice keeps its first key.
    first = keys.groupBy(*K.PAIR).agg(F.min("key").alias("key"))
    return replace_table(kept.unionByName(offers_from_staged(staged, first, columns)), f"{out}/offers")
