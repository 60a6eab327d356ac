"""Jobs of the probabilistic merge over a loaded offer table.

Each job takes the Spark session and the folder holding the input tables
(``loaded_offers.parquet`` and friends) and returns a DataFrame. Jobs that
publish results write them below the shared output folder and return the rows
read back from storage.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerweave.operators import merge as M
from offerweave.plans.ingest_jobs import property_list, stage_offer_lines
from offerweave.schemas import MERGE_PREFIXES
from offerweave.sources.sinks import publish_snapshot, replace_table
from offerweave.sources.tables import job_dir, read_table, scratch_removed, stored

MULTI_ATTRIBUTE_PREFIXES: dict[str, str] = {"p_name": "pn", "p_price": "pp", "p_brand": "pb"}


def _offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loaded_offers")


def _models(offers: DataFrame, prefixes: Mapping[str, str] = MERGE_PREFIXES) -> list[M.AttributeModel]:
    return [M.attribute_model(offers, a, p) for a, p in prefixes.items()]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def write_merge(offers: DataFrame, out_dir: str, prefixes: Mapping[str, str] = MERGE_PREFIXES,
                below: int | None = None, dictionary_name: str = "offer_dict",
                rows_per_task: int = M.DEFAULT_ROWS_PER_TASK) -> tuple[DataFrame, DataFrame]:
    """Run the merge and store the uncertain table and its dictionary under ``out_dir``,
    replacing earlier output. The attribute models are stored first, so the merge
    and the dictionary both start from the same written numbering."""
    models = []
    with scratch_removed(offers.sparkSession):
        for m in _models(offers, prefixes):
            values = replace_table(m.values, f"{out_dir}/_model_{m.attr}/values")
            counts = replace_table(M.counts_from_values(values), f"{out_dir}/_model_{m.attr}/counts")
            models.append(M.AttributeModel(m.attr, m.prefix, values, counts))
    merged = M.merge_attributes(models, rows_per_task=rows_per_task)
    if below is not None:
        merged = M.filter_clusters(merged, below)
    dictionary = _union([M.dictionary_rows(m, dictionary_name) for m in models])
    dictionary = replace_table(dictionary, f"{out_dir}/dictionary")
    merged = replace_table(merged, f"{out_dir}/uncertain")
    return merged, dictionary


def refresh_merge(batch: DataFrame, merge_dir: str, prefixes: Mapping[str, str] = MERGE_PREFIXES,
                  dictionary_name: str = "offer_dict") -> tuple[DataFrame, DataFrame]:
    """Bring the merge that :func:`write_merge` stored under ``merge_dir`` up to date with new offers.

    Only distinct values matter to the merge, so the stored values are read instead of the earlier
    offers. A batch that brings no new value leaves everything as it is. Otherwise all values are
    numbered again, since a new conflict moves the variables after it, and the tables are replaced.
    The values come last: a refresh that stops half-way finds its batch still new and starts again.
    """
    spark = batch.sparkSession
    known = {a: spark.read.parquet(f"{merge_dir}/_model_{a}/values").select("cluster_id", "value") for a in prefixes}
    with scratch_removed(spark):
        new = {a: stored(M.distinct_values(batch, a).join(known[a], ["cluster_id", "value"], "left_anti"), a) for a in prefixes}
        if not all(values.isEmpty() for values in new.values()):
            models = []
            for attr, prefix in prefixes.items():
                values = stored(M.model_of_values(known[attr].unionByName(new[attr]), attr, prefix).values, attr)
                models.append(M.AttributeModel(attr, prefix, values, stored(M.counts_from_values(values), attr)))
            replace_table(_union([M.dictionary_rows(m, dictionary_name) for m in models]), f"{merge_dir}/dictionary")
            replace_table(M.merge_attributes(models), f"{merge_dir}/uncertain")
            for m in models:
                replace_table(m.values, f"{merge_dir}/_model_{m.attr}/values")
    return spark.read.parquet(f"{merge_dir}/uncertain"), spark.read.parquet(f"{merge_dir}/dictionary")


def refresh_merge_after_batch(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The uncertain table of the loaded offers, refreshed with the records of the offer corpus."""
    merge_dir = job_dir(spark, "refresh_merge_after_batch", output_dir, tables_dir)
    write_merge(_offers(spark, tables_dir), merge_dir)
    labels, columns = property_list(spark, tables_dir)
    staged = stage_offer_lines(read_table(spark, tables_dir, "offer_lines"), labels, columns)
    staged = replace_table(staged.select("line_no", "file", "line", "reason", "is_record", "cluster_id", *MERGE_PREFIXES), f"{merge_dir}/_staged")
    replace_table(staged.where("NOT is_record").select("line_no", "file", "line", "reason"), f"{merge_dir}/quarantine")
    return refresh_merge(staged.where("is_record"), merge_dir)[0]


def probabilistic_merge(spark: SparkSession, tables_dir: str, below: int | None = None,
                        output_dir: str | None = None) -> DataFrame:
    """Uncertain name and price table of the loaded offers, stored with its dictionary."""
    merged, _ = write_merge(_offers(spark, tables_dir), job_dir(spark, "probabilistic_merge", output_dir, tables_dir),
                            below=below)
    return merged


def filter_clusters_below(spark: SparkSession, tables_dir: str, below: int = 1000,
                          output_dir: str | None = None) -> DataFrame:
    """Uncertain rows of clusters with id < ``below``; variables still span all clusters."""
    merged, _ = write_merge(_offers(spark, tables_dir), job_dir(spark, "filter_clusters_below", output_dir, tables_dir),
                            below=below)
    return merged


def merge_dictionary(spark: SparkSession, tables_dir: str, name: str = "offer_dict") -> DataFrame:
    """Every variable alternative of the merge with probability 1/cnt."""
    return _union([M.dictionary_rows(m, name) for m in _models(_offers(spark, tables_dir))])


def distinct_cluster_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null names and prices per cluster."""
    offers = _offers(spark, tables_dir)
    return _union([
        M.distinct_values(offers, a).select(F.lit(a).alias("attr"), "cluster_id", "value")
        for a in MERGE_PREFIXES
    ])


def conflicting_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters with two or more names (or prices), numbered as variables."""
    return _union([
        m.counts.where(F.col("var").isNotNull())
        .select(F.lit(m.attr).alias("attr"), "cluster_id", "cnt", "varnum", "var")
        for m in _models(_offers(spark, tables_dir))
    ])


def number_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All distinct cluster values numbered 1..N per attribute in (cluster_id, value) order."""
    offers = _offers(spark, tables_dir)
    return _union([
        M.number_values(M.distinct_values(offers, a))
        .select(F.lit(a).alias("attr"), "cluster_id", "value", "value_key")
        for a in MERGE_PREFIXES
    ])


def number_alternatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of conflicting clusters with their assignment label and definition text."""
    return _union([
        M.alternatives(m).select("attr", "cluster_id", "value", "var", "alt", "label", "altdef")
        for m in _models(_offers(spark, tables_dir))
    ])


def annotate_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct cluster value with the condition under which it holds."""
    return _union([M.annotated_values(m) for m in _models(_offers(spark, tables_dir))])


def merge_dictionary_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One definition text per variable, its alternatives in order; bounded by a cluster's values."""
    texts = F.transform(F.sort_array(F.collect_list(F.struct("alt", "altdef"))), lambda e: e["altdef"])
    return _union([
        M.alternatives(m).groupBy("attr", "var").agg(F.array_join(texts, ";").alias("vardef"))
        for m in _models(_offers(spark, tables_dir))
    ])


def dictionary_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each merged attribute's alternatives as one definition text, ordered by varnum, alt.

    The text is built in two steps: per variable (bounded by its cluster's values),
    then per attribute from the per-variable texts. The final text of an attribute
    is one value by definition and grows with the number of conflicting clusters.
    """
    frames = []
    for m in _models(_offers(spark, tables_dir)):
        alts = M.alternatives(m)
        per_var = alts.groupBy("attr", "varnum").agg(
            F.array_join(
                F.transform(F.sort_array(F.collect_list(F.struct("alt", "altdef"))), lambda e: e["altdef"]), ";"
            ).alias("text")
        )
        per_attr = per_var.groupBy("attr").agg(
            F.array_join(
                F.transform(F.sort_array(F.collect_list(F.struct("varnum", "text"))), lambda e: e["text"]), ";"
            ).alias("vardef")
        )
        frames.append(per_attr)
    attrs = _offers(spark, tables_dir).sparkSession.createDataFrame(
        [(a,) for a in MERGE_PREFIXES], "attr string"
    )
    return attrs.join(_union(frames), "attr", "left").select("attr", "vardef")


def merged_row_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each uncertain row with the probability of its sentence."""
    return M.merged_with_probability(_models(_offers(spark, tables_dir)))


def cluster_probability_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster: uncertain rows and the sum of their probabilities (must be 1)."""
    rows = merged_row_probability(spark, tables_dir)
    return rows.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("prob").alias("prob_sum")
    )


def value_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marginal probability 1/cnt of every distinct cluster value."""
    return _union([
        m.values.select(F.lit(m.attr).alias("attr"), "cluster_id", "value",
                        (F.lit(1.0) / F.col("cnt")).alias("prob"))
        for m in _models(_offers(spark, tables_dir))
    ])


def merge_multi_attributes(spark: SparkSession, tables_dir: str,
                           prefixes: Mapping[str, str] = MULTI_ATTRIBUTE_PREFIXES,
                           output_dir: str | None = None) -> DataFrame:
    """The merge over any list of attributes, each with its own variable prefix."""
    merged, _ = write_merge(_offers(spark, tables_dir), job_dir(spark, "merge_multi_attributes", output_dir, tables_dir),
                            prefixes=prefixes)
    return merged


def merge_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted uncertain rows per cluster, before running the merge."""
    f = M.merge_fanout(_offers(spark, tables_dir))
    return f.select("cluster_id", "offers", F.col("n0").alias("names"), F.col("n1").alias("prices"), "merged_rows")


def publish_uncertain_table(spark: SparkSession, tables_dir: str, name: str = "offers_uncertain",
                            output_dir: str | None = None) -> DataFrame:
    """Store the uncertain table as a snapshot named ``name``, with its dictionary beside it."""
    base = job_dir(spark, "publish_uncertain_table", output_dir, tables_dir)
    merged, dictionary = M.probabilistic_merge(_offers(spark, tables_dir))
    publish_snapshot(dictionary, f"{base}/{name}_dict", f"{name}_dict")
    return publish_snapshot(merged, f"{base}/{name}", name)
