"""Probabilistic merge of conflicting attribute values within product clusters.

For each merged attribute the distinct non-null values of every cluster are
numbered in one global (cluster_id, value) order; clusters with two or more
values become random variables ``prefix || varnum``, numbered by cluster id,
and their values the alternatives 1..cnt, each with probability 1/cnt. The
uncertain table holds one row per cluster and combination of one value per
attribute, with the sentence under which that combination exists.

Values compare as exact text, so '' is a value, '1' and '1.0' differ, and how
often a value occurs does not matter.

Scale notes: numbering goes through :func:`global_row_number`, never a window
over one partition or over a hot cluster. The fan-out join pairs the values of
different attributes on ``(cluster_id, salt)``: a cluster whose output exceeds
``rows_per_task`` is split into several salt groups on its larger side while its
smaller side is copied to each group, so a hot cluster is produced by many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerweave.functions import uncertain as U
from offerweave.operators.ranking import global_row_number
from offerweave.schemas import MERGE_PREFIXES

DEFAULT_ROWS_PER_TASK = 2_000_000


def distinct_values(offers: DataFrame, attr: str, key: str = "cluster_id") -> DataFrame:
    """Distinct non-null (cluster_id, value) pairs of one attribute, exact text."""
    return (
        offers.where(F.col(attr).isNotNull())
        .select(F.col(key).alias("cluster_id"), F.col(attr).cast("string").alias("value"))
        .distinct()
    )


def number_values(values: DataFrame) -> DataFrame:
    """Add ``value_key``: 1..N over all (cluster_id, value) rows in that order."""
    return global_row_number(values, ["cluster_id", "value"], "value_key")


def cluster_counts(numbered: DataFrame) -> DataFrame:
    """One row per cluster: ``cnt`` distinct values and ``first_key``, its smallest value_key."""
    return numbered.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("cnt"), F.min("value_key").alias("first_key")
    )


def assign_variables(counts: DataFrame, prefix: str) -> DataFrame:
    """Conflicting clusters (cnt >= 2) numbered 1..K by cluster_id, named prefix||varnum."""
    conflicts = counts.where(F.col("cnt") >= 2).select("cluster_id", "cnt")
    return (
        global_row_number(conflicts, ["cluster_id"], "varnum")
        .withColumn("var", U.variable_name(prefix, F.col("varnum")))
    )


@dataclass
class AttributeModel:
    """Values, clusters and variables of one merged attribute."""

    attr: str
    prefix: str
    values: DataFrame  # cluster_id, value, value_key, cnt, varnum, var, alt
    counts: DataFrame  # cluster_id, cnt, first_key, varnum, var

    def persist(self) -> "AttributeModel":
        return AttributeModel(self.attr, self.prefix, self.values.persist(), self.counts.persist())


def attribute_model(offers: DataFrame, attr: str, prefix: str, key: str = "cluster_id") -> AttributeModel:
    """Number values, variables and alternatives of one attribute over all clusters."""
    return model_of_values(distinct_values(offers, attr, key), attr, prefix)


def model_of_values(distinct: DataFrame, attr: str, prefix: str) -> AttributeModel:
    """The model of an attribute whose distinct ``(cluster_id, value)`` pairs are known."""
    numbered = number_values(distinct)
    counts = cluster_counts(numbered)
    variables = assign_variables(counts, prefix).select("cluster_id", "varnum", "var")
    cluster_info = counts.join(variables, "cluster_id", "left")
    values = (
        numbered.join(cluster_info, "cluster_id")
        .withColumn(
            "alt",
            F.when(F.col("var").isNotNull(), (F.col("value_key") - F.col("first_key") + 1).cast("int")),
        )
        .select("cluster_id", "value", "value_key", "cnt", "varnum", "var", "alt")
    )
    return AttributeModel(attr, prefix, values, cluster_info)


def counts_from_values(values: DataFrame) -> DataFrame:
    """The per-cluster table of an attribute model, rebuilt from its stored value rows."""
    return values.groupBy("cluster_id").agg(
        F.first("cnt").alias("cnt"), F.min("value_key").alias("first_key"),
        F.first("varnum").alias("varnum"), F.first("var").alias("var"),
    )


def alternatives(model: AttributeModel) -> DataFrame:
    """Values of conflicting clusters with their label and definition text."""
    v = model.values.where(F.col("var").isNotNull())
    return v.select(
        F.lit(model.attr).alias("attr"), "cluster_id", "value", "var", "alt",
        U.alternative_label(F.col("var"), F.col("alt")).alias("label"),
        U.alternative_definition(F.col("var"), F.col("alt"), F.col("cnt")).alias("altdef"),
        "varnum", "cnt",
    )


def annotated_values(model: AttributeModel) -> DataFrame:
    """Every distinct value with its value_key and the sentence under which it holds."""
    v = model.values
    return v.select(
        F.lit(model.attr).alias("attr"), "cluster_id", "value", "value_key",
        U.sentence_text(U.assignment(F.col("var"), F.col("alt"))).alias("sentence"),
    )


def dictionary_rows(model: AttributeModel, name: str = "offer_dict") -> DataFrame:
    """One dictionary row per variable alternative: name, var, alt, prob = 1/cnt."""
    v = model.values.where(F.col("var").isNotNull())
    return v.select(
        F.lit(name).alias("name"), "var", F.col("alt").cast("int").alias("alt"),
        (F.lit(1.0) / F.col("cnt")).alias("prob"),
    )


def _size_table(models: Sequence[AttributeModel]) -> DataFrame:
    """One row per cluster having a value of any attribute, with each attribute's cnt (0 if none)."""
    tables = [
        m.counts.select("cluster_id", F.col("cnt").alias(f"__n{i}")) for i, m in enumerate(models)
    ]
    sizes = reduce(lambda a, b: a.join(b, "cluster_id", "full"), tables)
    return sizes.fillna(0, subset=[f"__n{i}" for i in range(len(models))])


def _side(model: AttributeModel, i: int, sizes: DataFrame, out_name: str) -> DataFrame:
    """Values of attribute ``i`` with the cluster's sizes; a cluster without values gets one
    NULL value with a true sentence, so the fan-out join below can be an inner join."""
    present = model.values.select(
        "cluster_id", F.col("value").alias(out_name),
        U.assignment(F.col("var"), F.col("alt")).alias(f"__s{i}"),
    ).join(sizes, "cluster_id")
    absent = sizes.where(F.col(f"__n{i}") == 0).select(
        "cluster_id", F.lit(None).cast("string").alias(out_name),
        F.array().cast("array<struct<var:string,alt:int>>").alias(f"__s{i}"),
        *[c for c in sizes.columns if c != "cluster_id"],
    )
    return present.unionByName(absent)


def _fan_out(acc: DataFrame, acc_cols: list[str], side: DataFrame, side_cols: list[str],
             acc_n: Column, side_n: Column, rows_per_task: int) -> DataFrame:
    """Inner join of ``acc`` and ``side`` on cluster_id, splitting big clusters into salt groups.

    Both inputs carry the cluster's sizes, so each computes the same salt count
    ``s = min(max(a, b), ceil(a*b / rows_per_task))``. The larger side is hashed into
    ``s`` groups, and each row of the smaller side is copied into all ``s`` groups.
    """
    a = F.greatest(acc_n, F.lit(1)).cast("long")
    b = F.greatest(side_n, F.lit(1)).cast("long")
    s = F.least(F.greatest(a, b), F.ceil((a * b) / F.lit(rows_per_task))).cast("int")
    s = F.greatest(s, F.lit(1))
    acc_salted_side = a >= b

    def salts(hash_cols: list[str], salted: Column) -> Column:
        own = F.array(F.pmod(F.xxhash64(*[F.col(c) for c in hash_cols]), s.cast("long")).cast("int"))
        every = F.sequence(F.lit(0), s - 1)
        return F.when(salted, own).otherwise(every)

    left = acc.withColumn("__salt", F.explode(salts(acc_cols, acc_salted_side)))
    right = side.select(
        "cluster_id", *side_cols, F.explode(salts(side_cols, ~acc_salted_side)).alias("__salt")
    )
    return left.join(right, ["cluster_id", "__salt"]).drop("__salt")


def _combine(models: Sequence[AttributeModel], names: list[str], rows_per_task: int) -> DataFrame:
    """Fan the attribute sides out per cluster; keeps the size (__n*) and sentence (__s*) columns."""
    sizes = _size_table(models)
    acc = _side(models[0], 0, sizes, names[0])
    acc_cols = [names[0], "__s0"]
    acc_n = F.greatest(F.col("__n0"), F.lit(1))
    for i in range(1, len(models)):
        side = _side(models[i], i, sizes, names[i])
        acc = _fan_out(acc, acc_cols, side, [names[i], f"__s{i}"], acc_n, F.col(f"__n{i}"), rows_per_task)
        acc_cols = acc_cols + [names[i], f"__s{i}"]
        acc_n = acc_n * F.greatest(F.col(f"__n{i}"), F.lit(1))
    return acc


def merge_attributes(models: Sequence[AttributeModel], out_names: Sequence[str] | None = None,
                     rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """The uncertain table: one row per cluster and combination of one value per attribute,
    an attribute without values giving NULL, and the conjoined sentence as text."""
    names = list(out_names or [m.attr for m in models])
    acc = _combine(models, names, rows_per_task)
    sentence = U.conjoin(*[F.col(f"__s{i}") for i in range(len(models))])
    return acc.select("cluster_id", *names, U.sentence_text(sentence).alias("sentence"))


def merged_with_probability(models: Sequence[AttributeModel], out_names: Sequence[str] | None = None,
                            rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """The uncertain table plus ``prob``, the product of 1/cnt over the row's assignments."""
    names = list(out_names or [m.attr for m in models])
    acc = _combine(models, names, rows_per_task)
    sentence = U.conjoin(*[F.col(f"__s{i}") for i in range(len(models))])
    # Each attribute with a variable in the row contributes 1/cnt; the variables differ.
    prob = reduce(
        lambda p, i: p * F.when(F.size(F.col(f"__s{i}")) > 0, F.lit(1.0) / F.col(f"__n{i}")).otherwise(F.lit(1.0)),
        range(len(models)), F.lit(1.0),
    )
    return acc.select("cluster_id", *names, U.sentence_text(sentence).alias("sentence"), prob.alias("prob"))


def probabilistic_merge(offers: DataFrame, prefixes: Mapping[str, str] = MERGE_PREFIXES,
                        below: int | None = None, dictionary_name: str = "offer_dict",
                        rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> tuple[DataFrame, DataFrame]:
    """Offers -> (uncertain table, dictionary). Variables are numbered over all clusters;
    ``below`` then keeps only rows with cluster_id < below (the dictionary keeps all)."""
    models = [attribute_model(offers, a, p) for a, p in prefixes.items()]
    merged = merge_attributes(models, rows_per_task=rows_per_task)
    if below is not None:
        merged = filter_clusters(merged, below)
    dictionary = reduce(DataFrame.unionByName, [dictionary_rows(m, dictionary_name) for m in models])
    return merged, dictionary


def filter_clusters(df: DataFrame, below: int) -> DataFrame:
    """Keep rows with cluster_id < below."""
    return df.where(F.col("cluster_id") < F.lit(below))


def merge_fanout(offers: DataFrame, attrs: Sequence[str] = ("p_name", "p_price")) -> DataFrame:
    """Per cluster with any value: offers, distinct values per attribute and predicted merged rows.

    Distinct counts are exact: a partial aggregation on (cluster_id, attr, value) first,
    so a hot cluster's repeated values are combined before the shuffle.
    """
    stacked = offers.select(
        "cluster_id",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("i"), F.col(a).cast("string").alias("v")) for i, a in enumerate(attrs)
        ])).alias("e"),
    ).where(F.col("e.v").isNotNull()).select("cluster_id", "e.i", "e.v").distinct()
    per_attr = stacked.groupBy("cluster_id").agg(*[
        F.count_if(F.col("i") == i).alias(f"n{i}") for i in range(len(attrs))
    ])
    sizes = offers.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("offers"))
    merged_rows = reduce(lambda p, i: p * F.greatest(F.col(f"n{i}"), F.lit(1)), range(len(attrs)), F.lit(1))
    return per_attr.join(sizes, "cluster_id").select(
        "cluster_id", "offers", *[F.col(f"n{i}") for i in range(len(attrs))], merged_rows.cast("long").alias("merged_rows")
    )
