"""Nested-format offer corpus: parsing lines into typed records.

Input is a lines table ``(line_no, file, line)``, one row per corpus line. A line
is a *record* when it is exactly one JSON object whose ``url`` and ``nodeID`` are
strings, whose ``cluster_id`` is a JSON integer or a digit string within BIGINT,
whose ``identifiers`` and ``schema.org_properties`` are lists of objects, and in
which no listed property resolves to JSON null. Everything else is quarantined
with a reason. All parsing is done by native expressions in one projection per
line; nothing here shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerweave.functions import json as J
from offerweave.functions import properties as P
from offerweave.functions.rows import evaluated_once
from offerweave.schemas import OFFER_PROPERTIES, property_column

IDS = "identifiers"
PROPS = "schema.org_properties"

REASON_PARSE = "parse"
REASON_URL = "url_missing"
REASON_NODE = "node_missing"
REASON_CLUSTER = "cluster_invalid"
REASON_LIST = "list_missing"
REASON_NULL_PROPERTY = "null_property"


def parse_offer_lines(lines: DataFrame) -> DataFrame:
    """Lines with their parsed fields. ``is_object`` tells whether the line is one JSON object.

    Added columns: is_object, url_text, node_text, cluster_text (field text: a string as
    is, a number as its JSON text, else NULL), url, node_id (strings only), cluster_id
    (BIGINT or NULL), identifiers, properties (lists of label-to-text maps), ids_ok and
    props_ok (the field is a list of objects).
    """
    obj = spread(lines).withColumn("__obj", evaluated_once(J.parse_object(F.col("line")))).withColumn(
        "__texts", F.try_parse_json(J.quote_numbers(F.col("line"))))
    o, texts = F.col("__obj"), F.col("__texts")
    parsed = obj.select(
        *lines.columns,
        o.isNotNull().alias("is_object"),
        J.field_text(o, texts, "url").alias("url_text"),
        J.field_text(o, texts, "nodeID").alias("node_text"),
        J.field_text(o, texts, "cluster_id").alias("cluster_text"),
        J.string_field(o, "url").alias("url"),
        J.string_field(o, "nodeID").alias("node_id"),
        J.integer_id(o, "cluster_id").alias("cluster_id"),
        J.object_list(texts, IDS).alias("identifiers"),
        J.object_list(texts, PROPS).alias("properties"),
    )
    return parsed.withColumns({
        "ids_ok": F.col("is_object") & J.all_objects(F.col("identifiers")),
        "props_ok": F.col("is_object") & J.all_objects(F.col("properties")),
        "ids_first": P.first_value_map(F.col("identifiers")),
        "props_first": P.first_value_map(F.col("properties")),
    })


def spread(lines: DataFrame) -> DataFrame:
    """Lines dealt evenly over at least as many partitions as there are cores.

    A gzip file or a row group of a Parquet file is read by one task, whatever its size. A scan may
    cut such a file into many splits, of which all but a few are then empty, so their number does not
    tell how the lines lie. Parsing is the costly step and worth one round-robin shuffle of the raw lines.
    """
    if lines.isStreaming:
        return lines
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return lines.repartition(max(2 * cores, lines.rdd.getNumPartitions()))


def read_offers_v1(lines: DataFrame) -> DataFrame:
    """Typed records of every line that is one JSON object, keeping line numbers.

    Fields hold their text; nothing is trimmed or unwrapped.
    """
    p = parse_offer_lines(lines).where("is_object")
    return p.select(
        "line_no", "file",
        F.col("url_text").alias("url"), F.col("node_text").alias("node_id"),
        F.col("cluster_text").alias("cluster_id"), "identifiers", "properties",
    )


def _null_property(labels: Sequence[str]) -> Column:
    """True when a listed property resolves to JSON null. Few lines hold a null, and only those are looked up."""
    ids, props = F.col("identifiers"), F.col("properties")
    listed = F.array(*[F.lit(f"/{lb}") for lb in labels])
    return F.when(P.holds_null(ids) | P.holds_null(props), F.exists(listed, lambda key: P.resolves_to_null(ids, props, key)))


def offer_problems(parsed: DataFrame, labels: Sequence[str] = OFFER_PROPERTIES) -> Column:
    """Array of reasons why a parsed object line is not a record (empty when it is one)."""
    reasons = [
        F.when(F.col("url").isNull(), F.lit(REASON_URL)),
        F.when(F.col("node_id").isNull(), F.lit(REASON_NODE)),
        F.when(F.col("cluster_id").isNull(), F.lit(REASON_CLUSTER)),
        F.when(~(F.col("ids_ok") & F.col("props_ok")), F.lit(REASON_LIST)),
        F.when(_null_property(labels).eqNullSafe(F.lit(True)), F.lit(REASON_NULL_PROPERTY)),
    ]
    return F.array_compact(F.array(*reasons))


def classify_offer_lines(lines: DataFrame, labels: Sequence[str] = OFFER_PROPERTIES) -> DataFrame:
    """Every line with ``reasons`` (array, empty for a record) and ``is_record``.

    A line that is not one JSON object gets the single reason 'parse'.
    """
    p = parse_offer_lines(lines)
    reasons = F.when(F.col("is_object"), offer_problems(p, labels)).otherwise(F.array(F.lit(REASON_PARSE)))
    return p.withColumn("reasons", evaluated_once(reasons)).withColumn("is_record", F.size("reasons") == 0)


def offer_records(lines: DataFrame, labels: Sequence[str] = OFFER_PROPERTIES) -> DataFrame:
    """Records only: line_no, file, url, node_id, cluster_id, identifiers, properties."""
    c = classify_offer_lines(lines, labels).where("is_record")
    return c.select("line_no", "file", "url", "node_id", "cluster_id", "identifiers", "properties",
                    "ids_first", "props_first")


def property_columns(labels: Sequence[str] = OFFER_PROPERTIES,
                     columns: Sequence[str] | None = None) -> list[Column]:
    """One column per label: first match in identifiers, else properties, unwrapped."""
    names = list(columns or [property_column(lb) for lb in labels])
    return [
        P.unwrap_brackets(P.resolve_from_maps(F.col("ids_first"), F.col("props_first"), lb)).alias(n)
        for lb, n in zip(labels, names)
    ]


def widen_properties(records: DataFrame, labels: Sequence[str] = OFFER_PROPERTIES,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """line_no and one text column per listed property; unlisted labels are dropped."""
    return records.select("line_no", *property_columns(labels, columns))


def project_offers_v1(records: DataFrame, labels: Sequence[str] = OFFER_PROPERTIES,
                      columns: Sequence[str] | None = None) -> DataFrame:
    """The typed offer row before keys: line_no, url, node_id, cluster_id, prop, p_*."""
    return records.select(
        "line_no", "url", "node_id", "cluster_id", F.lit(None).cast("string").alias("prop"),
        *property_columns(labels, columns),
    )


def _labels_of(lst: Column) -> Column:
    """Distinct labels of a list of maps, in first-seen order."""
    return F.array_distinct(F.flatten(F.transform(F.coalesce(lst, F.array().cast("array<map<string,string>>")),
                                                  lambda m: F.map_keys(m))))


def properties_long(records: DataFrame) -> DataFrame:
    """One row per record and distinct label with its first-match value and source list.

    Computed inside each row (no shuffle): the labels of both lists, then a lookup per label.
    """
    ids, props = F.col("ids_first"), F.col("props_first")

    def entry(label: Column) -> Column:
        in_ids = F.map_contains_key(ids, label)
        return F.struct(
            label.alias("label"),
            P.unwrap_brackets(F.when(in_ids, F.element_at(ids, label)).otherwise(F.element_at(props, label))).alias("value"),
            F.when(in_ids, F.lit("identifiers")).otherwise(F.lit("properties")).alias("source"),
        )

    labels = F.array_union(F.map_keys(ids), F.map_keys(props))
    return records.select("line_no", F.explode(F.transform(labels, entry)).alias("e")).select(
        "line_no", "e.label", "e.value", "e.source"
    )


def label_presence(records: DataFrame, with_records: bool = False) -> DataFrame:
    """One row per record and label: in_ids, in_props flags (each label once per record).

    ``with_records`` adds a row with a null label for each record, so that one pass counts both.
    """
    ids = _labels_of(F.col("identifiers"))
    props = _labels_of(F.col("properties"))
    labels = F.array_union(ids, props)
    return records.select(
        F.explode(F.array_append(labels, F.lit(None)) if with_records else labels).alias("label"), ids.alias("__i"), props.alias("__p")
    ).select("label", F.array_contains("__i", F.col("label")).alias("in_ids"),
             F.array_contains("__p", F.col("label")).alias("in_props"))
