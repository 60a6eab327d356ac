"""Jobs over the nested-format offer corpus (the ``offer_lines`` table).

The load parses every line once into a staged table (record flag, reasons,
page, node, cluster and the listed properties), stores it, and derives the
quarantine, the key table and the offer table from the stored rows. Keys are the
first line of each (url, node_id) pair, so the result does not depend on how
lines are split into files, partitions or batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerweave.operators import keys as K
from offerweave.operators.ranking import global_row_number
from offerweave.schemas import OFFER_COLUMNS, OFFER_PROPERTIES, property_column
from offerweave.sources import offers as O
from offerweave.sources.corpus import read_corpus
from offerweave.sources.sinks import replace_table
from offerweave.sources.tables import job_dir, read_table, run_dir, stored

PAIR = ["url", "node_id"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "offer_lines")


def property_list(spark: SparkSession, tables_dir: str) -> tuple[list[str], list[str]]:
    """Labels and output columns of the property list table, in ``pos`` order.

    The table is a fixed list of extracted properties (tens of rows), read on the
    driver to name the output columns.
    """
    rows = read_table(spark, tables_dir, "property_list").orderBy("pos").select("label", "column_name").collect()
    if not rows:
        return list(OFFER_PROPERTIES), [property_column(p) for p in OFFER_PROPERTIES]
    return [r["label"] for r in rows], [r["column_name"] for r in rows]


def first_lines(lines: DataFrame, n: int | None) -> DataFrame:
    """The ``n`` lines with the smallest line_no (all when ``n`` is None).

    The n-th smallest line number is found with a distributed numbering, so the
    cap does not depend on file or partition order and no task holds all lines.
    """
    cutoff = line_cutoff(lines, n)
    if cutoff is None:
        return lines
    return lines.where(F.col("line_no") <= F.lit(cutoff))


def stage_offer_lines(lines: DataFrame, labels: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per line: line_no, file, is_record, reason ('' joined reasons), the line text
    for quarantined lines only, and for records url, node_id, cluster_id and the p_ columns."""
    c = O.classify_offer_lines(lines, labels)
    props = [F.when(F.col("is_record"), col).alias(col_name)
             for col, col_name in zip(O.property_columns(labels, columns), columns)]
    return c.select(
        "line_no", "file", "is_record",
        F.array_join("reasons", ";").alias("reason"),
        F.when(~F.col("is_record"), F.col("line")).alias("line"),
        F.when(F.col("is_record"), F.col("url")).alias("url"),
        F.when(F.col("is_record"), F.col("node_id")).alias("node_id"),
        F.when(F.col("is_record"), F.col("cluster_id")).alias("cluster_id"),
        *props,
    )


def offers_from_staged(staged: DataFrame, keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Offer table rows: staged records joined to their keys."""
    rec = staged.where("is_record")
    return K.attach_keys(rec, keys).select(
        "key", "cluster_id", F.lit(None).cast("string").alias("prop"), *columns
    )


def ingest_offers(spark: SparkSession, lines: DataFrame, out_dir: str, labels: Sequence[str],
                  columns: Sequence[str]) -> dict[str, DataFrame]:
    """Load lines into ``out_dir``: staged, quarantine, keys, offers and a report.

    Each output is written with overwrite, so a rerun replaces the earlier load.
    """
    staged = replace_table(stage_offer_lines(lines, labels, columns), f"{out_dir}/_staged")
    quarantine = replace_table(
        staged.where(~F.col("is_record")).select("line_no", "file", "line", "reason"), f"{out_dir}/quarantine"
    )
    keys = replace_table(K.build_key_table(staged.where("is_record")), f"{out_dir}/keys")
    offers = replace_table(offers_from_staged(staged, keys, columns), f"{out_dir}/offers")
    report = replace_table(
        staged.agg(
            F.count(F.lit(1)).alias("lines_read"),
            F.count_if("is_record").alias("records_loaded"),
            F.count_if(~F.col("is_record")).alias("lines_quarantined"),
        ),
        f"{out_dir}/report",
    )
    return {"staged": staged, "quarantine": quarantine, "keys": keys, "offers": offers, "report": report}


def ingest_offers_v1(spark: SparkSession, tables_dir: str, limit: int | None = None,
                     output_dir: str | None = None) -> DataFrame:
    """Load the nested-format corpus into key and offer tables; returns the offer table."""
    labels, columns = property_list(spark, tables_dir)
    lines = first_lines(_lines(spark, tables_dir), limit)
    out = ingest_offers(spark, lines, job_dir(spark, "ingest_offers_v1", output_dir, tables_dir), labels, columns)
    return out["offers"]


def ingest_offer_files(spark: SparkSession, paths: str | list[str], output_dir: str | None = None,
                       limit: int | None = None, properties: Sequence[str] = OFFER_PROPERTIES) -> DataFrame:
    """Load plain or gzip JSON-lines files of offers; returns the stored offer table.

    Lines count from 1 over all files in path order, and a key is the first line of its pair.
    Keys, quarantined lines and a report of line counts are stored beside the offers; a rerun
    replaces them all.
    """
    out = job_dir(spark, "ingest_offer_files", output_dir, str(paths))
    lines = first_lines(read_corpus(spark, paths), limit)
    return ingest_offers(spark, lines, out, properties, [property_column(p) for p in properties])["offers"]


def read_offers_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of every line that is one JSON object."""
    return O.read_offers_v1(_lines(spark, tables_dir))


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels, _ = property_list(spark, tables_dir)
    return O.offer_records(_lines(spark, tables_dir), labels)


def widen_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_no and one text column per listed property, for every record."""
    labels, columns = property_list(spark, tables_dir)
    return O.widen_properties(O.offer_records(_lines(spark, tables_dir), labels), labels, columns)


def project_offers_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed offer row of every record, before keys are assigned."""
    labels, columns = property_list(spark, tables_dir)
    return O.project_offers_v1(O.offer_records(_lines(spark, tables_dir), labels), labels, columns)


def build_key_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate key of each distinct (url, node_id): the line of its first record."""
    return K.build_key_table(_records(spark, tables_dir))


def attach_offer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's line_no, its key from the existing key table, and its cluster id."""
    keys = read_table(spark, tables_dir, "offer_keys")
    return K.attach_keys(_records(spark, tables_dir), keys).select("line_no", "key", "cluster_id")


def offer_properties_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every label of every record with its first-match value and source list."""
    return O.properties_long(_records(spark, tables_dir))


def property_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels ranked by the number of records using them."""
    presence = O.label_presence(_records(spark, tables_dir))
    counts = presence.groupBy("label").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("in_ids").alias("in_identifiers"),
        F.count_if("in_props").alias("in_properties"),
    )
    return global_row_number(counts, [F.desc("records"), F.asc("label")], "rank").withColumn(
        "rank", F.col("rank").cast("int")
    )


def approx_property_label_counts(spark: SparkSession, tables_dir: str, support: float = 0.001) -> DataFrame:
    """Frequent labels (at least ``support`` of records, none below half of it) with counts.

    One aggregation pass whose state is one counter per distinct label in each task
    (combined map-side); labels under 0.75 x ``support`` of the records are dropped.
    """
    presence = O.label_presence(_records(spark, tables_dir), with_records=True)
    counts = stored(presence.groupBy("label").agg(F.count(F.lit(1)).alias("records_est")), "label_counts")
    total = counts.where("label IS NULL").agg(F.sum("records_est")).first()[0] or 0
    return counts.where(F.col("label").isNotNull() & (F.col("records_est") >= F.lit(total * support * 0.75)))


def first_records(spark: SparkSession, tables_dir: str, n: int = 1_000_000) -> DataFrame:
    """The first ``n`` lines of the corpus by line number, bad lines included."""
    return first_lines(_lines(spark, tables_dir), n)


def line_cutoff(lines: DataFrame, n: int | None) -> int | None:
    """line_no of the n-th line in line_no order, or None when there is no cap or fewer lines."""
    if n is None:
        return None
    numbered = global_row_number(lines.select("line_no"), ["line_no"], "__pos")
    row = numbered.where(F.col("__pos") == n).select("line_no").first()
    return None if row is None else int(row["line_no"])


def load_report(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """Lines read, lines under the cap, records loaded, lines quarantined, distinct pairs."""
    labels, _ = property_list(spark, tables_dir)
    lines = _lines(spark, tables_dir)
    cutoff = line_cutoff(lines, n)
    c = O.classify_offer_lines(lines, labels)
    capped = F.lit(True) if cutoff is None else F.col("line_no") <= F.lit(cutoff)
    loaded = capped & F.col("is_record")
    return c.agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(capped).alias("lines_capped"),
        F.count_if(loaded).alias("records_loaded"),
        F.count_if(capped & ~F.col("is_record")).alias("lines_quarantined"),
        F.count_distinct(F.when(loaded, F.col("url")), F.when(loaded, F.col("node_id"))).alias("distinct_pairs"),
    )


def corpus_parse_check(spark: SparkSession, tables_dir: str, table: str = "offer_lines") -> DataFrame:
    """Every line that is not exactly one JSON object."""
    from offerweave.functions.json import parse_object
    lines = read_table(spark, tables_dir, table)
    return lines.where(parse_object(F.col("line")).isNull()).select("line_no", "file", "line")


def check_required_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object lines with a missing or bad required field, one row per line and reason."""
    labels, _ = property_list(spark, tables_dir)
    p = O.parse_offer_lines(_lines(spark, tables_dir)).where("is_object")
    return p.select("line_no", F.explode(O.offer_problems(p, labels)).alias("reason"))


def repeated_offer_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(url, node_id) pairs on two or more records, with record and cluster counts."""
    per_cluster = _records(spark, tables_dir).groupBy(*PAIR, "cluster_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first")
    )
    return (
        per_cluster.groupBy(*PAIR).agg(
            F.sum("n").alias("records"), F.count(F.lit(1)).alias("clusters"), F.min("first").alias("first_line_no")
        ).where(F.col("records") >= 2)
    )


def upsert_offer_keys(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The existing key table plus the new pairs of the corpus as a batch; stored and returned."""
    keys = read_table(spark, tables_dir, "offer_keys")
    updated = K.upsert_keys(keys, _records(spark, tables_dir))
    return replace_table(updated, f"{job_dir(spark, 'upsert_offer_keys', output_dir, tables_dir)}/keys")


def append_offer_batch(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The loaded offers and, after them, those of the corpus as a new batch.

    Only the batch is written. Appending the same lines again adds nothing.
    """
    from offerweave.plans.restart import append_once
    labels, columns = property_list(spark, tables_dir)
    out = job_dir(spark, "append_offer_batch", output_dir, tables_dir)
    added = append_once(spark, _lines(spark, tables_dir), out, labels, columns, read_table(spark, tables_dir, "offer_keys"))
    return read_table(spark, tables_dir, "loaded_offers").select(*OFFER_COLUMNS).unionByName(added)


def merge_affected_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters where the batch brings a name or price the loaded offers of that cluster lack."""
    loaded = read_table(spark, tables_dir, "loaded_offers")
    labels, columns = property_list(spark, tables_dir)
    batch = O.project_offers_v1(O.offer_records(_lines(spark, tables_dir), labels), labels, columns)

    def stacked(df: DataFrame) -> DataFrame:
        return df.select("cluster_id", F.explode(F.array(
            F.struct(F.lit("n").alias("a"), F.col("p_name").alias("v")),
            F.struct(F.lit("p").alias("a"), F.col("p_price").alias("v")),
        )).alias("e")).select("cluster_id", "e.a", "e.v").where(F.col("v").isNotNull()).distinct()

    new = stacked(batch).join(stacked(loaded), ["cluster_id", "a", "v"], "left_anti")
    return new.groupBy("cluster_id").agg(
        F.count_if(F.col("a") == "n").alias("new_names"), F.count_if(F.col("a") == "p").alias("new_prices")
    )


def resume_offer_ingest(spark: SparkSession, tables_dir: str, stop_at_line: int | None = None,
                        output_dir: str | None = None) -> DataFrame:
    """A load that stops after line ``stop_at_line`` and is then continued; returns its offer table.

    The continued load starts behind the last committed line, so the tables equal those of one
    uninterrupted load wherever it stopped. Without ``output_dir`` each call uses a fresh folder, and without
    ``stop_at_line`` the load stops at the median line.
    """
    from offerweave.plans.restart import continue_load
    labels, columns = property_list(spark, tables_dir)
    out = output_dir or run_dir(spark, "resume_offer_ingest")
    lines = _lines(spark, tables_dir)
    if stop_at_line is None:
        stop_at_line = lines.agg(F.percentile_approx("line_no", 0.5)).first()[0] or 0
    continue_load(spark, lines, out, labels, columns, upto=stop_at_line)
    return continue_load(spark, lines, out, labels, columns)


def merge_from_corpus(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw corpus -> key, offer and quarantine tables -> uncertain table and dictionary."""
    from offerweave.plans.merge_jobs import write_merge
    labels, columns = property_list(spark, tables_dir)
    out = job_dir(spark, "merge_from_corpus", output_dir, tables_dir)
    loaded = ingest_offers(spark, _lines(spark, tables_dir), out, labels, columns)
    merged, _ = write_merge(loaded["offers"], f"{out}/merge")
    return merged


def repeated_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts on two or more rows, compared byte for byte, with first and last line_no."""
    lines = _lines(spark, tables_dir)
    hashed = lines.select(
        F.xxhash64("line").alias("h"), F.length("line").alias("n"), "line_no", "line"
    )
    # Combine on a hash first so only repeated texts reach the exact grouping.
    candidates = hashed.groupBy("h", "n").agg(F.count(F.lit(1)).alias("c")).where("c >= 2").select("h", "n")
    repeated = hashed.join(candidates, ["h", "n"], "left_semi")
    return repeated.groupBy("line").agg(
        F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    ).where("copies >= 2")

