"""Physical plans stay JVM-side, avoid all-pairs joins and read only the needed columns."""

import pytest
from conftest import data_dir

from offerweave.operators import merge as M
from offerweave.plans import ingest_jobs, profile_jobs
from offerweave.sources import offers
from offerweave.sources.tables import read_table

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def merged(spark):
    offers = read_table(spark, data_dir("sf0.01"), "loaded_offers")
    models = [M.attribute_model(offers, a, p) for a, p in {"p_name": "pn", "p_price": "pp"}.items()]
    return M.merge_attributes(models)


def staged(spark):
    d = data_dir("sf0.01")
    labels, cols = ingest_jobs.property_list(spark, d)
    return ingest_jobs.stage_offer_lines(read_table(spark, d, "offer_lines"), labels, cols)


@pytest.mark.parametrize("build", [merged, staged])
def test_no_python_and_no_all_pairs(spark, build):
    text = plan_text(build(spark))
    for word in FORBIDDEN:
        assert word not in text


def found_again(spark, tables_dir):
    """The records that a new crawl is compared by."""
    return staged(spark).where("is_record")


def labels(spark, tables_dir):
    return offers.label_presence(offers.offer_records(read_table(spark, tables_dir, "offer_lines")))


@pytest.mark.parametrize("query", [
    ingest_jobs.project_offers_v1,
    ingest_jobs.offer_properties_long,
    profile_jobs.quarantine_lines,
    profile_jobs.quarantine_report,
    labels,
    found_again,
])
def test_lines_are_parsed_once(spark, query):
    text = query(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    # Numbers are quoted for the parse that keeps their text.
    assert text.count("regexp_replace") == 1


@pytest.mark.parametrize("query", [
    found_again,
    labels,
    profile_jobs.quarantine_report,
    profile_jobs.quarantine_lines,
    ingest_jobs.offer_properties_long,
])
def test_lines_are_dealt_whatever_the_splits(spark, query):
    """A row group is read by one task, even if the scan cuts its file into many splits."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        text = query(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert "Repartition " in text


def test_counting_labels_merges_no_maps(spark):
    """Which object holds a label first does not matter for counts."""
    assert "map_concat" not in labels(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("query", [profile_jobs.quarantine_report, profile_jobs.quarantine_lines])
def test_quarantine_stores_no_product_texts(spark, query):
    text = query(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "specTableContent" not in text and "repeated_id" in text


def test_labels_are_looked_up_without_searching_the_lists(spark):
    text = ingest_jobs.offer_properties_long(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    lookup = next(line for line in text.split("\n") if "explode(transform(" in line)
    assert "filter(" not in lookup


def test_label_estimates_read_the_corpus_once(spark):
    found = ingest_jobs.approx_property_label_counts(spark, data_dir("sf0.001"))
    assert "regexp_replace" not in found._jdf.queryExecution().optimizedPlan().toString()
    exact = {r["label"]: r["records"] for r in ingest_jobs.property_label_counts(spark, data_dir("sf0.001")).collect()}
    assert {r["label"]: r["records_est"] for r in found.collect()} == exact


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(profile_jobs.cluster_profile(spark, data_dir("sf0.01")))
    schemas = [part.split("ReadSchema: ")[1].split(",")[0:6] for part in text.split("\n") if "ReadSchema: " in part]
    joined = " ".join(" ".join(s) for s in schemas)
    assert "p_description" not in joined and "p_image" not in joined
    assert "cluster_id" in joined and "p_name" in joined
