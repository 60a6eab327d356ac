"""Queries compared with the DuckDB SQL stored beside them, on sf0.01 and the odd tables."""

from importlib import resources

import pytest
from conftest import data_dir
from oracle import assert_same, duck

from offerweave.plans import merge_jobs, profile_jobs

QUERIES = {
    "probabilistic_merge": merge_jobs.probabilistic_merge,
    "distinct_cluster_values": merge_jobs.distinct_cluster_values,
    "conflicting_clusters": merge_jobs.conflicting_clusters,
    "number_values": merge_jobs.number_values,
    "value_probabilities": merge_jobs.value_probabilities,
    "merge_fanout": merge_jobs.merge_fanout,
    "cluster_profile": profile_jobs.cluster_profile,
    "node_audit": profile_jobs.node_audit,
    "url_style_nodes": profile_jobs.url_style_nodes,
    "nodes_in_many_clusters": profile_jobs.nodes_in_many_clusters,
    "loaded_offer_key_orphans": profile_jobs.loaded_offer_key_orphans,
    "repeated_offer_rows": profile_jobs.repeated_offer_rows,
    "offers_with_nodes": profile_jobs.offers_with_nodes,
    "cluster_size_histogram": profile_jobs.cluster_size_histogram,
    "top_clusters_by_offers": profile_jobs.top_clusters_by_offers,
}


def sql(name: str) -> str:
    return resources.files("offerweave.plans").joinpath("sql", f"{name}.sql").read_text()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, sf, name):
    d = data_dir(sf)
    got = QUERIES[name](spark, d)
    want_cols = [c for c in got.columns]
    assert_same(got, duck(d), sql(name), want_cols)
