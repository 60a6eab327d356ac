"""Profiles of offers and products, compared with loops over plain rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from conftest import data_dir
from offer_tables import rows

from offerweave.plans import product_jobs, profile_jobs
from offerweave.schemas import PROPERTY_COLUMNS


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    return data_dir(request.param)


def found(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_conflicts_and_fill_of_each_property(spark, tables):
    offers = rows(tables, "loaded_offers")
    conflicts, fill = [], []
    for column in PROPERTY_COLUMNS:
        values = defaultdict(set)
        for r in offers:
            if r[column] is not None:
                values[r["cluster_id"]].add(r[column])
        several = sum(len(v) > 1 for v in values.values())
        conflicts.append((column, len(values), several, several / len(values) if values else None))
        given = [r[column] for r in offers if r[column] is not None]
        padded = sum(v != "" and (v[0] in " \t\n\r\v\f" or v[-1] in " \t\n\r\v\f") for v in given)
        fill.append((column, len(given), given.count(""), padded, len(given) / len(offers)))
    assert found(profile_jobs.attribute_conflict_rates(spark, tables),
                 "column", "clusters_with_value", "clusters_in_conflict", "conflict_share") == Counter(conflicts)
    assert found(profile_jobs.property_fill_rates(spark, tables),
                 "column", "non_null", "empty", "padded", "fill_share") == Counter(fill)


def test_offers_of_each_host(spark, tables):
    host_of, pairs, offers, clusters = {}, Counter(), Counter(), defaultdict(set)
    for r in rows(tables, "offer_keys"):
        match = re.search(r"://([^/?#]*)", r["url"])
        host_of[r["key"]] = host = re.sub(r":[0-9]*$", "", match[1]).lower() if match else None
        pairs[host] += 1
    for r in rows(tables, "loaded_offers"):
        if r["key"] in host_of:
            offers[host_of[r["key"]]] += 1
            clusters[host_of[r["key"]]].add(r["cluster_id"])
    assert found(profile_jobs.offers_per_host(spark, tables), "host", "pairs", "offers", "clusters") == Counter(
        (h, n, offers[h], len(clusters[h])) for h, n in pairs.items())


def test_estimates_stay_close(spark, tables):
    sizes, names = Counter(), defaultdict(set)
    for r in rows(tables, "loaded_offers"):
        sizes[r["cluster_id"]] += 1
        names[r["cluster_id"]] |= {r["p_name"]} - {None}
    for r in profile_jobs.approx_distinct_values(spark, tables).collect():
        exact = len(names[r["cluster_id"]])
        assert r["offers"] == sizes[r["cluster_id"]] and abs(r["names_est"] - exact) <= max(1, 0.05 * exact)
    quantiles = {r["q"]: r["size"] for r in profile_jobs.approx_cluster_size_quantiles(spark, tables).collect()}
    ordered = sorted(sizes.values())
    assert quantiles[1.0] == ordered[-1]
    assert sum(s < quantiles[0.5] for s in ordered) <= len(ordered) / 2 <= sum(s <= quantiles[0.5] for s in ordered)


def test_products_by_category_and_identifier_type(spark, tables):
    categories, types = defaultdict(list), defaultdict(list)
    for r in product_jobs.ingest_products_v2(spark, tables).collect():
        categories[r["category"]].append(r)
    for r in product_jobs.explode_identifiers(spark, tables).collect():
        types[r["id_type"]].append(r)
    assert found(product_jobs.category_summary(spark, tables), "category", "products", "clusters", "with_price", "with_brand") == Counter(
        (c, len(g), len({r["cluster_id"] for r in g}), sum(r["price"] is not None for r in g), sum(r["brand"] is not None for r in g))
        for c, g in categories.items())
    assert found(product_jobs.identifier_type_counts(spark, tables),
                 "id_type", "identifier_rows", "distinct_values", "products", "empty_values") == Counter(
        (t, len(g), len({r["id_val"] for r in g}), len({r["prod_id"] for r in g}), sum(r["id_val"] == "" for r in g))
        for t, g in types.items())
