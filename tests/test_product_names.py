"""Matching and grouping by names, and the catalogue, compared with loops over plain rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from conftest import data_dir
from offer_model import WS, as_maps, parse_object, problems, resolve, unwrap
from offer_tables import name_words, rows
from pyspark.sql import functions as F

from offerweave.functions.prices import price_amount
from offerweave.operators import names
from offerweave.plans import name_jobs, product_jobs
from offerweave.schemas import OFFER_PROPERTIES


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    d = data_dir(request.param)
    return d, rows(d, "loaded_offers")


def test_new_offers_find_their_cluster(spark, tables):
    d, loaded = tables
    known = {}
    for r in loaded:
        words = name_words(r["p_name"])
        if words:
            known[words] = min(known.get(words, r["cluster_id"]), r["cluster_id"])
    want = {}
    for line in rows(d, "offer_lines"):
        o = parse_object(line["line"])
        if o is None or set(problems(o, OFFER_PROPERTIES)) - {"cluster_invalid"}:
            continue
        words = name_words(unwrap(resolve(as_maps(o["identifiers"]), as_maps(o["schema.org_properties"]), "name")[1]))
        likeness = [(-len(words & k) / len(words | k), cluster) for k, cluster in known.items() if 10 * len(words & k) >= 6 * len(words | k)]
        score, cluster = min(likeness, default=(None, None))
        want[line["line_no"]] = (cluster, None if score is None else -score)
    found = name_jobs.match_new_offers(spark, d).collect()
    assert {r.line_no: (r.cluster_id, r.score) for r in found} == want and len(found) == len(want)


def test_alike_names_of_any_length(spark):
    """Made-up names of one to thirty words against a comparison of all pairs."""
    rng = random.Random(3)
    made = [sorted(rng.sample("abcdefghijklmnopqrstuvwxyz0123456789", rng.choice([1, 2, 4, 6, 9, 10, 11, 12, 20, 30]))) for _ in range(80)]
    made += [sorted({*m[1:], rng.choice("ABC")}) for m in made]
    known = [(m, i % 7) for i, m in enumerate(made) if i % 3]
    found = names.most_alike(spark.createDataFrame([(m,) for m in made], "words array<string>"),
                             spark.createDataFrame(known, "words array<string>, cluster_id long"), 60).collect()
    want = {}
    for m in made:
        scores = [(-len({*m} & {*k}) / len({*m} | {*k}), c) for k, c in known if 10 * len({*m} & {*k}) >= 6 * len({*m} | {*k})]
        if scores:
            want[tuple(m)] = min(scores)
    assert {tuple(r["words"]): (-r["score"], r["cluster_id"]) for r in found} == want


def test_common_words_bring_no_pairs(spark):
    """Made-up names that differ in one of eight words: a thousand names would form a million pairs."""
    shared = [F.lit(w) for w in ("a4", "black", "box", "pen", "red", "steel", "wall")]
    made = spark.range(1000).select(F.array(*shared, F.concat(F.lit("x"), "id")).alias("words"))
    assert names._long_pairs(made, made, 60).isEmpty()


def test_linked_names_are_ordered_once(spark):
    """Made-up names of three clusters; both sides of the join read the same stored order of words."""
    rng = random.Random(5)
    made = sorted({(i % 3, tuple(sorted(rng.sample("abcdefghijkl", rng.randint(1, 8))))) for i in range(90)})
    rows = [(i, cluster, list(words)) for i, (cluster, words) in enumerate(made)]
    found = names.linked_names(spark.createDataFrame(rows, "id long, cluster_id long, words array<string>"), 75)
    assert "collect_list" not in found._jdf.queryExecution().optimizedPlan().toString()
    want = {(a, b) for a, c, v in rows for b, d, w in rows if a != b and c == d and len(v) <= len(w) and 4 * len({*v} & {*w}) >= 3 * len(v)}
    assert set(map(tuple, found.collect())) == want


def test_mixed_clusters(spark, tables):
    d, loaded = tables
    clusters = defaultdict(set)
    for r in loaded:
        if name_words(r["p_name"]):
            clusters[r["cluster_id"]].add(r["p_name"])
    want = set()
    for cluster, names in clusters.items():
        groups = []
        for name in names:
            words = name_words(name)
            near = [g for g in groups if any(4 * len(words & name_words(m)) >= 3 * min(len(words), len(name_words(m))) for m in g)]
            groups = [g for g in groups if g not in near] + [{name}.union(*near)]
        want |= {(cluster, name, min(g, key=str.encode), len(groups)) for g in groups for name in g}
    found = name_jobs.split_mixed_clusters(spark, d).collect()
    assert set(map(tuple, found)) == want and len(found) == len(want)


def test_catalogue(spark, tables):
    d, loaded = tables
    products = [r.asDict() for r in product_jobs.ingest_products_v2(spark, d).collect()]
    listed = defaultdict(set)
    for r in product_jobs.explode_identifiers(spark, d).collect():
        listed[r.prod_id].add(r.id_val)
    texts = sorted({r["p_price"] for r in loaded} | {r["price"] for r in products}, key=str)
    amount = dict(map(tuple, spark.createDataFrame([(t,) for t in texts], "p string").select("p", price_amount(F.col("p"))).collect()))
    votes, ids, sources = defaultdict(set), defaultdict(set), defaultdict(set)
    for kind, table, fields in (("offer", loaded, {"title": "p_name", "brand": "p_brand"}), ("product", products, {"title": "title", "brand": "brand", "category": "category"})):
        for r in table:
            cluster, source = r["cluster_id"], (kind, r["key" if kind == "offer" else "id"])
            sources[cluster].add(source)
            for field, column in fields.items():
                votes[cluster, field].add(((r[column] or "").strip(WS), source))
            votes[cluster, "price"].add((amount[r["p_price" if kind == "offer" else "price"]], source))
            ids[cluster] |= {(v or "").strip(WS) for v in ((r["p_sku"], r["p_productid"]) if kind == "offer" else listed[r["id"]])}

    def most(cluster, field):
        n = Counter(v for v, _ in votes[cluster, field] if v)
        return min(n, key=lambda v: (-n[v], v if field == "price" else v.encode()), default=None)

    found = name_jobs.product_catalogue(spark, d).collect()
    assert len(found) == len(sources)
    for r in found:
        c = r.cluster_id
        assert (r.title, r.brand, r.category, r.price) == tuple(most(c, f) for f in ("title", "brand", "category", "price"))
        assert r.identifiers == sorted(ids[c] - {""}, key=str.encode)
        assert (r.offers, r.products) == tuple(sum(k == kind for k, _ in sources[c]) for kind in ("offer", "product"))
