"""Trust, search, draws and upkeep of the merge, compared with loops over plain rows."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pytest
from conftest import data_dir
from offer_tables import corpus_records, rows
from oracle import rows_of
from pyspark.sql import functions as F

from offerweave.functions.prices import price_amount
from offerweave.plans import merge_jobs, trust_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    d = data_dir(request.param)
    return d, rows(d, "loaded_offers")


def distinct(offers, attr):
    values = defaultdict(set)
    for r in offers:
        if r[attr] is not None:
            values[r["cluster_id"]].add(r[attr])
    return values


def test_trusted_values(spark, tables):
    d, offers = tables
    hosts = defaultdict(set)
    for k in rows(d, "offer_keys"):
        if "://" in k["url"]:
            hosts[k["key"]].add(re.split("[/?#]", k["url"].split("://", 1)[1])[0].split(":")[0].lower())
    claims = {(h, a, r["cluster_id"], r[a]) for r in offers for h in hosts[r["key"]] for a in ("p_name", "p_price") if r[a] is not None}
    values = defaultdict(set)
    for _, a, cluster, value in claims:
        values[a, cluster].add(value)
    claims = [c for c in claims if len(values[c[1:3]]) > 1]
    trust = dict.fromkeys((c[0] for c in claims), 1.0)
    for _ in range(10):
        support, own = defaultdict(float), defaultdict(list)
        for c in claims:
            support[c[1:]] += trust[c[0]]
        best = {q: max(support[(*q, v)] for v in found) for q, found in values.items() if len(found) > 1}
        for c in claims:
            own[c[0]].append(support[c[1:]] / best[c[1:3]])
        trust = {h: (1 + sum(s)) / (1 + len(s)) for h, s in own.items()}
    found = {(r.attr, r.cluster_id, r.value): r for r in trust_jobs.trusted_value_probabilities(spark, d).collect()}
    assert found.keys() == support.keys() and found
    for key, r in found.items():
        assert math.isclose(r.prob, support[key] / sum(support[(*key[:2], v)] for v in values[key[:2]]), rel_tol=1e-9)
        assert r.hosts == sum(c[1:] == key for c in claims)


def test_search_equals_sum_over_merged_rows(spark, tables):
    d, _ = tables
    merged = merge_jobs.merged_row_probability(spark, d)
    for word, limit in (("portable", 50), ("A", 1_000)):
        matches = F.lower("p_name").contains(word.lower()) & (price_amount(F.col("p_price")) <= limit)
        want = {r.cluster_id: r.prob for r in merged.where(matches).groupBy("cluster_id").agg(F.sum("prob").alias("prob")).collect()}
        found = {r.cluster_id: r.prob for r in trust_jobs.uncertain_offer_search(spark, d, word, limit).collect()}
        assert found.keys() == want.keys() and all(math.isclose(found[c], want[c], rel_tol=1e-9) for c in want)
    assert found


def test_possible_worlds(spark, tables):
    d, offers = tables
    names, prices = distinct(offers, "p_name"), distinct(offers, "p_price")
    worlds = 10
    drawn = {(r.world, r.cluster_id): (r.p_name, r.p_price) for r in trust_jobs.sample_possible_worlds(spark, d, worlds).collect()}
    assert drawn.keys() == {(w, c) for w in range(1, worlds + 1) for c in names.keys() | prices.keys()}
    for side, values in ((0, names), (1, prices)):
        assert all(pair[side] in values.get(c, {None}) for (_, c), pair in drawn.items())
        open_ = {c: v for c, v in values.items() if len(v) > 1}
        draws = worlds * len(open_)
        mean = sum(1 / len(v) for v in open_.values()) / len(open_)
        first = sum(drawn[w, c][side] == min(v, key=str.encode) for w in range(1, worlds + 1) for c, v in open_.items()) / draws
        again = sum(drawn[w, c][side] == drawn[w - 1, c][side] for w in range(2, worlds + 1) for c in open_) / (draws - len(open_))
        assert abs(first - mean) < 3 / math.sqrt(draws) and abs(again - mean) < 3 / math.sqrt(draws - len(open_))
    other = {(r.world, r.cluster_id): (r.p_name, r.p_price) for r in trust_jobs.sample_possible_worlds(spark, d, worlds, seed=2).collect()}
    assert other.keys() == drawn.keys() and other != drawn


def test_refreshed_merge_equals_full_merge(spark, tables, tmp_path):
    d, offers = tables
    columns = "cluster_id long, p_name string, p_price string"
    new = [(r["cluster_id"], r["p_name"], r["p_price"]) for r in corpus_records(d)]
    every = spark.createDataFrame([(r["cluster_id"], r["p_name"], r["p_price"]) for r in offers] + new, columns)
    merged, dictionary = map(rows_of, merge_jobs.write_merge(every, f"{tmp_path}/full"))
    assert rows_of(merge_jobs.refresh_merge_after_batch(spark, d, output_dir=f"{tmp_path}/kept")) == merged
    assert rows_of(spark.read.parquet(f"{tmp_path}/kept/dictionary")) == dictionary
    again = merge_jobs.refresh_merge(spark.createDataFrame(new[::-1], columns), f"{tmp_path}/kept")
    assert tuple(map(rows_of, again)) == (merged, dictionary)


def test_parts_of_the_merge(spark, tables):
    """Conditions of values, dictionary texts and the cluster bound, from the distinct values."""
    d, offers = tables
    conditions, texts = {}, {}
    for attr, prefix in (("p_name", "pn"), ("p_price", "pp")):
        number, parts = 0, []
        for cluster, values in sorted(distinct(offers, attr).items()):
            number += len(values) > 1
            for alt, value in enumerate(sorted(values, key=str.encode), 1):
                conditions[attr, cluster, value] = f"{prefix}{number}={alt}" if len(values) > 1 else "1"
                if len(values) > 1:
                    parts.append(f"{prefix}{number}={alt}:{1 / len(values):.3f}")
        texts[attr] = parts
    found = merge_jobs.annotate_values(spark, d).collect()
    assert {(r.attr, r.cluster_id, r.value): r.sentence for r in found} == conditions and len(found) == len(conditions)
    for row in merge_jobs.dictionary_string(spark, d).collect():
        items = [item.rsplit(":", 1) for item in row.vardef.split(";")]
        assert [f"{name}:{float(p):.3f}" for name, p in items] == texts[row.attr]
    below = merge_jobs.filter_clusters_below(spark, d, below=80)
    assert rows_of(below) == rows_of(merge_jobs.probabilistic_merge(spark, d).where("cluster_id < 80"))
    assert rows_of(merge_jobs.publish_uncertain_table(spark, d, name="published")) == rows_of(merge_jobs.probabilistic_merge(spark, d))


def test_snapshots_keep_disk_use_flat(spark, tmp_path):
    from offerweave.sources.sinks import publish_snapshot
    opened = publish_snapshot(spark.range(5), str(tmp_path), "numbers")
    for n in range(6, 9):
        if n < 8:
            assert opened.count() == 5  # a reader keeps its version
        assert publish_snapshot(spark.range(n), str(tmp_path), "numbers").count() == n
    assert len(list(tmp_path.glob("slot=*"))) == 3
