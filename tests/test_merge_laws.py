"""Merge results on a hand-made offer table, and laws that hold for any input."""

from collections import Counter

from conftest import data_dir

from offerweave.operators import merge as M
from offerweave.plans import merge_jobs


def _offers(spark):
    # Made-up offers: each cluster shows one case of agreement or conflict.
    rows = [
        (1, "A", "10"), (1, "A", "12"), (1, "B", "10"),
        (2, "C", "5"), (2, "C", "5"),
        (3, "D", None), (3, "E", None), (3, "F", None),
        (4, None, "7"), (4, None, "8"),
        (5, None, None),
        (6, "G", "1"), (6, "G", "1.0"),
        (7, "", None),
        (1000, "X", "3"), (1000, "Y", "3"),
    ]
    return spark.createDataFrame(rows, "cluster_id bigint, p_name string, p_price string")


def test_hand_made_merge(spark):
    merged, dictionary = M.probabilistic_merge(_offers(spark), below=1000)
    got = sorted(tuple(r) for r in merged.collect())
    assert got == sorted([
        (1, "A", "10", "pn1=1&pp1=1"), (1, "A", "12", "pn1=1&pp1=2"),
        (1, "B", "10", "pn1=2&pp1=1"), (1, "B", "12", "pn1=2&pp1=2"),
        (2, "C", "5", "1"),
        (3, "D", None, "pn2=1"), (3, "E", None, "pn2=2"), (3, "F", None, "pn2=3"),
        (4, None, "7", "pp2=1"), (4, None, "8", "pp2=2"),
        (6, "G", "1", "pp3=1"), (6, "G", "1.0", "pp3=2"),
        (7, "", None, "1"),
    ], key=lambda t: tuple("" if x is None else str(x) for x in t))
    d = Counter((r["var"], round(r["prob"], 12)) for r in dictionary.collect())
    assert d == Counter({("pn2", round(1 / 3, 12)): 3, ("pn1", 0.5): 2, ("pn3", 0.5): 2,
                         ("pp1", 0.5): 2, ("pp2", 0.5): 2, ("pp3", 0.5): 2})


def test_salting_changes_nothing(spark):
    offers = spark.read.parquet(data_dir("sf0.01") + "/loaded_offers.parquet")
    models = [M.attribute_model(offers, a, p) for a, p in {"p_name": "pn", "p_price": "pp"}.items()]
    plain = Counter(tuple(r) for r in M.merge_attributes(models).collect())
    salted = Counter(tuple(r) for r in M.merge_attributes(models, rows_per_task=3).collect())
    assert plain == salted


def test_repeating_offers_changes_nothing(spark):
    offers = _offers(spark)
    once, _ = M.probabilistic_merge(offers)
    twice, _ = M.probabilistic_merge(offers.unionByName(offers))
    assert Counter(tuple(r) for r in once.collect()) == Counter(tuple(r) for r in twice.collect())


def test_probabilities_sum_to_one(spark):
    d = data_dir("sf0.01")
    sums = merge_jobs.cluster_probability_sums(spark, d).collect()
    assert sums and all(abs(r["prob_sum"] - 1.0) < 1e-9 for r in sums)
    fan = {r["cluster_id"]: r["merged_rows"] for r in merge_jobs.merge_fanout(spark, d).collect()}
    assert {r["cluster_id"]: r["rows"] for r in sums} == fan
    per_var = Counter()
    for r in merge_jobs.merge_dictionary(spark, d).collect():
        per_var[r["var"]] += r["prob"]
    assert all(abs(v - 1.0) < 1e-9 for v in per_var.values())


def test_alternative_text(spark):
    d = data_dir("sf0.01")
    for r in merge_jobs.number_alternatives(spark, d).limit(200).collect():
        prob = r["altdef"].split(":")[1]
        assert prob.startswith("0.") and len(prob) == 22
        assert r["label"] == f"{r['var']}={r['alt']}"
