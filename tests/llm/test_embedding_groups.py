"""Groups of embeddings against the cosines of all pairs."""

from __future__ import annotations

import numpy as np

from offerweave.llm import embedding_groups
from offerweave.llm.embedding_groups import near_equal_groups


def by_hand(vectors, cosine=0.9):
    ids = list(vectors)
    scaled = [np.array(vectors[i]) / np.abs(vectors[i]).max() for i in ids]
    units = [v / np.linalg.norm(v) for v in scaled]
    near = {i: {j for j, v in zip(ids, units) if i != j and len(u) == len(v) and u @ v >= cosine} for i, u in zip(ids, units)}
    group = {i: i for i in ids}
    for _ in ids:
        group = {i: min([group[i], *(group[j] for j in near[i])]) for i in ids}
    return {i: (len(near[i]), group[i]) for i in ids}


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_groups, "BLOCK", 8)  # so that the larger groups take several blocks
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    vectors = {}
    for i in range(240):  # groups of several sizes with very close members, and equal and scaled ones
        centre = centres[int(12 * rng.random() ** 2)]
        vectors[i] = (centre + 0.01 * rng.standard_normal(16)).tolist() if i % 3 else (centre * (1 + i % 4)).tolist()
    vectors |= {i: rng.standard_normal(16).tolist() for i in range(300, 340)}
    vectors |= {400: [1e300, 1e300], 401: [1e-300, 1e-300], 402: [1.0]}
    useless = {500: None, 501: [], 502: [0.0] * 16, 503: [float("nan")] + [1.0] * 15, 504: [float("inf")] * 16, 505: [None] + [1.0] * 15}
    rows = [(i, v, "clash") for i, v in (vectors | useless).items()]
    rows += [(3, vectors[3], "clash"), (4, None, "clash"), (None, vectors[5], "clash")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links string").repartition(5)
    found = near_equal_groups(table, recall=0.9999).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == by_hand(vectors) | {i: (0, i) for i in useless}
    assert len(found) == len(vectors) + len(useless) and all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert near_equal_groups(table.limit(0)).count() == 0


def test_recall_right_at_the_limit(spark):
    rng = np.random.default_rng(8)
    rows = []
    for i in range(400):  # pairs with a cosine of 0.901
        a, b = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        rows += [(2 * i, a.tolist()), (2 * i + 1, (0.901 * a + np.sqrt(1 - 0.901**2) * b).tolist())]
    found = near_equal_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert found.filter("n_links = 1").count() >= 0.97 * len(rows)
