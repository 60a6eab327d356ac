"""Ranked search against a direct computation over all terms of all texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from offerweave.llm.lexical_search import best_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_hand(docs, items, top):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    total = sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item_id in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item_id for t in terms(text)}
        scores = []
        for doc_id, c in counts:
            norm = 50 + 50 * c.total() * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * norm))
                        for t in wanted if t in c)
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top])]
    return sorted(out)


def test_best_documents(spark):
    rng = random.Random(4)
    some = ["Été", "x1", "a", "B", "b c", "c-d", "d\x85", "the", "THE", "e_f", "日本", "ſ", "İ"]
    docs = [(i, rng.choice([" ", ", ", "\n", "__"]).join(rng.choices(some, k=rng.randint(1, 30)))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, " ., "), (7, docs[7][1]), (903, "the " * 50_000 + "日本"), (904, "bthe thea")]
    items = [(1, "The été!"), (2, "x1 x1 日本 a"), (3, None), (4, ""), (5, "nowhere"), (6, "b"), (6, "c d\x85"), (7, "b c e")]
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, score string").repartition(5)
    wanted = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, rank int")
    for top in (3, 1_000):
        assert sorted(map(tuple, best_documents(table, wanted, top).collect())) == by_hand(docs, items, top)


def test_search_of_and_in_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(docs.limit(0), items).count() == 0
    assert best_documents(docs, items.limit(0)).count() == 0
    assert best_documents(docs, items).collect()[0][:3] == (1, 1, 1)
