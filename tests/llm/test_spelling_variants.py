"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from offerweave.llm.spelling_variants import count_words, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[start + 1:] == b[start + 1:] if len(a) == len(b) else a[start:] == b[start + 1:])


def by_hand(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, words in near.items():
        best = min(words, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    out = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return out


@pytest.fixture(scope="module")
def counts():
    rng = random.Random(2)
    words = {"".join(rng.choices("abcé÷", k=rng.randint(6, 8))) for _ in range(500)}
    chain = {"colours": 7, "colourss": 40, "colourxss": 300, "colourxxss": 5_000, "x" * 3_000: 90, "x" * 3_001: 9, "aaaaaa": 10, "aaaaaaa": 50}
    return {w: rng.choice([5, 6, 30, 200]) for w in sorted(words)} | chain


def test_variants_equal_all_pairs(spark, counts):
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    assert set(map(tuple, spelling_variants(table).collect())) == by_hand(counts)
    pairs = {(w, v) for w in counts for v in counts if one_edit(w, v)}
    for symbols in (1, 9):
        found = [(r.word, r.near) for r in near_words(table, symbols).collect()]
        assert len(found) == len(pairs) and set(found) == pairs
    assert spelling_variants(table.limit(0)).count() == 0


def test_words_with_typing_errors(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["Français", "FRANÇAIS", "wonder-full", "wonderf1ull", "ÀÉÎabc", "sixsix", "ſeveral", "a×b÷cde", "short"], k=60)) for _ in range(200)]
    docs = [*enumerate(texts), (900, None), (901, ""), (902, "longword" * 5_000), (3, texts[3])]
    wanted = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            check = zlib.crc32(f"{doc_id}:{run}".encode())
            wanted[run[:check % len(run)] + run[check % len(run) + 1:] if check % 199 == 0 else run] += 1
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n int").repartition(3)
    found = {r.word: r.n for r in count_words(table).collect()}
    assert found == {w: n for w, n in wanted.items() if len(w) >= 6 and n >= 5} and len(found) > 6


def test_vocabulary_is_never_broadcast(spark, counts):
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    for found in (near_words(table, 3), spelling_variants(table)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
