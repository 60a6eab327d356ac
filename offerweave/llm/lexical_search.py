"""Ranked search of benchmark items in all texts, without an index of the texts.

The terms of all items go to every task as one Aho-Corasick automaton. Each pattern is a term between
two guards, and texts are scanned with a guard for every run of other characters, so only whole
terms match. A first scan counts the documents that hold each term; a second one scores every
document for every item and keeps the best of each task, from which the best of all follow.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerweave.sources.tables import read_table

# Bytes of a term stay, A to Z in lower case; all others become a guard. Bytes from 0x80 on only occur
# in characters beyond ASCII, which all belong to terms.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
ITEM_BYTES = 16_000_000  # of item texts whose terms go to the tasks at once
SCORES = 2_000_000  # numbers held at once while documents are scored


def fold(text: str | None) -> bytes:
    """The terms of a text as UTF-8, with spaces between them."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLDED)


class ItemTerms:
    """The terms of some items as an automaton, with the items that each term belongs to."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        terms: dict[int, set[bytes]] = {}
        for item, text in items:
            terms.setdefault(item, set()).update(fold(text).split())
        terms = {item: found for item, found in sorted(terms.items()) if found}
        numbers = {term: i for i, term in enumerate(sorted(set().union(*terms.values())))}
        self.ids = np.array(list(terms), np.int64)
        self.size = len(numbers)
        # The terms of all items one after another, and where each item starts.
        self.terms = np.array([numbers[t] for found in terms.values() for t in sorted(found)], np.int64)
        self.starts = np.cumsum([0, *map(len, terms.values())])[:-1]
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term, i in numbers.items():
            self.automaton.add_word(f" {term.decode('latin-1')} ", i)
        self.automaton.make_automaton()

    def count(self, folded: bytes) -> Counter[int]:
        """How often each term occurs in a folded text."""
        return Counter(map(itemgetter(1), self.automaton.iter(f" {folded.decode('latin-1')} ")))


class Best:
    """The best documents of each item so far."""

    def __init__(self, items: int, top: int) -> None:
        self.top, self.least = top, np.ones(items, np.int64)
        self.rows = np.empty((3, 0), np.int64)  # item, score, document

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take in one row of scores for each document."""
        doc, item = np.nonzero(scores >= self.least)
        rows = np.concatenate([self.rows, [item, scores[doc, item], docs[doc]]], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, place < self.top]
        full = rows[:, place == self.top - 1]
        self.least[full[0]] = full[1]


def best_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents of each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Scores are sums over an item's
    terms that grow with a term's rarity and its occurrences in the document, and shrink with the
    document's length, in whole numbers. Only scores above 0 count; equal ones go by ``doc_id``. Null and
    empty texts have no terms and find nothing. Each row of ``docs`` is a document, also if it repeats an
    id; items that repeat an id are one item with all their terms. Rows with a null id are left out.
    The terms of about ``ITEM_BYTES`` of items are searched at once; more items take more scans.
    """
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.filter("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / ITEM_BYTES) or 1
    parts = [_search(docs, items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), top) for block in range(blocks)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def _search(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    """The best documents of every task for each item."""
    spark = docs.sparkSession
    terms = ItemTerms([tuple(row) for row in items.collect()])
    if not terms.size:
        return spark.createDataFrame([], "item_id long, doc_id long, score long")
    shared = spark.sparkContext.broadcast(terms)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = shared.value
        held = np.zeros(terms.size + 2, np.int64)  # documents with each term; with any; terms of all
        for rows in batches:
            for text in rows["text"]:
                folded = fold(text)
                if n := len(folded.split()):
                    held[list(terms.count(folded))] += 1
                    held[-2:] += 1, n
        yield pd.DataFrame({"term": np.arange(len(held)), "n": held})

    # One row for each term of the items.
    sums = dict(docs.select("text").mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n")).collect())
    every, length = sums.get(terms.size, 0), sums.get(terms.size + 1, 0)
    weights = np.array([math.floor(1000 * math.log((2 * every + 2) / (2 * sums.get(i, 0) + 1))) for i in range(terms.size)], np.int64)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = shared.value
        best = Best(len(terms.ids), top)
        step = max(1, SCORES // len(terms.ids))
        for rows in batches:
            for start in range(0, len(rows), step):
                part = rows.iloc[start:start + step]
                scores = np.zeros((len(part), len(terms.ids)), np.int64)
                for i, text in enumerate(part["text"]):
                    folded = fold(text)
                    found = terms.count(folded)
                    if found:
                        at, tf = np.array(list(found)), np.array(list(found.values()))
                        norm = 50 + 50 * len(folded.split()) * every // length
                        gain = np.zeros(terms.size, np.int64)
                        gain[at] = weights[at] * (1_000_000_000 * tf // (1000 * tf + 20 * norm))
                        scores[i] = np.add.reduceat(gain[terms.terms], terms.starts)
                best.add(part["doc_id"].to_numpy(), scores)
        item, points, doc = best.rows
        yield pd.DataFrame({"item_id": terms.ids[item], "doc_id": doc, "score": points})

    return docs.mapInPandas(score, "item_id long, doc_id long, score long")


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best of ``documents`` for each item of ``benchmark``."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
