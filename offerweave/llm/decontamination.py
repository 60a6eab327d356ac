"""Search of benchmark items inside training texts.

The items form an inverted index over pairs of adjacent words with BM25 weights, divided by
each item's own score, so that a passage which holds a whole item scores about one for it.
Every passage of every text is a query. Postings are kept in blocks with their largest
weight, and the search (block-max WAND) skips items that cannot reach the threshold. Items it
returns are verified: the passage must hold most of the question's five-word shingles and
most of the answer's words.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerweave.sources.tables import read_table

BLOCK = 32
SHINGLE = 5
WORD = re.compile(r"[^\W_]+")
HIT = "item_id long, first_word long, score double, question_overlap double, answer_overlap double"


def split_words(text: str) -> list[str]:
    """Runs of letters and digits in lower case, so that punctuation and quotation marks make no difference."""
    return WORD.findall(text.lower())


def split_item(text: str) -> tuple[list[str], list[str]]:
    """Question and answer of an item: the answer is its last line, or its last sentence."""
    head, _, tail = text.strip().rpartition("\n")
    if not head:
        parts = re.split(r"(?<=[.!?])\s+", text.strip())
        head, tail = " ".join(parts[:-1]), parts[-1]
    question, answer = split_words(head), split_words(tail)
    return (question, answer) if question else (answer, [])


def _shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


class ItemIndex:
    """BM25 postings over word pairs, in blocks with their largest weight."""

    def __init__(self, items: Iterable[tuple[int, str]], k1: float = 1.2, b: float = 0.75) -> None:
        texts = {i: t for i, t in items if i is not None and len(split_words(t or "")) > 1}
        self.ids = sorted(texts)
        self.parts = [split_item(texts[i]) for i in self.ids]
        pairs = [Counter(zip(words, words[1:])) for words in (q + a for q, a in self.parts)]
        self.longest = max((len(q) + len(a) for q, a in self.parts), default=0)
        mean = sum(p.total() for p in pairs) / max(1, len(pairs))
        held = Counter(pair for p in pairs for pair in p)
        self.postings: dict[tuple[str, str], tuple[list[int], list[float], list[float]]] = defaultdict(lambda: ([], [], []))
        for item, found in enumerate(pairs):
            norm = k1 * (1 - b + b * found.total() / mean)
            weight = {p: math.log(1 + (len(pairs) - held[p] + 0.5) / (held[p] + 0.5)) * n * (k1 + 1) / (n + norm)
                      for p, n in found.items()}
            own = sum(weight.values())
            for pair, w in weight.items():
                items_, weights, _ = self.postings[pair]
                items_.append(item)
                weights.append(w / own)
        for _, weights, blocks in self.postings.values():
            blocks += [max(weights[i:i + BLOCK]) for i in range(0, len(weights), BLOCK)]
        self.postings = dict(self.postings)
        self.highest = {pair: max(blocks) for pair, (_, _, blocks) in self.postings.items()}

    def search(self, pairs: Iterable[tuple[str, str]], threshold: float) -> list[tuple[int, float]]:
        """All items that score at least ``threshold`` for a passage, by block-max WAND."""
        cursors = [[0, *self.postings[p], self.highest[p]] for p in set(pairs)]
        found = []
        while cursors:
            cursors.sort(key=lambda c: c[1][c[0]])
            bound, pivot = 0.0, None
            for c in cursors:
                bound += c[4]
                if bound >= threshold:
                    pivot = c[1][c[0]]
                    break
            if pivot is None:
                break
            upto = [c for c in cursors if c[1][c[0]] <= pivot]
            for c in upto:  # forward to the pivot; items in between cannot reach the threshold
                c[0] = bisect_left(c[1], pivot, c[0])
            at = [c for c in upto if c[0] < len(c[1]) and c[1][c[0]] == pivot]
            if sum(c[3][c[0] // BLOCK] for c in at) >= threshold:
                score = sum(c[2][c[0]] for c in at)
                if score >= threshold:
                    found.append((pivot, score))
            for c in at:
                c[0] += 1
            cursors = [c for c in cursors if c[0] < len(c[1])]
        return found

    def find(self, text: str | None, threshold: float, overlap: float) -> list[tuple[int, int, float, float, float]]:
        """Verified items in a text: ``item_id, first_word, score, question_overlap, answer_overlap``.

        Passages are twice as long as the longest item and start at every such length, so each
        stretch of an item's length lies whole in one of them.
        """
        words = split_words(text or "")
        highest = self.highest
        places = [i for i, pair in enumerate(zip(words, words[1:])) if pair in highest]
        passages = defaultdict(list)
        for i in places:
            passages[i // self.longest].append(i)
            passages[i // self.longest - 1].append(i)
        best: dict[int, tuple[int, int, float, float, float]] = {}
        for at, inside in passages.items():
            pairs = {(words[i], words[i + 1]) for i in inside}
            if sum(highest[p] for p in pairs) < threshold:
                continue
            start = max(0, at * self.longest)
            passage = words[start:(at + 2) * self.longest + 1]
            for item, score in self.search(pairs, threshold):
                question, answer = self.parts[item]
                wanted, bag = _shingles(question), set(passage)
                held = sum(s in bag for s in answer) / len(answer) if answer else 1.0
                size = min(SHINGLE, len(question))
                there = {tuple(passage[i:i + size]) for i in range(len(passage) - size + 1)}
                part = len(wanted & there) / len(wanted)
                if part >= overlap and held >= overlap and score > best.get(item, (0, 0, 0.0))[2]:
                    best[item] = (self.ids[item], start, score, part, held)
        return list(best.values())


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.8,
                 block_items: int = 20_000) -> DataFrame:
    """One row per document and benchmark item that it holds; clean documents have no row.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Items are taken in blocks
    of about ``block_items``, so the index that goes to every task stays small however many there
    are; each block is searched in all texts. Items of fewer than two words and null texts find
    nothing. Of items that repeat an id within a block the longest text counts.
    """
    blocks = max(1, math.ceil(items.count() / block_items))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {HIT}"
    every = None
    for block in range(blocks):
        chosen = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text")
        index = ItemIndex(sorted(chosen.dropna().collect(), key=lambda r: (r[0], len(r[1]), r[1])))
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for rows in batches:
                yield pd.DataFrame(
                    [(doc_id, *hit) for doc_id, text in zip(rows["doc_id"], rows["text"])
                     for hit in (shared.value.find(text, threshold, overlap) if shared.value.ids else ())],
                    columns=["doc_id", "item_id", "first_word", "score", "question_overlap", "answer_overlap"])

        hits = docs.select("doc_id", "text").mapInPandas(search, schema)
        every = hits if every is None else every.unionByName(hits)
    return every


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in ``documents``."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
