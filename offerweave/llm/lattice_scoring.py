"""Likelihood of texts under a subword unigram model, summed over all segmentations.

The pieces come from an existing subword vocabulary. A word can be cut into pieces in many
ways; its probability is the sum over all of them, found by the forward recursion over the
word's lattice in log space. Pieces never span two words, so a text's probability is the
product over its words and one end mark. Piece weights start from the vocabulary's own order
and are re-estimated on the training texts with expected piece counts (forward-backward).

Whole words of the training texts join the lattice as one more way to write a word. They
hold their counts less a discount, and the discounts' mass goes to the pieces, which thus
stand in for the words that training has not seen.

All work per word is done once per distinct word, in a table of word counts. Frequent words
are then looked up in a small broadcast table, all others through a join.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import compress, repeat

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerweave.llm.common import ascii_lower
from offerweave.sources.tables import read_table, stored

WORD = re.compile("[^\x20\x09-\x0d]+")
START = "▁"
LOG10 = math.log(10)
SHORT = 25


def piece_weights(model: bytes) -> dict[str, float]:
    """Natural-log weights of a vocabulary's pieces, falling with their rank.

    Bytes stand for characters without a piece. The weights sum to one.
    """
    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    rank = {}
    for i in range(vocabulary.get_piece_size()):
        if not vocabulary.is_control(i) and not vocabulary.is_unknown(i):
            rank[vocabulary.id_to_piece(i)] = 40_000 if vocabulary.is_byte(i) else 20 - min(0, vocabulary.get_score(i))
    total = math.log(sum(1 / r for r in rank.values()))
    return {piece: -math.log(r) - total for piece, r in rank.items()}


class Lattice:
    """All ways to write a word with weighted pieces."""

    def __init__(self, weights: dict[str, float]) -> None:
        self.weights = weights
        self.longest = max(map(len, weights))
        self.chances = {piece: math.exp(weight) for piece, weight in weights.items()}
        self.bytes = [weights[f"<0x{b:02X}>"] for b in range(256)]
        # What pieces begin with, 0 if that is no piece itself: longer texts need no look-up after a miss.
        self.begun = {piece[:i]: 0.0 for piece in weights for i in range(1, len(piece))} | self.chances

    def __reduce__(self) -> tuple:
        return Lattice, (self.weights,)

    def edges(self, text: str) -> Iterator[tuple[int, int, str | None, float]]:
        """``(start, end, piece, log weight)`` in order of start; None for a character written in bytes."""
        get, n = self.weights.get, len(text)
        for i in range(n):
            single = get(text[i])
            yield i, i + 1, text[i] if single is not None else None, (
                sum(self.bytes[b] for b in text[i].encode("utf-8", "replace")) if single is None else single)
            for j in range(i + 2, min(n, i + self.longest) + 1):
                weight = get(text[i:j])
                if weight is not None:
                    yield i, j, text[i:j], weight

    def log_probability(self, word: str) -> float:
        """Natural log of the word's probability over all segmentations."""
        text = START + word
        forward = [0.0] + [-math.inf] * len(text)
        for i, j, _, weight in self.edges(text):
            forward[j] = _log_add(forward[j], forward[i] + weight)
        return forward[-1]

    def expected_counts(self, word: str, into: dict[str, float]) -> None:
        """Add how often each piece is expected in ``word``."""
        text = START + word
        if len(text) <= SHORT and self._short_counts(text, into):
            return
        edges = list(self.edges(text))
        forward = [0.0] + [-math.inf] * len(text)
        for i, j, _, weight in edges:
            forward[j] = _log_add(forward[j], forward[i] + weight)
        backward = [-math.inf] * len(text) + [0.0]
        for i, j, piece, weight in reversed(edges):
            through = weight + backward[j]
            backward[i] = _log_add(backward[i], through)
            share = math.exp(forward[i] + through - forward[-1])
            if piece is not None:
                into[piece] += share
            else:
                for b in text[i].encode("utf-8", "replace"):
                    into[f"<0x{b:02X}>"] += share


    def _short_counts(self, text: str, into: dict[str, float]) -> bool:
        """The same without logarithms; False if a character has no piece or the product is too small."""
        get, n = self.begun.get, len(text)
        forward, backward, edges = [1.0] + [0.0] * n, [0.0] * n + [1.0], []
        for i in range(n):
            if text[i] not in self.chances:
                return False
            here = forward[i]
            for j in range(i + 1, n + 1):
                if (chance := get(piece := text[i:j])) is None:
                    break
                if chance:
                    forward[j] += here * chance
                    edges.append((i, j, piece, chance))
        if forward[n] < 1e-290:
            return False
        for i, j, piece, chance in reversed(edges):
            through = chance * backward[j]
            backward[i] += through
            into[piece] += forward[i] * through / forward[n]
        return True


class Lattices:
    """Lattices over the same pieces with other weights, such as those of several languages.

    Each word is cut once for all of them, and what two words begin with is summed once; sorted
    words gain most.
    """

    def __init__(self, weights: list[dict[str, float]]) -> None:
        self.weights, self.single = weights, [Lattice(w) for w in weights]
        self.chances = [[lattice.chances[piece] for lattice in self.single] for piece in weights[0]]
        # What pieces end with: the piece's row in ``chances``, or -1 if that is no piece itself.
        self.ended = {piece[i:]: -1 for piece in weights[0] for i in range(1, len(piece))}
        self.ended |= {piece: i for i, piece in enumerate(weights[0])}

    def __reduce__(self) -> tuple:
        return Lattices, (self.weights,)

    def _in_bytes(self, character: str) -> int:
        """A new row for a character without a piece."""
        self.ended[character] = len(self.chances)
        self.chances.append([math.exp(sum(x.bytes[b] for b in character.encode("utf-8", "replace"))) for x in self.single])
        return self.ended[character]

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """Natural log of each word's probability (rows) in each lattice (columns)."""
        # Nodes are the beginnings of words; those of one length follow from shorter ones.
        levels = [([], [], [], []) for _ in range(SHORT + 1)]
        get, before, path, nodes, last = self.ended.get, "", [0], 1, []
        for word in words:
            text = START + word
            if len(text) > SHORT:
                last.append(0)
                continue
            same = len(os.path.commonprefix((before, text)))
            del path[same + 1:]
            for j in range(same + 1, len(text) + 1):
                targets, firsts, sources, pieces = levels[j]
                targets.append(nodes)
                firsts.append(len(sources))
                if get(text[j - 1], -1) < 0:
                    self._in_bytes(text[j - 1])
                for i in range(j - 1, -1, -1):
                    if (piece := get(text[i:j])) is None:
                        break
                    if piece >= 0:
                        sources.append(path[i])
                        pieces.append(piece)
                path.append(nodes)
                nodes += 1
            before = text
            last.append(path[-1])
        weights, chance = np.array(self.chances), np.zeros((nodes, len(self.single)))
        chance[0] = 1.0
        for targets, firsts, sources, pieces in levels:
            if targets:
                chance[targets] = np.add.reduceat(chance[sources] * weights[pieces], firsts, axis=0)
        found = chance[last]
        # Long words and products near the smallest number are summed in logarithms.
        rest = np.flatnonzero((np.array(last) == 0) | (found.min(axis=1) < 1e-290))
        found[rest] = 1.0
        found = np.log(found)
        for i in rest:
            found[i] = [lattice.log_probability(words[i]) for lattice in self.single]
        return found


def _log_add(a: float, b: float) -> float:
    if a < b:
        a, b = b, a
    return a if b == -math.inf else a + math.log1p(math.exp(b - a))


def word_counts(docs: DataFrame, kinds: list) -> DataFrame:
    """``word, n, seen, by_kind``: occurrences of each distinct word in all texts, where ``train``
    holds, and of those in each of ``kinds`` and, as the last entry, in all other kinds."""
    place = {kind: i for i, kind in enumerate(kinds)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            counts = defaultdict(Counter)
            for text, train, kind in zip(rows["text"], rows["train"], rows["kind"]):
                counts[place.get(kind, len(kinds)) if train else -1].update(WORD.findall(text or ""))
            for at, found in filter(lambda kind: kind[1], counts.items()):
                yield pd.DataFrame({"word": list(found), "at": at, "n": list(found.values())})

    rows = docs.select(ascii_lower(F.col("text")).alias("text"), "train", "kind")
    sums = [F.coalesce(F.sum(F.when(F.col("at") == i, F.col("n"))), F.lit(0)) for i in range(len(kinds) + 1)]
    return rows.mapInPandas(count, "word string, at int, n long").groupBy("word").agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("at") >= 0, F.col("n"))), F.lit(0)).alias("seen"),
        F.array(*sums).alias("by_kind"))


def fit_weights(words: DataFrame, weights: list[dict[str, float]], rounds: int) -> list[dict[str, float]]:
    """Re-estimate each kind's piece weights on the distinct words of its training texts.

    One row per kind and piece comes back, at most the vocabulary's size for each kind.
    """

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattices = [(lattice, defaultdict(float)) for lattice in shared.value]
        for rows in batches:
            for word, by_kind in zip(rows["word"], rows["by_kind"]):
                for (lattice, counts), seen in zip(lattices, by_kind):
                    if seen:
                        lattice.expected_counts(word, counts)
        for kind, (_, counts) in enumerate(lattices):
            if counts:
                yield pd.DataFrame({"kind": kind, "piece": list(counts), "n": list(counts.values())})

    for _ in range(rounds):
        shared = words.sparkSession.sparkContext.broadcast([Lattice(w) for w in weights])
        summed = words.select("word", "by_kind").mapInPandas(expect, "kind int, piece string, n double")
        counts = [{} for _ in weights]
        for kind, piece, n in summed.groupBy("kind", "piece").agg(F.sum("n")).collect():
            counts[kind][piece] = n
        # One occurrence in all is spread by the former weights, so that no piece becomes impossible.
        totals = [math.log(sum(c.values()) + 1) for c in counts]
        weights = [{p: math.log(c.get(p, 0.0) + math.exp(w)) - total for p, w in before.items()}
                   for before, c, total in zip(weights, counts, totals)]
    return weights


def score_texts(docs: DataFrame, model: bytes, head_share: float = 1e-6, rounds: int = 4,
                max_kinds: int = 8) -> DataFrame:
    """Score every text under a model learned from the rows where ``train`` holds.

    ``docs`` has ``doc_id``, ``text``, ``train`` and ``kind``. Each of the ``max_kinds`` most frequent
    kinds of training texts, such as languages, has word and piece weights of its own, and all further
    kinds share theirs; between the two stand the word weights of all texts. A text's kind is not looked at when it is scored: its
    probability is the sum over all kinds. Result per document: ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` (log10 under add-one word counts) and ``score`` (log10 of the
    text's probability over all kinds and segmentations). A token is a word or the end of a text; null
    and empty texts have the end alone. Without training rows the vocabulary's own weights hold.
    Rows that repeat both id and text come back once.

    Words above ``head_share`` of all tokens, at most ``1 / head_share`` of them, are broadcast.
    Piece weights are fitted in ``rounds`` passes on the words above that share of the training
    texts, and then in one on all words of the training texts.
    """
    spark = docs.sparkSession
    per_kind = docs.groupBy("kind").agg(F.count(F.when(F.col("train"), 1)).alias("texts")).filter("texts > 0")
    train_texts = per_kind.agg(F.coalesce(F.sum("texts"), F.lit(0))).first()[0]
    largest = per_kind.orderBy(F.desc("texts"), "kind").limit(max_kinds).collect() or [(None, 0)]
    ends = [row[1] for row in largest]
    if (others := train_texts - sum(ends)):
        ends.append(others)
    ends = np.array(ends, float)
    words = stored(word_counts(docs, [row[0] for row in largest]).withColumn(
        "by_kind", F.slice("by_kind", 1, len(ends))).sortWithinPartitions("word"), "word_counts")

    # Tokens and distinct words of all training texts, then of each kind.
    every = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    counts = [F.col("seen"), *[F.col("by_kind")[i] for i in range(len(ends))]]
    row = words.agg(
        *[F.coalesce(F.sum(c), F.lit(0)) for c in counts], *[F.count(F.when(c > 0, 1)) for c in counts],
        F.count(F.when(F.col("seen") == 1, 1)), F.count(F.when(F.col("seen") == 2, 1))).first()
    total, distinct = row[0] + train_texts, row[len(counts)]
    once, twice = row[-2:]
    discount = (once + 0.5) / (once + 2 * twice + 1)
    tokens = np.maximum(1, np.array(row[1:len(counts)]) + ends)
    spread = np.where(ends > 0, discount * np.array(row[len(counts) + 1:-2]) / tokens, 1.0)
    all_spread = math.log(discount * distinct / total) if distinct else 0.0
    smooth = math.log10(total + distinct + (train_texts > 0) + 1)

    frequent = F.col("n") > head_share * every
    weights = fit_weights(words.filter(F.col("seen") > head_share * row[0]), [piece_weights(model)] * len(ends), rounds)
    weights = fit_weights(words.filter("seen > 0"), weights, 1)
    shared = spark.sparkContext.broadcast(Lattices(weights))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            seen, by_kind = rows["seen"].to_numpy(), np.stack(rows["by_kind"].to_numpy())
            pieces = shared.value.log_probabilities(rows["word"].tolist())
            whole = np.maximum(seen - discount, 0) / max(1, total)
            with np.errstate(divide="ignore"):
                backed = np.logaddexp(np.log(whole)[:, None], all_spread + pieces)
                values = np.logaddexp(np.log(np.maximum(by_kind - discount, 0) / tokens), np.log(spread) + backed)
            yield pd.DataFrame({"word": rows["word"], "n": rows["n"], "values": list(np.column_stack(
                [seen > 0, np.log10(seen + 1) - smooth, values / LOG10]))})

    # values: known or not, base score, score in each kind; those of a text are the sums over its tokens.
    weighed = stored(words.mapInPandas(weigh, "word string, n long, values array<double>"), "word_scores")
    head = [(w, v) for w, _, v in weighed.filter(frequent).toLocalIterator()]
    end = [train_texts > 0, math.log10(train_texts + 1) - smooth, *np.log10(np.maximum(ends, 1) / tokens)]
    table = spark.sparkContext.broadcast(({w: i for i, (w, _) in enumerate(head, 1)}, np.array([end, *[v for _, v in head]])))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, values = table.value
        for rows in batches:
            words, times, sizes, parts, tokens = [], [np.empty(0, np.int64)], [], [], []
            for text in rows["text"]:
                found = Counter(WORD.findall(text or ""))
                at = np.fromiter(map(place.get, found, repeat(0)), np.int64, len(found))
                n, frequent = np.fromiter(found.values(), np.int64, len(found)), at > 0
                # The first entry of a text has no word and carries the sums over its end and the frequent words.
                words += None, *compress(found, ~frequent)
                times.append(np.append(1, n[~frequent]))
                sizes.append(len(times[-1]))
                parts.append(values[0] + n[frequent] @ values[at[frequent]])
                tokens.append(found.total() + 1)
            first = np.cumsum([0, *sizes])[:-1]
            part, total = np.full(len(words), None, object), np.zeros(len(words), np.int64)
            part[first], total[first] = np.fromiter(parts, object, len(parts)), tokens
            out = rows[["doc_id", "version"]].iloc[np.repeat(np.arange(len(rows)), sizes)].reset_index(drop=True)
            yield out.assign(tokens=total, part=part, word=words, times=np.concatenate(times))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    looked = docs.select("doc_id", F.xxhash64("text").alias("version"), ascii_lower(F.col("text")).alias("text")).mapInPandas(
        look_up, f"doc_id {id_type}, version long, tokens long, part array<double>, word string, times long")
    part = F.col("word").isNull()
    keyed = looked.select(
        "doc_id", "version", "times",
        # Entries without a word have no partner; their ids spread them over the tasks.
        F.when(part, F.xxhash64("doc_id", "version")).otherwise(F.xxhash64("word")).alias("key"),
        F.when(part, F.col("tokens")).alias("tokens"), F.when(part, F.col("part")).alias("part"))
    joined = keyed.join(
        weighed.filter(~frequent).select(F.xxhash64("word").alias("key"), "values"), "key", "left")
    value = [F.sum(F.coalesce(F.col("part")[i], F.col("times") * F.col("values")[i])).alias(f"v{i}") for i in range(len(end))]
    # Rows that repeat id and text have the same sums.
    summed = joined.groupBy("doc_id", "version").agg(F.max("tokens").alias("n_tokens"), F.count("part").alias("rows"), *value).withColumns(
        {f"v{i}": F.col(f"v{i}") / F.col("rows") for i in range(len(end))})
    shares = np.log10(np.maximum(ends, 1) / max(1, ends.sum()))
    scores = [F.col(f"v{i + 2}") + float(share) for i, share in enumerate(shares)]
    best = F.array_max(F.array(*scores))
    return summed.select(
        "doc_id", "n_tokens", F.round("v0").cast("long").alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
        F.col("v1").alias("base_score"), (best + F.log10(sum(F.pow(F.lit(10.0), s - best) for s in scores))).alias("score"))


def score_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Score all documents under a model learned from six sevenths of them."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.col("lang").alias("kind"))
    scored = score_texts(docs.withColumn("train", ~held_out), model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
