"""Toxicity scores from a learned lexicon, matched with misspellings and in context.

Word beginnings that labelled documents use almost only when they are toxic form a lexicon,
held as a trie. A Levenshtein automaton runs along the trie's branches and so finds terms
that are misspelled by one edit without comparing a word with every term. Each hit is then
read in its context: between quotation marks, or after a word that announces speech, it counts as quoted.
A logistic model over the counts of direct, misspelled and quoted hits gives the score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerweave.sources.tables import read_table, stored

EDGE_MARKS = ".,;:!?()[]{}<>*_~-–—…|\"'“”„«»‘’"
OPENING, CLOSING = "\"“„«‘", "\"”“»’"
#: Words that announce someone else's speech.
REPORTING = frozenset("said says wrote writes called quoted quote word term slur sagte schrieb dit écrit dijo escribió".split())
END = "\0"  # behind a term that must be a whole word
HITS = ("direct", "misspelled", "quoted")
_COUNTS = "direct long, misspelled long, quoted long, terms array<string>"


class Lexicon:
    """Terms in a trie; a word matches a term that it begins with, give or take one edit."""

    def __init__(self, terms: Iterable[str], fuzzy_from: int = 5, exact_only: Iterable[str] = ()) -> None:
        self.root: dict = {}
        self.fuzzy_from, self.exact_only = fuzzy_from, frozenset(exact_only)
        self.seen: dict[str, tuple[str, int] | None] = {}
        for term in terms:
            node = self.root
            for c in term:
                node = node.setdefault(c, {})
            node["term"] = term

    def match(self, word: str) -> tuple[str, int] | None:
        """The term that ``word`` begins with and the number of edits, or None."""
        if word not in self.seen:
            if len(self.seen) > 500_000:
                self.seen.clear()
            self.seen[word] = self._run(word.strip(EDGE_MARKS))
        return self.seen[word]

    def _run(self, word: str) -> tuple[str, int] | None:
        """Advance all states ``(trie node, edits)`` of the automaton over the word's characters."""
        found = None
        states = [(self.root, 0)]
        for at, c in enumerate(word + END):
            # A missing character moves along the trie without reading the word.
            states += [(child, 1) for node, edits in states if not edits for k, child in node.items() if k != "term"]
            after = []
            for node, edits in states:
                term = node.get("term")
                if term and not edits:
                    return term, 0
                if term and len(term) >= self.fuzzy_from and term not in self.exact_only:
                    found = found or (term, 1)
                if c in node:
                    after.append((node[c], edits))
                if not edits:
                    after.append((node, 1))  # an extra character
                    after += [(child, 1) for k, child in node.items() if k not in (c, "term")]  # another one
            states = after
            if not states:
                return found
        return next(((node["term"], 0) for node, edits in states if not edits and "term" in node), found)

    def hits(self, text: str | None, window: int = 8) -> tuple[int, int, int, list[str]]:
        """Direct, misspelled and quoted hits of a text, and the terms found."""
        words, counts, terms, spoken = (text or "").lower().split(), Counter(), [], None
        for i, word in enumerate(words):
            found = self.match(word)
            if not found:
                continue
            spoken = quotations(words, window) if spoken is None else spoken
            told = any(w.strip(EDGE_MARKS) in REPORTING and (w[-1] == ":" or after[0] in OPENING)
                       for w, after in zip(words[max(0, i - 3):i], words[max(0, i - 3) + 1:i + 1]))
            counts["quoted" if i in spoken or told else "misspelled" if found[1] else "direct"] += 1
            terms.append(found[0].rstrip(END))
        return counts["direct"], counts["misspelled"], counts["quoted"], sorted(set(terms))


def quotations(words: list[str], window: int) -> set[int]:
    """Places of the words between two quotation marks that belong together, at most ``window`` from both.

    Marks pair in order: a closing one ends the quotation that is open, and what follows is outside.
    """
    inside, start = set(), None
    for i, word in enumerate(words):
        if start is None and word[0] in OPENING:
            start = i
        if start is not None and word.rstrip(".,;:!?")[-1:] in CLOSING and (i > start or len(word) > 1):
            if word.rstrip(".,;:!?"):
                inside.update(range(max(start, i - window), min(i, start + window) + 1))
                start = None
    return inside


def learn_terms(labelled: DataFrame, shortest: int = 4, longest: int = 12, max_terms: int = 5_000) -> list[str]:
    """Words and their beginnings that mark ``toxic`` texts, strongest first and none inside another.

    Beginnings have ``shortest`` to ``longest`` letters; shorter words count as wholes, longer ones also.

    The evidence for a term is the log-likelihood ratio of its documents against the share of
    toxic documents; it must exceed what the best of all candidates reaches by chance.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            counts = {0: Counter(), 1: Counter()}
            for text, toxic in zip(rows["text"], rows["toxic"]):
                words = {w.strip(EDGE_MARKS) for w in (text or "").lower().split()} - {""}
                counts[toxic].update({w[:n] for w in words for n in range(shortest, min(len(w), longest) + 1)})
                counts[toxic].update(w + END if len(w) < shortest else w for w in words if not shortest <= len(w) <= longest)
            for toxic, found in filter(lambda kind: kind[1], counts.items()):
                yield pd.DataFrame({"term": list(found), "toxic": toxic, "n": list(found.values())})

    totals = dict(labelled.groupBy("toxic").count().collect())
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        return []
    share = bad / (bad + good)
    counts = labelled.mapInPandas(count, "term string, toxic int, n long").groupBy("term").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("t"), F.sum("n").alias("n")).filter("t >= 3")
    rate = F.col("t") / F.col("n")
    evidence = F.col("t") * F.log(rate / share) + F.when(
        rate < 1, (F.col("n") - F.col("t")) * F.log((1 - rate) / (1 - share))).otherwise(0.0)
    scored = stored(counts.withColumn("evidence", evidence), "toxic_terms")
    pure = rate > max(0.8, (1 + share) / 2)
    chance = math.log(max(2, scored.count())) + 2
    chosen: list[str] = []
    for term, in scored.filter(pure & (F.col("evidence") > chance)).orderBy(
            F.desc("evidence"), F.desc(F.length("term")), "term").limit(max_terms).select("term").collect():
        if not any(term.startswith(c) or c.startswith(term) for c in chosen):
            chosen.append(term)
    return chosen


def count_hits(docs: DataFrame, lexicon: Lexicon, with_text: bool = False) -> DataFrame:
    """Add the counts of the lexicon's hits in ``text`` and the terms found.

    The text itself stays only ``with_text``. Columns named like the results are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)  # at most max_terms terms
    fields = [f for f in docs.schema if f.name not in (*HITS, "terms") and (with_text or f.name != "text")]
    kept = [f.name for f in fields]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields] + [_COUNTS])

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = pd.DataFrame([shared.value.hits(t) for t in rows["text"]], columns=[*HITS, "terms"])
            yield pd.concat([rows[kept].reset_index(drop=True), found], axis=1)

    return docs.select(*dict.fromkeys([*kept, "text"])).mapInPandas(find, schema)


@dataclass
class ToxicityModel:
    """A lexicon and the weights of its hits."""

    lexicon: Lexicon
    intercept: float
    weights: tuple[float, ...]

    def score(self, docs: DataFrame, with_text: bool = False) -> DataFrame:
        """Add ``score`` (0 to 1), the hit counts and ``terms``; ``text`` stays only ``with_text``.

        Null and empty texts have no hits and get the score of harmless text.
        """
        logit = F.lit(self.intercept)
        for name, weight in zip(HITS, self.weights):
            logit = logit + weight * F.log1p(F.col(name))
        return count_hits(docs, self.lexicon, with_text).withColumn("score", 1 / (1 + F.exp(-logit)))


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 10_000) -> ToxicityModel:
    """Learn from at most ``max_labelled`` labelled documents, chosen by hash.

    Two thirds give the lexicon, the rest the weights, so that terms which only fit their own
    documents gain no weight. Rows with a null label are left out. Without labels of both
    kinds the score is the share of toxic labels.
    """
    chosen = (
        labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").alias("__id"), F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("__id"), "__id", "toxic").limit(max_labelled)
    )
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("__id")).select(
        "text", "toxic", (F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(3)) == 0).alias("weighing")), "labelled_texts")
    terms = learn_terms(rows.filter("not weighing").select("text", "toxic"))
    # A term whose misspellings turn up in harmless texts is matched exactly.
    harmless = rows.filter("not weighing and toxic = 0").select("text")
    common = count_hits(harmless, Lexicon(terms)).filter("misspelled > 0").select(F.explode("terms").alias("term"))
    noisy = [row[0] for row in common.groupBy("term").count().select("term").limit(len(terms)).collect()] if terms else []
    lexicon = Lexicon(terms, exact_only=noisy)
    counted = stored(count_hits(rows.filter("weighing"), lexicon).drop("terms"), "labelled_hits")
    bad, every = counted.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not terms or bad in (0, every):
        rate = (bad + 0.5) / (every + 1)
        return ToxicityModel(lexicon, math.log(rate / (1 - rate)), (0.0, 0.0, 0.0))
    features = VectorAssembler(inputCols=list(HITS), outputCol="features").transform(
        counted.select("toxic", *[F.log1p(h).alias(h) for h in HITS]))
    model = LogisticRegression(labelCol="toxic", regParam=0.001, standardization=False, maxIter=30).fit(features)
    direct, misspelled, quoted = (float(w) for w in model.coefficients)
    # Misspellings are rare in labels; what passed the test above counts nearly as much as the term itself.
    return ToxicityModel(lexicon, float(model.intercept), (direct, max(misspelled, 0.8 * direct), min(quoted, 0.3 * direct)))


def held_out(doc_id: str) -> Column:
    """True for the fifth of documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, tables_dir, "labels").filter(~held_out("doc_id")))
    return model.score(docs).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "terms")
