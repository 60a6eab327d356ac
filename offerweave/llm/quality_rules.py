"""Learned decision lists for document quality.

Text statistics are computed by Spark expressions. From labelled documents, sequential
covering learns an ordered list of rules, each a conjunction of thresholds that describes
low-quality documents: a rule grows by the condition with the highest information gain, is
pruned on held-back rows, and the documents that it covers leave the training set. The list
becomes one ``CASE WHEN`` expression that anyone can read and edit.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerweave.llm.common import SPACES, words
from offerweave.sources.tables import read_table, stored

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
FEATURES = ("n_words", "mean_word_chars", "symbols_per_word", "marks_per_word", "capital_share", "digit_share",
            "dup_line_share", "repeat_share", "distinct_share")


def _count(text: Column, characters: str) -> Column:
    """How many of the ``characters`` (the inside of a regular expression's class) a text has."""
    return F.char_length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def _repeated_words(hashes: Column) -> Column:
    """Words that lie in an 8-word window which the text holds twice or more.

    ``hashes``: the sorted ``(hash, position)`` pairs of all windows.
    """
    twins = F.filter(hashes, lambda x, i: (
        ((i > 0) & (F.get(hashes, i - 1)["h"] == x["h"])) | F.coalesce(F.get(hashes, i + 1)["h"] == x["h"], F.lit(False))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))

    def cover(seen, at):
        return F.struct((seen["n"] + at + REPEAT_WINDOW - F.greatest(seen["end"], at)).cast("long").alias("n"),
                        (at + REPEAT_WINDOW).alias("end"))

    return F.aggregate(F.array_sort(F.transform(twins, lambda x: x["at"])), start, cover, lambda s: s["n"])


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the word, symbol, line and repetition counts of ``text`` and the shares in FEATURES.

    Null and blank texts have no words; their counts are 0 and their shares 0. The text itself
    is dropped, other columns stay.
    """
    windows = F.when(
        F.size("__hashes") >= REPEAT_WINDOW,
        F.transform(F.sequence(F.lit(1), F.size("__hashes") - REPEAT_WINDOW + 1),
                    lambda i: F.xxhash64(F.slice("__hashes", i, REPEAT_WINDOW))),
    ).otherwise(F.array().cast("array<long>"))
    text = F.col("__text")
    base = (
        docs.withColumn("__text", F.coalesce("text", F.lit(""))).drop("text")
        .withColumn("__words", words(text))
        .withColumn("__lines", F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)) != ""))
        .withColumn("n_words", F.size("__words").cast("long"))
        .withColumn("word_chars", F.char_length(F.array_join("__words", "")).cast("long"))
        .withColumn("n_symbols", _count(text, SYMBOLS))
        .withColumn("__lines_n", F.size("__lines"))
        .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
        .withColumn("__marks", _count(text, "!?"))
        .withColumn("__capitals", _count(text, "A-Z"))
        .withColumn("__digits", _count(text, "0-9"))
        .withColumn("__hashes", F.transform("__words", lambda w: F.xxhash64(w)))
        .withColumn("__distinct", F.size(F.array_distinct("__hashes")))
        .drop("__text", "__words", "__lines")
        .withColumn("__windows", windows)
    )
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    pairs = F.when(repeats, F.array_sort(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))))
    out = base.withColumn("__pairs", pairs).withColumn(
        "n_repeat_words", F.coalesce(_repeated_words(F.col("__pairs")), F.lit(0).cast("long")))

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return out.withColumns({
        "mean_word_chars": share("word_chars", "n_words"), "symbols_per_word": share("n_symbols", "n_words"),
        "marks_per_word": share("__marks", "n_words"), "capital_share": share("__capitals", "word_chars"),
        "digit_share": share("__digits", "word_chars"), "dup_line_share": share("n_dup_lines", "__lines_n"),
        "repeat_share": share("n_repeat_words", "n_words"), "distinct_share": share("__distinct", "n_words"),
    }).drop("__hashes", "__windows", "__pairs", "__lines_n", "__marks", "__capitals", "__digits", "__distinct")


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature).cast("double")
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _bin(value: Column, edges: list[float]) -> Column:
    """How many of the ascending ``edges`` lie below ``value``."""
    return F.size(F.filter(F.lit(edges), lambda edge: edge < value))


def _all(rule: Rule) -> Column:
    return F.expr("true") if not rule else _all(rule[:-1]) & rule[-1].column()


def _gain(bad: float, good: float, bad_before: float, good_before: float) -> float:
    """Bits that the covered low-quality rows save through one more condition."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def learn_rules(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, bins: int = 24,
                precision: float = 0.95) -> list[Rule]:
    """Learn rules for ``quality = 0`` from rows that carry FEATURES and ``quality``.

    Each step is one aggregation that returns at most ``features * bins`` counts. A rule is kept
    if at least ``precision`` of the held-back rows that it covers are of low quality; learning
    ends with the first rule that is not. No rows, or rows of one class, give no rules. Rows
    with a null label are left out.
    """
    rows = stored(
        labelled.filter(F.col("quality").isNotNull()).select(
            *[F.col(f).cast("double").alias(f) for f in FEATURES], (F.col("quality") == 0).alias("bad"),
            (F.pmod(F.xxhash64(*FEATURES), F.lit(3)) == 0).alias("held_back")),
        "labelled_statistics")
    steps = [i / bins for i in range(1, bins)]
    cuts = rows.filter("bad").agg(*[F.percentile_approx(f, steps, 1000).alias(f) for f in FEATURES]).first()
    others = rows.filter("not bad").agg(*[F.percentile_approx(f, steps, 1000).alias(f) for f in FEATURES]).first()
    if cuts[0] is None or others[0] is None:
        return []
    # Halfway between the classes' neighbouring quantiles, so that no cut hugs one training value.
    edges = {}
    for f in FEATURES:
        values = sorted({*cuts[f], *others[f]})
        edges[f] = [(a + b) / 2 for a, b in zip(values, values[1:])] or values
    binned = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), _bin(F.col(f), edges[f]).alias("bin")) for f in FEATURES]))

    rules: list[Rule] = []
    left = rows
    while len(rules) < max_rules:
        rule: Rule = ()
        while len(rule) < max_conditions:
            counts = (
                left.filter(~F.col("held_back") & _all(rule)).select(binned.alias("x"), "bad").groupBy("x", "bad")
                .count().select("x.*", "bad", "count").collect()  # at most features * bins * 2 rows
            )
            per = {f: [[0, 0] for _ in range(len(edges[f]) + 1)] for f in FEATURES}
            for feature, at, bad, n in counts:
                per[feature][at][bad] += n
            good, bad = (sum(x[k] for x in per[FEATURES[0]]) for k in (0, 1))
            if not bad or not good:
                break
            best = (0.0, None)
            for feature, cells in per.items():
                low_good = low_bad = 0
                for edge, (g, b) in zip(edges[feature], cells):
                    low_good, low_bad = low_good + g, low_bad + b
                    for above, g2, b2 in ((False, low_good, low_bad), (True, good - low_good, bad - low_bad)):
                        best = max(best, (_gain(b2, g2, bad, good), Condition(feature, above, edge)),
                                   key=lambda x: x[0])
            if best[1] is None:
                break
            rule += (best[1],)
        if not rule:
            break
        # Prune from the end: the shortest prefix with the best worth on the rows held back.
        prefixes = [rule[:n] for n in range(1, len(rule) + 1)]
        tried = left.filter("held_back").agg(*[
            F.coalesce(F.sum((_all(p) & (F.col("bad") == b)).cast("int")), F.lit(0)) for p in prefixes for b in (True, False)
        ]).first()
        worth = [(tried[2 * i] - tried[2 * i + 1]) / max(1, tried[2 * i] + tried[2 * i + 1]) for i in range(len(prefixes))]
        at = max(range(len(prefixes)), key=lambda i: (worth[i], -i))
        if tried[2 * at] < precision * max(1, tried[2 * at] + tried[2 * at + 1]):
            break
        rules.append(prefixes[at])
        left = left.filter(~_all(prefixes[at]))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one expression: false for the first rule that holds, else true."""
    out = None
    for rule in rules:
        out = F.when(_all(rule), False) if out is None else out.when(_all(rule), False)
    return F.lit(True) if out is None else out.otherwise(True)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """``docs`` that have a quality label, at most ``max_labelled`` of them, chosen by hash."""
    chosen = (
        labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").alias("__id"), "quality")
        .orderBy(F.xxhash64("__id"), "__id", "quality").limit(max_labelled)
    )
    return docs.drop("quality").join(F.broadcast(chosen), F.col("doc_id") == F.col("__id")).drop("__id")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether the base rules and the learned list keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    rules = learn_rules(text_statistics(labelled_sample(docs, labels)))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return text_statistics(docs).withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & verdict(rules)).alias("kept"))
