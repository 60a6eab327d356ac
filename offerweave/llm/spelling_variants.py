"""Spelling variants of frequent words, one edit apart.

Letters are hashed to a few symbols, which turns each word into a reduced word. Every reduced word
that one edit can make of it is looked up among the reduced words of the vocabulary; two words
one edit apart always meet there, and the words themselves are compared afterwards. The few
symbols keep these neighbourhoods small whatever the alphabet, and their number grows with the
vocabulary so that few unlike words share a reduced one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerweave.llm.common import ascii_lower
from offerweave.sources.tables import discard, read_table, stored

RUN = "[a-z\\u00C0-\\u00FF]+"
STEP = np.uint64(0x9E3779B97F4A7C15)  # base of the reduced words' hashes
NEIGHBOURS = 2_000_000  # rows made at once


def count_words(docs: DataFrame, noise: int = 199, shortest: int = 6, least: int = 5) -> DataFrame:
    """``word, n``: words of at least ``shortest`` letters that occur at least ``least`` times.

    A word is a run of letters, A to Z in lower case. One run in ``noise``, chosen by a checksum of document
    and run, counts without one of its letters, as a typing error would have it.
    """
    runs = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.explode(F.regexp_extract_all(
        ascii_lower(F.col("text")), F.lit(RUN[:-1] + f"{{{shortest},}}"), F.lit(0))).alias("run"))
    check = F.crc32(F.concat_ws(":", F.coalesce("doc_id", F.lit("")), "run").cast("binary"))
    at = (F.col("check") % F.char_length("run")).cast("int")
    cut = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.char_length("run")))
    words = runs.withColumn("check", check).select(F.when(F.col("check") % noise == 0, cut).otherwise(F.col("run")).alias("word"))
    return words.filter(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def reduced(words: list[str], symbols: int) -> np.ndarray:
    """Words of equal length as rows of symbols, each a random-looking number."""
    points = np.array([np.frombuffer(w.encode("utf-32-le", "surrogatepass"), np.uint32) for w in words]).astype(np.uint64)
    return _mix(_mix(points + np.uint64(1)) % np.uint64(symbols) + np.uint64(1))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, STEP)]), dtype=np.uint64)


def reduced_keys(rows: np.ndarray) -> np.ndarray:
    """One hash for each reduced word."""
    return (rows * _powers(rows.shape[1])[:-1]).sum(axis=1, dtype=np.uint64)


def neighbour_keys(rows: np.ndarray, symbols: int) -> np.ndarray:
    """Hashes of each reduced word and of all that one edit can make of it, one row a word."""
    n, power = rows.shape[1], _powers(rows.shape[1] + 1)
    before = np.concatenate([np.zeros((len(rows), 1), np.uint64), np.cumsum(rows * power[:n], axis=1, dtype=np.uint64)], axis=1)
    after = before[:, -1:] - before  # of the letters from each place on
    shorter = np.cumsum((rows * np.concatenate([[np.uint64(0)], power[:n - 1]]))[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
    shorter = np.concatenate([shorter[:, 1:], np.zeros((len(rows), 1), np.uint64)], axis=1)  # moved one place to the front
    out = [before[:, -1:], before[:, :n] + shorter]
    for symbol in _mix(np.arange(1, symbols + 1, dtype=np.uint64)):
        out += [before[:, :n] + symbol * power[:n] + after[:, 1:], before + symbol * power[:n + 1] + after * STEP]
    return np.concatenate(out, axis=1)


def _by_length(words: pd.Series, most: int) -> Iterator[list[str]]:
    """Words of equal length, about ``most`` letters at once."""
    for length, same in words.groupby(words.str.len()):
        step = max(1, most // int(length))
        for i in range(0, len(same), step):
            yield same.iloc[i:i + step].to_list()


def near_words(vocabulary: DataFrame, symbols: int) -> DataFrame:
    """``word, near, near_n`` for all pairs of words in ``vocabulary`` (``word, n``) that differ by one letter inserted, deleted or replaced."""

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            counts = dict(zip(rows["word"], rows["n"]))
            for words in _by_length(rows["word"], NEIGHBOURS):
                yield pd.DataFrame({"key": reduced_keys(reduced(words, symbols)).view(np.int64), "near": words, "near_n": [counts[w] for w in words]})

    def edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for words in _by_length(rows["word"], NEIGHBOURS // (2 * symbols + 1)):
                keys = np.sort(neighbour_keys(reduced(words, symbols), symbols).view(np.int64), axis=1)
                row, at = np.nonzero(np.diff(keys, axis=1, prepend=keys[:, :1] - 1))
                yield pd.DataFrame({"key": keys[row, at], "word": np.array(words, object)[row]})

    words = vocabulary.select("word").mapInPandas(edit, "key long, word string")
    return (
        words.join(vocabulary.mapInPandas(reduce, "key long, near string, near_n long").hint("merge"), "key")
        .filter((F.abs(F.char_length("word") - F.char_length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1))
        .select("word", "near", "near_n"))


def spelling_variants(vocabulary: DataFrame, times: int = 5) -> DataFrame:
    """Per word of ``vocabulary`` (``word, n``): ``word, form, root, n, n_near, form_n``.

    ``n_near`` counts the words one edit away. ``form`` is the most frequent of them (of several the first in
    code-point order) if it occurs at least ``times`` as often as the word, and ``root`` is where a chain of
    forms ends, the word itself without a form. ``vocabulary`` holds each word once.
    """
    vocabulary = stored(vocabulary, "vocabulary")
    # About as many reduced words of the usual length as words.
    symbols = min(32, max(3, round(max(1, vocabulary.count()) ** (1 / 7))))
    near = near_words(vocabulary, symbols).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best"))
    frequent = -F.col("best.n") >= times * F.col("n")
    # Tables that grow with the vocabulary are shuffled, never sent whole through the driver.
    words = stored(vocabulary.join(near.hint("merge"), "word", "left").select(
        "word", F.when(frequent, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(frequent, -F.col("best.n")).alias("form_n")), "words")
    discard(vocabulary)
    # Each round follows the chains twice as far; a form is more frequent than its word, so they end.
    chains = stored(words.filter("form is not null").select("word", F.col("form").alias("root")), "chains")
    while True:
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("next")).hint("merge")
        if chains.join(onward, "root", "left_semi").isEmpty():
            break
        before, chains = chains, stored(chains.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "chains")
        discard(before)
    return words.join(chains.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def group_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of ``documents``."""
    return spelling_variants(count_words(read_table(spark, tables_dir, "documents")))
