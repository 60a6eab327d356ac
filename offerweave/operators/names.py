"""Comparison of product names by the words that they share, without comparing all pairs.

Names of usual length are looked up by selections of their words. Others that are alike share some of
their rarest words, if enough rare words of each are looked at. They meet on these words only, so
frequent words such as a brand or a colour bring no pairs.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerweave.sources.tables import stored

SHORT = 10  # words of a name whose selections are all looked up


def name_words(name: Column) -> Column:
    """The distinct words of a name, in lower case: its longest runs of letters and digits."""
    runs = F.regexp_extract_all(name, F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.sort_array(F.array_distinct(F.transform(runs, F.lower)))


def rarest_first(names: DataFrame, group: list[str], counted: DataFrame) -> DataFrame:
    """``names`` with their ``words`` ordered by how many rows of ``counted`` in the same ``group`` hold them.

    Names are identified by ``group`` and ``words``; each comes once.
    """
    held = counted.select(*group, F.explode("words").alias("word")).groupBy(*group, "word").agg(F.count("*").alias("held"))
    each = names.select(*group, "words", F.explode("words").alias("word")).join(held, [*group, "word"], "left")
    order = F.sort_array(F.collect_list(F.struct(F.coalesce("held", F.lit(0)).alias("held"), "word")))
    return each.groupBy(*group, "words").agg(order["word"].alias("by_rarity"))


def _parts(names: DataFrame, percent: int) -> DataFrame:
    """``names`` with a row for each selection of its words that is ``percent`` in a hundred of them or more.

    ``part`` and ``check`` are two hashes of the selection, ``shared`` is its number of words.
    """
    picks = [(n, list(p)) for n in range(1, SHORT + 1) for k in range(max(1, -(-n * percent // 100)), n + 1) for p in combinations(range(n), k)]
    table = names.sparkSession.createDataFrame(picks, "size int, picks array<int>")
    chosen = names.join(F.broadcast(table), F.size("words") == F.col("size")).withColumn(
        "chosen", F.transform("picks", lambda i: F.get("words", i)))
    return chosen.select(*names.columns, "size", F.size("picks").alias("shared"),
                         F.xxhash64("chosen").alias("part"), F.xxhash64(F.lit(1), "chosen").alias("check"))


def _long_pairs(names: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Pairs ``words, theirs`` that can be alike and of which one has more than ``SHORT`` words.

    They share two of their rarest words.
    """
    large = F.size("words") * 100 >= (SHORT + 1) * percent
    known = known.select("words").where(large)

    def keyed(table: DataFrame) -> DataFrame:
        size = F.size("words")
        few = size - F.ceil(size * percent / F.lit(100)).cast("int") + 2
        two = F.flatten(F.transform("rare", lambda a, i: F.transform(
            F.slice("rare", i + 2, F.size("rare")), lambda b: F.xxhash64(a, b))))
        return rarest_first(table, [], known).withColumn("rare", F.slice("by_rarity", F.lit(1), few)).select(
            F.xxhash64("words").alias("id"), size.alias("size"), F.explode(two).alias("two"))

    # Hashes stand for names and words until the pairs are known; what they confuse is compared in full later.
    ours = stored(keyed(names.select("words").where(large)), "rare_words")
    theirs = stored(keyed(known).withColumnsRenamed({"id": "their_id", "size": "their_size"}), "rare_words")
    pairs = ours.where(F.col("size") > SHORT).join(theirs, "two").unionByName(
        ours.where(F.col("size") <= SHORT).join(theirs.where(F.col("their_size") > SHORT), "two")).where(
        (F.col("their_size") * 100 >= F.col("size") * percent) & (F.col("size") * 100 >= F.col("their_size") * percent))
    return pairs.select("id", "their_id").distinct().join(names.select(F.xxhash64("words").alias("id"), "words"), "id").join(
        known.select(F.xxhash64("words").alias("their_id"), F.col("words").alias("theirs")), "their_id").select("words", "theirs")


def most_alike(names: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Per distinct ``words`` of ``names`` the ``cluster_id`` of the ``known`` name most like it, and the ``score``.

    The score is the share of common words in all words of both names, at least ``percent`` in a hundred,
    which is 20 or more. Of equal scores the smallest cluster counts. Both tables have an array ``words``.

    Of all known names with the same selection of words, the shortest is most like any name that has this
    selection too, so one of them stands for all and no pairs are formed. Long names have too many
    selections and are compared in pairs.
    """
    known = known.groupBy("words").agg(F.min("cluster_id").alias("cluster_id"))
    wanted = names.select("words").distinct()
    shortest = _parts(known, percent).groupBy("part", "check").agg(F.min(F.struct("size", "cluster_id")).alias("known"))
    short = _parts(wanted, percent).join(shortest, ["part", "check"]).select(
        "words", "known.cluster_id", F.col("shared").alias("both"), (F.col("size") + F.col("known.size") - F.col("shared")).alias("either"))
    both = F.size(F.array_intersect("words", "theirs"))
    long = _long_pairs(wanted, known, percent).join(known.withColumnRenamed("words", "theirs"), "theirs").select(
        "words", "cluster_id", both.alias("both"), (F.size("words") + F.size("theirs") - both).alias("either"))
    best = F.min(F.struct((-F.col("both") / F.col("either")).alias("score"), "cluster_id"))
    return short.unionByName(long).where(F.col("both") * 100 >= F.col("either") * percent).groupBy("words").agg(best.alias("b")).select(
        "words", "b.cluster_id", (-F.col("b.score")).alias("score"))


def linked_names(names: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of names of one cluster that share ``percent`` in a hundred of the shorter one's words.

    ``names`` has ``id, cluster_id, words``, each set of words once per cluster.
    """
    group = ["cluster_id"]
    size = F.size("words")
    few = size - F.ceil(size * percent / F.lit(100)).cast("int") + 1
    # Only ids go with single words here; whole names join once their words are in order.
    each = names.select(*group, "id", F.explode("words").alias("word"))
    held = each.groupBy(*group, "word").agg(F.count("*").alias("held"))
    by_rarity = each.join(held, [*group, "word"]).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("held", "word"))).alias("by_rarity"))
    ordered = stored(names.select(*group, "id", "words").join(by_rarity, "id"), "ordered_names")

    def meeting(name: str, words: str, looked_up: Column) -> DataFrame:
        """Names by the words that another name of their cluster has too."""
        rows = ordered.select(*group, F.col("id").alias(name), F.col("words").alias(words), F.explode(looked_up).alias("e"))
        return rows.where("e.held > 1").select(*group, name, words, "e.word")

    shorter = meeting("a", "theirs", F.slice("by_rarity", F.lit(1), few))
    longer = meeting("b", "words", F.col("by_rarity"))
    pairs = shorter.join(longer, [*group, "word"]).where((F.col("a") != F.col("b")) & (F.size("theirs") <= F.size("words")))
    return pairs.where(F.size(F.array_intersect("theirs", "words")) * 100 >= F.size("theirs") * percent).select("a", "b").distinct()
