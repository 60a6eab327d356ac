"""Exact Jaccard join of documents over word shingles, for groups of near copies.

Candidate regions come from signatures. The universe of shingles is dealt into more buckets than a
linked pair can differ in, so the pair holds the same shingles in at least one bucket and meets in
the region of that bucket's content. Pairs of long documents agree in a third of their buckets or
more, so a fixed number of these is enough: that a pair meets in none is less likely than that two
shingles have the same hash.

The first document of each region, in a random order, is its pivot. Each document is compared with
one pivot only, however many regions it lies in, which joins most groups of near copies. Regions whose
documents are all joined by then are settled. Documents of the others are compared with each other
if they share one of their rarest shingles; documents that differ in all but a common passage do
not. Large groups of texts that share much, but too little for a link, are thus told apart by the
few places where they differ. Documents with equal shingle sets count as one until the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerweave.llm.common import ascii_lower
from offerweave.operators.components import components
from offerweave.sources.tables import discard, read_table, stored

MASK = (1 << 64) - 1
BASE = 0xD1342543DE82EF95  # odd, so that it has an inverse among 64-bit values
RATIO = 1.4  # between the sizes at the ends of a size class
MAX_SHINGLES = 2_000_000
MISSED = 1e-12  # chance that a linked pair shares none of the buckets that are kept
FILTER_BITS = 1 << 26


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal inputs give equal outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BYTES = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@lru_cache(maxsize=None)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2 ** bits`` powers of BASE and of its inverse."""
    return tuple(np.cumprod(np.full(1 << bits, b, np.uint64)) for b in (BASE, pow(BASE, -1, 1 << 64)))


def _word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of a text: a polynomial of its bytes, from running sums over the whole text."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    ends = np.flatnonzero(np.diff(~IS_SPACE[data], prepend=False, append=False))
    powers, inverses = _powers(len(data).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[data] * powers[:len(data)])])
    return _mix((sums[ends[1::2]] - sums[ends[::2]]) * inverses[ends[::2]])


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles; a shorter text is one shingle."""
    single = _word_hashes(text or "")
    if not len(single):
        return np.empty(0, np.uint64)
    length = min(length, len(single))
    out = np.full(len(single) - length + 1, length, np.uint64)
    for i in range(length):
        out = out * np.uint64(0x9E3779B97F4A7C15) + single[i:i + len(out)]
    return np.unique(_mix(out))


def _size_class(size: int) -> int:
    return int(math.log(size) / math.log(RATIO) + 1e-9)


@lru_cache(maxsize=None)
def _buckets(size_class: int, similarity: float) -> tuple[int, int, int]:
    """How many buckets a size class has, how many of them are kept, and how many of these may be empty."""
    largest = math.ceil(RATIO ** (size_class + 1))
    smallest = max(1, math.floor(similarity * RATIO ** size_class))
    differ = int((1 - similarity) / (1 + similarity) * 2 * largest + 1e-9)
    if not differ:
        return 1, 1, 0
    # Four shingles in a bucket tell texts apart well enough.
    n = max(differ + 1, smallest // 4)
    equal = (1 - 1 / n) ** differ * (1 - (1 - 1 / n) ** smallest)
    kept = math.ceil(math.log(MISSED) / math.log(1 - equal))
    if kept <= differ:
        return n, kept, kept
    for n in range(differ + 1, 2 * differ + 8):
        empty = n * (1 - 1 / n) ** smallest
        if n - differ - 1 >= empty + 3 * math.sqrt(empty) - 0.5:
            return n, n, n - differ - 1
    return differ + 1, differ + 1, 0


def signatures(shingles: np.ndarray, similarity: float, level: int) -> np.ndarray:
    """Hashes of the buckets' contents; two sets at least ``similarity`` alike share one.

    A set that leaves more buckets empty than planned adds the buckets of other deals.
    """
    size = len(shingles)
    if not size:
        return np.empty(0, np.int64)
    out = []
    for size_class in range(_size_class(size), _size_class(max(size, int(size / similarity + 1e-9))) + 1):
        n, kept, spare = _buckets(size_class, similarity)
        for deal in range(5):
            seed = ((level * 8 + deal) * 1_000_003 + size_class + 1) * 0x9E3779B97F4A7C15
            mixed = _mix(shingles + np.uint64(seed & MASK))
            at = ((mixed >> np.uint64(20)) % np.uint64(n)).astype(np.int64)
            if kept < n:
                mixed, at = mixed[at < kept], at[at < kept]
            sums = np.zeros(kept, np.uint64)
            np.add.at(sums, at, _mix(mixed))
            full = np.flatnonzero(np.bincount(at, minlength=kept))
            out.append(_mix(sums[full] + _mix(full.astype(np.uint64) + np.uint64(seed >> 7 & MASK))))
            if kept - len(full) <= spare:
                break
        else:
            out.append(np.array([size_class], np.uint64))
    return np.unique(np.concatenate(out)).view(np.int64)


def _needed(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many of its shingles a set shares at least with a set like it."""
    return -(-percent * sizes // 100)


def _joined(sets: list[np.ndarray], label: np.ndarray, percent: int) -> np.ndarray:
    """``label`` after joining the labels of sets that are alike; ``sets`` come by ascending size.

    A set is compared with larger sets of other labels that share one of its rarest shingles.
    """
    label = label.copy()
    sizes = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, code, count = np.unique(flat, return_inverse=True, return_counts=True)
    code = code[np.lexsort((code, count[code], owner))]
    rest = sizes[owner] - np.arange(len(flat)) + np.repeat(np.cumsum(sizes) - sizes, sizes)
    rare = np.flatnonzero(rest >= _needed(sizes, percent)[owner])
    order = rare[np.lexsort((owner[rare], code[rare]))]
    code, owner, rest = code[order], owner[order], rest[order]
    end = np.searchsorted(code, code, side="right")
    # Where a larger set can still share enough, and the shingle occurs in another part too.
    starts = np.flatnonzero(np.diff(code, prepend=-1))
    several = np.minimum.reduceat(label[owner], starts) != np.maximum.reduceat(label[owner], starts)
    useful = np.repeat(several, np.diff(starts, append=len(code))) & ((100 + percent) * rest >= 2 * percent * sizes[owner])
    for i, entries in _runs(owner, np.flatnonzero(useful)):
        later = []
        for j in entries:
            others = owner[j + 1:end[j]]
            # From their first common shingle on, both sets must have enough left to share.
            enough = (100 + percent) * np.minimum(rest[j], rest[j + 1:end[j]]) >= percent * (sizes[i] + sizes[others])
            later.append(others[enough & (label[others] != label[i])])
        for other in np.unique(np.concatenate(later)):
            if label[other] != label[i]:
                both = len(np.intersect1d(sets[i], sets[other], assume_unique=True))
                if 100 * both >= percent * (sizes[i] + sizes[other] - both):
                    label[label == label[other]] = label[i]
    return label


def _runs(owner: np.ndarray, entries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """``entries`` grouped by their owner."""
    entries = entries[np.argsort(owner[entries], kind="stable")]
    if len(entries):
        for run in np.split(entries, np.flatnonzero(np.diff(owner[entries])) + 1):
            yield int(owner[run[0]]), run


def _likely_in(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``table`` whose ``doc_id`` is in ``ids``, and a few others.

    The ids are marked in a bitmap of fixed size, so that a join after this moves few rows that it drops.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    marked = ids.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substr("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return table.withColumn("bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(marked), "bucket").where(
        F.pmod(F.floor(byte / F.pow(F.lit(2), at % 8)), F.lit(2)) == 1).select(*table.columns)


def _asked(pairs: DataFrame) -> DataFrame:
    """Per document of ``pairs`` (``doc_id, pivot``) its ``pivot``, null if that is itself, and whether it ``is_pivot`` of another."""
    other = F.col("doc_id") != F.col("pivot")
    ends = pairs.select("doc_id", F.when(other, F.col("pivot")).alias("pivot"), F.lit(False).alias("is_pivot")).unionByName(
        pairs.where(other).select(F.col("pivot").alias("doc_id"), F.lit(None).cast("long").alias("pivot"), F.lit(True).alias("is_pivot")))
    return ends.groupBy("doc_id").agg(F.max("pivot").alias("pivot"), F.max("is_pivot").alias("is_pivot"))


def _distances(measured: DataFrame) -> DataFrame:
    """Sizes of the intersection and union of each document's shingles and those of its pivot.

    Sets go to their pivots directly, and only those of pivots are sent as such.
    """
    theirs = measured.filter("is_pivot").select(F.col("doc_id").alias("pivot"), F.col("shingles").alias("theirs"))
    both = F.size(F.array_intersect("shingles", "theirs"))
    return stored(
        measured.filter("pivot IS NOT NULL").select("doc_id", "shingles", "pivot").join(theirs, "pivot")
        .select("doc_id", "pivot", both.alias("both"), (F.size("shingles") + F.size("theirs") - both).alias("either")), "distances")


def _rarest(members: DataFrame, percent: int) -> DataFrame:
    """``doc_id, part, shingle``: shingles of which two sets of different parts that are alike have one in common.

    Whatever order all sets agree on, two such sets meet in its first part, since neither can miss more
    shingles than that part has. Shingles of one part only come first in this order, then rare ones. The
    former cannot be what two parts share, so they only take places, and most sets have nothing else there.
    """
    # A set has a shingle once, so no shingle is a large share of the rows. Both sides read the same shuffle.
    rest = F.ceil(percent * F.size("shingles") / 100).cast("int") - 1
    dealt = members.select("doc_id", "part", rest.alias("rest"), F.explode("shingles").alias("shingle")).repartition("shingle")
    several = dealt.groupBy("shingle").agg(F.count("*").alias("n"), F.min("part").alias("low"), F.max("part").alias("high")).filter(
        "low != high").select("shingle", "n")
    first = dealt.join(several.hint("shuffle_hash"), "shingle").groupBy("doc_id", "part", "rest").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("found"))
    left = F.greatest(F.size("found") - F.col("rest"), F.lit(0))
    return first.select("doc_id", "part", F.explode(F.slice("found", 1, left)).alias("s")).select("doc_id", "part", "s.shingle")


def near_copy_groups(docs: DataFrame, similarity: int = 80, shingle_words: int = 5) -> DataFrame:
    """Per document ``doc_id, n_shingles, component_id``.

    Two documents are linked if the intersection of their shingle sets is at least ``similarity``
    percent of the union; ``component_id`` is the smallest id reachable by links. A text with fewer
    than ``shingle_words`` words is one shingle; null and blank texts are linked with nothing. Of rows
    that repeat an id with several texts, each is compared and the id joins all their groups. Rows
    with a null id are left out.
    """
    share = similarity / 100

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                found = shingle_set(text, shingle_words)
                out.append((doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()), signatures(found, share, 0)))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "print", "keys"])

    texts = docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), ascii_lower(F.col("text")).alias("text"))
    signed = stored(texts.mapInPandas(sign, "doc_id long, n_shingles long, print binary, keys array<long>"), "signed")
    prints = stored(signed.drop("keys"), "prints")
    copies = stored(
        prints.filter("n_shingles > 0").groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "copies")
    firsts = copies.select(F.col("first").alias("doc_id")).distinct()

    keyed = signed.join(firsts, "doc_id", "left_semi").select("doc_id", F.explode("keys").alias("key"))

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [shingle_set(t, shingle_words).view(np.int64) for t in rows["text"]]
            yield rows.drop(columns="text").assign(shingles=found)

    # Mixing the ids gives a random order, and the same id back.
    flip = F.lit(int(_mix(np.array([1], np.uint64))[0] >> np.uint64(1)))
    order = F.col("doc_id").bitwiseXOR(flip)
    # Most keys occur once, so summing before the shuffle would only spill. A document has a key once at
    # most, among many others, so no key is a large share of the rows. Both sides read the same shuffle.
    dealt = keyed.repartition("key")
    pivots = dealt.groupBy("key").agg(F.min(order).alias("pivot"), F.max(order).alias("other")).filter(
        "pivot != other").select("key", "pivot")
    regions = stored(dealt.join(pivots.hint("shuffle_hash"), "key"), "regions")
    discard(signed)
    asked = stored(_asked(regions.groupBy("doc_id").agg(F.min("pivot").bitwiseXOR(flip).alias("pivot"))), "asked")
    sets = stored(_likely_in(texts, asked).join(asked, "doc_id").mapInPandas(
        collect, "doc_id long, pivot long, is_pivot boolean, shingles array<long>"), "sets")
    discard(asked)
    distances = _distances(sets)
    near = 100 * F.col("both") >= similarity * F.col("either")
    linked = stored(components(distances.filter(near).select(F.col("doc_id").alias("a"), F.col("pivot").alias("b"))), "linked")
    # Regions whose documents are all joined are settled.
    part = F.coalesce("component", "doc_id")
    placed = regions.join(linked.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("doc_id", "key", part.alias("part"))
    unsettled = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low != high")
    loose = stored(placed.join(unsettled.select("key"), "key", "left_semi").select("doc_id", "part").distinct(), "loose")
    discard(regions)
    members = stored(sets.select("doc_id", "shingles").join(loose, "doc_id"), "members")
    discard(sets, loose)
    shared = stored(_rarest(members, similarity), "rarest")
    hubs = shared.groupBy("shingle").agg(F.min("part").alias("hub"), F.max("part").alias("other")).filter("hub != other")
    met = stored(shared.join(hubs, "shingle").select("doc_id", "part", "hub"), "met")
    regions = stored(components(met.select(F.col("part").alias("a"), F.col("hub").alias("b"))), "regions")
    open_members = members.join(met.select("doc_id").distinct(), "doc_id", "left_semi").join(
        regions.select(F.col("id").alias("part"), F.col("component").alias("region")), "part")
    sizes = open_members.groupBy("region").agg(F.ceil(2 * F.sum(F.size("shingles")) / MAX_SHINGLES).alias("blocks"))
    # A region of more than MAX_SHINGLES is compared by pairs of blocks, so that any two documents meet.
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    dealt = open_members.join(sizes, "region").withColumn("block", block).withColumn("pair", F.explode(F.when(
        F.col("blocks") <= 2, F.array(F.lit(0).cast("long"))).otherwise(F.transform(
            F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
            lambda i: F.least(i, F.col("block")) * F.col("blocks") + F.greatest(i, F.col("block"))))))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(n=rows["shingles"].str.len()).sort_values(["n", "doc_id"])
        parts, label = np.unique(rows["part"].to_numpy(), return_inverse=True)
        joined = _joined([np.sort(np.asarray(s, np.int64)) for s in rows["shingles"]], label, similarity)
        return pd.DataFrame({"a": parts[label], "b": parts[joined]}).drop_duplicates()

    inside = dealt.select("region", "pair", "doc_id", "part", "shingles").groupBy("region", "pair").applyInPandas(compare, "a long, b long")
    links = linked.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(inside)
    # An id with several texts joins their groups.
    same = prints.filter("n_shingles > 0").join(copies.filter("n > 1"), "print").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    groups = components(links.unionByName(same))
    return (
        prints.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
        .join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_copy_groups(read_table(spark, tables_dir, "documents"), similarity=90, shingle_words=3)
