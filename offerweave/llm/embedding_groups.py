"""Groups of near-equal embeddings, by signs of random projections.

Each hash table takes the signs of a few random projections of every vector as its bucket. Two
vectors at a small angle get equal signs in at least one of the tables with high probability, so
only vectors that share a bucket are compared, by their exact cosine. The number of projections a
table grows with the logarithm of the vectors, which keeps buckets of unlike vectors small, and
the number of tables follows from the wanted recall.

Equal vectors count as one until the end. Buckets that hold the same vectors in several tables
are compared once, and a large bucket is compared by pairs of blocks in many tasks. A pair counts in
the first table in which it meets, so the numbers of links are those of different pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerweave.operators.components import components
from offerweave.sources.tables import discard, read_table, stored

SEED = 12
BLOCK = 1_000  # vectors of a bucket on either side of one comparison
TASK_ROWS = 20_000  # of small buckets compared together
PAIRS = 10_000  # looked up in earlier tables at once


def unit_vectors(column: pd.Series) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    rows = np.stack(column.to_list()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of very large numbers would overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucket_keys(units: np.ndarray, table: int, bits: int) -> np.ndarray:
    """The signs of ``bits`` random projections of each row as one number."""
    planes = np.random.default_rng([SEED, units.shape[1], table]).standard_normal((units.shape[1], bits))
    return (units @ planes > 0) @ (1 << np.arange(bits, dtype=np.int64))


def plan_tables(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """Projections a table and number of tables for ``recall`` of the pairs right at ``cosine``."""
    bits = min(60, max(4, math.ceil(math.log2(max(vectors, 1))) + 1))
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log1p(-same)))


def _by_length(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The rows in parts of equal vector length."""
    for _, part in rows.groupby(rows["embedding"].str.len()):
        yield part


def _smallest_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the first row that it reaches."""
    first = np.arange(len(linked))
    while True:
        lower = np.minimum(first, np.where(linked, first, len(linked)).min(axis=1))
        if (lower == first).all():
            return first
        first = lower


def _links(rows: pd.DataFrame, cosine: float, bits: int, tables: int) -> Iterator[pd.DataFrame]:
    """Links inside each bucket of ``rows``, which come sorted by bucket and hold vectors of one length.

    In a comparison of two blocks only pairs across them count.
    """
    units = unit_vectors(rows["embedding"])
    ids, copies, table, key, block = (rows[c].to_numpy() for c in ("vec_id", "copies", "table", "key", "block"))
    across = rows["one"].iloc[0] != rows["two"].iloc[0]
    starts = np.flatnonzero((np.diff(table, prepend=-1) != 0) | (np.diff(key, prepend=-1) != 0))
    linked = {}
    for start, end in zip(starts, np.append(starts[1:], len(rows))):
        near = np.triu(units[start:end] @ units[start:end].T >= cosine, 1)
        if across:
            near &= block[start:end, None] != block[start:end]
        if near.any():
            linked[start] = near
    if not linked:
        return
    members = np.concatenate([np.arange(s, s + len(near)) for s, near in linked.items()])
    _, first, place = np.unique(ids[members], return_index=True, return_inverse=True)
    keys = np.stack([bucket_keys(units[members[first]], t, bits) for t in range(tables)], axis=1)
    at = 0
    for start, near in linked.items():
        here, at = place[at:at + len(near)], at + len(near)
        a, b = np.nonzero(near)
        earlier = np.concatenate([
            (keys[here[a[i:i + PAIRS]], :table[start]] == keys[here[b[i:i + PAIRS]], :table[start]]).any(axis=1) for i in range(0, len(a), PAIRS)])
        a, b = a[~earlier], b[~earlier]
        own, held = ids[start:start + len(near)], copies[start:start + len(near)]
        n = np.bincount(a, held[b], len(near)) + np.bincount(b, held[a], len(near))
        yield pd.DataFrame({"vec_id": own, "n_links": n.astype(np.int64), "reached": own[_smallest_reached(near | near.T)]})


def near_equal_groups(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.99) -> DataFrame:
    """Per ``vec_id``: ``n_links, component_id, kept``.

    Two vectors are linked if their cosine is at least ``cosine``; of the pairs right at that value the
    share ``recall`` is found, of closer ones more. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks that id. Vectors
    that are null, empty, zero or hold null or non-finite components, and vectors of different
    length, are linked with nothing. Of rows that repeat an id with several vectors one counts, the same
    in every run; rows with a null id are left out.
    """
    number = F.col("embedding")
    usable = F.exists(number, lambda x: x != 0) & ~F.exists(
        number, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    # Two hashes with different seeds: 128 bits tell vectors apart.
    content = F.struct(F.xxhash64("embedding").alias("x"), F.xxhash64(F.lit(1), "embedding").alias("y"))
    rows = vectors.filter("vec_id is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.when(usable, content).alias("content"))
    ids = stored(rows.groupBy("vec_id").agg(F.min("content").alias("content")), "ids")
    copies = ids.filter("content is not null").groupBy("content").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    different = stored(
        rows.filter("content is not null").groupBy("content").agg(F.first("embedding").alias("embedding")).join(copies, "content"), "different")
    bits, tables = plan_tables(different.count(), cosine, recall)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _by_length(batch):
                units = unit_vectors(part["embedding"])
                for table in range(tables):
                    yield pd.DataFrame({"vec_id": part["vec_id"], "length": units.shape[1], "table": table, "key": bucket_keys(units, table, bits)})

    bucket = ["length", "table", "key"]
    keyed = different.select("vec_id", "embedding").mapInPandas(sign, "vec_id long, length int, table int, key long")
    shared = keyed.groupBy(bucket).agg(
        F.count("*").alias("size"), F.sum(F.xxhash64("vec_id").cast("decimal(20,0)")).alias("members")).filter("size > 1")
    # Of buckets that hold the same vectors, that of the first table.
    shared = stored(
        shared.groupBy("size", "members").agg(F.min(F.struct("table", "length", "key")).alias("b"))
        .select("b.*", F.ceil(F.col("size") / BLOCK).alias("blocks"), "size"), "buckets")
    tasks = math.ceil((shared.agg(F.sum("size")).first()[0] or 0) / TASK_ROWS) or 1

    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    others = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda i: F.struct(
        F.least(i, F.col("block")).alias("one"), F.greatest(i, F.col("block")).alias("two")))
    dealt = (
        keyed.join(shared, bucket).withColumn("block", block).withColumn("pair", F.explode(others))
        .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64(*bucket), F.lit(tasks))).otherwise(F.xxhash64(*bucket)))
        .join(different.drop("content"), "vec_id").select("task", "pair.one", "pair.two", "block", *bucket, "vec_id", "copies", "embedding"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"vec_id": [], "n_links": [], "reached": []}, dtype="int64")]
        for part in _by_length(rows.sort_values([*bucket, "vec_id"], ignore_index=True)):
            found += _links(part, cosine, bits, tables)
        return pd.concat(found)

    links = stored(dealt.groupBy("task", "one", "two").applyInPandas(compare, "vec_id long, n_links long, reached long"), "links")
    discard(shared)
    groups = components(links.select(F.col("vec_id").alias("a"), F.col("reached").alias("b"))).withColumnRenamed("id", "vec_id")
    found = (
        different.select("content", "vec_id", "copies")
        .join(links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links")), "vec_id", "left").join(groups, "vec_id", "left")
        .select("content", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")))
    return ids.join(found, "content", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def group_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of ``embeddings`` with a cosine of 0.9 or more."""
    return near_equal_groups(read_table(spark, tables_dir, "embeddings"))
