"""Removal of lines that several documents share.

Each line becomes a 128-bit hash of its key (the line stripped and lower-cased) with its
document and position. The rows are range-partitioned and sorted by hash, document and
position, so one pass over a partition meets the first document of every hash before all
others, and a line that stands in a third of all documents spreads over many partitions.
A hash that runs over a partition's edge is settled by a table of at most two hashes per
partition. The result is a compressed bitmap of kept lines per document; text only moves
when the bitmaps are applied.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from offerweave.llm.common import SPACES, ascii_lower
from offerweave.sources.tables import read_table, stored

_ROW = "id long, version long, n_lines int, pos int, h1 long, h2 long"
_SEEN = "id long, version long, n_lines int, pos int, h1 long, h2 long, first long, edge boolean"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _first_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Give rows sorted by hash and document the first document of their hash.

    Returns the rows of later documents, and the rows of the first and the last hash of
    the partition as ``edge`` rows, since those hashes may continue in a neighbour.
    """
    leading = last = None
    held = None
    for rows in batches:
        if not len(rows):
            continue
        h1, h2, ids = (rows[c].to_numpy() for c in ("h1", "h2", "id"))
        starts = np.ones(len(rows), bool)
        starts[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
        if last is not None and last[:2] == (h1[0], h2[0]):
            starts[0] = False
        run = np.cumsum(starts)
        firsts = np.concatenate([[last[2] if last else 0], ids[starts]])
        rows["first"] = firsts[run]
        if leading is None:
            leading = (h1[0], h2[0])
        rows["edge"] = (h1 == leading[0]) & (h2 == leading[1])
        last = (h1[-1], h2[-1], int(firsts[run[-1]]))
        held = rows.iloc[[-1]].assign(edge=True, pos=-1)
        yield rows[(rows["first"] != rows["id"]) | rows["edge"]]
    if held is not None:
        yield held


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        packed = []
        for n, dropped in zip(rows["n_lines"], rows.pop("dropped")):
            keep = np.ones(n, bool)
            keep[dropped] = False
            packed.append(zlib.compress(np.packbits(keep).tobytes()))
        yield rows.assign(keep=packed)


def keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """One row ``id, version, n_lines, n_dropped, keep`` per document that loses lines.

    ``docs`` has ``doc_id`` and ``text``. Lines whose key has at least ``min_chars`` code
    points and stands in two or more documents are dropped everywhere but in the document
    with the smallest id; repeats inside one document stay. ``keep`` is a zlib-compressed
    bitmap over the lines, ``version`` the hash of the text that it belongs to, so rows that
    repeat an id with another text get their own bitmap. Rows with a null id lose nothing
    and make no other row lose anything. Null and empty texts have one empty line.
    """
    text = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64("text").alias("version"),
        _lines(F.col("text")).alias("lines"),
    )
    rows = (
        text.select("id", "version", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("pos", "line"))
        .withColumn("key", ascii_lower(F.btrim("line", F.lit(SPACES))))
        .filter(F.char_length("key") >= min_chars)
        .select("id", "version", "n_lines", "pos", F.xxhash64("key").alias("h1"),
                F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    order = ["h1", "h2", "id", "version", "pos"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    seen = stored(
        rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInPandas(_first_documents, _SEEN),
        "line_runs",
    )
    # At most two hashes per partition, summed before the shuffle.
    edges = seen.filter("edge").groupBy("h1", "h2").agg(F.min("first").alias("edge_first"))
    dropped = (
        seen.filter("pos >= 0").join(F.broadcast(edges), ["h1", "h2"], "left")
        .filter(F.col("id") != F.coalesce("edge_first", "first"))
    )
    return (
        dropped.groupBy("id", "version", "n_lines").agg(F.collect_set("pos").alias("dropped"))
        .withColumn("n_dropped", F.size("dropped").cast("long"))
        .mapInPandas(_pack, "id long, version long, n_lines int, n_dropped long, keep binary")
    )


@F.pandas_udf(StringType())
def _kept_text(text: pd.Series, keep: pd.Series) -> pd.Series:
    out = []
    for t, k in zip(text, keep):
        if k is not None:
            lines = t.split("\n")
            bits = np.unpackbits(np.frombuffer(zlib.decompress(k), np.uint8), count=len(lines))
            t = "\n".join(line for line, bit in zip(lines, bits) if bit)
        out.append(t)
    return pd.Series(out, dtype=object)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` with the lines of ``keep_bitmaps`` taken out of ``text``, plus ``n_dropped``.

    Every row stays, also one that loses all its lines; its text is then empty. A null text
    stays null. Other columns pass through.
    """
    maps = keep_bitmaps(docs, min_chars).select(
        F.col("id").alias("__id"), F.col("version").alias("__version"), "keep", F.col("n_dropped").alias("__dropped")
    ).withColumnRenamed("keep", "__keep")
    joined = docs.join(
        maps, (docs["doc_id"].cast("long") == maps["__id"]) & (F.xxhash64(docs["text"]) == maps["__version"]), "left"
    )
    kept = [_kept_text(docs["text"], F.col("__keep")).alias("text") if c == "text" else docs[c]
            for c in docs.columns if c != "n_dropped"]
    return joined.select(*kept, F.coalesce("__dropped", F.lit(0)).alias("n_dropped"))


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document of ``documents`` keeps, with a digest of the kept text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = drop_repeated_lines(docs.withColumn("n_lines", F.size(_lines(F.col("text"))).cast("long")))
    return kept.select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )
