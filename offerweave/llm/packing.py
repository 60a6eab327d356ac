"""Packing of tokenized documents into training sequences of fixed length.

Documents longer than a sequence are first cut into full windows. What remains is packed
best-fit decreasing: pieces in descending length go to the open sequence with the least room
that still holds them, found through a segment tree over remaining capacities. Pieces are
dealt by hash into groups of a fixed number of tokens and each group is packed on its own, so
the work spreads over tasks whatever the input size, and a group wastes at most a few windows.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerweave.sources.tables import read_table, stored

WINDOW = 2048
END_ID = 1
GROUP_TOKENS = 8_000_000
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECE = "start long, length int, ids_crc32 long, doc_tokens long, ids binary"


@lru_cache(maxsize=1)
def _encoder(ranks: bytes, added: tuple[tuple[str, int], ...]) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens=dict(added),
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


@lru_cache(maxsize=1)
def _slow_encoder(tokenizer: bytes) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_buffer(tokenizer)


def added_tokens(tokenizer: bytes) -> dict[str, int]:
    """Ids of the texts that a tokenizer's JSON file adds to its vocabulary as whole tokens."""
    return {token["content"]: token["id"] for token in json.loads(tokenizer)["added_tokens"]}


def token_pieces(docs: DataFrame, ranks: bytes, window: int = WINDOW, with_ids: bool = True,
                 tokenizer: bytes | None = None) -> DataFrame:
    """Tokenize ``text`` and cut it into pieces of at most ``window`` ids.

    ``ranks`` is the content of a byte-level BPE rank file and ``tokenizer`` that of the same vocabulary's JSON
    file. Texts that the latter adds are one token each, wherever they stand, and it encodes the texts
    that the faster encoder refuses, such as a million spaces. Each document's ids end with one
    end mark, so null and empty texts give one piece with that mark alone. Per piece: ``doc_id``,
    ``start``, ``length``, ``ids_crc32`` over little-endian unsigned 32-bit ids, ``doc_tokens``
    and, unless ``with_ids`` is false, the ``ids`` in that form.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, tokenizer))  # vocabulary files: a few MB

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranks, tokenizer = shared.value
        encoder = _encoder(ranks, tuple(added_tokens(tokenizer).items()) if tokenizer else ())

        def encode(text: str) -> np.ndarray:
            try:
                return encoder.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                if tokenizer is None:
                    raise
                return np.array(_slow_encoder(tokenizer).encode(text, add_special_tokens=False).ids, np.uint32)

        for rows in batches:
            out = []
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                ids = np.append(encode(text or ""), END_ID).astype("<u4")
                for start in range(0, len(ids), window):
                    raw = ids[start:start + window].tobytes()
                    out.append((doc_id, start, len(raw) // 4, zlib.crc32(raw), len(ids), raw if with_ids else None))
            yield pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(cut, f"doc_id {kind}, {_PIECE}")


class OpenWindows:
    """Open sequences by remaining capacity, in a segment tree of counts over capacities."""

    def __init__(self, window: int) -> None:
        self.leaves = 1 << window.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: list[list[tuple[int, int]]] = [[] for _ in range(window + 1)]

    def _add(self, room: int, n: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += n
            node >>= 1

    def put(self, room: int, sequence: tuple[int, int]) -> None:
        if room:
            self.open[room].append(sequence)
            self._add(room, 1)

    def take(self, length: int) -> tuple[int, tuple[int, int]] | None:
        """The open sequence with the least room of at least ``length``, taken out."""
        node = length + self.leaves
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.open[room].pop()


def best_fit(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, packed best-fit decreasing."""
    tree, sequences = OpenWindows(window), 0
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        found = tree.take(int(lengths[i]))
        if found is None:
            found = window, (sequences, 0)
            sequences += 1
        room, (sequence, used) = found
        where[i], offset[i] = sequence, used
        tree.put(room - int(lengths[i]), (sequence, used + int(lengths[i])))
    return where, offset


def pack(pieces: DataFrame, window: int = WINDOW, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces``; no sequence exceeds ``window``.

    Ties and repeated rows are packed one by one. An empty input gives an empty result.
    """
    total = pieces.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    groups = max(1, round(total / group_tokens))
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema]

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start"], kind="stable")
        where, offset = best_fit(rows["length"].to_numpy(), window)
        group = rows.pop("__group").to_numpy()
        return rows.assign(sequence_id=where * groups + group, offset=offset)

    return (
        pieces.withColumn("__group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
        .groupBy("__group").applyInPandas(place, ", ".join([*fields, "sequence_id long", "offset long"]))
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens; one row per piece."""
    return packed_pieces(read_table(spark, tables_dir, "documents"))


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of ``docs`` with their places, tokenized by ``byte_bpe_50k``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as ranks, open(os.path.join(folder, "byte_bpe_50k.json"), "rb") as tokenizer:
        pieces = token_pieces(docs, ranks.read(), with_ids=False, tokenizer=tokenizer.read()).drop("ids")
    pieces = stored(pieces, "pieces")
    return pack(pieces).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens",
        "sequence_id", "offset",
    )
