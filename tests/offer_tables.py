"""The offer tables as plain rows, and the records of a corpus by the plain record rules."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
from offer_model import records, resolve, unwrap

from offerweave.schemas import OFFER_PROPERTIES, PROPERTY_COLUMNS


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def corpus_records(tables_dir: str) -> list[dict]:
    """``line_no, url, node_id, cluster_id`` and the property columns of every record."""
    lines = [(r["line_no"], r["line"]) for r in rows(tables_dir, "offer_lines")]
    return [
        {"line_no": n, "url": url, "node_id": node, "cluster_id": cluster, "prop": None}
        | {c: unwrap(resolve(ids, props, label)[1]) for c, label in zip(PROPERTY_COLUMNS, OFFER_PROPERTIES)}
        for n, url, node, cluster, ids, props in records(lines, OFFER_PROPERTIES)]


def name_words(name: str | None) -> frozenset[str]:
    return frozenset(w.lower() for w in re.findall(r"[^\W_]+", name or ""))
