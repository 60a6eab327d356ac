"""New crawls against loaded offers, compared with loops over plain rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from conftest import data_dir
from offer_tables import corpus_records, rows

from offerweave.plans import ingest_jobs, recrawl_jobs
from offerweave.schemas import OFFER_COLUMNS, PROPERTY_COLUMNS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    d = data_dir(request.param)
    return d, rows(d, "loaded_offers"), rows(d, "offer_keys"), corpus_records(d)


def upserted(keys, records):
    """First key of each pair, after new pairs are added behind the largest key."""
    known, largest = {}, max((k["key"] for k in keys), default=0)
    for k in sorted(keys, key=lambda k: k["key"]):
        known.setdefault((k["url"], k["node_id"]), k["key"])
    for r in sorted(records, key=lambda r: r["line_no"]):
        known.setdefault((r["url"], r["node_id"]), largest + r["line_no"])
    return known


def bag(found):
    return Counter(tuple(r[c] for c in OFFER_COLUMNS) for r in found)


def test_recrawl_changes(spark, tables):
    d, loaded, keys, records = tables
    old, new = defaultdict(list), defaultdict(list)
    for row in loaded:
        old[row["key"]].append(row)
    for row in records:
        new[row["url"], row["node_id"]].append(row)
    want = {}
    for k in keys:
        before, after = old.get(k["key"]), new.get((k["url"], k["node_id"]))
        for c in PROPERTY_COLUMNS if before and after else ():
            lists = [sorted({r[c] for r in side} - {None}, key=str.encode) for side in (before, after)]
            if lists[0] != lists[1]:
                want[k["key"], c] = lists
    found = recrawl_jobs.recrawl_changes(spark, d).collect()
    assert {(r["key"], r["column"]): [r["old_values"], r["new_values"]] for r in found} == want and len(found) == len(want) > 0


def test_apply_recrawl(spark, tables, tmp_path):
    d, loaded, keys, records = tables
    known = upserted(keys, records)
    crawled = {r["url"] for r in records}
    gone = {k["key"] for k in keys if k["url"] in crawled}
    want = bag([r for r in loaded if r["key"] not in gone] + [r | {"key": known[r["url"], r["node_id"]]} for r in records])
    assert bag(recrawl_jobs.apply_recrawl(spark, d, output_dir=str(tmp_path)).collect()) == want
    stored = {(r["url"], r["node_id"]): r["key"] for r in spark.read.parquet(f"{tmp_path}/keys").orderBy("key", ascending=False).collect()}
    assert stored == known


def test_upsert_keys_and_append(spark, tables):
    d, loaded, keys, records = tables
    known = upserted(keys, records)
    found = ingest_jobs.upsert_offer_keys(spark, d).collect()
    assert Counter(map(tuple, found)) == Counter((k["key"], k["url"], k["node_id"]) for k in keys) + Counter(
        (key, *pair) for pair, key in known.items() if key > max(k["key"] for k in keys))
    want = bag(loaded + [r | {"key": known[r["url"], r["node_id"]]} for r in records])
    assert bag(ingest_jobs.append_offer_batch(spark, d).collect()) == want
