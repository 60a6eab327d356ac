"""Flat-format product jobs checked against a plain-Python reading of the same rules."""

import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from offer_model import Num, parse_object

from offerweave.plans import product_jobs as PJ

FIELDS = ("id", "cluster_id", "category", "title", "description", "brand", "price",
          "specTableContent", "keyValuePairs", "identifiers")


def as_id(x):
    if isinstance(x, Num):
        return int(x) if re.fullmatch(r"-?[0-9]+", x) and abs(int(x)) < 2**63 else None
    if isinstance(x, str) and re.fullmatch(r"[0-9]+", x) and int(x) < 2**63:
        return int(x)
    return None


def problems(o):
    out = [f"missing:{f}" for f in FIELDS if f not in o]
    if "id" in o and as_id(o["id"]) is None:
        out.append("invalid:id")
    if "cluster_id" in o and as_id(o["cluster_id"]) is None:
        out.append("invalid:cluster_id")
    ids = o.get("identifiers")
    if "identifiers" in o and not (isinstance(ids, list) and all(isinstance(m, dict) for m in ids)):
        out.append("invalid:identifiers")
    return out


def loaded(d):
    t = pq.read_table(f"{d}/product_lines.parquet").to_pydict()
    first = {}
    for n, line in sorted(zip(t["line_no"], t["line"])):
        o = parse_object(line)
        if o is None or problems(o):
            continue
        first.setdefault(as_id(o["id"]), (n, o))
    return t, first


def items(o):
    for m in o["identifiers"]:
        for k, v in m.items():
            if v is None:
                continue
            for piece in str(v)[1:-1].split(", "):
                yield k, piece


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def corpus(request):
    d = data_dir(request.param)
    return d, *loaded(d)


def test_products_and_identifiers(spark, corpus):
    d, _, first = corpus
    want = {}
    for i, (n, o) in first.items():
        kv = o["keyValuePairs"]
        want[i] = (as_id(o["cluster_id"]), o["title"], o["brand"],
                   json.dumps({k: str(v) for k, v in kv.items()}, separators=(",", ":"), ensure_ascii=False) if kv else None)
    got = {r["id"]: (r["cluster_id"], r["title"], r["brand"], r["keyvaluepairs"])
           for r in PJ.ingest_products_v2(spark, d).collect()}
    assert got == want
    triples = {(i, k, v) for i, (n, o) in first.items() for k, v in items(o)}
    assert {tuple(r) for r in PJ.explode_identifiers(spark, d).collect()} == triples
    dup = Counter((i, k, v) for i, (n, o) in first.items() for k, v in items(o))
    assert {(r["prod_id"], r["id_type"], r["id_val"]): r["occurrences"]
            for r in PJ.duplicate_identifier_triples(spark, d).collect()} == {k: c for k, c in dup.items() if c > 1}


def test_check_required(spark, corpus):
    d, t, _ = corpus
    want = Counter()
    for n, line in zip(t["line_no"], t["line"]):
        o = parse_object(line)
        if o is not None:
            for r in problems(o):
                want[(n, r)] += 1
    assert Counter(tuple(r) for r in PJ.check_required_v2(spark, d).collect()) == want


def test_components_are_connected(spark, corpus):
    d, _, first = corpus
    comps = {r["id"]: (r["component"], r["size"]) for r in PJ.identifier_components(spark, d).collect()}
    assert set(comps) == set(first)
    by_val = {}
    for i, (n, o) in first.items():
        for k, v in items(o):
            if v != "":
                by_val.setdefault(v, set()).add(i)
    parent = {i: i for i in first}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ids in by_val.values():
        ids = sorted(ids)
        for j in ids[1:]:
            a, b = find(ids[0]), find(j)
            parent[max(a, b)] = min(a, b)
    groups = {}
    for i in first:
        groups.setdefault(find(i), set()).add(i)
    want = {i: (min(g), len(g)) for g in groups.values() for i in g}
    assert comps == want
