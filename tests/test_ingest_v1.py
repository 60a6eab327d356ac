from collections import Counter

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from offer_model import parse_object, problems, records, resolve, unwrap, field_text, as_maps

from offerweave.plans import ingest_jobs as I
from offerweave.schemas import OFFER_PROPERTIES, PROPERTY_COLUMNS


def _lines(d):
    t = pq.read_table(f"{d}/offer_lines.parquet").to_pydict()
    return list(zip(t["line_no"], t["line"]))


def _bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def corpus(request):
    d = data_dir(request.param) if request.param != "odd" else data_dir("odd")
    return d, _lines(d)


def test_parse_check(spark, corpus):
    d, lines = corpus
    want = {n for n, l in lines if parse_object(l) is None}
    got = {r["line_no"] for r in I.corpus_parse_check(spark, d).collect()}
    assert got == want


def test_check_required(spark, corpus):
    d, lines = corpus
    want = Counter()
    for n, l in lines:
        o = parse_object(l)
        if o is not None:
            for r in problems(o, OFFER_PROPERTIES):
                want[(n, r)] += 1
    assert _bag(I.check_required_v1(spark, d)) == want


def test_read_offers(spark, corpus):
    d, lines = corpus
    want = {}
    for n, l in lines:
        o = parse_object(l)
        if o is not None:
            want[n] = (field_text(o, "url"), field_text(o, "nodeID"), field_text(o, "cluster_id"))
    got = {r["line_no"]: (r["url"], r["node_id"], r["cluster_id"]) for r in I.read_offers_v1(spark, d).collect()}
    assert got == want


def test_widen_and_keys(spark, corpus):
    d, lines = corpus
    recs = list(records(lines, OFFER_PROPERTIES))
    want = {}
    for n, url, node, cl, ids, props in recs:
        want[n] = tuple(unwrap(resolve(ids, props, lb)[1]) for lb in OFFER_PROPERTIES)
    got = {r["line_no"]: tuple(r[c] for c in PROPERTY_COLUMNS) for r in I.widen_properties(spark, d).collect()}
    assert got == want
    keys = {}
    for n, url, node, cl, ids, props in recs:
        keys[(url, node)] = min(keys.get((url, node), n), n)
    got_keys = {(r["url"], r["node_id"]): r["key"] for r in I.build_key_table(spark, d).collect()}
    assert got_keys == keys
    offers = Counter((keys[(u, nd)], cl) + want[n] for n, u, nd, cl, _, _ in recs)
    got_offers = _bag(I.ingest_offers_v1(spark, d), ["key", "cluster_id", *PROPERTY_COLUMNS])
    assert got_offers == offers


def test_properties_long(spark, corpus):
    d, lines = corpus
    want = Counter()
    for n, url, node, cl, ids, props in records(lines, OFFER_PROPERTIES):
        labels = []
        for lst in (ids, props):
            for m in lst:
                for k in m:
                    if k not in labels:
                        labels.append(k)
        for k in labels:
            found_ids = any(k in m for m in ids)
            v = next(m[k] for m in (ids if found_ids else props) if k in m)
            want[(n, k, unwrap(v), "identifiers" if found_ids else "properties")] += 1
    assert _bag(I.offer_properties_long(spark, d), ["line_no", "label", "value", "source"]) == want


def test_label_counts_and_pairs(spark, corpus):
    d, lines = corpus
    recs = list(records(lines, OFFER_PROPERTIES))
    cnt = Counter()
    for n, url, node, cl, ids, props in recs:
        for k in {k for m in ids + props for k in m}:
            cnt[k] += 1
    got = {r["label"]: (r["records"], r["rank"]) for r in I.property_label_counts(spark, d).collect()}
    order = sorted(cnt, key=lambda k: (-cnt[k], k.encode("utf-8")))
    assert got == {k: (cnt[k], i + 1) for i, k in enumerate(order)}
    pairs = {}
    for n, url, node, cl, ids, props in recs:
        p = pairs.setdefault((url, node), [0, set(), n])
        p[0] += 1
        p[1].add(cl)
        p[2] = min(p[2], n)
    want = {k: (v[0], len(v[1]), v[2]) for k, v in pairs.items() if v[0] >= 2}
    got = {(r["url"], r["node_id"]): (r["records"], r["clusters"], r["first_line_no"])
           for r in I.repeated_offer_pairs(spark, d).collect()}
    assert got == want


def test_resume_equals_one_load(spark, corpus):
    d, _ = corpus
    full = _bag(I.ingest_offers_v1(spark, d))
    assert _bag(I.resume_offer_ingest(spark, d)) == full
    # a stop before anything, and one after everything
    assert _bag(I.resume_offer_ingest(spark, d, stop_at_line=0)) == full
    assert _bag(I.resume_offer_ingest(spark, d, stop_at_line=10**12)) == full


def test_load_report_laws(spark, corpus):
    d, lines = corpus
    r = I.load_report(spark, d, n=100).first()
    assert r["lines_read"] == len(lines)
    assert r["lines_capped"] == min(100, len(lines))
    assert r["records_loaded"] + r["lines_quarantined"] == r["lines_capped"]
    assert r["distinct_pairs"] <= r["records_loaded"]
    assert as_maps([]) == []
