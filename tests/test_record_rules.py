"""Record rules on single lines, loads from gzip files, and prices; all rows are made up."""

import gzip
import json

import pytest
from pyspark.sql import functions as F

from offerweave.plans import ingest_jobs, merge_jobs, product_jobs, profile_jobs
from offerweave.sources import offers, products
from offerweave.sources.tables import read_table


def offer(**changes):
    return json.dumps({"url": "http://a.example", "nodeID": "_:n1", "cluster_id": "7", "identifiers": [],
                       "schema.org_properties": [{"/name": "[Lamp]"}]} | changes)


def product(**changes):
    return json.dumps({"id": 1, "cluster_id": 2, "category": None, "title": "t", "description": None, "brand": None,
                       "price": None, "specTableContent": None, "keyValuePairs": None, "identifiers": []} | changes)


def lines_of(spark, texts):
    return spark.createDataFrame([(i, "f", t) for i, t in enumerate(texts, 1)], "line_no long, file string, line string")


def test_numbers_keep_their_text(spark):
    line = offer().replace('"[Lamp]"', '1.50, "/sku": 1e2, "/mpn": -0.0, "/say": "a 1.50 \\" 2.0 \\\\"').replace('"_:n1"', "10.0")
    row = offers.read_offers_v1(lines_of(spark, [line])).first()
    assert row["properties"] == [{"/name": "1.50", "/sku": "1e2", "/mpn": "-0.0", "/say": 'a 1.50 " 2.0 \\'}]
    assert row["node_id"] == "10.0"
    line = product(keyValuePairs={"w": "K"}).replace('"K"', "2.50").replace('"price": null', '"price": 9.90')
    row = products.read_products_v2(lines_of(spark, [line])).first()
    assert (row["price"], row["key_value_pairs"]) == ("9.90", {"w": "2.50"})


def test_long_strings_with_escapes(spark):
    text = '\\" 1.50 é' * 20_000
    row = offers.read_offers_v1(lines_of(spark, [offer(url=text)])).first()
    assert row["url"] == text


def test_repeated_keys_are_one_object(spark):
    line = '{"url": "http://old.example", ' + offer()[1:]
    assert offers.read_offers_v1(lines_of(spark, [line])).first()["url"] == "http://a.example"


def test_digits_with_a_line_break_are_no_id(spark):
    row = offers.classify_offer_lines(lines_of(spark, [offer(cluster_id="10\n")])).first()
    assert row["reasons"] == ["cluster_invalid"]


def test_loads_from_gzip_files(spark, tmp_path):
    def write(name, texts):
        with gzip.open(tmp_path / name, "wt", encoding="utf-8") as f:
            f.write("".join(t + "\n" for t in texts))
        return str(tmp_path / name)

    paths = [write("a.gz", [offer(), "", offer(nodeID="_:n2")]), write("b.gz", [offer(cluster_id=8), "{"])]
    out = str(tmp_path / "offers")
    for _ in range(2):  # a rerun replaces the first load
        rows = ingest_jobs.ingest_offer_files(spark, paths, out).select("key", "cluster_id", "p_name").collect()
        assert sorted(map(tuple, rows)) == [(1, 7, "Lamp"), (1, 8, "Lamp"), (3, 7, "Lamp")]
    assert tuple(spark.read.parquet(f"{out}/report").first()) == (5, 3, 2)
    assert ingest_jobs.ingest_offer_files(spark, paths, out, limit=3).count() == 2

    paths = [write("c.gz", [product(id="x"), product(title="first")]), write("d.gz", [product(), product(id=3)])]
    out = str(tmp_path / "products")
    rows = product_jobs.ingest_product_files(spark, paths, out).select("id", "title").collect()
    assert sorted(map(tuple, rows)) == [(1, "first"), (3, "t")]
    found = spark.read.parquet(f"{out}/quarantine").select("line_no", "reason").collect()
    assert sorted(map(tuple, found)) == [(1, "invalid:id"), (3, "repeated_id")]


def test_quarantine_lists_each_line_once(spark, sf001):
    rows = profile_jobs.quarantine_lines(spark, sf001).collect()
    assert len({(r.corpus, r.line_no) for r in rows}) == len(rows) > 0
    assert all(r.reasons and r.reasons == sorted(set(r.reasons)) for r in rows)
    loaded = ingest_jobs.ingest_offers_v1(spark, sf001).count() + product_jobs.ingest_products_v2(spark, sf001).count()
    read = sum(read_table(spark, sf001, t).count() for t in ("offer_lines", "product_lines"))
    assert len(rows) == read - loaded


def test_dictionary_texts_hold_the_dictionary(spark, sf001):
    texts = merge_jobs.merge_dictionary_text(spark, sf001).collect()
    found = [(r.var, [int(e.split("=")[1].split(":")[0]) for e in r.vardef.split(";")]) for r in texts]
    assert all(alts == list(range(1, len(alts) + 1)) for _, alts in found)
    wanted = merge_jobs.merge_dictionary(spark, sf001).groupBy("var").count().collect()
    assert {v: len(a) for v, a in found} == {r["var"]: r["count"] for r in wanted}


@pytest.mark.parametrize("text, amount", [
    ("$1,299.00", 1299), ("1,299", 1299), ("9,99", 9.99), ("9.990", 9.99), (" 12 EUR", 12), ("1.299.000", 1299000),
    ("1.299,5", 1299.5), ("1,2,3", 123), ("5-9", None), ("", None), ("0.00", None), (None, None), ("1..2", None)])
def test_price_amounts(spark, text, amount):
    row = spark.createDataFrame([(text,)], "p string").select(profile_jobs.price_amount(F.col("p"))).first()
    assert row[0] == amount


def test_price_comparison_names_the_cheapest_page(spark, tmp_path):
    spark.createDataFrame(
        [(1, 5, "9,99", "eur "), (2, 5, "9.99", "EUR"), (3, 5, "20", "EUR"), (9, 5, "3", None), (1, 6, "free", "EUR")],
        "key long, cluster_id long, p_price string, p_pricecurrency string").write.parquet(f"{tmp_path}/loaded_offers.parquet")
    spark.createDataFrame([(1, "b"), (2, "a"), (3, "c")], "key long, url string").write.parquet(f"{tmp_path}/offer_keys.parquet")
    rows = profile_jobs.price_comparison(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in rows} == {(5, "EUR", 3, 9.99, 20.0, "a"), (5, None, 1, 3.0, 3.0, None)}
