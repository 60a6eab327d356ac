"""Single documents on their way through all stages of the corpus pipeline."""

from __future__ import annotations

from test_text_operators import prose

import corpus_pipeline
from offerweave.llm.packing import WINDOW


def test_documents_through_all_stages(spark, tmp_path):
    shared = "A line that two documents share, word for word"
    item = prose(900, 25) + ".\n" + prose(901, 4)
    words = prose(902, 200).split()
    # Made-up insult; the labels below teach it.
    texts = {i: (" blorgface " if i % 4 == 0 else " ") + prose(i, 30) for i in range(400)}
    special = {
        1000: prose(1000, 40) + "\n" + shared, 1001: shared + "\n" + prose(1001, 40), 1002: " ".join(words),
        1003: " ".join([*words[:100], "changed", *words[101:]]), 1004: f"{prose(1004, 30)} {item} {prose(1005, 30)}",
        1005: "you blorgface", 1006: None, 1007: "", 1008: prose(1008, 5_000)}
    rows = [(i, t, 7, 0.25, f"n{i}") for i, t in (texts | special).items()]
    spark.createDataFrame(rows, "doc_id long, text string, n_dropped int, score double, terms string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "stage")
        left[name] = {r.doc_id: r for r in docs.collect()}
        assert all((r.n_dropped, r.score, r.terms) == (7, 0.25, f"n{i}") for i, r in left[name].items())
    clean = {i for i in texts if i % 4}
    assert left["toxicity"].keys() == clean | special.keys() - {1005}
    assert left["line dedup"].keys() == left["toxicity"].keys() and left["line dedup"][1001].text == prose(1001, 40)
    assert left["line dedup"][1000].text == special[1000]
    assert left["near copies"].keys() == left["line dedup"].keys() - {1003}
    assert left["benchmark decontamination"].keys() == left["near copies"].keys() - {1004}

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == left["benchmark decontamination"].keys()
    assert all(r.offset + r.length <= WINDOW for r in pieces) and sum(r.doc_id == 1008 for r in pieces) > 1
    for table in ("documents", "labels", "benchmark"):
        empty = spark.read.parquet(f"{tmp_path}/{table}.parquet").limit(0)
        empty.write.parquet(f"{tmp_path}/none/{table}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
