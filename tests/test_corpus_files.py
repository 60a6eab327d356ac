"""Round trip: lines written as gzip and plain JSON-lines files read back in order."""

import gzip
import os
import tempfile

import pyarrow.parquet as pq
from conftest import data_dir

from offerweave.plans import ingest_jobs
from offerweave.sources.corpus import read_corpus


def test_gzip_and_plain_files_keep_line_order(spark):
    t = pq.read_table(data_dir("sf0.01") + "/offer_lines.parquet").to_pydict()
    lines = [l for _, l in sorted(zip(t["line_no"], t["line"]))]
    folder = tempfile.mkdtemp(prefix="corpus-")
    half = len(lines) // 2
    with gzip.open(os.path.join(folder, "a.json.gz"), "wt", encoding="utf-8", newline="\n") as f:
        f.write("\n".join(lines[:half]) + "\n")
    with open(os.path.join(folder, "b.json"), "w", encoding="utf-8", newline="\n") as f:
        f.write("\n".join(lines[half:]) + "\n")
    got = read_corpus(spark, folder).orderBy("line_no").collect()
    assert [r["line_no"] for r in got] == list(range(1, len(lines) + 1))
    # A byte order mark that opens a file is dropped by the line reader.
    want = lines[:half] + [lines[half].removeprefix("\ufeff")] + lines[half + 1:]
    assert [r["line"] for r in got] == want
    assert {r["file"] for r in got} == {"a.json.gz", "b.json"}


def test_small_splits_keep_line_order(spark):
    lines = [f'{{"n": {i}}}' for i in range(5000)]
    folder = tempfile.mkdtemp(prefix="corpus-")
    with open(os.path.join(folder, "c.json"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_corpus(spark, folder)
        got = df.orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [r["line"] for r in got] == lines
    assert ingest_jobs.first_lines(df, 10).count() == 10
