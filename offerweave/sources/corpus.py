"""Reading raw JSON-lines corpus files (plain or gzip) into a lines table.

The result has one row per line, blank lines included: ``line_no`` (1-based, in
file order, files ordered by path), ``file`` (the file name) and ``line``.

Line numbers are assigned without collecting anything: rows are numbered inside
each Spark partition by ``monotonically_increasing_id`` straight after the scan,
then a small table with one row per (file, split) gives each split its starting
line. A gzip file is never split, so it is one split; a plain file may be read in
several splits, ordered by their start offset.

A byte order mark at the very start of a file is an encoding marker; the line
reader drops it, so that file's first line comes without it. (The record rules
ignore one leading mark anyway.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_ROW_BITS = 33


def read_corpus(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of the corpus files at ``paths`` as ``(line_no, file, line)``."""
    raw = spark.read.option("lineSep", "\n").text(paths)
    scanned = raw.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("mid"),
    ).withColumn("pos", F.col("mid") - F.shiftleft(F.shiftright(F.col("mid"), _ROW_BITS), _ROW_BITS))
    # One row per (file, split): bounded by the number of input splits.
    splits = scanned.groupBy("path", "block").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("path", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("path", "block", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return scanned.join(F.broadcast(starts), ["path", "block"]).select(
        (F.col("start") + F.col("pos") - F.col("first") + 1).alias("line_no"), "file", "line"
    )
