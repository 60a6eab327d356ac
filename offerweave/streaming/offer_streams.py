"""Structured Streaming versions of the loads, the node audit and the merge.

Each function takes a streaming DataFrame and a folder for its checkpoint and
outputs, starts a query and returns it. Restarting with the same folder resumes
from the last completed micro-batch. Outputs written from ``foreachBatch`` go
to per-batch folders (``batch=<id>``) with overwrite, so a micro-batch that is
replayed after a failure replaces its own earlier attempt instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerweave.functions.json import accept_repeated_keys, parse_object
from offerweave.operators import keys as K
from offerweave.schemas import KEY_TABLE_SCHEMA, MERGE_PREFIXES, OFFER_TABLE_SCHEMA


def _key_schema():
    from pyspark.sql import types as T
    return T.StructType(list(KEY_TABLE_SCHEMA.fields))


def _offer_schema():
    from pyspark.sql import types as T
    return T.StructType(list(OFFER_TABLE_SCHEMA.fields))


def read_batches(spark: SparkSession, path: str, schema, upto: int | None = None) -> DataFrame:
    """All rows of a batch-partitioned output folder (optionally only batches <= upto)."""
    from pyspark.sql import types as T
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    try:
        df = spark.read.schema(full).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    if upto is not None:
        df = df.where(F.col("batch") <= upto)
    return df.drop("batch")


def _prior(spark: SparkSession, path: str, schema, batch_id: int) -> DataFrame:
    return read_batches(spark, path, schema, batch_id - 1)


def ingest_offer_stream(lines: DataFrame, out: str, labels: Sequence[str], columns: Sequence[str],
                        base_keys: DataFrame | None = None, key_base: int = 0,
                        trigger_once: bool = True) -> StreamingQuery:
    """Load a stream of lines (arriving in line_no order) into key, offer and quarantine tables.

    Per micro-batch: stage the lines, key the new pairs (``key_base`` + first line_no)
    against all keys of earlier batches (and ``base_keys``), append the offers and
    the quarantined lines.
    """
    from offerweave.plans.ingest_jobs import offers_from_staged, stage_offer_lines
    accept_repeated_keys(lines.sparkSession)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = stage_offer_lines(batch, labels, columns).persist()
        known = _prior(spark, f"{out}/keys", _key_schema(), batch_id)
        if base_keys is not None:
            known = base_keys.select("key", "url", "node_id").unionByName(known)
        new_keys = K.new_pairs_only(known, staged.where("is_record"), key_base)
        new_keys.write.mode("overwrite").parquet(f"{out}/keys/batch={batch_id}")
        keys = known.unionByName(spark.read.schema(_key_schema()).parquet(f"{out}/keys/batch={batch_id}"))
        offers_from_staged(staged, keys, columns).write.mode("overwrite").parquet(f"{out}/offers/batch={batch_id}")
        staged.where(~F.col("is_record")).select("line_no", "file", "line", "reason") \
            .write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        staged.unpersist()

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out}/_checkpoint")
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def quarantine_stream(lines: DataFrame, out: str, trigger_once: bool = True) -> StreamingQuery:
    """Write every line that is not exactly one JSON object to a Parquet file sink.

    The file sink logs each committed micro-batch, so a restarted query never writes a
    line twice.
    """
    bad = lines.where(parse_object(F.col("line")).isNull()).select("line_no", "file", "line")
    writer = bad.writeStream.format("parquet").option("path", f"{out}/quarantine") \
        .option("checkpointLocation", f"{out}/_checkpoint").outputMode("append")
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def node_count_stream(lines: DataFrame, out: str, labels: Sequence[str], trigger_once: bool = True) -> StreamingQuery:
    """Running record count per node id, kept in the streaming state store.

    Each micro-batch emits only the counts that changed (update mode); they are
    appended with their batch id, and the current count of a node is the largest
    logged for it. Batch boundaries and arrival order do not matter.
    """
    from offerweave.sources.offers import classify_offer_lines
    records = classify_offer_lines(lines, labels).where("is_record").select("node_id")
    counts = records.groupBy("node_id").agg(F.count(F.lit(1)).alias("count_cluster"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/counts/batch={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(handle) \
        .option("checkpointLocation", f"{out}/_checkpoint")
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def current_node_counts(spark: SparkSession, out: str) -> DataFrame:
    """Nodes seen on two or more records so far, from the logged count updates."""
    logged = spark.read.parquet(f"{out}/counts")
    latest = logged.groupBy("node_id").agg(F.max("count_cluster").alias("count_cluster"))
    return latest.where(F.col("count_cluster") >= 2)


def merge_stream(offers: DataFrame, out: str, prefixes: Mapping[str, str] = MERGE_PREFIXES,
                 trigger_once: bool = True) -> StreamingQuery:
    """Keep the uncertain table current while offer rows arrive.

    Per micro-batch, the batch's distinct (attr, cluster_id, value) rows not yet
    known are appended to a value table; then the uncertain table and dictionary
    are recomputed from all known values and replaced. Repeated rows add nothing.
    """
    from offerweave.operators import merge as M
    from offerweave.sources.sinks import replace_table
    from pyspark.sql import types as T
    value_schema = T.StructType([T.StructField("attr", T.StringType()), T.StructField("cluster_id", T.LongType()),
                                 T.StructField("value", T.StringType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stacked = batch.select("cluster_id", F.explode(F.array(*[
            F.struct(F.lit(a).alias("attr"), F.col(a).cast("string").alias("value")) for a in prefixes
        ])).alias("e")).select("e.attr", F.col("cluster_id").cast("long").alias("cluster_id"), "e.value") \
            .where(F.col("value").isNotNull()).distinct()
        known = _prior(spark, f"{out}/values", value_schema, batch_id)
        stacked.join(known, ["attr", "cluster_id", "value"], "left_anti") \
            .write.mode("overwrite").parquet(f"{out}/values/batch={batch_id}")
        values = read_batches(spark, f"{out}/values", value_schema, batch_id)
        wide = values.select("cluster_id", *[
            F.when(F.col("attr") == a, F.col("value")).alias(a) for a in prefixes
        ])
        merged, dictionary = M.probabilistic_merge(wide, prefixes)
        replace_table(dictionary, f"{out}/dictionary")
        replace_table(merged, f"{out}/uncertain")

    writer = offers.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out}/_checkpoint")
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()
