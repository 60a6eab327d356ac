"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns those to go on with:
toxic documents go, lines that several documents share go, one document of each group of near
copies stays, documents that hold benchmark items go, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerweave.llm import decontamination, line_dedup, near_copies, packing, toxicity
from offerweave.sources.tables import read_table, stored


def _aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but id and text renamed, so that no result of a stage takes their place."""
    return docs.select(*[F.col(c) if c in ("doc_id", "text") else F.col(c).alias(f"__{c}") for c in docs.columns])


def _back(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that :func:`_aside` renamed, under their own names."""
    return docs.select(*[F.col(c) if c in ("doc_id", "text") else F.col(f"__{c}").alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels"))
    return _back(model.score(_aside(docs), with_text=True).filter("score < 0.5"), docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that an earlier document has; ``n_chars`` follows the text."""
    kept = _back(line_dedup.drop_repeated_lines(_aside(docs)), docs.columns)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = near_copies.near_copy_groups(docs)
    return docs.join(groups.filter("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.contaminated(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2,048 tokens."""
    return packing.packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
