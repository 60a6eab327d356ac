"""Reading input tables and locating the shared output folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Scratch tables that `stored` wrote in this process, and those of the innermost `scratch_removed` block.
_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_BLOCK: ContextVar[list[str] | None] = ContextVar("scratch_block", default=None)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and checkpoints below it, so every executor sees
    them and they survive the loss of any one machine.
    """
    root = spark.conf.get(OUTPUT_ROOT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; use a fresh local folder.
        root = tempfile.mkdtemp(prefix="offerweave-")
    if not root:
        raise RuntimeError(
            f"{OUTPUT_ROOT_CONF} is not set; set it to a folder that every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, output_dir: str | None = None, inputs: str | None = None) -> str:
    """Output folder of a job: ``output_dir`` if given, else
    ``<shared dir>/offerweave/<job>/<digest of the input folder>``.

    A rerun of the same job on the same inputs writes to the same folder and so
    replaces its output; runs on different inputs do not overwrite each other.
    """
    if output_dir:
        return output_dir.rstrip("/")
    scope = hashlib.sha1((inputs or "").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/offerweave/{job}/{scope}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, for scratch tables that must not collide."""
    return f"{shared_dir(spark)}/offerweave/_runs/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back.

    What follows then starts from files that outlive any executor, and two uses of
    the result see the same rows even if the plan that made them is not repeatable. The shuffle
    files behind the table go as soon as it is written, not when the driver next collects garbage.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, 'scratch')}/{name}"
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    table = spark.read.schema(df.schema).parquet(path)
    _PATHS[table] = path
    if (block := _BLOCK.get()) is not None:
        block.append(path)
    return table


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path).getParent()
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`stored` returned, once no plan reads them any more."""
    for table in tables:
        _delete(table.sparkSession, _PATHS.pop(table))


@contextmanager
def scratch_removed(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`stored` writes inside the block when the block ends.

    For jobs that write their result elsewhere: nothing returned from the block may still read them.
    """
    made: list[str] = []
    token = _BLOCK.set(made)
    try:
        yield
    finally:
        _BLOCK.reset(token)
        for path in made:
            _delete(spark, path)
