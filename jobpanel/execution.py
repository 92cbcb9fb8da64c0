"""Execution utilities for scratch storage, lineage truncation and parallelism."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from math import ceil
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobpanel.sources.folders import Folder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# A single task can handle a write of this size, so none of its output partitions need splitting.
_SMALL_WRITE_BYTES = 64 << 20
_MAX_SMALL_WRITE_TASKS = 64

# Tables to clean up for each active ``scratch_tables`` scope, outermost first.
_scratch_scopes: ContextVar[tuple[list[Folder], ...]] = ContextVar(
    "scratch_tables", default=()
)


def _checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names.

    Only a session on a single machine falls back to a temporary folder when the setting is missing.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="jobpanel-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint, which Spark's cleaner may remove once it is no longer referenced."""
    _checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables() -> Iterator[None]:
    """Delete the tables materialized in this block or decorated job on exit, even if it fails."""
    scratch_folders = []
    token = _scratch_scopes.set((*_scratch_scopes.get(), scratch_folders))
    try:
        yield
    finally:
        _scratch_scopes.reset(token)
        for folder in scratch_folders:
            folder.remove()


def materialize(rows: DataFrame, keep: bool = False) -> DataFrame:
    """Write ``rows`` to a shared scratch table and return a DataFrame that reads it.

    Like a checkpoint, the table survives executor loss. Unlike a checkpoint, it supports column pruning and gives
    Spark accurate size statistics for join planning. It is deleted when the innermost ``scratch_tables`` scope exits.
    With ``keep``, it outlives that scope and is owned by the enclosing scope, if any.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    scopes = _scratch_scopes.get()[: -1 if keep else None]
    if scopes:
        scopes[-1].append(Folder(spark, path))
    return write_and_read(rows, path)


def split_into_batches(rows: DataFrame, key: str, waves: int) -> list[DataFrame]:
    """Materialize ``rows`` and hash-partition them by ``key`` into ``waves`` batches for sequential processing."""
    if waves < 1:
        raise ValueError(f"A job needs at least one wave, not {waves}.")
    batched_df = rows.withColumn("_wave", F.pmod(F.xxhash64(key), F.lit(waves)))
    materialized_df = materialize(batched_df.sortWithinPartitions("_wave"))
    return [
        materialized_df.where(F.col("_wave") == batch_id).drop("_wave")
        for batch_id in range(waves)
    ]


def spread(scan: DataFrame) -> DataFrame:
    """Repartition a file scan that has too few splits to use all cores, before expensive per-row work.

    Large tables already have enough splits and are returned unchanged, avoiding a shuffle.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism)
        if scan.rdd.getNumPartitions() * 2 <= parallelism
        else scan
    )


def repartition_evenly(rows: DataFrame, max_rows_per_task: int) -> DataFrame:
    """Repartition a filtered scan evenly, with the same number of partitions per core, before expensive per-row work.

    Input splits do not reflect the workload, since matching rows may be concentrated in a few row groups. The rows
    are therefore counted first, which reads only the filter columns.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        parallelism * max(ceil(rows.count() / (parallelism * max_rows_per_task)), 1)
    )


def repartition_for_write(
    rows: DataFrame, column: str, threshold_bytes: int = _SMALL_WRITE_BYTES
) -> DataFrame:
    """Repartition for a write partitioned by ``column``: one file per small partition, multiple tasks per large one.

    The rebalance hint achieves both, but coalesces a small write into a single task that creates files sequentially.
    Writes estimated at up to ``threshold_bytes`` are therefore hash-partitioned across several tasks instead.
    """
    if estimate_size_bytes(rows) > threshold_bytes:
        return rows.hint("rebalance", column)
    return rows.repartition(
        min(rows.sparkSession.sparkContext.defaultParallelism, _MAX_SMALL_WRITE_TASKS),
        column,
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without reading any rows. For a full table, this is its total file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent steps concurrently so that one step's stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few rows on the driver, such as a report or model coefficients."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
