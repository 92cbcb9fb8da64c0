"""Helpers for reading streaming sources and running streaming queries."""

import posixpath
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from time import sleep

from pyspark.sql import DataFrame, SparkSession

from jobpanel.schemas import Table
from jobpanel.sources.folders import Folder
from jobpanel.sources.store import Store, group_folders_for_scan

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch settings: at most ``files_per_batch`` files, triggered every ``interval`` (e.g. ``10 minutes``)."""

    files_per_batch: int | None = None
    interval: str | None = None


def _build_path_glob(paths: list[str]) -> str:
    """Build a glob matching the given files or directories, which must share a parent."""
    return (
        f"{posixpath.dirname(paths[0])}/{{{','.join(map(posixpath.basename, paths))}}}"
    )


def read_stream(
    spark: SparkSession,
    path: str,
    table: Table,
    trigger_config: TriggerConfig,
    **options: str,
) -> DataFrame:
    """Stream the Parquet files at ``path`` with the table's declared schema, oldest file first.

    ``maxFileAge`` is raised because by default Spark skips files over a week older than the newest one it has seen.
    """
    source = Folder(spark, path)
    if trigger_config.files_per_batch:
        options["maxFilesPerTrigger"] = str(trigger_config.files_per_batch)
    reader = spark.readStream.schema(table.schema).options(
        maxFileAge="36500d", **options
    )
    # The file source accepts a directory or a glob, but not a single file path.
    return reader.parquet(
        _build_path_glob([source.path]) if source.is_file() else source.path
    ).selectExpr(*table.columns)


def _read_committed_stream(
    store: Store, table: Table, trigger_config: TriggerConfig
) -> tuple[DataFrame, str]:
    """Return a stream of the table's committed rows and the checkpoint name it must use.

    The name is stable across appends, so the next run reads only new rows. Rewriting the table changes the
    name, so the next run starts from scratch instead of double counting every row.
    """
    scan_groups = group_folders_for_scan(store.folders(table))
    if not scan_groups:
        raise ValueError(f"Nothing has been loaded into {table.name} yet.")
    streams = [
        (
            read_stream(
                store.spark,
                _build_path_glob(paths),
                table,
                trigger_config,
                basePath=base_path,
            )
            if base_path
            else read_stream(store.spark, paths[0], table, trigger_config)
        )
        for base_path, paths in scan_groups
    ]
    source_id = uuid.uuid5(
        uuid.NAMESPACE_URL, " ".join(paths[0] for _, paths in scan_groups)
    )
    return reduce(DataFrame.union, streams), f"_checkpoint-{source_id}"


def iter_table_streams(
    spark: SparkSession, store_dir: str, table: Table, trigger_config: TriggerConfig
) -> Iterator[tuple[Store, DataFrame, str, TriggerConfig]]:
    """Yield the store, a stream of ``table``, its checkpoint name, and an ``availableNow`` trigger config.

    A stream cannot see commits made after it starts. If an interval is set, this therefore polls indefinitely,
    reopening the store after each interval.
    """
    available_now_config = TriggerConfig(trigger_config.files_per_batch)
    while True:
        store = Store(spark, store_dir)
        yield store, *_read_committed_stream(
            store, table, available_now_config
        ), available_now_config
        if not trigger_config.interval:
            return
        sleep(
            spark.sql(f"SELECT INTERVAL {trigger_config.interval}")
            .first()[0]
            .total_seconds()
        )


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    trigger_config: TriggerConfig,
    mode: str = "append",
) -> None:
    """Run a ``foreachBatch`` query. ``process_batch`` must be idempotent, as a restart can replay a micro-batch.

    Without a watermark, state grows unbounded. Unless the session configures a state store provider, RocksDB is
    used to keep state on the executors' disks rather than on the heap.
    """
    conf = stream_df.sparkSession.conf
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .trigger(**trigger)
        .option("checkpointLocation", checkpoint_dir)
    )
    configured_provider = conf.get(_STATE_STORE_PROVIDER_KEY, None)
    conf.set(_STATE_STORE_PROVIDER_KEY, configured_provider or _ROCKSDB_PROVIDER)
    try:
        query = writer.foreachBatch(process_batch).start()
    finally:
        if configured_provider is None:
            conf.unset(_STATE_STORE_PROVIDER_KEY)
    query.awaitTermination()
