"""Queries that run each streaming job until all available input in the data directory is processed."""

from pyspark.sql import DataFrame, SparkSession

from jobpanel.queries.defaults import (
    get_captures_path,
    get_scratch_output_dir,
    clone_to_scratch_store,
)
from jobpanel.schemas import BOARD_SNAPSHOTS, CLASSIFIED_SNAPSHOTS
from jobpanel.sources.store import Store
from jobpanel.streaming import ingest, monitors


def stream_classified_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the captures as a stream and return the rows added to the classified snapshots."""
    store_before = clone_to_scratch_store(spark, data_dir)
    ingest.ingest_classified_adverts(
        spark, store_before.root, get_captures_path(data_dir)
    )
    return Store(spark, store_before.root).read_added(
        CLASSIFIED_SNAPSHOTS, since=store_before
    )


def stream_board_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the captures as a stream and return the rows added to the live board snapshots."""
    store_before = clone_to_scratch_store(spark, data_dir)
    ingest.ingest_board_adverts(spark, store_before.root, get_captures_path(data_dir))
    return Store(spark, store_before.root).read_added(
        BOARD_SNAPSHOTS, since=store_before
    )


def stream_sector_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain weekly vacancy metrics per sector from the stream of classified snapshots."""
    return monitors.track_sector_demand(spark, data_dir, get_scratch_output_dir(spark))


def stream_advert_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current state of each classified advert from the stream of its snapshots."""
    return monitors.track_advert_state(spark, data_dir, get_scratch_output_dir(spark))


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly capture and failure counts per page kind from the stream of captures."""
    return monitors.track_fetch_health(
        spark, get_captures_path(data_dir), get_scratch_output_dir(spark)
    )
