"""Streaming ingestion of captured pages into the observation tables.

The target table is the only state. Existing keys are never reinserted, so replaying a micro-batch after a restart
is idempotent. As long as captures arrive in ID order, the result matches that of a single batch run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpanel.plans.loading import (
    BOARD_ADVERT_FEED,
    CLASSIFIED_ADVERT_FEED,
    Feed,
    append_new_rows,
    load_captures,
)
from jobpanel.schemas import CAPTURES, REJECTED_CAPTURES
from jobpanel.sources.store import Store
from jobpanel.streaming.streams import TriggerConfig, read_stream, run_stream


def _ingest(
    spark: SparkSession,
    feed: Feed,
    store_dir: str,
    captures_dir: str,
    pace: TriggerConfig,
) -> None:
    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store = Store(batch_df.sparkSession, store_dir)
        store.ensure(REJECTED_CAPTURES)
        rejected_df = load_captures(store, batch_df, [feed])
        append_new_rows(store, REJECTED_CAPTURES, rejected_df, order=["reason"])
        store.commit()

    Store(spark, store_dir).check(feed.table)
    captures_df = read_stream(spark, captures_dir, CAPTURES, pace).filter(
        F.col("kind") == feed.kind.name
    )
    run_stream(
        captures_df, process_batch, f"{store_dir}/_checkpoints/{feed.table.name}", pace
    )


def ingest_classified_adverts(
    spark: SparkSession,
    store_dir: str,
    captures_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> None:
    """Ingest new classified advert captures as observations, and store the rejected captures."""
    _ingest(spark, CLASSIFIED_ADVERT_FEED, store_dir, captures_dir, pace)


def ingest_board_adverts(
    spark: SparkSession,
    store_dir: str,
    captures_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> None:
    """Ingest new board advert captures as live observations, and store the rejected captures."""
    _ingest(spark, BOARD_ADVERT_FEED, store_dir, captures_dir, pace)
