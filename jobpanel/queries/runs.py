"""Queries that run the daily pipelines or their individual steps."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpanel.execution import run_concurrently, new_scratch_path
from jobpanel.operators import upkeep
from jobpanel.operators.classified_pages import CLASSIFIED_LISTING, listed_adverts
from jobpanel.plans import digests, loading, purging, retirement, storage
from jobpanel.plans.board_run import backfill_board, run_board_day
from jobpanel.plans.classifieds_run import run_classifieds_day
from jobpanel.queries.defaults import (
    RUN_DATE,
    read_captured_pages,
    get_captures_path,
    get_scratch_output_dir,
    read_tables,
    clone_to_scratch_store,
)
from jobpanel.schemas import (
    BOARD_ARCHIVE,
    BOARD_INDEX,
    BOARD_SNAPSHOTS,
    CLASSIFIED_INDEX,
    LIVE_BOARD_TABLES,
    Table,
)
from jobpanel.sources.captures import IncrementalCaptureSource
from jobpanel.sources.csv_files import with_joined_lists
from jobpanel.sources.outputs import VersionedOutput
from jobpanel.sources.store import Store

MISSED_DAYS = timedelta(days=3)


def classifieds_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all captures into the four classifieds tables and return one change summary row per table."""
    store = clone_to_scratch_store(spark, data_dir)
    captures_dir = get_captures_path(data_dir)
    return run_classifieds_day(
        spark, RUN_DATE, store.root, captures_dir, get_scratch_output_dir(spark)
    )


def board_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, archive, purge and roll over the three board tables and return one change summary row per table."""
    store = clone_to_scratch_store(spark, data_dir)
    captures_dir = get_captures_path(data_dir)
    return run_board_day(
        spark, RUN_DATE, store.root, captures_dir, get_scratch_output_dir(spark)
    )


def board_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the board for three missed days plus the run date and return one row per day and table."""
    store = clone_to_scratch_store(spark, data_dir)
    captures_dir = get_captures_path(data_dir)
    report = backfill_board(
        spark,
        RUN_DATE - MISSED_DAYS,
        RUN_DATE,
        store.root,
        captures_dir,
        get_scratch_output_dir(spark),
    )
    return report.drop("rows_before")


def _with_row_origin(
    table: Table, store_before: Store, store_after: Store
) -> DataFrame:
    """Read the table with an ``origin`` column: ``stored`` for existing rows and ``new`` for appended rows."""
    existing_df = store_before.read(table)
    added_df = store_after.read_added(table, since=store_before)
    return existing_df.withColumn("origin", F.lit("stored")).union(
        added_df.withColumn("origin", F.lit("new"))
    )


def append_new_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classified index after an insert-only merge of the captured listings."""
    store = clone_to_scratch_store(spark, data_dir)
    store_before = store.snapshot()
    captures = IncrementalCaptureSource(store, get_captures_path(data_dir)).take(
        CLASSIFIED_INDEX.name
    )
    rejects = loading.load_captures(store, captures, [loading.CLASSIFIED_INDEX_FEED])
    VersionedOutput(spark, f"{get_scratch_output_dir(spark)}/rejects").write_table(
        rejects
    )
    store.commit()
    return _with_row_origin(CLASSIFIED_INDEX, store_before, store)


def segment_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the adverts that the captured listings add to the classified index, by segment."""
    index = Store(spark, data_dir).read(CLASSIFIED_INDEX)
    listings = listed_adverts(
        read_captured_pages(spark, data_dir, CLASSIFIED_LISTING)
    ).dropna(subset="postdate")
    return upkeep.segment_growth(
        index,
        upkeep.select_new_rows(
            listings, index, CLASSIFIED_INDEX.key, ["capture_id", "pos"]
        ),
    )


def advert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and read back the digest of classified advert state that persists between daily runs."""
    root = clone_to_scratch_store(spark, data_dir).root
    digests.refresh_digests(spark, root)
    return (
        digests.read_adverts(Store(spark, root))
        .withColumn("n_segments", F.size("segments"))
        .drop("segments")
    )


def segment_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and read back the advert count and last-seen date of each classified index segment."""
    return digests.refresh_digests(spark, clone_to_scratch_store(spark, data_dir).root)


def archive_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy closed adverts and 57-day-old adverts into the board archive and return the archive."""
    store = clone_to_scratch_store(spark, data_dir)
    store_before = store.snapshot()
    retirement.archive_adverts(store, RUN_DATE)
    store.commit()
    return _with_row_origin(BOARD_ARCHIVE, store_before, store)


def purge_archived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge archived adverts from the board index and live snapshots and return the remaining adverts."""
    root = clone_to_scratch_store(spark, data_dir).root
    purging.run_purge(spark, root)
    return upkeep.tracked_adverts(
        *read_tables(spark, root, BOARD_INDEX, BOARD_SNAPSHOTS)
    )


def purged_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge archived adverts in a new store and report the effect on each date partition of the live board tables."""
    store = clone_to_scratch_store(spark, data_dir)
    run_concurrently(
        spark,
        [
            partial(store.replace, table, store.read(table))
            for table in LIVE_BOARD_TABLES
        ],
    )
    store.commit()
    report = purging.run_purge(spark, store.root)
    return report.selectExpr(
        "table_name", "first_posted AS postdate", "n_rows", "n_retired", "action"
    )


def archive_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retire board adverts that are overdue because of missed runs and return one row per retired advert."""
    return retirement.run_catch_up(
        spark, RUN_DATE, clone_to_scratch_store(spark, data_dir).root
    )


def rollover_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly CSV export of the board archive, truncate the archive and read the export back."""
    store = clone_to_scratch_store(spark, data_dir)
    output_dir = get_scratch_output_dir(spark)
    schema = with_joined_lists(store.read(BOARD_ARCHIVE)).schema
    retirement.run_rollover(spark, RUN_DATE, store.root, output_dir)
    return retirement.archive_export(spark, RUN_DATE, output_dir).read_csv(schema)


def reclaim_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retire board adverts in a new store, reclaim their storage and report what remains, one row per table."""
    report = storage.retire_and_reclaim(
        spark,
        RUN_DATE,
        new_scratch_path(spark, "store"),
        get_scratch_output_dir(spark),
        data_dir,
    )
    return report.drop("bytes_freed")
