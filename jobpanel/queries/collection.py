"""Queries for the fetcher's work lists, pagination rules and schedule coverage."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from jobpanel.operators import board_pages, classified_pages, paging, work_lists
from jobpanel.queries.defaults import RUN_DATE, read_captured_pages, read_tables
from jobpanel.schemas import (
    BOARD_INDEX,
    CLASSIFIED_INDEX,
    CLASSIFIED_SNAPSHOTS,
    REGION_COUNTS,
    SECTOR_COUNTS,
)
from jobpanel.sources.store import Store


def recent_subregions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subregions seen in the last two days, with their sector menu URLs."""
    return work_lists.recent_subregions(
        Store(spark, data_dir).read(REGION_COUNTS), RUN_DATE
    )


def changed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments whose advert count changed recently, so that only their listings are fetched."""
    return work_lists.changed_segments(Store(spark, data_dir).read(SECTOR_COUNTS))


def resume_work_list(
    spark: SparkSession, data_dir: str, offset: int = 3, limit: int | None = None
) -> DataFrame:
    """Return the changed segments in a stable order, skipping the first ``offset`` completed by an interrupted run."""
    return work_lists.remaining_segments(
        changed_segments(spark, data_dir), offset, limit
    )


def segment_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's high watermark: the date back to which its listing must be refetched."""
    counts, index, snapshots = read_tables(
        spark, data_dir, SECTOR_COUNTS, CLASSIFIED_INDEX, CLASSIFIED_SNAPSHOTS
    )
    return work_lists.with_high_watermark(
        counts.select(*work_lists.SEGMENT_KEY).distinct(), index, snapshots, RUN_DATE
    )


def board_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the board's high watermark: the date back to which its listings must be fetched."""
    return work_lists.board_high_watermark(
        Store(spark, data_dir).read(BOARD_INDEX), RUN_DATE
    )


def classified_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active classified adverts that are due for their weekly visit."""
    index, snapshots = read_tables(
        spark, data_dir, CLASSIFIED_INDEX, CLASSIFIED_SNAPSHOTS
    )
    return work_lists.classified_revisits(index, snapshots, RUN_DATE)


def board_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the board adverts that are due for their weekly visit."""
    return work_lists.board_revisits(Store(spark, data_dir).read(BOARD_INDEX), RUN_DATE)


def revisit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare completed and scheduled weekly visits for each day before the run date."""
    index, snapshots = read_tables(
        spark, data_dir, CLASSIFIED_INDEX, CLASSIFIED_SNAPSHOTS
    )
    return work_lists.revisit_coverage(index, snapshots, RUN_DATE - timedelta(days=1))


def index_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's collected advert count with the count reported by the site."""
    return work_lists.index_coverage(
        *read_tables(spark, data_dir, SECTOR_COUNTS, CLASSIFIED_INDEX)
    )


def listing_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captured pages of each classified listing up to its high watermark."""
    pages = read_captured_pages(spark, data_dir, classified_pages.CLASSIFIED_LISTING)
    index, snapshots = read_tables(
        spark, data_dir, CLASSIFIED_INDEX, CLASSIFIED_SNAPSHOTS
    )
    return paging.listing_cutoff(
        classified_pages.listing_page_ends(pages), index, snapshots, RUN_DATE
    )


def board_listing_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captured board listing pages reached by following next-page links up to the high watermark."""
    pages = read_captured_pages(spark, data_dir, board_pages.BOARD_LISTING)
    index = Store(spark, data_dir).read(BOARD_INDEX)
    return paging.traverse_listing_pages(
        board_pages.listing_page_ends(pages), index, RUN_DATE
    )
