"""Pagination rules. Listings are newest first, so pagination stops at the first page ending before the watermark."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpanel.execution import materialize
from jobpanel.operators.graphs import follow_links
from jobpanel.operators.ranking import first_per_key
from jobpanel.operators.skew import salted_lookup_join
from jobpanel.operators.work_lists import (
    SEGMENT_KEY,
    board_high_watermark,
    with_high_watermark,
)

_LISTING_KEY = [*SEGMENT_KEY, "downloaddate"]


def listing_cutoff(
    page_ends: DataFrame, index: DataFrame, snapshots: DataFrame, run_date: date
) -> DataFrame:
    """Return each classified listing's pages up to and including the first that ends before its high watermark.

    ``page_ends`` is the output of ``classified_pages.listing_page_ends``. A listing is one segment on one day.
    Refetched pages are deduplicated to their first capture. A page without a dated last advert never stops pagination.
    """
    page_key = [*_LISTING_KEY, "page_no"]
    pages = materialize(
        first_per_key(page_ends.dropna(subset=page_key), page_key, ["capture_id"])
    )
    # A listing has few distinct dates regardless of its page count, so aggregate by date to find the stop page.
    first_page_by_date = pages.groupBy(*_LISTING_KEY, "last_date").agg(
        F.min("page_no").alias("page_no")
    )
    stop_pages = (
        with_high_watermark(first_page_by_date, index, snapshots, run_date)
        .groupBy(*_LISTING_KEY, "high_water")
        .agg(F.expr("min(IF(last_date < high_water, page_no, NULL)) AS stop_page"))
    )
    with_stop_page = salted_lookup_join(
        pages, stop_pages, _LISTING_KEY, spread_by=["page_no"]
    )
    return with_stop_page.filter("stop_page IS NULL OR page_no <= stop_page").select(
        *page_ends.columns, "high_water"
    )


def traverse_listing_pages(
    page_ends: DataFrame, index: DataFrame, run_date: date
) -> DataFrame:
    """Follow next-page links from each job board listing's first page and return the pages with their ``step``.

    ``page_ends`` is the output of ``board_pages.listing_page_ends``. Links resolve within the same day. Traversal stops
    at the first page that ends before the latest tracked advert, or whose next page is missing or already visited.
    """
    pages = materialize(
        first_per_key(page_ends, ["downloaddate", "url"], ["capture_id"])
    )
    high_watermark = board_high_watermark(index, run_date).select("high_water").scalar()
    pages_to_follow = pages.filter(
        F.coalesce(F.col("last_date") >= high_watermark, F.lit(True))
    )
    links = salted_lookup_join(
        pages_to_follow.selectExpr(
            "capture_id AS node", "downloaddate", "next_url AS url"
        ).dropna(),
        pages.selectExpr("capture_id AS next", "downloaddate", "url"),
        ["downloaddate", "url"],
        spread_by=["node"],
        how="inner",
    )
    paths = follow_links(
        pages.filter("page_no = 1").selectExpr("capture_id AS node"), links
    )
    steps = paths.selectExpr("start AS start_id", "step", "node AS capture_id")
    visited_pages = salted_lookup_join(
        steps, pages, ["capture_id"], spread_by=["start_id"]
    )
    return visited_pages.select("start_id", "step", "capture_id", "url", "last_date")
