"""Work lists of pages to fetch next. The library does not fetch pages; an external crawler consumes these lists."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobpanel.functions.dates import age_in_days
from jobpanel.functions.page_values import advert_url, menu_url
from jobpanel.operators.advert_life import first_closed_on
from jobpanel.operators.ranking import last_per_key, slice_rows

SEGMENT_KEY = ["region", "subregion", "sector"]
CLASSIFIED_VISITS = 15
RECENT_DAYS, GAP_DAYS, LOOKBACK_DAYS = 2, 2, 5


def recent_subregions(
    region_counts: DataFrame, run_date: date, days: int = RECENT_DAYS
) -> DataFrame:
    """Return the subregions seen on a region map in the last ``days`` days, with their sector menu URLs."""
    recent = region_counts.filter(
        F.col("downloaddate") >= run_date - timedelta(days=days)
    )
    subregions = recent.select("region", "freg", "subregion", "fsubreg").distinct()
    return subregions.withColumn("menu_url", menu_url("fsubreg"))


def changed_segments(
    sector_counts: DataFrame,
    gap_days: int = GAP_DAYS,
    lookback_days: int = LOOKBACK_DAYS,
    latest_date: date | None = None,
) -> DataFrame:
    """Return the segments whose advert count changed recently, so their listings should be fetched.

    Each count is compared with the count exactly ``gap_days`` earlier, with no fallback if that day is missing.
    The lookback window covers the ``lookback_days`` up to ``latest_date``, which defaults to the table's
    maximum download date.
    """
    end_date = (
        F.lit(latest_date)
        if latest_date
        else sector_counts.agg(F.max("downloaddate")).scalar()
    )
    start_date = F.date_sub(end_date, lookback_days + gap_days)
    lag_window = (
        Window.partitionBy(*SEGMENT_KEY)
        .orderBy(F.unix_date("downloaddate"))
        .rangeBetween(-gap_days, -gap_days)
    )
    return (
        sector_counts.filter(F.col("downloaddate") >= start_date)
        .withColumn("earlier", F.max("totalposts").over(lag_window))
        .filter("totalposts != earlier")
        .select("region", "freg", "subregion", "fsubreg", "sector", "urlregsector")
        .distinct()
    )


def remaining_segments(
    segments: DataFrame, offset: int, limit: int | None = None
) -> DataFrame:
    """Return the ``changed_segments`` rows after ``offset``, in deterministic order, to resume an interrupted run."""
    return slice_rows(
        segments, [*SEGMENT_KEY, "freg", "fsubreg", "urlregsector"], offset, limit
    )


def with_high_watermark(
    segments: DataFrame,
    index: DataFrame,
    snapshots: DataFrame,
    run_date: date,
    default_days: int = 30,
) -> DataFrame:
    """Add each segment's high watermark, the date from which its listing must be fetched again.

    The watermark is the latest observation date of the segment's adverts, defaulting to ``default_days`` before
    ``run_date``. Only adverts in the given segments are joined to the snapshots.
    """
    listed = index.withColumnRenamed("jobsector", "sector").join(
        segments.select(*SEGMENT_KEY), SEGMENT_KEY, "left_semi"
    )
    observations = listed.join(
        snapshots.select("uniqueadid", "downloaddate"), "uniqueadid"
    )
    last_seen = observations.groupBy(*SEGMENT_KEY).agg(
        F.max("downloaddate").alias("last_seen")
    )
    return with_high_watermark_from_last_seen(
        segments, last_seen, run_date, default_days
    )


def with_high_watermark_from_last_seen(
    segments: DataFrame,
    observed_segments: DataFrame,
    run_date: date,
    default_days: int = 30,
) -> DataFrame:
    """Add the same columns as ``with_high_watermark``, given one precomputed ``last_seen`` row per observed segment."""
    last_seen = observed_segments.withColumnRenamed("jobsector", "sector").select(
        *SEGMENT_KEY, "last_seen"
    )
    default_watermark = F.lit(run_date - timedelta(days=default_days))
    return (
        segments.join(last_seen, SEGMENT_KEY, "left")
        .withColumns(
            {
                "high_water": F.coalesce("last_seen", default_watermark),
                "is_default": F.isnull("last_seen"),
            }
        )
        .drop("last_seen")
    )


def board_high_watermark(
    index: DataFrame, run_date: date, default_days: int = 29
) -> DataFrame:
    """Return a single row with the high watermark for the board's listings and the number of tracked adverts."""
    default_watermark = F.lit(run_date - timedelta(days=default_days))
    return index.agg(
        F.coalesce(F.max("postdate"), default_watermark).alias("high_water"),
        F.count("*").alias("n_tracked"),
    )


def post_dates_due(run_date: date, visits: int = CLASSIFIED_VISITS) -> list[date]:
    """Return the post dates whose adverts are due for one of their weekly ``visits`` on ``run_date``."""
    return [run_date - timedelta(weeks=week) for week in range(visits)]


def _is_due_for_visit(run_date: date, visits: int) -> Column:
    """Build the due-date predicate. An IN list, unlike a modulo expression, lets the scan skip other dates."""
    return F.col("postdate").isin(post_dates_due(run_date, visits))


def board_revisits(index: DataFrame, run_date: date, visits: int = 8) -> DataFrame:
    """Return the board adverts due for one of their weekly ``visits``, the first of which is on the post date."""
    due = index.filter(_is_due_for_visit(run_date, visits))
    return due.select(
        "uniqueid",
        "postdate",
        age_in_days("postdate", run_date).alias("age_days"),
        "urls",
    )


def classified_revisits(
    index: DataFrame,
    snapshots: DataFrame,
    run_date: date,
    visits: int = CLASSIFIED_VISITS,
    lifetime_days: int = 93,
) -> DataFrame:
    """Return the classified adverts that are due for a weekly visit and have not ended.

    An advert has ended if any snapshot of its id is closed or has a post date at least ``lifetime_days`` ago.
    """
    is_expired = F.col("postdate") <= run_date - timedelta(days=lifetime_days)
    due = index.filter(_is_due_for_visit(run_date, visits))
    ended = snapshots.filter((F.col("adstatus") == "CLOSED") | is_expired).join(
        due, "uniqueadid", "left_semi"
    )
    return due.join(ended.select("uniqueadid"), "uniqueadid", "left_anti").select(
        "uniqueadid",
        "postdate",
        age_in_days("postdate", run_date).alias("age_days"),
        advert_url("urllinkshort").alias("url"),
    )


def revisit_coverage(
    index: DataFrame, snapshots: DataFrame, end_date: date, visits: int = 14
) -> DataFrame:
    """Compare scheduled and completed weekly visits for each day up to ``end_date``.

    No visit is due after an advert is first observed closed. Visit dates are exploded after the join, so the join
    shuffles only one row per advert.
    """
    posted = index.groupBy("uniqueadid").agg(
        F.collect_set("postdate").alias("postdates")
    )
    observed = snapshots.groupBy("uniqueadid").agg(
        F.collect_set("downloaddate").alias("seen_on"), first_closed_on()
    )
    schedules = F.transform(
        "postdates",
        lambda post_date: F.array(
            *(F.date_add(post_date, 7 * week) for week in range(visits))
        ),
    )
    return (
        posted.join(observed, "uniqueadid", "left")
        .withColumn("visit_date", F.explode(F.array_distinct(F.flatten(schedules))))
        .filter(F.col("visit_date") <= F.least("closed_on", F.lit(end_date)))
        .groupBy("visit_date")
        .agg(
            F.count("*").alias("n_due"),
            F.count_if(F.array_contains("seen_on", F.col("visit_date"))).alias(
                "n_observed"
            ),
        )
        .withColumn("coverage", F.try_divide("n_observed", "n_due"))
    )


def index_coverage(
    sector_counts: DataFrame, index: DataFrame, lifetime_days: int = 90
) -> DataFrame:
    """Compare the site's latest advert count with the number of indexed adverts for each segment.

    Only adverts posted in the ``lifetime_days`` up to the count date are included. Some have since closed, so
    ``coverage`` above 1 is normal; a value below 1 means listing pages were missed.
    """
    latest_counts = last_per_key(
        sector_counts.filter("totalposts IS NOT NULL"), SEGMENT_KEY, ["downloaddate"]
    )
    indexed_counts = (
        index.withColumnRenamed("jobsector", "sector")
        .groupBy(*SEGMENT_KEY, "postdate")
        .count()
    )
    is_current = F.datediff("counted_on", "postdate").between(0, lifetime_days)
    return (
        latest_counts.selectExpr(
            *SEGMENT_KEY, "downloaddate AS counted_on", "totalposts AS site_posts"
        )
        .join(indexed_counts, SEGMENT_KEY, "left")
        .groupBy(*SEGMENT_KEY, "counted_on", "site_posts")
        .agg(
            F.sum(F.when(is_current, F.col("count")).otherwise(0)).alias(
                "indexed_posts"
            )
        )
        .withColumn("coverage", F.try_divide("indexed_posts", "site_posts"))
    )
