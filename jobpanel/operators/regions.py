"""Site-reported advert counts by region and over time."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpanel.execution import materialize
from jobpanel.operators.ranking import first_per_key
from jobpanel.operators.work_lists import SEGMENT_KEY
from jobpanel.schemas import REGION_COUNTS
from jobpanel.sites import SEEKER_SECTOR

MIN_TREND_DAYS = 3


def job_share_by_region(
    region_counts: DataFrame, sector_counts: DataFrame
) -> DataFrame:
    """Return the advert count across all categories and the share of job adverts, per region and day."""
    group_cols = ["downloaddate", "region"]
    all_posts = region_counts.groupBy(*group_cols).agg(
        F.count("*").alias("n_subregions"),
        F.max("totalregposts").alias("region_posts"),
        F.sum("subposts").alias("subregion_posts"),
    )
    job_posts = sector_counts.groupBy(*group_cols).agg(
        F.sum("totalposts").alias("job_posts"),
        F.sum(F.when(F.col("sector") == SEEKER_SECTOR, F.col("totalposts"))).alias(
            "seeker_posts"
        ),
    )
    return (
        all_posts.join(job_posts, group_cols, "left")
        .fillna(0, ["job_posts", "seeker_posts"])
        .withColumn("job_share", F.try_divide("job_posts", "region_posts"))
    )


def snapshot_changes(imported_counts: DataFrame) -> DataFrame:
    """Diff each imported count snapshot against the previous one to find added, removed and retained subregions.

    Names are matched exactly, so a rename shows as a removal and an addition. Duplicate keys keep their first record.
    """
    counts = materialize(
        first_per_key(imported_counts, REGION_COUNTS.key, ["record_id"])
    )
    dates = counts.selectExpr("sort_array(collect_set(downloaddate)) AS days")
    indexed_dates = dates.selectExpr(
        "days", "posexplode(days) AS (i, downloaddate)"
    ).filter("i > 0")
    date_pairs = F.broadcast(
        indexed_dates.selectExpr("downloaddate", "get(days, i - 1) AS previous_date")
    )
    current = counts.selectExpr(
        "downloaddate",
        "region",
        "subregion",
        "subposts AS posts_after",
        "true AS is_there",
    )
    previous = counts.selectExpr(
        "downloaddate AS previous_date",
        "region",
        "subregion",
        "subposts AS posts_before",
        "true AS was_there",
    )
    join_key = ["downloaddate", "previous_date", "region", "subregion"]
    joined = current.join(date_pairs, "downloaddate").join(
        previous.join(date_pairs, "previous_date"), join_key, "full"
    )
    return joined.selectExpr(
        *join_key,
        "CASE WHEN was_there IS NULL THEN 'appeared' WHEN is_there THEN 'stayed' ELSE 'vanished' END AS status",
        "posts_before",
        "posts_after",
        "posts_after - posts_before AS change",
    )


def _zero_if_negligible(sql_expr: str) -> Column:
    return F.expr(f"IF(abs({sql_expr}) < 1e-9, 0D, {sql_expr})")


def segment_trends(
    sector_counts: DataFrame, run_date: date, horizon_days: int = 7
) -> DataFrame:
    """Fit a linear trend to each segment's daily counts, skipping days with no count.

    ``level`` is the fitted value on the run date, ``slope`` is the daily change, and ``forecast`` is the value
    ``horizon_days`` later. The fit uses integer-valued sums, so it does not depend on row order.
    """
    points = sector_counts.filter("totalposts IS NOT NULL").select(
        *SEGMENT_KEY,
        F.datediff("downloaddate", F.lit(run_date)).cast("double").alias("x"),
        F.col("totalposts").cast("double").alias("y"),
    )
    sums = points.groupBy(*SEGMENT_KEY).agg(
        F.count("*").alias("n_days"),
        F.expr("count(*) * sum(x * x) - sum(x) * sum(x) AS scatter"),
        F.expr("sum(x * x) * sum(y) - sum(x) * sum(x * y) AS height"),
        F.expr("count(*) * sum(x * y) - sum(x) * sum(y) AS rise"),
    )
    return sums.filter(F.col("n_days") >= MIN_TREND_DAYS).select(
        *SEGMENT_KEY,
        "n_days",
        _zero_if_negligible("height / scatter").alias("level"),
        _zero_if_negligible("rise / scatter").alias("slope"),
        _zero_if_negligible(f"(height + {horizon_days} * rise) / scatter").alias(
            "forecast"
        ),
    )
