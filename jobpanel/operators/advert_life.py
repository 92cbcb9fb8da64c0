"""Lifecycle metrics for classified adverts: pageviews, survival and current status."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobpanel.operators.classifieds import is_job_seeker
from jobpanel.operators.ranking import first_per_key, last_per_key


def first_closed_on() -> Column:
    """Return an aggregate for the first date an advert was observed closed, even if it later reopened."""
    return F.expr("min(IF(adstatus = 'CLOSED', downloaddate, NULL)) AS closed_on")


def pageview_growth(snapshots: DataFrame) -> DataFrame:
    """Compute pageviews gained per advert and day since its previous observed day, ignoring null counts."""
    with_pageviews = snapshots.filter("pageviews IS NOT NULL").repartition("uniqueadid")
    daily = with_pageviews.groupBy("uniqueadid", "downloaddate").agg(
        F.max("pageviews").alias("pageviews")
    )
    advert_window = Window.partitionBy("uniqueadid").orderBy("downloaddate")
    return daily.withColumns(
        {
            "previous_date": F.lag("downloaddate").over(advert_window),
            "gain": F.col("pageviews") - F.lag("pageviews").over(advert_window),
        }
    ).withColumn(
        "gain_per_day",
        F.try_divide("gain", F.datediff("downloaddate", "previous_date")),
    )


def advert_survival(snapshots: DataFrame, index: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve per sector: the share of adverts still open at each age in days.

    Age is measured from an advert's first listing. Adverts never seen closed are censored at their last observation.
    """
    first_listings = first_per_key(index, ["uniqueadid"], ["postdate"]).filter(
        "jobsector IS NOT NULL"
    )
    joined = first_listings.selectExpr(
        "uniqueadid", "jobsector", "postdate AS start"
    ).join(snapshots, "uniqueadid")
    durations = (
        joined.filter("downloaddate >= start")
        .groupBy("uniqueadid", "jobsector", "start")
        .agg(first_closed_on(), F.max("downloaddate").alias("last_seen"))
        .withColumn(
            "age_days", F.datediff(F.coalesce("closed_on", "last_seen"), "start")
        )
    )
    event_counts = durations.groupBy("jobsector", "age_days").agg(
        F.count("*").alias("n_ended"), F.count("closed_on").alias("n_closed")
    )
    age_window = Window.partitionBy("jobsector").orderBy("age_days")
    at_risk = F.sum("n_ended").over(
        age_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    return event_counts.withColumn("n_at_risk", at_risk).select(
        *("jobsector", "age_days", "n_at_risk", "n_closed"),
        F.expr("n_ended - n_closed AS n_censored"),
        F.product(F.expr("1 - n_closed / n_at_risk"))
        .over(age_window)
        .alias("survival"),
    )


def market_tightness(snapshots: DataFrame, index: DataFrame) -> DataFrame:
    """Compute open vacancies per job seeker by subregion, using each advert's latest status and listing."""
    open_adverts = last_per_key(
        snapshots, ["uniqueadid"], ["downloaddate", "postdate"]
    ).filter("adstatus = 'OPEN'")
    latest_listings = last_per_key(index, ["uniqueadid"], ["postdate"]).dropna(
        subset=["region", "subregion"]
    )
    return (
        open_adverts.join(latest_listings, "uniqueadid")
        .groupBy("region", "subregion")
        .agg(
            F.count_if(~is_job_seeker()).alias("n_vacancies"),
            F.count_if(is_job_seeker()).alias("n_seekers"),
        )
        .withColumn("tightness", F.try_divide("n_vacancies", "n_seekers"))
    )


def advert_state(snapshots: DataFrame) -> DataFrame:
    """Summarise each advert: observation count, first and last seen, latest status and pageviews, and close date.

    All aggregates are order-independent, so this works for both batch input and streams with late-arriving rows.
    """
    # Pack (downloaddate, postdate) into a single sort key for an advert's observations.
    sort_key = F.expr(f"unix_date(downloaddate) * {2**32}L + unix_date(postdate)")
    return snapshots.groupBy("uniqueadid").agg(
        F.count("*").alias("n_obs"),
        F.min("downloaddate").alias("first_seen"),
        F.max("downloaddate").alias("last_seen"),
        F.max_by("adstatus", sort_key).alias("status"),
        F.max_by("pageviews", F.when(F.isnotnull("pageviews"), sort_key)).alias(
            "pageviews"
        ),
        first_closed_on(),
    )
