"""Job board demand metrics by occupation and week, by employer, and by advert age."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpanel.execution import materialize
from jobpanel.functions.dates import week_start
from jobpanel.operators.categories import ROLE_SLOTS
from jobpanel.operators.ranking import median_from_ranks, with_rank_range
from jobpanel.schemas import BOARD_COUNTERS, BOARD_INDEX


def occupation_trends(adverts: DataFrame) -> DataFrame:
    """Compute adverts, vacancies, weekly share and week-over-week change per first role and posting week.

    ``adverts`` must have one row per advert, with its role slots. Missing weeks are zero-filled for every role.
    """
    with_week = adverts.withColumns(
        {"role": F.col(ROLE_SLOTS[0]), "week_start": week_start("postdate")}
    )
    weekly = materialize(
        with_week.filter("role IS NOT NULL")
        .groupBy("role", "week_start")
        .agg(F.count("*").alias("n_adverts"), F.sum("num_vacancies").alias("vacancies"))
    )
    calendar = weekly.selectExpr(
        "sequence(min(week_start), max(week_start), INTERVAL 7 DAYS)"
    ).scalar()
    role_weeks = weekly.select("role").distinct().withColumn("weeks", calendar)
    weekly_totals = weekly.groupBy("week_start").agg(
        F.sum("n_adverts").alias("week_total")
    )
    previous_count = F.lag("n_adverts").over(
        Window.partitionBy("role").orderBy("week_start")
    )
    return (
        role_weeks.select("role", F.explode("weeks").alias("week_start"))
        .join(weekly, ["role", "week_start"], "left")
        .join(F.broadcast(weekly_totals), "week_start", "left")
        .fillna(0, ["n_adverts", "vacancies"])
        .select(
            *("role", "week_start", "n_adverts", "vacancies"),
            F.try_divide("n_adverts", "week_total").alias("share"),
            (F.col("n_adverts") - previous_count).alias("change"),
        )
    )


def application_funnel(adverts: DataFrame) -> DataFrame:
    """Compute each employer's application funnel: vacancies, applicants, seen, shortlisted and rejected.

    ``adverts`` must have one row per advert, since the counters are cumulative. Adverts with any null counter
    are excluded, so that all sums cover the same adverts.
    """
    stages = ("vacancies", "applicants", "seen", "shortlisted", "rejected")
    totals = (F.sum(f"num_{stage}").alias(stage) for stage in stages)
    return (
        adverts.dropna(subset=["company", *BOARD_COUNTERS])
        .groupBy("company")
        .agg(F.count("*").alias("n_adverts"), *totals)
        .withColumns(
            {
                "applicants_per_vacancy": F.try_divide("applicants", "vacancies"),
                "seen_rate": F.try_divide("seen", "applicants"),
                "shortlist_rate": F.try_divide("shortlisted", "seen"),
            }
        )
    )


def applicant_curve(observations: DataFrame) -> DataFrame:
    """Compute mean and median applicants and mean weekly gain per career level and advert age in weeks.

    A gain requires an observation exactly seven days earlier. The exact median is computed from a histogram, so
    group size depends on the number of distinct applicant counts rather than the number of observations.
    """
    valid_observations = observations.filter(
        "num_applicants IS NOT NULL AND downloaddate >= postdate"
    )
    week_ago_window = (
        Window.partitionBy(*BOARD_INDEX.key)
        .orderBy(F.unix_date("downloaddate"))
        .rangeBetween(-7, -7)
    )
    with_gains = valid_observations.select(
        F.expr("coalesce(career_level, 'NA') AS career_level"),
        F.expr("int(datediff(downloaddate, postdate) DIV 7) AS age_week"),
        F.col("num_applicants").alias("applicants"),
        (F.col("num_applicants") - F.max("num_applicants").over(week_ago_window))
        .cast("double")
        .alias("gain"),
    )
    group_keys = ["career_level", "age_week"]
    histogram = with_gains.groupBy(*group_keys, "applicants").agg(
        F.count("*").alias("n"),
        F.count("gain").alias("n_gains"),
        F.sum("gain").alias("gain"),
    )
    return (
        with_rank_range(histogram, group_keys, "applicants")
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n_obs"),
            F.expr("sum(double(applicants) * n) / sum(n) AS mean_applicants"),
            median_from_ranks("applicants").alias("median_applicants"),
            F.sum("n_gains").alias("n_gains"),
            F.try_divide(F.sum("gain"), F.sum("n_gains")).alias("mean_gain"),
        )
    )
