"""Build the feature table for job board adverts and its daily summary statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpanel.operators.board_features import (
    EXPERIENCE_COLUMNS,
    FLAG_COLUMNS,
    LOCATION_COLUMNS,
    with_experience,
    with_flags,
    with_location,
)
from jobpanel.operators.categories import (
    CATEGORY_COLUMNS,
    explode_categories,
    with_categories,
)
from jobpanel.operators.profiles import column_statistics
from jobpanel.operators.word_lists import WordLists

FEATURE_COLUMNS = (
    *FLAG_COLUMNS,
    *EXPERIENCE_COLUMNS,
    *LOCATION_COLUMNS,
    *CATEGORY_COLUMNS,
    "clean_requirements",
    "soft_skills",
    "hard_skills",
)


def as_board_rows(legacy_jobs: DataFrame) -> DataFrame:
    """Add an empty ``jobtitle`` to typed legacy rows, which have no title, so they are not treated as tombstones."""
    return legacy_jobs.withColumn("jobtitle", F.lit(""))


def with_attribute_features(adverts: DataFrame, word_lists: WordLists) -> DataFrame:
    """Add all ``FEATURE_COLUMNS`` except the last three, which ``keywords.with_skill_scores`` adds."""
    return with_location(
        with_experience(with_flags(with_categories(adverts, word_lists)))
    )


def daily_summary(features: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute the non-null count, mean and sample standard deviation per download date and variable."""
    stats = column_statistics(
        features, "downloaddate", variables, mean="avg", std="stddev_samp"
    )
    return stats.selectExpr(
        "downloaddate", "column_name AS variable", "non_null", "mean", "std"
    )


def daily_dummy_summary(features: DataFrame) -> DataFrame:
    """Compute the ``daily_summary`` statistics for dummy variables such as ``role:Finance``.

    Covers every category that is primary (slot 0) in at least one advert. The statistics are derived from counts
    without building dummy columns, so this scales to any number of categories.
    """
    terms = explode_categories(features, "downloaddate").withColumnRenamed(
        "term", "variable"
    )
    daily_counts = terms.groupBy("variable", "downloaddate").agg(
        F.count("*").alias("hits"), F.max("leads").alias("leads")
    )
    variables = daily_counts.groupBy("variable").agg(
        F.expr("map_from_entries(collect_list(struct(downloaddate, hits))) AS hits"),
        F.max("leads").alias("leads"),
    )
    daily_totals = features.groupBy("downloaddate").agg(
        F.count("jobtitle").alias("non_null")
    )
    daily_totals_array = daily_totals.agg(
        F.collect_list(F.struct("downloaddate", "non_null"))
    ).scalar()
    return (
        variables.filter("leads")
        .withColumn("days", daily_totals_array)
        .select("variable", "hits", F.inline("days"))
        .withColumn(
            "mean", F.expr("try_divide(coalesce(hits[downloaddate], 0), non_null)")
        )
        .withColumn(
            "std",
            F.expr("sqrt(try_divide(mean * (1 - mean) * non_null, non_null - 1))"),
        )
        .drop("hits")
    )
