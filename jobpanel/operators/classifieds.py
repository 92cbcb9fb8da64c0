"""Derive vacancy features from classifieds observations and summarise them by sector."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpanel.functions.text import to_indicator
from jobpanel.schemas import CLASSIFIED_INDEX
from jobpanel.sites import SEEKER_LABEL, SEEKER_SECTOR

# The site's labels for university degrees and for management, entry-level and full-time positions.
DEGREES = ("Bachelors Degree", "Masters Degree", "PhD")
MANAGEMENT_LEVELS = (
    "Management",
    "Executive/Director",
    "Senior Executive (President, CEO)",
)
ENTRY_LEVEL = "Entry level"
FULL_TIME = "Full-time"

LISTING_COLUMNS = ("region", "subregion", "jobsector", "i_photo", "i_featured")

CATEGORICAL_COLUMNS = (
    "postdate",
    "educationlevel",
    "experiencelevel",
    "type",
    "employtype",
    "userjoinyear",
    "adstatus",
    "i_photo",
    "i_featured",
)

SUMMARY_COLUMNS = (
    "i_photo",
    "i_featured",
    "pageviews",
    "compensation",
    "userjoinyear",
    "emailavail",
    "phoneavail",
    "bachelor_degree",
    "fulltime",
    "comp",
    "exp_management",
    "exp_entrylevel",
)


def with_listing_columns(
    snapshots: DataFrame, index: DataFrame, columns: Sequence[str] = LISTING_COLUMNS
) -> DataFrame:
    """Left-join listing columns from the index onto each observation. They are null for unlisted adverts."""
    join_keys = list(CLASSIFIED_INDEX.key)
    return snapshots.join(index.select(*join_keys, *columns), join_keys, "left").select(
        *snapshots.columns, *columns
    )


def is_job_seeker(poster_column: str = "employtype") -> Column:
    """Return whether an advert was posted by a job seeker. Never null: unlabelled adverts count as vacancies."""
    return F.col("jobsector").eqNullSafe(SEEKER_SECTOR) | F.col(
        poster_column
    ).eqNullSafe(SEEKER_LABEL)


def filter_vacancies(
    adverts: DataFrame, poster_column: str = "employtype"
) -> DataFrame:
    return adverts.filter(~is_job_seeker(poster_column))


def sector_vacancies(snapshots: DataFrame, index: DataFrame) -> DataFrame:
    """Return vacancy observations with a known sector, joined with their listing columns."""
    return filter_vacancies(
        with_listing_columns(snapshots, index).filter("jobsector IS NOT NULL")
    )


def with_vacancy_features(adverts: DataFrame, hours_column: str = "type") -> DataFrame:
    """Add flags for degree, full-time work and experience level, and pay as ``comp``. Missing labels map to 0."""
    return adverts.withColumns(
        {
            "bachelor_degree": to_indicator(F.col("educationlevel").isin(*DEGREES)),
            "fulltime": to_indicator(F.col(hours_column) == FULL_TIME),
            "exp_management": to_indicator(
                F.col("experiencelevel").isin(*MANAGEMENT_LEVELS)
            ),
            "exp_entrylevel": to_indicator(F.col("experiencelevel") == ENTRY_LEVEL),
            "comp": F.col("compensation").cast("double"),
        }
    )


def sector_summary(snapshots: DataFrame, index: DataFrame) -> DataFrame:
    """Compute the number of vacancy observations and the mean of each numeric column per sector.

    Each advert is weighted by its observation count, including tombstones. Labels are converted to flags before
    the join so that only numbers are shuffled.
    """
    return summarise_sectors(
        with_listing_columns(with_vacancy_features(snapshots), index)
    )


def summarise_sectors(adverts: DataFrame) -> DataFrame:
    """Compute ``sector_summary`` from observations that already have listing columns and vacancy features."""
    vacancies = filter_vacancies(adverts.filter("jobsector IS NOT NULL"))
    means = (F.avg(name).alias(name) for name in SUMMARY_COLUMNS)
    return vacancies.groupBy("jobsector").agg(F.count("*").alias("n_obs"), *means)
