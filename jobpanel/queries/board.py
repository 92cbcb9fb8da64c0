"""Job board queries: observation features and demand by occupation and employer."""

from pyspark.sql import DataFrame, SparkSession

from jobpanel.operators import board_features as features
from jobpanel.operators import board_market
from jobpanel.operators.board_history import (
    HISTORY_KEY,
    deduplicate_observations,
    latest_adverts,
)
from jobpanel.operators.categories import CATEGORY_COLUMNS, with_categories
from jobpanel.operators.profiles import value_counts
from jobpanel.plans import analyses
from jobpanel.plans.analyses import read_board_rows, read_word_lists
from jobpanel.queries.defaults import (
    FORECAST_DATE,
    RUN_DATE,
    get_scratch_output_dir,
    read_tables,
)
from jobpanel.schemas import BOARD_ARCHIVE, BOARD_SNAPSHOTS
from jobpanel.sources.store import Store


def board_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employer identity, job type, gender, language, education, travel and career level per observation."""
    return features.with_flags(read_board_rows(Store(spark, data_dir))).select(
        *HISTORY_KEY, *features.FLAG_COLUMNS
    )


def board_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return required years of experience, open positions and days since posting per observation."""
    adverts = features.with_experience(read_board_rows(Store(spark, data_dir)))
    return adverts.select(*HISTORY_KEY, *features.EXPERIENCE_COLUMNS)


def board_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address, location and region flags per observation."""
    adverts = features.with_location(read_board_rows(Store(spark, data_dir)))
    return adverts.select(*HISTORY_KEY, *features.LOCATION_COLUMNS)


def board_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each observation's first three roles and industries to broad categories."""
    store = Store(spark, data_dir)
    return with_categories(read_board_rows(store), read_word_lists(store)).select(
        *HISTORY_KEY, *CATEGORY_COLUMNS
    )


def board_category_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each observation's roles and industries as dummy variables, using a vocabulary learned from the data."""
    return analyses.publish_category_dummies(
        spark, data_dir, get_scratch_output_dir(spark)
    )


def board_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full feature table of live and archived observations, as exported for analysis."""
    return analyses.publish_board_features(
        spark, RUN_DATE, data_dir, get_scratch_output_dir(spark)
    )


def board_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and standard deviation of every feature per download date."""
    return analyses.publish_board_summary(
        spark, data_dir, get_scratch_output_dir(spark)
    )


def board_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations by location, by first role and by second role."""
    store = Store(spark, data_dir)
    adverts = features.with_location(
        with_categories(read_board_rows(store), read_word_lists(store), ["role"])
    )
    return value_counts(adverts, ["newlocation", "jobrole0", "jobrole1"])


def occupation_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new adverts and vacancies per occupation and week, with share and week-over-week change."""
    store = Store(spark, data_dir)
    adverts = latest_adverts(store.read(BOARD_SNAPSHOTS), store.read(BOARD_ARCHIVE))
    return board_market.occupation_trends(
        with_categories(adverts, read_word_lists(store), ["role"])
    )


def occupation_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize demand, competition, entry requirements, pay and top skills per occupation and location."""
    return analyses.publish_occupation_guide(
        spark, data_dir, get_scratch_output_dir(spark)
    )


def application_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employer's applicants per vacancy and how many are viewed, shortlisted and rejected."""
    adverts = latest_adverts(
        *read_tables(spark, data_dir, BOARD_SNAPSHOTS, BOARD_ARCHIVE)
    )
    return board_market.application_funnel(adverts)


def applicant_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week-by-week growth in applications per career level."""
    observations = deduplicate_observations(
        *read_tables(spark, data_dir, BOARD_SNAPSHOTS, BOARD_ARCHIVE)
    )
    return board_market.applicant_curve(observations)


def applicant_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict applicant counts for newer adverts, using older adverts as training data."""
    return analyses.publish_applicant_forecast(
        spark, FORECAST_DATE, data_dir, get_scratch_output_dir(spark)
    )
