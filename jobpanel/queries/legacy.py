"""Applicant and keyword analyses of the legacy board dataset, a single-day snapshot of adverts."""

from pyspark.sql import DataFrame, SparkSession

from jobpanel.operators import applicants, keywords
from jobpanel.operators.categories import with_categories
from jobpanel.operators.feature_table import with_attribute_features
from jobpanel.operators.profiles import value_counts
from jobpanel.operators.word_lists import WordLists
from jobpanel.plans.analyses import (
    read_legacy_rows,
    publish_legacy_features,
    read_word_lists,
)
from jobpanel.queries.defaults import LEGACY_DATE, get_scratch_output_dir
from jobpanel.sources.store import Store


def _load_legacy_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, WordLists]:
    store = Store(spark, data_dir)
    return read_legacy_rows(store, LEGACY_DATE), read_word_lists(store)


def legacy_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the board feature table from the legacy dataset and export it for modelling."""
    return publish_legacy_features(
        spark, LEGACY_DATE, data_dir, get_scratch_output_dir(spark)
    )


def legacy_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count adverts by location, career level and role, the groups compared in the regression."""
    features = with_attribute_features(*_load_legacy_inputs(spark, data_dir))
    return value_counts(
        features, ["newlocation", "career_level", "jobrole0", "jobrole1"]
    )


def applicant_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress applicant counts on advert features, with software, engineering and Cairo as reference categories."""
    return applicants.applicant_regression(
        with_attribute_features(*_load_legacy_inputs(spark, data_dir))
    ).to_frame(spark)


def role_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent nouns and bigrams in each occupation's requirements."""
    adverts, word_lists = _load_legacy_inputs(spark, data_dir)
    return keywords.role_keywords(
        with_categories(adverts, word_lists, ["role"]), word_lists, order="row_id"
    )


def role_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word cloud weights for each occupation's 100 most frequent requirement terms."""
    adverts, word_lists = _load_legacy_inputs(spark, data_dir)
    return keywords.role_term_weights(
        with_categories(adverts, word_lists, ["role"]), word_lists, order="row_id"
    )
