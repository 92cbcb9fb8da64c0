"""Classifieds market queries: vacancies, pay, locations, posters and translations."""

from pyspark.sql import DataFrame, SparkSession

from jobpanel.operators import (
    advert_life,
    classifieds,
    estimates,
    posters,
    regions,
    translations,
)
from jobpanel.operators.profiles import value_counts
from jobpanel.operators.skill_demand import skill_demand_by_sector
from jobpanel.operators.word_lists import WordLists
from jobpanel.plans import analyses, language
from jobpanel.queries.defaults import (
    RUN_DATE,
    get_scratch_output_dir,
    read_tables,
    clone_to_scratch_store,
)
from jobpanel.schemas import (
    CLASSIFIED_INDEX,
    CLASSIFIED_SNAPSHOTS,
    REGION_COUNTS,
    SECTOR_COUNTS,
    TRANSLATIONS,
    WORD_LISTS,
)
from jobpanel.sources.store import Store


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return Store(spark, data_dir).read(CLASSIFIED_SNAPSHOTS)


def _read_snapshots_and_index(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, CLASSIFIED_SNAPSHOTS, CLASSIFIED_INDEX)


def classifieds_sector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pay and the shares of degree-level, full-time, managerial and entry-level vacancies per sector."""
    return analyses.publish_sector_summary(
        spark, data_dir, get_scratch_output_dir(spark)
    )


def enrich_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each observation with its location, sector and listing flags."""
    return classifieds.with_listing_columns(*_read_snapshots_and_index(spark, data_dir))


def classified_vacancy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vacancy observations with degree, full-time, experience level and pay features."""
    snapshots, index = _read_snapshots_and_index(spark, data_dir)
    adverts = classifieds.with_listing_columns(
        classifieds.with_vacancy_features(snapshots), index
    )
    feature_columns = [
        "bachelor_degree",
        "fulltime",
        "exp_management",
        "exp_entrylevel",
        "comp",
    ]
    return classifieds.filter_vacancies(adverts).select(
        *CLASSIFIED_SNAPSHOTS.key, "jobsector", *feature_columns
    )


def classified_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequency tables for the observations' categorical columns."""
    return value_counts(
        enrich_snapshots(spark, data_dir), classifieds.CATEGORICAL_COLUMNS
    )


def apply_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's English title and description, where available in the translation table."""
    translated = translations.with_translations(
        *read_tables(spark, data_dir, CLASSIFIED_SNAPSHOTS, TRANSLATIONS)
    )
    return translated.select(
        *CLASSIFIED_SNAPSHOTS.key, "title_en", "description_en", "textlanguage"
    )


def translation_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct titles and descriptions that still need translating."""
    return translations.translation_backlog(
        *read_tables(spark, data_dir, CLASSIFIED_SNAPSHOTS, TRANSLATIONS)
    )


def translate_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate the backlog with a learned glossary and report whether each result was complete enough to store."""
    return language.translate_backlog(
        spark, clone_to_scratch_store(spark, data_dir).root
    )


def description_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skill demand per sector from the translated descriptions."""
    *tables, entries = read_tables(
        spark,
        data_dir,
        CLASSIFIED_SNAPSHOTS,
        CLASSIFIED_INDEX,
        TRANSLATIONS,
        WORD_LISTS,
    )
    return skill_demand_by_sector(*tables, WordLists(entries))


def pageview_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each advert's page view growth between consecutive visits."""
    return advert_life.pageview_growth(_read_snapshots(spark, data_dir))


def advert_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long adverts stay open per sector, treating those still open as right-censored."""
    return advert_life.advert_survival(*_read_snapshots_and_index(spark, data_dir))


def market_tightness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the numbers of open vacancies and job seekers in each subregion."""
    return advert_life.market_tightness(*_read_snapshots_and_index(spark, data_dir))


def pay_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate premiums in offered pay for a degree, seniority and full-time work, controlling for region and sector."""
    return analyses.publish_pay_premiums(spark, data_dir, get_scratch_output_dir(spark))


def job_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute job adverts as a share of all adverts per region and day."""
    return regions.job_share_by_region(
        *read_tables(spark, data_dir, REGION_COUNTS, SECTOR_COUNTS)
    )


def segment_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend in each segment's daily advert count, projected one week past the run date."""
    return regions.segment_trends(Store(spark, data_dir).read(SECTOR_COUNTS), RUN_DATE)


def poster_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each poster's market share."""
    return posters.poster_activity(*_read_snapshots_and_index(spark, data_dir))


def description_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each advert description."""
    return posters.description_counts(_read_snapshots(spark, data_dir))


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of adverts reposted by the same poster."""
    return posters.repost_groups(_read_snapshots(spark, data_dir))


def distinct_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vacancies per sector after deduplicating reposts."""
    return posters.distinct_vacancies(*_read_snapshots_and_index(spark, data_dir))


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of adverts and posters per day, per month and overall."""
    return estimates.approx_distinct_by_period(_read_snapshots(spark, data_dir))


def approx_pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of offered pay per sector. Unlike the mean, they are robust to outliers."""
    return estimates.pay_quantiles(*_read_snapshots_and_index(spark, data_dir))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent terms across all advert descriptions, with approximate counts."""
    return estimates.frequent_terms(_read_snapshots(spark, data_dir))
