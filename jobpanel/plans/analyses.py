"""Analysis jobs that read the stored tables and publish feature tables, summaries and models."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobpanel.execution import (
    run_concurrently,
    materialize,
    scratch_tables,
    spread,
    write_and_read,
)
from jobpanel.operators import applicants
from jobpanel.operators.board_history import (
    HISTORY_KEY,
    combine_history,
    deduplicate_observations,
    latest_adverts,
)
from jobpanel.operators.categories import (
    CATEGORY_COLUMNS,
    FLAG_LISTS,
    Vocabulary,
    with_categories,
)
from jobpanel.operators.classifieds import (
    LISTING_COLUMNS,
    sector_summary,
    summarise_sectors,
    with_listing_columns,
    with_vacancy_features,
)
from jobpanel.operators.feature_table import (
    FEATURE_COLUMNS,
    as_board_rows,
    daily_dummy_summary,
    daily_summary,
    with_attribute_features,
)
from jobpanel.operators.keywords import apply_per_text_version, with_skill_scores
from jobpanel.operators.occupation_guide import occupation_guide
from jobpanel.operators.pay_premiums import paid_vacancies, pay_premiums
from jobpanel.operators.skill_bundles import skill_bundles
from jobpanel.operators.skill_demand import skills_by_role
from jobpanel.operators.word_lists import WordLists
from jobpanel.plans.imports import read_archive_exports
from jobpanel.schemas import (
    BOARD_ARCHIVE,
    BOARD_COUNTERS,
    BOARD_SNAPSHOTS,
    CLASSIFIED_INDEX,
    CLASSIFIED_SNAPSHOTS,
    LEGACY_JOBS,
    WORD_LISTS,
)
from jobpanel.sources.csv_files import read_csv, add_date_suffix, write_wide_csv
from jobpanel.sources.legacy import normalize_legacy_jobs
from jobpanel.sources.outputs import VersionedOutput, publish_tables
from jobpanel.sources.store import Store

BOARD_VARIABLES = ("stat", *BOARD_COUNTERS, *FEATURE_COLUMNS)

CLASSIFIED_ARCHIVE_SCHEMA = StructType(
    [
        *CLASSIFIED_SNAPSHOTS.schema,
        *(CLASSIFIED_INDEX.schema[name] for name in LISTING_COLUMNS),
    ]
)


def read_word_lists(store: Store) -> WordLists:
    return WordLists(store.read(WORD_LISTS))


def read_board_rows(store: Store) -> DataFrame:
    """Union the live and archived observations without deduplicating keys that appear in both tables."""
    return combine_history(
        live=store.read(BOARD_SNAPSHOTS), archive=store.read(BOARD_ARCHIVE)
    )


def read_legacy_rows(store: Store, seen_on: date) -> DataFrame:
    """Read the legacy adverts and convert them to the schema that the board operators expect."""
    return as_board_rows(
        normalize_legacy_jobs(spread(store.read(LEGACY_JOBS)), seen_on)
    )


def publish_sector_summary(
    spark: SparkSession, store_dir: str, output_dir: str
) -> DataFrame:
    """Publish pay and the shares of degree, full-time, managerial and entry-level vacancies per classifieds sector."""
    store = Store(spark, store_dir)
    summary = sector_summary(
        store.read(CLASSIFIED_SNAPSHOTS), store.read(CLASSIFIED_INDEX)
    )
    return VersionedOutput(spark, f"{output_dir}/sector_summary").write_table(
        summary, csv=True
    )


def publish_classified_history(
    spark: SparkSession, store_dir: str, output_dir: str, archives: Sequence[str] = ()
) -> DataFrame:
    """Publish the sector summary over the stored observations and the CSV ``archives``, and return their union.

    Each archive has a header row, with the observation columns followed by the listing columns. Archived rows keep
    their own location and sector regardless of the current index. Rows are not deduplicated.
    """
    store = Store(spark, store_dir)
    sources = {
        "live": with_listing_columns(
            store.read(CLASSIFIED_SNAPSHOTS), store.read(CLASSIFIED_INDEX)
        )
    }
    if archives:
        sources["file"] = read_csv(
            spark, list(archives), CLASSIFIED_ARCHIVE_SCHEMA, check_headings=True
        )
    history = combine_history(**sources)
    summary = summarise_sectors(with_vacancy_features(history))
    VersionedOutput(spark, f"{output_dir}/sector_history_summary").write_table(
        summary, csv=True
    )
    return history


@scratch_tables()
def publish_occupation_guide(
    spark: SparkSession, store_dir: str, output_dir: str
) -> DataFrame:
    """Publish demand, competition, entry requirements, pay and top skills per board occupation and location."""
    store = Store(spark, store_dir)
    adverts = latest_adverts(store.read(BOARD_SNAPSHOTS), store.read(BOARD_ARCHIVE))
    guide = occupation_guide(adverts, read_word_lists(store))
    return VersionedOutput(spark, f"{output_dir}/occupation_guide").write_table(
        guide, csv=True
    )


def publish_pay_premiums(
    spark: SparkSession, store_dir: str, output_dir: str
) -> DataFrame:
    """Publish classifieds pay premiums for a degree, seniority and full-time work, within region and sector."""
    store = Store(spark, store_dir)
    premiums = pay_premiums(
        paid_vacancies(store.read(CLASSIFIED_SNAPSHOTS), store.read(CLASSIFIED_INDEX))
    )
    return VersionedOutput(spark, f"{output_dir}/pay_premiums").write_table(
        premiums, csv=True
    )


@scratch_tables()
def publish_skill_bundles(
    spark: SparkSession, store_dir: str, output_dir: str
) -> DataFrame:
    """Publish the sets of co-occurring skills and their lift for each board occupation."""
    store = Store(spark, store_dir)
    adverts = latest_adverts(store.read(BOARD_SNAPSHOTS), store.read(BOARD_ARCHIVE))
    word_lists = read_word_lists(store)
    bundles = skill_bundles(
        skills_by_role(with_categories(adverts, word_lists, ["role"]), word_lists)
    )
    return VersionedOutput(spark, f"{output_dir}/skill_bundles").write_table(
        bundles, csv=True
    )


def _publish_features(
    features: DataFrame, columns: Sequence[str], path: str
) -> DataFrame:
    """Publish ``columns`` as Parquet, export that to CSV with a 0/1 column per category, and return the Parquet data."""
    spark = features.sparkSession
    selected = features.selectExpr(*columns, "jobtitle")
    with VersionedOutput(spark, path).new_edition() as version_dir:
        written = write_and_read(selected, f"{version_dir}/parquet")
        vocabulary = Vocabulary.learn(written)
        write_wide_csv(
            written,
            f"{version_dir}/csv",
            columns,
            vocabulary.columns,
            vocabulary.all_flags(),
        )
    return written.drop("jobtitle")


def _board_features(store: Store, archives_dir: str | None) -> DataFrame:
    """Return the board observations with all feature columns added."""
    history = read_board_rows(store)
    word_lists = read_word_lists(store)
    if archives_dir:
        history = history.unionByName(
            combine_history(file=read_archive_exports(store.spark, archives_dir))
        )
    attributes = with_attribute_features(history, word_lists)
    required_columns = {*HISTORY_KEY, *BOARD_VARIABLES, "jobtitle", "requirements"}
    attributes = attributes.selectExpr(
        *(name for name in attributes.columns if name in required_columns)
    )
    return apply_per_text_version(attributes, with_skill_scores, word_lists)


@scratch_tables()
def publish_board_features(
    spark: SparkSession,
    run_date: date,
    store_dir: str,
    output_dir: str,
    archives_dir: str | None = None,
) -> DataFrame:
    """Publish the feature table for all live and archived board observations to a path suffixed with the run date.

    If ``archives_dir`` is given, observations exported there by the monthly rollovers are included.
    """
    features = _board_features(Store(spark, store_dir), archives_dir)
    path = f"{output_dir}/{add_date_suffix('board_features', run_date)}"
    return _publish_features(features, [*HISTORY_KEY, *BOARD_VARIABLES], path)


@scratch_tables()
def publish_legacy_features(
    spark: SparkSession, seen_on: date, store_dir: str, output_dir: str
) -> DataFrame:
    """Publish the board feature table for the legacy adverts, which were all observed on ``seen_on``."""
    store = Store(spark, store_dir)
    word_lists = read_word_lists(store)
    features = with_skill_scores(
        with_attribute_features(read_legacy_rows(store, seen_on), word_lists),
        word_lists,
    )
    columns = ["row_id", "postdate", *BOARD_COUNTERS, *FEATURE_COLUMNS]
    return _publish_features(features, columns, f"{output_dir}/legacy_features")


@scratch_tables()
def publish_board_summary(
    spark: SparkSession,
    store_dir: str,
    output_dir: str,
    archives_dir: str | None = None,
) -> DataFrame:
    """Publish the daily count, mean and standard deviation of every board feature as a table and two CSV reports."""
    features = _board_features(Store(spark, store_dir), archives_dir)
    # Text columns are only counted, so truncate the long ones to empty. Both summaries then read one narrow table.
    features = features.withColumns(
        {name: F.left(name, F.lit(0)) for name in ("address", "clean_requirements")}
    )
    features = materialize(
        features.select("downloaddate", "jobtitle", *BOARD_VARIABLES)
    )
    daily_stats = daily_summary(features, BOARD_VARIABLES).unionByName(
        daily_dummy_summary(features)
    )
    summary = VersionedOutput(spark, f"{output_dir}/board_summary").write_table(
        daily_stats
    )
    reports = {
        "board_counts": summary.drop("mean", "std"),
        "board_means": summary.drop("non_null"),
    }
    writes = [
        partial(VersionedOutput(spark, f"{output_dir}/{name}").write_csv, df)
        for name, df in reports.items()
    ]
    run_concurrently(spark, writes)
    return summary


def publish_category_dummies(
    spark: SparkSession,
    store_dir: str,
    output_dir: str,
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Publish the vocabulary and a CSV with one 0/1 column per category. Return the flags as two lists per row.

    Pass a fixed ``vocabulary`` to keep the schema stable across runs. Otherwise it is fitted to the data.
    """
    store = Store(spark, store_dir)
    adverts = with_categories(read_board_rows(store), read_word_lists(store))
    adverts = materialize(adverts.select(*HISTORY_KEY, "jobtitle", *CATEGORY_COLUMNS))
    vocabulary = vocabulary or Vocabulary.learn(adverts)
    VersionedOutput(spark, f"{output_dir}/category_vocabulary").write_table(
        vocabulary.to_frame(spark)
    )
    with VersionedOutput(
        spark, f"{output_dir}/category_dummies"
    ).new_edition() as version_dir:
        write_wide_csv(
            adverts,
            f"{version_dir}/csv",
            HISTORY_KEY,
            vocabulary.columns,
            vocabulary.all_flags(),
        )
    return vocabulary.with_flag_lists(adverts).select(
        *HISTORY_KEY, *FLAG_LISTS.values()
    )


@scratch_tables()
def publish_applicant_forecast(
    spark: SparkSession, first_new_date: date, store_dir: str, output_dir: str
) -> DataFrame:
    """Train on adverts posted before ``first_new_date`` and predict applicant counts for the rest.

    Publishes the model, its vocabulary, the predictions and their error metrics. The newer adverts are held out
    when fitting both the model and the vocabulary.
    """
    store = Store(spark, store_dir)
    observations = deduplicate_observations(
        store.read(BOARD_SNAPSHOTS), store.read(BOARD_ARCHIVE)
    )
    features = with_attribute_features(
        observations.filter("jobtitle IS NOT NULL"), read_word_lists(store)
    )
    required_columns = [
        *BOARD_SNAPSHOTS.key,
        "jobtitle",
        applicants.LABEL,
        *applicants.REGRESSORS,
        *CATEGORY_COLUMNS,
    ]
    features = materialize(features.selectExpr(*required_columns))
    is_holdout = F.col("postdate") >= first_new_date
    training = features.filter(~is_holdout).dropna(subset=applicants.LABEL)
    estimates = applicants.applicant_regression(training, growth=True).to_frame(spark)
    model = applicants.ApplicantModel.of_estimates(estimates)
    outputs = {
        "applicant_model": estimates,
        "applicant_vocabulary": model.vocabulary.to_frame(spark),
        "applicant_forecast": model.predict(features.filter(is_holdout)).select(
            *BOARD_SNAPSHOTS.key, applicants.LABEL, "predicted"
        ),
    }
    forecast = publish_tables(spark, output_dir, outputs)["applicant_forecast"]
    VersionedOutput(spark, f"{output_dir}/applicant_forecast_error").write_table(
        applicants.forecast_error_metrics(forecast)
    )
    return forecast


def load_applicant_model(
    spark: SparkSession, output_dir: str
) -> applicants.ApplicantModel:
    """Load the latest model published by ``publish_applicant_forecast``."""
    return applicants.ApplicantModel.of_estimates(
        VersionedOutput(spark, f"{output_dir}/applicant_model").read_table()
    )
