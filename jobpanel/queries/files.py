"""Queries for CSV imports, legacy imports and CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from jobpanel.operators.regions import snapshot_changes
from jobpanel.operators.word_lists import category_mappings
from jobpanel.plans import exports, imports
from jobpanel.queries.defaults import LEGACY_DATE, get_scratch_output_dir
from jobpanel.schemas import LEGACY_JOBS, WORD_LISTS
from jobpanel.sources.csv_imports import BOARD_ARCHIVE_FILES, REGION_SNAPSHOT_FILES
from jobpanel.sources.legacy import normalize_legacy_jobs
from jobpanel.sources.store import Store


def read_region_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the regional count files into typed rows, quarantining invalid records."""
    return imports.import_records(
        spark, data_dir, REGION_SNAPSHOT_FILES, get_scratch_output_dir(spark)
    )


def read_board_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the monthly archive files into board snapshots, quarantining invalid records."""
    return imports.import_records(
        spark, data_dir, BOARD_ARCHIVE_FILES, get_scratch_output_dir(spark)
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, header and rejected records in each imported file, with rejects split by reason."""
    store = Store(spark, data_dir)
    region_import = imports.read_stored_records(store, REGION_SNAPSHOT_FILES)
    return region_import.audit().union(
        imports.read_stored_records(store, BOARD_ARCHIVE_FILES).audit()
    )


def read_legacy_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the all-string legacy board data and convert it to the current column names and types."""
    store = Store(spark, data_dir)
    store.check(LEGACY_JOBS)
    return normalize_legacy_jobs(store.read(LEGACY_JOBS), LEGACY_DATE)


def read_category_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category of each role and industry label, flagging conflicting entries."""
    return category_mappings(Store(spark, data_dir).read(WORD_LISTS))


def combine_board_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the live, archived and exported board snapshots without deduplicating."""
    return imports.read_full_board_history(spark, data_dir)


def region_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report subregions that were added, removed or changed in count between consecutive regional count files."""
    return snapshot_changes(
        imports.read_stored_records(
            Store(spark, data_dir), REGION_SNAPSHOT_FILES
        ).rows()
    )


def export_urls_by_subregion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export vacancy URLs to one CSV output per subregion and read them back."""
    output_dir = get_scratch_output_dir(spark)
    exports.export_urls(spark, data_dir, output_dir)
    return exports.read_exported_urls(spark, output_dir)


def export_ad_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 14-column CSV extract of the classified snapshots and read it back."""
    output_dir = get_scratch_output_dir(spark)
    exports.export_advert_details(spark, data_dir, output_dir)
    return exports.read_advert_details(spark, output_dir)
