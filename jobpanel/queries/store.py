"""Queries for setting up, profiling and migrating the store."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobpanel.execution import new_scratch_path
from jobpanel.operators.profiles import classifieds_census
from jobpanel.plans import administration
from jobpanel.queries.defaults import read_tables, clone_to_scratch_store
from jobpanel.schemas import (
    BIGINT,
    BOARD_INDEX,
    CLASSIFIED_SNAPSHOTS,
    DATE,
    REGION_COUNTS,
    SECTOR_COUNTS,
    TEXT,
    build_schema,
)
from jobpanel.sources.store import Store

_SEGMENT_FIELDS = build_schema(
    region=TEXT, freg=TEXT, subregion=TEXT, fsubreg=TEXT, jobsector=TEXT
).fields
_OBSERVATION_FIELDS = CLASSIFIED_SNAPSHOTS.schema.fields

# The classified snapshots table with segment columns inserted after the download time.
SNAPSHOTS_WITH_SEGMENT = replace(
    CLASSIFIED_SNAPSHOTS,
    schema=StructType(
        _OBSERVATION_FIELDS[:2] + _SEGMENT_FIELDS + _OBSERVATION_FIELDS[2:]
    ),
)

# The board index with more descriptive column names.
RENAMED_BOARD_INDEX = replace(
    BOARD_INDEX,
    schema=build_schema(
        advert_id=BIGINT, advert_url=TEXT, posted_text=TEXT, posted_on=DATE
    ),
    key=("advert_id", "posted_on"),
    date_column="posted_on",
    cohort_column="posted_on",
)


def store_setup_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seven tables into a new store, read them back and report each table's size and dates."""
    return administration.set_up_store(
        spark, new_scratch_path(spark, "store"), source_dir=data_dir, side_tables=()
    )


def distinct_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of dates, sectors, subregions, segments and classified adverts."""
    *count_dfs, snapshots = read_tables(
        spark, data_dir, REGION_COUNTS, SECTOR_COUNTS, CLASSIFIED_SNAPSHOTS
    )
    return classifieds_census(*count_dfs, snapshots.select("uniqueadid").distinct())


def store_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality report: completeness and mean value per table, day and column."""
    return administration.store_profile(spark, data_dir)


def migrate_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the classified snapshots to a schema with five additional columns and read them back."""
    root = clone_to_scratch_store(spark, data_dir).root
    source_table = CLASSIFIED_SNAPSHOTS
    target_table = SNAPSHOTS_WITH_SEGMENT
    administration.migrate_by_name(
        spark, root, source_table, target_table, carried=source_table.columns
    )
    return Store(spark, root).read(target_table)


def migrate_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the board index to a schema with renamed columns and read it back."""
    root = clone_to_scratch_store(spark, data_dir).root
    administration.migrate_by_position(spark, root, BOARD_INDEX, RENAMED_BOARD_INDEX)
    return Store(spark, root).read(RENAMED_BOARD_INDEX)
