"""Default run dates and input/output locations for the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobpanel.execution import new_scratch_path, spread
from jobpanel.operators.captures import PageKind, read_pages
from jobpanel.schemas import CAPTURES, Table
from jobpanel.sources.store import Store

RUN_DATE = date(2018, 1, 1)

# Snapshot date of all adverts in the legacy board dataset.
LEGACY_DATE = date(2017, 8, 30)

# Training cutoff: the applicant forecast trains on adverts posted before this date and predicts the rest.
FORECAST_DATE = date(2017, 12, 1)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    store = Store(spark, data_dir)
    return [store.read(table) for table in tables]


def get_captures_path(data_dir: str) -> str:
    return f"{data_dir}/{CAPTURES.name}.parquet"


def read_captured_pages(
    spark: SparkSession, data_dir: str, kind: PageKind
) -> DataFrame:
    return read_pages(spread(Store(spark, data_dir).read(CAPTURES)), kind)


def clone_to_scratch_store(spark: SparkSession, data_dir: str) -> Store:
    return Store(spark, data_dir).clone(new_scratch_path(spark, "store"))


def get_scratch_output_dir(spark: SparkSession) -> str:
    return new_scratch_path(spark, "output")
