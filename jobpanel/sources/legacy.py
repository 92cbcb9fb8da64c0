"""Read and normalize the job board's legacy format, in which every value is a stringified Python object."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpanel.functions.dates import slashed_date
from jobpanel.functions.text import number
from jobpanel.operators.ranking import with_global_row_number
from jobpanel.operators.validation import require_schema
from jobpanel.schemas import LEGACY_JOBS
from jobpanel.sources.csv_files import (
    CSV_DIALECT_OPTIONS,
    LINE_ORDER_COLUMNS,
    with_line_order,
)

_QUOTED_ITEM_PATTERN = r"""(?s)'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""


def _null_if_missing(col_name: str) -> Column:
    """Convert ``NA`` and empty strings to null."""
    return F.expr(f"IF({col_name} IN ('NA', ''), NULL, {col_name})")


def _strip_bytes_repr(col_name: str) -> Column:
    """Strip the ``b'...'`` wrapper from a stringified bytes value."""
    return F.regexp_replace(
        _null_if_missing(col_name), r"""(?s)\Ab(['"])(.*)\1\z""", "$2"
    )


def _parse_list_repr(col_name: str) -> Column:
    """The items of a printed list like ``['a, b', b"c's"]``. Escapes stay as they were written."""
    quoted_items = F.regexp_extract_all(
        _null_if_missing(col_name), F.lit(_QUOTED_ITEM_PATTERN), 0
    )
    return F.transform(
        quoted_items, lambda item: F.substring(item, 2, F.length(item) - 2)
    )


def normalize_legacy_jobs(legacy_df: DataFrame, download_date: date) -> DataFrame:
    """Map legacy rows to the current column names and types, as observations dated ``download_date``.

    Columns are selected by name. Extra columns are ignored, and a missing column fails schema validation.
    """
    require_schema(legacy_df, LEGACY_JOBS)
    text_cols = (
        "experience_needed",
        "career_level",
        "job_type",
        "education_level",
        "gender",
        "travel_frequency",
    )
    return legacy_df.select(
        "row_id",
        slashed_date("postdate").alias("postdate"),
        F.lit(download_date).alias("downloaddate"),
        _strip_bytes_repr("job_company_name").alias("company"),
        _strip_bytes_repr("job_company_location").alias("location"),
        number("num_applicants").alias("num_applicants"),
        number("num_vacancies").alias("num_vacancies"),
        number("num_reviewed").alias("num_seen"),
        number("num_shortlist").alias("num_shortlisted"),
        number("num_rejected").alias("num_rejected"),
        *(_null_if_missing(col_name).alias(col_name) for col_name in text_cols),
        _parse_list_repr("languages").alias("languages"),
        _null_if_missing("vacancies").alias("vacancies"),
        _parse_list_repr("job_roles").alias("roles"),
        _parse_list_repr("industries").alias("industries"),
        _parse_list_repr("requirements").alias("requirements"),
    )


def read_legacy_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read legacy CSV files as ``legacy_jobs`` rows, assigning ``row_id`` in file name and line order.

    Hyphens in column names are replaced with underscores. All files must have the same header.
    """
    raw_df = with_line_order(
        spark.read.options(**CSV_DIALECT_OPTIONS).csv(
            paths, header=True, multiLine=True, enforceSchema=False
        )
    )
    renamed_df = raw_df.toDF(
        *(col_name.replace("-", "_") for col_name in raw_df.columns)
    )
    return with_global_row_number(renamed_df, LINE_ORDER_COLUMNS, "row_id").drop(
        *LINE_ORDER_COLUMNS
    )
