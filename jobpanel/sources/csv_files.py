"""CSV dialect shared by all exports and imports: RFC 4180, with a header row and arrays joined by ``>``.

Surrounding whitespace, quotes, backslashes and line breaks round-trip unchanged. Empty strings are read as null.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from jobpanel.functions.text import LIST_SEPARATOR

CSV_DIALECT_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

LINE_ORDER_COLUMNS = ("file_path", "line")

# An explicit line separator disables auto-detection and stops the reader from normalising quoted line breaks.
_EXPORT_CSV_OPTIONS = {**CSV_DIALECT_OPTIONS, "header": "true", "lineSep": "\n"}


def add_date_suffix(name: str, day: date) -> str:
    """Append a date suffix to an output name, e.g. ``board_archive_01312018``."""
    return f"{name}_{day:%m%d%Y}"


def with_line_order(df: DataFrame) -> DataFrame:
    """Add ``LINE_ORDER_COLUMNS`` to a multi-line CSV scan, for sorting rows by file and position within the file.

    Each multi-line file is read sequentially by one task, so monotonically increasing IDs preserve line order.
    """
    return df.withColumns(
        {
            "file_path": F.col("_metadata.file_path"),
            "line": F.monotonically_increasing_id(),
        }
    )


def with_joined_lists(df: DataFrame) -> DataFrame:
    """Convert each array column to a string of its non-null elements joined by ``LIST_SEPARATOR``."""
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return (
        df.withColumns(
            {name: F.array_join(name, LIST_SEPARATOR) for name in array_columns}
        )
        if array_columns
        else df
    )


def write_csv(df: DataFrame, path: str, partition_columns: Sequence[str] = ()) -> None:
    """Write CSV files to a new directory, partitioned by ``partition_columns``."""
    with_joined_lists(df).write.options(**_EXPORT_CSV_OPTIONS).partitionBy(
        *partition_columns
    ).csv(path)


def write_csv_task_by_task(df: DataFrame, path: str) -> None:
    """Like ``write_csv``, but each task atomically commits one file on completion, which remains if the job fails."""
    task_commit_options = {
        "mapreduce.fileoutputcommitter.algorithm.version": "2",
        "maxRecordsPerFile": "0",
    }
    with_joined_lists(df).write.options(
        **_EXPORT_CSV_OPTIONS, **task_commit_options
    ).csv(path)


def write_wide_csv(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    value_headers: Sequence[str],
    values: Column,
) -> None:
    """Write ``columns``, followed by the numeric array ``values`` expanded into columns named by ``value_headers``.

    Lines are rendered directly from the array, so a file can have far more columns than a Spark plan could handle.
    A null array produces empty fields. Header names must not require quoting.
    """
    header = ",".join([*columns, *value_headers])
    values_csv = F.coalesce(
        F.array_join(values.cast("ARRAY<STRING>"), ","),
        F.lit("," * (len(value_headers) - 1)),
    )
    line = F.concat_ws(
        ",",
        F.to_csv(F.struct(*columns), {**CSV_DIALECT_OPTIONS, "lineSep": "\n"}),
        *([values_csv] if value_headers else []),
    )
    # The lower 33 bits of the ID hold the row number within a partition, so zero marks the first row of each file.
    header_prefix = F.when(F.monotonically_increasing_id() % (1 << 33) == 0, header)
    header_only_df = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(header).alias("line")
    )
    lines = (
        header_only_df
        if df.isEmpty()
        else df.select(F.concat_ws("\n", header_prefix, line).alias("line"))
    )
    lines.write.option("maxRecordsPerFile", 0).text(path)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    check_headings: bool = False,
) -> DataFrame:
    """Read files written by ``write_csv``, failing on any record that does not match the schema.

    If ``check_headings`` is set, also fail when a header's column names or order differ from the schema.
    """
    reader = spark.read.schema(schema).options(**_EXPORT_CSV_OPTIONS)
    return reader.csv(
        paths, multiLine=True, mode="FAILFAST", enforceSchema=not check_headings
    )
