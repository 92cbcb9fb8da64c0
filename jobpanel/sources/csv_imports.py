"""Parse and validate potentially malformed CSV records from regional count files and monthly board archives.

Each record is classified as exactly one of: a header, a valid typed row, or a quarantined record with a
rejection reason.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpanel.functions.dates import compact_date, iso_date
from jobpanel.functions.text import LIST_SEPARATOR, number
from jobpanel.schemas import (
    BIGINT,
    BOARD_ARCHIVE,
    DATE,
    REGION_COUNTS,
    TEXT,
    TEXT_LIST,
    Table,
    build_schema,
)
from jobpanel.sources.csv_files import (
    CSV_DIALECT_OPTIONS,
    LINE_ORDER_COLUMNS,
    with_line_order,
)

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_VALID, _HEADER = "valid", "header"


@dataclass(frozen=True)
class CsvLayout:
    """A CSV file layout that maps fields, in file order, to columns of ``table``."""

    kind: str
    table: Table
    columns: tuple[str, ...]
    first_heading: str
    read_date: Callable[[Column], Column]

    def typed(self, column: str) -> Column:
        """Parse a string from the ``fields`` struct into its column's type, returning null if it is invalid."""
        parsers = {
            TEXT: lambda text: text,
            BIGINT: number,
            DATE: self.read_date,
            TEXT_LIST: lambda text: F.split(text, LIST_SEPARATOR),
        }
        return parsers[self.table.schema[column].dataType](F.col(f"fields.{column}"))


REGION_SNAPSHOT_FILES = CsvLayout(
    kind="region_snapshot",
    table=REGION_COUNTS,
    columns=(
        "downloaddate",
        "region",
        "freg",
        "totalregposts",
        "subregion",
        "fsubreg",
        "subposts",
    ),
    first_heading="download_date",
    read_date=compact_date,
)

BOARD_ARCHIVE_FILES = CsvLayout(
    kind="board_archive",
    table=BOARD_ARCHIVE,
    columns=tuple(BOARD_ARCHIVE.columns),
    first_heading="uniqueid",
    read_date=iso_date,
)


class CsvImport:
    """CSV records parsed into a ``fields`` struct of strings, with any parse error in the ``damage`` column."""

    def __init__(self, records: DataFrame, layout: CsvLayout, ids: Sequence[str]):
        self.layout, self._ids = layout, ids
        columns = [name for name in layout.table.columns if name in layout.columns]
        self._typed = {name: layout.typed(name) for name in columns}
        validation_status = F.coalesce(
            F.when(
                F.col(f"fields.{layout.columns[0]}") == layout.first_heading, _HEADER
            ),
            "damage",
            *(
                F.when(F.isnull(self._typed[name]), f"unreadable {name}")
                for name in layout.table.key
            ),
            F.lit(_VALID),
        )
        self._records = records.withColumn("verdict", validation_status)

    @classmethod
    def of_records(cls, csv_records: DataFrame, layout: CsvLayout) -> "CsvImport":
        """Import the records for ``layout`` from a table with one raw record per row."""
        record = F.col("record")
        parse_error = (
            F.when(
                record.rlike(
                    rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(layout.columns) - 1}}}+\r?\z"
                ),
                None,
            )
            .when(
                record.rlike(
                    rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\r?\z"
                ),
                "wrong number of fields",
            )
            .otherwise("broken quoting")
        )
        string_schema = ", ".join(f"{name} STRING" for name in layout.columns)
        fields = F.from_csv(
            F.rtrim(record, F.lit("\r")),
            string_schema,
            {**CSV_DIALECT_OPTIONS, "lineSep": "\n"},
        )
        # The generator blocks predicate pushdown, so each record is parsed once rather than once per condition.
        parsed_fields = F.explode(F.array(fields))
        records = csv_records.filter(F.col("kind") == layout.kind).select(
            "record_id",
            "file_name",
            "record",
            parse_error.alias("damage"),
            parsed_fields.alias("fields"),
        )
        return cls(records, layout, ["record_id"])

    @classmethod
    def of_files(
        cls, spark: SparkSession, paths: str | list[str], layout: CsvLayout
    ) -> "CsvImport":
        """Import CSV files directly, identifying records by file path and position within the file."""
        string_schema = build_schema(**dict.fromkeys(layout.columns, TEXT), misfit=TEXT)
        reader = spark.read.schema(string_schema).options(**CSV_DIALECT_OPTIONS)
        lines = with_line_order(
            reader.csv(paths, multiLine=True, columnNameOfCorruptRecord="misfit")
        )
        # Spark only detects a wrong field count when it reads every field, so the generator prevents column pruning.
        records = lines.withColumn(
            "fields", F.explode(F.array(F.struct(*layout.columns)))
        ).select(
            *LINE_ORDER_COLUMNS,
            F.substring_index("file_path", "/", -1).alias("file_name"),
            F.coalesce("misfit", F.to_csv("fields", CSV_DIALECT_OPTIONS)).alias(
                "record"
            ),
            F.when(F.isnotnull("misfit"), "wrong number of fields").alias("damage"),
            "fields",
        )
        return cls(records, layout, LINE_ORDER_COLUMNS)

    def rows(self) -> DataFrame:
        """Return one typed row per valid record. Duplicates are kept and empty fields are null."""
        typed_columns = (value.alias(name) for name, value in self._typed.items())
        return self._records.filter(F.col("verdict") == _VALID).select(
            *self._ids, *typed_columns
        )

    def quarantined(self) -> DataFrame:
        """Return invalid non-header records with their file name and rejection reason."""
        rejected_df = self._records.filter(~F.col("verdict").isin(_VALID, _HEADER))
        return rejected_df.select(
            *self._ids, "file_name", "record", F.col("verdict").alias("reason")
        )

    def audit(self) -> DataFrame:
        """Count records by file and ``verdict``: ``valid``, ``header`` or a rejection reason."""
        counts = self._records.groupBy("file_name", "verdict").agg(
            F.count("*").alias("n_records")
        )
        return counts.select(F.lit(self.layout.kind).alias("kind"), "*")
