"""Import CSV files and raw CSV records into tables, quarantining invalid records."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpanel.execution import create_small_dataframe, spread
from jobpanel.operators.board_history import combine_history
from jobpanel.operators.word_lists import category_mappings, next_entry_id
from jobpanel.plans.loading import append_new_rows
from jobpanel.schemas import (
    BOARD_ARCHIVE,
    BOARD_SNAPSHOTS,
    CSV_RECORDS,
    LEGACY_JOBS,
    REGION_COUNTS,
    WORD_LISTS,
)
from jobpanel.sources.csv_files import LINE_ORDER_COLUMNS
from jobpanel.sources.csv_imports import (
    BOARD_ARCHIVE_FILES,
    REGION_SNAPSHOT_FILES,
    CsvImport,
    CsvLayout,
)
from jobpanel.sources.folders import Folder
from jobpanel.sources.legacy import read_legacy_csv
from jobpanel.sources.outputs import VersionedOutput
from jobpanel.sources.store import Store
from jobpanel.sources.word_lists import read_mapping_csv


def read_stored_records(store: Store, layout: CsvLayout) -> CsvImport:
    return CsvImport.of_records(spread(store.read(CSV_RECORDS)), layout)


def _valid_rows(
    spark: SparkSession, csv_import: CsvImport, output_dir: str
) -> DataFrame:
    VersionedOutput(
        spark, f"{output_dir}/quarantined_{csv_import.layout.kind}"
    ).write_table(csv_import.quarantined())
    return csv_import.rows()


def import_records(
    spark: SparkSession, store_dir: str, layout: CsvLayout, output_dir: str
) -> DataFrame:
    """Parse the stored records of one layout into typed rows, publishing invalid ones as ``quarantined_<kind>``."""
    return _valid_rows(
        spark, read_stored_records(Store(spark, store_dir), layout), output_dir
    )


def read_full_board_history(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read all board observations from the live table, the archive and the exported files, tagged by ``source``."""
    store = Store(spark, store_dir)
    exported = read_stored_records(store, BOARD_ARCHIVE_FILES).rows().drop("record_id")
    return combine_history(
        live=store.read(BOARD_SNAPSHOTS),
        archive=store.read(BOARD_ARCHIVE),
        file=exported,
    )


def read_archive_exports(spark: SparkSession, archives_dir: str) -> DataFrame:
    """Read the observations from all completed monthly rollover exports in ``archives_dir``."""
    names = [
        name
        for name in Folder(spark, archives_dir).names()
        if re.fullmatch(r"board_archive_\d{8}", name)
    ]
    exports = [VersionedOutput(spark, f"{archives_dir}/{name}") for name in names]
    paths = [f"{export.latest()}/csv" for export in exports if export.exists()]
    if not paths:
        return create_small_dataframe(spark, [], BOARD_ARCHIVE.schema)
    return (
        CsvImport.of_files(spark, paths, BOARD_ARCHIVE_FILES)
        .rows()
        .select(*BOARD_ARCHIVE.columns)
    )


def import_region_counts(
    spark: SparkSession, files: str, store_dir: str, output_dir: str
) -> None:
    """Append region counts from CSV files, skipping existing keys and quarantining invalid records."""
    store = Store(spark, store_dir)
    valid_df = _valid_rows(
        spark, CsvImport.of_files(spark, files, REGION_SNAPSHOT_FILES), output_dir
    )
    append_new_rows(
        store,
        REGION_COUNTS,
        valid_df.withColumn("downloadtime", F.lit(None).cast("string")),
        LINE_ORDER_COLUMNS,
    )
    store.commit()


def import_legacy_jobs(spark: SparkSession, files: str, store_dir: str) -> None:
    """Overwrite the ``legacy_jobs`` table from CSV files in the board's legacy layout."""
    store = Store(spark, store_dir)
    store.replace(LEGACY_JOBS, read_legacy_csv(spark, files))
    store.commit()


def import_mapping(
    spark: SparkSession, kind: str, files: str, store_dir: str
) -> DataFrame:
    """Append a headerless CSV file of (site label, category) to the word lists and return the conflicting labels."""
    store = Store(spark, store_dir)
    store.append(
        WORD_LISTS,
        read_mapping_csv(spark, files, kind, next_entry_id(store.read(WORD_LISTS))),
    )
    store.commit()
    return category_mappings(store.read(WORD_LISTS)).filter("conflicting")
