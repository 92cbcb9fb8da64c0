"""Find a store's unreferenced data files and delete those written by the current job."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobpanel.execution import run_concurrently, create_small_dataframe
from jobpanel.plans.purging import purge_adverts
from jobpanel.plans.retirement import archive_adverts, roll_over_archive
from jobpanel.schemas import (
    BIGINT,
    BOARD_ARCHIVE,
    BOARD_TABLES,
    TEXT,
    Table,
    build_schema,
)
from jobpanel.sources.outputs import VersionedOutput
from jobpanel.sources.store import Store

log = logging.getLogger(__name__)

_FILES_SCHEMA = build_schema(table_name=TEXT, folder=TEXT, path=TEXT, n_bytes=BIGINT)
_REPORT_SCHEMA = build_schema(
    table_name=TEXT,
    rows_before=BIGINT,
    rows_after=BIGINT,
    rows_on_disk=BIGINT,
    bytes_freed=BIGINT,
)


def unused_files(spark: SparkSession, store_dir: str) -> DataFrame:
    """List unreferenced data files with their sizes: superseded files and those orphaned by interrupted jobs.

    Their directories are safe to delete when no job is running and no clone of the store is in use.
    """
    store = Store(spark, store_dir)
    files = [
        (table_name, folder.path, path, n_bytes)
        for table_name in store.table_names()
        for folder in store.unused_folders(table_name)
        for path, n_bytes in folder.file_sizes()
    ]
    return create_small_dataframe(spark, files, _FILES_SCHEMA)


def retire_and_reclaim(
    spark: SparkSession,
    run_date: date,
    store_dir: str,
    output_dir: str,
    source_dir: str | None = None,
) -> DataFrame:
    """Archive, purge and roll over the board tables and reclaim space, first loading from ``source_dir`` if given.

    Nothing is deleted until the export is verified and the tables are committed. The list of unreferenced files is
    then published as ``unused_files``. Only files written by this job are deleted; those of other jobs are just listed.
    """
    store = Store(spark, store_dir)
    source = Store(spark, source_dir) if source_dir else store
    source.check(*BOARD_TABLES)
    if source_dir:
        run_concurrently(
            spark,
            [
                partial(store.replace, table, source.read(table))
                for table in BOARD_TABLES
            ],
        )
    rows_before = {table: store.read(table).count() for table in BOARD_TABLES}
    archive_adverts(store, run_date)
    purge_adverts(store, store.read(BOARD_ARCHIVE))
    roll_over_archive(store, run_date, output_dir)
    store.commit()
    VersionedOutput(spark, f"{output_dir}/unused_files").write_table(
        unused_files(spark, store_dir)
    )

    def vacuum_table(table: Table) -> tuple:
        bytes_freed = store.discard_own_unused(table)
        log.info("Freed %s bytes of %s.", bytes_freed, table.name)
        return (
            table.name,
            rows_before[table],
            store.read(table).count(),
            store.read_all_batches(table).count(),
            bytes_freed,
        )

    return create_small_dataframe(
        spark,
        run_concurrently(
            spark, [partial(vacuum_table, table) for table in BOARD_TABLES]
        ),
        _REPORT_SCHEMA,
    )
