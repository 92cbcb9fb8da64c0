"""Store administration: setup, profiling, compaction, schema migration and capture triage."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobpanel.execution import run_concurrently
from jobpanel.operators.captures import invalid_request_captures, classify_captures
from jobpanel.operators.profiles import column_profile, union_reports, table_census
from jobpanel.operators.upkeep import map_columns_by_name, map_columns_by_position
from jobpanel.operators.validation import require_keys, require_same_count
from jobpanel.plans.digests import keeping_digests
from jobpanel.plans.loading import PAGE_KINDS
from jobpanel.schemas import (
    REJECTED_CAPTURES,
    SEGMENT_ADDITIONS,
    SIDE_TABLES,
    STORED_TABLES,
    WORD_LISTS,
    Table,
)
from jobpanel.sources.captures import read_captures
from jobpanel.sources.outputs import VersionedOutput
from jobpanel.sources.store import Store
from jobpanel.sources.word_lists import build_default_word_lists

log = logging.getLogger(__name__)


def store_census(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the row count and date range of each of the seven tables."""
    store = Store(spark, store_dir)
    tables = run_concurrently(
        spark, [partial(store.read, table) for table in STORED_TABLES]
    )
    return union_reports(list(map(table_census, tables, STORED_TABLES)))


def store_profile(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the non-null count and mean per day and column for each of the seven tables."""
    store = Store(spark, store_dir)
    return union_reports(
        [column_profile(store.read(table), table) for table in STORED_TABLES]
    )


def set_up_store(
    spark: SparkSession,
    store_dir: str,
    source_dir: str | None = None,
    side_tables: Sequence[Table] = SIDE_TABLES,
) -> DataFrame:
    """Recreate the seven tables, empty or from ``source_dir``, and return their row counts and date ranges.

    A missing table, schema mismatch, null key or duplicate key aborts the whole setup. Side tables are loaded
    if the source has them. Otherwise a new store gets the default word lists and empty side tables.
    """
    store = Store(spark, store_dir)
    source = Store(spark, source_dir) if source_dir else None

    def create_table(table: Table) -> None:
        is_side_table = table in side_tables
        if source and (source.has(table) or not is_side_table):
            source.check(table)
            require_keys(source.read(table), table)
            store.replace(table, source.read(table))
        elif not (is_side_table and store.has(table)):
            store.clear(table)
            if table == WORD_LISTS:
                store.append(table, build_default_word_lists(spark))

    run_concurrently(
        spark,
        [partial(create_table, table) for table in (*STORED_TABLES, *side_tables)],
    )
    store.clear(SEGMENT_ADDITIONS)
    store.finished.clear()
    store.commit()
    return store_census(spark, store_dir)


def compact_store(spark: SparkSession, store_dir: str, max_folders: int = 500) -> None:
    """Compact each table that small loads have fragmented into more than ``max_folders`` folders."""
    store = Store(spark, store_dir)
    with keeping_digests(store):
        for table in (
            *STORED_TABLES,
            *SIDE_TABLES,
            REJECTED_CAPTURES,
            SEGMENT_ADDITIONS,
        ):
            if len(store.folders(table)) > max(max_folders, 1):
                store.check(table)
                store.replace(table, store.read(table))
    store.commit()


def _write_and_swap_table(
    store: Store, old_table: Table, new_table: Table, migrated: DataFrame
) -> int:
    """Stage and commit a migration. Readers see the old table until the new one is written and its count validated."""
    store.check(old_table)
    source = store.read(old_table)
    staging = store.snapshot()
    staging.replace(new_table, migrated)
    n_rows = require_same_count(source, staging.read(new_table), new_table.name)
    staging.commit()
    log.info("Migrated %s rows from %s to %s.", n_rows, old_table.name, new_table.name)
    return n_rows


def migrate_by_name(
    spark: SparkSession,
    store_dir: str,
    old_table: Table,
    new_table: Table,
    carried: Sequence[str],
) -> int:
    """Migrate a table to a new schema, copying the ``carried`` columns and nulling the rest. Return the row count."""
    store = Store(spark, store_dir)
    return _write_and_swap_table(
        store,
        old_table,
        new_table,
        map_columns_by_name(store.read(old_table), new_table.schema, carried),
    )


def migrate_by_position(
    spark: SparkSession, store_dir: str, old_table: Table, new_table: Table
) -> int:
    """Migrate a table to a new schema with the same column count, mapping by position. Return the row count."""
    store = Store(spark, store_dir)
    return _write_and_swap_table(
        store,
        old_table,
        new_table,
        map_columns_by_position(store.read(old_table), new_table.schema),
    )


def triage_captures(
    spark: SparkSession, captures_dir: str, output_dir: str
) -> DataFrame:
    """Return each capture's outcome, and quarantine pages with an unknown kind or a missing key."""
    captures = read_captures(spark, captures_dir)
    VersionedOutput(spark, f"{output_dir}/quarantined_captures").write_table(
        invalid_request_captures(captures, *PAGE_KINDS)
    )
    return classify_captures(captures, *PAGE_KINDS)
