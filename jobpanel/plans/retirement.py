"""Retire board adverts: archive them, purge them from the live tables, and finally export them to CSV.

The steps modify a ``Store`` without committing, so that a run can commit several of them atomically.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobpanel.operators.upkeep import retirement_report, retiring_ids, rows_to_archive
from jobpanel.operators.validation import require_same_count
from jobpanel.plans.purging import purge_adverts
from jobpanel.schemas import BOARD_ARCHIVE, BOARD_INDEX, BOARD_SNAPSHOTS
from jobpanel.sources.csv_files import (
    read_csv,
    add_date_suffix,
    with_joined_lists,
    write_csv,
)
from jobpanel.sources.outputs import VersionedOutput
from jobpanel.sources.store import Store


def archive_adverts(store: Store, run_date: date, catch_up: bool = False) -> DataFrame:
    """Copy every observation of the adverts that retire on ``run_date`` to the archive, and return their ids."""
    snapshots = store.read(BOARD_SNAPSHOTS)
    ids_to_retire = retiring_ids(snapshots, run_date, catch_up)
    store.append(
        BOARD_ARCHIVE,
        rows_to_archive(snapshots, store.read(BOARD_ARCHIVE), ids_to_retire),
    )
    return ids_to_retire


def archive_export(
    spark: SparkSession, run_date: date, output_dir: str
) -> VersionedOutput:
    """Return the versioned output for the archive export of ``run_date``."""
    return VersionedOutput(
        spark, f"{output_dir}/{add_date_suffix(BOARD_ARCHIVE.name, run_date)}"
    )


def roll_over_archive(store: Store, run_date: date, output_dir: str) -> None:
    """On the first day of a month, export the archive, verify the row count, and only then truncate the archive.

    If an export already exists for that date, its rows are preserved and only new keys are added.
    """
    if run_date.day != 1:
        return
    export = archive_export(store.spark, run_date, output_dir)
    export_df = with_joined_lists(store.read(BOARD_ARCHIVE))
    if export.exists():
        existing_df = export.read_csv(export_df.schema)
        export_df = existing_df.unionByName(
            export_df.join(existing_df, list(BOARD_ARCHIVE.key), "left_anti")
        )
    with export.new_edition() as version_dir:
        write_csv(export_df, f"{version_dir}/csv")
        require_same_count(
            export_df,
            read_csv(store.spark, f"{version_dir}/csv", export_df.schema),
            f"rollover {run_date}",
        )
    store.clear(BOARD_ARCHIVE)


def run_rollover(
    spark: SparkSession, run_date: date, store_dir: str, output_dir: str
) -> None:
    """Run the archive rollover as a standalone job. This is a no-op except on the first day of a month."""
    store = Store(spark, store_dir)
    roll_over_archive(store, run_date, output_dir)
    store.commit()


def run_catch_up(spark: SparkSession, run_date: date, store_dir: str) -> DataFrame:
    """Retire all closed and expired adverts after missed runs, and report the rows moved for each advert.

    The archive is written before anything is deleted, and all three tables are committed atomically.
    """
    store = Store(spark, store_dir)
    before = store.snapshot()
    purge_adverts(store, archive_adverts(store, run_date, catch_up=True))
    store.commit()
    archived = store.read_added(BOARD_ARCHIVE, since=before)
    return retirement_report(
        before.read(BOARD_INDEX), before.read(BOARD_SNAPSHOTS), archived, run_date
    )
