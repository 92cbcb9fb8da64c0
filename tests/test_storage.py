"""Tests for listing a store's unreferenced files and reclaiming storage."""

from datetime import date
from pathlib import Path

from jobpanel.plans.storage import retire_and_reclaim, unused_files
from jobpanel.queries.runs import reclaim_storage
from jobpanel.schemas import BOARD_TABLES
from jobpanel.sources.store import Store
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.stops import stopped_before_record
from tests.support.tables import read_rows

RUN_DATE = date(2018, 1, 1)


def retired(data_dir):
    return brute_force.simulate_board_daily_run(
        {table.name: read_rows(data_dir, table.name) for table in BOARD_TABLES},
        [],
        RUN_DATE,
    )


def test_reclaim_leaves_only_current_rows_on_disk(spark, data_dir):
    columns = ("table_name", "rows_before", "rows_after")
    expected_rows = [
        {column: row[column] for column in columns} for row in retired(data_dir)[1]
    ]
    assert_same_rows(
        reclaim_storage(spark, data_dir),
        [row | {"rows_on_disk": row["rows_after"]} for row in expected_rows],
    )


def test_orphan_files_from_interrupted_job_are_listed_but_not_deleted(
    spark, awkward_dir, tmp_path
):
    job_args = (spark, RUN_DATE, f"{tmp_path}/store", f"{tmp_path}/out", awkward_dir)
    with stopped_before_record("_commits"):
        retire_and_reclaim(*job_args)
    orphan_file_sizes = {
        f"file:{path}": path.stat().st_size
        for path in Path(tmp_path, "store").rglob("part-*")
    }

    assert all(row.bytes_freed > 0 for row in retire_and_reclaim(*job_args).collect())
    unused_files_df = unused_files(spark, f"{tmp_path}/store").filter("n_bytes > 0")
    assert (
        dict(unused_files_df.select("path", "n_bytes").collect()) == orphan_file_sizes
    )
    for table in BOARD_TABLES:
        assert_same_rows(
            Store(spark, f"{tmp_path}/store").read(table),
            retired(awkward_dir)[0][table.name],
        )
