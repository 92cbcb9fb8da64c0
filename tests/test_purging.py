"""Test that purges and board runs modify only the partitions whose rows change."""

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest

from jobpanel.plans.administration import set_up_store
from jobpanel.plans.board_run import backfill_board, run_board_day
from jobpanel.plans.purging import run_purge
from jobpanel.plans.storage import unused_files
from jobpanel.schemas import (
    BOARD_INDEX,
    BOARD_SNAPSHOTS,
    BOARD_TABLES,
    LIVE_BOARD_TABLES,
)
from jobpanel.sources.store import Store
from tests.support import brute_force, pages
from tests.support.compare import assert_same_rows
from tests.support.stops import stopped_before_record
from tests.support.tables import create_df, write_tables

RUN_DATE = date(2017, 12, 20)


def post_date_for_age(age):
    return RUN_DATE - timedelta(days=age)


def make_board_tables(age_by_id, archived=()):
    """Build the three board tables from advert ages in days, with snapshots 0 and 7 days after each post date."""
    index_rows = [
        {
            "uniqueid": advert_id,
            "postdate": post_date_for_age(age),
            "urls": f"/{advert_id}",
        }
        for advert_id, age in age_by_id.items()
    ]
    null_row = dict.fromkeys(BOARD_SNAPSHOTS.columns)
    snapshot_rows = [
        null_row
        | {
            "uniqueid": advert_id,
            "postdate": post_date_for_age(age),
            "downloaddate": post_date_for_age(age - days),
            "stat": "OPEN",
        }
        for advert_id, age in age_by_id.items()
        for days in (0, 7)
    ]
    return {
        "board_index": [row | {"urlpostdatetime": None} for row in index_rows],
        "board_snapshots": snapshot_rows,
        "board_archive": [row for row in snapshot_rows if row["uniqueid"] in archived],
    }


def create_test_store(spark, folder, tables, captures=()):
    """Create a store from ``tables`` and return the store, captures and output paths."""
    source_dir = write_tables(folder / "source", **tables, captures=captures)
    set_up_store(spark, f"{folder}/a store", source_dir, side_tables=())
    return f"{folder}/a store", f"{source_dir}/captures.parquet", f"{folder}/out"


def get_partitions_by_age(spark, store_dir, table):
    partitions = Store(spark, store_dir).folders(table)
    return {
        (RUN_DATE - date.fromisoformat(partition[-10:])).days: partition
        for partition in partitions
    }


def list_data_files(store_dir):
    return set(Path(store_dir).rglob("part-*"))


def assert_tables(spark, store_dir, expected):
    for table in BOARD_TABLES:
        assert_same_rows(Store(spark, store_dir).read(table), expected[table.name])


@pytest.fixture
def three_cohorts(spark, tmp_path):
    """Create two-advert cohorts aged 10, 20 and 30 days, with zero, one and two adverts archived respectively."""
    age_by_id = {1: 10, 2: 10, 3: 20, 4: 20, 5: 30, 6: 30}
    tables = make_board_tables(age_by_id, archived=[4, 5, 6])
    purged_tables = make_board_tables({1: 10, 2: 10, 3: 20})
    return (
        create_test_store(spark, tmp_path, tables)[0],
        tables,
        purged_tables | {"board_archive": tables["board_archive"]},
    )


def test_purge_keeps_rewrites_and_drops_partitions(spark, three_cohorts):
    store_dir, _, purged_tables = three_cohorts
    partitions_before = {
        table: get_partitions_by_age(spark, store_dir, table)
        for table in LIVE_BOARD_TABLES
    }
    files_before = list_data_files(store_dir)
    report_df = run_purge(spark, store_dir).filter("table_name = 'board_snapshots'")
    assert sorted(
        report_df.select("first_posted", "n_rows", "n_retired", "action").collect()
    ) == [
        (post_date_for_age(30), 4, 4, "drop"),
        (post_date_for_age(20), 4, 2, "rewrite"),
        (post_date_for_age(10), 4, 0, "keep"),
    ]
    for table in LIVE_BOARD_TABLES:
        partitions_after = get_partitions_by_age(spark, store_dir, table)
        assert (
            partitions_after.keys() == {10, 20}
            and partitions_after[10] == partitions_before[table][10]
            and partitions_after[20] != partitions_before[table][20]
        )
    assert len(list_data_files(store_dir) - files_before) == 2
    assert_tables(spark, store_dir, purged_tables)

    superseded_partitions = {
        partitions[age] for partitions in partitions_before.values() for age in (20, 30)
    }
    assert {
        row.folder for row in unused_files(spark, store_dir).collect()
    } == superseded_partitions


def test_dry_run_interrupted_and_repeated_purges_leave_tables_unchanged(
    spark, three_cohorts
):
    store_dir, tables, purged_tables = three_cohorts
    files_before = list_data_files(store_dir)
    assert (
        run_purge(spark, store_dir, dry_run=True).filter("action != 'keep'").count()
        == 4
    )
    assert list_data_files(store_dir) == files_before
    with stopped_before_record("_commits"):
        run_purge(spark, store_dir)
    assert_tables(spark, store_dir, tables)

    run_purge(spark, store_dir)
    files_before = list_data_files(store_dir)
    assert {row.action for row in run_purge(spark, store_dir).collect()} == {"keep"}
    assert list_data_files(store_dir) == files_before
    assert_tables(spark, store_dir, purged_tables)


def test_purge_compacts_plain_tables_unpartitioned_batches_and_cohort_partitions(
    spark, tmp_path
):
    plain_rows, unpartitioned_rows, cohort_rows = (
        make_board_tables(dict.fromkeys(ids, 10))["board_index"]
        for ids in ([1, 2], [3, 4], [5, 6])
    )
    archive_rows = make_board_tables({2: 10, 4: 10, 6: 10})["board_snapshots"]
    store = Store(
        spark,
        write_tables(tmp_path, board_index=plain_rows, board_archive=archive_rows),
    )
    store.append(
        replace(BOARD_INDEX, cohort_column=None),
        create_df(spark, BOARD_INDEX, unpartitioned_rows),
    )
    store.append(BOARD_INDEX, create_df(spark, BOARD_INDEX, cohort_rows))
    store.commit()
    assert [row.action for row in run_purge(spark, store.root).collect()] == [
        "rewrite"
    ] * 3
    assert_same_rows(
        Store(spark, store.root).read(BOARD_INDEX),
        [plain_rows[0], unpartitioned_rows[0], cohort_rows[0]],
    )
    assert len(Store(spark, store.root).folders(BOARD_INDEX)) == 1


def test_daily_run_and_backfill_write_no_rows_when_nothing_changes(spark, tmp_path):
    tables = make_board_tables({1: 10, 2: 20}) | {
        "board_archive": make_board_tables({3: 30})["board_snapshots"]
    }
    paths = create_test_store(spark, tmp_path, tables)
    files_before = list_data_files(paths[0])
    report_rows = run_board_day(spark, RUN_DATE, *paths).collect()
    report_rows += backfill_board(
        spark, post_date_for_age(-1), post_date_for_age(-2), *paths
    ).collect()
    assert {(row.rows_added, row.rows_removed) for row in report_rows} == {(0, 0)}
    assert list_data_files(paths[0]) == files_before
    assert_tables(spark, paths[0], tables)


def make_closed_advert_capture(capture_id, advert_id, age, days_later=0):
    """Build a capture of a closed advert's page, fetched ``days_later`` days after the run date."""
    posted_at = f"{post_date_for_age(age):%A, %B %d, %Y} at 9:00AM"
    fetched_at = pages.DEFAULT_FETCHED_AT + (
        post_date_for_age(-days_later) - pages.DEFAULT_FETCHED_AT.date()
    )
    html = pages.board_ad("Cook", posted_at, closed=True)
    return pages.capture(
        capture_id,
        "board_ad",
        html,
        uniqueid=advert_id,
        postdate=post_date_for_age(age),
        fetched_at=fetched_at,
    )


def test_daily_run_rewrites_only_partition_with_closed_advert(spark, tmp_path):
    tables = make_board_tables({1: 10, 2: 14, 3: 14, 4: 57, 5: 57})
    paths = create_test_store(
        spark, tmp_path, tables, [make_closed_advert_capture(0, advert_id=2, age=14)]
    )
    partitions_before = {
        table: get_partitions_by_age(spark, paths[0], table)
        for table in LIVE_BOARD_TABLES
    }
    expected_tables, expected_report = brute_force.simulate_board_daily_run(
        tables, brute_force.distinct_captures(tmp_path / "source"), RUN_DATE
    )
    assert_same_rows(run_board_day(spark, RUN_DATE, *paths), expected_report)
    assert_tables(spark, paths[0], expected_tables)
    for table in LIVE_BOARD_TABLES:
        partitions_after = get_partitions_by_age(spark, paths[0], table)
        assert (
            partitions_after.keys() == {10, 14}
            and partitions_after[10] == partitions_before[table][10]
        )


def test_backfill_deletes_only_its_own_superseded_files(spark, tmp_path):
    captures = [
        make_closed_advert_capture(0, advert_id=1, age=14),
        make_closed_advert_capture(1, advert_id=2, age=14, days_later=1),
    ]
    paths = create_test_store(
        spark, tmp_path, make_board_tables({1: 14, 2: 14, 3: 14}), captures
    )
    files_before = {
        f"file:{path}" for path in list_data_files(paths[0]) if "postdate=" in str(path)
    }
    backfill_board(spark, RUN_DATE, post_date_for_age(-1), *paths)
    assert {
        row.path
        for row in unused_files(spark, paths[0]).filter("n_bytes > 0").collect()
    } == files_before
    assert [
        row.uniqueid for row in Store(spark, paths[0]).read(BOARD_SNAPSHOTS).collect()
    ] == [3, 3]
