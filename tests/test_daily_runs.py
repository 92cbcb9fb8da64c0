"""Test daily runs against the row-by-row reference implementation, including crash recovery and reruns."""

from collections import Counter
from datetime import date, timedelta
from threading import Barrier

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jobpanel import schemas
from jobpanel.errors import InvalidTable, RowCountMismatch
from jobpanel.plans import loading, retirement
from jobpanel.plans.administration import set_up_store
from jobpanel.plans.board_run import backfill_board, run_board_day
from jobpanel.plans.classifieds_run import run_classifieds_day
from jobpanel.plans.daily_run import run_day
from jobpanel.queries import runs
from jobpanel.sources.csv_files import with_joined_lists, write_csv
from jobpanel.sources.outputs import VersionedOutput
from jobpanel.sources.store import Store
from tests.support import brute_force, pages
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.stops import stopped_before_record
from tests.support.tables import (
    to_arrow_table,
    read_rows,
    write_parquet_file,
    write_tables,
)

RUN_DATE = date(2018, 1, 1)


@pytest.fixture
def folders(spark, awkward_dir, tmp_path):
    """Clone the edge-case tables and return the store, captures and output paths."""
    store = Store(spark, awkward_dir).clone(f"{tmp_path}/store")
    return store.root, f"{awkward_dir}/captures.parquet", f"{tmp_path}/out"


def compute_expected_rows(data_dir, table):
    return brute_force.simulate_load(
        table, read_rows(data_dir, table.name), brute_force.distinct_captures(data_dir)
    )


def read_board_tables(data_dir):
    return {
        table.name: read_rows(data_dir, table.name) for table in schemas.BOARD_TABLES
    }


def assert_board_tables(spark, store_dir, expected):
    store = Store(spark, store_dir)
    for table in schemas.BOARD_TABLES:
        assert_same_rows(store.read(table), expected[table.name])


def simulate_daily_runs(data_dir, start_date):
    tables = read_board_tables(data_dir)
    captures = brute_force.distinct_captures(data_dir)
    report = []
    for offset in range((RUN_DATE - start_date).days + 1):
        day = start_date + timedelta(days=offset)
        daily_captures = [
            capture
            for capture in captures
            if min(max(capture["downloaddate"], start_date), RUN_DATE) == day
        ]
        tables, daily_report = brute_force.simulate_board_daily_run(
            tables, daily_captures, day
        )
        report += [row | {"run_date": day} for row in daily_report]
    return tables, report


def test_classifieds_run_report_matches_reference(spark, data_dir):
    expected = []
    for table in schemas.CLASSIFIED_TABLES:
        n_before, expected_rows = len(
            read_rows(data_dir, table.name)
        ), compute_expected_rows(data_dir, table)
        row_counts = {
            "rows_before": n_before,
            "rows_added": len(expected_rows) - n_before,
            "rows_after": len(expected_rows),
        }
        latest_date = max(
            (row[table.date_column] for row in expected_rows), default=None
        )
        expected.append(
            {"table_name": table.name, **row_counts, "latest_date": latest_date}
        )
    assert_same_rows(runs.classifieds_daily_run(spark, data_dir), expected)


def test_classifieds_run_recovers_from_crash_and_is_idempotent(
    spark, awkward_dir, folders
):
    store_dir, _, output_dir = folders
    with stopped_before_record("_commits"):
        run_classifieds_day(spark, RUN_DATE, *folders)
    for table in schemas.CLASSIFIED_TABLES:
        assert_same_rows(
            Store(spark, store_dir).read(table), read_rows(awkward_dir, table.name)
        )

    assert all(
        row.rows_added > 0
        for row in run_classifieds_day(spark, RUN_DATE, *folders).collect()
    )
    assert all(
        row.rows_added == 0
        for row in run_classifieds_day(spark, RUN_DATE, *folders).collect()
    )
    for table in schemas.CLASSIFIED_TABLES:
        assert_same_rows(
            Store(spark, store_dir).read(table),
            compute_expected_rows(awkward_dir, table),
        )

    def read_output(name):
        return VersionedOutput(
            spark, f"{output_dir}/classifieds/{RUN_DATE}/{name}"
        ).read_table()

    for name in (
        "recent_subregions",
        "changed_segments",
        "adverts_due",
        "distinct_counts",
        "segment_growth",
    ):
        assert not read_output(name).isEmpty()
    reasons = {row.reason for row in read_output("rejects").collect()}
    assert reasons >= {
        "unknown_kind",
        "missing_key",
        "failed",
        "no_content",
        "null_postdate",
        "null_region",
    }


def test_board_run_report_matches_reference(spark, data_dir):
    _, expected = brute_force.simulate_board_daily_run(
        read_board_tables(data_dir), brute_force.distinct_captures(data_dir), RUN_DATE
    )
    assert_same_rows(runs.board_daily_run(spark, data_dir), expected)


def test_board_run_crash_after_export_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, folders
):
    store_dir, _, output_dir = folders
    captures = brute_force.distinct_captures(awkward_dir)
    tables, report = brute_force.simulate_board_daily_run(
        read_board_tables(awkward_dir), captures, RUN_DATE
    )
    with stopped_before_record("_commits"):
        run_board_day(spark, RUN_DATE, *folders)
    assert_board_tables(spark, store_dir, read_board_tables(awkward_dir))

    for _ in range(2):
        assert_same_rows(run_board_day(spark, RUN_DATE, *folders), report)
        assert_board_tables(spark, store_dir, tables)
    schema = with_joined_lists(
        Store(spark, store_dir).read(schemas.BOARD_ARCHIVE)
    ).schema
    assert (
        retirement.archive_export(spark, RUN_DATE, output_dir).read_csv(schema).count()
        == report[-1]["rows_removed"]
    )


def test_backfill_matches_sequential_daily_runs(spark, sample_dir):
    _, report = simulate_daily_runs(sample_dir, date(2017, 12, 29))
    expected = [
        {name: value for name, value in row.items() if name != "rows_before"}
        for row in report
    ]
    assert_same_rows(runs.board_backfill(spark, sample_dir), expected)


def test_backfill_resumes_from_first_uncommitted_day(spark, awkward_dir, folders):
    start_date = date(2017, 12, 30)
    with stopped_before_record("_commits", skip=1):
        backfill_board(spark, start_date, RUN_DATE, *folders)
    tables, report = simulate_daily_runs(awkward_dir, start_date)
    assert_same_rows(backfill_board(spark, start_date, RUN_DATE, *folders), report)
    assert_board_tables(spark, folders[0], tables)


def test_new_adverts_are_merged_and_counted_per_segment(spark, data_dir):
    n_stored = len(read_rows(data_dir, "classified_index"))
    merged = compute_expected_rows(data_dir, schemas.CLASSIFIED_INDEX)
    expected = [
        row | {"origin": "stored" if position < n_stored else "new"}
        for position, row in enumerate(merged)
    ]
    assert_same_rows(runs.append_new_adverts(spark, data_dir), expected)

    segment_columns = ("region", "subregion", "jobsector")
    segments = [tuple(row[name] for name in segment_columns) for row in merged]
    counts_before = Counter(segments[:n_stored])
    expected_growth = [
        dict(
            zip(segment_columns, segment),
            n_before=counts_before[segment],
            n_added=count - counts_before[segment],
            n_after=count,
        )
        for segment, count in Counter(segments).items()
    ]
    assert_same_rows(runs.segment_growth(spark, data_dir), expected_growth)


@pytest.mark.parametrize(
    ("run", "table"),
    [
        (run_classifieds_day, schemas.SECTOR_COUNTS),
        (run_board_day, schemas.BOARD_INDEX),
        (run_board_day, schemas.CAPTURES),
    ],
)
def test_run_rejects_input_with_missing_column(spark, tmp_path, run, table):
    folder = write_tables(tmp_path)
    pq.write_table(
        to_arrow_table(table, []).drop_columns(table.columns[1]),
        f"{folder}/{table.name}.parquet",
    )
    with pytest.raises(InvalidTable, match=table.columns[1]):
        run(spark, RUN_DATE, folder, f"{folder}/captures.parquet", f"{folder}/out")


def test_catch_up_archives_rows_without_losing_keys(spark, folders):
    def read_keys():
        store = Store(spark, folders[0])
        history_df = store.read(schemas.BOARD_SNAPSHOTS).union(
            store.read(schemas.BOARD_ARCHIVE)
        )
        return set(history_df.select(*schemas.BOARD_ARCHIVE.key).collect())

    keys_before = read_keys()
    with stopped_before_record("_commits"):
        retirement.run_catch_up(spark, RUN_DATE, folders[0])
    report_df = retirement.run_catch_up(spark, RUN_DATE, folders[0])
    assert {row.reason for row in report_df.collect()} == {"closed", "due", "overdue"}
    assert retirement.run_catch_up(spark, RUN_DATE, folders[0]).isEmpty()
    assert read_keys() == keys_before


def test_rollover_is_idempotent_and_runs_only_on_first_of_month(
    spark, awkward_dir, folders
):
    store_dir, _, output_dir = folders
    archive_df = Store(spark, store_dir).read(schemas.BOARD_ARCHIVE)
    retirement.run_rollover(spark, date(2017, 12, 31), store_dir, output_dir)
    assert not retirement.archive_export(spark, date(2017, 12, 31), output_dir).exists()
    assert_board_tables(spark, store_dir, read_board_tables(awkward_dir))

    for _ in range(2):
        retirement.run_rollover(spark, RUN_DATE, store_dir, output_dir)
    export = retirement.archive_export(spark, RUN_DATE, output_dir)
    assert "board_archive_01012018" in export.latest()
    assert (
        export.read_csv(with_joined_lists(archive_df).schema).count()
        == archive_df.count()
    )
    assert collect_rows(Store(spark, store_dir).read(schemas.BOARD_ARCHIVE)) == []


def test_incomplete_export_leaves_archive_unchanged(
    spark, awkward_dir, folders, monkeypatch
):
    store_dir, _, output_dir = folders
    monkeypatch.setattr(
        retirement, "write_csv", lambda df, path: write_csv(df.limit(3), path)
    )
    with pytest.raises(RowCountMismatch):
        retirement.run_rollover(spark, RUN_DATE, store_dir, output_dir)
    assert not retirement.archive_export(spark, RUN_DATE, output_dir).exists()
    assert_board_tables(spark, store_dir, read_board_tables(awkward_dir))


def read_exported_keys(spark, store_dir, output_dir):
    schema = with_joined_lists(
        Store(spark, store_dir).read(schemas.BOARD_ARCHIVE)
    ).schema
    export_df = retirement.archive_export(spark, RUN_DATE, output_dir).read_csv(schema)
    return sorted(export_df.select(*schemas.BOARD_ARCHIVE.key).collect())


def test_rollover_after_store_setup_preserves_export(spark, folders):
    store_dir, _, output_dir = folders
    retirement.run_rollover(spark, RUN_DATE, store_dir, output_dir)
    keys = read_exported_keys(spark, store_dir, output_dir)
    set_up_store(spark, store_dir)
    retirement.run_rollover(spark, RUN_DATE, store_dir, output_dir)
    assert keys and read_exported_keys(spark, store_dir, output_dir) == keys


def test_daily_run_appends_to_existing_rollover_export(spark, folders):
    store_dir, _, output_dir = folders
    retirement.run_rollover(spark, RUN_DATE, store_dir, output_dir)
    keys = read_exported_keys(spark, store_dir, output_dir)
    archive_stats = (
        run_board_day(spark, RUN_DATE, *folders)
        .filter("table_name = 'board_archive'")
        .first()
    )
    assert (
        archive_stats.rows_removed == archive_stats.rows_added > 0
        and archive_stats.rows_after == 0
    )
    all_keys = read_exported_keys(spark, store_dir, output_dir)
    assert set(keys) < set(all_keys) and len(set(all_keys)) == len(all_keys)


@pytest.fixture
def parsed(monkeypatch):
    """Record the set of capture IDs that each load passes to the parser."""
    ids_per_load, read_pages = [], loading.read_pages

    def read_pages_spy(captures_df, *kinds):
        ids_per_load.append(
            {row.capture_id for row in captures_df.select("capture_id").collect()}
        )
        return read_pages(captures_df, *kinds)

    monkeypatch.setattr(loading, "read_pages", read_pages_spy)
    return ids_per_load


def test_next_day_run_does_not_reparse_pages_or_reload_exported_rows(
    spark, folders, parsed
):
    store_dir, _, output_dir = folders
    with stopped_before_record("_commits"):
        run_day(spark, RUN_DATE, *folders)
    first_report = run_day(spark, RUN_DATE, *folders).collect()
    second_report = run_day(spark, RUN_DATE + timedelta(days=1), *folders).collect()
    assert [len(ids) for ids in parsed] == [500, 500, 500, 500, 0, 0]
    assert {row.new_captures for row in first_report} == {500} and {
        row.new_captures for row in second_report
    } == {0}
    archived_keys = (
        Store(spark, store_dir)
        .read(schemas.BOARD_ARCHIVE)
        .select(*schemas.BOARD_ARCHIVE.key)
        .collect()
    )
    assert not set(archived_keys) & set(
        read_exported_keys(spark, store_dir, output_dir)
    )
    assert run_day(spark, RUN_DATE, *folders).collect() == first_report


def test_resumed_backfill_loads_late_arriving_captures(
    spark, awkward_dir, folders, tmp_path, parsed
):
    captures = read_rows(awkward_dir, "captures")
    captures_dir = f"{tmp_path}/inbox"
    write_parquet_file(
        f"{captures_dir}/0.parquet",
        schemas.CAPTURES,
        [row for row in captures if row["capture_id"] < 250],
    )
    args = (spark, date(2017, 12, 31), RUN_DATE, folders[0], captures_dir, folders[2])
    with stopped_before_record("_commits", skip=1):
        backfill_board(*args)
    write_parquet_file(
        f"{captures_dir}/1.parquet",
        schemas.CAPTURES,
        [row for row in captures if row["capture_id"] >= 250],
    )
    backfill_board(*args)
    committed_ids, _, resumed_ids = parsed
    assert committed_ids and sorted([*committed_ids, *resumed_ids]) == list(range(500))


def test_skewed_captures_are_evenly_partitioned_before_parsing(
    spark, empty_dir, tmp_path, monkeypatch
):
    partition_sizes = []
    read_pages = loading.read_pages
    parallelism = spark.sparkContext.defaultParallelism

    def read_pages_spy(captures_df, *kinds):
        partition_sizes.extend(
            row["count"]
            for row in captures_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return read_pages(captures_df, *kinds)

    monkeypatch.setattr(loading, "read_pages", read_pages_spy)
    for file_index, ids in enumerate([[0], [1], [2], range(3, 3 + 100 * parallelism)]):
        captures = [
            pages.capture(capture_id, "board_listing", None) for capture_id in ids
        ]
        write_parquet_file(
            f"{tmp_path}/inbox/{file_index}.parquet", schemas.CAPTURES, captures
        )
    new_captures_df = spark.read.parquet(f"{tmp_path}/inbox").filter("capture_id > 2")
    rejects_df = loading.load_captures(
        Store(spark, empty_dir).clone(f"{tmp_path}/store"),
        new_captures_df,
        [loading.BOARD_INDEX_FEED],
    )
    assert (
        partition_sizes == [100] * parallelism
        and rejects_df.count() == 100 * parallelism
    )


def test_sites_load_concurrently_and_reject_unknown_capture_once(
    spark, tmp_path, monkeypatch
):
    barrier = Barrier(2, timeout=60)
    load_captures = loading.load_captures

    def load_after_barrier(*args):
        barrier.wait()
        return load_captures(*args)

    monkeypatch.setattr(loading, "load_captures", load_after_barrier)
    store_dir = write_tables(
        tmp_path / "store", captures=[pages.capture(1, "help", None)] * 2
    )
    run_day(
        spark, RUN_DATE, store_dir, f"{store_dir}/captures.parquet", f"{tmp_path}/out"
    )
    rejects = [
        VersionedOutput(spark, f"{tmp_path}/out/{site}/{RUN_DATE}/rejects")
        for site in ("classifieds", "board")
    ]
    assert [output.read_table().collect() for output in rejects] == [
        [(1, "help", "unknown_kind", None)],
        [],
    ]
