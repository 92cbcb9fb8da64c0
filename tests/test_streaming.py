"""Tests that streaming results match batch results regardless of input file boundaries and restarts."""

import os
import random
import shutil
from itertools import batched
from unittest import mock

import pytest

from jobpanel import schemas
from jobpanel.plans.administration import compact_store
from jobpanel.queries import streams
from jobpanel.queries.sql import duckdb_statements
from jobpanel.sources.outputs import VersionedOutput
from jobpanel.sources.store import Store
from jobpanel.streaming import ingest, monitors
from jobpanel.streaming.streams import TriggerConfig
from jobpanel.streaming.upserts import UpsertTable
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.stops import SimulatedCrash, stopped_before_record
from tests.support.tables import create_df, read_rows, run_duckdb, write_parquet_file

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def write_in_three_batches(folder, table, rows):
    """Write the rows as three Parquet files, yielding after each. The last file's mtime is backdated by years."""
    for batch_id, (batch, mtime) in enumerate(
        zip(batched(rows, len(rows) // 3 + 1), [1.5e9, 1.5e9 + 1, 1e9])
    ):
        write_parquet_file(f"{folder}/{batch_id}.parquet", table, batch)
        os.utime(f"{folder}/{batch_id}.parquet", (mtime, mtime))
        yield


def compute_expected_new_rows(data_dir, table):
    existing_rows = read_rows(data_dir, table.name)
    return brute_force.simulate_load(
        table, existing_rows, brute_force.distinct_captures(data_dir)
    )[len(existing_rows) :]


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (streams.stream_classified_ingest, schemas.CLASSIFIED_SNAPSHOTS),
        (streams.stream_board_ingest, schemas.BOARD_SNAPSHOTS),
    ],
)
def test_streaming_ingest_matches_row_by_row_load(spark, data_dir, query, table):
    assert_same_rows(query(spark, data_dir), compute_expected_new_rows(data_dir, table))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (ingest.ingest_classified_adverts, schemas.CLASSIFIED_SNAPSHOTS),
        (ingest.ingest_board_adverts, schemas.BOARD_SNAPSHOTS),
    ],
)
def test_ingest_resumes_after_crash_and_skips_processed_files(
    spark, awkward_dir, tmp_path, job, table
):
    store_before = Store(spark, awkward_dir).clone(f"{tmp_path}/store")
    input_dir = f"{tmp_path}/inbox"
    captures = sorted(
        read_rows(awkward_dir, "captures"), key=lambda capture: capture["capture_id"]
    )
    batch_writer = write_in_three_batches(
        input_dir, schemas.CAPTURES, captures + captures[100:200]
    )
    next(batch_writer), next(batch_writer)
    with stopped_before_record("_commits", skip=1):
        job(spark, store_before.root, input_dir, ONE_FILE_PER_BATCH)

    # Corrupt the processed file so that reading it again would fail.
    with open(f"{input_dir}/0.parquet", "wb") as processed_file:
        processed_file.write(b"not Parquet")
    next(batch_writer)
    job(spark, store_before.root, input_dir, ONE_FILE_PER_BATCH)

    store_after = Store(spark, store_before.root)
    assert_same_rows(
        store_after.read_added(table, since=store_before),
        compute_expected_new_rows(awkward_dir, table),
    )
    rejected_rows = store_after.read(schemas.REJECTED_CAPTURES).collect()
    assert {row.reason for row in rejected_rows} == {"missing_key", "null_postdate"}
    assert len(rejected_rows) == len({row.capture_id for row in rejected_rows})


def track_fetch_health(spark, data_dir, *arguments):
    return monitors.track_fetch_health(
        spark, f"{data_dir}/captures.parquet", *arguments
    )


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (
            monitors.track_sector_demand,
            schemas.CLASSIFIED_SNAPSHOTS,
            "stream_sector_demand",
        ),
        (
            monitors.track_advert_state,
            schemas.CLASSIFIED_SNAPSHOTS,
            "stream_advert_state",
        ),
        (track_fetch_health, schemas.CAPTURES, "stream_fetch_health"),
    ],
)
def test_monitor_counts_late_rows_exactly_once_across_restart(
    spark, awkward_dir, tmp_path, job, table, statement
):
    rows = read_rows(awkward_dir, table.name)
    random.Random(5).shuffle(rows)
    shutil.copy(f"{awkward_dir}/classified_index.parquet", tmp_path)
    arguments = (spark, str(tmp_path), f"{tmp_path}/results", ONE_FILE_PER_BATCH)
    batch_writer = write_in_three_batches(
        f"{tmp_path}/{table.name}.parquet", table, rows
    )
    next(batch_writer), next(batch_writer)
    with stopped_before_record("results", skip=1):
        job(*arguments)
    next(batch_writer)
    assert_same_rows(
        job(*arguments),
        run_duckdb(awkward_dir, duckdb_statements()[statement]).to_pylist(),
    )


def test_monitor_handles_appends_uncommitted_writes_and_compaction(
    spark, awkward_dir, tmp_path
):
    table = schemas.CLASSIFIED_SNAPSHOTS
    output_dir = f"{tmp_path}/results"
    rows = read_rows(awkward_dir, table.name)
    store = Store(spark, f"{tmp_path}/store")
    expected = run_duckdb(
        awkward_dir, duckdb_statements()["stream_advert_state"]
    ).to_pylist()
    store.replace(table, create_df(spark, table, rows[:-1]))
    store.commit()
    monitors.track_advert_state(spark, store.root, output_dir)

    Store(spark, store.root).append(table, create_df(spark, table, rows))
    store.append(table, create_df(spark, table, rows[-1:]))
    store.commit()
    assert_same_rows(
        monitors.track_advert_state(spark, store.root, output_dir), expected
    )
    assert (
        VersionedOutput(spark, f"{output_dir}/advert_state").read_table().count() == 1
    )

    compact_store(spark, store.root, max_folders=1)
    assert_same_rows(
        monitors.track_advert_state(spark, store.root, output_dir), expected
    )


@pytest.mark.parametrize("name", ["sector_demand", "advert_state"])
def test_running_monitor_processes_new_commits(spark, awkward_dir, tmp_path, name):
    table = schemas.CLASSIFIED_SNAPSHOTS
    job = getattr(monitors, f"track_{name}")
    rows = read_rows(awkward_dir, table.name)
    store = Store(spark, awkward_dir).clone(f"{tmp_path}/store")
    store.replace(table, create_df(spark, table, rows[:100]))
    store.commit()

    def append_remaining_rows_or_crash(seconds):
        assert seconds == 90
        if len(store.folders(table)) > 1:
            raise SimulatedCrash
        store.append(table, create_df(spark, table, rows[100:]))
        store.commit()

    with mock.patch(
        "jobpanel.streaming.streams.sleep", append_remaining_rows_or_crash
    ), pytest.raises(SimulatedCrash):
        job(spark, store.root, f"{tmp_path}/out", TriggerConfig(interval="90 seconds"))
    versions = list(VersionedOutput(spark, f"{tmp_path}/out/{name}").editions())
    expected = run_duckdb(
        awkward_dir, duckdb_statements()[f"stream_{name}"]
    ).to_pylist()
    assert_same_rows(job(spark, store.root, f"{tmp_path}/out"), expected)
    assert (
        len(versions) == 2
        and list(VersionedOutput(spark, f"{tmp_path}/out/{name}").editions())
        == versions
    )


def test_batch_published_before_crash_is_not_reapplied(spark, awkward_dir, tmp_path):
    add_batch = monitors._add_to_sector_demand

    def add_batch_then_crash(*arguments):
        add_batch(*arguments)
        raise SimulatedCrash("stopped on purpose")

    with mock.patch.object(
        monitors, "_add_to_sector_demand", add_batch_then_crash
    ), pytest.raises(Exception, match="purpose"):
        monitors.track_sector_demand(spark, awkward_dir, str(tmp_path))
    expected = run_duckdb(
        awkward_dir, duckdb_statements()["stream_sector_demand"]
    ).to_pylist()
    assert_same_rows(
        monitors.track_sector_demand(spark, awkward_dir, str(tmp_path)), expected
    )


def test_monitor_returns_no_rows_for_empty_source(spark, tmp_path):
    for name in ("captures", "classified_snapshots"):
        (tmp_path / f"{name}.parquet").mkdir()
    assert track_fetch_health(spark, str(tmp_path), f"{tmp_path}/results").isEmpty()
    assert monitors.track_advert_state(
        spark, str(tmp_path), f"{tmp_path}/results"
    ).isEmpty()


def test_upserts_keep_latest_row_per_key_across_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), key=["text"], max_layers=2)
    expected = {}
    for version, keys in enumerate(["abc", "b", "cd", "a", "e"]):
        updates = dict.fromkeys(keys, str(version))
        rows = [{"text": key, "text_en": value} for key, value in updates.items()]
        table.upsert(create_df(spark, schemas.TRANSLATIONS, rows))
        expected |= updates
        assert sorted(table.read().collect()) == sorted(expected.items())
