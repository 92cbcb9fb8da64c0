"""Tests for store reads and writes, setup and schema migrations."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from jobpanel import schemas
from jobpanel.errors import ConcurrentWrite, InvalidTable
from jobpanel.operators.upkeep import map_columns_by_name
from jobpanel.plans.administration import (
    compact_store,
    migrate_by_name,
    migrate_by_position,
    set_up_store,
)
from jobpanel.queries.store import RENAMED_BOARD_INDEX
from jobpanel.schemas import BOARD_INDEX, CLASSIFIED_INDEX
from jobpanel.sources.outputs import VersionedOutput
from jobpanel.sources.store import Store
from tests.support.compare import assert_same_rows
from tests.support.stops import stopped_before_record
from tests.support.tables import create_df, read_rows, write_tables

DAY = date(2017, 12, 1)


def make_index_df(spark, *advert_ids):
    return create_df(
        spark,
        CLASSIFIED_INDEX,
        [{"uniqueadid": advert_id, "postdate": DAY} for advert_id in advert_ids],
    )


def ids(df):
    return sorted(row.uniqueadid for row in df.collect())


@pytest.fixture
def store(spark, empty_dir, tmp_path):
    return Store(spark, empty_dir).clone(f"{tmp_path}/a store")


def test_date_filters_apply_to_plain_tables_and_partitioned_and_unpartitioned_batches(
    spark, tmp_path
):
    days = [date(2017, 9, 30), date(2017, 10, 1), DAY]
    plain, partitioned, unpartitioned = (
        [{"uniqueadid": n, "postdate": day} for n, day in enumerate(days, start)]
        for start in (0, 3, 6)
    )
    store = Store(spark, write_tables(tmp_path, classified_index=plain))
    store.append(CLASSIFIED_INDEX, create_df(spark, CLASSIFIED_INDEX, partitioned))
    store.append(CLASSIFIED_INDEX, make_index_df(spark))
    store.append(
        replace(CLASSIFIED_INDEX, day_folders=False),
        create_df(spark, CLASSIFIED_INDEX, unpartitioned),
    )
    assert ids(store.read_days(CLASSIFIED_INDEX, [days[0], DAY, date(2030, 1, 1)])) == [
        0,
        2,
        3,
        5,
        6,
        8,
    ]
    assert ids(store.read_from_day(CLASSIFIED_INDEX, days[1])) == [1, 2, 4, 5, 7, 8]
    assert ids(store.read_days(CLASSIFIED_INDEX, [])) == []


def test_changes_are_visible_to_other_readers_only_after_commit(spark, store):
    store.append(CLASSIFIED_INDEX, make_index_df(spark, 1))
    snapshot = store.snapshot()
    store.append(CLASSIFIED_INDEX, make_index_df(spark))
    store.append(CLASSIFIED_INDEX, make_index_df(spark, 2))
    assert ids(Store(spark, store.root).read(CLASSIFIED_INDEX)) == []
    store.commit()
    assert ids(Store(spark, store.root).read(CLASSIFIED_INDEX)) == [1, 2]
    assert ids(snapshot.read(CLASSIFIED_INDEX)) == [1]
    assert ids(store.read_added(CLASSIFIED_INDEX, since=snapshot)) == [2]


def test_writes_to_clone_leave_source_files_unchanged(spark, store, tmp_path):
    store.append(CLASSIFIED_INDEX, make_index_df(spark, 1, 2))
    store.commit()
    source_files = set(Path(tmp_path, "a store").rglob("*"))
    clone = store.clone(f"{tmp_path}/clone")
    clone.append(CLASSIFIED_INDEX, make_index_df(spark, 3))
    clone.replace(
        CLASSIFIED_INDEX, clone.read(CLASSIFIED_INDEX).filter("uniqueadid > 1")
    )
    clone.commit()
    assert ids(Store(spark, clone.root).read(CLASSIFIED_INDEX)) == [2, 3]
    assert set(Path(tmp_path, "a store").rglob("*")) == source_files


def test_copied_store_reads_its_own_files(spark, store, tmp_path):
    store.replace(CLASSIFIED_INDEX, make_index_df(spark, 1))
    store.commit()
    shutil.copytree(tmp_path / "a store", tmp_path / "backup")
    (file,) = Store(spark, f"{tmp_path}/backup").read(CLASSIFIED_INDEX).inputFiles()
    assert "/backup/" in file


def test_compaction_merges_folders_and_preserves_rows(spark, store):
    for advert_id in range(3):
        store.append(CLASSIFIED_INDEX, make_index_df(spark, advert_id))
    store.commit()
    compact_store(spark, store.root, max_folders=2)
    compacted = Store(spark, store.root)
    assert (
        len(compacted.folders(CLASSIFIED_INDEX)),
        ids(compacted.read(CLASSIFIED_INDEX)),
    ) == (1, [0, 1, 2])


def test_second_concurrent_commit_is_rejected(spark, store):
    concurrent_writer = Store(spark, store.root)
    store.append(CLASSIFIED_INDEX, make_index_df(spark, 1))
    concurrent_writer.append(CLASSIFIED_INDEX, make_index_df(spark, 2))
    store.commit()
    with pytest.raises(ConcurrentWrite):
        concurrent_writer.commit()
    assert ids(Store(spark, store.root).read(CLASSIFIED_INDEX)) == [1]


def test_append_rejects_schema_mismatch(spark, store):
    with pytest.raises(InvalidTable, match="uniqueid must be bigint but is missing"):
        store.append(BOARD_INDEX, make_index_df(spark, 1))


def test_interrupted_output_write_preserves_previous_version(spark, tmp_path):
    output = VersionedOutput(spark, f"{tmp_path}/report")
    with pytest.raises(FileNotFoundError):
        output.read_table()
    output.write_table(make_index_df(spark, 1))
    with stopped_before_record("report"):
        output.write_table(make_index_df(spark, 2))
    assert ids(output.read_table()) == [1]
    output.write_table(make_index_df(spark, 3), csv=True)
    assert (
        ids(output.read_table()) == ids(output.read_csv(CLASSIFIED_INDEX.schema)) == [3]
    )


def test_setup_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        set_up_store(spark, str(tmp_path), awkward_dir)
    store = Store(spark, str(tmp_path))
    for table in schemas.STORED_TABLES:
        assert_same_rows(store.read(table), read_rows(awkward_dir, table.name))


def test_setup_without_source_creates_empty_tables_and_seeds_word_lists(
    spark, tmp_path
):
    assert [row.n_rows for row in set_up_store(spark, str(tmp_path)).collect()] == [
        0
    ] * 7
    kinds = {
        row.kind
        for row in Store(spark, str(tmp_path)).read(schemas.WORD_LISTS).collect()
    }
    assert kinds == {"stop", "skill", "pos"}


@pytest.mark.parametrize(
    ("rows", "fault"),
    [
        ([{"uniqueid": 1}], "null_postdate"),
        ([{"uniqueid": 1, "postdate": DAY}] * 2, "repeated_key"),
    ],
)
def test_setup_rejects_invalid_keys_and_creates_no_table(spark, tmp_path, rows, fault):
    with pytest.raises(InvalidTable, match=fault):
        set_up_store(
            spark,
            f"{tmp_path}/store",
            write_tables(tmp_path / "source", board_index=rows),
        )
    assert not Store(spark, f"{tmp_path}/store").has(CLASSIFIED_INDEX)


def test_migrate_by_position_round_trip_restores_table(spark, awkward_dir, tmp_path):
    root = Store(spark, awkward_dir).clone(str(tmp_path)).root
    original = read_rows(awkward_dir, "board_index")
    with stopped_before_record("_commits"):
        migrate_by_position(spark, root, BOARD_INDEX, RENAMED_BOARD_INDEX)
    assert_same_rows(Store(spark, root).read(BOARD_INDEX), original)
    assert migrate_by_position(spark, root, BOARD_INDEX, RENAMED_BOARD_INDEX) == len(
        original
    )
    migrate_by_position(spark, root, RENAMED_BOARD_INDEX, BOARD_INDEX)
    assert_same_rows(Store(spark, root).read(BOARD_INDEX), original)


def test_rerunning_migration_raises_instead_of_nulling_columns(
    spark, awkward_dir, tmp_path
):
    root = Store(spark, awkward_dir).clone(str(tmp_path)).root
    migrate_by_position(spark, root, BOARD_INDEX, RENAMED_BOARD_INDEX)
    with pytest.raises(InvalidTable, match="uniqueid"):
        migrate_by_position(spark, root, BOARD_INDEX, RENAMED_BOARD_INDEX)


def test_migrations_reject_unknown_columns_and_column_count_mismatch(spark, store):
    with pytest.raises(InvalidTable, match="advert_id, urls"):
        migrate_by_name(
            spark, store.root, BOARD_INDEX, RENAMED_BOARD_INDEX, ["advert_id", "urls"]
        )
    with pytest.raises(InvalidTable, match="4 columns"):
        migrate_by_position(
            spark,
            store.root,
            BOARD_INDEX,
            replace(BOARD_INDEX, schema=CLASSIFIED_INDEX.schema),
        )


def test_map_columns_by_name_ignores_order_and_nulls_unmapped_columns(spark):
    df = create_df(
        spark,
        BOARD_INDEX,
        [{"uniqueid": 1, "urls": "u", "urlpostdatetime": "t", "postdate": DAY}],
    )
    mapped_df = map_columns_by_name(
        df.select(*reversed(df.columns)),
        BOARD_INDEX.schema,
        ["postdate", "uniqueid", "urls"],
    )
    assert mapped_df.collect() == [(1, "u", None, DAY)]
