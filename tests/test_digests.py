"""Check classifieds digests against a full recompute, and that daily runs do not scan historical data."""

import random
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from jobpanel import schemas
from jobpanel.plans import digests
from jobpanel.plans.administration import compact_store, set_up_store
from jobpanel.plans.classifieds_run import run_classifieds_day
from jobpanel.queries.sql import duckdb_statements
from jobpanel.schemas import (
    ADVERT_DIGEST,
    CLASSIFIED_INDEX,
    CLASSIFIED_SNAPSHOTS,
    CLASSIFIED_TABLES,
    SEGMENT_DIGEST,
)
from jobpanel.sources.outputs import VersionedOutput
from jobpanel.sources.store import Store
from tests.support import brute_force, pages
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plans import count_listed_files
from tests.support.stops import stopped_before_record
from tests.support.tables import (
    create_df,
    read_rows,
    run_duckdb,
    corrupt_files,
    write_parquet_file,
    write_tables,
)

RUN_DATE = date(2018, 1, 1)
DAY_BEFORE = RUN_DATE - timedelta(days=1)
STATEMENTS = duckdb_statements()


def run_reference_query(data_dir, name):
    return run_duckdb(data_dir, STATEMENTS[name]).to_pylist()


def assert_digests_match(store, data_dir):
    """Assert that the store's digests match a full SQL recompute over the tables in ``data_dir``."""
    adverts = run_reference_query(data_dir, "advert_digest")
    assert_same_rows(
        digests.read_adverts(store)
        .withColumn("n_segments", F.size("segments"))
        .drop("segments"),
        adverts,
    )
    assert_same_rows(
        store.read(SEGMENT_DIGEST), run_reference_query(data_dir, "segment_digest")
    )
    n_observed = sum(advert["last_seen"] is not None for advert in adverts)
    assert digests.advert_totals(store)[:3] == (
        store.read(ADVERT_DIGEST).count(),
        len(adverts),
        n_observed,
    )
    for table, totals in digests.table_totals(store).items():
        days = [row[table.date_column] for row in read_rows(data_dir, table.name)]
        assert totals == (len(days), max(days, default=None))


def test_digests_match_full_recompute_after_out_of_order_loads(
    spark, awkward_dir, empty_dir, tmp_path
):
    store = Store(spark, empty_dir).clone(str(tmp_path))
    n_batches = 4
    row_counts = []
    tables = {table: read_rows(awkward_dir, table.name) for table in CLASSIFIED_TABLES}
    for batch in range(n_batches):
        for table, rows in tables.items():
            store.append(
                table,
                create_df(
                    spark,
                    table,
                    random.Random(1).sample(rows, len(rows))[batch::n_batches],
                ),
            )
        digests.update_digests(store)
        row_counts.append(digests.advert_totals(store).n_rows)
    store.commit()
    assert_digests_match(Store(spark, store.root), awkward_dir)
    assert row_counts != sorted(row_counts), "outdated rows were never merged away"


def test_late_listing_updates_only_its_advert_and_inherits_history(
    spark, awkward_dir, tmp_path
):
    store = Store(spark, awkward_dir).clone(str(tmp_path))
    digests.update_digests(store)
    before = store.snapshot()
    advert = digests.read_adverts(store).filter("closed").first()
    relisted = {
        "uniqueadid": advert.uniqueadid,
        "postdate": date(2018, 2, 1),
        "region": "Newland",
    }
    store.append(CLASSIFIED_INDEX, create_df(spark, CLASSIFIED_INDEX, [relisted]))
    digests.update_digests(store)
    (added_row,) = store.read_added(ADVERT_DIGEST, since=before).collect()
    assert (
        added_row[:-1] == advert[:-1]
        and len(added_row.segments) == len(advert.segments) + 1
    )
    segment = store.read(SEGMENT_DIGEST).filter("region = 'Newland'").first()
    assert (segment.n_adverts, segment.last_seen) == (1, advert.last_seen)


def test_digests_are_rebuilt_after_table_overwrite(spark, awkward_dir, tmp_path):
    root = Store(spark, awkward_dir).clone(f"{tmp_path}/store").root
    digests.refresh_digests(spark, root)
    tables = {
        table.name: read_rows(awkward_dir, table.name) for table in CLASSIFIED_TABLES
    }
    tables["classified_snapshots"] = tables["classified_snapshots"][:20]
    store = Store(spark, root)
    store.replace(
        CLASSIFIED_SNAPSHOTS,
        create_df(spark, CLASSIFIED_SNAPSHOTS, tables["classified_snapshots"]),
    )
    store.commit()
    digests.refresh_digests(spark, root)
    assert_digests_match(Store(spark, root), write_tables(tmp_path / "fewer", **tables))


def test_compaction_preserves_digests(spark, awkward_dir, tmp_path):
    snapshots = read_rows(awkward_dir, "classified_snapshots")
    store = Store(spark, awkward_dir).clone(str(tmp_path))
    store.replace(
        CLASSIFIED_SNAPSHOTS, create_df(spark, CLASSIFIED_SNAPSHOTS, snapshots[:100])
    )
    digests.update_digests(store)
    store.append(
        CLASSIFIED_SNAPSHOTS, create_df(spark, CLASSIFIED_SNAPSHOTS, snapshots[100:])
    )
    store.commit()
    compact_store(spark, store.root, max_folders=1)
    corrupt_files(Path(tmp_path, "classified_snapshots").rglob("part-*"))
    digests.refresh_digests(spark, store.root)
    assert_digests_match(Store(spark, store.root), awkward_dir)


def read_run_output(spark, folder, name):
    return VersionedOutput(
        spark, f"{folder}/out/classifieds/{RUN_DATE}/{name}"
    ).read_table()


def test_incremental_run_matches_full_recompute_without_reading_old_snapshots(
    spark, sample_dir, tmp_path
):
    run_dirs = f"{tmp_path}/store", f"{tmp_path}/in", f"{tmp_path}/out"
    distinct = brute_force.distinct_captures(sample_dir)
    today_ids = {
        capture["capture_id"]
        for capture in distinct
        if capture["downloaddate"] == RUN_DATE
    }
    captures = read_rows(sample_dir, "captures")
    earlier = [row for row in captures if row["capture_id"] not in today_ids]
    later = [
        row | {"capture_id": row["capture_id"] + 2**40}
        for row in captures
        if row["capture_id"] in today_ids
    ]
    set_up_store(spark, run_dirs[0], sample_dir, side_tables=())
    write_parquet_file(f"{tmp_path}/in/0.parquet", schemas.CAPTURES, earlier)
    run_classifieds_day(spark, DAY_BEFORE, *run_dirs)

    corrupt_files(Path(tmp_path, "store/classified_snapshots").rglob("part-*"))
    corrupt_files(
        Path(tmp_path, "store").glob("*_counts/*/downloaddate=2017-12-1*/part-*")
    )
    write_parquet_file(f"{tmp_path}/in/1.parquet", schemas.CAPTURES, later)
    report = run_classifieds_day(spark, RUN_DATE, *run_dirs).collect()

    tables = {
        table.name: read_rows(sample_dir, table.name) for table in CLASSIFIED_TABLES
    }
    for is_today in (False, True):
        batch = [
            capture
            for capture in distinct
            if (capture["capture_id"] in today_ids) == is_today
        ]
        tables = {
            table.name: brute_force.simulate_load(table, tables[table.name], batch)
            for table in CLASSIFIED_TABLES
        }
    reference_dir = write_tables(tmp_path / "whole", **tables)
    assert all(
        row.rows_added > 0 and row.rows_after == len(tables[row.table_name])
        for row in report
    )
    assert_same_rows(
        read_run_output(spark, tmp_path, "adverts_due"),
        run_reference_query(reference_dir, "classified_revisits"),
    )
    assert_same_rows(
        read_run_output(spark, tmp_path, "distinct_counts"),
        run_reference_query(reference_dir, "distinct_census"),
    )
    query = "FROM ({changed_segments}) JOIN ({segment_high_water}) USING (region, subregion, sector)"
    changed = run_duckdb(reference_dir, query.format(**STATEMENTS))
    assert_same_rows(
        read_run_output(spark, tmp_path, "changed_segments"), changed.to_pylist()
    )


def test_daily_run_does_not_list_files_in_old_partitions(spark, empty_dir, tmp_path):
    store = Store(spark, empty_dir).clone(f"{tmp_path}/store")
    old_date = date(2016, 5, 5)
    n_files = 300
    advert = {"uniqueadid": 1, "region": "North", "subregion": "Port", "sector": "IT"}
    rows = [
        advert | {"downloaddate": day, "postdate": day}
        for day in (old_date, DAY_BEFORE)
    ]
    for table in CLASSIFIED_TABLES:
        store.replace(table, create_df(spark, table, rows))
    digests.update_digests(store)
    store.commit()
    for table in CLASSIFIED_TABLES:
        (partition_dir,) = Path(tmp_path, "store", table.name).glob(f"*/*={old_date}")
        for n in range(n_files):
            Path(partition_dir, f"part-{n}.parquet").write_text(
                "Made up for the test, and not Parquet."
            )

    html = pages.classified_listing([pages.classified_card(2, "25 Dec")])
    listing = pages.capture(
        0, "classified_listing", html, region="North", subregion="Port", sector="IT"
    )
    write_parquet_file(f"{tmp_path}/in/0.parquet", schemas.CAPTURES, [listing])
    listed_before = count_listed_files(spark)
    run_classifieds_day(
        spark, RUN_DATE, store.root, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    assert 0 < count_listed_files(spark) - listed_before < n_files
    assert [
        row.uniqueadid
        for row in read_run_output(spark, tmp_path, "adverts_due").collect()
    ] == [2]


@pytest.mark.parametrize(
    "stops", [False, True], ids=["unbroken", "stopped before each commit"]
)
def test_daily_growth_counts_each_run_exactly_once(spark, empty_dir, tmp_path, stops):
    root = Store(spark, empty_dir).clone(f"{tmp_path}/store").root

    def run_and_get_growth(run_date, capture_id, *advert_ids):
        html = pages.classified_listing(
            [pages.classified_card(advert_id, "5 Sep") for advert_id in advert_ids]
        )
        listing = pages.capture(
            capture_id,
            "classified_listing",
            html,
            region="North",
            subregion="Port",
            sector="IT",
        )
        write_parquet_file(
            f"{tmp_path}/in/{capture_id}.parquet", schemas.CAPTURES, [listing]
        )
        if stops and run_date == RUN_DATE and advert_ids:
            with stopped_before_record("_commits"):
                run_classifieds_day(
                    spark, run_date, root, f"{tmp_path}/in", f"{tmp_path}/out"
                )
        run_classifieds_day(spark, run_date, root, f"{tmp_path}/in", f"{tmp_path}/out")
        (row,) = collect_rows(
            VersionedOutput(
                spark, f"{tmp_path}/out/classifieds/{run_date}/segment_growth"
            ).read_table()
        )
        return row["n_before"], row["n_added"], row["n_after"]

    assert run_and_get_growth(DAY_BEFORE, 0, 1) == (0, 1, 1)
    assert run_and_get_growth(RUN_DATE, 1, 1, 2, 3) == (1, 2, 3)
    assert run_and_get_growth(RUN_DATE, 2) == (1, 2, 3)
    assert run_and_get_growth(RUN_DATE, 3, 3, 4) == (1, 3, 4)
