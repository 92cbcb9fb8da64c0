"""Tests for CSV imports and exports. The malformed records are synthetic."""

import csv
import io
import random
from collections import Counter
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from jobpanel import schemas
from jobpanel.errors import InvalidTable
from jobpanel.operators.word_lists import category_mappings
from jobpanel.plans import analyses, exports, imports
from jobpanel.queries.classifieds import classifieds_sector_summary, enrich_snapshots
from jobpanel.queries.files import csv_file_audit, export_ad_details
from jobpanel.sources.csv_files import (
    LINE_ORDER_COLUMNS,
    read_csv,
    write_csv,
    write_csv_task_by_task,
    write_wide_csv,
)
from jobpanel.sources.csv_imports import (
    BOARD_ARCHIVE_FILES,
    REGION_SNAPSHOT_FILES,
    CsvImport,
)
from jobpanel.sources.legacy import normalize_legacy_jobs
from jobpanel.sources.outputs import VersionedOutput
from jobpanel.sources.store import Store
from jobpanel.sources.word_lists import read_mapping_csv
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.stops import SimulatedCrash, stopped_before_record
from tests.support.tables import entries, create_df, read_rows, write_tables

DAY = date(2017, 8, 31)


def generate_random_texts(count):
    rng = random.Random(3)
    return [
        "".join(rng.choices("\",\\\r\n \t#'aق😀", k=rng.randint(1, 6)))
        for _ in range(count)
    ]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = generate_random_texts(6000)
    rows = [
        {"text": left, "text_en": right} for left, right in zip(texts, [None, *texts])
    ]
    write_csv(create_df(spark, schemas.TRANSLATIONS, rows), f"{tmp_path}/csv")
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/csv", schemas.TRANSLATIONS.schema), rows
    )

    stdlib_rows = []
    for path in Path(tmp_path, "csv").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            stdlib_rows += [
                {name: text or None for name, text in row.items()}
                for row in csv.DictReader(file)
            ]
    assert_same_rows(stdlib_rows, rows)


@pytest.mark.parametrize("n_rows", [0, 3000])
def test_wide_csv_round_trip_preserves_special_characters(spark, tmp_path, n_rows):
    texts = generate_random_texts(n_rows)
    rows = [
        {"text": left, "text_en": right} for left, right in zip(texts, [None, *texts])
    ]
    narrow_df = create_df(spark, schemas.TRANSLATIONS, rows).repartition(3)
    write_wide_csv(
        narrow_df, f"{tmp_path}/csv", narrow_df.columns, ["one", "two"], F.lit([1, 2])
    )
    wide_df = read_csv(
        spark, f"{tmp_path}/csv", "text STRING, text_en STRING, one INT, two INT"
    )
    assert_same_rows(wide_df, [row | {"one": 1, "two": 2} for row in rows])
    headers = {
        path.read_text().partition("\n")[0]
        for path in Path(tmp_path, "csv").glob("part-*")
    }
    assert headers == {"text,text_en,one,two"}


def test_raw_record_parsing_preserves_special_characters(spark):
    texts, records = generate_random_texts(6000), []
    for record_id, text in enumerate(texts):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(["08312017", text, text, "1", "Town", text, "2"])
        records.append(
            {
                "record_id": record_id,
                "kind": "region_snapshot",
                "record": buffer.getvalue()[:-1],
            }
        )
    df = CsvImport.of_records(
        create_df(spark, schemas.CSV_RECORDS, records), REGION_SNAPSHOT_FILES
    ).rows()
    assert [(row.region, row.freg, row.fsubreg) for row in sorted(df.collect())] == [
        (text,) * 3 for text in texts
    ]


@pytest.mark.parametrize(
    "layout",
    [REGION_SNAPSHOT_FILES, BOARD_ARCHIVE_FILES],
    ids=lambda layout: layout.kind,
)
def test_header_valid_and_quarantined_rows_reconcile_with_input(
    spark, awkward_dir, tmp_path, layout
):
    records = [
        row
        for row in read_rows(awkward_dir, "csv_records")
        if row["kind"] == layout.kind
    ]
    headers = [
        row for row in records if row["record"].startswith(f"{layout.first_heading},")
    ]
    valid = collect_rows(
        imports.import_records(spark, awkward_dir, layout, str(tmp_path))
    )
    quarantined = collect_rows(
        VersionedOutput(spark, f"{tmp_path}/quarantined_{layout.kind}").read_table()
    )
    assert sorted(row["record_id"] for row in headers + valid + quarantined) == [
        row["record_id"] for row in records
    ]
    assert {row["reason"] for row in quarantined} > {
        "wrong number of fields",
        "broken quoting",
    }
    assert {row["file_name"] for row in quarantined} == {f"{layout.kind}.csv"}

    audit_rows = csv_file_audit(spark, awkward_dir).collect()
    audit = {
        row.verdict: row.n_records for row in audit_rows if row.kind == layout.kind
    }
    assert audit == Counter(row["reason"] for row in quarantined) + Counter(
        valid=len(valid), header=len(headers)
    )


def test_region_count_files_are_read_directly(spark, tmp_path):
    lines = [
        "download_date,region,fregname,totalposts,subregion,fsubregname,subposts",
        '08312017,North,north,"1,200","Town, East",town,n/a',
        "8312017,North,north,1,Town,town,2",
        "08312017,North,north,1,Town,town",
        "08312017,North,north,1,Town,town,2,extra",
    ]
    Path(tmp_path, "regions.csv").write_bytes("\r\n".join(lines).encode())
    imported = CsvImport.of_files(spark, str(tmp_path), REGION_SNAPSHOT_FILES)
    assert imported.rows().drop(*LINE_ORDER_COLUMNS).collect() == [
        (DAY, "North", "north", "Town, East", "town", 1200, None)
    ]
    assert imported.rows().select("region").count() == 1
    assert sorted(imported.quarantined().select("reason", "file_name").collect()) == [
        ("unreadable downloaddate", "regions.csv"),
        *[("wrong number of fields", "regions.csv")] * 2,
    ]


def test_region_count_import_is_idempotent(spark, tmp_path):
    store_dir = write_tables(tmp_path / "store")
    Path(tmp_path, "a.csv").write_text(
        "08312017,North,north,9,Town,town,2\n08312017,North,north,9,Town,town,1\n"
    )
    Path(tmp_path, "b.csv").write_text(
        "08312017,North,north,9,Town,town,0\n08312017,North,north,9,Port,port,7\n"
    )
    for _ in range(2):
        imports.import_region_counts(
            spark, f"{tmp_path}/*.csv", store_dir, f"{tmp_path}/out"
        )
    counts = (
        Store(spark, store_dir)
        .read(schemas.REGION_COUNTS)
        .select("subregion", "subposts")
    )
    assert sorted(counts.collect()) == [("Port", 7), ("Town", 2)]


def test_archive_round_trip_preserves_array_columns(spark, tmp_path):
    row = {
        "uniqueid": 1,
        "postdate": DAY,
        "downloaddate": DAY,
        "company": ' "A",\nB\\',
        "roles": ["x", "", " y"],
    }
    archive = create_df(spark, schemas.BOARD_ARCHIVE, [row])
    write_csv(archive, f"{tmp_path}/csv")
    imported = CsvImport.of_files(spark, f"{tmp_path}/csv", BOARD_ARCHIVE_FILES)
    assert_same_rows(imported.rows().drop(*LINE_ORDER_COLUMNS), archive)


def test_mapping_file_keeps_last_value_for_duplicate_key(spark, tmp_path):
    Path(tmp_path, "roles.csv").write_text(
        'Coding,IT\n"Tax, Audit",Finance\nCoding,Engineering\nBlank,\n'
    )
    assert sorted(
        category_mappings(
            read_mapping_csv(spark, f"{tmp_path}/roles.csv", "role")
        ).collect()
    ) == [
        ("role", "Coding", "Engineering", 2, True),
        ("role", "Tax, Audit", "Finance", 1, False),
    ]


def test_imported_mapping_overrides_stored_mapping(spark, tmp_path):
    store_dir = write_tables(
        tmp_path / "store",
        word_lists=entries(("stop", "with", None), ("role", "Coding", "IT")),
    )
    Path(tmp_path, "roles.csv").write_text("Coding,Engineering\n")
    conflicts = imports.import_mapping(
        spark, "role", f"{tmp_path}/roles.csv", store_dir
    )
    assert conflicts.collect() == [("role", "Coding", "Engineering", 2, True)]


def test_legacy_csv_columns_are_resolved_by_header(spark, tmp_path):
    header = [
        "extra",
        *(
            name.replace("job_company_", "job-company-")
            for name in schemas.LEGACY_JOBS.columns[:0:-1]
        ),
    ]
    with Path(tmp_path, "old.csv").open("w", newline="") as file:
        writer = csv.DictWriter(file, header, restval="NA")
        writer.writeheader()
        writer.writerows(
            [
                {"job-company-name": "b'bob'", "job_roles": "['a, b', b\"c's\"]"},
                {"num_reviewed": "1,024"},
            ]
        )
    imports.import_legacy_jobs(spark, f"{tmp_path}/old.csv", f"{tmp_path}/store")
    legacy_jobs = Store(spark, f"{tmp_path}/store").read(schemas.LEGACY_JOBS)
    normalized_df = normalize_legacy_jobs(legacy_jobs, DAY).select(
        "row_id", "company", "roles", "num_seen"
    )
    assert sorted(normalized_df.collect()) == [
        (0, "bob", ["a, b", "c's"], None),
        (1, None, None, 1024),
    ]
    with pytest.raises(InvalidTable, match="gender"):
        normalize_legacy_jobs(legacy_jobs.drop("gender"), DAY)


def test_url_export_overwrites_only_selected_subregion_partitions(spark, tmp_path):
    def write_index(**links):
        rows = [
            {
                "uniqueadid": advert_id,
                "postdate": DAY,
                "fsubreg": slug,
                "urllinkshort": link,
            }
            for advert_id, (slug, link) in enumerate(links.items())
        ]
        return write_tables(tmp_path / "-".join(links.values()), classified_index=rows)

    def read_export(subregions=None):
        urls = exports.read_exported_urls(
            spark, f"{tmp_path}/out", subregions
        ).collect()
        return sorted((row.fsubreg, row.jobpageurl.rpartition("/")[2]) for row in urls)

    exports.export_urls(
        spark, write_index(east="old", west="old", Été="old"), f"{tmp_path}/out"
    )
    exports.export_urls(
        spark,
        write_index(east="new", Été="new"),
        f"{tmp_path}/out",
        subregions=["Été", "west"],
    )
    assert read_export() == [("east", "old"), ("Été", "new")]
    assert read_export(["east"]) == [("east", "old")]
    (east_file,) = tmp_path.rglob("*=east/*.csv")
    assert east_file.read_text().startswith(
        "fsubreg,sector,region,subregion,jobpageurl\n"
    )


@contextmanager
def stopped_in_the_last_task(spark, n_tasks):
    """Yield a session that writes an export with ``n_tasks`` tasks, and expect an injected failure in the last task."""

    def write_and_fail(df, path):
        failing_predicate = (
            f"IF(spark_partition_id() < {n_tasks - 1}, true, raise_error('on purpose'))"
        )
        write_csv_task_by_task(df.filter(failing_predicate), path)

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", str(n_tasks))
    with mock.patch.object(exports, "write_csv_task_by_task", write_and_fail):
        with pytest.raises(Exception, match="on purpose"):
            yield session


def test_resumed_export_writes_only_missing_subregions_and_salt_buckets(
    spark, tmp_path
):
    def get_location(advert_id):
        return {
            "region": "North",
            "subregion": "Capital" if advert_id % 3 == 0 else f"Town {advert_id % 100}",
        }

    adverts = [
        {"uniqueadid": advert_id, "postdate": DAY, "downloaddate": DAY}
        for advert_id in range(18_000)
    ]
    index_rows = [
        advert | get_location(advert["uniqueadid"]) for advert in adverts[:15_000]
    ]
    store_dir = write_tables(
        tmp_path / "store", classified_index=index_rows, classified_snapshots=adverts
    )
    with stopped_in_the_last_task(spark, n_tasks=12) as session:
        exports.export_advert_details(session, store_dir, f"{tmp_path}/out")
    exports.export_advert_details(spark, store_dir, f"{tmp_path}/out", resume=True)

    files = {
        path: list(csv.DictReader(path.open()))
        for path in tmp_path.glob("out/*/*/attempt-*/*.csv")
    }
    assert {path.parent.name for path, rows in files.items() if rows} == {
        "attempt-1",
        "attempt-2",
    }
    assert sorted(int(row["id"]) for rows in files.values() for row in rows) == list(
        range(18_000)
    )
    n_files = Counter(
        subregion
        for rows in files.values()
        for subregion in {row["subregion"] for row in rows}
    )
    assert (
        n_files.pop("Capital") > 2
        and n_files.pop("") > 2
        and set(n_files.values()) == {1}
    )


def test_larger_export_increases_file_count_not_file_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "_STORED_BYTES_PER_FILE", 20_000, raising=False)

    def export_and_read_files(n_adverts):
        adverts = [
            {"uniqueadid": advert_id, "postdate": DAY, "downloaddate": DAY}
            for advert_id in range(n_adverts)
        ]
        index_rows = [
            advert | {"subregion": f"Town {n // 50}" if n % 2 else "Capital"}
            for n, advert in enumerate(adverts)
        ]
        store_dir = write_tables(
            tmp_path / str(n_adverts),
            classified_index=index_rows,
            classified_snapshots=adverts,
        )
        with stopped_in_the_last_task(spark, n_tasks=6) as session:
            exports.export_advert_details(session, store_dir, f"{store_dir}/out")
        exports.export_advert_details(spark, store_dir, f"{store_dir}/out", resume=True)
        files = [
            list(csv.DictReader(path.open()))
            for path in Path(store_dir).glob("out/*/*/attempt-*/*.csv")
        ]
        assert sorted(int(row["id"]) for rows in files for row in rows) == list(
            range(n_adverts)
        )
        return files

    small = export_and_read_files(15_000)
    large = export_and_read_files(90_000)
    assert max(map(len, large)) < 2 * max(map(len, small))
    n_files = Counter(
        subregion for rows in large for subregion in {row["subregion"] for row in rows}
    )
    assert n_files.pop("Capital") > 24 and set(n_files.values()) == {1}


def test_resumed_export_matches_uninterrupted_export(
    spark, awkward_dir, empty_dir, tmp_path
):
    output_dir = str(tmp_path)
    exports.export_advert_details(spark, empty_dir, output_dir)
    with stopped_in_the_last_task(spark, n_tasks=9) as session:
        exports.export_advert_details(session, awkward_dir, output_dir)
    with stopped_before_record("advert_details"):
        exports.export_advert_details(spark, awkward_dir, output_dir, resume=True)
    assert exports.read_advert_details(spark, output_dir).isEmpty()

    expected = collect_rows(export_ad_details(spark, awkward_dir))
    for _ in range(2):
        exports.export_advert_details(spark, awkward_dir, output_dir, resume=True)
        assert_same_rows(exports.read_advert_details(spark, output_dir), expected)

    exports.export_advert_details(spark, empty_dir, output_dir)
    assert exports.read_advert_details(spark, output_dir).isEmpty()


def test_resumes_latest_export_when_it_failed_before_writing_any_files(
    spark, awkward_dir, tmp_path
):
    tables = {
        name: read_rows(awkward_dir, name)
        for name in ("classified_index", "classified_snapshots")
    }
    subset_dir = write_tables(
        tmp_path / "fewer",
        **tables | {"classified_snapshots": tables["classified_snapshots"][:20]},
    )
    exports.export_advert_details(spark, subset_dir, str(tmp_path))
    with mock.patch.object(
        exports, "salts_for_hot_keys", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        exports.export_advert_details(spark, awkward_dir, str(tmp_path))
    exports.export_advert_details(spark, awkward_dir, str(tmp_path), resume=True)
    assert_same_rows(
        exports.read_advert_details(spark, str(tmp_path)),
        export_ad_details(spark, awkward_dir),
    )


def test_archived_observations_are_summarised_using_archived_listing_columns(
    spark, awkward_dir, empty_dir, tmp_path
):
    enriched = enrich_snapshots(spark, awkward_dir)
    assert_same_rows(
        analyses.publish_classified_history(spark, awkward_dir, str(tmp_path)).drop(
            "source"
        ),
        enriched,
    )

    write_csv(enriched, f"{tmp_path}/archive")
    history = analyses.publish_classified_history(
        spark, empty_dir, str(tmp_path), [f"{tmp_path}/archive"]
    )
    assert_same_rows(
        history, enriched.replace("", None).withColumn("source", F.lit("file"))
    )
    summary = VersionedOutput(spark, f"{tmp_path}/sector_history_summary").read_table()
    assert_same_rows(
        summary,
        classifieds_sector_summary(spark, awkward_dir).filter("jobsector != ''"),
    )

    write_csv(enriched.withColumnRenamed("jobsector", "other"), f"{tmp_path}/foreign")
    with pytest.raises(Exception, match="header does not conform"):
        analyses.publish_classified_history(
            spark, empty_dir, str(tmp_path), [f"{tmp_path}/foreign"]
        )
