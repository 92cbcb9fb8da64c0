import base64
import gzip
import hashlib
import json
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from jobpanel.llm import queries, warc
from tests.llm.corpora import table
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import read_rows

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
PATH_SCHEMA = pa.schema({"path": pa.string()})
NOON = datetime(2020, 1, 2, 12, tzinfo=UTC)

# Synthetic warcinfo and metadata records, as a third-party tool might write them.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: folded\r\n line\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]


def round_trip(pages_df, folder, **options):
    archives_df = warc.write_archives(pages_df, f"{folder}/streamed", NOON, **options)
    return warc.read_records(
        warc.read_index(
            warc.normalise_archives(archives_df, f"file://{folder}/seekable")
        )
    )


def build_expected_summary(page_id, html, refers_to=None):
    payload = (html or "").encode()
    return {
        "page_id": page_id,
        "payload_bytes": len(payload),
        "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "record_type": "response" if refers_to is None else "revisit",
        "refers_to": refers_to,
    }


def test_sample_round_trip(spark, sample_dir):
    pages = sorted(
        (row["page_id"], row["html"]) for row in read_rows(sample_dir, "pages")
    )
    max_ids = {html: page_id for page_id, html in pages}
    expected = [
        build_expected_summary(
            page_id, html, None if max_ids[html] == page_id else max_ids[html]
        )
        for page_id, html in pages
    ]
    assert_same_rows(queries.archive_round_trip(spark, sample_dir), expected)


def test_round_trip_handles_edge_cases_duplicates_and_column_name_collisions(
    spark, tmp_path
):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    large_html = random.Random(1).randbytes(1_500_000).hex()
    cases = [
        *((n, "same", 99) for n in range(10, 99)),
        *[(99, "same", None)] * 2,
        *[(None, "same", 99), (None, "alone", None), (-1, None, 0), (0, "", None)],
        *[(1, warc_like_html, None), (2, large_html, None)],
    ]
    urls = [None, "", "http://example.org/a b\r\nWARC-Type: revisit"]
    pages_df = table(
        spark,
        [(page_id, urls[n % 3], html) for n, (page_id, html, _) in enumerate(cases)],
        PAGE_SCHEMA,
    )
    colliding_df = pages_df.withColumns(
        {
            name: F.lit("mine")
            for name in ("payload", "sha1", "key", "refers_to", "original")
        }
    )
    records = collect_rows(round_trip(colliding_df, tmp_path, file_bytes=5000))
    assert_same_rows(
        [
            {name: row[name] for name in build_expected_summary(0, "")}
            for row in records
        ],
        [build_expected_summary(*c) for c in cases],
    )
    assert {row["payload"] for row in records} == {
        None,
        *((html or "").encode() for _, html, _ in cases),
    }
    assert {row["url"] for row in records} == {
        "about:blank",
        "http://example.org/a%20b%0D%0AWARC-Type:%20revisit",
    }


def test_small_payloads_are_not_written_as_revisit_records(spark, tmp_path):
    pages_df = table(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGE_SCHEMA,
    )
    records_df = round_trip(pages_df, tmp_path, min_revisit_bytes=3).orderBy("page_id")
    assert [row["refers_to"] for row in collect_rows(records_df)] == [
        None,
        None,
        4,
        None,
    ]


def test_writes_each_record_as_gzip_member_at_indexed_offset(spark, tmp_path):
    source = tmp_path / "whole file.warc.gz"
    source.write_bytes(gzip.compress(b"".join(THIRD_PARTY_RECORDS)))
    files_df = warc.normalise_archives(
        table(spark, [(str(source),), (str(source),), (None,)], PATH_SCHEMA),
        str(tmp_path / "out"),
    )
    (file,) = collect_rows(files_df)
    compressed = Path(file["path"]).read_bytes()
    entries = [
        json.loads(line) for line in Path(file["index_path"]).read_text().splitlines()
    ]
    assert [
        gzip.decompress(compressed[entry["offset"] :][: entry["length"]])
        for entry in entries
    ] == THIRD_PARTY_RECORDS
    assert sum(entry["length"] for entry in entries) == len(compressed)
    warcinfo_index_df = warc.read_index(files_df).filter("record_type = 'warcinfo'")
    assert [
        row["payload"] for row in collect_rows(warc.read_records(warcinfo_index_df))
    ] == [b"hello"]


def test_ignores_files_from_previous_run(spark, tmp_path):
    pages_df = table(spark, [(1, "u", "a")], PAGE_SCHEMA)
    round_trip(pages_df, tmp_path)
    assert round_trip(pages_df, tmp_path).count() == 1


@pytest.mark.parametrize(
    "damaged", [THIRD_PARTY_RECORDS[0][:30], THIRD_PARTY_RECORDS[0][:-6], b"<html>"]
)
def test_rejects_malformed_archive(spark, tmp_path, damaged):
    source = tmp_path / "damaged.warc.gz"
    source.write_bytes(gzip.compress(THIRD_PARTY_RECORDS[1] + damaged))
    with pytest.raises(PythonException, match="MalformedArchive"):
        warc.normalise_archives(
            table(spark, [(str(source),)], PATH_SCHEMA), str(tmp_path / "out")
        )


def test_path_without_scheme_resolves_to_default_filesystem(spark, tmp_path):
    assert Path(warc.qualify_path(spark, "archives")).is_absolute()
    hadoop_conf = spark._jsc.hadoopConfiguration()
    original_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./archives", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster")
    try:
        assert (
            warc.qualify_path(spark, "/archives/new") == "viewfs://cluster/archives/new"
        )
    finally:
        hadoop_conf.set("fs.defaultFS", original_fs)


def test_handles_hadoop_schemes_and_special_characters_in_paths(spark, tmp_path):
    assert (
        warc.to_arrow_uri("s3a://crawl/day=1/a b.warc.gz")
        == "s3://crawl/day=1/a%20b.warc.gz"
    )
    assert (
        round_trip(
            table(spark, [(1, "u", "a")], PAGE_SCHEMA), tmp_path / "été #1"
        ).count()
        == 1
    )


def test_empty_table(spark, tmp_path):
    assert collect_rows(round_trip(table(spark, [], PAGE_SCHEMA), tmp_path)) == []


def test_handles_nulls_and_duplicates_in_file_list_and_index(spark, tmp_path):
    archives_df = warc.write_archives(
        table(spark, [(1, "u", "page")], PAGE_SCHEMA), f"{tmp_path}/streamed", NOON
    )
    files_df = warc.normalise_archives(archives_df, f"{tmp_path}/seekable")
    null_col = F.lit(None)
    index_df = warc.read_index(
        files_df.union(files_df).union(files_df.withColumn("index_path", null_col))
    )
    entries_df = (
        index_df.union(index_df)
        .union(index_df.withColumn("path", null_col))
        .union(index_df.withColumn("offset", null_col))
    )
    assert [row["payload"] for row in collect_rows(warc.read_records(entries_df))] == [
        b"page"
    ] * 2
    assert collect_rows(warc.read_records(warc.read_index(files_df.limit(0)))) == []
