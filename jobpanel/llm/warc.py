"""Write web archives (WARC 1.1), make them seekable, and read records by offset.

An archive compressed as a single gzip stream is not splittable. ``normalise_archives`` decompresses such a file once,
rewrites each record as a separate gzip member, and stores the member offsets in a sidecar index. This gives every
task random access to any record.

Tasks stream files through PyArrow filesystems, so directories must be accessible to all executors. As elsewhere in
Spark, a path without a scheme resolves against the session's default filesystem. Each task attempt writes to unique
file names, and each write step returns a persisted manifest of the files written by successful attempts. The
manifest is the source of truth: orphan files from a lost executor are never listed.
"""

import base64
import gzip
import hashlib
import io
import itertools
import json
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from jobpanel.llm.frames import left_join_results, stored, text_bytes
from jobpanel.sources.folders import Folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_TERMINATOR = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 10_000

_FILES_SCHEMA = pa.schema({"path": pa.string(), "n_records": pa.int64()})
_SEEKABLE_FILES_SCHEMA = pa.schema(
    [*_FILES_SCHEMA, ("index_path", pa.string()), ("source_path", pa.string())]
)
_IDENTITY_FIELDS = {
    "record_id": pa.string(),
    "record_type": pa.string(),
    "url": pa.string(),
}
_INDEX_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        **_IDENTITY_FIELDS,
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        **_IDENTITY_FIELDS,
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


class MalformedArchive(ValueError):
    """Raised when a file contains invalid or truncated WARC records, or a payload fails digest verification."""


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` as Spark does, so the result is independent of a task's local disk and working directory."""
    return Folder(spark, path).path.removeprefix("file:")


def to_arrow_uri(path: str) -> str:
    """Convert a Hadoop path with a scheme to a percent-encoded PyArrow URI, mapping ``s3a`` and ``s3n`` to ``s3``."""
    return quote(re.sub("^s3[an]:", "s3:", path), safe="%/:@?&=")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return (
        fs.FileSystem.from_uri(to_arrow_uri(path))
        if urlsplit(path).scheme
        else (fs.LocalFileSystem(), path)
    )


def _open_output(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    return filesystem.open_output_stream(
        fs_path, compression=None, buffer_size=_CHUNK_BYTES
    )


def _open_input(path: str) -> BinaryIO:
    filesystem, fs_path = _resolve_filesystem(path)
    return io.BufferedReader(filesystem.open_input_file(fs_path), _CHUNK_BYTES)


def _new_archive_path(folder: str) -> str:
    return f"{folder}/{uuid.uuid4().hex}.warc.gz"


def _encode_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _RECORD_TERMINATOR


def _fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name, unfolding continuation lines."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, colon, value in pairs if colon}


def _extract_identity(fields: dict[str, str]) -> dict[str, str | None]:
    return dict(
        zip(
            _IDENTITY_FIELDS,
            map(fields.get, ("warc-record-id", "warc-type", "warc-target-uri")),
        )
    )


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}')}>"


def _build_page_record(page: dict, captured_at: str) -> bytes:
    digest = base64.b32encode(page["sha1"]).decode()
    is_revisit = page["refers_to"] is not None
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _encode_header("HTTP/1.1 200 OK", http_fields) + (
        b"" if is_revisit else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest),
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(page["refers_to"], digest) if is_revisit else None
        ),
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _encode_header("WARC/1.1", fields) + block + _RECORD_TERMINATOR


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, captured_at: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    records = (
        _build_page_record(page, captured_at)
        for batch in batches
        for page in batch.to_pylist()
    )
    for first_record in records:
        path, n_records = _new_archive_path(folder), 0
        with (
            _open_output(path) as file,
            gzip.GzipFile("", "wb", compresslevel=1, fileobj=file, mtime=0) as stream,
        ):
            bytes_written = 0
            for record in itertools.chain([first_record], records):
                n_records, bytes_written = n_records + 1, bytes_written + stream.write(
                    record
                )
                if bytes_written >= file_bytes:
                    break
        yield pa.RecordBatch.from_pylist(
            [{"path": path, "n_records": n_records}], _FILES_SCHEMA
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per row of ``pages`` (page_id, url, html) and return a manifest (path, n_records).

    Each file is a single gzip stream and rolls over once its uncompressed size reaches ``file_bytes``; records are
    never split. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` is written as a response, and the others as revisits that refer to it. Rows tied for that id are all
    responses. A null id sorts lowest, null html becomes an empty payload, and a null url becomes ``about:blank``.
    Other columns are ignored, and empty input produces no files.
    """
    payloads = pages.select("page_id", "url", text_bytes("html").alias("payload"))
    hashed = payloads.withColumn("sha1", F.unhex(F.sha1("payload")))
    originals = stored(
        hashed.where(F.length("payload") >= min_revisit_bytes)
        .groupBy(F.col("sha1").alias("key"))
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    refers_to = F.when(
        ~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")
    )
    records = left_join_results(hashed, F.col("sha1"), originals, "page_id").withColumn(
        "refers_to", refers_to
    )
    timestamp = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    output_dir = qualify_path(pages.sparkSession, folder)
    write_partition = partial(
        _write_files, folder=output_dir, captured_at=timestamp, file_bytes=file_bytes
    )
    return stored(
        records.drop("original").mapInArrow(
            write_partition, from_arrow_schema(_FILES_SCHEMA)
        )
    )


def _read_next_header(stream: BinaryIO, path: str) -> bytes | None:
    """Read the next record's header, or return None at the end of the stream."""
    first_line = next((line for line in stream if line.strip()), None)
    if first_line is None:
        return None
    if not first_line.startswith(b"WARC/"):
        raise MalformedArchive(f"{path}: a record begins with {first_line[:40]!r}.")
    lines = [first_line]
    for line in stream:
        lines.append(line)
        if line == b"\r\n":
            return b"".join(lines)
    raise MalformedArchive(f"{path} ends inside a record's header.")


def _copy_block(
    source: BinaryIO, target: BinaryIO, fields: dict[str, str], path: str
) -> None:
    if not fields.get("content-length", "").isdecimal():
        raise MalformedArchive(
            f"{path}: record {fields.get('warc-record-id')} states no length."
        )
    remaining = int(fields["content-length"])
    while remaining:
        if not (chunk := source.read(min(remaining, _CHUNK_BYTES))):
            raise MalformedArchive(
                f"{path} ends inside record {fields.get('warc-record-id')}."
            )
        remaining -= target.write(chunk)


def _normalise_file(source_path: str, folder: str, compression_level: int) -> dict:
    path, n_records = _new_archive_path(folder), 0
    index_path = f"{path}.index.jsonl"
    with (
        _open_input(source_path) as compressed,
        gzip.GzipFile(fileobj=compressed, mode="rb") as source,
        _open_output(path) as target,
        _open_output(index_path) as index,
    ):
        while header := _read_next_header(source, source_path):
            offset, fields = target.tell(), _fields(header)
            with gzip.GzipFile(
                "", "wb", compresslevel=compression_level, fileobj=target, mtime=0
            ) as member:
                member.write(header)
                _copy_block(source, member, fields, source_path)
                member.write(_RECORD_TERMINATOR)
            entry = {
                "offset": offset,
                "length": target.tell() - offset,
                **_extract_identity(fields),
            }
            index.write(f"{json.dumps(entry)}\n".encode())
            n_records += 1
    return {
        "path": path,
        "n_records": n_records,
        "index_path": index_path,
        "source_path": source_path,
    }


def _repartition_by_file(files: DataFrame) -> DataFrame:
    return files.repartitionByRange(max(files.count(), 1), "path")


def normalise_archives(
    files: DataFrame, folder: str, compression_level: int = 4
) -> DataFrame:
    """Rewrite gzipped archives (path) into ``folder`` with one gzip member per record and a sidecar index per file.

    Returns (path, n_records, index_path, source_path). Record bytes and order are preserved. Data is streamed, so
    neither a file nor a record has to fit in memory. A source may have any number of gzip members. Null paths are
    ignored, duplicate paths are read once, and a corrupt file raises ``MalformedArchive`` or a gzip error.
    """
    output_dir, fs_root = (
        qualify_path(files.sparkSession, path) for path in (folder, "/")
    )

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output_files = [
                _normalise_file(path, output_dir, compression_level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(output_files, _SEEKABLE_FILES_SCHEMA)

    prefix = F.when(F.col("path").startswith("/"), fs_root.rstrip("/")).otherwise("")
    sources = _repartition_by_file(
        files.select(F.concat(prefix, "path").alias("path")).dropna().distinct()
    )
    return stored(
        sources.mapInArrow(
            normalise_partition, from_arrow_schema(_SEEKABLE_FILES_SCHEMA)
        )
    )


def _read_index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch.to_pylist()):
        with _open_input(file["index_path"]) as index:
            for lines in itertools.batched(index, _BATCH_ROWS):
                yield pa.RecordBatch.from_pylist(
                    [{"path": file["path"], **json.loads(line)} for line in lines],
                    _INDEX_SCHEMA,
                )


def read_index(seekable_files: DataFrame) -> DataFrame:
    """Read the sidecar indexes of normalised files as (path, offset, length, record_id, record_type, url).

    Rows with a null ``path`` or ``index_path`` are dropped, and other columns are ignored. Duplicate files are read
    once, and empty input produces an empty index.
    """
    files = _repartition_by_file(
        seekable_files.select("path", "index_path").dropna().distinct()
    )
    return files.mapInArrow(_read_index_entries, from_arrow_schema(_INDEX_SCHEMA))


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _parse_record(record: bytes) -> dict:
    header, _, block = record.removesuffix(_RECORD_TERMINATOR).partition(
        _RECORD_TERMINATOR
    )
    fields = _fields(header)
    http_header = b""
    payload = block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_RECORD_TERMINATOR)
    algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(":")
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _parse_int(_fields(http_header).get("content-length"))
        digest = expected_digest or None
    else:
        size = len(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if (
            algorithm == "sha1"
            and len(expected_digest) == len(digest)
            and expected_digest.upper() != digest
        ):
            raise MalformedArchive(
                f"Record {fields.get('warc-record-id')} does not have its stated digest."
            )
    return {
        **_extract_identity(fields),
        "page_id": _parse_int(fields.get("page-id")),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for path, file_entries in itertools.groupby(entries, lambda entry: entry["path"]):
        with _open_input(path) as file:
            for entry in file_entries:
                file.seek(entry["offset"])
                record = gzip.decompress(file.read(entry["length"]))
                records.append(_parse_record(record))
                if (buffered_bytes := buffered_bytes + len(record)) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)


def read_records(index: DataFrame) -> DataFrame:
    """Read the records for the given index rows (path, offset, length), decompressing only their gzip members.

    Returns record_id, record_type, url, page_id, refers_to, payload_bytes, payload_digest (Base32-encoded SHA-1) and
    payload. A revisit has a null payload and reports the size and digest of the payload it refers to.

    Rows with a null in any of the three input columns are dropped, and other columns are ignored. Duplicate rows
    produce duplicate records, and an empty index produces no records.
    """
    return (
        index.select("path", "offset", "length")
        .dropna()
        .mapInArrow(_fetch_records, from_arrow_schema(_RECORDS_SCHEMA))
    )
