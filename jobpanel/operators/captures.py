"""Parse captured pages into raw fields and classify each capture by outcome."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from jobpanel.functions.dates import format_local_time, local_date
from jobpanel.functions.markup import Field, HtmlPage
from jobpanel.sites import TIME_ZONE

UNKNOWN_KIND = "unknown_kind"
MISSING_KEY = "missing_key"
FAILED = "failed"
NO_CONTENT = "no_content"
OK = "ok"

# Pages and their fields use several times more memory as Python objects than in Arrow.
_MAX_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class PageKind:
    """Parsing and validation rules for one kind of captured page.

    ``layout`` defines the fields to extract, and ``has_content`` checks whether they hold usable content. A
    capture is invalid if any ``request_key`` column is null.
    """

    name: str
    layout: Field
    has_content: Callable[[Column], Column]
    request_key: tuple[str, ...] = ()


def fetch_failed() -> Column:
    """Return whether a capture has an HTTP status other than 200 or a null body."""
    return F.expr("NOT (http_status <=> 200) OR html IS NULL")


def _capture_outcome(kinds: Sequence[PageKind]) -> Column:
    def outcome_for_kind(kind: PageKind) -> Column:
        outcome = F.coalesce(
            *(F.when(F.isnull(name), MISSING_KEY) for name in kind.request_key),
            F.when(F.isnull(kind.name), FAILED),
            F.when(kind.has_content(F.col(kind.name)), OK).otherwise(NO_CONTENT),
        )
        return F.when(F.col("kind") == kind.name, outcome)

    return F.coalesce(*map(outcome_for_kind, kinds), F.lit(UNKNOWN_KIND))


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` in order into slices of at most ``_MAX_SLICE_BYTES``. An oversized row gets its own slice."""
    for batch in batches:
        if batch.nbytes > _MAX_SLICE_BYTES and (midpoint := batch.num_rows // 2):
            yield from _slice_batches([batch.slice(0, midpoint), batch.slice(midpoint)])
        else:
            yield batch


def _parse_captures(captures: DataFrame, kinds: Sequence[PageKind]) -> DataFrame:
    """Replace each capture's HTML with one struct of raw fields per kind, and add its ``outcome``."""
    layouts = [
        (kind.name, kind.layout, to_arrow_type(kind.layout.data_type)) for kind in kinds
    ]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            kind_html_pairs = list(
                zip(batch["kind"].to_pylist(), batch["html"].to_pylist())
            )
            batch = batch.drop_columns("html")
            for name, layout, arrow_type in layouts:
                values = [
                    (
                        layout.read(HtmlPage(html))
                        if kind == name and html is not None
                        else None
                    )
                    for kind, html in kind_html_pairs
                ]
                batch = batch.append_column(name, pa.array(values, arrow_type))
            yield batch

    html_df = captures.withColumn(
        "html", F.when(~fetch_failed(), F.make_valid_utf8("html"))
    ).drop("http_status")
    passthrough_fields = [field for field in html_df.schema if field.name != "html"]
    parsed_fields = [StructField(kind.name, kind.layout.data_type) for kind in kinds]
    return html_df.mapInArrow(
        parse_batches, StructType(passthrough_fields + parsed_fields)
    ).withColumn("outcome", _capture_outcome(kinds))


def read_pages(
    captures: DataFrame, *kinds: PageKind, zone: str = TIME_ZONE
) -> DataFrame:
    """Parse and deduplicate captures of the given kinds, for the extractors to convert into typed rows.

    Each row holds the capture's columns without the HTML, its local ``downloaddate`` and ``downloadtime``, its
    ``outcome``, and the page's raw fields in the column named after its kind. Deduplication runs after
    parsing to avoid shuffling HTML.
    """
    matching_captures = captures.where(
        F.col("kind").isin([kind.name for kind in kinds])
    )
    pages = _parse_captures(matching_captures, kinds).dropDuplicates(["capture_id"])
    return pages.withColumns(
        {
            "downloaddate": local_date("fetched_at", zone),
            "downloadtime": format_local_time("fetched_at", zone),
        }
    )


def select_pages_of_kind(pages: DataFrame, kind: PageKind) -> DataFrame:
    """Select pages of one kind and expand their raw fields into columns, which are null for failed fetches."""
    return pages.where(F.col("kind") == kind.name).select("*", f"{kind.name}.*")


def classify_captures(captures: DataFrame, *kinds: PageKind) -> DataFrame:
    """Return one row per capture with its number of copies and the first matching ``outcome``.

    The outcomes are ``unknown_kind``, ``missing_key``, ``failed``, ``no_content`` and ``ok``.
    """
    key_columns = sorted({name for kind in kinds for name in kind.request_key})
    projected = captures.select(
        "capture_id", "kind", "http_status", "html", *key_columns
    )
    return (
        _parse_captures(projected, kinds)
        .groupBy("capture_id", "kind", "outcome")
        .agg(F.count("*").alias("n_copies"))
    )


def invalid_request_captures(captures: DataFrame, *kinds: PageKind) -> DataFrame:
    """Return full capture records with an unknown kind or a missing key, adding a ``reason`` column.

    These are request errors and the page itself may be valid, so the records are retained for repair.
    """
    kind_name = F.col("kind")
    reason = F.coalesce(
        F.when(~kind_name.isin([kind.name for kind in kinds]), UNKNOWN_KIND),
        *(
            F.when((kind_name == kind.name) & F.isnull(name), MISSING_KEY)
            for kind in kinds
            for name in kind.request_key
        ),
    )
    return (
        captures.withColumn("reason", reason)
        .dropna(subset="reason")
        .dropDuplicates(["capture_id"])
    )
