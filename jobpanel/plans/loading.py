"""Incremental loading of captured pages into the stored tables, shared by daily runs and streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpanel import schemas
from jobpanel.execution import checkpoint_reliably, run_concurrently, repartition_evenly
from jobpanel.operators import board_pages, classified_pages
from jobpanel.operators.captures import (
    MISSING_KEY,
    OK,
    UNKNOWN_KIND,
    PageKind,
    read_pages,
)
from jobpanel.operators.profiles import union_reports
from jobpanel.operators.upkeep import select_new_rows
from jobpanel.operators.validation import null_key_reason
from jobpanel.schemas import Table
from jobpanel.sources.captures import IncrementalCaptureSource
from jobpanel.sources.store import Store

PAGE_KINDS = classified_pages.CLASSIFIED_KINDS + board_pages.BOARD_KINDS

_CAPTURES_PER_TASK = 50_000


@dataclass(frozen=True)
class Feed:
    """A target table, its source page kind, and the function that extracts rows from those pages.

    With ``tombstones``, a page without content still produces a row.
    """

    table: Table
    kind: PageKind
    extract: Callable[[DataFrame], DataFrame]
    tombstones: bool = False


REGION_FEED = Feed(
    schemas.REGION_COUNTS, classified_pages.REGION_MAP, classified_pages.region_counts
)
SECTOR_FEED = Feed(
    schemas.SECTOR_COUNTS, classified_pages.SECTOR_MENU, classified_pages.sector_counts
)
CLASSIFIED_INDEX_FEED = Feed(
    schemas.CLASSIFIED_INDEX,
    classified_pages.CLASSIFIED_LISTING,
    classified_pages.listed_adverts,
)
CLASSIFIED_ADVERT_FEED = Feed(
    schemas.CLASSIFIED_SNAPSHOTS,
    classified_pages.CLASSIFIED_AD,
    classified_pages.observations,
    tombstones=True,
)
BOARD_INDEX_FEED = Feed(
    schemas.BOARD_INDEX, board_pages.BOARD_LISTING, board_pages.listed_adverts
)
BOARD_ADVERT_FEED = Feed(
    schemas.BOARD_SNAPSHOTS,
    board_pages.BOARD_AD,
    board_pages.observations,
    tombstones=True,
)


def select_rows_to_insert(
    store: Store, table: Table, batch: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is new and has no nulls, deduplicated to the first row per key in ``order``.

    The batch is compared only with stored keys on the same dates, or in the same id range if the table has no date
    column, so loads do not slow down as the table grows.
    """
    valid_df = batch.dropna(subset=table.key)
    if table.date_column:
        existing_df = store.read_days(
            table, valid_df.agg(F.collect_set(table.date_column)).first()[0]
        )
    else:
        id_range = valid_df.agg(F.min(table.key[0]), F.max(table.key[0])).first()
        existing_df = store.read(table).filter(F.col(table.key[0]).between(*id_range))
    return select_new_rows(valid_df, existing_df, table.key, order).select(
        *table.columns
    )


def append_new_rows(
    store: Store, table: Table, batch: DataFrame, order: Sequence[str]
) -> None:
    """Append the batch rows returned by ``select_rows_to_insert`` to the table."""
    store.append(table, select_rows_to_insert(store, table, batch, order))


def _rejected_rows(feed: Feed, pages: DataFrame, batch: DataFrame) -> DataFrame:
    outcome = F.col("outcome")
    is_rejected = outcome == MISSING_KEY if feed.tombstones else outcome != OK
    rejected_pages = pages.filter((F.col("kind") == feed.kind.name) & is_rejected)
    key_checks = batch.select(
        "capture_id",
        F.lit(feed.kind.name).alias("kind"),
        null_key_reason(feed.table).alias("reason"),
        F.to_json(F.struct("*")).alias("row"),
    )
    return key_checks.filter("reason IS NOT NULL").union(
        rejected_pages.selectExpr("capture_id", "kind", "outcome", "NULL")
    )


def unknown_captures(source: IncrementalCaptureSource) -> DataFrame:
    """Return new captures of an unknown page kind as rejects. They are reported by the first run that sees them."""
    unknown = source.take(UNKNOWN_KIND).filter(
        ~F.col("kind").isin([kind.name for kind in PAGE_KINDS])
    )
    return unknown.selectExpr(
        "capture_id", "kind", f"'{UNKNOWN_KIND}' AS reason", "string(NULL) AS row"
    ).distinct()


def load_captures(
    store: Store,
    captures: DataFrame,
    feeds: Sequence[Feed],
    add: Callable[[Table, DataFrame], None] | None = None,
) -> DataFrame:
    """Append new rows from ``captures`` to the feeds' tables without committing, and return the rejects.

    Rejects are captures that produced no row and rows with a null key column, each with a ``reason``.
    Each page is parsed and converted to typed rows only once. A caller that rewrites the tables anyway can pass an
    ``add`` callback to receive the new rows instead.
    """
    pages = checkpoint_reliably(
        read_pages(
            repartition_evenly(captures, _CAPTURES_PER_TASK),
            *(feed.kind for feed in feeds),
        )
    )

    def load_feed(feed: Feed) -> DataFrame:
        batch = checkpoint_reliably(feed.extract(pages))
        order_columns = [
            name for name in ("capture_id", "pos") if name in batch.columns
        ]
        (add or store.append)(
            feed.table, select_rows_to_insert(store, feed.table, batch, order_columns)
        )
        return _rejected_rows(feed, pages, batch)

    return union_reports(
        run_concurrently(store.spark, [partial(load_feed, feed) for feed in feeds])
    )
