"""Incremental maintenance of the classifieds digests (aggregate tables), so daily runs avoid full-history scans.

The digests are tables in the store, committed together with the processed offset of each classifieds table. An update
merges all rows past those offsets, whether appended by a daily run, a stream or an import. If a table has been
rewritten since, for example by a migration or a new setup, the same steps rebuild the digests from scratch.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpanel.execution import run_concurrently, materialize, scratch_tables
from jobpanel.operators import digests
from jobpanel.schemas import (
    ADVERT_DIGEST,
    CLASSIFIED_INDEX,
    CLASSIFIED_SNAPSHOTS,
    CLASSIFIED_TABLES,
    COUNTED_SEGMENTS,
    DAY_COUNTS,
    DIGEST_TABLES,
    SECTOR_COUNTS,
    SEGMENT_DIGEST,
    Table,
)
from jobpanel.sources.store import Store

_REACH = "reach of the digests"
_TOTALS = "totals of the advert digest"


class AdvertTotals(NamedTuple):
    """Row, advert and observation counts for the advert digest, with the latest observation date."""

    n_rows: int = 0
    n_adverts: int = 0
    n_observed: int = 0
    n_observations: int = 0
    last_seen: str | None = None


class TableTotals(NamedTuple):
    n_rows: int = 0
    latest_date: date | None = None


def advert_totals(store: Store) -> AdvertTotals:
    return AdvertTotals(*store.finished.get(_TOTALS, ()))


def table_totals(store: Store) -> dict[Table, TableTotals]:
    """Return the row count and latest date of each classifieds table as of the last digest update."""
    grouped_counts = store.read(DAY_COUNTS).groupBy("table_name")
    totals = advert_totals(store)
    by_name = {
        name: metrics
        for name, *metrics in grouped_counts.agg(
            F.sum("n_rows"), F.max("day")
        ).collect()
    }
    if totals.last_seen:
        by_name[CLASSIFIED_SNAPSHOTS.name] = totals.n_observations, date.fromisoformat(
            totals.last_seen
        )
    return {
        table: TableTotals(*by_name.get(table.name, ())) for table in CLASSIFIED_TABLES
    }


def read_adverts(store: Store) -> DataFrame:
    """Read the advert digest, deduplicated to one row per advert."""
    df = store.read(ADVERT_DIGEST)
    totals = advert_totals(store)
    return (
        df
        if totals.n_rows == totals.n_adverts
        else digests.deduplicate_advert_digest(df)
    )


def read_adverts_by_id(store: Store, adverts: DataFrame) -> DataFrame:
    """Read the digest rows for the ids in ``adverts``, including superseded rows.

    Files are sorted by id and ids increase over time, so filtering on the id range lets the scan skip older adverts.
    """
    ids = adverts.select("uniqueadid")
    in_range = F.col("uniqueadid").between(
        *ids.agg(F.min("uniqueadid"), F.max("uniqueadid")).first()
    )
    return (
        store.read(ADVERT_DIGEST).filter(in_range).join(ids, "uniqueadid", "left_semi")
    )


def _compute_advert_totals(adverts: DataFrame) -> AdvertTotals:
    agg_exprs = (
        "count(*)",
        "count(*)",
        "count(last_seen)",
        "zeroifnull(sum(n_observations))",
        "string(max(last_seen))",
    )
    return AdvertTotals(*adverts.selectExpr(*agg_exprs).first())


def _update_advert_digest(
    store: Store, new_index: DataFrame, new_snapshots: DataFrame
) -> None:
    """Append a row for each changed advert and propagate the changes to the segment digest."""
    facts, totals, superseded_totals = (
        digests.advert_facts(new_index, new_snapshots),
        advert_totals(store),
        AdvertTotals(),
    )
    if totals.n_rows:
        existing = materialize(
            digests.deduplicate_advert_digest(read_adverts_by_id(store, facts))
        )
        # Superseded rows are subtracted from the advert totals but stay in the table, so they still count in n_rows.
        facts, superseded_totals = facts.unionByName(existing), _compute_advert_totals(
            existing
        )._replace(n_rows=0)
    store_before = store.snapshot()
    store.append(
        ADVERT_DIGEST,
        digests.merge_advert_facts(facts).sortWithinPartitions("uniqueadid"),
    )
    changed = store.read_added(ADVERT_DIGEST, since=store_before)
    segments = digests.merge_segment_digest(
        store.read(SEGMENT_DIGEST), new_index, changed
    )
    tasks = [
        partial(_compute_advert_totals, changed),
        partial(store.replace, SEGMENT_DIGEST, segments),
    ]
    added_totals, _ = run_concurrently(store.spark, tasks)
    counts = (
        n + n_added - n_superseded
        for n, n_added, n_superseded in zip(
            totals[:-1], added_totals, superseded_totals
        )
    )
    store.finished[_TOTALS] = [
        *counts,
        max(filter(None, (totals.last_seen, added_totals.last_seen)), default=None),
    ]


def _compact_advert_digest(store: Store) -> None:
    """Compact the advert digest once it has doubled, keeping the amortized cost proportional to each day's rows."""
    totals = advert_totals(store)
    if totals.n_rows > 2 * totals.n_adverts:
        store.replace(
            ADVERT_DIGEST, read_adverts(store).sortWithinPartitions("uniqueadid")
        )
        store.finished[_TOTALS] = totals._replace(n_rows=totals.n_adverts)


def _table_offset(folder_names: list[str]) -> list:
    """Return the folder count and last folder name, which identify an offset because tables are append-only."""
    return [len(folder_names), *folder_names[-1:]]


def _record_offsets(store: Store) -> None:
    store.finished[_REACH] = {
        table.name: _table_offset(list(store.folders_by_name(table)))
        for table in CLASSIFIED_TABLES
    }


def _read_unprocessed_rows(store: Store) -> dict[Table, DataFrame]:
    """Read each table past its saved offset. If the offsets are missing or invalid, clear the digests and read all rows."""
    saved_offsets = store.finished.get(_REACH, {})
    n_processed = {
        table: saved_offsets[table.name][0]
        for table in CLASSIFIED_TABLES
        if table.name in saved_offsets
    }
    actual_offsets = {
        table.name: _table_offset(list(store.folders_by_name(table))[:n])
        for table, n in n_processed.items()
    }
    if saved_offsets and actual_offsets == saved_offsets:
        return {
            table: store.read_folders(table, store.folders(table)[n:])
            for table, n in n_processed.items()
        }
    store.finished.pop(_TOTALS, None)
    for table in DIGEST_TABLES:
        store.clear(table)
    return {table: store.read(table) for table in CLASSIFIED_TABLES}


@scratch_tables()
def update_digests(store: Store) -> None:
    """Merge unprocessed rows from the classifieds tables into the digests without committing."""
    unprocessed = _read_unprocessed_rows(store)
    new_snapshots = unprocessed.pop(CLASSIFIED_SNAPSHOTS)
    counted_segments = digests.merge_counted_segments(
        store.read(COUNTED_SEGMENTS), unprocessed[SECTOR_COUNTS]
    )
    tasks = [
        partial(
            _update_advert_digest, store, unprocessed[CLASSIFIED_INDEX], new_snapshots
        ),
        partial(store.replace, COUNTED_SEGMENTS, counted_segments),
        partial(
            store.replace,
            DAY_COUNTS,
            digests.merge_day_counts(store.read(DAY_COUNTS), unprocessed),
        ),
    ]
    run_concurrently(store.spark, tasks)
    _compact_advert_digest(store)
    _record_offsets(store)


@contextmanager
def keeping_digests(store: Store) -> Iterator[None]:
    """Keep the digests valid across a table rewrite, avoiding a rebuild. The rewrite must not change any rows."""
    has_digests = _REACH in store.finished
    if has_digests:
        update_digests(store)
    yield
    if has_digests:
        _record_offsets(store)


def refresh_digests(
    spark: SparkSession, store_dir: str, rebuild: bool = False
) -> DataFrame:
    """Update the classifieds digests outside a daily run and return the segment digest.

    If ``rebuild`` is set, the digests are recomputed from the full tables.
    """
    store = Store(spark, store_dir)
    store.check(*CLASSIFIED_TABLES)
    if rebuild:
        store.finished.pop(_REACH, None)
    update_digests(store)
    store.commit()
    return store.read(SEGMENT_DIGEST)
