"""The daily classifieds run.

The run is incremental, so its cost scales with the day's data rather than the full history. New rows are deduplicated
against stored keys for the same dates, work lists read only the dates they need, and full-history aggregates come
from the stored digests. Files for other dates are never listed.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpanel.execution import run_concurrently, scratch_tables, create_small_dataframe
from jobpanel.operators import work_lists
from jobpanel.operators.digests import as_observations, segment_growth_from_digest
from jobpanel.operators.profiles import SEGMENT_MEASURES, distinct_counts, union_reports
from jobpanel.plans import digests, loading
from jobpanel.schemas import (
    BIGINT,
    CLASSIFIED_INDEX,
    CLASSIFIED_SNAPSHOTS,
    CLASSIFIED_TABLES,
    COUNTED_SEGMENTS,
    DATE,
    DAY_COUNTS,
    INDEX_SEGMENT_COLUMNS,
    REGION_COUNTS,
    SECTOR_COUNTS,
    SEGMENT_ADDITIONS,
    SEGMENT_DIGEST,
    TEXT,
    build_schema,
)
from jobpanel.sources.captures import IncrementalCaptureSource
from jobpanel.sources.outputs import VersionedOutput, publish_tables
from jobpanel.sources.store import Store

FEEDS = (
    loading.REGION_FEED,
    loading.SECTOR_FEED,
    loading.CLASSIFIED_INDEX_FEED,
    loading.CLASSIFIED_ADVERT_FEED,
)

REPORT_SCHEMA = build_schema(
    table_name=TEXT,
    rows_before=BIGINT,
    rows_added=BIGINT,
    rows_after=BIGINT,
    latest_date=DATE,
)


def _record_additions(store: Store, added: DataFrame, run_date: date) -> None:
    """Append added-row counts per segment. They commit with the index, so each run counts once in daily growth."""
    counts = added.groupBy(
        F.lit(run_date).alias("run_date"), *INDEX_SEGMENT_COLUMNS
    ).agg(F.count("*").alias("n_added"))
    store.ensure(SEGMENT_ADDITIONS)
    store.append(SEGMENT_ADDITIONS, counts)


def _adverts_due(store: Store, run_date: date) -> DataFrame:
    scheduled = store.read_days(CLASSIFIED_INDEX, work_lists.post_dates_due(run_date))
    return work_lists.classified_revisits(
        scheduled,
        as_observations(digests.read_adverts_by_id(store, scheduled)),
        run_date,
    )


def _recent_subregions(store: Store, run_date: date) -> DataFrame:
    start_date = run_date - timedelta(days=work_lists.RECENT_DAYS)
    return work_lists.recent_subregions(
        store.read_from_day(REGION_COUNTS, start_date), run_date
    )


def _changed_segments(store: Store, latest_date: date) -> DataFrame:
    start_date = latest_date - timedelta(
        days=work_lists.LOOKBACK_DAYS + work_lists.GAP_DAYS
    )
    return work_lists.changed_segments(
        store.read_from_day(SECTOR_COUNTS, start_date), latest_date=latest_date
    )


def _census(store: Store) -> DataFrame:
    day_counts = store.read(DAY_COUNTS)
    counted_segments = store.read(COUNTED_SEGMENTS)
    counts = [
        distinct_counts(
            day_counts.filter(F.col("table_name") == table.name),
            table,
            {table.date_column: ["day"]},
        )
        for table in (REGION_COUNTS, SECTOR_COUNTS)
    ]
    advert_count_row = (
        CLASSIFIED_SNAPSHOTS.name,
        "uniqueadid",
        digests.advert_totals(store).n_observed,
    )
    advert_counts = create_small_dataframe(
        store.spark, [advert_count_row], counts[0].schema
    )
    return union_reports(
        [
            *counts,
            distinct_counts(counted_segments, SECTOR_COUNTS, SEGMENT_MEASURES),
            advert_counts,
        ]
    )


def _build_digest_outputs(
    store: Store, run_date: date, n_added: list[int]
) -> dict[str, DataFrame]:
    tasks = [
        partial(digests.table_totals, store),
        partial(_adverts_due, store, run_date),
    ]
    (totals, due), segments = run_concurrently(store.spark, tasks), store.read(
        SEGMENT_DIGEST
    )
    changed = _changed_segments(store, totals[SECTOR_COUNTS].latest_date or run_date)
    additions = store.read_days(SEGMENT_ADDITIONS, [run_date])
    report = [
        (
            table.name,
            totals[table].n_rows - added,
            added,
            totals[table].n_rows,
            totals[table].latest_date,
        )
        for table, added in zip(CLASSIFIED_TABLES, n_added)
    ]
    return {
        "changed_segments": work_lists.with_high_watermark_from_last_seen(
            changed, segments, run_date
        ),
        "adverts_due": due,
        "segment_growth": segment_growth_from_digest(segments, additions),
        "distinct_counts": _census(store),
        "report": create_small_dataframe(store.spark, report, REPORT_SCHEMA),
    }


def fold_classifieds_day(
    store: Store,
    inbox: IncrementalCaptureSource,
    run_date: date,
    output_dir: str,
    unknown: DataFrame,
) -> DataFrame:
    """Stage one day's changes and publish its outputs without committing. Return the report.

    The ``unknown`` captures are published with the rejects.
    """
    run_dir = f"{output_dir}/classifieds/{run_date}"
    store_before = store.snapshot()
    previous_rejects = VersionedOutput(store.spark, f"{run_dir}/rejects")
    is_processed = inbox.handled("classifieds")
    rejects = loading.load_captures(store, inbox.take("classifieds"), FEEDS).union(
        unknown
    )
    if previous_rejects.exists():
        rejects = rejects.union(previous_rejects.read_table().filter(is_processed))
    added = {
        table: store.read_added(table, since=store_before)
        for table in CLASSIFIED_TABLES
    }
    publish = partial(publish_tables, store.spark, run_dir)
    tasks = [
        partial(digests.update_digests, store),
        partial(_record_additions, store, added[CLASSIFIED_INDEX], run_date),
        partial(
            publish,
            {
                "recent_subregions": _recent_subregions(store, run_date),
                "rejects": rejects,
            },
        ),
    ]
    n_added = run_concurrently(
        store.spark, [*tasks, *(df.count for df in added.values())]
    )[len(tasks) :]
    return publish(_build_digest_outputs(store, run_date, n_added))["report"]


@scratch_tables()
def run_classifieds_day(
    spark: SparkSession,
    run_date: date,
    store_dir: str,
    captures_dir: str,
    output_dir: str,
) -> DataFrame:
    """Load captured pages into the four classifieds tables and return row count metrics for each.

    The next work lists, the rejects and the final counts are published under
    ``<output_dir>/classifieds/<run_date>``. The tables are append-only and are committed atomically at the end.
    A run reads only unprocessed captures, so rerunning on the same folder parses nothing. The rejects and segment
    growth are cumulative across all runs of the day. Only a store's first run scans its full history.
    """
    store = Store(spark, store_dir)
    store.check(*CLASSIFIED_TABLES)
    inbox = IncrementalCaptureSource(store, captures_dir)
    report = fold_classifieds_day(
        store, inbox, run_date, output_dir, loading.unknown_captures(inbox)
    )
    store.commit()
    return report
