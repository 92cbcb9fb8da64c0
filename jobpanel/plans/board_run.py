"""The daily board run and its backfill for missed days."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpanel.execution import (
    run_concurrently,
    materialize,
    scratch_tables,
    create_small_dataframe,
)
from jobpanel.operators.upkeep import retiring_ids, rows_to_archive
from jobpanel.operators.work_lists import board_high_watermark, board_revisits
from jobpanel.plans import loading
from jobpanel.plans.purging import Purge, plan_purges
from jobpanel.plans.retirement import roll_over_archive
from jobpanel.schemas import (
    BIGINT,
    BOARD_ARCHIVE,
    BOARD_INDEX,
    BOARD_SNAPSHOTS,
    BOARD_TABLES,
    DATE,
    TEXT,
    build_schema,
)
from jobpanel.sources.captures import IncrementalCaptureSource
from jobpanel.sources.outputs import publish_tables
from jobpanel.sources.store import Store

FEEDS = (loading.BOARD_INDEX_FEED, loading.BOARD_ADVERT_FEED)

REPORT_SCHEMA = build_schema(
    run_date=DATE,
    table_name=TEXT,
    rows_before=BIGINT,
    rows_added=BIGINT,
    rows_removed=BIGINT,
    rows_after=BIGINT,
)


def _row_count_metrics(n_before: int, n_added: int, n_after: int) -> list[int]:
    return [n_before, n_added, n_before + n_added - n_after, n_after]


def _retired_ids(
    store: Store, new_observations: DataFrame, run_date: date
) -> DataFrame:
    """Return the distinct ids to purge from the live tables: those already archived or flagged ``retire_today``."""
    live = store.read(BOARD_SNAPSHOTS).union(new_observations)
    retiring = retiring_ids(live, run_date).withColumn("retire_today", F.lit(True))
    ids = retiring.union(store.read(BOARD_ARCHIVE).select("uniqueid", F.lit(False)))
    return materialize(
        ids.groupBy("uniqueid").agg(F.bool_or("retire_today").alias("retire_today"))
    )


def _load_and_purge(purge: Purge, new_rows: DataFrame) -> list[int]:
    n_new = new_rows.count()
    purge.apply(new_rows if n_new else None)
    return _row_count_metrics(
        purge.n_rows, n_new, purge.store.read(purge.table).count()
    )


def _archive_retiring_adverts(
    store: Store, live: DataFrame, retiring: DataFrame, run_date: date, output_dir: str
) -> list[int]:
    store_before = store.snapshot()
    archive = store.read(BOARD_ARCHIVE)
    if not retiring.isEmpty():
        store.append(BOARD_ARCHIVE, rows_to_archive(live, archive, retiring))
    added = store.read_added(BOARD_ARCHIVE, since=store_before)
    roll_over_archive(store, run_date, output_dir)
    return _row_count_metrics(
        *run_concurrently(
            store.spark,
            [df.count for df in (archive, added, store.read(BOARD_ARCHIVE))],
        )
    )


@scratch_tables()
def fold_board_day(
    store: Store,
    inbox: IncrementalCaptureSource,
    run_date: date,
    output_dir: str,
    fetched_before: date | None = None,
) -> dict[str, list[int]]:
    """Stage one day's changes without committing. A completed day is skipped and returns its recorded metrics.

    Each table is written at most once: a live table's new rows are written with the retained rows of the folders
    affected by the purge, and only those folders are read in full. No rows are written if there is no new data and
    no advert retires. Returns each table's row counts as ``[before, added, removed, after]``.
    """
    checkpoint_key = f"board run {run_date}"
    if checkpoint_key in store.finished:
        return store.finished[checkpoint_key]
    captures = inbox.take("board", fetched_before)
    loaded = {}
    rejects = loading.load_captures(
        store,
        captures,
        FEEDS,
        lambda table, df: loaded.update({table: materialize(df)}),
    )
    retired = _retired_ids(store, loaded[BOARD_SNAPSHOTS], run_date)
    purges = plan_purges(store, retired)
    archive_candidates = (
        purges[BOARD_SNAPSHOTS].rows_at_stake().union(loaded[BOARD_SNAPSHOTS])
    )
    publish = partial(publish_tables, store.spark, f"{output_dir}/board/{run_date}")

    def update_index() -> list[int]:
        metrics = _load_and_purge(purges[BOARD_INDEX], loaded[BOARD_INDEX])
        index = store.read(BOARD_INDEX)
        publish(
            {
                "high_water": board_high_watermark(index, run_date),
                "adverts_due": board_revisits(index, run_date),
            }
        )
        return metrics

    tasks = [
        update_index,
        partial(_load_and_purge, purges[BOARD_SNAPSHOTS], loaded[BOARD_SNAPSHOTS]),
        partial(
            _archive_retiring_adverts,
            store,
            archive_candidates,
            retired.filter("retire_today"),
            run_date,
            output_dir,
        ),
        partial(publish, {"rejects": rejects.union(loading.unknown_captures(inbox))}),
    ]
    store.finished[checkpoint_key] = {
        table.name: metrics
        for table, metrics in zip(BOARD_TABLES, run_concurrently(store.spark, tasks))
    }
    return store.finished[checkpoint_key]


def run_board_day(
    spark: SparkSession,
    run_date: date,
    store_dir: str,
    captures_dir: str,
    output_dir: str,
) -> DataFrame:
    """Load captured pages, archive and purge ended adverts, and roll over the archive on the first of the month.

    Returns row count metrics for the three tables. The high watermark, the adverts due and the rejects are
    published under ``<output_dir>/board/<run_date>``. All tables are committed atomically at the end. A run reads
    only unprocessed captures and skips a completed day; late-arriving captures are loaded by the next day's run.
    """
    return backfill_board(
        spark, run_date, run_date, store_dir, captures_dir, output_dir
    ).drop("run_date")


def backfill_board(
    spark: SparkSession,
    first_date: date,
    last_date: date,
    store_dir: str,
    captures_dir: str,
    output_dir: str,
) -> DataFrame:
    """Backfill the board run over a date range, resuming from the first incomplete day.

    Each day loads the captures fetched on that day. Captures before the range are assigned to the first day, and
    those after it to the last. Folders written and then superseded during this backfill are deleted at the end.
    """
    if last_date < first_date:
        raise ValueError(
            f"The range of run dates ends on {last_date}, before it begins on {first_date}."
        )
    store = Store(spark, store_dir)
    store.check(*BOARD_TABLES)
    inbox = IncrementalCaptureSource(store, captures_dir)
    report = []
    for offset in range((last_date - first_date).days + 1):
        run_date = first_date + timedelta(days=offset)
        next_day = run_date + timedelta(days=1) if run_date < last_date else None
        metrics = fold_board_day(
            store, inbox, run_date, output_dir, fetched_before=next_day
        )
        store.commit()
        report += [
            (run_date, table.name, *metrics[table.name]) for table in BOARD_TABLES
        ]
    if first_date < last_date:
        run_concurrently(
            spark, [partial(store.discard_own_unused, table) for table in BOARD_TABLES]
        )
    return create_small_dataframe(spark, report, REPORT_SCHEMA)
