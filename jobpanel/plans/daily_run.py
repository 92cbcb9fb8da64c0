"""A single job that combines the daily runs of both sites."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobpanel.execution import run_concurrently, create_small_dataframe
from jobpanel.plans.board_run import fold_board_day
from jobpanel.plans.classifieds_run import fold_classifieds_day
from jobpanel.plans.loading import unknown_captures
from jobpanel.schemas import BIGINT, DATE, STORED_TABLES, TEXT, build_schema
from jobpanel.sources.captures import IncrementalCaptureSource
from jobpanel.sources.store import Store

REPORT_SCHEMA = build_schema(
    run_date=DATE,
    table_name=TEXT,
    new_captures=BIGINT,
    rows_added=BIGINT,
    rows_removed=BIGINT,
    rows_after=BIGINT,
)


def run_day(
    spark: SparkSession,
    run_date: date,
    store_dir: str,
    captures_dir: str,
    output_dir: str,
) -> DataFrame:
    """Process both sites' new captures since the last run and return row count metrics for each table.

    All seven tables and the capture checkpoint are committed atomically, so an interrupted run is safe to retry.
    Rerunning a completed day just returns its recorded report. The sites share no tables and run concurrently.
    """
    store = Store(spark, store_dir)
    checkpoint_key = f"daily run {run_date}"
    if checkpoint_key not in store.finished:
        store.check(*STORED_TABLES)
        inbox = IncrementalCaptureSource(store, captures_dir)
        # Consume unknown captures before either site starts, so they are reported once, always with the classifieds.
        unknown = unknown_captures(inbox)
        tasks = [
            inbox.take("both sites").select("capture_id").distinct().count,
            partial(fold_classifieds_day, store, inbox, run_date, output_dir, unknown),
            partial(fold_board_day, store, inbox, run_date, output_dir),
        ]
        n_new, classifieds_report, board_metrics = run_concurrently(spark, tasks)
        store.finished[checkpoint_key] = [
            *(
                [row.table_name, n_new, row.rows_added, 0, row.rows_after]
                for row in classifieds_report.collect()
            ),
            *(
                [table_name, n_new, *metrics]
                for table_name, (_, *metrics) in board_metrics.items()
            ),
        ]
        store.commit()
    return create_small_dataframe(
        spark,
        [(run_date, *row) for row in store.finished[checkpoint_key]],
        REPORT_SCHEMA,
    )
