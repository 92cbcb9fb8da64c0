"""Streaming jobs that update output tables as observations and captures arrive.

Each micro-batch publishes absolute values rather than deltas, and replaying one after a restart is idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpanel.execution import create_small_dataframe
from jobpanel.functions.dates import local_date, local_time, week_start
from jobpanel.operators.advert_life import advert_state
from jobpanel.operators.captures import fetch_failed
from jobpanel.operators.classifieds import sector_vacancies, with_vacancy_features
from jobpanel.schemas import CAPTURES, CLASSIFIED_INDEX, CLASSIFIED_SNAPSHOTS
from jobpanel.sources.outputs import VersionedOutput
from jobpanel.streaming.streams import (
    TriggerConfig,
    iter_table_streams,
    read_stream,
    run_stream,
)
from jobpanel.streaming.upserts import UpsertTable

_WEEK_SECTOR_KEYS = ("week_start", "jobsector")


def aggregate_weekly_sector_totals(
    snapshots_df: DataFrame, index: DataFrame
) -> DataFrame:
    """Aggregate totals by observation week and sector. The index is filtered to the observations' post dates."""
    filtered_index_df = index.filter(
        F.col("postdate").isin(snapshots_df.agg(F.collect_set("postdate")).first()[0])
    )
    vacancies_df = sector_vacancies(
        with_vacancy_features(snapshots_df), filtered_index_df
    )
    return vacancies_df.groupBy(
        week_start("downloaddate").alias("week_start"), "jobsector"
    ).agg(
        F.count("*").alias("n_obs"),
        F.sum("fulltime").alias("n_fulltime"),
        F.sum("bachelor_degree").alias("n_degree"),
        F.count("comp").alias("n_paid"),
        F.sum("comp").alias("total_pay"),
    )


def _aggregate_sector_demand(totals_df: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(col_name).alias(col_name)
        for col_name in totals_df.columns
        if col_name not in _WEEK_SECTOR_KEYS
    )
    return (
        totals_df.groupBy(*_WEEK_SECTOR_KEYS)
        .agg(*sum_exprs)
        .withColumn("mean_pay", F.try_divide("total_pay", "n_paid"))
    )


def _add_to_sector_demand(
    output: VersionedOutput,
    index: DataFrame,
    stream: str,
    batch: DataFrame,
    number: int,
) -> None:
    """Merge a micro-batch into the published totals. Each version records its batch ID to prevent double counting."""
    last_commit = output.note(output.latest()) if output.exists() else {}
    is_continuation = last_commit.get("stream") == stream and number > 0
    if is_continuation and last_commit["batch"] >= number:
        return
    totals_df = aggregate_weekly_sector_totals(batch, index)
    if is_continuation:
        totals_df = totals_df.union(output.read_table().select(*totals_df.columns))
    with output.new_edition({"stream": stream, "batch": number}) as version_path:
        _aggregate_sector_demand(totals_df).write.parquet(f"{version_path}/parquet")


def fetch_health(captures: DataFrame) -> DataFrame:
    """Count captures and failures by local hour and page kind, deduplicating on ``capture_id``."""
    fetches_df = captures.select(
        "capture_id",
        local_date("fetched_at").alias("fetch_date"),
        F.hour(local_time("fetched_at")).alias("fetch_hour"),
        "kind",
        fetch_failed().alias("failed"),
    )
    return (
        fetches_df.dropDuplicates(["capture_id"])
        .groupBy("fetch_date", "fetch_hour", "kind")
        .agg(F.count("*").alias("n_captures"), F.count_if("failed").alias("n_failed"))
        .withColumn("failure_rate", F.try_divide("n_failed", "n_captures"))
    )


def track_sector_demand(
    spark: SparkSession,
    store_dir: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update ``sector_demand`` from the classified observations appended to the store.

    The table holds total, full-time and degree-required vacancy counts and mean pay per week and sector. Sectors
    are looked up in the store's index as of the time each observation is read.
    """
    path = f"{output_dir}/sector_demand"
    output = VersionedOutput(spark, path)
    for store, observations_df, checkpoint_name, trigger_config in iter_table_streams(
        spark, store_dir, CLASSIFIED_SNAPSHOTS, pace
    ):
        merge_batch = partial(
            _add_to_sector_demand, output, store.read(CLASSIFIED_INDEX), checkpoint_name
        )
        run_stream(
            observations_df, merge_batch, f"{path}/{checkpoint_name}", trigger_config
        )
        if not output.exists():
            merge_batch(
                create_small_dataframe(spark, [], CLASSIFIED_SNAPSHOTS.schema), 0
            )
    return output.read_table().drop("n_paid", "total_pay")


def track_fetch_health(
    spark: SparkSession,
    captures_dir: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update ``fetch_health`` from incoming captures."""
    path = f"{output_dir}/fetch_health"
    health_df = fetch_health(read_stream(spark, captures_dir, CAPTURES, pace))
    output = VersionedOutput(spark, path)
    run_stream(
        health_df,
        lambda batch_df, _: output.write_table(batch_df),
        f"{path}/_checkpoint",
        pace,
        mode="complete",
    )
    return (
        output.read_table()
        if output.exists()
        else create_small_dataframe(spark, [], health_df.schema)
    )


def track_advert_state(
    spark: SparkSession,
    store_dir: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update ``advert_state`` (one row per classified advert), upserting only the adverts in each micro-batch."""
    path = f"{output_dir}/advert_state"
    table = UpsertTable(spark, path, key=["uniqueadid"])
    for _, observations_df, checkpoint_name, trigger_config in iter_table_streams(
        spark, store_dir, CLASSIFIED_SNAPSHOTS, pace
    ):
        state_df = advert_state(observations_df)
        run_stream(
            state_df,
            lambda updates_df, _: table.upsert(updates_df),
            f"{path}/{checkpoint_name}",
            trigger_config,
            mode="update",
        )
    return (
        table.read()
        if table.exists()
        else create_small_dataframe(spark, [], state_df.schema)
    )
