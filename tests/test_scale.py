"""Scalability tests for scan pruning, shuffle counts, skew handling and shared scratch storage."""

import io
import re
from contextlib import redirect_stdout
from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from jobpanel import execution
from jobpanel.execution import (
    run_concurrently,
    repartition_for_write,
    materialize,
    new_scratch_path,
    scratch_tables,
)
from jobpanel.operators.ranking import slice_rows, with_global_row_number
from jobpanel.operators.skew import salted_lookup_join, salts_for_hot_keys
from jobpanel.operators.word_lists import TermSet
from jobpanel.plans.administration import set_up_store
from jobpanel.queries.catalog import all_queries
from jobpanel.schemas import BOARD_TABLES, CAPTURES
from jobpanel.sources.store import Store
from jobpanel.streaming.ingest import ingest_board_adverts
from tests.support.plans import executed_plans, find_scans, find_writes
from tests.support.tables import read_rows, write_parquet_file

QUERIES = all_queries()


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that simulates large tables by disabling automatic broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


@pytest.fixture(scope="module")
def store_dir(spark, awkward_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("store"))
    set_up_store(spark, path, awkward_dir)
    return path


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_join_distributes_hot_and_null_keys_and_matches_unsalted_join(
    large, how
):
    facts_df = large.range(24_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = large.range(12_000).selectExpr("id AS key", "-id AS value")
    joined_df = salted_lookup_join(facts_df, lookup_df, ["key"], ["id"], how)
    expected_df = facts_df.join(lookup_df, "key", how)
    assert sorted(joined_df.collect(), key=lambda row: row.id) == sorted(
        expected_df.collect(), key=lambda row: row.id
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_small_write_uses_multiple_tasks_and_large_write_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = session.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 40) AS day", "md5(string(id))"
    )

    def get_day_task_pairs(threshold_bytes):
        repartitioned_df = repartition_for_write(df, "day", threshold_bytes).withColumn(
            "task", F.spark_partition_id()
        )
        return {(row.day, row.task) for row in repartitioned_df.collect()}

    small_write_pairs = get_day_task_pairs(1 << 30)
    large_write_pairs = get_day_task_pairs(1000)
    assert (
        len(small_write_pairs) == 40
        and len({task for _, task in small_write_pairs}) > 1
    )
    assert len([task for day, task in large_write_pairs if day == 0]) >= 4


def test_global_row_numbers_follow_sort_order_across_partitions(large):
    df = (
        large.range(5000)
        .selectExpr("IF(id = 9, NULL, id * 7919 % 5000) AS value")
        .repartition(5)
    )
    numbered_rows = sorted(
        with_global_row_number(df, [F.desc("value")], start=10)
        .select("position", "value")
        .collect()
    )
    expected = sorted(
        (row.value for row in df.collect()),
        key=lambda value: 1 if value is None else -value,
    )
    assert numbered_rows == list(enumerate(expected, 10))
    assert sorted(slice_rows(df, ["value"], offset=3, limit=2).collect()) == [
        (3, 2),
        (4, 3),
    ]


@pytest.mark.parametrize(
    ("name", "day"),
    [
        ("recent_subregions", "downloaddate"),
        ("changed_segments", "downloaddate"),
        ("classified_revisits", "postdate"),
    ],
)
def test_work_lists_prune_date_partitions(large, store_dir, name, day):
    assert re.search(
        rf"PartitionFilters: \[[^]]*{day}#\d+ (>=|IN)",
        get_query_plan(QUERIES[name](large, store_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "classified_vacancy_features",
        "advert_survival",
        "market_tightness",
        "pageview_growth",
    ],
)
def test_metric_queries_prune_description_column(large, store_dir, name):
    assert "description" not in get_query_plan(QUERIES[name](large, store_dir))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("board_flags", 0),
        ("board_revisits", 0),
        ("board_categories", 0),
        ("skill_scores", 1),
        ("pageview_growth", 1),
        ("changed_segments", 1),
        ("term_counts", 2),
        ("application_funnel", 2),
    ],
)
def test_hash_shuffle_count(large, awkward_dir, name, shuffles):
    assert (
        get_query_plan(QUERIES[name](large, awkward_dir)).count(
            "Exchange hashpartitioning"
        )
        == shuffles
    )


def test_classifieds_outputs_share_one_snapshot_scan(large, awkward_dir):
    with executed_plans(large) as plans:
        QUERIES["classifieds_daily_run"](large, awkward_dir)
    scans = find_scans(plans, "classified_snapshots.parquet")
    assert sorted("In(downloaddate" in scan for scan in scans) == [False, True]
    assert all(
        "LessThanOrEqual(capture_id" in scan
        for scan in find_scans(plans, "captures.parquet")
        if "html" in scan
    )


def test_board_run_writes_each_table_once(large, awkward_dir):
    with executed_plans(large) as plans:
        QUERIES["board_daily_run"](large, awkward_dir)
    assert [
        len(find_writes(plans, f"/{table.name}/batch=")) for table in BOARD_TABLES
    ] == [1, 1, 1]


def test_export_scans_and_writes_snapshots_once(large, awkward_dir):
    with executed_plans(large) as plans:
        QUERIES["export_ad_details"](large, awkward_dir)
    (write,) = find_writes(plans, "/")
    assert (
        len(find_scans(plans, "classified_snapshots.parquet")) == 1 and "CSV" in write
    )


@pytest.mark.parametrize(
    "name",
    [
        "export_ad_details",
        "board_daily_run",
        "board_daily_summary",
        "occupation_guide",
        "skill_bundles",
    ],
)
def test_job_cleans_up_scratch_tables(spark, awkward_dir, tmp_path, name):
    with mock.patch.object(execution, "_checkpoint_root", return_value=str(tmp_path)):
        QUERIES[name](spark, awkward_dir).collect()
    assert list(tmp_path.glob("output-*")) and not list(tmp_path.glob("table-*"))


def test_failed_job_cleans_up_scratch_tables_from_all_threads(spark):
    with pytest.raises(ZeroDivisionError), scratch_tables():
        scratch_dfs = run_concurrently(spark, [lambda: materialize(spark.range(1))] * 2)
        paths = [Path(urlsplit(df.inputFiles()[0]).path) for df in scratch_dfs]
        assert all(path.exists() for path in paths)
        raise ZeroDivisionError
    assert not any(path.exists() for path in paths)


def test_board_summary_scans_each_table_once(large, awkward_dir):
    with executed_plans(large) as plans:
        QUERIES["board_daily_summary"](large, awkward_dir)
    assert [
        len(find_scans(plans, f"{name}.parquet"))
        for name in ("board_snapshots", "board_archive")
    ] == [1, 1]


@pytest.mark.parametrize("name", ["classified_revisits", "listing_cutoff"])
def test_work_lists_use_semi_join_instead_of_aggregating_all_adverts(
    large, awkward_dir, name
):
    plan = get_query_plan(QUERIES[name](large, awkward_dir))
    assert "LeftSemi" in plan and "Aggregate(keys=[uniqueadid" not in plan


def test_micro_batch_pushes_down_filters_to_key_and_reject_scans(
    large, awkward_dir, tmp_path
):
    store_dir = Store(large, awkward_dir).clone(f"{tmp_path}/store").root
    input_dir = f"{tmp_path}/inbox"
    # The second batch must add rows because Spark optimizes away the plan for an empty load.
    for batch_id, n_captures in enumerate([300, None]):
        write_parquet_file(
            f"{input_dir}/{batch_id}.parquet",
            CAPTURES,
            read_rows(awkward_dir, "captures")[:n_captures],
        )
        with executed_plans(large) as plans:
            ingest_board_adverts(large, store_dir, input_dir)
    key_scans = find_scans(plans, "/board_snapshots")
    reject_scans = find_scans(plans, "/rejected_captures/")
    assert key_scans and all("In(downloaddate" in scan for scan in key_scans)
    assert reject_scans and all(
        "GreaterThanOrEqual(capture_id" in scan for scan in reject_scans
    )


def test_snapshot_micro_batch_prunes_index_partitions_by_post_date(large, store_dir):
    with executed_plans(large) as plans:
        QUERIES["stream_sector_demand"](large, store_dir)
    (scan,) = find_scans(plans, "/classified_index/")
    assert re.search(r"PartitionFilters: \[[^]]*postdate#\d+ IN", scan)


def test_large_word_list_is_broadcast_instead_of_inlined_in_plan(large):
    terms = TermSet(large.range(50_000).selectExpr("concat('w', id) AS term"))
    filtered_df = terms.keep(
        large.sql("SELECT array('w7', 'x', 'w7') AS words"), "words", into="words"
    )
    assert (
        "BroadcastHashJoin" in get_query_plan(filtered_df)
        and len(get_query_plan(filtered_df)) < 5000
    )
    assert filtered_df.first().words == ["w7", "w7"]


def test_all_hot_keys_are_salted_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    facts_df = session.range(300_000).selectExpr(
        "id", "IF(id < 1000, id, id % 300) AS key"
    )
    assert [len(salts) for salts in salts_for_hot_keys(facts_df, ["key"], ["id"])] == [
        300,
        0,
    ]
    assert salts_for_hot_keys(facts_df.filter("id < 0"), ["key"]) == [{}]
    lookup_df = session.range(500).selectExpr("id AS key", "id AS value")
    assert (
        salted_lookup_join(facts_df, lookup_df, ["key"], ["id"], "inner")
        .filter("key = value")
        .count()
        == 299_500
    )


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "spark://master.example:7077"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "table")
