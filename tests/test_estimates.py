"""Check that approximate aggregations stay within their documented error bounds."""

import re
from collections import Counter, defaultdict

import pytest

from jobpanel.operators.estimates import approx_distinct_by_period, frequent_terms
from jobpanel.queries import classifieds
from jobpanel.queries.sql import duckdb_statements
from tests.support.tables import read_rows, run_duckdb


def test_approx_reach_is_close_to_exact_distinct_counts(spark, data_dir):
    rows_by_period = defaultdict(list)
    for row in read_rows(data_dir, "classified_snapshots"):
        for period in (str(row["downloaddate"]), f"{row['downloaddate']:%Y-%m}", "all"):
            rows_by_period[period].append(row)
    estimates = classifieds.approx_daily_reach(spark, data_dir).collect()
    assert sorted(estimate.period for estimate in estimates) == sorted(rows_by_period)
    for estimate in estimates:
        rows = rows_by_period[estimate.period]
        assert estimate.n_obs == len(rows)
        assert estimate.n_adverts == pytest.approx(
            len({row["uniqueadid"] for row in rows}), rel=0.03
        )
        assert estimate.n_posters == pytest.approx(
            len({row["userhref"] for row in rows} - {None}), rel=0.03
        )


def test_approx_reach_is_accurate_at_high_cardinality(spark):
    snapshots = spark.range(900_000).selectExpr(
        "date_add(DATE '2017-12-01', int(id % 3)) AS downloaddate",
        "id DIV 3 AS uniqueadid",
        "string(NULL) AS userhref",
    )
    for estimate in approx_distinct_by_period(snapshots).collect():
        assert (estimate.n_adverts, estimate.n_posters) == (
            pytest.approx(300_000, rel=0.03),
            0,
        )


def test_pay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    pay = defaultdict(list)
    for row in run_duckdb(
        data_dir, duckdb_statements()["classified_vacancies"]
    ).to_pylist():
        if row["jobsector"] is not None and row["compensation"] is not None:
            pay[row["jobsector"]].append(row["compensation"])
    estimates = classifieds.approx_pay_quantiles(spark, data_dir).collect()
    assert {row.jobsector: row.n_obs for row in estimates} == {
        sector: len(values) for sector, values in pay.items()
    }
    for row in estimates:
        values = pay[row.jobsector]
        for quantile, estimate in {0.1: row.p10, 0.5: row.p50, 0.9: row.p90}.items():
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.005) * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.005) * len(values) - 1
            )


def assert_frequent_terms(estimates, texts):
    exact_counts = Counter(
        word
        for text in texts
        for word in re.split("[ >]", text or "")
        if len(word) >= 4
    )
    total = exact_counts.total()
    assert {word for word, n in exact_counts.items() if n >= 0.002 * total} <= {
        row.term for row in estimates
    }
    for row in estimates:
        assert row.total_words == total and exact_counts[row.term] >= 0.0018 * total
        assert 0 <= exact_counts[row.term] - row.n <= 0.0002 * total


def test_frequent_terms_are_within_error_bounds(spark, data_dir):
    texts = [row["description"] for row in read_rows(data_dir, "classified_snapshots")]
    assert_frequent_terms(
        classifieds.approx_frequent_terms(spark, data_dir).collect(), texts
    )


def test_frequent_term_skewed_to_one_partition_is_found_among_rare_terms(spark):
    text_expr = "concat('rare', id, ' ', IF(id < 260 OR id % 9000 = 0, 'local', concat('word', id % 700)))"
    snapshots = spark.range(60_000, numPartitions=6).selectExpr(
        f"{text_expr} AS description"
    )
    estimates = frequent_terms(snapshots).collect()
    assert [row.term for row in estimates] == ["local"]
    assert_frequent_terms(estimates, [row.description for row in snapshots.collect()])
