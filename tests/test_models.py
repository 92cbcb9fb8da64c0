"""Test the regression and forecast against dense NumPy fits on features computed with DuckDB."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobpanel.functions.statistics import two_sided_p_value
from jobpanel.operators.applicants import REGRESSORS
from jobpanel.operators.feature_table import with_attribute_features
from jobpanel.operators.least_squares import fit_least_squares
from jobpanel.plans import analyses
from jobpanel.queries.board import applicant_forecast
from jobpanel.queries.legacy import applicant_regression
from jobpanel.queries.sql import duckdb_statements
from jobpanel.schemas import BOARD_ARCHIVE, BOARD_COUNTERS
from jobpanel.sources.outputs import VersionedOutput
from jobpanel.sources.store import Store
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows, run_duckdb, write_tables

SPLIT_DATE = date(2017, 12, 1)
SLOT_PREFIXES = {"industry": "indtype", "role": "jobrole"}


def get_regression_terms(rows):
    dummy_terms = [
        f"{kind}:{category}"
        for kind, prefix in SLOT_PREFIXES.items()
        for category in sorted({row[f"{prefix}0"] for row in rows} - {None})
    ]
    return [
        "const",
        *REGRESSORS,
        *(
            term
            for term in dummy_terms
            if term not in ("industry:Software", "role:Engineering")
        ),
    ]


def build_design_matrix(rows, terms):
    def get_term_value(row, term):
        kind, is_dummy, category = term.partition(":")
        return (
            category in [row[f"{SLOT_PREFIXES[kind]}{slot}"] for slot in range(3)]
            if is_dummy
            else row.get(term, 1)
        )

    return np.array(
        [[get_term_value(row, term) for term in terms] for row in rows], dtype=float
    ).reshape(-1, len(terms))


def test_regression_matches_numpy_ols(spark, data_dir):
    rows = run_duckdb(data_dir, duckdb_statements()["legacy_feature_table"]).to_pylist()
    train_rows = [
        row
        for row in rows
        if row["num_applicants"] is not None and row["days_posted"] is not None
    ]
    terms = get_regression_terms(rows)
    independent_columns = []
    expected = []
    matrix = build_design_matrix(train_rows, terms)
    labels = build_design_matrix(train_rows, ["num_applicants"])[:, 0]
    if train_rows:
        for column in range(len(terms)):
            if np.linalg.matrix_rank(matrix[:, [*independent_columns, column]]) > len(
                independent_columns
            ):
                independent_columns.append(column)
        matrix = matrix[:, independent_columns]
        degrees_of_freedom = len(train_rows) - len(independent_columns)
        coefficients, (rss,), *_ = np.linalg.lstsq(matrix, labels)
        std_errors = np.sqrt(
            np.diag(np.linalg.inv(matrix.T @ matrix)) * rss / degrees_of_freedom
        )
        fit_stats = {
            "n_obs": len(train_rows),
            "r_squared": 1 - rss / (labels.var() * len(labels)),
        }
        for column, coefficient, std_error in zip(
            independent_columns, coefficients, std_errors
        ):
            p_value = two_sided_p_value(coefficient / std_error, degrees_of_freedom)
            estimate = {
                "coefficient": coefficient,
                "std_error": std_error,
                "t_value": coefficient / std_error,
            }
            expected.append(
                {
                    "term": terms[column],
                    **estimate,
                    "p_value": p_value * (p_value >= 1e-6),
                    **fit_stats,
                }
            )
    assert_same_rows(applicant_regression(spark, data_dir), expected)


@pytest.mark.parametrize("t_value", [0.0, 0.3, -1.96, 4.5, 60.0])
def test_p_values_match_closed_forms(t_value):
    abs_t = abs(t_value)
    assert two_sided_p_value(t_value, 1) == pytest.approx(
        1 - 2 * math.atan(abs_t) / math.pi, rel=1e-9
    )
    assert two_sided_p_value(t_value, 2) == pytest.approx(
        1 - abs_t / math.sqrt(2 + abs_t**2), rel=1e-9
    )
    assert two_sided_p_value(t_value, 10**13) == pytest.approx(
        math.erfc(abs_t / math.sqrt(2)), rel=1e-9
    )


@pytest.mark.parametrize(
    ("freedom", "critical"),
    [(5, 2.5705818356), (30, 2.0422724563), (1000, 1.9623390808)],
)
def test_p_values_match_tabulated_critical_values(freedom, critical):
    assert two_sided_p_value(critical, freedom) == pytest.approx(0.05, rel=1e-8)


def test_collinear_terms_are_dropped_and_perfect_fit_has_null_std_errors(spark):
    df = spark.range(30_000, numPartitions=40).selectExpr(
        "id AS x",
        "0 AS zero",
        "3 * id + 1 AS again",
        "id % 2 AS odd",
        "IF(id = 5, NULL, 7 + 2 * id - id % 2) AS y",
    )
    terms = ["zero", "x", "again", "odd"]
    fit = fit_least_squares(df, "y", terms, F.array(*terms))
    assert {row.term: row.coefficient for row in fit.estimates} == pytest.approx(
        {"const": 7, "x": 2, "odd": -1}
    )
    assert {row.std_error for row in fit.estimates} == {None}
    assert (fit.n_obs, fit.r_squared) == (29_999, pytest.approx(1))


@pytest.mark.parametrize("constant", [0, 5])
def test_constant_label_has_null_r_squared(spark, constant):
    fit = fit_least_squares(
        spark.range(9).selectExpr("id", f"{constant} AS y"), "y", ["id"], F.array("id")
    )
    assert fit.r_squared is None
    assert fit.estimates[0] == ("const", pytest.approx(constant), None, None, None)


def test_forecast_beats_ols_baseline_on_held_out_adverts(spark, sample_dir, tmp_path):
    statements = duckdb_statements()
    rows = run_duckdb(
        sample_dir,
        f"""FROM ({statements["board_feature_table"]}) SEMI JOIN ({statements["distinct_board_rows"]})
            USING (source, uniqueid, postdate, downloaddate) WHERE fulltime IS NOT NULL""",
    ).to_pylist()
    labelled_rows = [row for row in rows if row["num_applicants"] is not None]
    train_rows, test_rows = (
        [row for row in labelled_rows if (row["postdate"] >= SPLIT_DATE) == is_test]
        for is_test in (False, True)
    )
    terms = get_regression_terms(train_rows)
    test_labels = build_design_matrix(test_rows, ["num_applicants"])
    coefficients = np.linalg.lstsq(
        build_design_matrix(train_rows, terms),
        build_design_matrix(train_rows, ["num_applicants"]),
    )[0]
    baseline_mse = np.mean(
        (
            np.maximum(build_design_matrix(test_rows, terms) @ coefficients, 0)
            - test_labels
        )
        ** 2
    )

    forecast = analyses.publish_applicant_forecast(
        spark, SPLIT_DATE, sample_dir, str(tmp_path)
    ).collect()
    forecast_mse = np.mean(
        [
            (row.predicted - row.num_applicants) ** 2
            for row in forecast
            if row.num_applicants is not None
        ]
    )
    assert len(forecast) == sum(row["postdate"] >= SPLIT_DATE for row in rows)
    assert all(0 <= row.predicted < math.inf for row in forecast)
    assert forecast_mse < 0.9 * baseline_mse and forecast_mse < test_labels.var()
    reported_metrics = (
        VersionedOutput(spark, f"{tmp_path}/applicant_forecast_error")
        .read_table()
        .first()
    )
    assert reported_metrics.mean_squared_error == pytest.approx(forecast_mse)

    store = Store(spark, sample_dir)
    archived_df = store.read(BOARD_ARCHIVE).filter(
        f"jobtitle IS NOT NULL AND postdate >= '{SPLIT_DATE}'"
    )
    model = analyses.load_applicant_model(spark, str(tmp_path))
    rescored_df = model.predict(
        with_attribute_features(archived_df, analyses.read_word_lists(store))
    )
    prediction_by_key = {row[:3]: row.predicted for row in forecast}
    rescored_rows = rescored_df.select(*BOARD_ARCHIVE.key, "predicted").collect()
    assert rescored_rows and all(
        row.predicted == pytest.approx(prediction_by_key[row[:3]])
        for row in rescored_rows
    )


def test_held_out_counters_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    tables = {
        name: read_rows(awkward_dir, name)
        for name in ("board_snapshots", "board_archive", "word_lists")
    }
    for row in tables["board_snapshots"] + tables["board_archive"]:
        if row["postdate"] >= SPLIT_DATE:
            row.update(dict.fromkeys(BOARD_COUNTERS, 12345))
    altered_forecast_df = applicant_forecast(
        spark, write_tables(tmp_path, **tables)
    ).drop("num_applicants")
    assert_same_rows(
        altered_forecast_df,
        applicant_forecast(spark, awkward_dir).drop("num_applicants"),
    )


def test_forecast_is_zero_without_training_data(spark, tmp_path):
    advert = {
        "uniqueid": 1,
        "postdate": SPLIT_DATE,
        "downloaddate": SPLIT_DATE,
        "jobtitle": "Cook",
        "num_applicants": 9,
    }
    forecast_df = applicant_forecast(
        spark, write_tables(tmp_path, board_snapshots=[advert])
    )
    assert forecast_df.collect() == [(1, SPLIT_DATE, SPLIT_DATE, 9, 0.0)]
