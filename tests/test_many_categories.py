"""Test that every job that encodes categories preserves all 5,000 values of a high-cardinality column."""

import csv
from datetime import date

import pytest

from jobpanel.plans import analyses
from jobpanel.queries.board import applicant_forecast
from jobpanel.queries.legacy import applicant_regression
from tests.support.tables import write_tables

N_ROLES = 5000
ROLES = [f"role {number:04d}" for number in range(N_ROLES)]
OLD, NEW = date(2017, 11, 1), date(2017, 12, 1)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write adverts whose applicant count increases by one with each role index."""
    board_rows = [
        {
            "uniqueid": n,
            "postdate": day,
            "downloaddate": day,
            "jobtitle": "a",
            "roles": [role],
            "num_applicants": n,
        }
        for day, step in ((OLD, 1), (NEW, 100))
        for n, role in list(enumerate(ROLES))[::step]
    ]
    applicant_counts = [
        *((role, n + 10) for n, role in enumerate(ROLES)),
        ("Engineering", 9),
        ("Engineering", 11),
    ]
    legacy_rows = [
        {
            "row_id": row_id,
            "job_roles": repr([role]),
            "postdate": "8/1/2017",
            "num_applicants": str(n),
        }
        for row_id, (role, n) in enumerate(applicant_counts)
    ]
    return write_tables(
        tmp_path_factory.mktemp("roles"),
        board_snapshots=board_rows,
        legacy_jobs=legacy_rows,
    )


def assert_each_line_flags_its_own_role(folder, id_column, expected_count):
    row_count = 0
    for path in folder.rglob("csv/part-*"):
        with path.open(newline="") as file:
            reader = csv.reader(file)
            header = next(reader)
            assert header[-N_ROLES:] == [
                f"role{n + (id_column == 'row_id')}_role_{n:04d}"
                for n in range(N_ROLES)
            ]
            for row in reader:
                row_id, flags, row_count = (
                    int(row[header.index(id_column)]),
                    row[-N_ROLES:],
                    row_count + 1,
                )
                assert len(row) == len(header) and flags.count("1") == (
                    row_id < N_ROLES
                )
                assert row_id >= N_ROLES or flags[row_id] == "1"
    assert row_count == expected_count


def test_board_feature_table(spark, data_dir, tmp_path):
    features_df = analyses.publish_board_features(spark, NEW, data_dir, str(tmp_path))
    assert_each_line_flags_its_own_role(tmp_path, "uniqueid", features_df.count())


def test_legacy_feature_table(spark, data_dir, tmp_path):
    analyses.publish_legacy_features(spark, NEW, data_dir, str(tmp_path))
    assert_each_line_flags_its_own_role(tmp_path, "row_id", N_ROLES + 2)


def test_category_dummies(spark, data_dir, tmp_path):
    flags_df = analyses.publish_category_dummies(spark, data_dir, str(tmp_path))
    valid_df = flags_df.filter(
        f"size(role_flags) = {N_ROLES} AND array_position(role_flags, 1) = uniqueid + 1"
    )
    assert_each_line_flags_its_own_role(tmp_path, "uniqueid", valid_df.count())


def test_regression(spark, data_dir):
    estimates = {
        row.term: row for row in applicant_regression(spark, data_dir).collect()
    }
    assert estimates.pop("const").coefficient == pytest.approx(10)
    assert sorted(estimates) == [f"role:{role}" for role in ROLES]
    assert [estimates[f"role:{role}"].coefficient for role in ROLES] == pytest.approx(
        range(N_ROLES), abs=1e-5
    )
    assert [row.std_error for row in estimates.values()] == pytest.approx(
        [3**0.5] * N_ROLES, rel=1e-4
    )


def test_forecast(spark, data_dir):
    forecast = applicant_forecast(spark, data_dir).collect()
    assert len(forecast) == 50 and all(
        row.predicted == pytest.approx(row.uniqueid, abs=1e-4) for row in forecast
    )
