"""Helpers for comparing query results regardless of row order."""

import math

from pyspark.sql import DataFrame


def collect_rows(result):
    """Return a DataFrame or an iterable of row dictionaries as a list of dictionaries."""
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def _sort_rows(rows):
    float_columns = {
        name for row in rows for name, value in row.items() if isinstance(value, float)
    }
    return sorted(
        rows,
        key=lambda row: repr(
            [row[name] for name in sorted(row) if name not in float_columns]
        ),
    )


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-7, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(result, expected, about="rows"):
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = _sort_rows(collect_rows(result))
    expected = _sort_rows(collect_rows(expected))
    for row, expected_row in zip(actual, expected):
        assert (
            row.keys() == expected_row.keys()
        ), f"{about}: columns differ in {row.keys() ^ expected_row.keys()}"
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_match(row[name], expected_row[name])
        }
        assert (
            not mismatches
        ), f"{about}: (found, expected) {mismatches} in {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{about}: found {len(actual)} rows, expected {len(expected)}"
