"""Check that every query with a SQL equivalent returns the same result in Spark and DuckDB."""

from datetime import date
from functools import partial
from itertools import islice, product

import pytest
from pyspark.sql.pandas.types import from_arrow_type

from jobpanel.execution import run_concurrently
from jobpanel.queries.catalog import all_queries
from jobpanel.queries.sql import duckdb_statements
from jobpanel.schemas import BOARD_ARCHIVE
from tests.support import awkward
from tests.support.compare import assert_same_rows
from tests.support.tables import run_duckdb, write_tables

QUERIES = all_queries()
STATEMENTS = duckdb_statements()


def assert_matches(spark, name, data_dir):
    expected = run_duckdb(data_dir, STATEMENTS[name])
    result_df = QUERIES[name](spark, data_dir)
    assert result_df.dtypes == [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    assert_same_rows(result_df, expected.to_pylist(), about=data_dir)


@pytest.mark.parametrize("name", [name for name in QUERIES if name in STATEMENTS])
def test_query_matches_duckdb(spark, sample_dir, awkward_dir, empty_dir, name):
    data_dirs = (sample_dir, awkward_dir, empty_dir)
    run_concurrently(
        spark,
        [partial(assert_matches, spark, name, data_dir) for data_dir in data_dirs],
    )


@pytest.fixture(scope="module")
def long_text_dir(tmp_path_factory):
    """Write one synthetic advert in three formats, with 60,000 words of requirements and the most frequent last."""
    words = map("".join, product("abcdefghij", repeat=5))
    requirements = [
        ' "a,b\\ '.join(islice(words, 20_000)),
        *islice(words, 20_000),
        " " * 100_000 + "team " * 20_001,
    ]
    day = date(2017, 12, 1)
    advert = {
        "uniqueid": 1,
        "postdate": day,
        "downloaddate": day,
        "jobtitle": "Cook",
        "requirements": requirements,
    }
    quoted = '"' + ">".join(requirements).replace('"', '""') + '"'
    record = ",".join(
        str((advert | {"requirements": quoted}).get(name, ""))
        for name in BOARD_ARCHIVE.columns
    )
    return write_tables(
        tmp_path_factory.mktemp("long"),
        board_snapshots=[advert],
        legacy_jobs=[
            {"row_id": 1, "job_roles": "['Coding']", "requirements": repr(requirements)}
        ],
        csv_records=[
            {
                "record_id": 1,
                "kind": "board_archive",
                "file_name": "long.csv",
                "record": record,
            }
        ],
        word_lists=awkward.WORD_LISTS,
    )


@pytest.mark.parametrize(
    "name",
    [
        "read_board_archives",
        "advert_keywords",
        "term_counts",
        "legacy_feature_table",
        "role_keywords",
    ],
)
def test_long_text_is_not_truncated(spark, long_text_dir, name):
    assert_matches(spark, name, long_text_dir)
