"""Check the corpus queries that can be expressed in SQL against their DuckDB equivalents."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_type

from jobpanel.llm import queries, statements
from tests.llm.corpora import generate_edge_case_corpus
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory, sample_texts):
    """Write the sample and synthetic edge-case texts as both documents and pages, and return the directory."""
    data_dir = tmp_path_factory.mktemp("tangled")
    texts = [text for _, text in (*generate_edge_case_corpus(seed=3), *sample_texts)]
    ids = range(-20, len(texts) - 20)
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"page_id": ids, "url": list(map(str, ids)), "html": texts}),
        data_dir / "pages.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.near_duplicate_groups,
            statements.NEAR_DUPLICATE_GROUPS_SQL,
            id="near_duplicate_groups",
        ),
        pytest.param(
            queries.repeated_passages,
            statements.REPEATED_PASSAGES_SQL,
            id="repeated_passages",
        ),
        pytest.param(
            queries.repeated_strings,
            statements.REPEATED_STRINGS_SQL,
            id="repeated_strings",
        ),
        pytest.param(
            queries.archive_round_trip,
            statements.ARCHIVE_ROUND_TRIP_SQL,
            id="archive_round_trip",
        ),
    ],
)
def test_query_matches_duckdb(spark, tangled_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{tangled_dir}/{name}.parquet'"
            )
        expected = connection.sql(statement).to_arrow_table()
    result_df = query(spark, tangled_dir)
    assert result_df.dtypes == [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    assert_same_rows(result_df, expected.to_pylist())
