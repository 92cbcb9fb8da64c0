import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobpanel.llm import queries
from jobpanel.llm.substring_dedup import find_long_factors, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_passes_columns_through,
    with_ids,
    table,
    generate_edge_case_corpus,
)
from tests.support.compare import assert_same_rows, collect_rows

TEXT_STRATEGY = st.text("ab", max_size=30)


@settings(deadline=None, max_examples=300)
@given(TEXT_STRATEGY, st.lists(TEXT_STRATEGY, max_size=3), st.integers(1, 5))
def test_factors_are_longest_matches_and_cover_all_duplicate_windows(
    text, references, window
):
    factors = list(
        find_long_factors(
            list(text), [list(reference) for reference in references], window
        )
    )
    for start, end, source in factors:
        assert end - start >= window and text[start:end] in references[source]
        assert end == len(text) or not any(
            text[start : end + 1] in reference for reference in references
        )
    for offset in range(len(text) - window + 1):
        if any(text[offset : offset + window] in reference for reference in references):
            assert any(start <= offset <= end - window for start, end, _ in factors)


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    expected = list(brute_force.remove_duplicate_passages(sample_texts, 13))
    for row in expected:
        row["kept_sha256"] = hashlib.sha256(row.pop("kept_text").encode()).hexdigest()
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "seed, window, block_windows", [(1, 13, 512), (2, 13, 5), (3, 2, 40)]
)
def test_edge_cases_match_brute_force(spark, seed, window, block_windows):
    rows = generate_edge_case_corpus(seed)
    actual_df = remove_repeated_passages(table(spark, rows), window, block_windows)
    assert_same_rows(
        actual_df.drop("text", "duplicate_spans"),
        brute_force.remove_duplicate_passages(rows, window),
    )


def test_duplicate_across_factor_boundary_reports_source_document(spark):
    docs_df = table(spark, with_ids(["a b c d", "c d e", "x a b c d e y"]))
    row = collect_rows(
        remove_repeated_passages(docs_df, window=3).filter("doc_id = 2")
    )[0]
    assert [tuple(span.values()) for span in row["duplicate_spans"]] == [
        (1, 5, 0),
        (3, 6, 1),
    ]
    assert row["kept_text"] == "x y"


def test_empty_table(spark):
    assert collect_rows(remove_repeated_passages(table(spark, []))) == []


def test_preserves_extra_columns(spark):
    assert_passes_columns_through(
        remove_repeated_passages,
        table(spark, with_ids(["a " * 20, "a " * 13 + "b", None])),
    )
