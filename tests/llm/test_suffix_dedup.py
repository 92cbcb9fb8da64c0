import hashlib
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobpanel.llm import queries
from jobpanel.llm.bwt import bounded_lcp, build_suffix_array
from jobpanel.llm.suffix_dedup import remove_repeated_strings
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_passes_columns_through,
    with_ids,
    table,
    generate_edge_case_corpus,
)
from tests.support.compare import assert_same_rows, collect_rows


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=30), st.integers(1, 6), st.integers(1, 70))
def test_bounded_lcp_matches_brute_force(pattern, repeats, max_lcp):
    text = [*pattern * repeats, 0]
    suffix_array = build_suffix_array(np.array(text), max_lcp)
    prefixes = [text[start : start + max_lcp] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [
        0,
        *(
            len(commonprefix([previous, current]))
            for previous, current in zip(prefixes, prefixes[1:])
        ),
    ]
    assert bounded_lcp(np.array(text)[suffix_array - 1], max_lcp).tolist() == expected


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    expected = list(brute_force.remove_duplicate_substrings(sample_texts, 200))
    for row in expected:
        row["n_spans"] = len(row.pop("removed_spans"))
        row["kept_sha256"] = hashlib.sha256(row.pop("kept_bytes")).hexdigest()
    assert_same_rows(queries.repeated_strings(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "seed, length, shard_bytes", [(1, 200, 1 << 18), (2, 200, 1500), (3, 20, 1500)]
)
def test_edge_cases_and_skewed_seeds_match_brute_force(
    spark, seed, length, shard_bytes
):
    rows = generate_edge_case_corpus(seed)
    actual_df = remove_repeated_strings(table(spark, rows), length, shard_bytes)
    assert_same_rows(
        actual_df.drop("text"), brute_force.remove_duplicate_substrings(rows, length)
    )


def test_matches_can_overlap_but_not_cross_document_boundaries(spark):
    docs_df = table(
        spark, with_ids(["xab", "cdy", "abcd", "zzzz", "qwwwww"]), partitions=1
    )
    actual = collect_rows(
        remove_repeated_strings(docs_df, min_length=4).orderBy("doc_id")
    )
    assert [row["kept_bytes"] for row in actual] == [
        b"xab",
        b"cdy",
        b"abcd",
        b"zzzz",
        b"q",
    ]


def test_empty_table(spark):
    assert collect_rows(remove_repeated_strings(table(spark, []))) == []


def test_preserves_extra_columns(spark):
    assert_passes_columns_through(
        remove_repeated_strings, table(spark, with_ids(["a" * 300 + "b", "c", None]))
    )
