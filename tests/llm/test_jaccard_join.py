import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from jobpanel.llm import jaccard_join, queries
from jobpanel.llm.bitmaps import iter_difference_lower_bounds, parity_bitmaps
from jobpanel.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    with_adaptive_prefixes,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_passes_columns_through,
    apply_random_edits,
    with_ids,
    spy_on_row_counts,
    table,
    generate_edge_case_corpus,
    words,
)
from tests.support.compare import assert_same_rows, collect_rows


def assert_matches_brute_force(spark, rows, width, threshold_percent, **options):
    result_df = jaccard_components(
        table(spark, rows), width, threshold_percent / 100, **options
    )
    assert_same_rows(
        result_df.drop("text"),
        brute_force.jaccard_components(rows, width, threshold_percent),
    )


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    expected = brute_force.jaccard_components(sample_texts, 4, 85)
    assert any(row["doc_id"] != row["component_id"] for row in expected)
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "seed, width, percent, block_shingles",
    [(1, 5, 80, 600_000), (2, 4, 85, 900), (3, 1, 50, 1)],
)
def test_edge_case_rows_match_brute_force(spark, seed, width, percent, block_shingles):
    assert_matches_brute_force(
        spark,
        generate_edge_case_corpus(seed),
        width,
        percent,
        block_shingles=block_shingles,
    )


def test_large_sparse_cluster_and_chain_across_blocks(spark):
    rng = random.Random(4)
    base_words = words(rng, 150)
    chain_words = words(rng, 1000, vocabulary=10**6)
    cluster = [
        apply_random_edits(rng, base_words, rng.randrange(1, 9)) for _ in range(400)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 900, 6)]
    texts = [" ".join(word_list) for word_list in cluster + chain]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, with_ids(texts), 4, 85, block_shingles=15_000)


def test_bitmaps_give_lower_bound_on_symmetric_difference():
    rng = random.Random(5)
    sets = [
        rng.sample(range(-500, 500), rng.choice([1, 20, 300, 700, 990]))
        for _ in range(60)
    ]
    (bitmaps,) = parity_bitmaps([pa.array(sets)])
    bounds = [
        (lower_bound, len(set(sets[i]) ^ set(sets[j])))
        for left, right, differences in iter_difference_lower_bounds(
            bitmaps, np.arange(60) < 25
        )
        for i, row in zip(left, differences)
        for j, lower_bound in zip(right, row)
    ]
    assert len(bounds) == 25 * 35 and all(
        lower_bound <= actual for lower_bound, actual in bounds
    )
    assert all(
        lower_bound > 0.5 * actual for lower_bound, actual in bounds if 10 < actual < 19
    )


def test_shared_paragraphs_shuffle_sets_only_to_blocks_with_matches(spark, monkeypatch):
    rng = random.Random(6)
    shuffled_counts = spy_on_row_counts(monkeypatch, jaccard_join, "_travelling_sets")
    paragraphs = [" ".join(words(rng, 40)) for _ in range(30)]
    samples = [rng.sample(paragraphs, 8) for _ in range(1000)]
    rows = with_ids(
        " ".join(sample)
        for sample in [*samples, *(sample[::-1] for sample in samples[:20])]
    )
    assert_matches_brute_force(spark, rows, 5, 80, block_shingles=20_000)
    assert 0 < shuffled_counts[0] < len(rows) / 10


def test_similarity_threshold_is_inclusive(spark):
    letters = "abcdefghijklmnopqrst"
    texts = [letters, letters[:17], letters[4:]]
    result_df = jaccard_components(
        table(spark, with_ids(" ".join(text) for text in texts)), 1, 0.85
    )
    assert [
        row["component_id"] for row in collect_rows(result_df.orderBy("doc_id"))
    ] == [0, 0, 2]


def test_prefix_grows_only_while_next_posting_lists_are_short(spark):
    uniform = list(range(100, 120))
    skewed = [*range(200, 205), *range(15)]
    hot_key_nodes = [(10 + n, 15, list(range(15))) for n in range(200)]
    nodes = [
        (0, 20, uniform),
        (1, 20, uniform),
        (2, 20, skewed),
        (3, 20, skewed),
        *hot_key_nodes,
    ]
    sets_df = spark.createDataFrame(
        nodes, "node BIGINT, size BIGINT, shingles ARRAY<BIGINT>"
    )
    actual = {
        row.node: (row.prefix, row.matches)
        for row in with_adaptive_prefixes(sets_df, Fraction(4, 5)).collect()
    }
    assert (actual[0], actual[2]) == ((12, 8), (5, 1))


def test_deduplication_keeps_one_row_per_component(spark):
    rows = [
        (5, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (None, "a b"),
        (3, "c"),
        (None, "d"),
        (None, "d"),
        (7, ""),
        (8, None),
    ]
    expected = [(3, "A  b"), (3, "c"), (None, "d"), (7, ""), (8, None)]
    assert_same_rows(drop_near_duplicates(table(spark, rows)), table(spark, expected))


def test_empty_table(spark):
    assert_matches_brute_force(spark, [], 5, 80)
    assert collect_rows(drop_near_duplicates(table(spark, []))) == []


@pytest.mark.parametrize("operator", [jaccard_components, drop_near_duplicates])
def test_extra_columns(spark, operator):
    assert_passes_columns_through(
        operator, table(spark, with_ids(["a b", "A B", None]))
    )
