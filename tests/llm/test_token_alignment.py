import base64
import hashlib
import re
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from jobpanel.llm import queries, token_alignment
from jobpanel.llm.encoders import TokenizerFile
from jobpanel.llm.queries import (
    BYTE_LEVEL_FILE,
    SENTENCE_PIECE_FILE,
    get_tokenizer_path,
)
from jobpanel.llm.token_alignment import (
    align_tokens,
    count_links,
    encode_both,
    find_last_aligned_tokens,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_passes_columns_through,
    with_ids,
    table,
    generate_tokenizer_texts,
)
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def files():
    return [
        TokenizerFile.read(get_tokenizer_path(name))
        for name in (BYTE_LEVEL_FILE, SENTENCE_PIECE_FILE)
    ]


def compute_expected_alignments(rows):
    """Encode each full text with both libraries and align the tokens, using tokenizer A's rank file for its bytes."""
    tokenizer_a = Tokenizer.from_file(get_tokenizer_path(BYTE_LEVEL_FILE))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCE_PIECE_FILE)
    )
    ranks = map(
        bytes.split,
        Path(get_tokenizer_path("byte_bpe_50k.tiktoken")).read_bytes().splitlines(),
    )
    bytes_by_id = {int(rank): base64.b64decode(token) for token, rank in ranks}

    def piece_to_bytes(piece):
        return (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    def tokenize_with_both(text):
        a = [
            (token_id, bytes_by_id[token_id])
            for token_id in tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
        ]
        b = [
            (token_id, piece_to_bytes(tokenizer_b.id_to_piece(token_id)))
            for token_id in tokenizer_b.encode(text)
        ]
        is_lossless = all(
            b"".join(token_bytes for _, token_bytes in tokens) == f" {text}".encode()
            for tokens in (a, b)
        )
        return (a, b) if is_lossless else ([], [])

    alignments = brute_force.token_alignments(
        [tokenize_with_both(text or "") for _, text in rows]
    )
    return [{"doc_id": doc_id, **row} for (doc_id, _), row in zip(rows, alignments)]


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    expected = [
        {name: row[name] for name in ("doc_id", "n_links", "n_best", "count_sum")}
        | {
            "n_a": len(row["a_ids"]),
            "n_b": len(row["b_ids"]),
            "n_groups": len(row["a_sizes"]),
        }
        | {
            "groups_sha256": row["listing"]
            and hashlib.sha256(row["listing"].encode()).hexdigest()
        }
        for row in compute_expected_alignments(sample_texts)
    ]
    assert_same_rows(queries.tokenizer_alignment(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "most_copied_pairs", [token_alignment.MAX_BROADCAST_PAIRS, 200, 0]
)
def test_edge_cases_match_brute_force_across_broadcast_limits(
    spark, files, most_copied_pairs
):
    rows = with_ids(generate_tokenizer_texts(seed=3))
    rows += [*rows[:5], (None, rows[0][1]), (None, None)]
    actual_df = align_tokens(
        table(spark, rows), *files, most_copied_pairs=most_copied_pairs
    )
    assert_same_rows(actual_df, compute_expected_alignments(rows))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "ab"]), st.integers(1, 300)), max_size=40
    )
)
def test_find_last_aligned_tokens_matches_binary_search(runs):
    boundaries = [
        *(
            sides
            for sides, length in runs
            for _ in range(length if length % 3 == 0 else 1)
        ),
        "ab",
    ]
    a_ends, b_ends = (
        np.flatnonzero([side in sides for sides in boundaries]) + 1 for side in "ab"
    )
    assert (
        find_last_aligned_tokens(a_ends, b_ends).tolist()
        == np.searchsorted(b_ends, a_ends).tolist()
    )


def test_diagonal_run_lengths_uses_exponential_search():
    a_ends = np.arange(1000)
    b_ends = np.delete(np.arange(-3, 1000), 403)
    start = np.zeros(1, int)
    a_windows = mock.MagicMock()
    b_windows = sliding_window_view(b_ends, 256)
    a_windows.__getitem__.side_effect = sliding_window_view(a_ends, 256).__getitem__
    assert token_alignment.diagonal_run_lengths(
        a_windows, b_windows, start, start + 3, start + 700
    ).tolist() == [400]
    assert [call.args[0][1].stop for call in a_windows.__getitem__.call_args_list] == [
        1,
        2,
        4,
        8,
        16,
        32,
        64,
        128,
        256,
    ]


def test_count_links_marks_all_ties_as_best(spark, files):
    # " 12" is one byte-level token but three SentencePiece tokens: a space and two digits.
    encoded_df = encode_both(table(spark, with_ids(["12", "13"])), *files)
    counts = collect_rows(count_links(encoded_df, *files))
    assert len(counts) == 6 and all(
        row["n_links"] == 1 and row["is_best"] for row in counts
    )


def test_lossy_tokenization_and_invalid_utf8_yield_no_tokens(spark, files):
    texts = F.explode(F.array(F.lit("a▁b"), F.unhex(F.lit("61FF")).cast("string")))
    actual_df = align_tokens(
        spark.range(1).select(F.col("id").alias("doc_id"), texts.alias("text")), *files
    )
    assert (
        actual_df.select("a_ids", "b_ids", "listing", "n_links", "count_sum").collect()
        == [([], [], "", 0, 0)] * 2
    )


def test_empty_table(spark, files):
    assert collect_rows(align_tokens(table(spark, []), *files)) == []


def test_preserves_extra_columns(spark, files):
    assert_passes_columns_through(
        lambda df: align_tokens(df, *files), table(spark, with_ids(["a tale", None]))
    )
