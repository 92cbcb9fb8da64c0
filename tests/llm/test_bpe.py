import base64
import hashlib
import os
import random
import unicodedata
from pathlib import Path

import pytest
import tiktoken

from jobpanel.llm import bpe, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passes_columns_through,
    with_ids,
    table,
)
from tests.support.compare import assert_same_rows, collect_rows

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / queries.RANK_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_sample_matches_tiktoken(spark, sample_dir, sample_texts, expected_ids):
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(ids := expected_ids(text)),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
        for doc_id, text in sample_texts
    ]
    assert_same_rows(queries.token_round_trip(spark, sample_dir), expected)


def test_edge_case_long_and_duplicate_texts_match_tiktoken(
    spark, vocabulary, expected_ids
):
    rng = random.Random(1)
    assigned_chars = [
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs")
    ]
    fragments = [
        *" \n\t\r\x0b\x1c\x85  ▁",
        "'s",
        "'LL",
        "é",
        "中",
        "٣",
        "<unk>",
        "<|endoftext|>",
        "a",
        "1",
        "!",
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("".join(rng.choices(fragments, k=30)) for _ in range(300)),
        "".join(
            f"a{character}{character} 1{character}'s" for character in assigned_chars
        ),
        "a" * 20_001 + " " * 5000 + "word " * 100_000,
    ]
    rows = collect_rows(
        bpe.decode(
            bpe.encode(table(spark, [(None, text) for text in texts]), vocabulary),
            vocabulary,
        )
    )
    assert len(rows) == len(texts)
    assert all(row["token_ids"] == expected_ids(row["text"]) for row in rows)
    assert all(row["decoded"] == (row["text"] or "").encode() for row in rows)


def test_encode_handles_ties_rank_gaps_and_tokens_unreachable_by_merges(spark):
    small_vocab = bpe.Vocabulary.from_ranks(
        {**SINGLE_BYTE_RANKS, b"xyz": 900, b"aa": 300, b"ab": 299, b"": 901}
    )
    encoded_df = bpe.encode(
        table(spark, with_ids(["aaa", "aab", "xyz", "xyzx"])), small_vocab
    ).orderBy("doc_id")
    assert [row["token_ids"] for row in collect_rows(encoded_df)] == [
        [300, 97],
        [97, 299],
        [900],
        [120, 121, 122, 120],
    ]


def test_decode_skips_null_and_unknown_ids(spark):
    tokens_df = spark.createDataFrame(
        [(None,), ([97, None, -1, 5000, 98],)], "token_ids ARRAY<INT>"
    )
    decoded_df = bpe.decode(tokens_df, bpe.Vocabulary.from_ranks(SINGLE_BYTE_RANKS))
    assert sorted(row["decoded"] for row in collect_rows(decoded_df)) == [b"", b"ab"]


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary.from_ranks({b"a": 0})


def test_empty_table(spark, vocabulary):
    assert (
        collect_rows(bpe.decode(bpe.encode(table(spark, []), vocabulary), vocabulary))
        == []
    )


def test_extra_columns(spark, vocabulary):
    docs = table(spark, with_ids(["a b", None]))
    assert_passes_columns_through(
        lambda df: bpe.decode(bpe.encode(df, vocabulary), vocabulary), docs
    )


def test_encode_and_decode_handles_edge_cases_extra_columns_and_empty_table(
    spark, vocabulary
):
    docs = table(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    assert_same_rows(
        bpe.encode_and_decode(docs, vocabulary),
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary),
    )
    assert_passes_columns_through(
        lambda df: bpe.encode_and_decode(df, vocabulary), docs
    )
    assert collect_rows(bpe.encode_and_decode(table(spark, []), vocabulary)) == []
