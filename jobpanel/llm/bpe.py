"""Byte-level byte-pair encoding (BPE), backed by SentencePiece.

SentencePiece operates on characters and always merges the pair that forms the highest-scoring piece. To reproduce
rank-ordered byte merges, each byte is mapped to a character and each token to a piece scored by its negated rank.
The vocabulary is then serialized directly into a SentencePiece model with normalization disabled.
"""

import base64
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpanel.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    iter_slices,
    lengths_to_offsets,
)

# Pre-tokenization pattern for GPT-2-style vocabularies. Tokens never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to code point U+0100 + b so that pieces never contain whitespace or control characters.
_BYTE_TO_CODEPOINT = {byte: 0x100 + byte for byte in range(256)}
_CODEPOINT_TO_BYTE = {codepoint: byte for byte, codepoint in _BYTE_TO_CODEPOINT.items()}

_MAX_CACHE_ENTRIES = 250_000
_DECODE_BATCH_ROWS = 256


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CODEPOINT)


def _serialize_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialize a SentencePiece ``ModelProto`` with one piece per token, in order, then the required unknown piece."""
    # Field numbers and enum values from the SentencePiece model schema.
    pieces, trainer_spec, normalizer_spec = 1, 2, 3
    piece, score, piece_type, unknown = 1, 2, 3, 2
    model_type, bpe = 3, 2
    name = 1
    add_dummy_prefix = 3
    remove_extra_whitespaces = 4
    escape_whitespaces = 5

    entries = [
        _encode_protobuf_field(piece, _token_to_piece(token).encode())
        + _encode_protobuf_field(score, -float(rank))
        for token, rank in ranks.items()
    ]
    entries.append(
        _encode_protobuf_field(piece, b"<unk>")
        + _encode_protobuf_field(piece_type, unknown)
    )
    disabled_flags = (
        _encode_protobuf_field(flag, 0)
        for flag in (add_dummy_prefix, remove_extra_whitespaces, escape_whitespaces)
    )
    return b"".join(
        [
            *(_encode_protobuf_field(pieces, entry) for entry in entries),
            _encode_protobuf_field(
                trainer_spec, _encode_protobuf_field(model_type, bpe)
            ),
            _encode_protobuf_field(
                normalizer_spec,
                _encode_protobuf_field(name, b"identity") + b"".join(disabled_flags),
            ),
        ]
    )


@dataclass(frozen=True)
class Vocabulary:
    """A serialized SentencePiece model, the token id of each piece, and the pre-tokenization pattern."""

    model: bytes
    token_ids: list[int]
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Build a vocabulary using each rank as both token id and merge priority. An empty token is ignored."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        if len(set(ranks.values())) < len(ranks) or not all(
            0 <= rank < 1 << 24 for rank in ranks.values()
        ):
            raise ValueError(
                "Ranks must be distinct and below 2**24, where scores stop being exact."
            )
        piece_ranks = {token: rank for token, rank in ranks.items() if token}
        return cls(_serialize_model(piece_ranks), list(piece_ranks.values()), pattern)

    @classmethod
    def read(cls, path: str | PathLike, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a rank file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


class _TokenIdCache(dict):
    """Bounded, lazily populated cache mapping each pre-token to its token ids, packed as 32-bit integers."""

    def __init__(self, model: bytes, token_ids: list[int]):
        self._merger = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._packed = [struct.pack("<i", token_id) for token_id in token_ids]
        self._whole = dict(
            zip(self._merger.id_to_piece(list(range(len(token_ids)))), self._packed)
        )

    def __missing__(self, pre_token: str) -> bytes:
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        piece_text = _token_to_piece(pre_token.encode())
        # A pre-token in the vocabulary is emitted as a single token, even if no merge sequence would produce it.
        packed_ids = self._whole.get(piece_text) or b"".join(
            [self._packed[piece_id] for piece_id in self._merger.encode(piece_text)]
        )
        self[pre_token] = packed_ids
        return packed_ids


def _encode_batches(
    batches: Iterator[pa.Array], model: bytes, token_ids: list[int], pattern: str
) -> Iterator[pa.Array]:
    lookup_ids = _TokenIdCache(model, token_ids).__getitem__
    pre_tokenize = regex.compile(pattern).findall
    for texts in iter_slices(batches):
        packed_ids = [
            b"".join(map(lookup_ids, pre_tokenize(text or "", concurrent=False)))
            for text in texts.to_pylist()
        ]
        offsets = lengths_to_offsets(np.array([len(ids) // 4 for ids in packed_ids]))
        yield pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), "<i4")
        )


def _extract_token_bytes(model: bytes, token_ids: list[int]) -> pa.Array:
    """Recover each token's bytes from the model's pieces, indexed by token id."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model).id_to_piece(
        list(range(len(token_ids)))
    )
    tokens = [b""] * (max(token_ids) + 1)
    for token_id, piece in zip(token_ids, pieces):
        tokens[token_id] = piece.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
    return pa.array(tokens, pa.large_binary())


def _decode_token_ids(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    data, offsets = flatten_to_bytes(
        tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    )
    return to_binary_array(
        data,
        offsets[lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
    )


def _broadcast_vocabulary(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        (vocabulary.model, vocabulary.token_ids)
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without truncation. Duplicate rows get identical results.

    Null or empty text yields no tokens. Special-token strings are encoded as ordinary text. Merges of equal rank are
    applied left to right. Invalid UTF-8 is replaced with U+FFFD. Empty input yields empty output. An existing
    ``token_ids`` column is overwritten; all other columns are preserved.
    """
    vocab_broadcast = _broadcast_vocabulary(docs, vocabulary)
    pattern = vocabulary.pattern

    @F.arrow_udf("ARRAY<INT>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, *vocab_broadcast.value, pattern)

    return docs.withColumn("token_ids", encode_udf(F.make_valid_utf8("text")))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Null lists, null ids and unknown ids yield no bytes.

    Lists are never truncated, and duplicate rows get identical results. Empty input yields empty output. An existing
    ``decoded`` column is overwritten; all other columns are preserved.
    """
    vocab_broadcast = _broadcast_vocabulary(encoded_df, vocabulary)

    @F.arrow_udf("BINARY")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _extract_token_bytes(*vocab_broadcast.value)
        for id_lists in batches:
            for start in range(0, len(id_lists), _DECODE_BATCH_ROWS):
                yield _decode_token_ids(
                    id_lists.slice(start, _DECODE_BATCH_ROWS), tokens
                )

    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run ``encode`` and ``decode`` as a single UDF, using one Python worker per task instead of two.

    Null or empty text yields no tokens and decodes to empty bytes. Empty input yields empty output. Existing
    ``token_ids`` and ``decoded`` columns are overwritten; all other columns are preserved.
    """
    vocab_broadcast = _broadcast_vocabulary(docs, vocabulary)
    pattern = vocabulary.pattern

    @F.arrow_udf("STRUCT<ids: ARRAY<INT>, bytes: BINARY>")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _extract_token_bytes(*vocab_broadcast.value)
        for id_lists in _encode_batches(batches, *vocab_broadcast.value, pattern):
            yield pa.StructArray.from_arrays(
                [id_lists, _decode_token_ids(id_lists, tokens)], ["ids", "bytes"]
            )

    round_trip_df = docs.withColumn(
        "decoded", round_trip_udf(F.make_valid_utf8("text"))
    )
    return round_trip_df.withColumn("token_ids", F.col("decoded.ids")).withColumn(
        "decoded", F.col("decoded.bytes")
    )
