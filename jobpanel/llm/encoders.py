"""Run pretrained tokenizers in Spark tasks, and split texts without changing their tokenization.

A tokenizer is a ``tokenizers`` ``.json`` file or a ``sentencepiece`` ``.model`` file. The driver reads it once and
ships it as bytes, so executors do not need access to the file.
"""

import os
from dataclasses import dataclass, replace
from itertools import chain
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from jobpanel.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    find_run_starts,
)

# SentencePiece represents a space with this character.
_SPACE_MARKER = "▁"

# Byte-level vocabularies map visible Latin-1 bytes to themselves, and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_CHAR_TO_BYTE = {chr(byte): bytes([byte]) for byte in _PRINTABLE_BYTES} | {
    chr(code_point): bytes([byte])
    for code_point, byte in enumerate(
        sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100
    )
}

_WHITESPACE_BYTES = [
    char.encode()
    for char in map(chr, range(0x3001))
    if char.isspace() or char == _SPACE_MARKER
]

# Tokenizer edge cases, combined in pairs to check whether a separator is safe to split on.
_PROBE_FRAGMENTS = [
    "a",
    "Word",
    "it's",
    "'s",
    "12",
    "3.",
    "(x)",
    "É",
    "é",
    "\u0301",
    "漢字",
    "😀",
    " b",
    "\tc\n",
    "\n",
]


class JsonEncoder:
    """Wrapper for a ``tokenizers`` tokenizer that disables truncation, padding and special token insertion."""

    adds_space = False

    def __init__(self, content: bytes, special_strings: bool):
        # Disable tokenizer parallelism, since each Spark task gets one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = not special_strings
        self.added_strings = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def lengths(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def token_bytes(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""
        vocabulary = self._tokenizer.get_vocab()
        bytes_by_id = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            token_text = token.replace(_SPACE_MARKER, " ")
            bytes_by_id[token_id] = b"".join(
                [_CHAR_TO_BYTE.get(char) or char.encode() for char in token_text]
            )
        return bytes_by_id


class SentencePieceEncoder:
    """Wrapper for a SentencePiece model. Special token strings in the input are encoded as plain text."""

    added_strings = ()

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.adds_space = self._model.normalize("a").startswith(_SPACE_MARKER)

    def lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self.ids(texts)))

    def ids(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)

    def token_bytes(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""
        pieces = self._model.id_to_piece(list(range(self._model.vocab_size())))
        return [
            (
                bytes.fromhex(piece[3:5])
                if self._model.is_byte(token_id)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]


Encoder = JsonEncoder | SentencePieceEncoder


def find_safe_split_points(
    data: np.ndarray, offsets: np.ndarray, separators: bytes
) -> np.ndarray:
    """Return the positions of ``separators`` that follow non-whitespace and neither start nor end their text."""
    is_separator = np.zeros(len(data) + 1, bool)
    for separator in separators:
        is_separator[:-1] |= data == separator
    is_separator[offsets] = is_separator[offsets - 1] = False
    positions = np.flatnonzero(is_separator)
    preceding_bytes = np.zeros(len(positions), np.int32)
    follows_whitespace = np.zeros(len(positions), bool)
    for length in (1, 2, 3):
        preceding_bytes |= data[positions - length].astype(np.int32) << 8 * (length - 1)
        follows_whitespace |= np.isin(
            preceding_bytes,
            [
                int.from_bytes(space)
                for space in _WHITESPACE_BYTES
                if len(space) == length
            ],
        )
    return positions[~follows_whitespace]


def split_texts(
    texts: pa.Array, separators: bytes, piece_bytes: int = 1
) -> tuple[pa.Array, np.ndarray]:
    """Split each text at the first safe split point after every ``piece_bytes`` bytes.

    Returns the pieces and each text's offsets into them. A null or empty text has no pieces, and a span with no safe
    split point stays intact regardless of its length.
    """
    data, offsets = flatten_to_bytes(texts)
    split_points = find_safe_split_points(data, offsets, separators)
    if piece_bytes > 1:
        text_starts = np.repeat(
            offsets[:-1], np.diff(np.searchsorted(split_points, offsets))
        )
        window_starts = split_points - (split_points - text_starts) % piece_bytes
        first_in_window = find_run_starts(window_starts)
        split_points = split_points[
            first_in_window[
                window_starts[first_in_window] > text_starts[first_in_window]
            ]
        ]
    piece_offsets = np.sort(np.concatenate([np.unique(offsets), split_points]))
    return to_binary_array(data, piece_offsets), np.searchsorted(piece_offsets, offsets)


def to_encoder_input(
    pieces: pa.Array, is_continuation: np.ndarray, encoder: Encoder
) -> pa.Array:
    """Convert pieces to strings, stripping a continuation piece's leading space if ``encoder`` prepends its own."""
    if encoder.adds_space:
        data, offsets = flatten_to_bytes(pieces)
        has_extra_space = is_continuation & (data[offsets[:-1]] == ord(" "))
        pieces = to_binary_array(
            np.delete(data, offsets[:-1][has_extra_space]),
            offsets - lengths_to_offsets(has_extra_space),
        )
    return pieces.view(pa.string())


def split_for_encoder(
    encoder: Encoder, texts: pa.Array, separators: bytes, piece_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Apply ``split_texts`` and adjust the pieces so their concatenated encodings match those of the full texts."""
    pieces, text_offsets = split_texts(texts, separators, piece_bytes)
    return (
        to_encoder_input(
            pieces, ~np.isin(np.arange(len(pieces)), text_offsets), encoder
        ),
        text_offsets,
    )


def _is_safe_separator(encoder: Encoder, tokens: pa.Array, separator: bytes) -> bool:
    """Check that no token spans a split before ``separator``, and that splitting preserves the probe texts' ids."""
    if len(find_safe_split_points(*flatten_to_bytes(tokens), separator)):
        return False
    fragments = [*_PROBE_FRAGMENTS, *encoder.added_strings]
    probe_texts = [
        separator.decode().join([left, right, left])
        for left in fragments
        for right in _PROBE_FRAGMENTS
    ]
    pieces, _ = split_for_encoder(
        encoder, pa.array(probe_texts), separator, piece_bytes=1
    )
    return list(chain(*encoder.ids(pieces.to_pylist()))) == list(
        chain(*encoder.ids(probe_texts))
    )


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file, and the ``separators`` before which texts can safely be split."""

    suffix: str
    content: bytes
    separators: bytes = b""

    @classmethod
    def read(cls, path: str | PathLike) -> "TokenizerFile":
        """Read a tokenizer file and detect whether it is safe to split before spaces and before newlines."""
        path = Path(path)
        if path.suffix not in (".json", ".model"):
            raise ValueError(
                f"A tokenizer is a .json or a .model file, and {path.name} is neither."
            )
        tokenizer_file = cls(path.suffix, path.read_bytes())
        encoder = tokenizer_file.load()
        suffixed_tokens = pa.array([token + b"." for token in encoder.token_bytes()])
        separators = [
            separator
            for separator in (b" ", b"\n")
            if _is_safe_separator(encoder, suffixed_tokens, separator)
        ]
        return replace(tokenizer_file, separators=b"".join(separators))

    def load(self, special_strings: bool = True) -> Encoder:
        """Build the encoder. If ``special_strings`` is false, special token strings always encode as plain text."""
        if self.suffix == ".json":
            return JsonEncoder(self.content, special_strings)
        return SentencePieceEncoder(self.content)
