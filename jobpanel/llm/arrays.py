"""Vectorized operations on batches of texts, represented as flat NumPy arrays."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text processed at a time. Bounds task memory, since intermediate arrays are many times the input size.
SLICE_BYTES = 2 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary())
    texts = texts.fill_null(b"") if texts.null_count else texts
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` into an Arrow binary array at ``offsets``, given in elements rather than bytes."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_slices[Rows: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Rows], slice_bytes: int = SLICE_BYTES, column: str = "text"
) -> Iterator[Rows]:
    """Split text arrays, or record batches with a text ``column``, into row slices of about ``slice_bytes`` bytes."""
    for batch in filter(len, batches):
        _, offsets = flatten_to_bytes(
            batch[column] if isinstance(batch, pa.RecordBatch) else batch
        )
        starts = find_run_starts(offsets[:-1] // slice_bytes)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def release_memory() -> None:
    """Release unused Arrow memory. Python workers outlive their tasks and would otherwise hold their peak heap."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_then_release_memory[Item](results: Iterable[Item]) -> Iterator[Item]:
    yield from results
    release_memory()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal consecutive values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def combine_hashes(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine several integer arrays into one 64-bit hash per row."""
    hashes = mix64(first)
    for other in others:
        hashes = mix64(
            hashes * _HASH_MULTIPLIER + other.astype(np.uint64) + _HASH_MULTIPLIER
        )
    return hashes


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time. Spans must be non-empty."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    hashes = (
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
    chunks = (
        uint64_view[starts[span_indices] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - chunk_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(chunks + chunk_offsets.astype(np.uint64) * _HASH_MULTIPLIER),
        lengths_to_offsets(n_extra_chunks)[:-1],
    )
    return mix64(hashes)


class WordSpans(NamedTuple):
    """Byte spans of the words in a batch of texts, delimited by ASCII whitespace."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)


def find_words(texts: pa.Array, fold_ascii_case: bool = False) -> WordSpans:
    data, offsets = flatten_to_bytes(texts)
    if fold_ascii_case:
        data = data | (((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    return WordSpans(
        data,
        starts,
        inclusive_ends + 1 - starts,
        np.diff(np.searchsorted(starts, offsets)),
    )


def hash_ngrams(
    word_hashes: np.ndarray, words_per_text: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every word n-gram. N-grams never cross text boundaries."""
    n_starts = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = word_hashes[:n_starts].copy()
    for offset in range(1, n):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + n_starts]
    counts = np.maximum(words_per_text - n + 1, 0)
    return ngram_hashes[
        concat_ranges(lengths_to_offsets(words_per_text)[:-1], counts)
    ], np.repeat(np.arange(len(counts)), counts)
