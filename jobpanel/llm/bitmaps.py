"""Parity bitmap sketches that give a guaranteed lower bound on the size of the symmetric difference of two sets.

Each set member toggles one bit. Shared members toggle the same bits, so the Hamming distance between two bitmaps
never exceeds the size of the symmetric difference. Widths are powers of two, so a wider bitmap can be XOR-folded to
match a narrower one.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa

from jobpanel.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    mix64,
    lengths_to_offsets,
)

_MIN_BITS_PER_MEMBER = 3
_SETS_PER_STEP, _WORDS_PER_STEP = 1024, 1 << 20


def parity_bitmaps(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Compute the parity bitmap of each list of distinct 64-bit integers."""
    for sets in (
        batch[start : start + _SETS_PER_STEP]
        for batch in batches
        for start in range(0, len(batch), _SETS_PER_STEP)
    ):
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        widths = 1 << np.frexp(np.maximum(_MIN_BITS_PER_MEMBER * sizes, 63))[1].astype(
            np.int64
        )
        bit_offsets = lengths_to_offsets(widths)
        member_hashes = mix64(sets.flatten().to_numpy()).view(np.int64)
        bits = np.zeros(bit_offsets[-1], np.uint8)
        np.bitwise_xor.at(
            bits,
            np.repeat(bit_offsets[:-1], sizes)
            + (member_hashes & np.repeat(widths - 1, sizes)),
            np.uint8(1),
        )
        yield to_binary_array(np.packbits(bits), bit_offsets // 8)


def _xor_fold(bitmaps: pa.Array, n_words: int) -> np.ndarray:
    return np.bitwise_xor.reduce(
        flatten_to_bytes(bitmaps)[0].view(np.uint64).reshape(len(bitmaps), -1, n_words),
        axis=1,
    )


def iter_difference_lower_bounds(
    bitmaps: pa.Array, is_left: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (left indices, right indices, pairwise lower bounds on symmetric difference size) in bounded chunks."""
    widths = np.diff(flatten_to_bytes(bitmaps)[1]) // 8
    width_groups = (
        [
            np.flatnonzero(side_mask & (widths == width))
            for width in np.unique(widths[side_mask])
        ]
        for side_mask in (is_left, ~is_left)
    )
    for left, right in product(*width_groups):
        n_words = min(widths[left[0]], widths[right[0]])
        left_words, right_words = (
            _xor_fold(bitmaps.take(indices), n_words) for indices in (left, right)
        )
        chunk_size = max(_WORDS_PER_STEP // right_words.size, 1)
        for start in range(0, len(left), chunk_size):
            differing_bits = left_words[start : start + chunk_size, None] ^ right_words
            yield left[start : start + chunk_size], right, np.bitwise_count(
                differing_bits
            ).sum(axis=2, dtype=np.int64)
