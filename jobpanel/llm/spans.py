"""Helpers for removing spans from texts."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from jobpanel.llm.arrays import iter_slices

Runs = list[tuple[int, int]]


def _merged(span_lists: pa.Array) -> list[Runs]:
    """Merge overlapping or adjacent spans in each list. Spans have ``start`` and ``end``, and are sorted by start."""
    spans = span_lists.flatten()
    # Offset each list into its own disjoint range so that all lists can be merged in a single pass.
    bases = np.arange(len(span_lists) + 1) << 32
    offsets = np.repeat(bases[:-1], span_lists.value_lengths().fill_null(0).to_numpy())
    starts, ends = (spans.field(name).to_numpy() + offsets for name in ("start", "end"))
    max_ends = np.maximum.accumulate(np.append(-1, ends))
    bounds = np.flatnonzero(np.append(starts, bases[-1]) > max_ends)
    first_idx = bounds[:-1]
    runs = list(
        zip(
            (starts[first_idx] - offsets[first_idx]).tolist(),
            (max_ends[bounds[1:]] - offsets[first_idx]).tolist(),
        )
    )
    return [
        runs[start:end]
        for start, end in pairwise(np.searchsorted(starts[first_idx], bases))
    ]


def iter_texts_with_runs(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[Iterator[tuple[bytes, Runs]]]:
    """Slice batches of texts and span lists, yielding an iterator of (text, merged spans) pairs per slice."""
    for batch in iter_slices(
        pa.record_batch(list(pair), ["text", "spans"]) for pair in batches
    ):
        yield zip(batch["text"].to_pylist(), _merged(batch["spans"]))


def slices_outside_runs[Items: Sequence](items: Items, runs: Runs) -> list[Items]:
    """Return the slices of ``items`` before, between and after ``runs``."""
    bounds = [0, *(bound for run in runs for bound in run), len(items)]
    return [items[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
