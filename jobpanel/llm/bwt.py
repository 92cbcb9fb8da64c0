"""Bounded longest common prefix (LCP) arrays, computed from the Burrows-Wheeler transform (Beller et al., 2013)."""

import numpy as np

from jobpanel.llm.arrays import concat_ranges


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array of non-negative ``symbols``, sorted by at least the first ``depth`` symbols."""
    size = len(symbols)
    ranks = np.cumsum(np.bincount(symbols) > 0)[symbols]
    prefix_length = 1
    while True:
        # Each rank covers `prefix_length` symbols. Pack as many consecutive ranks as fit into a 63-bit sort key.
        rank_bits = int(ranks.max()).bit_length()
        keys = ranks.copy()
        for shift in range(
            prefix_length, prefix_length * (63 // rank_bits), prefix_length
        ):
            keys <<= rank_bits
            keys[: max(size - shift, 0)] |= ranks[shift:]
        order = np.argsort(keys)
        prefix_length = prefix_length * (63 // rank_bits)
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)


def bounded_lcp(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix with its predecessor, capped at ``max_lcp``.

    ``bwt`` holds the symbol preceding each suffix. The text must end in a unique, smallest sentinel symbol.
    Suffixes that share a prefix form an interval. A breadth-first search extends each interval backwards by every
    symbol that precedes one of its suffixes. The first interval to end at a boundary sets that boundary's LCP to
    the current level, and only those intervals are extended further. The search stops at ``max_lcp``, so any
    unresolved boundaries lie inside repeats of at least that length.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable").astype(np.int32)
    # For each row: its LF mapping (the row after backward extension) and the previous and next rows with its symbol.
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[symbol_order] = np.arange(size)
    is_same_symbol = bwt[symbol_order[1:]] == bwt[symbol_order[:-1]]
    prev_occurrence[symbol_order] = np.append(
        -1, np.where(is_same_symbol, symbol_order[:-1], -1)
    )
    next_occurrence[symbol_order] = np.append(
        np.where(is_same_symbol, symbol_order[1:], size), size
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for level in range(max_lcp):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        mapped_rows = lf_mapping.take(rows)
        first_rows = mapped_rows.compress(
            prev_occurrence.take(rows) < np.repeat(starts, widths)
        )
        last_rows = mapped_rows.compress(
            next_occurrence.take(rows) >= np.repeat(ends, widths)
        )
        # Intervals within a level are disjoint, so sorting starts and ends independently keeps them paired.
        starts = np.sort(first_rows)
        ends = np.sort(last_rows) + 1
        is_unresolved = lcp.take(ends) == max_lcp
        starts = starts.compress(is_unresolved)
        ends = ends.compress(is_unresolved)
        if not len(ends):
            break
        lcp[ends] = level
    return lcp[:-1]
