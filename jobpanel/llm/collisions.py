"""Query-aware LSH collision counting (QALSH; Huang et al., 2015), calibrated to a target recall.

Unit vectors are projected onto many random directions, and each projection is sorted. Two vectors collide on a
projection if one lies in the window centered on the other. Only pairs found in a window are counted, and cosine
similarity is computed only for pairs with enough collisions.

On a plain projection, a window wide enough to capture near neighbors also contains a quarter of all other vectors.
Each projection is therefore split into sections: vectors are sorted first by their sign bits for additional random
hyperplanes, then by projected value. The same technique partitions a table into the cells that tasks process. The
hyperplanes pass through the data's centroid, which keeps sections and cells balanced even when all vectors share a
common direction, as text embeddings do.
"""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import product
from math import comb, erf, pi, sqrt
from typing import NamedTuple

import numpy as np

from jobpanel.llm.arrays import concat_ranges

# Window half-width, as a multiple of the distance between two vectors at the similarity threshold.
_WINDOW_RADIUS = 1.5
_MOST_CELL_SIDES = 48
_MOST_SECTION_SIDES = 12
_MOST_TRIALS = 1000
_COLLISION_THRESHOLDS = (2, 3, 4, 5)

# Costs of indexing a vector on one projection and of one cosine dimension, relative to counting one collision.
_PLACING_COST, _DIMENSION_COST = 8, 1 / 16


@lru_cache(maxsize=4)
def _random_projections(purpose: int, length: int, count: int) -> np.ndarray:
    return np.random.default_rng(purpose).standard_normal((length, count))


def _sides(centered: np.ndarray, purpose: int, n_codes: int, n_bits: int) -> np.ndarray:
    """Compute ``n_codes`` random-hyperplane hash codes per vector, each made of ``n_bits`` sign bits."""
    sign_bits = (
        centered @ _random_projections(purpose, centered.shape[1], n_codes * n_bits) > 0
    )
    return sign_bits.reshape(len(centered), n_codes, n_bits) @ (1 << np.arange(n_bits))


@dataclass(frozen=True)
class SearchPlan:
    """LSH parameters: hash vectors into cells ``partitions`` times, then sort each cell on ``lines`` projections."""

    threshold: float
    centres: dict[int, np.ndarray]
    partitions: int
    cell_sides: int
    lines: int
    section_sides: int
    min_collisions: int

    @property
    def radius(self) -> float:
        return _WINDOW_RADIUS * sqrt(2 - 2 * self.threshold) + 1e-6

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's cell id in every partitioning."""
        return _sides(
            unit_vectors - self.centres.get(unit_vectors.shape[1], 0),
            1,
            self.partitions,
            self.cell_sides,
        )

    def positions(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's position on every projection.

        All sections of all projections share one axis, offset far enough apart that no window spans two of them.
        """
        centered = unit_vectors - self.centres.get(unit_vectors.shape[1], 0)
        projected = centered @ _random_projections(2, unit_vectors.shape[1], self.lines)
        sections = _sides(
            centered, 3, self.lines, self.section_sides
        ) * self.lines + np.arange(self.lines)
        return projected + sections * 3 * (np.abs(projected).max() + self.radius)


class Windows(NamedTuple):
    """Vector indices sorted by projected position, with the start and size of each query's window per projection."""

    members: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def around(
        cls, query_positions: np.ndarray, candidate_positions: np.ndarray, radius: float
    ) -> "Windows":
        order = np.argsort(candidate_positions, axis=None)
        starts, ends = np.searchsorted(
            candidate_positions.ravel()[order],
            [query_positions - radius, query_positions + radius],
        )
        return cls(order // candidate_positions.shape[1], starts, ends - starts)

    def collisions(
        self, query_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query indices, candidate indices, collision counts) for all vectors in the queries' windows."""
        sizes = self.sizes[query_indices]
        candidate_indices = self.members[
            concat_ranges(self.starts[query_indices].ravel(), sizes.ravel())
        ]
        pairs, counts = np.unique(
            np.repeat(query_indices, sizes.sum(axis=1)) << 32 | candidate_indices,
            return_counts=True,
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


class _Geometry(NamedTuple):
    """Sample estimates of the probability that two vectors fall on the same side of a random hyperplane.

    ``near`` is that probability for each vector and a neighbor exactly at the threshold. Pairs below the threshold
    are binned by it: ``far`` holds the bin midpoints, ``shares`` each bin's fraction of all pairs, and ``windows``
    its mean window collision probability.
    """

    near: np.ndarray
    far: np.ndarray
    shares: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(
        cls,
        centered_by_dim: Sequence[np.ndarray],
        threshold_distance: float,
        n_bins: int = 100,
    ) -> "_Geometry":
        near_probs, (n_pairs, window_prob_sums) = [], np.zeros((2, n_bins))
        for centered in centered_by_dim:
            norms, (left, right) = np.linalg.norm(centered, axis=1), np.triu_indices(
                len(centered), 1
            )
            near_probs += list(
                1
                - 2
                * np.arcsin(np.minimum(threshold_distance / (2 * norms), sqrt(0.5)))
                / pi
            )
            dots = (centered @ centered.T)[left, right]
            distances = np.sqrt(
                np.maximum(norms[left] ** 2 + norms[right] ** 2 - 2 * dots, 0)
            )
            same_side_probs = (
                1
                - np.arccos(np.clip(dots / (norms[left] * norms[right]), -1, 1))[
                    distances > threshold_distance
                ]
                / pi
            )
            window_probs = list(
                map(
                    erf,
                    _WINDOW_RADIUS
                    * threshold_distance
                    / sqrt(2)
                    / distances[distances > threshold_distance],
                )
            )
            n_pairs += np.histogram(same_side_probs, n_bins, (0, 1))[0]
            window_prob_sums += np.histogram(
                same_side_probs, n_bins, (0, 1), weights=window_probs
            )[0]
        far_probs = (np.arange(n_bins) + 0.5) / n_bins
        pair_fractions = n_pairs / max(comb(len(near_probs), 2), 1)
        return cls(
            np.array(near_probs or [1.0]),
            far_probs,
            pair_fractions,
            window_prob_sums / np.maximum(n_pairs, 1),
        )


def _binomial_probability_below(
    successes: int, trials: int, probs: np.ndarray
) -> np.ndarray:
    return sum(
        comb(trials, n) * probs**n * (1 - probs) ** (trials - n)
        for n in range(successes)
    )


def _min_trials_required(
    successes: int, probs: np.ndarray, max_miss_rate: float
) -> int | None:
    """Return the fewest trials that reach ``successes`` with a mean failure probability of at most ``max_miss_rate``.

    Return None if no trial count below ``_MOST_TRIALS`` is sufficient.
    """
    trial_counts = range(successes, _MOST_TRIALS)
    index = bisect_left(
        trial_counts,
        True,
        key=lambda trials: _binomial_probability_below(successes, trials, probs).mean()
        <= max_miss_rate,
    )
    return trial_counts[index] if index < len(trial_counts) else None


def calibrate_search_plan(
    sample: Sequence[np.ndarray],
    n_vectors: int,
    target_cell_size: int,
    threshold: float,
    recall: float,
) -> SearchPlan:
    """Return the cheapest plan that achieves ``recall`` for pairs at ``threshold``. Closer pairs have higher recall.

    ``sample`` holds one matrix of unit vectors per dimensionality. The false-negative budget is split evenly between
    cell partitioning and collision counting. Cells are split until a vector is expected to share its cell with at
    most ``target_cell_size`` dissimilar vectors.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            f"The threshold must be in (0, 1] and the recall in (0, 1), not {threshold} and {recall}."
        )
    # Shrink each centroid towards the origin, since a small sample gives a noisy estimate.
    centroids = {
        unit_vectors.shape[1]: unit_vectors.sum(axis=0) / (len(unit_vectors) + 4)
        for unit_vectors in sample
    }
    geometry = _Geometry.of(
        [unit_vectors - centroids[unit_vectors.shape[1]] for unit_vectors in sample],
        sqrt(2 - 2 * threshold),
    )
    max_miss_rate = (1 - recall) / 2

    cell_bits = 0
    partitions = 1
    dissimilar_counts = n_vectors * geometry.shares
    while dissimilar_counts.sum() > target_cell_size and cell_bits < _MOST_CELL_SIDES:
        required_partitions = _min_trials_required(
            1, geometry.near ** (cell_bits + 1), max_miss_rate
        )
        if required_partitions is None:
            break
        cell_bits = cell_bits + 1
        partitions = required_partitions
        dissimilar_counts = dissimilar_counts * geometry.far

    candidate_plans = []
    for section_bits, min_collisions in product(
        range(_MOST_SECTION_SIDES + 1), _COLLISION_THRESHOLDS
    ):
        if n_projections := _min_trials_required(
            min_collisions,
            erf(_WINDOW_RADIUS / sqrt(2)) * geometry.near**section_bits,
            max_miss_rate,
        ):
            collision_probs = geometry.windows * geometry.far**section_bits
            n_verifications = dissimilar_counts @ (
                1
                - _binomial_probability_below(
                    min_collisions, n_projections, collision_probs
                )
            )
            cost = (
                n_projections * (_PLACING_COST + dissimilar_counts @ collision_probs)
                + n_verifications * max(centroids, default=0) * _DIMENSION_COST
            )
            candidate_plans.append((cost, n_projections, section_bits, min_collisions))
    return SearchPlan(
        threshold, centroids, partitions, cell_bits, *min(candidate_plans)[1:]
    )
