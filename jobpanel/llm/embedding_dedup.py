"""Cluster near-duplicate embeddings using the collision counting in ``collisions``.

Vectors are partitioned into cells several times, since any one partitioning may separate a similar pair. Each cell is
searched in one task, which uses sorted windows to generate candidate pairs and then verifies them. Pairs are never
shuffled: the task emits only a degree and a component per vector.
"""

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpanel.execution import scratch_tables
from jobpanel.llm.arrays import combine_hashes, lengths_to_offsets, find_run_starts
from jobpanel.llm.collisions import SearchPlan, Windows, calibrate_search_plan
from jobpanel.llm.frames import left_join_results, stored, with_component_ids
from jobpanel.operators.graphs import label_components
from jobpanel.operators.skew import salted_lookup_join

TILE_VECTORS = 8192
SAMPLE_VECTORS = 512

# Limits how many collisions, or vector elements to verify, a task holds in memory at once.
_MAX_CHUNK_WEIGHT = 1 << 20
_DENSE_CLUSTER_THRESHOLD = 2048


def _normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize same-dimension vectors into float64 rows, first scaling by a power of two to avoid overflow."""
    matrix = embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct embedding dimension."""
    dimensions = embeddings.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        row_indices = np.flatnonzero(dimensions == dimension)
        yield row_indices, _normalize_vectors(embeddings.take(row_indices))


def _assign_cells(embeddings: pa.Array, plan: SearchPlan) -> pa.Array:
    """Return each vector's cell in every partitioning. Vectors of different dimensions never share a cell."""
    cells = np.empty((len(embeddings), plan.partitions), np.uint64)
    for row_indices, unit_vectors in _group_by_dimension(embeddings):
        cells[row_indices] = combine_hashes(
            plan.cells(unit_vectors),
            np.arange(plan.partitions),
            np.array([unit_vectors.shape[1]]),
        )
    return pa.ListArray.from_arrays(
        np.arange(len(cells) + 1) * plan.partitions, cells.ravel().view(np.int64)
    )


def _split_by_weight(items: np.ndarray, weights: np.ndarray | int) -> list[np.ndarray]:
    return np.split(
        items,
        find_run_starts(
            lengths_to_offsets(np.broadcast_to(weights, len(items)))[:-1]
            // _MAX_CHUNK_WEIGHT
        )[1:],
    )


def find_similar_pairs(
    unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray, plan: SearchPlan
) -> Iterator[np.ndarray]:
    """Yield batches of (``left``, ``right``) row pairs that meet both the collision and similarity thresholds.

    In a dense cluster of near-duplicates, a query's windows contain each neighbour many times. If the windows hold
    more entries than there are vectors, the query skips collision counting and is compared by brute force.
    """
    positions = plan.positions(unit_vectors)
    windows = Windows.around(positions[left], positions[right], plan.radius)
    n_entries = windows.sizes.sum(axis=1)
    is_dense = n_entries > max(len(right), _DENSE_CLUSTER_THRESHOLD)
    for queries in _split_by_weight(np.flatnonzero(~is_dense), n_entries[~is_dense]):
        query_idx, right_idx, collision_counts = windows.collisions(queries)
        candidates = np.column_stack([left[query_idx], right[right_idx]])[
            collision_counts >= plan.min_collisions
        ]
        for pairs in _split_by_weight(
            candidates[candidates[:, 0] < candidates[:, 1]], unit_vectors.shape[1]
        ):
            yield pairs[
                np.vecdot(unit_vectors[pairs[:, 0]], unit_vectors[pairs[:, 1]])
                >= plan.threshold
            ]
    for queries in _split_by_weight(left[is_dense], len(right)):
        query_idx, right_idx = np.nonzero(
            (unit_vectors[queries] @ unit_vectors[right].T >= plan.threshold)
            & (queries[:, None] < right)
        )
        yield np.column_stack([queries[query_idx], right[right_idx]])


def _search_tile(tile: pa.Table, plan: SearchPlan) -> pa.Table:
    """Match one block of a cell against another, or itself, and return each matched node's degree and ``root``."""
    tile = tile.sort_by("block")
    block_ids, nodes, copy_counts = (
        tile[name].to_numpy() for name in ("block", "node", "copies")
    )
    left, right = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    cells = tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    degree = np.zeros(len(tile))
    roots = np.arange(len(tile))
    for pairs in find_similar_pairs(
        _normalize_vectors(tile["embedding"].combine_chunks()), left, right, plan
    ):
        # To avoid double-counting edges, count a pair only in the first partitioning where it shares a cell.
        for earlier_cells in cells.T[: tile["partition"][0].as_py()]:
            pairs = pairs[earlier_cells[pairs[:, 0]] != earlier_cells[pairs[:, 1]]]
        degree += np.bincount(
            pairs.ravel(), copy_counts[pairs[:, ::-1]].ravel(), len(tile)
        )
        roots = label_components(*roots[pairs].T, len(tile))[roots]
    return pa.table(
        {"node": nodes, "degree": degree.astype(np.int64), "root": nodes[roots]}
    ).filter(degree > 0)


def choose_cell_size(n_vectors: int, tile_vectors: int = TILE_VECTORS) -> int:
    """Return the target number of vectors per cell.

    Larger cells need fewer partitionings and smaller cells give more parallelism, so both the size and the number of
    cells grow with the table.
    """
    return max(min(int(5 * sqrt(n_vectors)), tile_vectors // 3), 1)


def _sample_unit_vectors(
    distinct_vectors: DataFrame, n_vectors: int, max_samples: int
) -> list[np.ndarray]:
    hashed = distinct_vectors.withColumn("draw", F.col("key.half0") / 2.0**64 + 0.5)
    sample = (
        hashed.filter(F.col("draw") * n_vectors <= 2 * max_samples + 50)
        .orderBy("draw")
        .limit(max_samples)
    )
    return [
        unit_vectors
        for _, unit_vectors in _group_by_dimension(
            sample.select("embedding").toArrow()["embedding"].combine_chunks()
        )
    ]


def _assign_tiles(nodes: DataFrame, tile_vectors: int) -> DataFrame:
    """Return a row per node, partitioning and tile. Oversized cells are split into blocks; a tile is a block pair."""
    assignments = nodes.select(
        "node",
        "copies",
        "embedding",
        "cells",
        F.posexplode("cells").alias("partition", "cell"),
    )
    oversized_cells = (
        assignments.groupBy("cell")
        .agg(F.ceil(F.count("*") / tile_vectors).alias("blocks"))
        .filter("blocks > 1")
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    return (
        salted_lookup_join(
            assignments, stored(oversized_cells), ["cell"], spread_by=["node"]
        )
        .withColumn("block", F.pmod(F.xxhash64("node"), n_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("blocks", "partner")
    )


def _vector_key() -> Column:
    """Return a 128-bit hash of the embedding if it is finite and non-zero, otherwise null."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    return F.when(
        is_valid,
        F.struct(
            *(F.xxhash64(F.lit(n), "embedding").alias(f"half{n}") for n in range(2))
        ),
    )


@scratch_tables()
def embedding_components(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.99,
    tile_vectors: int = TILE_VECTORS,
    sample_vectors: int = SAMPLE_VECTORS,
) -> DataFrame:
    """Cluster ``vectors`` (vec_id, embedding) into components connected by cosine similarity >= ``threshold``.

    Adds ``n_links``, the number of other rows that match directly; ``component_id``, the smallest ``vec_id`` in the
    component; and ``kept``, true for the row with that id. Similarity is computed in double precision, and pairs below
    the threshold never match. The search covers all rows, and is calibrated on up to ``sample_vectors`` vectors so
    that a pair exactly at the threshold is found with probability ``recall``.

    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing, and vectors of
    different dimensions never match. Identical vectors always match and are deduplicated before the search. Rows with
    duplicate ids are each counted, and all rows that tie for the smallest id are kept. A row with a null id gets its
    component's id, if there is one. Runtime is quadratic in the number of distinct near-duplicates, with the work
    split across tiles of bounded size. Empty input gives empty output. Input columns with the same name as an added
    column are overwritten, and all others pass through.
    """
    distinct_vectors = stored(
        vectors.select(_vector_key().alias("key"), "vec_id", "embedding")
        .filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.min("vec_id").alias("least_id"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    n_vectors = distinct_vectors.count()
    cell_size = choose_cell_size(n_vectors, tile_vectors)
    plan = calibrate_search_plan(
        _sample_unit_vectors(distinct_vectors, n_vectors, sample_vectors),
        n_vectors,
        cell_size,
        threshold,
        recall,
    )

    @F.arrow_udf("ARRAY<BIGINT>")
    def assign_cells_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_assign_cells(embeddings, plan) for embeddings in batches)

    tiles = _assign_tiles(
        stored(distinct_vectors.withColumn("cells", assign_cells_udf("embedding"))),
        3 * cell_size,
    )
    tile_results = stored(
        tiles.groupBy("cell", "low", "high").applyInArrow(
            lambda tile: _search_tile(tile, plan),
            "node BIGINT, degree BIGINT, root BIGINT",
        )
    )
    edges = tile_results.filter("node != root").selectExpr(
        "node AS left", "root AS right"
    )
    degrees = tile_results.groupBy("node").agg(F.sum("degree").alias("degree"))
    nodes = with_component_ids(
        distinct_vectors.drop("embedding").join(degrees, "node", "left"), edges
    )
    results = nodes.selectExpr(
        "key", "coalesce(degree, 0) + copies - 1 AS n_links", "component_id"
    )
    component_id = F.coalesce("component_id", "vec_id")
    return left_join_results(
        vectors, _vector_key(), stored(results, keep=True), "vec_id"
    ).withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col("vec_id")),
        }
    )
