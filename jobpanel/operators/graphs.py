"""Path traversal and connected components in a logarithmic number of iterations."""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from jobpanel.execution import materialize
from jobpanel.operators.skew import salted_lookup_join

EDGES_PER_CHUNK = 2_000_000


def follow_links(start_nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Traverse ``links`` (node, next) from each of ``start_nodes`` (node). A node has at most one successor.

    Returns (start, step, node) with steps numbered from 1. A walk ends at a node with no successor, or before
    revisiting a node. Pointer jumping doubles both the walk length and the jump distance in each iteration, so a
    walk of n steps takes log n iterations and is never held by a single task.
    """
    # An `is_walk` row means that the walk from `origin` reaches `node` at `step`. Other rows are jump pointers:
    # `node` is `jump_distance` links after `origin`. Both advance by the same join, so they share a DataFrame.
    state = materialize(
        start_nodes.selectExpr(
            "true AS is_walk", "node AS origin", "node", "1 AS step"
        ).union(links.selectExpr("false", "node", "next", "0"))
    )
    jump_distance = max_step = 1
    while max_step == jump_distance:
        jumps = state.filter("NOT is_walk").selectExpr(
            "origin AS node", "node AS target"
        )
        advanced = salted_lookup_join(
            state, jumps, ["node"], spread_by=["origin"], how="inner"
        ).selectExpr(
            "is_walk",
            "origin",
            "target AS node",
            f"IF(is_walk, step + {jump_distance}, 0) AS step",
        )
        grouped = (
            state.filter("is_walk").union(advanced).groupBy("is_walk", "origin", "node")
        )
        metrics = Observation()
        state = materialize(
            grouped.agg(F.min("step").alias("step")).observe(
                metrics, F.max("step").alias("longest")
            )
        )
        jump_distance = 2 * jump_distance
        max_step = metrics.get["longest"]
    return state.filter("is_walk").selectExpr("origin AS start", "step", "node")


def label_components(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label nodes 0 to ``n_nodes - 1`` with the smallest node in their component, using union-find on the edges."""
    parent = np.arange(n_nodes)
    while (roots_differ := parent[left] != parent[right]).any():
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Pair each node in ``edges`` with its root, the lowest-ranked node in its connected component."""
    nodes = np.concatenate([edges["left"], edges["right"]])
    ranks = np.concatenate([edges["left_rank"], edges["right_rank"]])
    _, first_indices, dense_ids = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    nodes = nodes[first_indices]
    return pa.record_batch(
        {
            "node": nodes,
            "root": nodes[label_components(*np.split(dense_ids, 2), len(nodes))],
        }
    )


def _build_star_edges_by_chunk(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    chunk, n_edges = [], 0
    for batch in batches:
        for offset in range(0, len(batch), chunk_size):
            chunk.append(batch.slice(offset, chunk_size))
            n_edges += len(chunk[-1])
            if n_edges >= chunk_size:
                yield _build_star_edges(pa.Table.from_batches(chunk))
                chunk, n_edges = [], 0
    if chunk:
        yield _build_star_edges(pa.Table.from_batches(chunk))


def connected_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK, depth: int = 0
) -> DataFrame:
    """Label every node in ``edges`` (left, right) with its ``component``, identified by a representative node.

    Each task contracts its edges into stars, one bounded chunk at a time. A node in several stars connects their
    roots, and those edges form a much smaller graph that is solved recursively. A hub has one root per chunk
    regardless of its degree. Roots are chosen by a hash seeded with ``depth``, so even a chain of increasing ids
    shrinks by a constant factor in each iteration.
    """
    # Sorting makes the chunks deterministic across task retries and keeps a hub's edges together.
    # Hashing a single 64-bit integer is collision-free, so a rank uniquely identifies its node.
    ranked_edges = edges.sortWithinPartitions("right", "left").select(
        "left",
        "right",
        *(
            F.xxhash64(F.lit(depth), side).alias(f"{side}_rank")
            for side in ("left", "right")
        ),
    )
    stars = ranked_edges.mapInArrow(
        partial(_build_star_edges_by_chunk, chunk_size=chunk_size),
        "node BIGINT, root BIGINT",
    )
    node_roots = materialize(
        stars.groupBy("node").agg(F.collect_set("root").alias("roots"))
    )
    labels = node_roots.selectExpr("node", "roots[0] AS component")
    root_edges = node_roots.selectExpr(
        "roots[0] AS left", "explode(slice(roots, 2, size(roots))) AS right"
    )
    n_root_edges = root_edges.count()
    if not n_root_edges:
        return labels
    # Repartition into full chunks, which contract far more per iteration than many small shuffle partitions.
    repartitioned_edges = root_edges.distinct().repartition(
        ceil(n_root_edges / EDGES_PER_CHUNK)
    )
    root_components = connected_components(repartitioned_edges, chunk_size, depth + 1)
    component_lookup = root_components.selectExpr(
        "node AS component", "component AS merged"
    )
    joined = salted_lookup_join(
        labels, component_lookup, ["component"], spread_by=["node"]
    )
    return materialize(
        joined.selectExpr("node", "coalesce(merged, component) AS component")
    )
