"""BK-trees over 64-bit fingerprints under Hamming distance (Burkhard and Keller, 1973).

Multiple trees are concatenated in flat arrays, each with its root first, and are built and searched as a batch.
Fingerprints must be unique within a tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from orderloom.llm.batches import lengths_to_offsets, segment_ids, segment_positions

# Edges are keyed by parent * _MAX_EDGES + distance.
_MAX_EDGES = 65
_VISITS_PER_STEP = 1 << 14
# Entry n masks distances 1 through n in a node's bitmap of child edges.
_LOW_BIT_MASKS = np.array(
    [(1 << num_bits) - 1 for num_bits in range(_MAX_EDGES)], np.uint64
)


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(fingerprints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the trees and return each node's parent index within its own tree, or -1 for a root.

    A node has at most one child at each distance. The first fingerprint at that distance becomes the child,
    and the rest are inserted into its subtree.
    """
    root = offsets[segment_ids(offsets)]
    parent = np.where(segment_positions(offsets) == 0, root - 1, root)
    pending = np.flatnonzero(parent == root)
    while len(pending):
        edge_keys = parent[pending] * _MAX_EDGES + _hamming_distance(
            fingerprints[pending], fingerprints[parent[pending]]
        )
        _, first_idx, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        child = pending[first_idx][inverse]
        has_collision = child != pending
        pending = pending[has_collision]
        parent[pending] = child[has_collision]
    return parent - root


def search(
    fingerprints: np.ndarray,
    parents: np.ndarray,
    offsets: np.ndarray,
    queries: np.ndarray,
    tree_ids: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search for each query in the tree given by ``tree_ids``, yielding query indices and matching node indices.

    By the triangle inequality, only edges within ``radius`` of the query's distance to a node can lead to a match.
    """
    children = np.flatnonzero(parents >= 0)
    parent_idx = (offsets[segment_ids(offsets)] + parents)[children]
    edge_distances = _hamming_distance(fingerprints[children], fingerprints[parent_idx])
    edge_bitmaps = np.zeros(len(fingerprints), np.uint64)
    np.bitwise_or.at(
        edge_bitmaps,
        parent_idx,
        _LOW_BIT_MASKS[edge_distances] ^ _LOW_BIT_MASKS[edge_distances - 1],
    )
    children = children[np.argsort(parent_idx * _MAX_EDGES + edge_distances)]
    child_offsets = lengths_to_offsets(
        np.bincount(parent_idx, minlength=len(fingerprints))
    )
    below_range_masks = _LOW_BIT_MASKS[
        np.maximum(np.arange(_MAX_EDGES) - radius - 1, 0)
    ]
    in_range_masks = (
        _LOW_BIT_MASKS[np.minimum(np.arange(_MAX_EDGES) + radius, _MAX_EDGES - 1)]
        ^ below_range_masks
    )

    stack = [(np.arange(len(queries)), offsets[tree_ids])]
    while stack:
        query_idx, node_idx = stack.pop()
        if len(query_idx) > _VISITS_PER_STEP:
            stack.append((query_idx[_VISITS_PER_STEP:], node_idx[_VISITS_PER_STEP:]))
            query_idx = query_idx[:_VISITS_PER_STEP]
            node_idx = node_idx[:_VISITS_PER_STEP]
        distance = _hamming_distance(queries[query_idx], fingerprints[node_idx])
        edges = edge_bitmaps[node_idx]
        matches = np.flatnonzero(distance <= radius)
        yield query_idx[matches], node_idx[matches]
        next_offsets = lengths_to_offsets(
            np.bitwise_count(edges & in_range_masks[distance])
        )
        if next_offsets[-1]:
            shift = (
                child_offsets[node_idx]
                + np.bitwise_count(edges & below_range_masks[distance])
                - next_offsets[:-1]
            )
            visit_idx = segment_ids(next_offsets)
            stack.append(
                (
                    query_idx[visit_idx],
                    children[shift[visit_idx] + np.arange(next_offsets[-1])],
                )
            )
