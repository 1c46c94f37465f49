"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), vectorized across many trees.

A node has at most one child per Hamming distance, and every node in that child's subtree is at
that distance from the node. Nodes are indices into a single array of fingerprints.
"""

from collections.abc import Iterator

import numpy as np

from rentledger.llm.arrays import explode_counts

_NUM_DISTANCES = 65
_VISIT_BATCH_SIZE = 2**16


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def build_trees(fingerprints: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Insert the nodes in order under their ``roots`` and return each node's parent.

    A root is its own parent. All pending nodes descend one level per iteration; the first to reach
    an unused edge is attached there.
    """
    parents = roots.copy()
    pending = np.flatnonzero(roots != np.arange(len(roots)))
    while len(pending):
        parent = parents[pending]
        edges = parent * _NUM_DISTANCES + hamming_distance(
            fingerprints[pending], fingerprints[parent]
        )
        _, first_indices, inverse = np.unique(
            edges, return_index=True, return_inverse=True
        )
        edge_children = pending[first_indices][inverse]
        has_collision = edge_children != pending
        pending = pending[has_collision]
        parents[pending] = edge_children[has_collision]
    return parents


def search(
    fingerprints: np.ndarray,
    parents: np.ndarray,
    queries: np.ndarray,
    roots: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (query indices, node indices) for matches within ``radius``.

    Each query searches the tree given by its entry in ``roots``. At a node with distance d, the
    triangle inequality prunes all edges outside the range d - ``radius`` to d + ``radius``.
    """
    children = np.flatnonzero(parents != np.arange(len(parents)))
    parent = parents[children]
    edges = parent * _NUM_DISTANCES + hamming_distance(
        fingerprints[children], fingerprints[parent]
    )
    children = children[np.argsort(edges)]
    edge_offsets = np.zeros(len(parents) * _NUM_DISTANCES + 1, np.int32)
    edge_offsets[edges + 1] = 1
    np.cumsum(edge_offsets, out=edge_offsets)

    stack = [(np.arange(len(queries)), roots)]
    while stack:
        query, node = stack.pop()
        if len(query) > _VISIT_BATCH_SIZE:
            stack.append((query[_VISIT_BATCH_SIZE:], node[_VISIT_BATCH_SIZE:]))
            query = query[:_VISIT_BATCH_SIZE]
            node = node[:_VISIT_BATCH_SIZE]
        distance = hamming_distance(queries[query], fingerprints[node])
        is_match = distance <= radius
        yield query[is_match], node[is_match]
        start = edge_offsets[node * _NUM_DISTANCES + np.maximum(distance - radius, 0)]
        end = edge_offsets[
            node * _NUM_DISTANCES + np.minimum(distance + radius + 1, _NUM_DISTANCES)
        ]
        pair_index, child_offset = explode_counts(end - start)
        if len(pair_index):
            stack.append(
                (query[pair_index], children[start[pair_index] + child_offset])
            )
