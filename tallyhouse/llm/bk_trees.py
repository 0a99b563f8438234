"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), built and searched level by level in NumPy.

A node has at most one child at each Hamming distance, and that child's entire subtree is at the same distance from the
node. By the triangle inequality, a query at distance ``d`` from a node only needs to follow edges whose distance is in
``[d - radius, d + radius]``.
"""

import numpy as np

from tallyhouse.llm.batches import sizes_to_offsets, expand_run_indices

NO_PARENT = -1
# Bit ``d - 1`` of a node's edge bitmask marks a child at distance ``d``. Entry ``d`` here masks distances 1 to ``d``.
EDGE_MASKS_BY_DISTANCE = np.array(
    [2**distance - 1 for distance in range(65)], np.uint64
)


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance (number of differing bits)."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_bk_trees(values: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Insert each ``values[i]`` into the tree rooted at index ``roots[i]``, and return the parent indices.

    Values must be unique within each tree.
    """
    pending = np.flatnonzero(roots != np.arange(len(values)))
    parents = np.full(len(values), NO_PARENT)
    parents[pending] = roots[pending]
    while len(pending):
        edge_keys = parents[pending] * 65 + hamming(
            values[pending], values[parents[pending]]
        )
        _, first_indices, inverse_indices = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_indices][inverse_indices]
        still_pending = children != pending
        pending = pending[still_pending]
        parents[pending] = children[still_pending]
    return parents


class BKForest:
    """Search index over the trees from :func:`build_bk_trees`, with each node's children sorted by distance."""

    def __init__(self, values: np.ndarray, parents: np.ndarray) -> None:
        children = np.flatnonzero(parents != NO_PARENT)
        parents = parents[children]
        distances = hamming(values[children], values[parents])
        self.values = values
        self.children = children[np.argsort(parents * 65 + distances)]
        self.first_child = sizes_to_offsets(np.bincount(parents, minlength=len(values)))
        self.edges = np.zeros(len(values), np.uint64)
        np.bitwise_or.at(
            self.edges,
            parents,
            EDGE_MASKS_BY_DISTANCE[distances] ^ EDGE_MASKS_BY_DISTANCE[distances - 1],
        )

    def search(
        self, queries: np.ndarray, roots: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search each query's tree and return the query and node indices of matches within ``radius`` bits."""
        query_indices = np.arange(len(queries))
        nodes = roots
        matches = [np.empty((2, 0), np.int64)]
        while len(nodes):
            distances = hamming(queries[query_indices], self.values[nodes])
            matches.append(
                np.stack(
                    [query_indices[distances <= radius], nodes[distances <= radius]]
                )
            )
            edges = self.edges[nodes]
            num_below_range = np.bitwise_count(
                edges & EDGE_MASKS_BY_DISTANCE.take(distances - radius - 1, mode="clip")
            )
            num_in_range = (
                np.bitwise_count(
                    edges & EDGE_MASKS_BY_DISTANCE.take(distances + radius, mode="clip")
                )
                - num_below_range
            )
            frontier_indices, child_offsets = expand_run_indices(num_in_range)
            query_indices = query_indices[frontier_indices]
            nodes = self.children[
                (self.first_child[nodes] + num_below_range)[frontier_indices]
                + child_offsets
            ]
        return tuple(np.hstack(matches))
