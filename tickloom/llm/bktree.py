"""A BK-tree (Burkhard and Keller, 1973) of 64-bit fingerprints, stored as two flat arrays."""

from typing import NamedTuple

import numpy as np

from tickloom.llm.arrays import concat_ranges

# Edge key stride per node, wide enough that distance +/- radius never reaches another node's edges.
_EDGE_KEYS = 256


class BKTree(NamedTuple):
    """A BK-tree with nodes in breadth-first order. Edge ``i`` points to node ``i + 1``.

    Edges are encoded as ``parent * 256 + distance`` and sorted, so a node's children within a
    distance range are contiguous.
    """

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> "BKTree":
        """Build a tree from one or more fingerprints, one level at a time."""
        pending = np.unique(fingerprints)
        nodes, pending = pending[:1], pending[1:]
        edges = np.empty(0, np.int64)
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            edge_keys = parents * _EDGE_KEYS + hamming_distance(pending, nodes[parents])
            new_edges, first, child = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + child, first)
            nodes = np.append(nodes, pending[first])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, first)
        return cls(nodes, edges)

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, node) pairs within Hamming distance ``radius``, as parallel arrays.

        By the triangle inequality, the search only needs to follow edges whose distance is within
        ``radius`` of the query's distance to the parent.
        """
        node_idx = np.zeros(len(queries), np.int64)
        matches = [(queries[:0], queries[:0])]
        while len(queries):
            distances = hamming_distance(queries, self.nodes[node_idx])
            is_match = distances <= radius
            matches.append((queries[is_match], self.nodes[node_idx[is_match]]))
            edge_keys = node_idx * _EDGE_KEYS + distances
            first = np.searchsorted(self.edges, edge_keys - radius)
            n_children = (
                np.searchsorted(self.edges, edge_keys + radius, "right") - first
            )
            queries = np.repeat(queries, n_children)
            node_idx = concat_ranges(first + 1, n_children)
        return tuple(map(np.concatenate, zip(*matches)))


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
