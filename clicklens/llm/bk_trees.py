"""Burkhard-Keller trees over 64-bit fingerprints, stored in flat arrays and built and searched breadth-first."""

from typing import NamedTuple, Self

import numpy as np

from clicklens.llm.arrays import concat_ranges

# Hamming distances range from 0 to 64, so ``parent * EDGES_PER_NODE + distance`` is a unique edge key.
EDGES_PER_NODE = 65


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BkTrees(NamedTuple):
    """One BK-tree per cell. Each edge encodes the Hamming distance from its parent to every node in its subtree."""

    cells: (
        np.ndarray
    )  # cell of each node, sorted ascending; the first node of a cell is its root
    fingerprints: np.ndarray
    edges: np.ndarray  # edge keys, sorted ascending
    children: np.ndarray  # child node of each edge

    @classmethod
    def build(cls, cells: np.ndarray, fingerprints: np.ndarray) -> Self:
        order = np.lexsort((fingerprints, cells))
        cells = cells[order]
        fingerprints = fingerprints[order]
        nodes = np.arange(len(order))
        parents = np.searchsorted(cells, cells)
        edges, children = [nodes[:0]], [nodes[:0]]
        while (is_pending := nodes != parents).any():
            nodes = nodes[is_pending]
            parents = parents[is_pending]
            edge_keys = parents * EDGES_PER_NODE + hamming(
                fingerprints[nodes], fingerprints[parents]
            )
            # The first node with each edge key becomes the child; the rest are inserted into its subtree.
            new_edges, first_indices, edge_indices = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(new_edges)
            children.append(nodes[first_indices])
            parents = nodes[first_indices][edge_indices]
        order = np.argsort(np.concatenate(edges))
        return cls(
            cells,
            fingerprints,
            np.concatenate(edges)[order],
            np.concatenate(children)[order],
        )

    def search(
        self, cells: np.ndarray, queries: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, fingerprint) pairs in the same cell with a Hamming distance of at most ``radius``."""
        roots = np.minimum(np.searchsorted(self.cells, cells), len(self.cells) - 1)
        has_tree = self.cells[roots] == cells
        queries = queries[has_tree]
        nodes = roots[has_tree]
        matches = [np.empty((2, 0), np.int64)]
        while len(nodes):
            distance = hamming(queries, self.fingerprints[nodes])
            is_match = distance <= radius
            matches.append(
                np.stack([queries[is_match], self.fingerprints[nodes[is_match]]])
            )
            # By the triangle inequality, only edges within ``radius`` of this distance can lead to matches.
            low = np.searchsorted(
                self.edges, nodes * EDGES_PER_NODE + np.maximum(distance - radius, 0)
            )
            high = np.searchsorted(
                self.edges,
                nodes * EDGES_PER_NODE + np.minimum(distance + radius, 64),
                "right",
            )
            queries = np.repeat(queries, high - low)
            nodes = self.children[concat_ranges(low, high)]
        return tuple(np.concatenate(matches, axis=1))
