"""Hierarchical index over Gray-ordered 64-bit codes for Hamming distance search.

Based on Tang, Yu, Aref, Malluhi and Ouzzani, "Efficient processing of Hamming-distance-based
similarity-search queries over MapReduce" (2015). Adjacent codes in Gray order share many bits. Each
node stores the bits that are common to all codes in its subtree and not already stored by an
ancestor. A search accumulates the distance to these masked patterns as it descends, and prunes a
subtree as soon as the distance exceeds the threshold.

This module implements the part of the search that runs within a task, on groups of bounded size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FAN_OUT = 4
_VISIT_BATCH_SIZE = 1 << 16


class _TreeLevel(NamedTuple):
    """The nodes at one tree depth. The children of node i are ``range(children[i], children[i + 1])``."""

    first_code: np.ndarray
    mask: np.ndarray
    pattern: np.ndarray
    children: np.ndarray


class GrayIndex:
    """One tree per group of codes, stored in flat arrays so that NumPy can vectorize the search across trees."""

    def __init__(self, codes: np.ndarray, group_sizes: np.ndarray):
        """Build the index from ``codes``, the concatenated groups, each sorted in Gray order."""
        self.codes = codes.view(np.uint64)
        self.group_of = np.repeat(np.arange(len(group_sizes)), group_sizes)
        index_in_group = _segmented_arange(group_sizes)
        width = 1
        while width < group_sizes.max():
            width *= FAN_OUT

        self.levels: list[_TreeLevel] = []
        ancestor_mask = np.uint64(0)
        while width >= 1:
            node_starts = np.flatnonzero(index_in_group % width == 0)
            width //= FAN_OUT
            common_ones = np.bitwise_and.reduceat(self.codes, node_starts)
            common_mask = ~(
                common_ones ^ np.bitwise_or.reduceat(self.codes, node_starts)
            )
            child_offsets = np.searchsorted(
                np.flatnonzero(index_in_group % max(width, 1) == 0),
                np.append(node_starts, len(codes)),
            )
            self.levels.append(
                _TreeLevel(
                    node_starts,
                    common_mask & ~ancestor_mask,
                    common_ones,
                    child_offsets,
                )
            )
            ancestor_mask = np.repeat(common_mask, np.diff(child_offsets))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (later, earlier) index pairs for same-group codes within ``max_distance``."""
        queries = np.arange(len(self.codes))
        yield from self._descend(
            0, queries, self.group_of, np.zeros(len(queries), np.uint8), max_distance
        )

    def roots(self, max_distance: int) -> np.ndarray:
        """Return the smallest index in each code's connected component, using union-find over ``close_pairs``."""
        roots = np.arange(len(self.codes))
        for left, right in self.close_pairs(max_distance):
            while (needs_union := roots[left] != roots[right]).any():
                left = roots[left[needs_union]]
                right = roots[right[needs_union]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(compressed := roots[roots], roots):
                    roots = compressed
        return roots

    def _descend(
        self,
        depth: int,
        queries: np.ndarray,
        nodes: np.ndarray,
        distance: np.ndarray,
        max_distance: int,
    ):
        level = self.levels[depth]
        distance = distance + np.bitwise_count(
            (self.codes[queries] ^ level.pattern[nodes]) & level.mask[nodes]
        )
        candidates = np.flatnonzero(
            (distance <= max_distance) & (level.first_code[nodes] < queries)
        )
        if depth + 1 == len(self.levels):
            yield queries[candidates], nodes[candidates]
            return
        for start in range(0, len(candidates), _VISIT_BATCH_SIZE):
            batch = candidates[start : start + _VISIT_BATCH_SIZE]
            child_counts = (
                level.children[nodes[batch] + 1] - level.children[nodes[batch]]
            )
            parents = np.repeat(batch, child_counts)
            children = level.children[nodes[parents]] + _segmented_arange(child_counts)
            yield from self._descend(
                depth + 1, queries[parents], children, distance[parents], max_distance
            )


def _segmented_arange(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(size)`` for each size in ``sizes``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
