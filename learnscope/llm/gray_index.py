"""A hierarchical index for Hamming-distance search over 64-bit codes in Gray order.

Adjacent codes in Gray order share many bits. Each node covers a range of codes and stores, as a
masked pattern, the bits they have in common that no ancestor already stores. A search accumulates
the distance while descending the tree and prunes a subtree as soon as it exceeds the maximum.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

SHIFTS = (1, 2, 4, 8, 16, 32)

_QUERY_BATCH_SIZE = 1024


class _TreeLevel(NamedTuple):
    """The nodes at one depth. A node's two children are adjacent; ``child`` is -1 for a leaf."""

    pattern: np.ndarray
    mask: np.ndarray
    last: np.ndarray
    child: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned code in the reflected Gray sequence."""
    for shift in SHIFTS:
        codes = codes ^ (codes >> shift)
    return codes


def common_bits_mask(codes: np.ndarray) -> np.uint64:
    """Return a mask of the bits that are the same in all codes."""
    return np.bitwise_and.reduce(codes) | np.bitwise_and.reduce(~codes)


def partition_codes(codes: np.ndarray, max_size: int) -> list[np.ndarray]:
    """Partition distinct Gray-ordered codes into maximal subtrees of at most ``max_size`` codes."""
    ranks = gray_rank(codes)
    boundaries = np.array([0, len(codes)])
    while (is_oversized := np.diff(boundaries) > max_size).any():
        boundaries = np.union1d(
            boundaries,
            _find_split_points(
                ranks, boundaries[:-1][is_oversized], boundaries[1:][is_oversized]
            ),
        )
    return np.split(codes, boundaries[1:-1])


class GrayIndex:
    """An index of distinct Gray-ordered codes. Optional ``masks`` select the bits to compare."""

    def __init__(self, codes: np.ndarray, masks: np.ndarray | None = None) -> None:
        masks = ~np.zeros_like(codes) if masks is None else masks
        one_bits = np.pad(codes & masks, (0, 1))
        zero_bits = np.pad(~codes & masks, (0, 1))
        self._ranks = gray_rank(codes)
        self._levels: list[_TreeLevel] = []
        num_roots = min(len(codes), 1)
        ranges = np.array([[0, len(codes)]])[:num_roots]
        ancestor_mask = np.zeros(num_roots, np.uint64)
        while len(ranges):
            common_mask = np.bitwise_and.reduceat(one_bits, ranges.ravel())[::2]
            common_mask |= np.bitwise_and.reduceat(zero_bits, ranges.ravel())[::2]
            low, high = ranges.T
            is_internal = high - low > 1
            child = np.where(is_internal, 2 * np.cumsum(is_internal) - 2, -1)
            self._levels.append(
                _TreeLevel(codes[low], common_mask & ~ancestor_mask, high - 1, child)
            )
            low, high = low[is_internal], high[is_internal]
            split_points = _find_split_points(self._ranks, low, high)
            ranges = np.column_stack([low, split_points, split_points, high]).reshape(
                -1, 2
            )
            ancestor_mask = np.repeat(common_mask[is_internal], 2)

    def count_up_to(self, queries: np.ndarray) -> np.ndarray:
        """Count the entries at or before each query in Gray order."""
        return np.searchsorted(self._ranks, gray_rank(queries), side="right")

    def later_matches(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (queries, entry indices) for matches within ``max_distance``.

        Only entries that come after the query in Gray order are matched.
        """
        for start in range(0, len(queries) if self._levels else 0, _QUERY_BATCH_SIZE):
            yield self._search(queries[start : start + _QUERY_BATCH_SIZE], max_distance)

    def _search(
        self, queries: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        min_entry_idx = self.count_up_to(queries)
        query_idx = np.arange(len(queries))
        node_idx = np.zeros_like(query_idx)
        distance = np.zeros(len(queries), np.uint8)
        matched_queries, matched_entries = [], []
        for level in self._levels:
            distance += np.bitwise_count(
                (queries[query_idx] ^ level.pattern[node_idx]) & level.mask[node_idx]
            )
            last_entry_idx = level.last[node_idx]
            child = level.child[node_idx]
            is_candidate = (distance <= max_distance) & (
                last_entry_idx >= min_entry_idx[query_idx]
            )
            is_match = is_candidate & (child < 0)
            should_descend = is_candidate & (child >= 0)
            matched_queries.append(queries[query_idx[is_match]])
            matched_entries.append(last_entry_idx[is_match])
            query_idx = np.tile(query_idx[should_descend], 2)
            distance = np.tile(distance[should_descend], 2)
            node_idx = np.concatenate(
                [child[should_descend], child[should_descend] + 1]
            )
        return np.concatenate(matched_queries), np.concatenate(matched_entries)


def _find_split_points(
    ranks: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Find the index where the highest differing bit flips in each range of two or more ranks."""
    diff_mask = ranks[low] ^ ranks[high - 1]
    for shift in SHIFTS:
        diff_mask |= diff_mask >> shift
    return np.searchsorted(ranks, ranks[high - 1] & ~(diff_mask >> 1))
