"""Near-duplicate search over 64-bit fingerprints with a hierarchical index in Gray order.

Fingerprints sorted by their rank in the Gray code differ little from their
neighbours.  Runs of neighbours form the leaves of a tree; each node holds the
bits that all fingerprints below it share and that no node above it has
already compared.  A search adds up the differences on the way down and drops
a whole subtree once they exceed the allowed distance.
"""

from __future__ import annotations

import numpy as np

FANOUT = 16
PAIRS_AT_ONCE = 4_000_000


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the binary reflected Gray code."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Tree over distinct codes in Gray order; ``levels[0]`` is the root's children, the last the codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes), kind="stable")]
        ones, zeros = self.codes, ~self.codes
        shared = [(self.codes, np.full(len(codes), ~np.uint64(0)))]
        while len(shared[-1][0]) > FANOUT:
            starts = np.arange(0, len(ones), FANOUT)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
            shared.append((ones, ones | zeros))
        self.levels = []
        above = np.zeros(1, np.uint64)
        for value, mask in reversed(shared):
            own = mask & ~above[np.arange(len(mask)) // FANOUT if self.levels else np.zeros(len(mask), int)]
            self.levels.append((value & own, own))
            above = mask

    def components(self, distance: int, equal_bits: int = 0) -> np.ndarray:
        """A label per code (in Gray order): codes linked by chains of near codes share the smallest position.

        With ``equal_bits``, only codes that agree in so many leading bits need be linked.
        """
        labels = np.arange(len(self.codes))
        for lag in range(1, min(FANOUT, len(labels))):  # neighbours first: later passes skip what is joined
            near = np.flatnonzero(np.bitwise_count(self.codes[lag:] ^ self.codes[:-lag]) <= distance)
            labels = join(labels, near, near + lag)
        step = max(1, PAIRS_AT_ONCE // (FANOUT * 64))
        for first in range(0, len(labels), step):
            labels = self._search(labels, np.arange(first, min(first + step, len(labels))), distance, equal_bits)
        return labels

    def _search(self, labels: np.ndarray, queries: np.ndarray, distance: int,
                equal_bits: int) -> np.ndarray:
        tops = len(self.levels[0][0])
        spans = self._label_spans(labels)
        frontier = [(0, np.repeat(queries, tops), np.tile(np.arange(tops), len(queries)), None)]
        while frontier:
            level, query, node, spent = frontier.pop()
            if len(query) > PAIRS_AT_ONCE:
                half = len(query) // 2
                frontier += [(level, query[part], node[part], None if spent is None else spent[part])
                             for part in (slice(half), slice(half, None))]
                continue
            value, mask = self.levels[level]
            differ = (self.codes[query] ^ value[node]) & mask[node]
            leading = differ < np.uint64(1 << (64 - equal_bits)) if equal_bits else True
            differ = np.bitwise_count(differ)
            spent = differ if spent is None else spent + differ
            low, high = spans[level]
            own = labels[query]
            keep = leading & (spent <= distance) & ~((low[node] == own) & (high[node] == own))
            query, node, spent = query[keep], node[keep], spent[keep]
            if level == len(self.levels) - 1:
                labels = join(labels, query, node)
            elif len(query):
                below = len(self.levels[level + 1][0])
                child = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                real = child < below
                frontier.append((level + 1, np.repeat(query, FANOUT)[real], child[real],
                                 np.repeat(spent, FANOUT)[real]))
        return labels

    def _label_spans(self, labels: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Smallest and largest label below each node, to skip nodes that a query is already joined with."""
        spans = [(labels, labels)]
        for _ in self.levels[1:]:
            low, high = spans[-1]
            starts = np.arange(0, len(low), FANOUT)
            spans.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))
        return spans[::-1]


def join(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after joining the components of each pair; a component keeps its smallest position."""
    while len(left):
        one, other = labels[left], labels[right]
        apart = one != other
        if not apart.any():
            break
        left, right, one, other = left[apart], right[apart], one[apart], other[apart]
        np.minimum.at(labels, np.maximum(one, other), np.minimum(one, other))
        while True:
            up = labels[labels]
            if (up == labels).all():
                break
            labels = up
    return labels
