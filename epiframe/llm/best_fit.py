"""Best-fit-decreasing bin packing, and lower bounds that certify its result."""

from __future__ import annotations

import numpy as np


class FreeSpace:
    """Open bins by free space, with a segment tree that finds the tightest fit.

    A leaf stands for one amount of free space and an inner node tells whether any bin
    is open below it, so the smallest sufficient space is found in logarithmic time.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, space: int) -> None:
        self.bins[space].append(bin_id)
        node = self.leaves + space
        while node and not self.open[node]:
            self.open[node] = 1
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least space of at least ``size``."""
        node = self.leaves + size
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.open[2 * node])
        space = node - self.leaves
        bin_id = self.bins[space].pop()
        if not self.bins[space]:
            self.open[node] = 0
            while node > 1:
                node >>= 1
                self.open[node] = self.open[2 * node] | self.open[2 * node + 1]
        return bin_id, space


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin (from 0) and offset of every item; no item may exceed ``capacity``."""
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    free, used = FreeSpace(capacity), 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        found = free.take(size)
        if found is None:
            found, used = (used, capacity), used + 1
        bin_id, space = found
        bins[item], offsets[item] = bin_id, capacity - space
        if space > size:
            free.add(bin_id, space - size)
    return bins, offsets


def bins_needed(lengths: np.ndarray, capacity: int) -> int:
    """Largest lower bound on the bin count over two families of dual-feasible functions.

    A dual-feasible function maps item sizes so that no full bin's images sum above 1;
    the sum of all images, rounded up, is then a number of bins no packing can beat.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    items, total = np.cumsum(count), np.cumsum(count * size)
    # Below e: 0; above capacity - e: a whole bin; between: the size itself.
    e = np.arange(1, capacity // 2 + 1)
    bounds = (items[-1] - items[capacity - e]) * capacity + total[capacity - e] - total[e - 1]
    best = max(int(total[-1]), int(bounds.max(initial=0)))
    best = -(-best // capacity)
    # Sizes rounded to multiples of 1/k, unless (k + 1) * size is a whole number of bins.
    for k in range(1, 33):
        whole = (k + 1) * size % capacity == 0
        image = np.where(whole, k * size, (k + 1) * size // capacity * capacity)
        best = max(best, -(-int((image * count).sum()) // (k * capacity)))
    return best
