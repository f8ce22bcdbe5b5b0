"""Counts of word sequences in bounded memory: a shallow trie whose leaves are hash tables.

Sequences of up to four words are pairs of 64-bit numbers: the ids of the first two words,
and of the last two. Ids start at 1; 0 stands for no word. Whole arrays are handled at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from epiframe.llm.superminhash import mix

#: Sequences above which a hash table bursts into two; so many fit a processor's cache.
BURST = 30_000

Counts = tuple[np.ndarray, np.ndarray, np.ndarray]


def distinct(first: np.ndarray, last: np.ndarray) -> Counts:
    """The different sequences in order of their word ids, and how often each occurs."""
    if last.any():
        order = np.lexsort((last, first))
        first, last = first[order], last[order]
    else:
        first = np.sort(first)
    starts = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (last[1:] != last[:-1]))[: len(first)])
    return first[starts], last[starts], np.diff(np.append(starts, len(first)))


class HashTable:
    """Counts by sequence, with open addressing; at least half of the slots stay free."""

    def __init__(self, slots: int = 1024):
        self.first, self.last, self.counts = (np.zeros(slots, dtype=np.int64) for _ in range(3))
        self.used = 0

    def add(self, first: np.ndarray, last: np.ndarray, counts: np.ndarray) -> None:
        """Add to the counts of different sequences.

        Most may be held already, so the table grows by those that turn out to be new.
        """
        while len(first):
            room = len(self.counts) // 2 - self.used
            if room <= len(self.counts) // 16:
                held = np.flatnonzero(self.counts)
                old = self.first[held], self.last[held], self.counts[held]
                self.__init__(2 * len(self.counts))
                self._place(*old)
            else:
                self._place(first[:room], last[:room], counts[:room])
                first, last, counts = first[room:], last[room:], counts[room:]

    def _place(self, first: np.ndarray, last: np.ndarray, counts: np.ndarray) -> None:
        """Add to the counts of sequences for which there is room."""
        mask = np.uint64(len(self.counts) - 1)
        keys = mix(first.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + last.view(np.uint64))
        slots = (keys & mask).astype(np.int64)
        while len(first):
            # Of the sequences that want the same free slot, the last one gets it.
            free = np.flatnonzero(self.counts[slots] == 0)
            wanted = slots[free]
            self.first[wanted], self.last[wanted] = first[free], last[free]
            found = (self.first[slots] == first) & (self.last[slots] == last)
            self.used += int(np.count_nonzero(found[free]))
            there, left = np.flatnonzero(found), np.flatnonzero(~found)
            self.counts[slots[there]] += counts[there]
            first, last, counts, slots = first[left], last[left], counts[left], slots[left] + 1 & int(mask)

    def entries(self) -> Counts:
        """All sequences in order of their word ids, and their counts."""
        held = np.flatnonzero(self.counts)
        order = (self.last[held], self.first[held]) if self.last.any() else (self.first[held],)
        held = held[np.lexsort(order)]
        return self.first[held], self.last[held], self.counts[held]


class PhraseTrie:
    """How often each sequence was added.

    A branch stands for a range of first words, or of second words after one first word, and
    ends in a hash table. A table that grows bursts: its branch divides, if possible between two
    first words. When ``entries`` passes a limit, :meth:`spill` hands out the largest branches.
    """

    def __init__(self, burst: int = BURST):
        self.starts, self.tables = [0], [HashTable()]
        self.burst = burst

    @property
    def entries(self) -> int:
        return sum(table.used for table in self.tables)

    def add(self, first: np.ndarray, last: np.ndarray, counts: np.ndarray) -> None:
        """Add counts of different sequences, given in order of their word ids."""
        ends = [*np.searchsorted(first, self.starts[1:]).tolist(), len(first)]
        for branch in range(len(self.starts) - 1, -1, -1):
            start, end = ends[branch - 1] if branch else 0, ends[branch]
            if start < end:
                self.tables[branch].add(first[start:end], last[start:end], counts[start:end])
                if self.tables[branch].used > self.burst:
                    self._burst(branch)

    def _burst(self, branch: int) -> None:
        first, last, counts = self.tables[branch].entries()
        middle = int(first[len(first) // 2])
        for start in (middle >> 32 << 32, middle, middle + 1):
            cut = int(np.searchsorted(first, start))
            if 0 < cut < len(first):
                halves = HashTable(), HashTable()
                halves[0].add(first[:cut], last[:cut], counts[:cut])
                halves[1].add(first[cut:], last[cut:], counts[cut:])
                self.tables[branch : branch + 1] = halves
                self.starts.insert(branch + 1, start)
                return

    def spill(self, keep: int = 0) -> Iterator[Counts]:
        """Empty whole branches, the largest first, until ``keep`` sequences are left.

        Each gives one run, in order of the word ids.
        """
        left = self.entries
        for branch in sorted(range(len(self.tables)), key=lambda b: -self.tables[b].used):
            if left <= keep:
                break
            left -= self.tables[branch].used
            run, self.tables[branch] = self.tables[branch].entries(), HashTable()
            yield run
