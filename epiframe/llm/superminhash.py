"""SuperMinHash signatures of word-shingle sets.

Each set element ranks the signature slots by its own random permutation: at rank ``j``
it offers the value ``j + r`` (``r`` uniform in [0, 1)) to the slot it ranks there, and a
slot keeps the smallest offer. Ranks are correlated within an element, which spreads the
offers evenly and lowers the variance of the agreement between two signatures below that
of independent minima. Offers of a later rank are larger than all offers of an earlier
one, so the work goes rank by rank over all elements at once and stops at the first rank
after which every slot is filled: long documents need one or two ranks, never all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

_GOLDEN = 0x9E3779B97F4A7C15
_STEP = np.uint64(_GOLDEN)
_LOW = np.uint64(0xFFFFFFFF)
_HIGH = np.uint64(32)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser: nearby inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, words_per_shingle: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    Words are separated by ASCII white space and A-Z count as a-z. A text with fewer
    words than a shingle is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashed = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    size = min(words_per_shingle, len(words))
    shingles = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        shingles = mix(shingles * _STEP + hashed[i : len(words) - size + 1 + i])
    return np.unique(shingles)


def signature(elements: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash signature of a non-empty set of 64-bit hashes.

    Entry ``k`` is ``rank << 32 | r`` of the smallest offer to slot ``k``.
    """
    best = np.full(slots, _EMPTY, dtype=np.uint64)
    order = None
    rows = np.arange(len(elements))
    for rank in range(slots):
        draw = mix(elements + np.uint64((rank + 1) * _GOLDEN % 2**64))
        pick = rank + ((draw >> _HIGH) * np.uint64(slots - rank) >> _HIGH).astype(np.int64)
        if order is None:
            target = pick
        else:
            target = order[rows, pick]
            order[rows, pick] = order[:, rank]
        np.minimum.at(best, target, np.uint64(rank) << _HIGH | draw & _LOW)
        if best.max() != _EMPTY:
            break
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.int16), (len(elements), 1))
            order[rows, pick] = 0
    return best


def band_keys(signed: np.ndarray, rows_per_band: int) -> np.ndarray:
    """One 64-bit key per band of ``rows_per_band`` signature entries."""
    bands = signed.reshape(-1, rows_per_band)
    keys = np.arange(len(bands), dtype=np.uint64)
    for i in range(rows_per_band):
        keys = mix(keys * _STEP + bands[:, i])
    return keys.view(np.int64)
