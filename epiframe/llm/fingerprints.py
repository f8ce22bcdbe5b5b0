"""Document fingerprints by consistent weighted sampling."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.llm.superminhash import mix

#: Samples in a fingerprint: the likeness of two has a standard error below 1/16.
SAMPLES = 64
#: Each table of random numbers has 2 to this power of rows; drawn once per worker process (100 MB).
ROW_BITS = 17
#: Hexadecimal digits that stand for one sample.
DIGITS = 4


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tables with a column per sample: r and ln(c), both of Gamma(2, 1), and a uniform b.

    Three separate parts of a term's hash pick its rows, so terms hardly ever share all three.
    """
    random = np.random.Generator(np.random.PCG64(20_240_229))
    shape = (1 << ROW_BITS, SAMPLES)
    r, c = (random.standard_gamma(2.0, shape, dtype=np.float32) for _ in range(2))
    tiny = np.float32(1e-30)
    return np.maximum(r, tiny), np.log(np.maximum(c, tiny)), random.random(shape, dtype=np.float32)


def term_weights(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the text's pairs of neighbouring words, and how often each occurs.

    A text of one word is that word; words are separated by ASCII white space.
    """
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if not words:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    hashed = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    pairs = mix(hashed[:-1] * np.uint64(3) + hashed[1:]) if len(hashed) > 1 else hashed
    return np.unique(pairs, return_counts=True)


@lru_cache(maxsize=4)
def fingerprint(text: str | None) -> str:
    """Fixed-length fingerprint of a text; a null or blank text has only zeros.

    Each sample picks one term and a step on that term's scale of weights. Two texts pick
    the same with a probability equal to their generalised Jaccard similarity: the sum of
    the smaller of both weights over all terms, divided by the sum of the larger.
    """
    terms, counts = term_weights(text)
    if not len(terms):
        return "0" * (SAMPLES * DIGITS)
    best = np.full(SAMPLES, np.inf, dtype=np.float32)
    picked = np.zeros(SAMPLES, dtype=np.uint64)
    r_all, c_all, b_all = _draws()
    for first in range(0, len(terms), 4096):  # bounds the memory of very long texts
        part = terms[first : first + 4096]
        rows = [(part >> np.uint64(i * ROW_BITS) & np.uint64((1 << ROW_BITS) - 1)).astype(np.int64) for i in range(3)]
        r, c, b = r_all[rows[0]], c_all[rows[1]], b_all[rows[2]]
        step = np.floor(np.log(counts[first : first + 4096]).astype(np.float32)[:, None] / r + b)
        value = c - r * (step - b + 1)
        winner = value.argmin(axis=0)
        columns = np.arange(SAMPLES)
        lower = value[winner, columns] < best
        chosen = part[winner] ^ mix(step[winner, columns].astype(np.uint64))
        best = np.where(lower, value[winner, columns], best)
        picked = np.where(lower, chosen, picked)
    # Never 0, which stands for a blank text.
    return (mix(picked + np.uint64(1)) % np.uint64(65_535) + np.uint64(1)).astype(">u2").tobytes().hex()


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint column for each text column that ``columns`` maps to one.

    The text columns are dropped, so that later steps move fingerprints and not texts. Rows
    are handled one by one where they are: nulls, repeats and extra columns make no
    difference.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Row by row, so that a text met again at once is not sampled again.
            rows = [[fingerprint(t) for t in texts] for texts in zip(*(batch[text] for text in columns))]
            marks = pd.DataFrame(rows, columns=list(columns.values()), index=batch.index)
            yield batch.drop(columns=list(columns)).join(marks)

    kept = [f for f in docs.schema.fields if f.name not in columns and f.name not in columns.values()]
    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"`{n}` string" for n in columns.values()]
    return docs.select(*[f"`{f.name}`" for f in kept], *columns).mapInPandas(add, ", ".join(schema))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples of two fingerprints: an estimate of the texts' similarity."""
    starts = F.sequence(F.lit(1), F.lit(SAMPLES * DIGITS), F.lit(DIGITS))
    equal = F.filter(starts, lambda i: F.substr(a, i, F.lit(DIGITS)) == F.substr(b, i, F.lit(DIGITS)))
    return F.when(a == b, 1.0).otherwise(F.size(equal) / SAMPLES)
