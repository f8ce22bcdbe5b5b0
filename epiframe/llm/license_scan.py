"""Licence scans: which licences a text holds, names or quotes, and where."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.license_texts import LICENSES
from epiframe.llm.suffix_automaton import SuffixAutomaton, covered_spans

#: Names that tell a licence by themselves, and the licence's label.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Shortest run of words that counts as quoted, and most foreign words between two runs.
LEAST_WORDS, MOST_GAP = 4, 30
#: Part of a template's words that a text must hold.
LEAST_SHARE = 0.8

# A-Z become a-z; what is neither letter, digit nor beyond ASCII divides words.
_LEVELLED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def license_words(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8: runs of a-z, 0-9 and characters beyond ASCII."""
    return (text or "").encode().lower().translate(_LEVELLED).split()


@lru_cache(maxsize=4)
def _automaton(licenses: tuple[tuple[str, tuple[str, ...]], ...]) -> tuple[SuffixAutomaton, list[str], list[int]]:
    """The automaton, and the label and length of each template."""
    templates = [(label, license_words(text)) for label, texts in licenses for text in texts]
    return SuffixAutomaton([w for _, w in templates]), [label for label, _ in templates], [len(w) for _, w in templates]


def name_places(words: list[bytes], name: str) -> list[int]:
    """Places of the first word, wherever the words of ``name`` stand one after the other."""
    text, sought = b" " + b" ".join(words) + b" ", f" {name} ".encode()
    places, at, word = [], text.find(sought), 0
    seen = 0
    while at >= 0:
        word += text.count(b" ", seen, at)
        places.append(word)
        seen, at = at, text.find(sought, at + 1)
    return places


def scan_licenses(
    docs: DataFrame, licenses: dict[str, tuple[str, ...]] = LICENSES, names: dict[str, str] = NAMES
) -> DataFrame:
    """Licences in every whole text.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored. Returns a row
    per input row, repeated ones too: ``doc_id``; ``n_words``; ``named``, an array of
    ``label`` and ``word`` (from 0) for each place where a licence is named; ``quoted``, an
    array of ``label``, ``first`` and ``last`` word and ``share`` for each span that covers
    at least four fifths of a template's words. A null or empty text has no words.

    The templates' words form one suffix automaton, which travels with the task's code. Texts
    are streamed through it where they are read, so nothing is shuffled.
    """
    templates = tuple((label, tuple(texts)) for label, texts in licenses.items())

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton, labels, sizes = _automaton(templates)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = license_words(text)
                named = [{"label": names[n], "word": at} for n in names for at in name_places(words, n)]
                spans = covered_spans(automaton, sizes, words, LEAST_WORDS, MOST_GAP, LEAST_SHARE)
                quoted = [{"label": labels[n], "first": a, "last": b, "share": s} for n, a, b, s in spans]
                rows.append((len(words), named, quoted))
            out = pd.DataFrame(rows, columns=["n_words", "named", "quoted"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInPandas(
        scan,
        "doc_id bigint, n_words bigint, named array<struct<label: string, word: bigint>>,"
        " quoted array<struct<label: string, first: bigint, last: bigint, share: double>>",
    )


def license_digests(docs: DataFrame) -> DataFrame:
    """Counts, places and labels of the licences in every document.

    Returns ``doc_id``; ``n_words``; ``n_base`` (places where a licence is named), with
    ``first_word`` and ``last_word``; ``base_labels`` (named licences) and ``labels`` (quoted
    ones too), comma-joined; and ``score``, the largest share of a template that the text holds.
    """
    found = scan_licenses(docs)
    named = F.array_distinct("named.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("named").cast("bigint").alias("n_base"),
        F.array_min("named.word").alias("first_word"),
        F.array_max("named.word").alias("last_word"),
        F.array_join(F.sort_array(named), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(named, "quoted.label")), ",").alias("labels"),
        F.coalesce(F.array_max("quoted.share"), F.lit(0.0)).alias("score"),
    )
