"""Collocations against counts of every word sequence."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from epiframe.llm.phrase_trie import HashTable, PhraseTrie, distinct
from epiframe.llm.phrases import Vocabulary, collocations, runs

SCHEMA = "doc_id bigint, text string, lang string, rank string"


def test_trie_counts_whatever_it_spills():
    random = np.random.default_rng(1)
    trie, expected, found = PhraseTrie(burst=50), Counter(), Counter()
    for _ in range(60):
        first, last = random.integers(0, 5, (2, 400)) << 32 | random.integers(1, 7, (2, 400))
        expected.update(zip(first.tolist(), last.tolist()))
        trie.add(*distinct(first, last))
        if trie.entries > 300:
            for run in trie.spill(100):
                rows = list(zip(*(column.tolist() for column in run)))
                assert rows == sorted(rows)
                found.update({(a, b): count for a, b, count in rows})
            assert trie.entries <= 100
    assert len(trie.tables) > 5
    for run in trie.spill():
        found.update({(a, b): count for a, b, count in zip(*(column.tolist() for column in run))})
    assert found == expected and trie.entries == 0


def test_a_table_does_not_grow_by_sequences_that_it_holds():
    table, first = HashTable(), np.arange(1, 1301)
    table.add(first, first, first)
    slots = len(table.counts)
    for _ in range(9):
        table.add(first, first, first)
    assert len(table.counts) == slots and table.used == 1300
    assert [column.tolist() for column in table.entries()] == [first.tolist(), first.tolist(), (10 * first).tolist()]


def test_a_run_sends_one_row_to_each_partition():
    names, trie = Vocabulary(), PhraseTrie(burst=50)
    ids = names.ids(" ".join(f"w{i}" for i in range(300)))
    trie.add(*distinct(ids[:-1] << 32 | ids[1:], np.zeros(299, dtype=np.int64)))
    rows = [row for batch in runs("en", trie, names, 0, 4) for row in batch.to_pylist()]
    assert [row["part"] for row in rows] == [0, 1, 2, 3]
    sent = {phrase: count for row in rows for phrase, count in zip(row["phrases"].split("\n"), row["counts"], strict=True)}
    assert sent == {f"w{i} w{i + 1}": 1 for i in range(299)}


def brute_force(rows, least, top):
    counts, totals = Counter(), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {}
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    for (lang, *words), a in candidates.items():
        parts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, (left, right) = min((2_000_000 * a // (x + y), k, (x, y)) for k, (x, y) in enumerate(parts))
        longer = [
            b
            for (other, *more), b in candidates.items()
            if other == lang and len(more) > len(words) and any(more[i : i + len(words)] == words for i in range(len(more)))
        ]
        if not any(100 * b >= 80 * a for b in longer):
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, rows in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)
    }


@pytest.mark.parametrize("held, filter_bits", [(500_000, 27), (40, 6)])  # the second fills the filter and spills
def test_equals_brute_force(spark, held, filter_bits):
    source = random.Random(3)
    words = ["of", "The", "the", "New", "york", "times", "é", "ß x", "a-b", "😀"] + [f"w{i}" for i in range(40)]
    weights = [20, 10, 10, 8, 8, 8, 3, 3, 3, 3] + [1] * 40

    def text():
        parts = source.choices(words, weights, k=60)
        for _ in range(4):
            parts.insert(source.randint(0, 60), source.choice(["New York Times", "new york", "a-b é, x", ". ", "\n", "\t"]))
        return " ".join(parts)

    rows = [(i, text(), source.choice(["en", "en", "de", None]), "x") for i in range(300)]
    rows += [(None, None, "en", "x"), (1, "", None, "x"), rows[0], rows[0], (5, "long text, " * 100_000, "fr", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for top in (2000, 15):
        found = [tuple(r) for r in collocations(docs, top=top, filter_bits=filter_bits, held_phrases=held).collect()]
        assert len(found) == len(set(found))
        assert set(found) == brute_force(rows, 30, top)
    assert collocations(docs.limit(0), filter_bits=filter_bits).count() == 0
