"""Licence scans against plain searches of the same words."""

import random
import re

import pytest

from epiframe.llm.license_scan import NAMES, license_digests, license_words, scan_licenses
from epiframe.llm.license_texts import LICENSES, MIT
from epiframe.llm.suffix_automaton import SuffixAutomaton


def occurs(run, templates):
    return any(run == t[i : i + len(run)] for t in templates for i in range(len(t) - len(run) + 1))


@pytest.mark.parametrize("seed", range(30))
def test_automaton_finds_the_longest_runs(seed):
    source = random.Random(seed)
    templates = [[source.choice(b"abc") for _ in range(source.randint(1, 12))] for _ in range(3)]
    words = [source.choice(b"abcd") for _ in range(60)]
    longest = []
    for end in range(len(words)):
        longest.append(max((n for n in range(end + 2) if occurs(words[end + 1 - n : end + 1], templates)), default=0))
    expected = [(i, n) for i, n in enumerate(longest) if n >= 2 and (i + 1 == len(words) or longest[i + 1] <= n)]
    automaton = SuffixAutomaton(templates)
    found = list(automaton.longest_matches(words, 2))
    assert [(end, n) for end, n, _ in found] == expected
    for end, n, state in found:
        run = words[end + 1 - n : end + 1]
        places = {}
        for number, t in enumerate(templates):
            at = [i + n - 1 for i in range(len(t) - n + 1) if t[i : i + n] == run]
            if at:
                places[number] = at[0]
        assert automaton.places[state] == places


def test_digests_equal_a_plain_search(spark):
    changed = MIT.split()
    changed[20:23] = ["three", "other", "words", "here"]
    texts = [
        "Released under the MIT License.",
        "mit license mit-License, apache\nlicense",
        "commit license; mit licensed; général public license general PUBLIC license",
        f"prose first {MIT} prose after",
        " ".join(changed),
        " ".join(MIT.split()[:60]),  # less than half of it
        "Licensed under CC BY-NC 4.0.",
        "no words of that kind " * 50_000,
        None,
        "",
        "... --- ...",
    ]
    texts += texts[:1]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, labels string")
    found = {r.doc_id: r for r in license_digests(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        assert [w.decode() for w in license_words(text)] == words
        at = [(p, label) for n, label in NAMES.items() for p in range(len(words)) if words[p : p + len(n.split())] == n.split()]
        row = found[i]
        assert (row.n_words, row.n_base) == (len(words), len(at))
        assert (row.first_word, row.last_word) == ((min(at)[0], max(at)[0]) if at else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in at}))
        assert 0 <= row.score <= 1
    assert [found[i].labels for i in range(len(texts))] == ["mit", "apache,mit", "gpl", "mit", "mit", "", "cc", "", "", "", "", "mit"]
    assert found[3].score == 1 and 0.9 < found[4].score < 1
    assert license_digests(docs.limit(0)).count() == 0


def test_quoted_spans_cover_each_copy(spark):
    text = f"one two {MIT} three four {MIT} end"
    docs = spark.createDataFrame([(None, text)], "doc_id bigint, text string")
    row = scan_licenses(docs).first()
    size = len(license_words(MIT))
    assert [(s.label, s.first, s.last) for s in row.quoted] == [("mit", 2, size + 1), ("mit", size + 4, 2 * size + 3)]


def test_every_template_is_found_in_itself(spark):
    rows = [(i, label, text) for i, (label, text) in enumerate((k, t) for k, texts in LICENSES.items() for t in texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, label string, text string")
    found = {r.doc_id: r for r in license_digests(docs).collect()}
    assert all(label in found[i].labels.split(",") and found[i].score == 1 for i, label, _ in rows)
