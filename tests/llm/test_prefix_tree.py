"""The tree of common openings against one built turn by turn."""

import hashlib
import random
from collections import defaultdict

import pytest

from epiframe.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string"


def brute_force(conversations):
    members, ends = defaultdict(set), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].add(conv_id)
        ends[turns].append(conv_id)
    rows = set()
    for node, held in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = sum(not any(len(m) > len(n) and m[: len(n)] == n for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(n) == len(node) + 1 for n in below)
        rows.add((min(held), len(node), parent, len(held), children, leaves, saved, digest))
    return rows


@pytest.mark.parametrize("shard_turns", [1, 7, 40_000])
def test_equals_brute_force(spark, shard_turns):
    source = random.Random(shard_turns)
    rows, conversations = [], {}
    for conv_id in range(0, 240, 2):
        # Made-up turns: many openings in common, some whole conversations, some without a turn.
        turns = [(source.choice(["user", "assistant", None]), source.choice(["a", "bcd", "é😀", None])) for _ in range(source.randint(0, 4))]
        if conv_id % 5 == 0:
            turns = [("user", "hi"), ("assistant", "hello")] * 6
        rows += [(conv_id, i or None, *turn, "x") for i, turn in enumerate(turns)]
        conversations[conv_id] = tuple((role or "", text or "") for role, text in turns)
    rows.append((None, 1, "user", "of no conversation", "x"))
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(i,) for i in [*conversations, 0, None]], "conv_id bigint")
    found = [tuple(r) for r in prefix_tree(turns, ids, shard_turns).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(conversations)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_tree(empty).count() == 0
    once = spark.createDataFrame([(5, 1, "user", "x" * 100_000, "y")], SCHEMA)
    assert {tuple(r)[:7] for r in prefix_tree(once).collect()} == {(5, 0, None, 1, 1, 1, 0), (5, 1, 5, 1, 0, 1, 0)}
    # Repeated rows are turns of their own.
    assert prefix_tree(once.union(once)).count() == 3
