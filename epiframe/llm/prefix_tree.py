"""The tree of common openings of conversations, from bitmaps of who says what at which turn."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.operators.keys import broadcast_if_small
from epiframe.sources.store import materialize

#: Turns that a shard holds before it is indexed; its bitmaps then take a few megabytes.
SHARD_TURNS = 40_000
#: Name of the node that stands for no turn at all.
ROOT = b""

_NODES = "node binary, parent binary, depth bigint, conv_id bigint, n_convs bigint, chars bigint, ends array<bigint>"


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """A row for every distinct opening: the first ``depth`` turns of one or more conversations.

    ``turns`` needs ``conv_id`` (bigint), ``turn``, ``role`` and ``text``; null roles and texts
    are empty. Turns are taken in the order of ``turn`` (null first; ties by role, then
    by a hash of the text), each row is one, and rows without a ``conv_id`` belong to no conversation. ``conversations``
    may name more of them by ``conv_id``, which may have no turn. Without any conversation the
    result is empty. Returns, with an opening's members being the conversations that start so:

    * ``conv_id``, the smallest member, and ``depth`` (0: the root), which identify the row;
    * ``parent_conv_id``: that of the opening one turn shorter;
    * ``n_convs``: members; ``n_children``: openings one turn longer;
    * ``n_leaves``: openings from here on that nothing extends;
    * ``saved_tokens``: characters that need no second pass if each opening from here on is
      handled once for all of its members;
    * ``ends_sha256``: digest of the members that end here, as comma-joined ascending numbers.

    Only digests of turns are shuffled. Conversations are divided by ranges of their ids, so a
    common opening spreads over all shards. Each shard gives an opening one row, whatever the
    number of its members, and these rows are merged by opening.
    """
    nodes = materialize(_merged(_shard_nodes(_numbered(turns, conversations), shard_turns)))
    shared = materialize(_with_subtrees(nodes))
    parents = broadcast_if_small(shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("shared_by")))
    # A conversation that has its parent opening to itself is that opening's only member.
    single = (F.col("n_convs") == 1).cast("bigint")
    own = nodes.join(parents, "parent", "left").withColumn(
        "parent_conv_id", F.when(F.col("depth") > 0, F.coalesce("shared_by", "conv_id"))
    )
    return own.join(shared.select("node", "n_children", "n_leaves", "saved_tokens"), "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", single - F.col("leaf")).alias("n_children"),
        F.coalesce("n_leaves", single).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).cast("bigint").alias("saved_tokens"),
        "ends_sha256",
    )


def _numbered(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Digest and length of each turn, in order, with a mark on the last of a conversation."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        "turn",
        role.alias("role"),
        F.unhex(F.substring(said, 1, 32)).alias("said"),
        F.length(text).cast("bigint").alias("chars"),
        F.xxhash64(text).alias("tie"),
    )
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"))
        silent = silent.distinct().join(rows, "conv_id", "left_anti")
        rows = rows.unionByName(silent, allowMissingColumns=True)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "tie")
    rows = materialize(rows).repartitionByRange("conv_id")
    return rows.select("conv_id", "said", "chars", F.lead("conv_id").over(order).isNull().alias("last"))


def _shard_nodes(rows: DataFrame, shard_turns: int) -> DataFrame:
    """Openings within each shard: whole conversations, as many as ``shard_turns`` allows."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, said, held = Shard(), [], 0
        chars: list[int] = []
        tail = None  # where a conversation goes on that is too long for one shard
        for batch in batches:
            for conv_id, digest, length, last in zip(batch["conv_id"], batch["said"], batch["chars"], batch["last"]):
                if digest is not None:
                    said.append(digest)
                    chars.append(int(length))
                    held += 1
                if last:
                    if tail:
                        yield _frame(_chain(conv_id, *tail, said, chars, True))
                        tail = None
                    else:
                        shard.add(conv_id, said, chars)
                    said, chars = [], []
                elif len(said) >= shard_turns:
                    node, depth = tail or (ROOT, -1)
                    part = list(_chain(conv_id, node, depth, said, chars, False))
                    yield _frame(part)
                    tail = (part[-1][0], part[-1][2])
                    said, chars = [], []
                if held >= shard_turns and last:
                    yield _frame(shard.nodes())
                    shard, held = Shard(), 0
        yield _frame(shard.nodes())

    return rows.mapInPandas(index, _NODES)


def _frame(nodes) -> pd.DataFrame:
    return pd.DataFrame(nodes, columns=["node", "parent", "depth", "conv_id", "n_convs", "chars", "ends"])


def _child(parent: bytes, said: bytes) -> bytes:
    """Name of an opening: a digest of its parent's name and its last turn."""
    return hashlib.blake2b(parent + said, digest_size=16).digest()


def _chain(conv_id: int, node: bytes, depth: int, said: list[bytes], chars: list[int], ends: bool) -> Iterator[tuple]:
    """Openings of one conversation that follow ``node``; depth -1: the root comes first."""
    if depth < 0:
        depth = 0
        yield node, None, 0, conv_id, 1, 0, [conv_id] if ends and not said else []
    for place, (digest, length) in enumerate(zip(said, chars), 1):
        parent, node = node, _child(node, digest)
        yield node, parent, depth + place, conv_id, 1, length, [conv_id] if ends and place == len(said) else []


class Shard:
    """Conversations in ascending order, and a bitmap of them for each turn at each place."""

    def __init__(self):
        self.ids: list[int] = []
        self.said: list[list[bytes]] = []
        self.chars: list[list[int]] = []
        self.postings: dict[tuple[int, bytes], int] = {}
        self.ending: dict[int, int] = {}

    def add(self, conv_id: int, said: list[bytes], chars: list[int]) -> None:
        bit = 1 << len(self.ids)
        self.ids.append(conv_id)
        self.said.append(said)
        self.chars.append(chars)
        for key in enumerate(said):
            self.postings[key] = self.postings.get(key, 0) | bit
        self.ending[len(said)] = self.ending.get(len(said), 0) | bit

    def nodes(self) -> Iterator[tuple]:
        """All openings, depth first: members meet the bitmap of each turn that one of them says next."""
        stack = [(ROOT, None, 0, (1 << len(self.ids)) - 1)] if self.ids else []
        while stack:
            node, parent, depth, members = stack.pop()
            first = _lowest(members)
            count = members.bit_count()
            if count == 1:  # nobody else's: its remaining turns are openings of their own
                said, chars = self.said[first], self.chars[first]
                yield self._row(node, parent, depth, first, 1, [self.ids[first]] if depth == len(said) else [])
                if depth < len(said):
                    yield from _chain(self.ids[first], node, depth, said[depth:], chars[depth:], True)
                continue
            ended = members & self.ending.get(depth, 0)
            yield self._row(node, parent, depth, first, count, [self.ids[i] for i in _bits(ended)])
            left = members ^ ended
            while left:
                said = self.said[_lowest(left)][depth]
                saying = left & self.postings[depth, said]
                stack.append((_child(node, said), node, depth + 1, saying))
                left ^= saying

    def _row(self, node: bytes, parent: bytes | None, depth: int, first: int, count: int, ends: list[int]) -> tuple:
        return node, parent, depth, self.ids[first], count, self.chars[first][depth - 1] if depth else 0, ends


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _bits(bits: int) -> Iterator[int]:
    """Places of the bits that are set, in ascending order."""
    for start, byte in enumerate(bits.to_bytes((bits.bit_length() + 7) // 8, "little")):
        while byte:
            yield 8 * start + _lowest(byte)
            byte &= byte - 1


def _merged(nodes: DataFrame) -> DataFrame:
    """One row per opening from those of all shards, with the digest of the members it ends.

    Shards hold ranges of ids, so their lists follow each other in order of the first id. They
    are hashed one after the other and never held together.
    """

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_row, digest, ended = None, None, 0

        def closed() -> tuple:
            return (*open_row, int(ended == open_row[4]), digest.hexdigest())

        for batch in batches:
            done = []
            for *row, ends in zip(*(batch[c] for c in ("node", "parent", "depth", "conv_id", "n_convs", "chars", "ends"))):
                if open_row and open_row[0] == row[0]:
                    open_row[4] += row[4]
                else:
                    if open_row:
                        done.append(closed())
                    open_row, digest, ended = row, hashlib.sha256(), 0
                if len(ends):
                    digest.update(b"," * (ended > 0) + ",".join(map(str, ends)).encode())
                    ended += len(ends)
            yield _merged_frame(done)
        if open_row:
            yield _merged_frame([closed()])

    # No conversation is named twice, so the smallest member is the first row's.
    return (
        nodes.repartition("node")
        .sortWithinPartitions("node", "conv_id")
        .mapInPandas(
            merge,
            "node binary, parent binary, depth bigint, conv_id bigint, n_convs bigint, chars bigint,"
            " leaf bigint, ends_sha256 string",
        )
    )


def _merged_frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(
        rows, columns=["node", "parent", "depth", "conv_id", "n_convs", "chars", "leaf", "ends_sha256"]
    )


def _with_subtrees(nodes: DataFrame) -> DataFrame:
    """Children, leaves and saved characters below every opening with two members or more.

    Sums travel up the tree in steps that double: after each, an opening knows its
    descendants up to twice as far down, so 1,000 turns take ten steps.
    """
    below = nodes.where("parent is not null").groupBy("parent").agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("singles")
    )
    shared = nodes.where("n_convs > 1").join(below.withColumnRenamed("parent", "node"), "node", "left")
    sums = materialize(
        shared.select(
            "node",
            "conv_id",
            F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
            (F.coalesce("singles", F.lit(0)) + F.col("leaf")).cast("bigint").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
            F.col("parent").alias("above"),
        )
    )
    while not sums.where("above is not null").isEmpty():
        reached = sums.where("above is not null").groupBy(F.col("above").alias("node")).agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved")
        )
        higher = sums.select(F.col("node").alias("above"), F.col("above").alias("higher"))
        sums = materialize(
            sums.join(reached, "node", "left")
            .join(broadcast_if_small(higher), "above", "left")
            .select(
                "node",
                "conv_id",
                "n_children",
                (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
                (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
                F.col("higher").alias("above"),
            )
        )
    return sums
