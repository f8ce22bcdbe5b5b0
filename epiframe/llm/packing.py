"""Packed training sequences: token-id matrices, and packings certified near the optimum."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.best_fit import best_fit_decreasing, bins_needed
from epiframe.llm.tokens import default_vocabulary, piece_starts, token_ids
from epiframe.sources.store import materialize

#: Tokens that a task holds before it packs them: about 2,000 sequences.
SHARD_TOKENS = 4_000_000
#: Pieces that one packing task receives on average.
GROUP_PIECES = 50_000


def packed_sequences(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    pad_id: int = 0,
    vocabulary: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Token ids of all documents as fixed-width sequences, ready to store as a matrix.

    ``docs`` needs ``doc_id`` (bigint, may be null) and ``text`` (null counts as empty).
    Each document becomes its ids and ``end_id``; one above ``capacity`` ids is cut into
    pieces, none is dropped. Every task packs its own rows, ``shard_tokens`` at a time,
    by best-fit decreasing, so nothing is shuffled. Returns per sequence:

    * ``sequence_id``, and ``input_ids``: ``capacity`` little-endian unsigned 16-bit ids,
      one matrix row, padded with ``pad_id``;
    * ``cu_seqlens``: cumulative segment lengths from 0 to the used length;
    * ``position_ids``: unsigned 16-bit positions, which restart at every segment;
    * ``doc_ids`` and ``doc_starts``: each segment's document and its first id there.

    An empty table gives no sequence.
    """
    path = vocabulary or default_vocabulary()

    def shard(pieces: list[tuple], number: int) -> pd.DataFrame:
        bins, offsets = best_fit_decreasing(np.array([len(p[2]) for p in pieces]), capacity)
        rows, order = [], np.lexsort((offsets, bins))
        for members in np.split(order, np.flatnonzero(np.diff(bins[order])) + 1):
            parts = [pieces[i] for i in members]
            lengths = [len(p[2]) for p in parts]
            used = sum(lengths)
            ids, positions = np.full(capacity, pad_id, dtype="<u2"), np.zeros(capacity, dtype="<u2")
            ids[:used] = np.concatenate([p[2] for p in parts])
            positions[:used] = np.concatenate([np.arange(n) for n in lengths])
            rows.append(
                (
                    number + len(rows),
                    ids.tobytes(),
                    np.cumsum([0, *lengths]).tolist(),
                    positions.tobytes(),
                    [p[0] for p in parts],
                    [p[1] for p in parts],
                )
            )
        return pd.DataFrame(
            rows, columns=["sequence_id", "input_ids", "cu_seqlens", "position_ids", "doc_ids", "doc_starts"]
        )

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, tokens, number = [], 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = token_ids(text, end_id, path)
                starts = piece_starts(len(ids), capacity)
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                held += [(doc_id, a, ids[a:b]) for a, b in zip(starts, [*starts[1:], len(ids)])]
                tokens += len(ids)
                if tokens >= shard_tokens:
                    out = shard(held, number)
                    yield out
                    held, tokens, number = [], 0, number + len(out)
        if held:
            yield shard(held, number)

    return _keyed_texts(docs).mapInPandas(
        pack,
        "sequence_id bigint, input_ids binary, cu_seqlens array<int>, position_ids binary,"
        " doc_ids array<bigint>, doc_starts array<bigint>",
    )


def token_pieces(docs: DataFrame, capacity: int = 2048, end_id: int = 0, vocabulary: str | None = None) -> DataFrame:
    """Length and checksum of every piece of every tokenised document.

    A document is its ids and ``end_id``; all its pieces but the first are ``capacity`` ids
    long. Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and
    ``ids_crc32`` (CRC-32 of its little-endian unsigned 32-bit ids).
    """
    path = vocabulary or default_vocabulary()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, owners = [], []
            for row, text in enumerate(batch["text"]):
                ids = token_ids(text, end_id, path)
                starts = piece_starts(len(ids), capacity)
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
                    owners.append(row)
            out = pd.DataFrame(rows, columns=["piece", "start", "length", "ids_crc32"])
            out.insert(0, "doc_id", batch["doc_id"].array.take(owners))
            yield out

    return _keyed_texts(docs).mapInPandas(
        pieces, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    )


def pack_certified(
    pieces: DataFrame, capacity: int = 2048, group_pieces: int = GROUP_PIECES, exchanges: int = 4
) -> DataFrame:
    """Place pieces into as few sequences of ``capacity`` tokens as can be had.

    ``pieces`` needs ``length`` (1 to ``capacity``); its columns are returned with
    ``sequence_id`` and ``offset`` (place in the sequence, without gaps from 0).

    Pieces are dealt into groups of about ``group_pieces`` rows, each packed by best-fit
    decreasing and compared with its lower bound. A group that meets the bound is certified:
    it keeps its sequences, but for the emptiest, whose pieces may fill a gap elsewhere.
    The others hand over all their pieces. What was handed over is dealt and packed anew,
    until one group holds all of it or ``exchanges`` rounds have passed. Only lengths and
    ids travel, never tokens.
    """
    columns = pieces.columns
    numbered = materialize(pieces.withColumn("_row", F.monotonically_increasing_id()))
    whole = F.col("length") >= capacity
    result = numbered.where(whole).select(*columns, (-F.col("_row") - 1).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    pool = numbered.where(~whole)
    for exchange in range(exchanges + 1):
        groups = -(-pool.count() // group_pieces)
        if not groups:
            break
        final = groups == 1 or exchange == exchanges
        packed = materialize(_pack_groups(pool, capacity, groups, exchange, final))
        result = result.unionByName(packed.where("_settled").select(*columns, "sequence_id", "offset"))
        pool = packed.where("not _settled").select(*columns, "_row")
        if final:
            break
    return result


def _pack_groups(pool: DataFrame, capacity: int, groups: int, exchange: int, final: bool) -> DataFrame:
    """Pack each group of a new deal; ``_settled`` tells which sequences stay."""

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(bins, weights=lengths)
        settled = np.full(len(filled), final or len(filled) == bins_needed(lengths, capacity))
        if not final and filled.min() < capacity:
            settled[filled.argmin()] = False
        first = (exchange << 56) + (int(key[0]) << 32)
        return group.drop(columns="_group").assign(sequence_id=first + bins, offset=offsets, _settled=settled[bins])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pool.schema.fields)
    deal = F.pmod(F.xxhash64("_row", F.lit(exchange)), F.lit(groups))
    return (
        pool.withColumn("_group", deal)
        .groupBy("_group")
        .applyInPandas(pack, f"{schema}, sequence_id bigint, offset bigint, _settled boolean")
    )


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
