"""Collocations: phrases whose words stand together far more often than apart."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.llm.phrase_trie import Counts, PhraseTrie, distinct
from epiframe.llm.superminhash import mix
from epiframe.sources.store import materialize

#: Words of the longest phrase.
LONGEST = 4
#: Characters that are split into words at once, and sequences that a task holds at most.
CHUNK_CHARS, HELD_PHRASES = 4_000_000, 2_000_000
#: Counted sequences that are sorted by partition and sent together.
SENT_PHRASES = 50_000
#: Bits, as a power of two, of the filter that tells which shorter phrases are frequent: 16 MB.
FILTER_BITS = 27

_SEPARATORS = re.compile(r"[.,;:!?\n-\r]")
_ENDS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
_END = b"."  # a word by itself that no text can hold


def collocations(
    docs: DataFrame,
    least_count: int = 30,
    covered_percent: int = 80,
    top: int = 2000,
    filter_bits: int = FILTER_BITS,
    held_phrases: int = HELD_PHRASES,
) -> DataFrame:
    """The ``top`` phrases of each language by how firmly they hold together.

    ``docs`` needs ``text`` (null: empty) and ``lang`` (null: ``und``); other columns are
    ignored, and repeated rows count like any other. A-Z are read as a-z. Texts divide at
    ``.,;:!?`` and line breaks into pieces, and those at blanks and tabs into words. Every
    contiguous sequence of 2 to 4 words in a piece that occurs ``least_count`` times or more
    is a candidate. Cut into two parts that occur ``l`` and ``r`` times, an ``a``-times phrase
    scores ``2,000,000 * a / (l + r)``, rounded down; its lowest-scoring cut counts, the first
    of equal ones. Phrases that a longer candidate holds are left out if it occurs at least
    ``covered_percent`` as often. Returns ``lang``, ``rank`` (from 1; ties by ``a``, then by the
    phrase), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all word occurrences of the language) and
    ``score``. No text gives no row.

    Words are counted first, then pairs of frequent words, then longer phrases of frequent
    pairs: nothing else can be frequent. A bitmap of fixed size names them. Where it fills up,
    more sequences are counted than need be, and none is missed.
    """
    words = materialize(count_phrases(docs, (1,), None, filter_bits, held_phrases))
    totals = words.groupBy("lang").agg(F.sum("count").cast("bigint").alias("n"))
    counted = [words.where(F.col("count") >= least_count)]
    for lengths in ((2,), tuple(range(3, LONGEST + 1))):
        known = phrase_filter(counted[-1], filter_bits)
        found = count_phrases(docs, lengths, known, filter_bits, held_phrases).where(F.col("count") >= least_count)
        counted.append(materialize(found))
    frequent = counted[0].unionByName(counted[1]).unionByName(counted[2])
    candidates = counted[1].unionByName(counted[2])
    scored = materialize(_without_covered(_scored(candidates, frequent), candidates, covered_percent))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each language are among the best of its parts.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    leading = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("bigint"))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _scored(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """Candidates with the counts of both parts at their weakest cut."""
    parts = frequent.select("lang", F.col("phrase").alias("part"), F.col("count").alias("times"))
    # Decimals, because the product may pass 64 bits.
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    return (
        candidates.select("lang", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("words"))
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
        .withColumn("first", F.array_join(F.slice("words", F.lit(1), F.col("k")), " "))
        .withColumn("rest", F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " "))
        .join(parts.withColumnsRenamed({"part": "first", "times": "l"}), ["lang", "first"])
        .join(parts.withColumnsRenamed({"part": "rest", "times": "r"}), ["lang", "rest"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )


def _without_covered(scored: DataFrame, candidates: DataFrame, covered_percent: int) -> DataFrame:
    """Phrases but those that a longer candidate holds nearly every time."""
    spans = [(start, length) for length in range(2, LONGEST) for start in range(1, LONGEST - length + 2)]
    inner = F.array(
        *[F.when(F.size("words") >= start + length - 1, F.array_join(F.slice("words", start, length), " ")) for start, length in spans]
    )
    longest = (
        candidates.select("lang", "count", "phrase", F.split("phrase", " ").alias("words"))
        .select("lang", "count", F.col("phrase").alias("longer"), F.explode(F.array_compact(inner)).alias("phrase"))
        .where("phrase != longer")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("held"))
    )
    covered = F.coalesce(100 * F.col("held").cast("decimal(20, 0)") >= covered_percent * F.col("a").cast("decimal(20, 0)"), F.lit(False))
    return scored.join(longest, ["lang", "phrase"], "left").where(~covered).drop("held")


def count_phrases(
    docs: DataFrame, lengths: Sequence[int], known: np.ndarray | None, filter_bits: int, held_phrases: int
) -> DataFrame:
    """How often each sequence of so many words occurs: ``lang``, ``phrase`` and ``count``.

    With ``known``, only sequences are counted whose parts of one word less than the shortest
    length all pass that filter. A task counts in a :class:`PhraseTrie` and spills its largest
    subtrees as sorted runs. Runs are merged by the first two words, so the phrases that begin
    with a very common word spread over many tasks. What a run has for one of these tasks
    travels in one row, which takes far less room than a row for each phrase.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = docs.sparkSession.sparkContext.broadcast(known) if known is not None else None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = {}
        names = Vocabulary()
        for lang, text in chunks(batches):
            ids = names.ids(text)
            starts = phrase_starts(ids, names, lang, lengths[0] - 1, held and held.value, filter_bits)
            for length in lengths:
                if length > lengths[0]:
                    starts = starts[:-1] & starts[1:]
                at = np.flatnonzero(starts)
                words = [ids[at + i] if i < length else np.zeros(len(at), dtype=np.int64) for i in range(LONGEST)]
                tries.setdefault(lang, PhraseTrie()).add(*distinct(words[0] << 32 | words[1], words[2] << 32 | words[3]))
            if sum(trie.entries for trie in tries.values()) > held_phrases:
                for spilled, trie in tries.items():
                    yield from runs(spilled, trie, names, trie.entries // 2, partitions)
            if len(names.words) > held_phrases:
                for spilled, trie in tries.items():
                    yield from runs(spilled, trie, names, 0, partitions)
                tries, names = {}, Vocabulary()
        for spilled, trie in tries.items():
            yield from runs(spilled, trie, names, 0, partitions)

    found = docs.select("lang", "text").mapInArrow(count, "part int, lang string, phrases string, counts array<bigint>")
    each = F.arrays_zip(F.split("phrases", "\n").alias("phrase"), F.col("counts").alias("count"))
    counts = found.repartitionById(partitions, "part").select("part", "lang", F.inline(each))
    return counts.groupBy("part", "lang", "phrase").agg(F.sum("count").alias("count")).drop("part")


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    """All texts by language, joined to parts of about ``CHUNK_CHARS``.

    A long text is cut where a piece ends.
    """
    held: dict[str, list[str]] = {}
    size = 0
    for batch in batches:
        # One text at a time: as Python strings, all texts of a batch take up to four times its room.
        for lang, text in ((lang.as_py(), text.as_py()) for lang, text in zip(batch["lang"], batch["text"])):
            lang, text, start = "und" if lang is None else lang, text or "", 0
            while len(text) - start > CHUNK_CHARS and (cut := _SEPARATORS.search(text, start + CHUNK_CHARS)):
                yield lang, text[start : cut.start()]
                start = cut.end()
            held.setdefault(lang, []).append(text[start:])
            size += len(text) - start
            if size > CHUNK_CHARS:
                yield from ((lang, "\n".join(texts)) for lang, texts in held.items())
                held, size = {}, 0
    yield from ((lang, "\n".join(texts)) for lang, texts in held.items())


def runs(lang: str, trie: PhraseTrie, names: Vocabulary, keep: int, partitions: int) -> Iterator[pa.RecordBatch]:
    """What the trie spills: a row for each partition, with its phrases, one a line, and their counts.

    The first two words and the language name the partition. Phrases stay in order within a
    row, so those that begin alike stand together.
    """
    words = pa.array(names.words, pa.binary())
    for first, last, counts in _gathered(trie.spill(keep)):
        beginning = [names.hashed(first >> 32), names.hashed(first & 0xFFFFFFFF)]
        part = (phrase_keys(word_hashes([lang.encode()]), beginning) % np.uint64(partitions)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        part, first, last, counts = part[order], first[order], last[order], counts[order]
        ids = [first >> 32, first & 0xFFFFFFFF, last >> 32, last & 0xFFFFFFFF]
        parts = [words.take(pa.array(column, mask=column == 0)) for column in ids]
        phrase = pc.binary_join_element_wise(*parts, b" ", null_handling="skip").cast(pa.string())
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        offsets = pa.array(np.append(starts, len(part)), pa.int32())
        lines = pc.binary_join(pa.ListArray.from_arrays(offsets, phrase), "\n")
        columns = [pa.array(part[starts]), pa.array([lang] * len(starts), pa.string()), lines]
        yield pa.record_batch([*columns, pa.ListArray.from_arrays(offsets, pa.array(counts))], ["part", "lang", "phrases", "counts"])


def _gathered(spilled: Iterable[Counts]) -> Iterator[Counts]:
    """The same counts in pieces of about ``SENT_PHRASES``."""
    held: list[Counts] = []
    for run in spilled:
        for start in range(0, len(run[0]), SENT_PHRASES):
            held.append(tuple(column[start : start + SENT_PHRASES] for column in run))
            if sum(len(piece[0]) for piece in held) >= SENT_PHRASES:
                yield tuple(map(np.concatenate, zip(*held)))
                held = []
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


class Vocabulary(dict):
    """Ids of words in the order in which they were met; id 0 ends a piece."""

    def __init__(self):
        super().__init__({b"": 0, _END: 0})
        self.words = [_END]
        self.hashes = np.zeros(1, dtype=np.uint64)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        return number

    def ids(self, text: str) -> np.ndarray:
        """Ids of the text's words; each distinct word is looked up once."""
        divided = text.encode().lower().translate(_ENDS).replace(b"\n", b" . ")
        words = pc.ascii_split_whitespace(pa.array([divided.decode()], pa.large_string())).flatten().dictionary_encode()
        distinct_words = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self.__getitem__, distinct_words), dtype=np.int64, count=len(distinct_words))
        return ids[words.indices.to_numpy()]

    def hashed(self, ids: np.ndarray) -> np.ndarray:
        """Hashes of words, by their ids."""
        new = self.words[len(self.hashes) :]
        if new:
            self.hashes = np.append(self.hashes, word_hashes(new))
        return self.hashes[ids]


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def phrase_keys(lang: np.ndarray, words: Sequence[np.ndarray]) -> np.ndarray:
    """64-bit keys of phrases, from the hashes of their language and of their words in turn."""
    keys = lang
    for hashes in words:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + hashes)
    return keys


def phrase_starts(
    ids: np.ndarray, names: Vocabulary, lang: str, part_words: int, known: np.ndarray | None, filter_bits: int
) -> np.ndarray:
    """Where a sequence of ``part_words + 1`` words begins whose two shorter parts are known."""
    inside = ids > 0
    if known is None:
        return inside
    size, hashes = max(len(ids) - part_words + 1, 0), names.hashed(ids)
    slots = phrase_keys(word_hashes([lang.encode()]), [hashes[i : i + size] for i in range(part_words)]) >> np.uint64(64 - filter_bits)
    found = known[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63)) & np.uint64(1) > 0
    for i in range(part_words):
        found &= inside[i : i + size]
    return found[:-1] & found[1:]


def phrase_filter(phrases: DataFrame, filter_bits: int) -> np.ndarray:
    """A bitmap of the phrases' keys; all have the same number of words.

    Bits are combined before they reach the driver, which receives at most one row for every
    64 bits of the bitmap, whatever the number of phrases.
    """

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                words = zip(*[phrase.encode().split(b" ") for phrase in batch["phrase"]])
                lang = word_hashes([lang.encode() for lang in batch["lang"]])
                slot = phrase_keys(lang, [word_hashes(w) for w in words]) >> np.uint64(64 - filter_bits)
                bits = np.left_shift(np.uint64(1), slot & np.uint64(63)).view(np.int64)
                yield pd.DataFrame({"word": (slot >> np.uint64(6)).astype(np.int64), "bits": bits})

    rows = phrases.select("lang", "phrase").mapInPandas(slots, "word bigint, bits bigint")
    found = rows.groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    bitmap = np.zeros(1 << (filter_bits - 6), dtype=np.uint64)
    bitmap[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap
