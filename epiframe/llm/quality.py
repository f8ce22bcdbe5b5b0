"""Document quality: plain text statistics, and lines that recur across a host's documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.operators.keys import broadcast_if_small
from epiframe.sources.store import materialize

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Window hashes kept of a text to measure overlaps, and how many of them look for its copies.
SKETCH, PROBES = 128, 16


def quality_rules(
    docs: DataFrame,
    host: str = "source",
    max_documents: int = 20,
    max_document_percent: float = 5.0,
    min_left_percent: int = 30,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Judge every document by its own text and by the lines it shares with others.

    ``docs`` needs ``doc_id``, ``text`` and the column ``host``; other columns are ignored.
    Returns a row per input row: ``doc_id``; ``n_words``; ``word_chars`` (code points in
    words); ``n_symbols``; ``n_dup_lines`` (lines with a word that repeat an earlier one);
    ``n_repeat_words`` (words in 3-word windows that occur twice or more); ``base_failed``
    (fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them repeated);
    ``line_chars`` and ``frequent_chars`` (characters in all lines and in frequent ones);
    ``frequent_lines`` (keys for :func:`without_lines`); ``kept``; and ``text_key``, a hash that
    tells rows with the same id apart.

    A line, with white space and digits levelled and in lower case, is frequent when more than
    ``max_document_percent`` of the host's different texts hold it, and more than
    ``max_documents``. So the same mix of lines is judged alike in a large host and a small
    one. Near copies of one text, which share four fifths of their 3-word windows or more, count
    as one holder, so they don't make its lines frequent. A document is depleted, and rejected, when frequent
    lines leave less than ``min_left_percent`` of its characters: it is put together from
    stock lines. Null hosts are one host. A null or empty text has no words and fails.

    Texts are read once and never shuffled: only line keys are, and lines are counted
    before the shuffle.
    """
    stats = materialize(_statistics(docs, host, min_words, max_repeat_percent))
    lines = materialize(
        stats.select("_row", "_host", F.explode("_lines").alias("line"))
        .groupBy("_row", "_host", F.col("line.key").alias("key"))
        .agg(F.sum("line.chars").alias("chars"))
    )
    texts = stats.where("size(_lines) > 0").select("_host", F.xxhash64("_sketch").alias("text")).distinct()
    most = F.greatest(F.lit(max_documents), F.count("*") * max_document_percent / 100).alias("most")
    limits = broadcast_if_small(materialize(texts.groupBy("_host").agg(most)))
    # Only documents with a line that many hold, copies included, need a look at their copies.
    common = materialize(lines.join(_held_by_more(lines, limits), ["_host", "key"]))
    sketches = materialize(stats.select("_row", "_host", "_sketch").join(common.select("_row").distinct(), "_row"))
    frequent = _held_by_more(common.join(_near_copies(sketches), "_row", "left_anti"), limits)
    held = (
        common.join(frequent, ["_host", "key"])
        .groupBy("_row")
        .agg(F.sum("chars").alias("frequent_chars"), F.collect_list("key").alias("frequent_lines"))
    )
    left = F.col("line_chars") - F.col("frequent_chars")
    return (
        stats.join(held, "_row", "left")
        .withColumn("frequent_chars", F.coalesce("frequent_chars", F.lit(0).cast("bigint")))
        .withColumn("kept", ~F.col("base_failed") & (100 * left >= min_left_percent * F.col("line_chars")))
        .drop("_row", "_host", "_sketch", "_lines")
    )


def without_lines(text: Column, keys: Column) -> Column:
    """The text without the lines whose keys :func:`quality_rules` reported as frequent.

    The first and last lines of private keys stay: without them the key could not be found.
    """
    lines = F.filter(
        F.split(text, "\n", -1),
        lambda line: ~F.array_contains(keys, _line_key(_levelled(line))) | line.contains("PRIVATE KEY-----"),
    )
    return F.when(F.size(keys) > 0, F.array_join(lines, "\n")).otherwise(text)


def _held_by_more(lines: DataFrame, limits: DataFrame) -> DataFrame:
    """Lines that more documents hold than the host's limit allows."""
    return lines.groupBy("_host", "key").count().join(limits, "_host").where("count > most").select("_host", "key")


def _near_copies(sketches: DataFrame, min_percent: int = 80) -> DataFrame:
    """``_row`` of every document that is a near copy of an earlier one of its host.

    A document is compared with the first that holds each of its smallest window hashes, if
    they have two of these in common, so the work grows with the documents and not their pairs.
    """
    probes = sketches.select("_row", "_host", F.size("_sketch").alias("size"), F.explode(F.slice("_sketch", 1, PROBES)).alias("hash"))
    firsts = probes.groupBy("_host", "hash").agg(F.min("_row").alias("first"), F.max("_row").alias("last"))
    pairs = (
        probes.join(firsts.where("first < last").drop("last"), ["_host", "hash"])
        .where("first < _row")
        .groupBy("_row", "first")
        .agg(F.count("*").alias("common"), F.first("size").alias("size"))
        .where(f"common >= 2 or size < {PROBES}")
        .select("_row", "first")
    )
    earlier = sketches.select(F.col("_row").alias("first"), F.col("_sketch").alias("other"))
    # The smallest hashes of both texts together are a random sample of all their windows.
    sample = F.slice(F.sort_array(F.array_union("_sketch", "other")), 1, SKETCH)
    compared = (
        pairs.join(sketches.select("_row", "_sketch"), "_row")
        .join(earlier, "first")
        .select("_row", sample.alias("sample"), F.array_intersect("_sketch", "other").alias("both"))
    )
    overlap = 100 * F.size(F.array_intersect("both", "sample")) >= min_percent * F.size("sample")
    return compared.where(overlap).select("_row").distinct()


def _levelled(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), r"[ \t\x0B\f\r0-9]+", " ")


def _line_key(levelled: Column) -> Column:
    return F.xxhash64(F.trim(levelled))


def _statistics(docs: DataFrame, host: str, min_words: int, max_repeat_percent: int) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    # Each step reads arrays that the step before has stored, outside of lambdas.
    words = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        F.monotonically_increasing_id().alias("_row"),
        F.xxhash64(F.coalesce(F.col(host).cast("string"), F.lit(""))).alias("_host"),
        F.filter(F.split(F.btrim(text, F.lit(WHITE_SPACE)), r"[\x20\x09-\x0D]+", -1), lambda w: w != "").alias("words"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("bigint").alias("n_symbols"),
        F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("full_lines"),
        F.filter(
            F.transform(F.split(_levelled(text), "\n", -1), lambda line: F.struct(_line_key(line).alias("key"), F.length(F.trim(line)).alias("chars"))),
            lambda line: line["chars"] > 0,
        ).alias("_lines"),
    )
    windows = F.greatest(F.size("words") - 2, F.lit(0))
    triples = F.arrays_zip(
        *[F.slice("words", F.lit(i + 1), windows).alias(f"w{i}") for i in range(3)]
    )
    hashed = words.select("*", F.transform(triples, lambda t: F.xxhash64(t["w0"], t["w1"], t["w2"])).alias("windows"))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    hashes = F.when(F.size("windows") > 0, F.col("windows")).otherwise(F.array(F.xxhash64("words")))
    counted = hashed.select(
        "doc_id",
        "text_key",
        "_row",
        "_host",
        F.slice(F.sort_array(F.array_distinct(F.transform(hashes, lambda h: F.shiftright(h, 32).cast("int")))), 1, SKETCH).alias("_sketch"),
        "_lines",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        "n_symbols",
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(repeats, F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))).alias(
            "sorted"
        ),
    )
    # Equal windows are neighbours in sorted order.
    beside = counted.withColumn(
        "beside",
        F.arrays_zip(
            F.col("sorted.at").alias("at"),
            F.col("sorted.hash").alias("hash"),
            F.concat(F.array(F.lit(None).cast("bigint")), "sorted.hash").alias("before"),
            F.slice("sorted.hash", F.lit(2), F.size("sorted")).alias("after"),
        ),
    ).withColumn(
        "repeated",
        F.filter("beside", lambda w: F.coalesce((w["hash"] == w["before"]) | (w["hash"] == w["after"]), F.lit(False))),
    )
    covered = F.aggregate(
        F.sort_array("repeated.at"),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda seen, at: F.struct(
            (at + 3).alias("end"), (seen["words"] + at + 3 - F.greatest(seen["end"], at)).alias("words")
        ),
        lambda seen: seen["words"],
    )
    return (
        beside.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint"))
        .withColumn("line_chars", F.aggregate("_lines", F.lit(0).cast("bigint"), lambda n, line: n + line["chars"]))
        .withColumn(
            "base_failed",
            (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
        )
        .drop("sorted", "beside", "repeated")
    )
