"""Incremental feed ingest with Structured Streaming.

Feed files arrive in a folder as delimited text and are read as a stream with a fixed text
schema. Lines are checked exactly as in the batch ingest. Each micro-batch adds its accepted
reports to the facts and its other lines, with their reasons, to the quarantine. To tell which
ids are taken, it asks a Bloom filter of each earlier batch and reads the reports of those batches
only that may hold one of its own.

A batch counts once its commit row is written, after both tables. A stop before that leaves
an attempt that no reader sees, and a batch that runs again after a restart counts once, so
nothing is lost or repeated. No result is changed or removed.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epiframe.operators.keys import broadcast_if_small
from epiframe.operators.validation import (
    REPORT_FACT_COLUMNS,
    check_references,
    choose_winners,
    normalize_feed,
    partitions_by_id,
    reject_reasons,
    report_facts,
)
from epiframe.sources.csv import CSV_OPTIONS
from epiframe.sources.inputs import CASE_FEED_COLUMNS

FEED_TEXT_SCHEMA = ", ".join(f"{c} string" for c in CASE_FEED_COLUMNS)
_BATCH = "batch bigint, attempt string"
_SCHEMAS = {
    "facts": (
        "report_id bigint, district_id int, group_id string, report_date date, "
        f"cases int, deaths int, recoveries int, line_no bigint, {_BATCH}"
    ),
    "rejects": f"line_no bigint, object_id bigint, reason string, {_BATCH}",
    "filters": f"bits bigint, word bigint, set_bits bigint, {_BATCH}",
}
#: Bits of a batch's filter for each of its ids, and how many of them an id sets at most: about
#: one foreign id in 180 seems to be there, or fewer.
BITS_PER_ID, PROBES = 16, 4


def start_ingest_stream(
    spark: SparkSession,
    source: str,
    districts: DataFrame,
    groups: DataFrame,
    root: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start to ingest the feed files in ``source`` into tables under ``root``.

    The files have a header and the feed's columns, ``line_no`` last. Files arrive in line
    order: of the lines with one report id, the lowest of the first batch wins. ``districts``
    and ``groups`` are stored tables, hinted for broadcast by the caller if they are small.
    With ``available_now`` the query ingests what has arrived and stops; starting it again
    with the same ``root`` goes on from there.
    """
    reader = spark.readStream.schema(FEED_TEXT_SCHEMA).options(**CSV_OPTIONS, header="true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = check_references(normalize_feed(reader.csv(source)), districts, groups)
    writer = lines.writeStream.foreachBatch(lambda batch, number: _ingest_batch(batch, number, root))
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return writer.option("checkpointLocation", f"{root}/_progress").trigger(**trigger).start()


def streamed_facts(spark: SparkSession, root: str) -> DataFrame:
    """One row per accepted report, as the batch ingest gives for the same lines."""
    return _committed(spark, root, "facts").select(*REPORT_FACT_COLUMNS)


def streamed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine: every line not accepted, with its reason."""
    return _committed(spark, root, "rejects").select("line_no", "object_id", "reason")


def _ingest_batch(lines: DataFrame, number: int, root: str) -> None:
    """Write the facts and rejects of one batch, then the row that makes them count."""
    spark = lines.sparkSession
    lines = lines.persist()
    winners = choose_winners(lines.where("reason is null"), partitions_by_id(lines.select("object_id"))).persist()
    taken = spark.createDataFrame([], "object_id bigint, _taken_by bigint")
    if number:
        # The batch's ids go to the earlier reports, which are scanned but not shuffled.
        ids = broadcast_if_small(winners.select("object_id"))
        filters = _committed(spark, root, "filters").where(F.col("batch") < number)
        batches = batches_that_may_hold(winners.select("object_id"), filters)
        earlier = _committed(spark, root, "facts").where(F.col("batch").isin(batches))
        taken = earlier.select(F.col("report_id").alias("object_id"), F.col("line_no").alias("_taken_by")).join(
            ids, "object_id", "left_semi"
        )
    taken = taken.persist()  # few rows, which all writes below need
    judged = winners.join(taken, "object_id", "left")
    new = judged.where("_taken_by is null")
    holders = judged.select(
        "object_id",
        F.coalesce("_taken_by", "line_no").alias("line_no"),
        (F.col("valid_lines") + F.col("_taken_by").isNotNull().cast("int")).alias("valid_lines"),
    )
    attempt = f"run-{uuid.uuid4().hex}"
    written = {
        "facts": report_facts(new, "line_no"),
        "rejects": reject_reasons(lines, holders),
        "filters": id_filter(new.select("object_id")),
    }
    for table, rows in written.items():
        rows.write.parquet(f"{root}/{table}/batch={number}/attempt={attempt}")
    spark.createDataFrame([(number, attempt)], _BATCH).coalesce(1).write.mode("append").parquet(f"{root}/commits")
    for cached in (taken, winners, lines):
        cached.unpersist()


def id_filter(ids: DataFrame) -> DataFrame:
    """A Bloom filter of ``object_id``: the words of a bitmap that have bits set.

    All bits of an id lie in one word, so each id is one row to shuffle. The filter's size, a
    power of two, follows the number of ids. Columns: bits (the size), word (from 0) and set_bits.
    """
    size = 1 << max(10, (BITS_PER_ID * ids.count() - 1).bit_length())
    return (
        ids.select(F.lit(size).cast("bigint").alias("bits"), _word(F.lit(size)).alias("word"), _id_bits().alias("id_bits"))
        .groupBy("bits", "word")
        .agg(F.bit_or("id_bits").alias("set_bits"))
    )


def batches_that_may_hold(ids: DataFrame, filters: DataFrame) -> list[int]:
    """Numbers of the batches whose filter has all bits set of one of ``ids`` or more.

    ``filters`` holds the rows of :func:`id_filter` with their ``batch``. Sizes are powers of
    two, so ids are looked up for a few sizes, however many batches there are.
    """
    sizes = [r.bits for r in filters.select("bits").distinct().collect()]
    if not sizes:
        return []
    places = [F.struct(F.lit(s).cast("bigint").alias("bits"), _word(F.lit(s)).alias("word")) for s in sizes]
    asked = ids.select(_id_bits().alias("id_bits"), F.explode(F.array(*places)).alias("p")).select("id_bits", "p.*")
    held = F.col("set_bits").bitwiseAND(F.col("id_bits")) == F.col("id_bits")
    return [r.batch for r in asked.join(filters, ["bits", "word"]).where(held).select("batch").distinct().collect()]


def _word(size: Column) -> Column:
    """Number of the 64-bit word that holds an id in a filter of ``size`` bits."""
    return F.pmod(F.xxhash64("object_id"), F.shiftright(size.cast("bigint"), 6))


def _id_bits() -> Column:
    """The bits that an id sets in its word."""
    picks = F.xxhash64("object_id", F.lit(PROBES))
    bits = [F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftright(picks, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(PROBES)]
    return reduce(Column.bitwiseOR, bits)


def _committed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Rows of the finished batches; of a batch that finished twice, one attempt."""
    commits = spark.read.schema(_BATCH).parquet(f"{root}/commits")
    attempts = commits.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return spark.read.schema(_SCHEMAS[table]).parquet(f"{root}/{table}").join(attempts, ["batch", "attempt"], "left_semi")
