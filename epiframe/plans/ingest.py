"""Feed ingest: normalise, validate and deduplicate the case feed into report facts.

Plan shape, for a feed of any size: one scan and projection of the feed (type checks
are column expressions), broadcast joins against the size-checked group and district
tables for the reference checks, and one aggregation on ``object_id`` that keeps the
lowest valid line per report. Lines are dealt out by id before it, into partitions of bounded
size; if one id has very many lines, by id and line number. Listing the losing duplicates
for the quarantine needs one further pass: a left join of the lines on ``object_id``
against the ids that repeat, which adaptive execution splits if a key is skewed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.operators.validation import (
    REFERENCE_REASONS,
    TYPE_REASONS,
    check_references,
    choose_winners,
    duplicate_losers,
    normalize_feed,
    partitions_by_id,
    reject_reasons,
    report_facts,
)


@dataclass
class FeedLoad:
    """The outcome of validating one feed snapshot.

    ``lines`` holds every feed line, typed, with its type or reference reject reason
    (null when valid); ``winners`` the lowest valid line per report id. ``ids`` are the report
    ids of all lines as ``object_id``, where they can be read without checking the lines.
    """

    lines: DataFrame
    ids: DataFrame | None = None

    @cached_property
    def valid(self) -> DataFrame:
        return self.lines.where(F.col("reason").isNull())

    @cached_property
    def winners(self) -> DataFrame:
        ids = self.lines.select("object_id") if self.ids is None else self.ids
        return choose_winners(self.valid, partitions_by_id(ids))

    @cached_property
    def facts(self) -> DataFrame:
        """Accepted reports: report_id, district_id, group_id, report_date, counts."""
        return report_facts(self.winners)

    def type_rejects(self) -> DataFrame:
        """Lines failing a type check (date, district code, counts), with the first reason."""
        return self.lines.where(F.col("reason").isin(*TYPE_REASONS)).select("line_no", "object_id", "reason")

    def reference_rejects(self) -> DataFrame:
        """Type-valid lines whose group or district is not a stored one."""
        return self.lines.where(F.col("reason").isin(*REFERENCE_REASONS)).select(
            "line_no", "object_id", "reason"
        )

    def duplicate_rejects(self) -> DataFrame:
        """Valid lines that lose their report id to a lower valid line."""
        return duplicate_losers(self.valid, self.winners)

    @cached_property
    def rejects(self) -> DataFrame:
        """Every line not accepted, once, with one reason; with ``facts`` it covers the feed."""
        return reject_reasons(self.lines, self.winners)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the cluster has task slots.

    A feed stored as one unsplittable block would otherwise be parsed and validated by a
    single task. A large feed arrives in many splits and is left untouched, so this
    costs a shuffle only where the input is small.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def load_feed(
    feed: DataFrame, districts: DataFrame, groups: DataFrame, with_onset: bool = False, keep: Sequence[str] = ()
) -> FeedLoad:
    """Validate a raw feed against stored districts and groups.

    ``districts`` and ``groups`` should be broadcast-hinted by the caller when their size
    is known to be small; the feed itself is only scanned here. Lines keep their onset date
    and the feed columns in ``keep`` if asked to.
    """
    lines = normalize_feed(spread(feed), with_onset, keep)
    ids = feed.select(F.col(feed.columns[0]).try_cast("bigint").alias("object_id"))
    return FeedLoad(check_references(lines, districts, groups), ids)


class RejectedLinesError(ValueError):
    """A strict load found rejected lines; nothing was written."""

    def __init__(self, rejected: int):
        super().__init__(f"strict load refused: {rejected} feed line(s) rejected, nothing written")
        self.rejected = rejected
