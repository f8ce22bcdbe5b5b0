"""Case-feed normalisation and validation.

Each feed line is parsed once, in a single projection, into typed values plus the first
reason it fails, if any. Type checks come first (date, district code, counts), then
reference checks against the stored groups and districts, and only lines passing all of
them compete for their report id, so an invalid line never claims a key. The reference
checks are joins against dimension tables whose size the caller has checked; they are
broadcast and the feed is never shuffled for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions import (
    int_text,
    merge_district_range,
    parse_report_date,
    positive_or_zero,
)
from epiframe.functions.parsing import age_digit_runs, group_id_from_runs
from epiframe.operators.keys import first_per_key, first_reason

# Reject reasons of the feed quarantine, in the order they are checked.
REASON_BAD_ID = "bad_id"
REASON_BAD_DATE = "bad_date"
REASON_BAD_DISTRICT = "bad_district"
REASON_BAD_COUNT = "bad_count"
REASON_BAD_GROUP = "bad_group"
REASON_UNKNOWN_DISTRICT = "unknown_district"
REASON_DUPLICATE_ID = "duplicate_id"

TYPE_REASONS = (REASON_BAD_ID, REASON_BAD_DATE, REASON_BAD_DISTRICT, REASON_BAD_COUNT)
REFERENCE_REASONS = (REASON_BAD_GROUP, REASON_UNKNOWN_DISTRICT)

# Feed columns the jobs use, in the order the projection keeps them. The report id is
# whatever the first column is called.
USED_FEED_COLUMNS = (
    "district_code", "sex", "age_group", "report_date",
    "n_cases", "n_deaths", "n_recovered", "line_no",
)

#: Lines that are sorted at once, about, to pick the first of each report id.
LINES_PER_PARTITION = 1_000_000

REPORT_FACT_COLUMNS = (
    "report_id", "district_id", "group_id", "report_date", "cases", "deaths", "recoveries",
)


def rename_id_column(feed: DataFrame, name: str = "report_id") -> DataFrame:
    """Name the feed's first column ``name``, whatever its header said; nothing else changes."""
    return feed.toDF(name, *feed.columns[1:])


def project_feed_columns(feed: DataFrame, id_column: str = "object_id") -> DataFrame:
    """The feed columns the jobs use, by name and in a fixed order, values unchanged."""
    return feed.select(id_column, *USED_FEED_COLUMNS)


def normalize_feed(feed: DataFrame, with_onset: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Typed view of every feed line, with the first type-check failure as ``reason``.

    Columns: line_no, object_id, district_code (integer, before the borough merge),
    district_id (after it), group_id, report_date, n_cases, n_deaths, n_recovered and
    reason (``bad_id``, ``bad_date``, ``bad_district``, ``bad_count`` or null). With
    ``with_onset`` also onset_date, the day on which the illness began, where the feed
    marks its reference date as one. Feed columns named in ``keep`` are carried along as they are.
    """
    onset = F.when(F.col("is_onset") == "1", parse_report_date("ref_date")).alias("onset_date")
    object_id = F.col(feed.columns[0]).try_cast("bigint")
    # The digit runs are computed in their own projection so they are evaluated once.
    with_runs = feed.select("*", age_digit_runs("age_group").alias("_age_runs"))
    typed = with_runs.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        object_id.alias("object_id"),
        int_text("district_code").alias("district_code"),
        group_id_from_runs("sex", "age_group", "_age_runs").alias("group_id"),
        parse_report_date("report_date").alias("report_date"),
        int_text("n_cases").alias("n_cases"),
        int_text("n_deaths").alias("n_deaths"),
        int_text("n_recovered").alias("n_recovered"),
        *([onset] if with_onset else []),
        *keep,
    )
    return typed.select(
        "line_no",
        "object_id",
        "district_code",
        merge_district_range("district_code").alias("district_id"),
        "group_id",
        "report_date",
        "n_cases",
        "n_deaths",
        "n_recovered",
        *(["onset_date"] if with_onset else []),
        *keep,
        first_reason(
            (F.col("object_id").isNotNull(), REASON_BAD_ID),
            (F.col("report_date").isNotNull(), REASON_BAD_DATE),
            (F.col("district_code").isNotNull(), REASON_BAD_DISTRICT),
            (
                F.col("n_cases").isNotNull() & F.col("n_deaths").isNotNull() & F.col("n_recovered").isNotNull(),
                REASON_BAD_COUNT,
            ),
        ).alias("reason"),
    )


def check_references(lines: DataFrame, districts: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the reference-check reasons to type-valid lines of :func:`normalize_feed`.

    ``bad_group`` when the derived group id is not exactly a stored group id,
    ``unknown_district`` when the merged district id is not a stored district. Lines
    that already carry a type reason keep it.
    """
    known_groups = groups.select(F.col("group_id").alias("_group"))
    known_districts = districts.select(F.col("district_id").alias("_district"))
    flagged = lines.join(known_groups, lines.group_id == known_groups._group, "left").join(
        known_districts, F.col("district_id") == F.col("_district"), "left"
    )
    reason = F.coalesce(
        F.col("reason"),
        first_reason(
            (F.col("_group").isNotNull(), REASON_BAD_GROUP),
            (F.col("_district").isNotNull(), REASON_UNKNOWN_DISTRICT),
        ),
    )
    return flagged.select(*[c for c in lines.columns if c != "reason"], reason.alias("reason"))


def choose_winners(valid: DataFrame, partitions: int | None = None) -> DataFrame:
    """The lowest valid line per object id (first line wins), with all its values.

    ``valid_lines`` counts the id's valid lines, so the ids with losing lines are known
    without a second pass. Picking them sorts each partition, so the lines are first dealt out
    into partitions of bounded size, however large the splits of the feed are. With
    ``partitions``, as :func:`partitions_by_id` gives it, they are dealt out by id and moved
    once. Without it the line number takes part, so an id with very many lines is spread as
    well, and what each partition picks is moved again.
    """
    lines = valid.drop("reason")
    dealt = lines.repartition(partitions, "object_id") if partitions else lines.repartition("object_id", "line_no")
    return first_per_key(dealt, ["object_id"], count_as="valid_lines")


def partitions_by_id(ids: DataFrame, lines_per_partition: int = LINES_PER_PARTITION) -> int | None:
    """Into how many partitions lines can be dealt out by ``object_id``, the only column of ``ids``.

    Each gets about ``lines_per_partition`` lines or fewer. None if one id alone has more.
    """
    lines = ids.count()
    if lines > lines_per_partition:
        # Holds every id that is frequent enough, and others.
        support = max(lines_per_partition / lines, 1e-4)
        found = ids.where("object_id is not null").freqItems(["object_id"], support).first()[0]
        counts = ids.where(F.col("object_id").isin(found)).groupBy("object_id").count()
        if not counts.where(F.col("count") > lines_per_partition).isEmpty():
            return None
    return max(ids.sparkSession.sparkContext.defaultParallelism, -(-lines // lines_per_partition))


def duplicate_losers(valid: DataFrame, winners: DataFrame) -> DataFrame:
    """Valid lines that lose their object id to a lower valid line.

    Only ids with more than one valid line are joined against, so the join's build
    side is the (usually tiny) set of repeated ids, not every report.
    """
    repeated = winners.where(F.col("valid_lines") > 1)
    won = repeated.select("object_id", F.col("line_no").alias("_winner_line"))
    return (
        valid.select("line_no", "object_id")
        .join(won, "object_id")
        .where(F.col("line_no") != F.col("_winner_line"))
        .select("line_no", "object_id", F.lit(REASON_DUPLICATE_ID).alias("reason"))
    )


def reject_reasons(lines: DataFrame, winners: DataFrame) -> DataFrame:
    """Every line not accepted, once, with its one reason, from a single pass over the lines.

    A line keeps its type or reference reason; a valid line of a repeated id that is
    not the id's winner is a ``duplicate_id``. The lines are joined (left outer) only
    against the repeated ids, so checked and duplicate rejects come out of one join
    instead of two reads of the feed; adaptive execution splits a skewed id.
    """
    repeated = winners.where(F.col("valid_lines") > 1)
    won = repeated.select("object_id", F.col("line_no").alias("_winner_line"))
    flagged = lines.select("line_no", "object_id", "reason").join(won, "object_id", "left")
    lost = F.col("_winner_line").isNotNull() & (F.col("line_no") != F.col("_winner_line"))
    reason = F.coalesce(F.col("reason"), F.when(lost, F.lit(REASON_DUPLICATE_ID)))
    return flagged.select("line_no", "object_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def report_facts(winners: DataFrame, *extra: str) -> DataFrame:
    """One fact row per accepted report, with ``extra`` columns; counts not above zero become 0."""
    return winners.select(
        F.col("object_id").alias("report_id"),
        "district_id",
        "group_id",
        "report_date",
        positive_or_zero("n_cases").alias("cases"),
        positive_or_zero("n_deaths").alias("deaths"),
        positive_or_zero("n_recovered").alias("recoveries"),
        *extra,
    )
