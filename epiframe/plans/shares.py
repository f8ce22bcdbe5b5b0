"""Case shares: each demographic group's share of cases beside its share of population.

Three periods are supported: cumulative (all reports up to the day), a trailing window
(the day and the days before it, seven by default) and daily. Shares use cases only and
cover the whole country: every accepted report counts, whatever its district. With g the
group's cases in the period and t all cases, ``case_share = g / (t + offset)``; the
offset defaults to 0 for cumulative shares (null when t = 0) and 1 otherwise.

Plan: the input is the accepted reports' counts per district, group and day; everything
after it is bounded by groups x calendar days. The day total is a window sum over the groups of a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions import share_ratio
from epiframe.operators.timeseries import date_bounds, gap_fill, key_date_grid, running_totals, trailing_sums

MODES = ("cumulative", "trailing", "daily")
DEFAULT_OFFSET = {"cumulative": 0, "trailing": 1, "daily": 1}


def daily_group_counts(cube: DataFrame, groups: DataFrame) -> DataFrame:
    """Cases per group and calendar day (0 if none), with the day's total over all groups.

    ``cube`` holds the accepted reports' counts per district, group and day.
    Columns: date, group_id, group_cases, total_cases.
    """
    per_day = cube.groupBy("group_id", "date").agg(
        F.sum("cases").cast("bigint").alias("group_cases")
    )
    bounds = date_bounds(per_day, "date")
    grid = key_date_grid(groups.select("group_id"), bounds)
    filled = gap_fill(grid, per_day, ["group_id"], ["group_cases"])
    day_total = F.sum("group_cases").over(Window.partitionBy("date")).cast("bigint")
    return filled.select("date", "group_id", "group_cases", day_total.alias("total_cases"))


def cumulative_group_counts(counts: DataFrame) -> DataFrame:
    """Running cases per group over the calendar, with the running total of all groups.

    Columns: date, group_id, cases, total_cases.
    """
    running = running_totals(counts.drop("total_cases"), ["group_id"], ["group_cases"])
    day_total = F.sum("group_cases").over(Window.partitionBy("date")).cast("bigint")
    return running.select(
        "date", "group_id", F.col("group_cases").alias("cases"), day_total.alias("total_cases")
    )


def trailing_group_counts(counts: DataFrame, days: int = 7) -> DataFrame:
    """Cases of the day and the ``days - 1`` days before it, per group and in total.

    Columns: date, group_id, group_cases_7d, total_cases_7d (named for the default).
    """
    summed = trailing_sums(counts, ["group_id"], ["group_cases"], days=days, suffix="_window")
    day_total = F.sum("group_cases_window").over(Window.partitionBy("date")).cast("bigint")
    return summed.select(
        "date",
        "group_id",
        F.col("group_cases_window").alias("group_cases_7d"),
        day_total.alias("total_cases_7d"),
    )


def case_shares(
    cube: DataFrame,
    groups: DataFrame,
    population_shares: DataFrame,
    mode: str = "daily",
    days: int = 7,
    offset: int | None = None,
    ordered: bool = True,
) -> DataFrame:
    """Per calendar day and group with population rows: case_share and population_share.

    Rows are ordered by group_id, then date; with ``ordered=False`` they are left
    unsorted, for callers that group or join the shares further.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {list(MODES)}, got {mode!r}")
    if offset is None:
        offset = DEFAULT_OFFSET[mode]
    counts = daily_group_counts(cube, groups)
    if mode == "cumulative":
        period = cumulative_group_counts(counts).select(
            "date", "group_id", F.col("cases").alias("g"), F.col("total_cases").alias("t")
        )
    elif mode == "trailing":
        period = trailing_group_counts(counts, days).select(
            "date", "group_id", F.col("group_cases_7d").alias("g"), F.col("total_cases_7d").alias("t")
        )
    else:
        period = counts.select("date", "group_id", F.col("group_cases").alias("g"), F.col("total_cases").alias("t"))
    shares = period.join(population_shares, "group_id", "inner").select(
        "date",
        "group_id",
        share_ratio("g", "t", offset).alias("case_share"),
        "population_share",
    )
    return shares.orderBy("group_id", "date") if ordered else shares


def series_by_group(shares: DataFrame) -> DataFrame:
    """One date-ordered series of (date, case_share) per group, with its population share.

    Each series is sorted by ``sort_array``, so ``shares`` may come in any order. A
    series has one element per calendar day, so its length is bounded by the calendar,
    not by the number of reports.
    """
    return shares.groupBy("group_id").agg(
        F.max("population_share").alias("population_share"),
        F.sort_array(F.collect_list(F.struct("date", "case_share"))).alias("series"),
    )


def case_fatality(cube: DataFrame, groups: DataFrame) -> DataFrame:
    """Cumulative deaths per reported case for each demographic group and calendar day.

    ``cases`` and ``deaths`` are running totals over all accepted reports of the group
    up to the day; ``fatality`` is deaths / cases as a double, null while the group has
    no cases. Rows are ordered by group_id, then date.
    """
    measures = ["cases", "deaths"]
    per_day = cube.groupBy("group_id", "date").agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
    grid = key_date_grid(groups.select("group_id"), date_bounds(cube, "date"))
    running = running_totals(gap_fill(grid, per_day, ["group_id"], measures), ["group_id"], measures)
    return running.select(
        "date", "group_id", "cases", "deaths", share_ratio("deaths", "cases", 0).alias("fatality")
    ).orderBy("group_id", "date")
