"""Gap-free daily series: calendar, key x day grid, gap filling, running and trailing sums.

A report series has one row per key and calendar day, days without reports included.
The calendar runs from the first to the last report date of all reports. Grids are
generated by ``explode(sequence(first, last))`` per key row, with the bounds fed in as
scalar subqueries, so no cross join is planned and the output is produced in place,
linear in its size. Running and trailing sums are window frames over the dense grid,
partitioned by the series key; the data windowed is already aggregated to one row per
key and day, so its size is bounded by keys x days, not by the number of reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def date_bounds(df: DataFrame, date_col: str = "report_date") -> DataFrame:
    """One row: first_date and last_date of ``date_col`` (both null when empty)."""
    return df.agg(F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"))


def bounds_scalar(bounds: DataFrame) -> Column:
    """The one-row bounds as a scalar subquery: a struct of first_date and last_date."""
    return bounds.select(F.struct("first_date", "last_date")).scalar()


def calendar_days(bounds: DataFrame) -> Column:
    """Array of every day from the bounds' first to last date, inclusive (null if unbounded)."""
    b = bounds_scalar(bounds)
    return F.sequence(b.getField("first_date"), b.getField("last_date"))


def calendar_spine(bounds: DataFrame) -> DataFrame:
    """One row per calendar day between the bounds; no rows when the bounds are null."""
    return bounds.select(F.explode(F.sequence("first_date", "last_date")).alias("date"))


def key_date_grid(keys: DataFrame, bounds: DataFrame, date_col: str = "date") -> DataFrame:
    """Every row of ``keys`` crossed with every calendar day, generated per key row."""
    return keys.select(*keys.columns, F.explode(calendar_days(bounds)).alias(date_col))


CUBE_MEASURES = ("cases", "deaths", "recoveries")


def daily_cube(facts: DataFrame, measures: Sequence[str] = CUBE_MEASURES) -> DataFrame:
    """Report facts summed per district, demographic group and report day.

    Columns: district_id, group_id, date and the measures as bigint. Only combinations
    that occur in the facts appear (a day whose reports all count zero still does).
    """
    return facts.groupBy("district_id", "group_id", F.col("report_date").alias("date")).agg(
        *[F.sum(m).cast("bigint").alias(m) for m in measures]
    )


def daily_sums(
    facts: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    date_col: str = "report_date",
) -> DataFrame:
    """Sum the measures per key and day over days that have facts (as bigint)."""
    return facts.groupBy(*keys, F.col(date_col).alias("date")).agg(
        *[F.sum(m).cast("bigint").alias(m) for m in measures]
    )


def gap_fill(grid: DataFrame, daily: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Attach daily sums to every grid row; 0 where nothing was reported."""
    joined = grid.join(daily, [*keys, "date"], "left")
    return joined.select(
        *grid.columns, *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures]
    )


def running_totals(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Replace each measure by its running total per key, ordered by date."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.select(
        *[c for c in df.columns if c not in measures],
        *[F.sum(m).over(window).cast("bigint").alias(m) for m in measures],
    )


def trailing_sums(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], days: int = 7, suffix: str = ""
) -> DataFrame:
    """Sum of each measure over the day and the ``days - 1`` days before it, per key.

    Uses a range frame on the day number, so it is right even where days are missing;
    at the start of the calendar the window is shorter.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(F.col("date")))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    return df.select(
        *df.columns,
        *[F.sum(m).over(window).cast("bigint").alias(f"{m}{suffix}") for m in measures],
    )


def date_band_pairs(spine: DataFrame, bounds: DataFrame, days: int = 7) -> DataFrame:
    """Pairs (date, window_day) with ``date - days < window_day <= date`` inside the calendar.

    Generated per day as a short sequence, instead of a self-join on an inequality, so
    the work is linear in the number of pairs.
    """
    first = bounds_scalar(bounds).getField("first_date")
    start = F.greatest(F.date_sub(F.col("date"), days - 1), first)
    return spine.select("date", F.explode(F.sequence(start, F.col("date"))).alias("window_day"))
