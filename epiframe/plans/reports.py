"""The case report: gap-free daily or cumulative counts by nation, state or district.

Semantics, in the order that defines them:

1. The calendar runs from the first to the last report date of *all* reports,
   whatever the filters.
2. Per eligible district and calendar day, sum cases, deaths and recoveries of the
   reports in the selected demographic groups (0 where there are none).
3. When cumulative, take running totals from the first calendar day.
4. Eligible districts have a stored state and population rows; with a demographic
   filter they also need a population row in a selected group.
5. Only then keep the days within ``[date_from, date_to]`` and sum to the level.

Plan: the input is the accepted reports already summed per district, group and day
(a table bounded by the dimensions and the calendar, built once from the feed by a
map-side combined aggregate). It is joined to the eligible districts (a size-checked
broadcast) and rolled up to the level *before* gap filling and windowing. Running totals and roll-ups are both sums, so this equals
the district-level definition while windowing only level x day rows. Because later
days never change earlier running totals, the grid stops at ``date_to``; in daily mode
it also starts at ``date_from``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.operators.dimensions import SEXES, filter_demographics, target_population, total_population
from epiframe.operators.timeseries import bounds_scalar, date_bounds, gap_fill, running_totals, trailing_sums

MEASURES = ("cases", "deaths", "recoveries")
# Output keys of each level, in output and sort order.
LEVEL_KEYS = {
    "nation": (),
    "state": ("state_code", "state_name"),
    "district": ("state_code", "state_name", "district_id", "district_name"),
}
# Internal key that gives the national series one group of its own.
_NATION_KEY = "_nation"
# The non-null column identifying a series at each level; names ride along.
SERIES_ID = {"nation": _NATION_KEY, "state": "state_code", "district": "district_id"}


def _as_date(value, name: str) -> dt.date | None:
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    try:
        return dt.date.fromisoformat(str(value))
    except ValueError as exc:
        raise ValueError(f"{name} must be a date as YYYY-MM-DD, got {value!r}") from exc


def _as_int(value, name: str) -> int | None:
    if value is None or value == "":
        return None
    if isinstance(value, bool):
        raise ValueError(f"{name} must be an integer, got {value!r}")
    try:
        return int(value)
    except (TypeError, ValueError) as exc:
        raise ValueError(f"{name} must be an integer, got {value!r}") from exc


def eligible_districts(
    districts: DataFrame,
    states: DataFrame,
    population: DataFrame,
    selected_groups: DataFrame | None,
) -> DataFrame:
    """Districts with a stored state and population rows (and one in a selected group).

    Columns: district_id, district_name, state_code, state_name, total_population and,
    with a filter, target_population.
    """
    eligible = (
        districts.join(states, "state_code", "inner")
        .join(total_population(population), "district_id", "inner")
    )
    if selected_groups is not None:
        eligible = eligible.join(target_population(population, selected_groups), "district_id", "inner")
    return eligible


def case_series(
    cube: DataFrame,
    districts: DataFrame,
    states: DataFrame,
    groups: DataFrame,
    population: DataFrame,
    level: str = "nation",
    cumulative: bool = True,
    date_from=None,
    date_to=None,
    older_than=None,
    younger_than=None,
    sex: str | None = None,
) -> DataFrame:
    """Gap-free series of cases, deaths and recoveries at one level.

    Parameters are typed and checked: ``level`` is ``nation``, ``state`` or ``district``;
    dates are ``datetime.date`` or ``YYYY-MM-DD`` text; ages are integers; ``sex`` is
    ``m`` or ``w``. A blank value means no restriction.

    ``cube`` is :func:`epiframe.operators.timeseries.daily_cube` of the accepted
    reports: their counts per district, group and day.

    Columns: the level's keys, date, cases, deaths, recoveries, total_population and,
    with an age or sex filter, target_population. Rows are in no particular order.
    """
    if level not in LEVEL_KEYS:
        raise ValueError(f"level must be one of {sorted(LEVEL_KEYS)}, got {level!r}")
    if sex == "":
        sex = None
    if sex is not None and sex not in SEXES:
        raise ValueError(f"sex must be one of {list(SEXES)}, got {sex!r}")
    date_from, date_to = _as_date(date_from, "date_from"), _as_date(date_to, "date_to")
    older_than, younger_than = _as_int(older_than, "older_than"), _as_int(younger_than, "younger_than")
    filtered = older_than is not None or younger_than is not None or sex is not None

    selected = filter_demographics(groups, older_than, younger_than, sex) if filtered else None
    eligible = eligible_districts(districts, states, population, selected)

    keys = list(LEVEL_KEYS[level]) or [_NATION_KEY]
    series_id = SERIES_ID[level]
    if level == "nation":
        eligible = eligible.withColumn(_NATION_KEY, F.lit(0))

    # The calendar bounds come from all reports, whatever the filters.
    bounds = date_bounds(cube, "date")
    counted = cube if selected is None else cube.join(selected.select("group_id"), "group_id", "left_semi")
    at_level = counted.join(eligible.select("district_id", series_id), "district_id", "inner")
    daily = at_level.groupBy(series_id, "date").agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES])

    population_cols = [F.sum("total_population").cast("bigint").alias("total_population")]
    if filtered:
        population_cols.append(F.sum("target_population").cast("bigint").alias("target_population"))
    level_rows = eligible.groupBy(*keys).agg(*population_cols)

    calendar = bounds_scalar(bounds)
    first, last = calendar.getField("first_date"), calendar.getField("last_date")
    start = F.greatest(first, F.lit(date_from)) if (date_from and not cumulative) else first
    stop = F.least(last, F.lit(date_to)) if date_to else last
    # sequence() counts down when start > stop; such a range is empty here.
    days = F.when(start <= stop, F.sequence(start, stop))
    grid = level_rows.select(*level_rows.columns, F.explode(days).alias("date"))

    series = gap_fill(grid, daily, [series_id], MEASURES)
    if cumulative:
        series = running_totals(series, [series_id], MEASURES)
    if date_from is not None:
        series = series.where(F.col("date") >= F.lit(date_from))
    if date_to is not None:
        series = series.where(F.col("date") <= F.lit(date_to))

    out_keys = list(LEVEL_KEYS[level])
    population_names = ["total_population"] + (["target_population"] if filtered else [])
    return series.select(*out_keys, "date", *MEASURES, *population_names)


def case_report(
    cube: DataFrame,
    districts: DataFrame,
    states: DataFrame,
    groups: DataFrame,
    population: DataFrame,
    level: str = "nation",
    **options,
) -> DataFrame:
    """:func:`case_series` ordered by the level's keys, then date.

    Takes the same arguments as :func:`case_series`; jobs that window or join the
    series further use :func:`case_series` itself, so no sort is done for nothing.
    """
    series = case_series(cube, districts, states, groups, population, level=level, **options)
    return series.orderBy(*[F.col(k).asc_nulls_last() for k in LEVEL_KEYS[level]], F.col("date").asc())


def incidence(
    cube: DataFrame,
    districts: DataFrame,
    states: DataFrame,
    groups: DataFrame,
    population: DataFrame,
    days: int = 7,
    per: int = 100_000,
) -> DataFrame:
    """Trailing-window case incidence per eligible district and calendar day.

    ``cases_7d`` sums the district's daily cases over the day and the ``days - 1``
    days before it (fewer at the start of the calendar); ``incidence`` is that sum per
    ``per`` inhabitants of the district's total population, null where the population
    is zero or unknown. Rows are ordered by state, district and date.
    """
    daily = case_series(cube, districts, states, groups, population, level="district", cumulative=False)
    per_day = daily.select(*LEVEL_KEYS["district"], "date", "cases", "total_population")
    summed = trailing_sums(per_day, ["district_id"], ["cases"], days=days, suffix="_window")
    rate = F.try_divide(
        F.col("cases_window").cast("double") * F.lit(float(per)), F.col("total_population").cast("double")
    )
    out = summed.select(
        *LEVEL_KEYS["district"], "date", F.col("cases_window").alias("cases_7d"), "total_population",
        F.when(F.col("total_population") > 0, rate).alias("incidence"),
    )
    return out.orderBy(*[F.col(k).asc_nulls_last() for k in LEVEL_KEYS["district"]], "date")


def hospital_load(
    cube: DataFrame,
    districts: DataFrame,
    states: DataFrame,
    groups: DataFrame,
    population: DataFrame,
    hospitals: DataFrame,
    days: int = 7,
    per: int = 100,
) -> DataFrame:
    """Trailing-window cases per ``per`` hospital beds, per eligible district and day.

    ``hospitals`` holds one checked row per district (district_id, hospitals, beds).
    Every eligible district keeps its series; ``hospitals`` and ``beds`` are null where
    the district has no checked row, and ``cases_per_beds`` is null there or where the
    district reports no beds. Rows are ordered by state, district and date.
    """
    window = incidence(cube, districts, states, groups, population, days=days)
    joined = window.join(hospitals.select("district_id", "hospitals", "beds"), "district_id", "left")
    rate = F.try_divide(F.col("cases_7d").cast("double") * F.lit(float(per)), F.col("beds").cast("double"))
    out = joined.select(
        *LEVEL_KEYS["district"], "date", "cases_7d", "hospitals", "beds",
        F.when(F.col("beds") > 0, rate).alias("cases_per_beds"),
    )
    return out.orderBy(*[F.col(k).asc_nulls_last() for k in LEVEL_KEYS["district"]], "date")
