"""Surveillance indicators: against plain SQL on the samples, and on small hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest
from support import assert_same_rows, duck_for, rows_of_duck, rows_of_spark, sample

from epiframe import indicator_sql as S
from epiframe import queries as Q
from epiframe.plans import indicators

CASES = {
    "beds_per_100k": (Q.beds_per_100k, S.HOSPITAL_DENSITY_SQL),
    "weekly_incidence_by_age": (Q.weekly_incidence_by_age, S.WEEKLY_INCIDENCE_SQL),
    "age_standardised_rates": (Q.age_standardised_rates, S.STANDARDISED_RATES_SQL),
    "incidence_alert_periods": (Q.incidence_alert_periods, S.ALERT_PERIODS_SQL),
    "reporting_delay": (Q.reporting_delay, S.REPORTING_DELAYS_SQL),
    "added_table_keys": (Q.added_table_keys, S.ONSETS_WITHOUT_CAPITAL_SQL),
    "reproduction_number": (Q.reproduction_number, S.REPRODUCTION_SQL),
}


@pytest.mark.parametrize("sample_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, sample_name):
    job, sql = CASES[name]
    folder = sample(sample_name)
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(duck_for(folder), sql))


def _day(n: int) -> dt.date:
    return dt.date(2021, 1, 1) + dt.timedelta(n)


def _cube(spark, counts: dict[tuple[int, int], int]):
    rows = [(district, "m15_34", _day(n), cases, 0, 0) for (district, n), cases in counts.items()]
    return spark.createDataFrame(
        rows, "district_id int, group_id string, date date, cases bigint, deaths bigint, recoveries bigint"
    )


def _eligible(spark, *population):
    rows = [(i + 1, f"D{i + 1}", "NL", "Nordland", n) for i, n in enumerate(population)]
    return spark.createDataFrame(
        rows, "district_id int, district_name string, state_code string, state_name string, total_population bigint"
    )


def test_alert_periods_split_at_the_threshold(spark):
    # 50 cases in 100,000 are exactly the threshold; 51 are above it.
    cube = _cube(spark, {(1, 0): 51, (1, 10): 50, (1, 12): 1, (1, 40): 0, (2, 0): 9})
    found = indicators.alert_periods(cube, _eligible(spark, 100_000, 0)).collect()
    assert [tuple(r)[1:4] for r in sorted(found)] == [(_day(0), _day(6), 7), (_day(12), _day(16), 5)]
    assert {(r.peak_date, r.peak_incidence, r.cases) for r in found} == {(_day(0), 51.0, 51), (_day(12), 51.0, 1)}


def test_delay_percentiles_are_delays_that_occur(spark):
    delays = [0, 1, 1, 2, 9, -1, None]
    rows = [(1, _day(20), None if d is None else _day(20 - d)) for d in delays]
    reports = spark.createDataFrame(rows, "district_id int, report_date date, onset_date date")
    assert [tuple(r) for r in indicators.reporting_delays(reports).collect()] == [(1, _day(0), 7, 5, 1, 9)]


def test_a_forecast_reads_only_earlier_weeks(spark):
    counts = {(d, 7 * w): 3 * w + d for w in range(12) for d in (1, 2)} | {(1, 83): 0}
    changed = {k: n * (50 if k[1] >= 70 else 1) for k, n in counts.items()}
    eligible = _eligible(spark, 10, None)
    before, after = (
        {(r.district_id, r.week_end): r.forecast for r in indicators.forecast(_cube(spark, c), eligible).collect()}
        for c in (counts, changed)
    )
    assert len(before) == 2 * 5 and min(before.values()) > 0
    unchanged = {k for k in before if before[k] == after[k]}
    assert unchanged == {k for k in before if k[1] <= _day(76)}


def test_forecasts_beat_repeating_the_last_week(spark):
    rows = {(r.district_id, r.week_end): r for r in Q.case_forecast(spark, sample("sf0.001")).collect()}
    ours = naive = 0.0
    for (district, week), row in rows.items():
        last = rows.get((district, week - dt.timedelta(7)))
        if last and row.cases is not None:
            ours += (row.forecast - row.cases) ** 2
            naive += (last.cases - row.cases) ** 2
    assert ours <= 0.9 * naive
