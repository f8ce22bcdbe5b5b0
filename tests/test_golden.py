"""Hand-worked expected results on the miniature inputs of ``fixture.py``."""

from __future__ import annotations

import datetime as dt

import pytest

from epiframe.operators import dimensions as dims
from epiframe.plans import publish, reports, shares
from epiframe.plans.context import CaseData
from fixture import raw_inputs

D = dt.date


@pytest.fixture(scope="module")
def data(spark):
    return CaseData(spark, raw_inputs(spark))


def test_dimensions(data):
    assert sorted(tuple(r) for r in data.states.collect()) == [
        ("HL", "Hauptland"), ("NL", "Nordland"), ("OL", "Ostland")
    ]
    districts = {r["district_id"]: r["district_name"] for r in data.districts.collect()}
    assert districts == {1001: "Fjordby", 1002: "Kielhafen", 11000: "Hauptstadt", 14999: "Leerdorf"}
    assert data.postal_areas.count() == 5
    assert data.district_postal.count() == 5
    population = data.population.collect()
    assert len(population) == 36
    assert sum(r["population"] for r in population) == 8658


def test_women_read_their_own_columns(data):
    pop = {(r["district_id"], r["group_id"]): r["population"] for r in data.population.collect()}
    assert pop[(1001, "w80_pl")] == 12
    assert pop[(1001, "m80_pl")] == 6


def test_ingest_accepts_and_rejects(data):
    facts = {r["report_id"]: r for r in data.facts.collect()}
    assert sorted(facts) == [1, 2, 3, 4, 5, 6, 10]
    assert facts[1]["district_id"] == 1001 and facts[1]["cases"] == 2
    assert facts[3]["district_id"] == 11000 and facts[4]["district_id"] == 11000
    assert facts[5]["recoveries"] == 0 and facts[6]["cases"] == 0
    rejects = {r["line_no"]: r["reason"] for r in data.feed.rejects.collect()}
    assert rejects == {8: "bad_group", 9: "bad_group", 10: "unknown_district", 12: "duplicate_id"}


def test_losing_duplicate_lends_nothing(data):
    # Line 12 repeats report 1 with 9 cases; the first line's 2 cases stay.
    assert [r["cases"] for r in data.facts.where("report_id = 1").collect()] == [2]


def _report(data, **kw):
    return reports.case_report(data.cube, data.districts, data.states, data.groups, data.population, **kw)


def test_national_cumulative(data):
    rows = _report(data).collect()
    assert [r["date"] for r in rows] == [D(2020, 3, d) for d in range(1, 10)]
    assert {r["total_population"] for r in rows} == {8658}
    got = {r["date"].day: (r["cases"], r["deaths"], r["recoveries"]) for r in rows}
    for day in (1, 2):
        assert got[day] == (3, 1, 1)
    for day in range(3, 8):
        assert got[day] == (10, 1, 5)
    for day in (8, 9):
        assert got[day] == (15, 1, 5)


def test_district_level_drops_district_without_population(data):
    rows = _report(data, level="district").collect()
    assert len(rows) == 27
    assert {r["district_id"] for r in rows} == {1001, 1002, 11000}


def test_state_filtered_single_day(data):
    rows = _report(
        data, level="state", older_than=14, younger_than=80, date_from="2020-03-08", date_to="2020-03-08"
    ).collect()
    got = {r["state_code"]: tuple(r)[3:] for r in rows}
    assert got == {"HL": (7, 0, 4, 7800, 4200), "NL": (7, 0, 1, 858, 462)}


def test_filter_matching_no_group_gives_no_rows(data):
    assert _report(data, older_than=79, younger_than=80).count() == 0


def test_bad_parameters_raise(data):
    with pytest.raises(ValueError):
        _report(data, level="county")
    with pytest.raises(ValueError):
        _report(data, sex="x")
    with pytest.raises(ValueError):
        _report(data, date_from="2020-02-30")


def _shares(data, mode):
    table = shares.case_shares(data.cube, data.groups, dims.population_share(data.population), mode=mode)
    return {(r["date"].day, r["group_id"]): r for r in table.collect()}, table.count()


@pytest.mark.parametrize(
    "mode,expected",
    [
        ("cumulative", {1: 2 / 3, 2: 2 / 3, 3: 5 / 16, 7: 5 / 16, 8: 10 / 21}),
        ("trailing", {1: 2 / 4, 2: 2 / 4, 3: 5 / 17, 7: 5 / 17, 8: 8 / 19}),
        ("daily", {1: 2 / 4, 2: 0 / 1, 3: 3 / 14, 7: 0 / 1, 8: 5 / 6}),
    ],
)
def test_case_shares(data, mode, expected):
    rows, n = _shares(data, mode)
    assert n == 108
    for day, share in expected.items():
        row = rows[(day, "m15_34")]
        assert row["case_share"] == pytest.approx(share)
        assert row["population_share"] == pytest.approx(333 / 8658)


def test_shares_are_ordered_by_group_then_date(data):
    table = shares.case_shares(data.cube, data.groups, dims.population_share(data.population), mode="daily")
    keys = [(r["group_id"], r["date"]) for r in table.collect()]
    assert keys == sorted(keys)


def test_series_by_group(data):
    table = shares.case_shares(data.cube, data.groups, dims.population_share(data.population), mode="daily")
    series = {r["group_id"]: r["series"] for r in shares.series_by_group(table).collect()}
    assert len(series) == 12
    assert all(len(s) == 9 for s in series.values())
    assert [p["date"] for p in series["m15_34"]] == [D(2020, 3, d) for d in range(1, 10)]
    assert series["m15_34"][0]["case_share"] == pytest.approx(0.5)


def test_hospital_load_per_beds(spark, data):
    # Made-up hospital lines: one district with zero beds, one listed twice, one not reported.
    lines = spark.createDataFrame(
        [(1, "01001", "1", "300"), (2, "01002", "2", "0"), (3, "11000", "40", "9000"),
         (4, "11000", "41", "9100"), (5, "14999", "-", "-")],
        "line_no bigint, district_code string, hospitals string, beds string",
    )
    rows, bad = publish.check_hospitals(publish.hospital_lines(lines), data.districts)
    assert sorted(tuple(r) for r in bad.collect()) == [(3, "duplicate_district"), (4, "duplicate_district")]
    load = reports.hospital_load(data.cube, data.districts, data.states, data.groups, data.population, rows)
    got = {(r["district_id"], r["date"]): r for r in load.collect()}
    assert len(got) == 3 * 9
    fjordby = got[(1001, D(2020, 3, 7))]
    assert (fjordby["cases_7d"], fjordby["hospitals"], fjordby["beds"]) == (3, 1, 300)
    assert fjordby["cases_per_beds"] == pytest.approx(1.0)
    assert got[(1001, D(2020, 3, 9))]["cases_per_beds"] == pytest.approx(5 * 100 / 300)
    zero_beds = got[(1002, D(2020, 3, 5))]
    assert (zero_beds["beds"], zero_beds["cases_per_beds"]) == (0, None)
    capital = got[(11000, D(2020, 3, 9))]
    assert (capital["cases_7d"], capital["beds"], capital["cases_per_beds"]) == (7, None, None)
    assert got[(11000, D(2020, 3, 2))]["cases_7d"] == 0
