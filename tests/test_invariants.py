"""Laws that hold between the jobs, checked on a sample and on the odd-rows sample."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from support import sample
from epiframe.operators import dimensions as dims
from epiframe.operators import timeseries as ts
from epiframe.plans import reports, shares
from epiframe.plans.context import CaseData


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(spark, request):
    return CaseData.from_folder(spark, sample(request.param))


def _report(data, **kw):
    return reports.case_report(data.cube, data.districts, data.states, data.groups, data.population, **kw)


def test_accepted_plus_rejected_is_the_feed(data):
    accepted, rejected = data.facts.count(), data.feed.rejects.count()
    assert accepted + rejected == data.inputs.case_feed.count()
    both = data.feed.winners.select("line_no").intersect(data.feed.rejects.select("line_no"))
    assert both.count() == 0


def test_report_ids_are_unique(data):
    assert data.facts.select("report_id").distinct().count() == data.facts.count()


def test_levels_add_up(data):
    nation = {r["date"]: tuple(r)[1:4] for r in _report(data, cumulative=False).collect()}
    states = _report(data, level="state", cumulative=False).groupBy("date").agg(
        *[F.sum(m).alias(m) for m in reports.MEASURES]
    )
    districts = _report(data, level="district", cumulative=False).groupBy("date").agg(
        *[F.sum(m).alias(m) for m in reports.MEASURES]
    )
    assert {r["date"]: tuple(r)[1:] for r in states.collect()} == nation
    assert {r["date"]: tuple(r)[1:] for r in districts.collect()} == nation


def test_cumulative_is_running_daily(data):
    daily = _report(data, level="state", cumulative=False).collect()
    cumulative = {(r["state_code"], r["date"]): r["cases"] for r in _report(data, level="state").collect()}
    running = {}
    for r in daily:
        running[r["state_code"]] = running.get(r["state_code"], 0) + r["cases"]
        assert cumulative[(r["state_code"], r["date"])] == running[r["state_code"]]


def test_sexes_add_up(data):
    both = {r["date"]: r["cases"] for r in _report(data, cumulative=False).collect()}
    men = {r["date"]: r["cases"] for r in _report(data, cumulative=False, sex="m").collect()}
    women = {r["date"]: r["cases"] for r in _report(data, cumulative=False, sex="w").collect()}
    eligible_all = {r["date"]: r["cases"] for r in _report(data, cumulative=False, older_than=-1).collect()}
    assert set(men) == set(women) == set(both)
    assert all(men[d] + women[d] == eligible_all[d] for d in both)


def test_share_sums(data):
    pshare = dims.population_share(data.population)
    assert sum(r["population_share"] for r in pshare.collect()) == pytest.approx(1.0)
    counts = shares.daily_group_counts(data.cube, data.groups)
    totals = {r["date"]: r["total_cases"] for r in counts.collect()}
    for mode in ("daily", "trailing"):
        table = shares.case_shares(data.cube, data.groups, pshare, mode=mode)
        per_day = {r["date"]: r["s"] for r in table.groupBy("date").agg(F.sum("case_share").alias("s")).collect()}
        if mode == "daily":
            for day, s in per_day.items():
                assert s <= 1.0
                assert s == pytest.approx(totals[day] / (totals[day] + 1), rel=1e-9) or data.population.select(
                    "group_id"
                ).distinct().count() < 12


def test_calendar_has_no_gaps(data):
    bounds = ts.date_bounds(data.cube, "date").first()
    days = ts.calendar_spine(ts.date_bounds(data.cube, "date")).count()
    assert days == (bounds["last_date"] - bounds["first_date"]).days + 1


def test_trailing_pairs_count(data):
    bounds = ts.date_bounds(data.cube, "date")
    n = ts.calendar_spine(bounds).count()
    assert ts.date_band_pairs(ts.calendar_spine(bounds), bounds).count() == 7 * n - 21
