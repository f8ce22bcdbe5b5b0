"""Watch lists, deaths after alerts, outbreaks and postal look-ups, recounted row by row."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from support import sample

from epiframe import queries
from epiframe.plans import indicators
from epiframe.plans.context import CaseData

DAY = dt.timedelta(1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(spark, request):
    data = CaseData.from_folder(spark, sample(request.param))
    data.folder = sample(request.param)
    data.rows = data.facts.collect()
    data.people = {r.district_id: r for r in data.eligible.collect()}
    data.days = sorted(r.report_date for r in data.rows)
    data.per_day = defaultdict(int)
    for r in data.rows:
        data.per_day[r.district_id, r.report_date] += r.cases
    return data


def week(data, district, day):
    return sum(data.per_day.get((district, day - i * DAY), 0) for i in range(7))


def test_steepest_rises(data):
    first, last = data.days[0], data.days[-1]
    expected = []
    for n in range(13, (last - first).days + 1):
        day, rises = first + n * DAY, []
        for district, row in data.people.items():
            if row.total_population:
                now, before = week(data, district, day), week(data, district, day - 7 * DAY)
                rises.append((-(now - before) * 1e5 / row.total_population, district, row.district_name, now, before))
        ranked = sorted(r for r in rises if r[0] < 0)[:10]
        expected += [(day, i, r[1], r[2], r[3], r[4], pytest.approx(-r[0])) for i, r in enumerate(ranked, 1)]
    found = sorted(tuple(r) for r in indicators.steepest_rises(data.cube, data.eligible).collect())
    assert found == expected


def test_deaths_by_weeks_since_the_last_alert(data):
    periods = defaultdict(list)
    for p in indicators.alert_periods(data.cube, data.eligible).collect():
        periods[p.district_id].append((p.start_date, p.end_date))
    expected = defaultdict(lambda: [0, 0, 0])
    for r in data.rows:
        if r.district_id in data.people:
            ends = [end for start, end in periods[r.district_id] if start <= r.report_date]
            weeks = max(0, -(-(r.report_date - max(ends)).days // 7)) if ends else -1
            for group in (r.group_id, "ALL"):
                for i, n in enumerate((1, r.cases, r.deaths)):
                    expected[group, weeks][i] += n
    found = indicators.since_alert(data.facts, data.eligible).collect()
    assert {(r.group_id, r.weeks_since_alert): [r.reports, r.cases, r.deaths] for r in found} == expected
    assert all(r.deaths_per_case == (r.deaths / r.cases if r.cases else None) for r in found)


def test_outbreaks(data):
    dates = defaultdict(list)
    for r in data.rows:
        if r.cases > 0 and r.group_id in ("m80_pl", "w80_pl"):
            dates[r.district_id].append((r.report_date, r.cases, r.deaths))
    expected = set()
    for district, rows in dates.items():
        rows.sort()
        cuts = [i for i in range(len(rows)) if not i or rows[i][0] - rows[i - 1][0] > 14 * DAY]
        for a, b in zip(cuts, [*cuts[1:], len(rows)]):
            part = rows[a:b]
            over = data.days[-1] - part[-1][0] > 14 * DAY
            expected.add((district, part[0][0], part[-1][0], b - a, sum(r[1] for r in part), sum(r[2] for r in part), over))
    found = [tuple(r) for r in indicators.outbreaks(data.facts, data.groups).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_incidence_by_postal_code(spark, data):
    states = {r.state_code: r.state_name for r in data.states.collect()}
    for day in ("2020-12-15", "2021-02-01"):
        expected = set()
        for r in data.district_postal.collect():
            if row := data.people.get(r.district_id):
                cases, people = week(data, r.district_id, dt.date.fromisoformat(day)), row.total_population
                rate = cases * 1e5 / people if people else None
                expected.add((r.postal_code, r.district_id, row.district_name, states[row.state_code], cases, people, rate))
        found = queries.incidence_by_postal_code(spark, data.folder, day).collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    with pytest.raises(ValueError, match="isoformat"):
        queries.incidence_by_postal_code(spark, data.folder, "1 OR 1=1")
