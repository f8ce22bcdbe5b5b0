"""Plan shape: no Python in the hot path, map-side combining, broadcast dimensions."""

from __future__ import annotations

import pytest

from support import sample
from epiframe.plans import reports
from epiframe.plans.context import CaseData


@pytest.fixture(scope="module")
def data(spark):
    return CaseData.from_folder(spark, sample("sf0.001"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_dedupe_combines_map_side_and_broadcasts_dimensions(data):
    plan = _plan(data.facts)
    assert "partial_min" in plan
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_report_windows_only_aggregated_rows(data):
    report = reports.case_report(
        data.cube, data.districts, data.states, data.groups, data.population, level="district"
    )
    plan = _plan(report)
    assert "PythonUDF" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # The report reads the stored daily cube, never the raw feed.
    assert "case_feed" not in plan


def test_feed_scan_reads_only_used_columns(data):
    plan = data.facts._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "case_feed.parquet" in line and "FileScan parquet [" in line]
    assert scans
    for line in scans:
        columns = {c.split("#")[0] for c in line.split("FileScan parquet [", 1)[1].split("]", 1)[0].split(",")}
        assert columns == {
            "object_id", "district_code", "sex", "age_group", "report_date",
            "n_cases", "n_deaths", "n_recovered", "line_no",
        }


def test_indicators_sort_once_after_windowing(data):
    indicator = reports.incidence(data.cube, data.districts, data.states, data.groups, data.population)
    plan = _plan(indicator)
    # Only the final ordering shuffles by range; the window reads the unordered series.
    assert plan.count("rangepartitioning") == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
