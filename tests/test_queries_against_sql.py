"""Every named job equals its plain-SQL statement, run by DuckDB on the same tables.

Both sides read the raw sample tables; the SQL follows the definitions literally
(per-district report before the roll-up, shares by range joins), so agreement also
checks the rewrites in the Spark plans.
"""

from __future__ import annotations

import pytest

from support import assert_same_rows, duck_for, rows_of_duck, rows_of_spark, sample
from epiframe import queries as Q
from epiframe import query_sql as S

CASES = {
    "validate_types": (Q.validate_types, S.TYPE_REJECTS_SQL),
    "validate_foreign_keys": (Q.validate_foreign_keys, S.REFERENCE_REJECTS_SQL),
    "dedupe_primary_key": (Q.dedupe_primary_key, S.WINNING_LINES_SQL),
    "load_with_rejects": (Q.load_with_rejects, S.REJECTED_LINES_SQL),
    "feed_quarantine_summary": (Q.feed_quarantine_summary, S.REJECT_SUMMARY_SQL),
    "control_totals": (Q.control_totals, S.CONTROL_TOTALS_SQL),
    "derive_group_id": (Q.derive_group_id, S.FEED_GROUP_IDS_SQL),
    "parse_report_date": (Q.parse_report_date, S.FEED_DATES_SQL),
    "merge_district_range": (Q.merge_district_range, S.FEED_DISTRICTS_SQL),
    "distinct_rows": (Q.distinct_rows, S.DISTINCT_FEED_LINES_SQL),
    "split_positive_measures": (Q.split_positive_measures, S.POSITIVE_MEASURES_SQL),
    "join_measures": (Q.join_measures, S.WIDE_MEASURES_SQL),
    "null_to_zero": (Q.null_to_zero, S.ACCEPTED_REPORTS_SQL),
    "natural_join_cases": (Q.natural_join_cases, S.REPORTS_WITH_CASES_SQL),
    "filter_date_range": (Q.filter_date_range, S.REPORTS_IN_FIRST_APRIL_WEEK_SQL),
    "casts_and_date_math": (Q.casts_and_date_math, S.REPORT_TIMESTAMPS_SQL),
    "dim_states": (Q.dim_states, S.STATES_SQL),
    "dim_districts": (Q.dim_districts, S.DISTRICTS_SQL),
    "dim_postal_areas": (Q.dim_postal_areas, S.POSTAL_AREAS_SQL),
    "bridge_district_postal": (Q.bridge_district_postal, S.DISTRICT_POSTAL_SQL),
    "dim_demographic_groups": (Q.dim_demographic_groups, S.GROUPS_SQL),
    "unpivot_population": (Q.unpivot_population, S.POPULATION_CELLS_SQL),
    "load_population": (Q.load_population, S.POPULATION_SQL),
    "dimension_rejects": (Q.dimension_rejects, S.DIMENSION_REJECTS_SQL),
    "total_population": (Q.total_population, S.TOTAL_POPULATION_SQL),
    "filter_demographics": (Q.filter_demographics, S.SELECTED_GROUPS_15_79_SQL),
    "target_population": (Q.target_population, S.TARGET_POPULATION_15_79_SQL),
    "join_population": (Q.join_population, S.ELIGIBLE_DISTRICTS_15_79_SQL),
    "population_share": (Q.population_share, S.POPULATION_SHARE_SQL),
    "join_demographics": (Q.join_demographics, S.REPORTS_OF_15_79_SQL),
    "join_geography": (Q.join_geography, S.REPORTS_WITH_GEOGRAPHY_SQL),
    "date_bounds": (Q.date_bounds, S.DATE_BOUNDS_SQL),
    "calendar_spine": (Q.calendar_spine, S.CALENDAR_SQL),
    "key_date_grid": (Q.key_date_grid, S.DISTRICT_DAY_GRID_SQL),
    "daily_district_counts": (Q.daily_district_counts, S.DISTRICT_DAY_SUMS_SQL),
    "gap_fill": (Q.gap_fill, S.GAP_FILLED_DISTRICT_DAYS_SQL),
    "cumulative_by_district": (Q.cumulative_by_district, S.CUMULATIVE_DISTRICT_DAYS_SQL),
    "case_report": (Q.case_report, S.CASE_REPORT_NATION_CUMULATIVE_SQL),
    "case_report_state_week": (Q.case_report_state_week, S.CASE_REPORT_STATE_WEEK_SQL),
    "case_report_district_daily": (Q.case_report_district_daily, S.CASE_REPORT_DISTRICT_DAILY_SQL),
    "case_report_district_cumulative": (Q.case_report_district_cumulative, S.CASE_REPORT_DISTRICT_CUMULATIVE_SQL),
    "case_report_state_daily_women": (Q.case_report_state_daily_women, S.CASE_REPORT_STATE_DAILY_WOMEN_SQL),
    "case_report_nation_elderly": (Q.case_report_nation_elderly, S.CASE_REPORT_NATION_ELDERLY_SQL),
    "rollup_by_level": (Q.rollup_by_level, S.CASE_REPORT_STATE_DAILY_SQL),
    "daily_group_counts": (Q.daily_group_counts, S.DAILY_GROUP_COUNTS_SQL),
    "cumulative_by_group": (Q.cumulative_by_group, S.CUMULATIVE_GROUP_CASES_SQL),
    "cumulative_total": (Q.cumulative_total, S.CUMULATIVE_TOTAL_CASES_SQL),
    "trailing_7d_sum": (Q.trailing_7d_sum, S.TRAILING_7D_CASES_SQL),
    "date_band_join": (Q.date_band_join, S.SEVEN_DAY_PAIRS_SQL),
    "join_share_inputs": (Q.join_share_inputs, S.SHARE_INPUTS_SQL),
    "case_share_cumulative": (Q.case_share_cumulative, S.CASE_SHARE_CUMULATIVE_SQL),
    "case_share_7d": (Q.case_share_7d, S.CASE_SHARE_7D_SQL),
    "case_share_daily": (Q.case_share_daily, S.CASE_SHARE_DAILY_SQL),
    "ordered_results": (Q.ordered_results, S.CASE_SHARE_DAILY_SQL),
    "share_ratio": (Q.share_ratio, S.OLDEST_WOMEN_SHARE_SQL),
    "incidence_7d": (Q.incidence_7d, S.SEVEN_DAY_INCIDENCE_SQL),
    "case_fatality_by_group": (Q.case_fatality_by_group, S.CASE_FATALITY_BY_GROUP_SQL),
    "hospital_load_7d": (Q.hospital_load_7d, S.HOSPITAL_LOAD_7D_SQL),
    "drop_sentinel_rows": (Q.drop_sentinel_rows, S.HOSPITALS_KEPT_LINES_SQL),
    "rename_id_column": (Q.rename_id_column, S.RENAMED_FEED_SQL),
    "project_columns": (Q.project_columns, S.PROJECTED_FEED_SQL),
}

# Jobs whose row order is part of the result.
ORDERED = {
    "case_report", "case_report_state_week", "case_report_district_daily",
    "case_report_district_cumulative", "case_report_state_daily_women",
    "case_report_nation_elderly", "case_share_cumulative", "case_share_7d",
    "case_share_daily", "ordered_results", "incidence_7d", "case_fatality_by_group",
    "hospital_load_7d",
}

SAMPLES = ("sf0.001", "odd")
_duck = {}


def _con(name):
    if name not in _duck:
        _duck[name] = duck_for(sample(name))
    return _duck[name]


@pytest.mark.parametrize("sample_name", SAMPLES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, sample_name):
    job, sql = CASES[name]
    actual = rows_of_spark(job(spark, sample(sample_name)))
    expected = rows_of_duck(_con(sample_name), sql)
    assert_same_rows(actual, expected, ordered=name in ORDERED)
