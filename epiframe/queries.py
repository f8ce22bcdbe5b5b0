"""Named jobs over a folder of raw inputs: one function per job, each ``(spark, folder)``.

Every function reads the raw inputs in ``folder`` (see :mod:`epiframe.sources.inputs`)
and returns a DataFrame; the data work runs on Spark when the result is consumed. Jobs
that publish tables write them under the session's shared checkpoint folder
(``spark.checkpoint.dir``), in a fresh store per call.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.functions import (
    CAPITAL_BOROUGH_RANGE,
    CAPITAL_DISTRICT,
    derive_group_id as group_id_of,
    int_text,
    merge_district_range as merged_district,
    parse_report_date as report_date_of,
    share_ratio as ratio,
)
from epiframe.operators import dimensions as dims
from epiframe.operators import measures
from epiframe.operators import timeseries as ts
from epiframe.operators.validation import normalize_feed, project_feed_columns, rename_id_column as renamed_feed
from epiframe.plans import indicators, publish, reports, shares
from epiframe.plans.context import CaseData
from epiframe.plans.ingest import FeedLoad
from epiframe.sources.csv import write_csv
from epiframe.sources.inputs import RawInputs
from epiframe.sources.months import read_months, write_by_month
from epiframe.sources.store import TableSpec, TableStore, ensure_shared_folder

MEASURES = reports.MEASURES


def _data(spark: SparkSession, folder: str) -> CaseData:
    return CaseData.from_folder(spark, folder)


# ------------------------------------------------------------------ feed line views


def rename_id_column(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed line with its first column named report_id, whatever its header."""
    return renamed_feed(_data(spark, folder).inputs.case_feed)


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The feed columns the jobs use, by name and in a fixed order."""
    return project_feed_columns(_data(spark, folder).inputs.case_feed)


def derive_group_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed line's demographic group id from its sex and age label."""
    feed = _data(spark, folder).inputs.case_feed
    return feed.select("line_no", "object_id", group_id_of("sex", "age_group").alias("group_id"))


def parse_report_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed line's report date, parsed from the first ten characters."""
    feed = _data(spark, folder).inputs.case_feed
    return feed.select("line_no", "object_id", report_date_of("report_date").alias("report_date_parsed"))


def merge_district_range(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed line's district as an integer, capital boroughs merged into the capital."""
    feed = _data(spark, folder).inputs.case_feed
    return feed.select("line_no", "object_id", merged_district(int_text("district_code")).alias("district_id"))


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines with repeated content (line position ignored) collapsed to one."""
    feed = _data(spark, folder).inputs.case_feed
    return feed.drop("line_no").distinct()


# ------------------------------------------------------------------ validation and ingest


def validate_types(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines whose date, district code or counts do not fit their types."""
    return FeedLoad(normalize_feed(_data(spark, folder).inputs.case_feed)).type_rejects()


def validate_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Type-valid feed lines whose group or district is unknown."""
    return _data(spark, folder).feed.reference_rejects()


def dedupe_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """The winning line per report id: the lowest line passing every other check."""
    return _data(spark, folder).feed.winners.select("object_id", "line_no")


def load_with_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the accepted facts and, in the same run, the quarantine; the quarantine."""
    return _store(spark, folder, with_facts=True).table("feed_rejects")


def feed_quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per reason."""
    rejects = _data(spark, folder).feed.rejects
    return rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One-row reconciliation of a feed load."""
    data = _data(spark, folder)
    winners = data.feed.winners
    low, high = CAPITAL_BOROUGH_RANGE
    accepted = winners.agg(
        F.count(F.lit(1)).alias("accepted"),
        F.sum(F.greatest("n_cases", F.lit(0))).cast("bigint").alias("cases"),
        F.sum(F.greatest("n_deaths", F.lit(0))).cast("bigint").alias("deaths"),
        F.sum(F.greatest("n_recovered", F.lit(0))).cast("bigint").alias("recoveries"),
        F.count_if(F.col("district_code").between(low + 1, high)).cast("bigint").alias("recoded"),
        F.count_distinct("report_date").alias("report_days"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
    )
    feed_lines = data.inputs.case_feed.select(F.count(F.lit(1))).scalar()
    return accepted.select(
        feed_lines.alias("feed_lines"),
        "accepted", "cases", "deaths", "recoveries", "recoded", "report_days", "first_date", "last_date",
    )


def split_positive_measures(spark: SparkSession, folder: str) -> DataFrame:
    """One record per accepted report and measure whose count is above zero."""
    return measures.split_measures(_data(spark, folder).facts)


def join_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted reports, one wide row each, with absent measures left null.

    The reports and their measure records are held apart (as a normalised store keeps
    them) and put back together by report id.
    """
    facts = _data(spark, folder).facts
    records = measures.split_measures(facts)
    per_measure = {m: records.where(F.col("measure") == m).select("report_id", "n") for m in MEASURES}
    return measures.widen_measures(facts.select("report_id", "district_id", "group_id", "report_date"), per_measure)


def null_to_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Wide report rows with missing measures counted as zero."""
    wide = join_measures(spark, folder)
    return wide.select(
        "report_id", "district_id", "group_id", "report_date",
        *[F.coalesce(F.col(m), F.lit(0)).cast("int").alias(m) for m in MEASURES],
    )


def natural_join_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted reports with a positive case count, with that count.

    Reports and case records share only the report id; on the wide facts, where a
    report carries its own count, joining them reduces to keeping counts above zero.
    """
    facts = _data(spark, folder).facts
    return facts.where(F.col("cases") > 0).select("report_id", "district_id", "group_id", "report_date", "cases")


def filter_date_range(spark: SparkSession, folder: str, date_from="2020-04-01", date_to="2020-04-07") -> DataFrame:
    """Accepted reports within an inclusive report-date range (either end optional).

    The reports are stored by month, and only the months of the range are read.
    """
    path = os.path.join(ensure_shared_folder(spark), f"months-{uuid.uuid4().hex[:12]}")
    write_by_month(_data(spark, folder).facts, path)
    limits = [dt.date.fromisoformat(str(day)) if day else None for day in (date_from, date_to)]
    return read_months(spark, path, *limits)


def casts_and_date_math(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted reports' day as a midnight timestamp and the day a week earlier."""
    facts = _data(spark, folder).facts
    return facts.select(
        "report_id",
        F.col("report_date").cast("timestamp_ntz").alias("report_ts"),
        F.date_sub("report_date", 7).alias("week_before"),
    )


# ------------------------------------------------------------------ dimensions


def dim_states(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct states from the postal file; the first valid line wins a code."""
    return _data(spark, folder).states


def dim_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct districts with state and name; the first valid line wins a district."""
    return _data(spark, folder).districts


def dim_postal_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct postal codes as integers."""
    return _data(spark, folder).postal_areas


def bridge_district_postal(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (district, postal code) pairs."""
    return _data(spark, folder).district_postal


def dim_demographic_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The demographic group definitions."""
    return _data(spark, folder).groups


def unpivot_population(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve (district, group, count) rows per wide population line."""
    return dims.unpivot_population(_data(spark, folder).inputs.population_wide)


def load_population(spark: SparkSession, folder: str) -> DataFrame:
    """Validated population: one count per stored district and group."""
    return _data(spark, folder).population


def dimension_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Reference-file lines whose value a dimension table did not take, with the reason."""
    data = _data(spark, folder)
    return dims.dimension_rejects(data.inputs.postal_codes, data.inputs.population_wide, data.states, data.districts)


def total_population(spark: SparkSession, folder: str) -> DataFrame:
    """Population per district over all groups."""
    return dims.total_population(_data(spark, folder).population)


def _selected_groups(data: CaseData, older_than=14, younger_than=80, sex=None) -> DataFrame:
    return dims.filter_demographics(data.groups, older_than, younger_than, sex)


def filter_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Groups older than 14 and younger than 80, both sexes."""
    return _selected_groups(_data(spark, folder))


def target_population(spark: SparkSession, folder: str) -> DataFrame:
    """Population per district in the groups older than 14 and younger than 80."""
    data = _data(spark, folder)
    return dims.target_population(data.population, _selected_groups(data))


def join_population(spark: SparkSession, folder: str) -> DataFrame:
    """Districts eligible for a report filtered to ages 15 to 79, with both populations."""
    data = _data(spark, folder)
    eligible = reports.eligible_districts(data.districts, data.states, data.population, _selected_groups(data))
    return eligible.select("district_id", "state_code", "total_population", "target_population")


def population_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's share of the total population."""
    return dims.population_share(_data(spark, folder).population)


# ------------------------------------------------------------------ joins on reports


def join_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted reports of the groups older than 14 and younger than 80."""
    data = _data(spark, folder)
    return data.facts.join(_selected_groups(data).select("group_id"), "group_id", "left_semi").select(
        "report_id", "district_id", "group_id", "report_date", *MEASURES
    )


def join_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted reports with district name and state code and name."""
    data = _data(spark, folder)
    geo = data.districts.join(data.states, "state_code", "inner")
    return data.facts.join(geo, "district_id", "inner").select(
        "report_id", "district_id", "district_name", "state_code", "state_name", "report_date", "cases"
    )


# ------------------------------------------------------------------ calendar and series


def _bounds(data: CaseData) -> DataFrame:
    return ts.date_bounds(data.cube, "date")


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last report date over all accepted reports."""
    return _bounds(_data(spark, folder))


def calendar_spine(spark: SparkSession, folder: str) -> DataFrame:
    """One row per day between the first and last report date."""
    return ts.calendar_spine(_bounds(_data(spark, folder)))


def key_date_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored district crossed with every calendar day."""
    data = _data(spark, folder)
    return ts.key_date_grid(data.districts.select("district_id"), _bounds(data))


def daily_district_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sums per district and day over days that have reports."""
    return ts.daily_sums(_data(spark, folder).cube, ["district_id"], MEASURES, date_col="date")


def gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sums for every stored district and calendar day, zeros where none."""
    data = _data(spark, folder)
    daily = ts.daily_sums(data.cube, ["district_id"], MEASURES, date_col="date")
    grid = ts.key_date_grid(data.districts.select("district_id"), _bounds(data))
    return ts.gap_fill(grid, daily, ["district_id"], MEASURES)


def cumulative_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals per district over the calendar."""
    return ts.running_totals(gap_fill(spark, folder), ["district_id"], MEASURES)


# ------------------------------------------------------------------ case reports


def _report(spark: SparkSession, folder: str, **params) -> DataFrame:
    data = _data(spark, folder)
    return reports.case_report(data.cube, data.districts, data.states, data.groups, data.population, **params)


def case_report(spark: SparkSession, folder: str) -> DataFrame:
    """National cumulative series, unfiltered, written as a text file; the file read back."""
    report = _report(spark, folder, level="nation", cumulative=True)
    return _exported(report, ["date"]).orderBy("date")


def case_report_state_week(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative per state for 2020-04-01 to 2020-04-07, ages 15 to 79."""
    return _report(
        spark, folder, level="state", cumulative=True,
        date_from="2020-04-01", date_to="2020-04-07", older_than=14, younger_than=80,
    )


def case_report_district_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily new counts per district for every calendar day, unfiltered."""
    return _report(spark, folder, level="district", cumulative=False)


def case_report_district_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative per district from 2021-01-01, counting everything before."""
    return _report(spark, folder, level="district", cumulative=True, date_from="2021-01-01")


def case_report_state_daily_women(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts among women per state over the last quarter of 2020."""
    return _report(
        spark, folder, level="state", cumulative=False, sex="w", date_from="2020-10-01", date_to="2020-12-31"
    )


def case_report_nation_elderly(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative national counts among people aged 60 and over."""
    return _report(spark, folder, level="nation", cumulative=True, older_than=59)


def rollup_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sums per state over the gap-filled district series."""
    return _report(spark, folder, level="state", cumulative=False)


# ------------------------------------------------------------------ case shares


def daily_group_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cases per group and calendar day with the day's total."""
    data = _data(spark, folder)
    return shares.daily_group_counts(data.cube, data.groups)


def cumulative_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Running cases per group over the calendar."""
    data = _data(spark, folder)
    counts = shares.daily_group_counts(data.cube, data.groups)
    return shares.cumulative_group_counts(counts).select("date", "group_id", "cases")


def cumulative_total(spark: SparkSession, folder: str) -> DataFrame:
    """Running cases of all groups over the calendar.

    One row per calendar day, so the unpartitioned running window holds at most as many
    rows as the calendar has days.
    """
    data = _data(spark, folder)
    counts = shares.daily_group_counts(data.cube, data.groups)
    per_day = counts.groupBy("date").agg(F.sum("group_cases").cast("bigint").alias("cases"))
    return ts.running_totals(per_day, [], ["cases"]).select("date", "cases")


def trailing_7d_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Cases of the day and six days before, per group and in total."""
    data = _data(spark, folder)
    return shares.trailing_group_counts(shares.daily_group_counts(data.cube, data.groups), 7)


def date_band_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each calendar day paired with each day of the seven-day window ending on it."""
    bounds = _bounds(_data(spark, folder))
    return ts.date_band_pairs(ts.calendar_spine(bounds), bounds, 7)


def join_share_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and group with population: daily cases, day total and population share."""
    data = _data(spark, folder)
    counts = shares.daily_group_counts(data.cube, data.groups)
    return counts.join(dims.population_share(data.population), "group_id", "inner").select(
        "date", "group_id", "group_cases", "total_cases", "population_share"
    )


def _shares(spark: SparkSession, folder: str, mode: str, ordered: bool = True) -> DataFrame:
    data = _data(spark, folder)
    return shares.case_shares(
        data.cube, data.groups, dims.population_share(data.population), mode=mode, ordered=ordered
    )


def case_share_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's share of all cases so far, per day."""
    return _shares(spark, folder, "cumulative")


def case_share_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's share of the last seven days' cases, per day."""
    return _shares(spark, folder, "trailing")


def case_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's share of the day's cases, per day."""
    return _shares(spark, folder, "daily")


def ordered_results(spark: SparkSession, folder: str) -> DataFrame:
    """Daily case shares in their defined order: group, then date."""
    return _shares(spark, folder, "daily")


def series_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """One date-ordered series of daily case shares per group, for plotting."""
    return shares.series_by_group(_shares(spark, folder, "daily", ordered=False))


def share_ratio(spark: SparkSession, folder: str, group_id: str = "w80_pl") -> DataFrame:
    """Daily share of one group with and without one added to the denominator."""
    data = _data(spark, folder)
    counts = shares.daily_group_counts(data.cube, data.groups).where(F.col("group_id") == group_id)
    return counts.select(
        "date",
        ratio("group_cases", "total_cases", 1).alias("share_plus_one"),
        ratio("group_cases", "total_cases", 0).alias("share_plain"),
    )


# ------------------------------------------------------------------ stored tables


def _store(spark: SparkSession, folder: str, with_facts: bool = False, with_hospitals: bool | str = False):
    """A fresh store holding the dimensions (and, if asked, facts and hospitals).

    ``with_hospitals="if valid"`` leaves the hospital table empty when its file is refused.
    """
    return _filled_store(spark, _data(spark, folder).inputs, with_facts, with_hospitals)


def _filled_store(
    spark: SparkSession, inputs: RawInputs, with_facts: bool = False, with_hospitals: bool | str = False
) -> TableStore:
    store = publish.open_store(TableStore.in_shared_folder(spark))
    publish.build_dimensions(store, inputs)
    if with_hospitals:
        try:
            publish.load_hospitals(store, _hospital_fields(inputs.hospital_beds))
        except publish.InvalidHospitalLinesError:
            if with_hospitals != "if valid":
                raise
    if with_facts:
        publish.ingest_reports(store, inputs.case_feed)
    return store


def _hospital_fields(hospital_beds: DataFrame) -> DataFrame:
    """Fields one, three and four of the hospital statistics, taken by position."""
    cols = hospital_beds.columns
    return hospital_beds.select(
        "line_no",
        F.col(cols[1]).alias("district_code"),
        F.col(cols[3]).alias("hospitals"),
        F.col(cols[4]).alias("beds"),
    )


def build_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six dimension tables, parents first; rows per written table."""

    store = publish.open_store(TableStore.in_shared_folder(spark))
    return publish.build_dimensions(store, _data(spark, folder).inputs)


def ingest_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the feed and publish one fact row per accepted report; the published facts."""
    return _store(spark, folder, with_facts=True).table("report_facts")


def build_dimensions_from_text(spark: SparkSession, text_folder: str) -> DataFrame:
    """Write the six dimension tables from delimited text files; rows per written table."""
    store = publish.open_store(TableStore.in_shared_folder(spark))
    return publish.build_dimensions(store, RawInputs.from_text(spark, text_folder))


def ingest_text_reports(spark: SparkSession, text_folder: str) -> DataFrame:
    """Publish the facts of a feed that arrives as a text file with a header, beside its reference files."""
    return _filled_store(spark, RawInputs.from_text(spark, text_folder), with_facts=True).table("report_facts")


def load_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the feed only if no line is rejected; otherwise fail, writing nothing.

    Every line is checked before anything is written; the error reports how many lines
    were rejected, and previously published facts stay readable.
    """

    store = _store(spark, folder)
    return publish.ingest_reports(store, _data(spark, folder).inputs.case_feed, strict=True)


def drop_sentinel_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Hospital statistics lines whose hospital count is not the not-reported sign."""

    return publish.hospital_lines(_hospital_fields(_data(spark, folder).inputs.hospital_beds))


def load_hospitals(spark: SparkSession, folder: str) -> DataFrame:
    """Hospitals and beds per district, loaded all or nothing."""
    return _store(spark, folder, with_hospitals=True).table("hospitals")


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Declare the stored tables with their keys, fill them, and describe each one.

    One row per declared table: name, typed columns, primary key, foreign keys with
    their delete rule, and the row count after the dimension build, hospital load and
    feed ingest.
    """

    store = _store(spark, folder, with_facts=True, with_hospitals="if valid")
    declared = store.create_tables(publish.TABLES)
    counts = [
        store.table(spec.name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(spec.name).alias("table_name"), "rows")
        for spec in publish.TABLES
    ]
    return declared.join(reduce(DataFrame.unionByName, counts), "table_name")


def sql_query(spark: SparkSession, folder: str) -> DataFrame:
    """A user's SQL over the stored tables and measure views: cases and deaths per state."""
    store = _store(spark, folder, with_facts=True)
    return store.sql(
        """
        SELECT s.state_code, s.state_name,
               COALESCE(SUM(c.n), 0) AS cases, COALESCE(SUM(d.n), 0) AS deaths
        FROM report_facts f
        JOIN districts k ON k.district_id = f.district_id
        JOIN states s ON s.state_code = k.state_code
        LEFT JOIN cases c ON c.report_id = f.report_id
        LEFT JOIN deaths d ON d.report_id = f.report_id
        GROUP BY s.state_code, s.state_name
        ORDER BY s.state_code
        """
    )


#: Seven-day incidence at every postal code on the day ``:day``, over the stored tables.
POSTAL_INCIDENCE = """
    SELECT b.postal_code, d.district_id, d.district_name, s.state_name,
           CAST(COALESCE(c.cases_7d, 0) AS BIGINT) AS cases_7d, p.population,
           try_divide(CAST(COALESCE(c.cases_7d, 0) AS DOUBLE) * 100000, CAST(p.population AS DOUBLE)) AS incidence
    FROM district_postal b
    JOIN districts d ON d.district_id = b.district_id
    JOIN states s ON s.state_code = d.state_code
    JOIN (SELECT district_id, SUM(population) AS population FROM population GROUP BY district_id) p
      ON p.district_id = d.district_id
    LEFT JOIN (
      SELECT district_id, SUM(cases) AS cases_7d FROM report_facts
      WHERE report_date BETWEEN date_sub(:day, 6) AND :day GROUP BY district_id
    ) c ON c.district_id = d.district_id
"""


def incidence_by_postal_code(spark: SparkSession, folder: str, day: str = "2020-12-15") -> DataFrame:
    """Seven-day incidence at every postal code on a chosen day, by SQL text with a typed parameter."""
    store = _store(spark, folder, with_facts=True)
    return store.sql(POSTAL_INCIDENCE, {"day": dt.date.fromisoformat(str(day))})


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the capital's district with everything depending on it; remaining facts."""

    store = _store(spark, folder, with_facts=True, with_hospitals="if valid")
    publish.delete_rows(store, "districts", F.col("district_id") == CAPITAL_DISTRICT)
    return store.table("report_facts")


def added_table_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Onset dates in a table added to the stored ones, after deleting the capital's district.

    The added table refers to the reports: dates of reports that are not stored are refused,
    and the district's reports take their dates with them.
    """
    store = _store(spark, folder, with_facts=True)
    feed = _data(spark, folder).inputs.case_feed.where("is_onset = '1'")
    dates = feed.select(F.col("object_id").alias("report_id"), report_date_of("ref_date").alias("onset_date"), "line_no")
    to_reports = {("report_id",): ("report_facts", ("report_id",), publish.CASCADE)}
    store.create_tables([TableSpec("onsets", dates.drop("line_no").schema, ("report_id",), to_reports)])
    publish.insert_rows(store, "onsets", dates.where("onset_date is not null"), order="line_no")
    publish.delete_rows(store, "districts", F.col("district_id") == CAPITAL_DISTRICT)
    return store.table("onsets")


def delete_state_blocked(spark: SparkSession, folder: str) -> DataFrame:
    """Try to delete the capital's state, which districts refer to; the states afterwards.

    The delete is refused before any table changes, so the stored states are unchanged.
    """

    store = _store(spark, folder)
    state = store.table("districts").where(F.col("district_id") == CAPITAL_DISTRICT).select("state_code")
    try:
        publish.delete_rows(store, "states", F.col("state_code").isin(*[r[0] for r in state.collect()]))
    except publish.ReferencedRowsError:
        pass
    else:
        raise RuntimeError("deleting a referenced state was not refused")
    return store.table("states")


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the one-week state report as a CSV file with a header; the file read back."""
    return _exported(case_report_state_week(spark, folder), ["state_code", "state_name", "date"])


def _exported(report: DataFrame, order_by: list[str]) -> DataFrame:
    """Write a report as a CSV file with a header into the shared folder, and read it."""
    base = ensure_shared_folder(report.sparkSession)
    target = os.path.join(base.removeprefix("file:"), f"export-{uuid.uuid4().hex[:12]}")
    path = write_csv(report, target, order_by=order_by)
    return report.sparkSession.read.csv(path, header=True, schema=report.schema, quote='"', escape='"')


# ------------------------------------------------------------------ indicators


def incidence_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Cases of the last seven days per 100,000 inhabitants, per district and day."""
    data = _data(spark, folder)
    return reports.incidence(data.cube, data.districts, data.states, data.groups, data.population)


def case_fatality_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative deaths per reported case for each demographic group and day."""
    data = _data(spark, folder)
    return shares.case_fatality(data.cube, data.groups)


def hospital_load_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Cases of the last seven days per 100 hospital beds, per district and day.

    Hospital statistics lines pass the same checks as the all-or-nothing load (integer
    counts, a stored district listed on one line only); failing lines are left out
    here instead of failing the job, so their districts show no beds.
    """
    data = _data(spark, folder)
    return reports.hospital_load(
        data.cube, data.districts, data.states, data.groups, data.population, _valid_hospitals(data)
    )


def _valid_hospitals(data: CaseData) -> DataFrame:
    lines = publish.hospital_lines(_hospital_fields(data.inputs.hospital_beds))
    return data.small(publish.check_hospitals(lines, data.districts)[0])


def beds_per_100k(spark: SparkSession, folder: str) -> DataFrame:
    """Hospitals and beds per 100,000 inhabitants, per district and per state."""
    data = _data(spark, folder)
    return indicators.hospital_density(data.eligible, _valid_hospitals(data))


def weekly_incidence_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Cases, deaths and incidence per week, state and age band, with totals."""
    data = _data(spark, folder)
    return indicators.weekly_incidence(data.cube, data.eligible, data.groups, data.population)


def age_standardised_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Case and death rates per district, also adjusted to the national age and sex mix."""
    data = _data(spark, folder)
    return indicators.standardised_rates(data.cube, data.eligible, data.population)


def incidence_alert_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a district's seven-day incidence stayed above 50."""
    data = _data(spark, folder)
    return indicators.alert_periods(data.cube, data.eligible, threshold=50)


def fatality_since_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths per case by the weeks since a district's last incidence alert, per demographic group."""
    data = _data(spark, folder)
    return indicators.since_alert(data.facts, data.eligible)


def steepest_rises(spark: SparkSession, folder: str) -> DataFrame:
    """The daily watch list: the ten districts whose incidence rose most within a week."""
    data = _data(spark, folder)
    return indicators.steepest_rises(data.cube, data.eligible)


def reporting_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Days from onset of illness to the report, per district and month."""
    return indicators.reporting_delays(_data(spark, folder).facts_with_onset)


def reproduction_number(spark: SparkSession, folder: str) -> DataFrame:
    """National cases by day of onset, with the seven-day reproduction number."""
    return indicators.reproduction(_data(spark, folder).facts_with_onset)


def case_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next week's expected cases per district, beside the forecasts for past weeks."""
    data = _data(spark, folder)
    return indicators.forecast(data.cube, data.eligible)


def situation_report(spark: SparkSession, text_folder: str) -> DataFrame:
    """Situation per state and for the nation, from text files by way of published tables.

    The tables are built from the text files and published to a folder. A new session opens
    that folder, reports from the stored reports and writes the result as a text file; the
    file read back.
    """
    inputs = RawInputs.from_text(spark, text_folder)
    store = publish.open_store(TableStore.in_shared_folder(spark))
    publish.build_dimensions(store, inputs)
    publish.ingest_reports(store, inputs.case_feed)
    data = CaseData.from_store(TableStore.open(spark.newSession(), store.root))
    return _exported(indicators.situation(data.cube, data.eligible), ["state_code"])
