"""Surveillance indicators: rates, alert periods, reporting delays, spread and forecast.

All but the delay indicators start from the daily cube (accepted reports summed per district,
group and day) and the eligible districts of :mod:`epiframe.plans.reports`, so they work on
tables bounded by districts, groups and calendar days. The delay indicators sum the reports
themselves first, per group or district, day and delay. Rates are null where the population
is zero or unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.operators.dimensions import population_share
from epiframe.operators.timeseries import bounds_scalar, date_bounds, gap_fill, key_date_grid, trailing_sums
from epiframe.sources.store import materialize

#: Stands for all states or all ages in rows that hold totals.
ALL = "ALL"
#: Longest delay from onset to report, in days, that counts as known for the epidemic curve.
MAX_DELAY = 30
#: Whole weeks that must lie before a week for it to get a forecast.
WEEKS_BEFORE = 8


def _rate(count: str, population: str, per: int = 100_000) -> Column:
    return F.try_divide(F.col(count).cast("double") * float(per), F.col(population).cast("double"))


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).cast("bigint").alias(name) for name in names]


def hospital_density(eligible: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Hospitals and beds per 100,000 inhabitants, per district and per state.

    ``hospitals`` has one checked row per district. Districts without one appear nowhere,
    so a state's population covers only the districts whose beds it counts.
    """
    counts = ("hospitals", "beds", "population")
    counted = hospitals.join(eligible.withColumnRenamed("total_population", "population"), "district_id")
    per_district = counted.select(
        F.lit("district").alias("level"), F.col("district_id").cast("string").alias("area_code"),
        F.col("district_name").alias("area_name"), "state_code", *[F.col(c).cast("bigint").alias(c) for c in counts],
    )
    per_state = counted.groupBy("state_code", "state_name").agg(*_sums(*counts)).select(
        F.lit("state").alias("level"), F.col("state_code").alias("area_code"),
        F.col("state_name").alias("area_name"), "state_code", *counts,
    )
    return per_district.unionByName(per_state).select(
        "*",
        _rate("hospitals", "population").alias("hospitals_per_100k"),
        _rate("beds", "population").alias("beds_per_100k"),
    )


def weekly_incidence(cube: DataFrame, eligible: DataFrame, groups: DataFrame, population: DataFrame) -> DataFrame:
    """Cases, deaths and incidence per week (from Monday), state and age band, with totals.

    Every week of the calendar, state and band has a row, and so has each total, marked
    ``ALL``. Both sexes count together.
    """
    band = F.substring("group_id", 2, 1_000).alias("age_band")
    places = eligible.select("district_id", "state_code")
    cells = cube.join(places, "district_id").groupBy(F.trunc("date", "week").alias("week_start"), "state_code", band)
    counts = _with_totals(cells.agg(*_sums("cases", "deaths"))).groupBy("week_start", "state_code", "age_band")
    people = population.join(places, "district_id").groupBy("state_code", band).agg(*_sums("population"))
    people = _with_totals(people).groupBy("state_code", "age_band").agg(*_sums("population"))

    bands = groups.select(band).agg(F.collect_set("age_band")).scalar()
    areas = places.select("state_code").distinct().select("state_code", F.explode(bands).alias("age_band"))
    calendar = bounds_scalar(date_bounds(cube, "date"))
    first, last = (F.trunc(calendar.getField(f"{end}_date"), "week") for end in ("first", "last"))
    weeks = F.explode(F.sequence(first, last, F.expr("interval 7 days")))
    grid = _with_totals(areas).distinct().select("*", weeks.alias("week_start"))
    return (
        grid.join(counts.agg(*_sums("cases", "deaths")), ["week_start", "state_code", "age_band"], "left")
        .join(people, ["state_code", "age_band"], "left")
        .withColumns({c: F.coalesce(c, F.lit(0).cast("bigint")) for c in ("cases", "deaths")})
        .select(
            "week_start", "state_code", "age_band", "cases", "deaths", "population",
            _rate("cases", "population").alias("incidence"),
        )
    )


def _with_totals(cells: DataFrame) -> DataFrame:
    """Each cell once for itself and once for each total that it belongs to."""
    for column in ("state_code", "age_band"):
        cells = cells.withColumn(column, F.explode(F.array(column, F.lit(ALL))))
    return cells


def standardised_rates(cube: DataFrame, eligible: DataFrame, population: DataFrame) -> DataFrame:
    """Case and death rates per district, as they are and with the national mix of groups.

    A standardised rate weighs the district's rate in each demographic group by the group's
    share of the whole population; it is null where a group has no inhabitants.
    """
    per_group = cube.groupBy("district_id", "group_id").agg(*_sums("cases", "deaths"))
    shares = population_share(population)
    group_count = shares.agg(F.count(F.lit(1))).scalar()
    weighted = (
        population.join(per_group, ["district_id", "group_id"], "left")
        .join(shares, "group_id")
        .na.fill(0, ["cases", "deaths"])
        .groupBy("district_id")
        .agg(
            F.count(F.when(F.col("population") != 0, 1)).alias("_inhabited"),
            *[F.sum(F.col("population_share") * _rate(c, "population")).alias(f"_{c}") for c in ("cases", "deaths")],
        )
    )
    totals = per_group.groupBy("district_id").agg(*_sums("cases", "deaths"))
    whole = F.col("_inhabited") == group_count
    return (
        eligible.withColumnRenamed("total_population", "population")
        .join(totals, "district_id", "left")
        .join(weighted, "district_id", "left")
        .na.fill(0, ["cases", "deaths"])
        .select(
            "district_id", "district_name", "state_code", "cases", "deaths", "population",
            _rate("cases", "population").alias("case_rate"), _rate("deaths", "population").alias("death_rate"),
            F.when(whole, F.col("_cases")).alias("std_case_rate"),
            F.when(whole, F.col("_deaths")).alias("std_death_rate"),
        )
    )


def alert_periods(cube: DataFrame, eligible: DataFrame, threshold: float = 50) -> DataFrame:
    """Unbroken runs of days on which a district's seven-day incidence is above ``threshold``.

    Numbering a district's alert days makes each run's date minus number constant, so one
    window and one aggregation find the runs. Of several days with the highest incidence,
    the first is the peak.
    """
    daily = cube.groupBy("district_id", "date").agg(*_sums("cases"))
    keys = eligible.select("district_id", F.col("total_population").alias("population"))
    series = gap_fill(key_date_grid(keys, date_bounds(cube, "date")), daily, ["district_id"], ["cases"])
    summed = trailing_sums(series, ["district_id"], ["cases"], suffix="_7d")
    alert = summed.withColumn("incidence", _rate("cases_7d", "population")).where(F.col("incidence") > threshold)
    number = F.row_number().over(Window.partitionBy("district_id").orderBy("date"))
    peak = F.max(F.struct("incidence", (-F.unix_date("date")).alias("before"))).alias("peak")
    return (
        alert.withColumn("run", F.date_sub("date", number))
        .groupBy("district_id", "run")
        .agg(
            F.min("date").alias("start_date"), F.max("date").alias("end_date"),
            F.count(F.lit(1)).cast("int").alias("days"), peak, *_sums("cases"),
        )
        .select(
            "district_id", "start_date", "end_date", "days", F.col("peak.incidence").alias("peak_incidence"),
            F.date_from_unix_date(-F.col("peak.before")).alias("peak_date"), "cases",
        )
    )


def since_alert(facts: DataFrame, eligible: DataFrame, threshold: float = 50) -> DataFrame:
    """Reports, cases and deaths by demographic group and weeks since the last alert period.

    A report on a day of one of its district's :func:`alert_periods` counts as week 0, one after
    it by the weeks begun since its end, and one before any period as week -1. Rows of the group
    ``ALL`` take all groups together. Reports are first summed per district, group and day; then
    each district's periods are carried forward over its days, in one window.
    """
    sums = [F.count(F.lit(1)).alias("reports"), *_sums("cases", "deaths")]
    daily = materialize(facts.groupBy("district_id", "group_id", F.col("report_date").alias("date")).agg(*sums))
    periods = alert_periods(daily, eligible, threshold)
    starts = periods.select("district_id", F.col("start_date").alias("date"), "end_date")
    days = daily.select("district_id", "date").distinct().join(eligible, "district_id", "left_semi")
    # A period that starts on a day comes before that day's reports.
    so_far = Window.partitionBy("district_id").orderBy("date", F.col("end_date").isNull())
    last_end = F.last("end_date", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    events = starts.unionByName(days, allowMissingColumns=True).withColumn("last_end", last_end).where("end_date is null")
    after = F.when(F.col("last_end").isNull(), -1).otherwise(F.greatest(F.ceil(F.date_diff("date", "last_end") / 7), F.lit(0)))
    placed = events.select("district_id", "date", after.cast("int").alias("weeks_since_alert"))
    return (
        daily.join(placed, ["district_id", "date"])
        .withColumn("group_id", F.explode(F.array("group_id", F.lit(ALL))))
        .groupBy("group_id", "weeks_since_alert")
        .agg(*_sums("reports", "cases", "deaths"))
        .withColumn("deaths_per_case", _rate("deaths", "cases", per=1))
    )


def steepest_rises(cube: DataFrame, eligible: DataFrame, top: int = 10) -> DataFrame:
    """For each day, the ``top`` districts whose seven-day incidence rose most within a week.

    Only rises above zero count, from the fourteenth calendar day on. Of equal rises, the lower
    district comes first. Each task keeps its own leading districts of a day before any move.
    """
    daily = cube.groupBy("district_id", "date").agg(*_sums("cases"))
    people = eligible.withColumnRenamed("total_population", "population").where("population > 0")
    calendar = date_bounds(cube, "date")
    series = gap_fill(
        key_date_grid(people.select("district_id", "district_name", "population"), calendar), daily, ["district_id"], ["cases"]
    )
    by_day = Window.partitionBy("district_id").orderBy("date")
    rise = (F.col("cases_7d") - F.col("cases_prior_7d")).alias("more")
    risen = series.select(
        "*",
        F.sum("cases").over(by_day.rowsBetween(-6, 0)).alias("cases_7d"),
        F.sum("cases").over(by_day.rowsBetween(-13, -7)).alias("cases_prior_7d"),
        F.row_number().over(by_day).alias("day"),
    ).select("*", rise).where("day > 13 and more > 0").withColumn("rise", _rate("more", "population"))
    steepest = Window.partitionBy("date").orderBy(F.desc("rise"), "district_id")
    ranked = risen.withColumn("rank", F.row_number().over(steepest)).where(F.col("rank") <= top)
    return ranked.select("date", "rank", "district_id", "district_name", "cases_7d", "cases_prior_7d", "rise")


def outbreaks(facts: DataFrame, groups: DataFrame, youngest: int = 80, gap_days: int = 14) -> DataFrame:
    """Outbreaks among people of ``youngest`` years and older, per district.

    Reports with cases belong to one outbreak while each comes at most ``gap_days`` after the
    one before. An outbreak is over once the last report date of all reports lies further back
    than that from its end, whichever district reports. The order in which reports arrive does not
    matter: a late one can prolong an outbreak or join two. Reports are first summed per day.
    """
    old = groups.where(F.col("age_min") >= youngest).select("group_id")
    counted = facts.where("cases > 0").join(old, "group_id", "left_semi")
    sums = [F.count(F.lit(1)).alias("reports"), *_sums("cases", "deaths")]
    daily = counted.groupBy("district_id", F.col("report_date").alias("date")).agg(*sums)
    by_day = Window.partitionBy("district_id").orderBy("date")
    starts = F.coalesce(F.date_diff("date", F.lag("date").over(by_day)) > gap_days, F.lit(True))
    today = bounds_scalar(date_bounds(facts)).getField("last_date")
    return (
        daily.withColumn("starts", starts.cast("int"))
        .withColumn("number", F.sum("starts").over(by_day))
        .groupBy("district_id", "number")
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), *_sums("reports", "cases", "deaths"))
        .drop("number")
        .withColumn("is_over", F.date_diff(today, F.col("end_date")) > gap_days)
    )


def _delay() -> Column:
    """Days from onset to report; null if the onset is unknown or after the report."""
    return F.when(F.col("onset_date") <= F.col("report_date"), F.date_diff("report_date", "onset_date"))


def reporting_delays(reports: DataFrame) -> DataFrame:
    """Median and 90th percentile of the days from onset to report, per district and month.

    ``reports`` are accepted reports with their ``onset_date``. They are first counted per
    delay, and the percentiles are read from the running counts: exact, with little to
    shuffle however many reports a district has.
    """
    month = F.trunc("report_date", "month").alias("month")
    n = F.count(F.lit(1)).alias("n")
    counted = reports.groupBy("district_id", month, _delay().alias("delay")).agg(n)
    known = F.sum(F.when(F.col("delay").isNotNull(), F.col("n")).otherwise(0))
    of_month = Window.partitionBy("district_id", "month")
    running = counted.select(
        "*", known.over(of_month).alias("known"), known.over(of_month.orderBy("delay")).alias("so_far")
    )

    def percentile(p: int) -> Column:
        return F.min(F.when(F.col("so_far") * 100 >= F.col("known") * p, F.col("delay"))).cast("int")

    return running.groupBy("district_id", "month").agg(
        F.sum("n").cast("bigint").alias("reports"), F.max("known").cast("bigint").alias("known_onsets"),
        percentile(50).alias("median_delay"), percentile(90).alias("p90_delay"),
    )


def reproduction(reports: DataFrame, max_delay: int = MAX_DELAY) -> DataFrame:
    """National cases by day of onset and the seven-day reproduction number.

    Cases without a known onset are spread over the days before their report as the known
    delays of their demographic group are; a group without any keeps them on the report day.
    ``r_7d`` compares the seven days ending on a day with the seven ending four days earlier.
    The last window runs over one row per calendar day.
    """
    delay = F.when(_delay() <= max_delay, _delay()).alias("delay")
    cells = materialize(reports.groupBy("group_id", "report_date", delay).agg(*_sums("cases")))
    is_known = F.col("delay").isNotNull()
    known = cells.where(is_known).select(
        F.date_sub("report_date", F.col("delay")).alias("date"), F.col("cases").alias("known_cases"),
        F.col("cases").cast("double").alias("estimated_cases"),
    )
    per_delay = cells.where(is_known & (F.col("cases") > 0)).groupBy("group_id", "delay").agg(*_sums("cases"))
    share = F.col("cases") / F.sum("cases").over(Window.partitionBy("group_id"))
    delays = per_delay.select("group_id", F.col("delay").alias("_delay"), share.alias("_share"))
    spread = cells.where(~is_known).join(delays, "group_id", "left").select(
        F.date_sub("report_date", F.coalesce("_delay", F.lit(0))).alias("date"),
        F.lit(0).cast("bigint").alias("known_cases"),
        (F.col("cases") * F.coalesce("_share", F.lit(1.0))).alias("estimated_cases"),
    )
    per_day = known.unionByName(spread).groupBy("date").agg(*_sums("known_cases"), F.sum("estimated_cases").alias("estimated_cases"))
    first_day = F.date_sub("first_date", max_delay)
    days = date_bounds(cells).select(F.explode(F.sequence(first_day, "last_date")).alias("date"))
    by_date = Window.orderBy("date")
    recent = F.sum("estimated_cases").over(by_date.rowsBetween(-6, 0))
    earlier = F.sum("estimated_cases").over(by_date.rowsBetween(-10, -4))
    return days.join(per_day, "date", "left").na.fill(0).select(
        "date", "known_cases", "estimated_cases",
        F.when(F.row_number().over(by_date) > 10, F.try_divide(recent, earlier)).alias("r_7d"),
    )


def forecast(cube: DataFrame, eligible: DataFrame) -> DataFrame:
    """Expected cases per district for the coming week, and for each past week as of then.

    Weeks end on the last calendar day and every seven days before it. The forecast is the
    national count of the week before, carried on by the square root of its growth over the
    week before that (halved or doubled at most), times the district's share of all cases so
    far. Shares change slowly and growth seldom lasts, so this is steadier than repeating
    each district's last week. A week's forecast reads earlier weeks only.
    """
    calendar = bounds_scalar(date_bounds(cube, "date"))
    first, last = calendar.getField("first_date"), calendar.getField("last_date")
    weeks = F.floor((F.date_diff(last, first) + 1) / 7).cast("int")
    # Weeks count from 1, the earliest whole one; the coming week follows the last.
    week = (weeks - F.floor(F.date_diff(last, F.col("date")) / 7)).cast("int").alias("week")
    counted = cube.groupBy("district_id", week).agg(*_sums("cases")).where("week > 0")
    numbers = F.explode(F.sequence(F.lit(1), weeks + 1)).alias("week")
    grid = eligible.select("district_id", numbers, weeks.alias("weeks"), last.alias("last_date"))
    series = grid.join(counted, ["district_id", "week"], "left").na.fill(0, ["cases"])

    before = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    nation = series.groupBy("week").agg(F.sum("cases").alias("all"))
    # One row per week.
    nation = nation.select(
        "week", F.sum("all").over(before).alias("all_before"), F.lag("all", 1).over(Window.orderBy("week")).alias("last_week"),
        F.lag("all", 2).over(Window.orderBy("week")).alias("week_before"),
    )
    growth = F.least(F.lit(2.0), F.greatest(F.lit(0.5), F.col("last_week") / F.greatest("week_before", F.lit(1))))
    own = F.sum("cases").over(before.partitionBy("district_id"))
    share = F.coalesce(F.try_divide(F.col("own"), F.col("all_before")), F.lit(0.0))
    return (
        series.withColumn("own", own)
        .join(nation, "week")
        .where(F.col("week") > WEEKS_BEFORE)
        .select(
            "district_id",
            F.date_add("last_date", (F.col("week") - F.col("weeks")) * 7).alias("week_end"),
            F.when(F.col("week") <= F.col("weeks"), F.col("cases")).alias("cases"),
            (share * F.col("last_week") * F.sqrt(growth)).alias("forecast"),
        )
    )


def situation(cube: DataFrame, eligible: DataFrame) -> DataFrame:
    """Counts to date, of the last seven days and of the seven before, per state and nation.

    The last report date of all reports is the day of the report. The nation's row has the
    state code ``ALL`` and no name.
    """
    today = bounds_scalar(date_bounds(cube, "date")).getField("last_date")
    age = F.date_diff(today, F.col("date"))
    per_district = cube.groupBy("district_id").agg(
        *_sums("cases", "deaths", "recoveries"),
        F.sum(F.when(age < 7, F.col("cases"))).alias("cases_7d"),
        F.sum(F.when((age >= 7) & (age < 14), F.col("cases"))).alias("cases_prior_7d"),
    )
    counts = ("cases", "deaths", "recoveries", "cases_7d", "cases_prior_7d")
    state = F.struct("state_code", "state_name")
    nation = F.struct(F.lit(ALL).alias("state_code"), F.lit(None).cast("string").alias("state_name"))
    return (
        eligible.withColumnRenamed("total_population", "population")
        .join(per_district, "district_id", "left")
        .na.fill(0, list(counts))
        .withColumn("area", F.explode(F.array(state, nation)))
        .groupBy("area.state_code", "area.state_name")
        .agg(*_sums(*counts, "population"))
        .select(
            "state_code", "state_name", today.alias("report_date"), *counts, "population",
            _rate("cases_7d", "population").alias("incidence_7d"),
        )
    )
