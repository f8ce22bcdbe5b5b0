"""Plain SQL statements of what the named jobs return, for checking them with DuckDB.

Each constant is a complete query over the raw inputs registered as views under their
table names (case_feed, postal_codes, population_wide, demographic_groups,
hospital_beds). The statements follow the definitions literally and independently of
the Spark plans: first-line-wins by ``row_number``, the report computed per district
before the roll-up, shares by range joins instead of windows. Tests run them and
compare the result with the Spark job.
"""

from __future__ import annotations

from epiframe.operators.dimensions import population_columns


def _int(expr: str) -> str:
    """Integer text to INTEGER, else NULL (sign and digits, blanks around ignored)."""
    return (
        f"TRY_CAST(NULLIF(regexp_extract({expr}, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS INTEGER)"
    )


def _date(expr: str) -> str:
    head = f"substr({expr}, 1, 10)"
    parts = [f"CAST(split_part({head}, '/', {i}) AS INTEGER)" for i in (1, 2, 3)]
    return (
        f"CASE WHEN regexp_full_match({head}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') "
        f"THEN TRY_CAST(printf('%04d-%02d-%02d', {parts[0]}, {parts[1]}, {parts[2]}) AS DATE) END"
    )


def _group(sex: str, age: str) -> str:
    runs = f"regexp_extract_all({age}, '[0-9]+')"
    return (
        f"CASE WHEN {sex} IS NULL OR {age} IS NULL THEN NULL "
        f"WHEN len({runs}) = 2 THEN lower({sex}) || {runs}[1] || '_' || {runs}[2] "
        f"WHEN len({runs}) = 1 THEN lower({sex}) || '80_pl' "
        f"ELSE '-1' END"
    )


_POP_CELLS = " UNION ALL ".join(
    f"SELECT line_no, district_code AS district_id, '{group}' AS group_id, {col} AS population FROM population_wide"
    for col, group in population_columns()
)

DIMENSIONS_CTE = f"""
states AS (
  SELECT state_code, state AS state_name FROM postal_codes
  WHERE state_code IS NOT NULL AND length(state_code) <= 2 AND (state IS NULL OR length(state) <= 255)
  QUALIFY row_number() OVER (PARTITION BY state_code ORDER BY line_no) = 1
),
district_lines AS (
  SELECT line_no, {_int('community_code')} AS district_id, state_code, community AS district_name
  FROM postal_codes
),
districts AS (
  SELECT district_id, state_code, district_name FROM district_lines
  WHERE district_id IS NOT NULL AND (district_name IS NULL OR length(district_name) <= 255)
    AND (state_code IS NULL OR state_code IN (SELECT state_code FROM states))
  QUALIFY row_number() OVER (PARTITION BY district_id ORDER BY line_no) = 1
),
groups AS (
  SELECT group_id, sex, age_from AS age_min, age_to AS age_max FROM demographic_groups
  WHERE length(group_id) <= 6 AND (sex IS NULL OR length(sex) <= 1)
),
pop_cells AS ({_POP_CELLS}),
pop_winner AS (
  SELECT district_code AS district_id, min(line_no) AS line_no FROM population_wide
  WHERE district_code IN (SELECT district_id FROM districts) GROUP BY 1
),
population AS (
  SELECT c.district_id, c.group_id, c.population FROM pop_cells c
  JOIN pop_winner w ON c.district_id = w.district_id AND c.line_no = w.line_no
  WHERE c.group_id IN (SELECT group_id FROM groups)
)"""

FEED_CTE = f"""
feed AS (
  SELECT line_no, object_id,
    {_date('report_date')} AS rdate,
    {_int('district_code')} AS dcode,
    {_int('n_cases')} AS nc, {_int('n_deaths')} AS nd, {_int('n_recovered')} AS nr,
    {_group('sex', 'age_group')} AS gid
  FROM case_feed
),
lines AS (
  SELECT *, CASE WHEN dcode BETWEEN 11000 AND 11999 THEN 11000 ELSE dcode END AS did FROM feed
),
checked AS (
  SELECT *, CASE
    WHEN rdate IS NULL THEN 'bad_date'
    WHEN dcode IS NULL THEN 'bad_district'
    WHEN nc IS NULL OR nd IS NULL OR nr IS NULL THEN 'bad_count'
    WHEN gid IS NULL OR gid NOT IN (SELECT group_id FROM groups) THEN 'bad_group'
    WHEN did NOT IN (SELECT district_id FROM districts) THEN 'unknown_district'
  END AS reason FROM lines
),
winners AS (
  SELECT * FROM checked WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY line_no) = 1
),
facts AS (
  SELECT object_id AS report_id, did AS district_id, gid AS group_id, rdate AS report_date,
    CASE WHEN nc > 0 THEN nc ELSE 0 END AS cases,
    CASE WHEN nd > 0 THEN nd ELSE 0 END AS deaths,
    CASE WHEN nr > 0 THEN nr ELSE 0 END AS recoveries
  FROM winners
),
rejects AS (
  SELECT line_no, object_id, reason FROM checked WHERE reason IS NOT NULL
  UNION ALL
  SELECT c.line_no, c.object_id, 'duplicate_id' FROM checked c JOIN winners w USING (object_id)
  WHERE c.reason IS NULL AND c.line_no <> w.line_no
),
calendar AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(
    CAST((SELECT min(report_date) FROM facts) AS TIMESTAMP),
    CAST((SELECT max(report_date) FROM facts) AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
)"""

BASE = f"WITH {DIMENSIONS_CTE},{FEED_CTE}"


def with_base(body: str) -> str:
    return f"{BASE}\n{body}"


ACCEPTED_REPORTS_SQL = with_base("SELECT * FROM facts")
REJECTED_LINES_SQL = with_base("SELECT * FROM rejects")
TYPE_REJECTS_SQL = with_base(
    "SELECT line_no, object_id, reason FROM checked WHERE reason IN ('bad_date', 'bad_district', 'bad_count')"
)
REFERENCE_REJECTS_SQL = with_base(
    "SELECT line_no, object_id, reason FROM checked WHERE reason IN ('bad_group', 'unknown_district')"
)
WINNING_LINES_SQL = with_base("SELECT object_id, line_no FROM winners")
REJECT_SUMMARY_SQL = with_base("SELECT reason, count(*) AS lines FROM rejects GROUP BY reason")
CONTROL_TOTALS_SQL = with_base("""
SELECT (SELECT count(*) FROM case_feed) AS feed_lines, count(*) AS accepted,
  CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(deaths) AS BIGINT) AS deaths,
  CAST(sum(recoveries) AS BIGINT) AS recoveries,
  CAST(count(*) FILTER (WHERE dcode BETWEEN 11001 AND 11999) AS BIGINT) AS recoded,
  count(DISTINCT rdate) AS report_days, min(rdate) AS first_date, max(rdate) AS last_date
FROM winners JOIN facts ON facts.report_id = winners.object_id""")

FEED_GROUP_IDS_SQL = f"SELECT line_no, object_id, {_group('sex', 'age_group')} AS group_id FROM case_feed"
FEED_DATES_SQL = f"SELECT line_no, object_id, {_date('report_date')} AS report_date_parsed FROM case_feed"
FEED_DISTRICTS_SQL = (
    f"SELECT line_no, object_id, CASE WHEN {_int('district_code')} BETWEEN 11000 AND 11999 THEN 11000 "
    f"ELSE {_int('district_code')} END AS district_id FROM case_feed"
)
DISTINCT_FEED_LINES_SQL = "SELECT DISTINCT * EXCLUDE (line_no) FROM case_feed"

POSITIVE_MEASURES_SQL = with_base("""
SELECT report_id, 'cases' AS measure, cases AS n FROM facts WHERE cases > 0
UNION ALL SELECT report_id, 'deaths', deaths FROM facts WHERE deaths > 0
UNION ALL SELECT report_id, 'recoveries', recoveries FROM facts WHERE recoveries > 0""")
WIDE_MEASURES_SQL = with_base("""
SELECT report_id, district_id, group_id, report_date,
  CASE WHEN cases > 0 THEN cases END AS cases,
  CASE WHEN deaths > 0 THEN deaths END AS deaths,
  CASE WHEN recoveries > 0 THEN recoveries END AS recoveries
FROM facts""")
REPORTS_WITH_CASES_SQL = with_base(
    "SELECT report_id, district_id, group_id, report_date, cases FROM facts WHERE cases > 0"
)
REPORTS_IN_FIRST_APRIL_WEEK_SQL = with_base(
    "SELECT * FROM facts WHERE report_date BETWEEN DATE '2020-04-01' AND DATE '2020-04-07'"
)
REPORT_TIMESTAMPS_SQL = with_base(
    "SELECT report_id, CAST(report_date AS TIMESTAMP) AS report_ts, "
    "CAST(report_date - INTERVAL 7 DAY AS DATE) AS week_before FROM facts"
)

STATES_SQL = with_base("SELECT * FROM states")
DISTRICTS_SQL = with_base("SELECT * FROM districts")
POSTAL_AREAS_SQL = f"SELECT DISTINCT {_int('zipcode')} AS postal_code FROM postal_codes WHERE {_int('zipcode')} IS NOT NULL"
DISTRICT_POSTAL_SQL = with_base(f"""
SELECT DISTINCT {_int('community_code')} AS district_id, {_int('zipcode')} AS postal_code FROM postal_codes
WHERE {_int('zipcode')} IS NOT NULL AND {_int('community_code')} IN (SELECT district_id FROM districts)""")
GROUPS_SQL = with_base("SELECT * FROM groups")
POPULATION_CELLS_SQL = f"WITH pop_cells AS ({_POP_CELLS}) SELECT * FROM pop_cells"
POPULATION_SQL = with_base("SELECT * FROM population")
TOTAL_POPULATION_SQL = with_base(
    "SELECT district_id, CAST(sum(population) AS BIGINT) AS total_population FROM population GROUP BY 1"
)
SELECTED_GROUPS_15_79_SQL = with_base("SELECT * FROM groups WHERE age_min > 14 AND age_max < 80")
TARGET_POPULATION_15_79_SQL = with_base("""
SELECT district_id, CAST(sum(population) AS BIGINT) AS target_population FROM population
WHERE group_id IN (SELECT group_id FROM groups WHERE age_min > 14 AND age_max < 80) GROUP BY 1""")
ELIGIBLE_DISTRICTS_15_79_SQL = with_base("""
SELECT d.district_id, d.state_code, t.total_population, g.target_population
FROM districts d JOIN states s ON d.state_code = s.state_code
JOIN (SELECT district_id, CAST(sum(population) AS BIGINT) AS total_population FROM population GROUP BY 1) t
  ON t.district_id = d.district_id
JOIN (SELECT district_id, CAST(sum(population) AS BIGINT) AS target_population FROM population
      WHERE group_id IN (SELECT group_id FROM groups WHERE age_min > 14 AND age_max < 80) GROUP BY 1) g
  ON g.district_id = d.district_id""")
POPULATION_SHARE_SQL = with_base("""
SELECT group_id, CAST(sum(population) AS DOUBLE) / (SELECT sum(population) FROM population) AS population_share
FROM population GROUP BY 1""")

REPORTS_OF_15_79_SQL = with_base(
    "SELECT * FROM facts WHERE group_id IN (SELECT group_id FROM groups WHERE age_min > 14 AND age_max < 80)"
)
REPORTS_WITH_GEOGRAPHY_SQL = with_base("""
SELECT f.report_id, f.district_id, d.district_name, s.state_code, s.state_name, f.report_date, f.cases
FROM facts f JOIN districts d USING (district_id) JOIN states s ON s.state_code = d.state_code""")

DATE_BOUNDS_SQL = with_base("SELECT min(report_date) AS first_date, max(report_date) AS last_date FROM facts")
CALENDAR_SQL = with_base("SELECT date FROM calendar")
DISTRICT_DAY_GRID_SQL = with_base("SELECT d.district_id, c.date FROM districts d CROSS JOIN calendar c")
DISTRICT_DAY_SUMS_SQL = with_base("""
SELECT district_id, report_date AS date, CAST(sum(cases) AS BIGINT) AS cases,
  CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(recoveries) AS BIGINT) AS recoveries
FROM facts GROUP BY 1, 2""")
_FILLED = """
filled AS (
  SELECT d.district_id, c.date,
    CAST(coalesce(sum(f.cases), 0) AS BIGINT) AS cases,
    CAST(coalesce(sum(f.deaths), 0) AS BIGINT) AS deaths,
    CAST(coalesce(sum(f.recoveries), 0) AS BIGINT) AS recoveries
  FROM districts d CROSS JOIN calendar c
  LEFT JOIN facts f ON f.district_id = d.district_id AND f.report_date = c.date
  GROUP BY 1, 2
)"""
GAP_FILLED_DISTRICT_DAYS_SQL = with_base(f", {_FILLED}\nSELECT * FROM filled")
CUMULATIVE_DISTRICT_DAYS_SQL = with_base(f""", {_FILLED}
SELECT a.district_id, a.date, CAST(sum(b.cases) AS BIGINT) AS cases, CAST(sum(b.deaths) AS BIGINT) AS deaths,
  CAST(sum(b.recoveries) AS BIGINT) AS recoveries
FROM filled a JOIN filled b ON a.district_id = b.district_id AND b.date <= a.date
GROUP BY 1, 2""")


def case_report_sql(
    level: str = "nation",
    cumulative: bool = True,
    date_from: str | None = None,
    date_to: str | None = None,
    older_than: int | None = None,
    younger_than: int | None = None,
    sex: str | None = None,
) -> str:
    """The case report, computed per district and day first, then summed to the level."""
    conds = []
    if older_than is not None:
        conds.append(f"age_min > {int(older_than)}")
    if younger_than is not None:
        conds.append(f"age_max < {int(younger_than)}")
    if sex is not None:
        conds.append(f"sex = '{sex}'")
    filtered = bool(conds)
    where_groups = " AND ".join(conds) if conds else "TRUE"
    keys = {
        "nation": [],
        "state": ["state_code", "state_name"],
        "district": ["state_code", "state_name", "district_id", "district_name"],
    }[level]
    target_join = (
        """JOIN (SELECT district_id, sum(population) AS target_population FROM population
              WHERE group_id IN (SELECT group_id FROM selected) GROUP BY 1) g ON g.district_id = d.district_id"""
        if filtered else ""
    )
    target_col = ", g.target_population" if filtered else ""
    fact_filter = "WHERE group_id IN (SELECT group_id FROM selected)" if filtered else ""
    measure = (
        "sum({m}) OVER (PARTITION BY district_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
        if cumulative else "{m}"
    )
    date_conds = []
    if date_from:
        date_conds.append(f"date >= DATE '{date_from}'")
    if date_to:
        date_conds.append(f"date <= DATE '{date_to}'")
    where_dates = " AND ".join(date_conds) if date_conds else "TRUE"
    key_list = ", ".join(keys)
    select_keys = f"{key_list}, " if keys else ""
    target_out = ", CAST(sum(target_population) AS BIGINT) AS target_population" if filtered else ""
    order = ", ".join([*keys, "date"])
    return with_base(f""",
selected AS (SELECT group_id FROM groups WHERE {where_groups}),
eligible AS (
  SELECT d.district_id, d.district_name, s.state_code, s.state_name, t.total_population{target_col}
  FROM districts d JOIN states s ON d.state_code = s.state_code
  JOIN (SELECT district_id, sum(population) AS total_population FROM population GROUP BY 1) t
    ON t.district_id = d.district_id
  {target_join}
),
daily AS (
  SELECT district_id, report_date AS date, sum(cases) AS cases, sum(deaths) AS deaths,
    sum(recoveries) AS recoveries
  FROM facts {fact_filter} GROUP BY 1, 2
),
grid AS (
  SELECT e.*, c.date, coalesce(dl.cases, 0) AS cases, coalesce(dl.deaths, 0) AS deaths,
    coalesce(dl.recoveries, 0) AS recoveries
  FROM eligible e CROSS JOIN calendar c
  LEFT JOIN daily dl ON dl.district_id = e.district_id AND dl.date = c.date
),
series AS (
  SELECT * EXCLUDE (cases, deaths, recoveries),
    {measure.format(m='cases')} AS cases,
    {measure.format(m='deaths')} AS deaths,
    {measure.format(m='recoveries')} AS recoveries
  FROM grid
)
SELECT {select_keys}date, CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(deaths) AS BIGINT) AS deaths,
  CAST(sum(recoveries) AS BIGINT) AS recoveries,
  CAST(sum(total_population) AS BIGINT) AS total_population{target_out}
FROM series WHERE {where_dates}
GROUP BY {select_keys}date ORDER BY {order}""")


CASE_REPORT_NATION_CUMULATIVE_SQL = case_report_sql("nation", True)
CASE_REPORT_STATE_WEEK_SQL = case_report_sql(
    "state", True, date_from="2020-04-01", date_to="2020-04-07", older_than=14, younger_than=80
)
CASE_REPORT_DISTRICT_DAILY_SQL = case_report_sql("district", False)
CASE_REPORT_DISTRICT_CUMULATIVE_SQL = case_report_sql("district", True, date_from="2021-01-01")
CASE_REPORT_STATE_DAILY_WOMEN_SQL = case_report_sql(
    "state", False, date_from="2020-10-01", date_to="2020-12-31", sex="w"
)
CASE_REPORT_NATION_ELDERLY_SQL = case_report_sql("nation", True, older_than=59)
CASE_REPORT_STATE_DAILY_SQL = case_report_sql("state", False)

# Per day and group: cases of the group over a period ending on the day, and of all groups.
_GROUP_PERIOD = """,
gday AS (
  SELECT c.date, g.group_id,
    CAST(coalesce(sum(f.cases), 0) AS BIGINT) AS g
  FROM calendar c CROSS JOIN groups g
  LEFT JOIN facts f ON f.group_id = g.group_id AND {period}
  GROUP BY 1, 2
),
tday AS (
  SELECT c.date, CAST(coalesce(sum(f.cases), 0) AS BIGINT) AS t
  FROM calendar c LEFT JOIN facts f ON {period}
  GROUP BY 1
)"""
_ON_DAY = "f.report_date = c.date"
_UP_TO_DAY = "f.report_date <= c.date"
_LAST_7_DAYS = "f.report_date BETWEEN c.date - INTERVAL 6 DAY AND c.date"


def _shares_sql(period: str, offset: int) -> str:
    ratio = "CASE WHEN t = 0 THEN NULL ELSE CAST(g AS DOUBLE) / t END" if offset == 0 else (
        f"CAST(g AS DOUBLE) / (t + {offset})"
    )
    return with_base(_GROUP_PERIOD.format(period=period) + f""",
pshare AS (
  SELECT group_id, CAST(sum(population) AS DOUBLE) / (SELECT sum(population) FROM population) AS population_share
  FROM population GROUP BY 1
)
SELECT gday.date, gday.group_id, {ratio} AS case_share, p.population_share
FROM gday JOIN tday USING (date) JOIN pshare p USING (group_id)
ORDER BY gday.group_id, gday.date""")


CASE_SHARE_CUMULATIVE_SQL = _shares_sql(_UP_TO_DAY, 0)
CASE_SHARE_7D_SQL = _shares_sql(_LAST_7_DAYS, 1)
CASE_SHARE_DAILY_SQL = _shares_sql(_ON_DAY, 1)

DAILY_GROUP_COUNTS_SQL = with_base(_GROUP_PERIOD.format(period=_ON_DAY) + """
SELECT date, group_id, g AS group_cases, t AS total_cases FROM gday JOIN tday USING (date)""")
CUMULATIVE_GROUP_CASES_SQL = with_base(_GROUP_PERIOD.format(period=_UP_TO_DAY) + """
SELECT date, group_id, g AS cases FROM gday""")
CUMULATIVE_TOTAL_CASES_SQL = with_base(_GROUP_PERIOD.format(period=_UP_TO_DAY) + """
SELECT date, t AS cases FROM tday""")
TRAILING_7D_CASES_SQL = with_base(_GROUP_PERIOD.format(period=_LAST_7_DAYS) + """
SELECT date, group_id, g AS group_cases_7d, t AS total_cases_7d FROM gday JOIN tday USING (date)""")
SHARE_INPUTS_SQL = with_base(_GROUP_PERIOD.format(period=_ON_DAY) + """,
pshare AS (
  SELECT group_id, CAST(sum(population) AS DOUBLE) / (SELECT sum(population) FROM population) AS population_share
  FROM population GROUP BY 1
)
SELECT date, group_id, g AS group_cases, t AS total_cases, population_share
FROM gday JOIN tday USING (date) JOIN pshare USING (group_id)""")
OLDEST_WOMEN_SHARE_SQL = with_base(_GROUP_PERIOD.format(period=_ON_DAY) + """
SELECT date, CAST(g AS DOUBLE) / (t + 1) AS share_plus_one,
  CASE WHEN t = 0 THEN NULL ELSE CAST(g AS DOUBLE) / t END AS share_plain
FROM gday JOIN tday USING (date) WHERE group_id = 'w80_pl'""")
SEVEN_DAY_PAIRS_SQL = with_base("""
SELECT a.date, b.date AS window_day FROM calendar a JOIN calendar b
  ON b.date > a.date - INTERVAL 7 DAY AND b.date <= a.date""")

DIMENSION_REJECTS_SQL = with_base(f""",
state_lines AS (
  SELECT line_no, state_code, state AS state_name,
    state_code IS NOT NULL AND length(state_code) <= 2 AND (state IS NULL OR length(state) <= 255) AS ok
  FROM postal_codes
),
state_rej AS (
  SELECT 'states' AS table_name, l.line_no, CASE
    WHEN NOT l.ok THEN 'bad_value'
    WHEN l.state_name IS DISTINCT FROM s.state_name THEN 'duplicate_key' END AS reason
  FROM state_lines l LEFT JOIN states s ON s.state_code = l.state_code
),
district_rej AS (
  SELECT 'districts' AS table_name, l.line_no, CASE
    WHEN l.district_id IS NULL OR length(l.state_code) > 2 OR length(l.district_name) > 255 THEN 'bad_value'
    WHEN l.state_code IS NOT NULL AND l.state_code NOT IN (SELECT state_code FROM states) THEN 'unknown_parent'
    WHEN l.state_code IS DISTINCT FROM d.state_code OR l.district_name IS DISTINCT FROM d.district_name
      THEN 'duplicate_key' END AS reason
  FROM district_lines l LEFT JOIN districts d ON d.district_id = l.district_id
),
postal_rej AS (
  SELECT 'postal_areas' AS table_name, line_no,
    CASE WHEN {_int('zipcode')} IS NULL THEN 'bad_value' END AS reason
  FROM postal_codes
),
link_rej AS (
  SELECT 'district_postal' AS table_name, line_no, CASE
    WHEN {_int('zipcode')} IS NULL OR {_int('community_code')} IS NULL THEN 'bad_value'
    WHEN {_int('community_code')} NOT IN (SELECT district_id FROM districts) THEN 'unknown_parent' END AS reason
  FROM postal_codes
),
pop_lines AS (
  SELECT p.*, w.line_no AS winner_line FROM population_wide p
  LEFT JOIN pop_winner w ON w.district_id = p.district_code
),
pop_rej AS (
  SELECT 'population' AS table_name, l.line_no, CASE
    WHEN l.district_code IS NULL THEN 'bad_value'
    WHEN l.winner_line IS NULL THEN 'unknown_parent'
    WHEN l.line_no <> l.winner_line AND (
      {" OR ".join(f"l.{c} IS DISTINCT FROM w.{c}" for c, _ in population_columns())}
    ) THEN 'duplicate_key' END AS reason
  FROM pop_lines l LEFT JOIN population_wide w ON w.line_no = l.winner_line
)
SELECT table_name, 'postal_codes' AS source, line_no, reason FROM state_rej WHERE reason IS NOT NULL
UNION ALL SELECT table_name, 'postal_codes', line_no, reason FROM district_rej WHERE reason IS NOT NULL
UNION ALL SELECT table_name, 'postal_codes', line_no, reason FROM postal_rej WHERE reason IS NOT NULL
UNION ALL SELECT table_name, 'postal_codes', line_no, reason FROM link_rej WHERE reason IS NOT NULL
UNION ALL SELECT table_name, 'population_wide', line_no, reason FROM pop_rej WHERE reason IS NOT NULL""")

HOSPITALS_KEPT_LINES_SQL = (
    "SELECT line_no, district_code, hospitals, beds FROM hospital_beds "
    "WHERE hospitals IS NULL OR hospitals <> '-'"
)

_FEED_TEXT_COLUMNS = (
    "state_id", "state_name", "district_name", "age_group", "sex", "n_cases", "n_deaths",
    "report_date", "district_code", "data_as_of", "new_case", "ref_date", "n_recovered", "is_onset",
)
RENAMED_FEED_SQL = f"SELECT object_id AS report_id, {', '.join(_FEED_TEXT_COLUMNS)}, line_no FROM case_feed"
PROJECTED_FEED_SQL = (
    "SELECT object_id, district_code, sex, age_group, report_date, n_cases, n_deaths, n_recovered, line_no "
    "FROM case_feed"
)
# Text read back from a CSV file: an empty field may come back as null.
FEED_AS_TEXT_SQL = (
    "SELECT CAST(object_id AS VARCHAR) AS object_id, "
    + ", ".join(f"NULLIF({c}, '') AS {c}" for c in _FEED_TEXT_COLUMNS)
    + ", CAST(line_no AS VARCHAR) AS line_no FROM case_feed"
)
HOSPITAL_FIELDS_SQL = (
    "SELECT line_no, NULLIF(district_code, '') AS district_code, NULLIF(hospitals, '') AS hospitals, "
    "NULLIF(beds, '') AS beds FROM hospital_beds"
)
HOSPITALS_SQL = f"""
SELECT {_int('district_code')} AS district_id, {_int('hospitals')} AS hospitals, {_int('beds')} AS beds
FROM hospital_beds WHERE hospitals IS NULL OR hospitals <> '-'"""
HOSPITALS_TWICE_SQL = f"SELECT * FROM ({HOSPITALS_SQL}) UNION ALL SELECT * FROM ({HOSPITALS_SQL})"
FACTS_WITHOUT_CAPITAL_SQL = with_base("SELECT * FROM facts WHERE district_id <> 11000")
DIMENSION_ROW_COUNTS_SQL = with_base(f""",
dim_counts AS (
  SELECT 'states' AS table_name, count(*) AS rows, 1 AS pos FROM states
  UNION ALL SELECT 'districts', count(*), 2 FROM districts
  UNION ALL SELECT 'postal_areas', count(*), 3 FROM ({POSTAL_AREAS_SQL})
  UNION ALL SELECT 'district_postal', count(*), 4 FROM (
    SELECT DISTINCT {_int('community_code')} AS district_id, {_int('zipcode')} AS postal_code FROM postal_codes
    WHERE {_int('zipcode')} IS NOT NULL AND {_int('community_code')} IN (SELECT district_id FROM districts))
  UNION ALL SELECT 'demographic_groups', count(*), 5 FROM groups
  UNION ALL SELECT 'population', count(*), 6 FROM population
)
SELECT table_name, rows FROM dim_counts ORDER BY pos""")

SEVEN_DAY_INCIDENCE_SQL = f"""
WITH daily AS ({case_report_sql("district", False).rstrip().rsplit("ORDER BY", 1)[0]})
SELECT a.state_code, a.state_name, a.district_id, a.district_name, a.date,
  CAST(sum(b.cases) AS BIGINT) AS cases_7d, a.total_population,
  CASE WHEN a.total_population > 0
    THEN CAST(sum(b.cases) AS DOUBLE) * 100000.0 / CAST(a.total_population AS DOUBLE) END AS incidence
FROM daily a JOIN daily b ON a.district_id = b.district_id
  AND b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date
GROUP BY a.state_code, a.state_name, a.district_id, a.district_name, a.date, a.total_population
ORDER BY a.state_code, a.state_name, a.district_id, a.district_name, a.date"""

CASE_FATALITY_BY_GROUP_SQL = with_base("""
SELECT c.date, g.group_id,
  CAST(coalesce(sum(f.cases), 0) AS BIGINT) AS cases,
  CAST(coalesce(sum(f.deaths), 0) AS BIGINT) AS deaths,
  CASE WHEN coalesce(sum(f.cases), 0) = 0 THEN NULL
       ELSE CAST(coalesce(sum(f.deaths), 0) AS DOUBLE) / CAST(sum(f.cases) AS DOUBLE) END AS fatality
FROM calendar c CROSS JOIN groups g
LEFT JOIN facts f ON f.group_id = g.group_id AND f.report_date <= c.date
GROUP BY 1, 2
ORDER BY g.group_id, c.date""")

HOSPITAL_LOAD_7D_SQL = with_base(f""",
kept_hospital_lines AS ({HOSPITALS_SQL}),
counted_hospital_lines AS (
  SELECT k.*, count(*) OVER (PARTITION BY k.district_id) AS copies
  FROM kept_hospital_lines k
),
checked_hospitals AS (
  SELECT district_id, hospitals, beds FROM counted_hospital_lines
  WHERE district_id IS NOT NULL AND hospitals IS NOT NULL AND beds IS NOT NULL AND copies = 1
    AND district_id IN (SELECT district_id FROM districts)
)
SELECT i.state_code, i.state_name, i.district_id, i.district_name, i.date, i.cases_7d,
  h.hospitals, h.beds,
  CASE WHEN h.beds > 0 THEN CAST(i.cases_7d AS DOUBLE) * 100.0 / CAST(h.beds AS DOUBLE) END AS cases_per_beds
FROM ({SEVEN_DAY_INCIDENCE_SQL}) i LEFT JOIN checked_hospitals h ON i.district_id = h.district_id
ORDER BY i.state_code, i.state_name, i.district_id, i.district_name, i.date""")
