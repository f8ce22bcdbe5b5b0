"""Plain SQL statements of the surveillance indicators, for checking them with DuckDB.

Like :mod:`epiframe.query_sql`, they follow the definitions literally: sums over every pair
of days instead of windows, percentiles from sorted lists, totals as further groupings.
"""

from __future__ import annotations

from epiframe.query_sql import BASE, HOSPITALS_SQL, _date

_ELIGIBLE = f"""{BASE},
eligible AS (
  SELECT d.district_id, any_value(d.district_name) AS district_name, any_value(s.state_code) AS state_code,
    any_value(s.state_name) AS state_name, CAST(sum(p.population) AS BIGINT) AS population
  FROM districts d JOIN states s ON s.state_code = d.state_code JOIN population p ON p.district_id = d.district_id
  GROUP BY d.district_id
)"""

_ONSETS = f"""{BASE},
onset_lines AS (
  SELECT DISTINCT line_no, object_id, CASE WHEN is_onset = '1' THEN {_date('ref_date')} END AS onset FROM case_feed
),
reports AS (
  SELECT f.*, CASE WHEN o.onset <= f.report_date THEN f.report_date - o.onset END AS delay
  FROM facts f JOIN winners w ON w.object_id = f.report_id
  JOIN onset_lines o ON o.line_no = w.line_no AND o.object_id = w.object_id
)"""


def _rate(count: str, population: str) -> str:
    return f"CAST({count} AS DOUBLE) * 100000 / CAST(nullif({population}, 0) AS DOUBLE)"


HOSPITAL_DENSITY_SQL = f"""{_ELIGIBLE},
hospital_lines AS (SELECT *, count(*) OVER (PARTITION BY district_id) AS copies FROM ({HOSPITALS_SQL})),
counted AS (
  SELECT e.*, h.hospitals, h.beds FROM hospital_lines h JOIN eligible e ON e.district_id = h.district_id
  WHERE h.copies = 1 AND h.hospitals IS NOT NULL AND h.beds IS NOT NULL
),
areas AS (
  SELECT 'district' AS level, CAST(district_id AS VARCHAR) AS area_code, district_name AS area_name, state_code,
    hospitals, beds, population FROM counted
  UNION ALL
  SELECT 'state', state_code, any_value(state_name), state_code, sum(hospitals), sum(beds), sum(population)
  FROM counted GROUP BY state_code
)
SELECT level, area_code, area_name, state_code, CAST(hospitals AS BIGINT), CAST(beds AS BIGINT),
  CAST(population AS BIGINT), {_rate('hospitals', 'population')}, {_rate('beds', 'population')} FROM areas"""

WEEKLY_INCIDENCE_SQL = f"""{_ELIGIBLE},
bands AS (SELECT DISTINCT substr(group_id, 2) AS band FROM groups UNION ALL SELECT 'ALL'),
areas AS (SELECT DISTINCT state_code FROM eligible UNION ALL SELECT 'ALL'),
weeks AS (SELECT DISTINCT CAST(date_trunc('week', date) AS DATE) AS week_start FROM calendar),
people AS (
  SELECT a.state_code, b.band, CAST(sum(p.population) AS BIGINT) AS population
  FROM areas a CROSS JOIN bands b
  JOIN eligible e ON a.state_code IN ('ALL', e.state_code)
  JOIN population p ON p.district_id = e.district_id AND b.band IN ('ALL', substr(p.group_id, 2)) GROUP BY 1, 2
),
counts AS (
  SELECT w.week_start, a.state_code, b.band, sum(f.cases) AS cases, sum(f.deaths) AS deaths
  FROM facts f JOIN eligible e ON e.district_id = f.district_id
  JOIN weeks w ON f.report_date BETWEEN w.week_start AND w.week_start + 6
  JOIN areas a ON a.state_code IN ('ALL', e.state_code)
  JOIN bands b ON b.band IN ('ALL', substr(f.group_id, 2)) GROUP BY 1, 2, 3
)
SELECT w.week_start, a.state_code, b.band, CAST(coalesce(c.cases, 0) AS BIGINT), CAST(coalesce(c.deaths, 0) AS BIGINT),
  p.population, {_rate('coalesce(c.cases, 0)', 'p.population')}
FROM weeks w CROSS JOIN areas a CROSS JOIN bands b
LEFT JOIN counts c ON c.week_start = w.week_start AND c.state_code = a.state_code AND c.band = b.band
LEFT JOIN people p ON p.state_code = a.state_code AND p.band = b.band"""

STANDARDISED_RATES_SQL = f"""{_ELIGIBLE},
shares AS (
  SELECT group_id, sum(population) / (SELECT sum(population) FROM population) AS share FROM population GROUP BY 1
),
group_rates AS (
  SELECT e.district_id, s.share,
    {_rate('coalesce((SELECT sum(f.cases) FROM facts f WHERE f.district_id = e.district_id AND f.group_id = s.group_id), 0)', 'p.population')} AS cases,
    {_rate('coalesce((SELECT sum(f.deaths) FROM facts f WHERE f.district_id = e.district_id AND f.group_id = s.group_id), 0)', 'p.population')} AS deaths
  FROM eligible e CROSS JOIN shares s
  LEFT JOIN population p ON p.district_id = e.district_id AND p.group_id = s.group_id
),
adjusted AS (
  SELECT district_id, CASE WHEN count(cases) = count(*) THEN sum(share * cases) END AS std_cases,
    CASE WHEN count(deaths) = count(*) THEN sum(share * deaths) END AS std_deaths
  FROM group_rates GROUP BY 1
),
totals AS (SELECT district_id, sum(cases) AS cases, sum(deaths) AS deaths FROM facts GROUP BY 1)
SELECT e.district_id, e.district_name, e.state_code, CAST(coalesce(t.cases, 0) AS BIGINT),
  CAST(coalesce(t.deaths, 0) AS BIGINT), e.population, {_rate('coalesce(t.cases, 0)', 'e.population')},
  {_rate('coalesce(t.deaths, 0)', 'e.population')}, a.std_cases, a.std_deaths
FROM eligible e JOIN adjusted a ON a.district_id = e.district_id LEFT JOIN totals t ON t.district_id = e.district_id"""

ALERT_PERIODS_SQL = f"""{_ELIGIBLE},
daily AS (SELECT district_id, report_date AS date, sum(cases) AS cases FROM facts GROUP BY 1, 2),
windows AS (
  SELECT e.district_id, c.date, {_rate('sum(d.cases)', 'any_value(e.population)')} AS incidence
  FROM eligible e CROSS JOIN calendar c
  JOIN daily d ON d.district_id = e.district_id AND d.date BETWEEN c.date - 6 AND c.date GROUP BY 1, 2
),
alerts AS (SELECT * FROM windows WHERE incidence > 50),
starts AS (
  SELECT a.district_id, a.date FROM alerts a
  WHERE NOT EXISTS (SELECT 1 FROM alerts b WHERE b.district_id = a.district_id AND b.date = a.date - 1)
),
runs AS (
  SELECT a.*, (SELECT max(s.date) FROM starts s WHERE s.district_id = a.district_id AND s.date <= a.date) AS start_date
  FROM alerts a
),
periods AS (
  SELECT district_id, start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days, max(incidence) AS peak
  FROM runs GROUP BY 1, 2
)
SELECT p.district_id, p.start_date, p.end_date, p.days, p.peak,
  (SELECT min(r.date) FROM runs r
   WHERE r.district_id = p.district_id AND r.start_date = p.start_date AND r.incidence = p.peak),
  CAST(coalesce((SELECT sum(d.cases) FROM daily d
   WHERE d.district_id = p.district_id AND d.date BETWEEN p.start_date AND p.end_date), 0) AS BIGINT)
FROM periods p"""

REPORTING_DELAYS_SQL = f"""{_ONSETS},
months AS (
  SELECT district_id, CAST(date_trunc('month', report_date) AS DATE) AS month, count(*) AS reports,
    count(delay) AS known, list_sort(list(delay) FILTER (WHERE delay IS NOT NULL)) AS delays
  FROM reports GROUP BY 1, 2
)
SELECT district_id, month, reports, known, CAST(delays[(known * 50 + 99) // 100] AS INTEGER),
  CAST(delays[(known * 90 + 99) // 100] AS INTEGER) FROM months"""

REPRODUCTION_SQL = f"""{_ONSETS},
split AS (SELECT group_id, report_date, cases, CASE WHEN delay <= 30 THEN delay END AS delay FROM reports),
known AS (SELECT group_id, delay, sum(cases) AS n FROM split WHERE delay IS NOT NULL GROUP BY 1, 2 HAVING sum(cases) > 0),
shares AS (SELECT k.group_id, k.delay, k.n / (SELECT sum(n) FROM known t WHERE t.group_id = k.group_id) AS share FROM known k),
placed AS (
  SELECT CAST(report_date - CAST(delay AS INTEGER) AS DATE) AS date, cases AS known, CAST(cases AS DOUBLE) AS estimated
  FROM split WHERE delay IS NOT NULL
  UNION ALL
  SELECT CAST(s.report_date - CAST(coalesce(h.delay, 0) AS INTEGER) AS DATE), 0, s.cases * coalesce(h.share, 1)
  FROM split s LEFT JOIN shares h ON h.group_id = s.group_id WHERE s.delay IS NULL
),
days AS (
  SELECT CAST(date AS DATE) AS date FROM calendar
  UNION SELECT CAST((SELECT min(date) FROM calendar) - CAST(i AS INTEGER) AS DATE) FROM range(1, 31) t(i)
  WHERE EXISTS (SELECT 1 FROM calendar)
),
per_day AS (
  SELECT d.date, coalesce(sum(p.known), 0) AS known, coalesce(sum(p.estimated), 0) AS estimated
  FROM days d LEFT JOIN placed p ON p.date = d.date GROUP BY 1
)
SELECT d.date, CAST(d.known AS BIGINT), d.estimated,
  CASE WHEN (SELECT min(date) FROM days) <= d.date - 10 THEN
    (SELECT sum(estimated) FROM per_day r WHERE r.date BETWEEN d.date - 6 AND d.date)
    / nullif((SELECT sum(estimated) FROM per_day r WHERE r.date BETWEEN d.date - 10 AND d.date - 4), 0) END
FROM per_day d"""

SITUATION_SQL = f"""{_ELIGIBLE},
areas AS (SELECT DISTINCT state_code, state_name FROM eligible UNION ALL SELECT 'ALL', NULL WHERE EXISTS (SELECT 1 FROM eligible)),
today AS (SELECT max(report_date) AS d FROM facts),
people AS (
  SELECT a.state_code, CAST(sum(e.population) AS BIGINT) AS population
  FROM areas a JOIN eligible e ON a.state_code IN ('ALL', e.state_code) GROUP BY 1
),
counts AS (
  SELECT a.state_code, sum(f.cases) AS cases, sum(f.deaths) AS deaths, sum(f.recoveries) AS recoveries,
    sum(f.cases) FILTER (WHERE f.report_date > t.d - 7) AS recent,
    sum(f.cases) FILTER (WHERE f.report_date BETWEEN t.d - 13 AND t.d - 7) AS prior
  FROM areas a JOIN eligible e ON a.state_code IN ('ALL', e.state_code)
  JOIN facts f ON f.district_id = e.district_id CROSS JOIN today t GROUP BY 1
)
SELECT a.state_code, a.state_name, t.d, {", ".join(f"CAST(coalesce(c.{c}, 0) AS BIGINT)" for c in ("cases", "deaths", "recoveries", "recent", "prior"))},
  p.population, {_rate('coalesce(c.recent, 0)', 'p.population')}
FROM areas a CROSS JOIN today t JOIN people p ON p.state_code = a.state_code
LEFT JOIN counts c ON c.state_code = a.state_code"""


ONSETS_WITHOUT_CAPITAL_SQL = f"""{BASE}
SELECT object_id AS report_id, {_date('ref_date')} AS onset_date FROM case_feed
WHERE is_onset = '1' AND {_date('ref_date')} IS NOT NULL
  AND object_id IN (SELECT report_id FROM facts WHERE district_id <> 11000)
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY line_no) = 1"""
