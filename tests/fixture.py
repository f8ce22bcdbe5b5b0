"""A hand-worked miniature of the five raw inputs, with expected results.

All names, places and counts are made up for the tests. The feed holds one of each
kind of line: capital boroughs, a correction, unknown sex, unknown age, an unknown
district, a district without population and a repeated report id.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from epiframe.sources.inputs import RawInputs

FEED_SCHEMA = (
    "object_id bigint, state_id string, state_name string, district_name string, age_group string, "
    "sex string, n_cases string, n_deaths string, report_date string, district_code string, "
    "data_as_of string, new_case string, ref_date string, n_recovered string, is_onset string, line_no bigint"
)
POSTAL_SCHEMA = (
    "zipcode string, place string, state string, state_code string, province string, community string, "
    "community_code string, latitude double, longitude double, line_no bigint"
)
POPULATION_SCHEMA = (
    "district_code int, m_0 int, m_1 int, m_2 int, m_3 int, m_4 int, m_5 int, "
    "w_0 int, w_1 int, w_2 int, w_3 int, w_4 int, w_5 int, line_no bigint"
)
GROUP_SCHEMA = "group_id string, sex string, age_from int, age_to int, age_label string"
HOSPITAL_SCHEMA = "ref_date string, district_code string, district_name string, hospitals string, beds string, line_no bigint"

POSTAL_ROWS = [
    ("24937", "Fjordby", "Nordland", "NL", None, "Fjordby", "01001", None, None, 2),
    ("24937", "Fjordby", "Nordland", "NL", None, "Fjordby", "01001", None, None, 3),
    ("24103", "Kielhafen", "Nordland", "NL", None, "Kielhafen", "01002", None, None, 4),
    ("24105", "Kielhafen", "Nordland", "NL", None, "Kielhafen Stadt", "01002", None, None, 5),
    ("10115", "Hauptstadt", "Hauptland", "HL", None, "Hauptstadt", "11000", None, None, 6),
    ("01067", "Leerdorf", "Ostland", "OL", None, "Leerdorf", "14999", None, None, 7),
]
POPULATION_ROWS = [
    (1001, *range(1, 13), 2),
    (1002, *range(10, 130, 10), 3),
    (11000, *range(100, 1300, 100), 4),
]
GROUP_ROWS = [
    (f"{sex}{band}", sex, lo, hi, label)
    for sex in ("m", "w")
    for band, lo, hi, label in (
        ("00_04", 0, 4, "A00-A04"),
        ("05_14", 5, 14, "A05-A14"),
        ("15_34", 15, 34, "A15-A34"),
        ("35_59", 35, 59, "A35-A59"),
        ("60_79", 60, 79, "A60-A79"),
        ("80_pl", 80, 125, "A80+"),
    )
]


def feed_row(object_id, district, sex, age, date, cases, deaths, recovered, line_no):
    return (
        object_id, None, None, None, age, sex, str(cases), str(deaths), date, district,
        "snapshot", "0", date, str(recovered), "0", line_no,
    )


FEED_ROWS = [
    feed_row(1, "01001", "M", "A15-A34", "2020/03/01 00:00:00", 2, 0, 1, 2),
    feed_row(2, "01001", "W", "A80+", "2020/03/01 00:00:00", 1, 1, 0, 3),
    feed_row(3, "11004", "W", "A35-A59", "2020/03/03 00:00:00", 4, 0, 4, 4),
    feed_row(4, "11012", "M", "A15-A34", "2020/03/03 00:00:00", 3, 0, 0, 5),
    feed_row(5, "01001", "M", "A15-A34", "2020/03/08 00:00:00", 5, 0, -1, 6),
    feed_row(6, "01001", "W", "A05-A14", "2020/03/09 00:00:00", -1, 0, 0, 7),
    feed_row(7, "01001", "unbekannt", "A15-A34", "2020/03/02 00:00:00", 7, 0, 0, 8),
    feed_row(8, "01001", "M", "unbekannt", "2020/03/02 00:00:00", 7, 0, 0, 9),
    feed_row(9, "99999", "M", "A15-A34", "2020/02/20 00:00:00", 7, 0, 0, 10),
    feed_row(10, "14999", "M", "A60-A79", "2020/03/03 00:00:00", 6, 0, 0, 11),
    feed_row(1, "01002", "M", "A15-A34", "2020/03/04 00:00:00", 9, 0, 0, 12),
]
HOSPITAL_ROWS = [
    ("31.12.2019", "01001", "Fjordby", "1", "300", 1),
    ("31.12.2019", "01002", "Kielhafen", "-", "-", 2),
    ("31.12.2019", "11000", "Hauptstadt", "40", "9000", 3),
]


def raw_inputs(spark: SparkSession, feed_rows=None, hospital_rows=None) -> RawInputs:
    return RawInputs(
        spark.createDataFrame(FEED_ROWS if feed_rows is None else feed_rows, FEED_SCHEMA),
        spark.createDataFrame(POSTAL_ROWS, POSTAL_SCHEMA),
        spark.createDataFrame(POPULATION_ROWS, POPULATION_SCHEMA),
        spark.createDataFrame(GROUP_ROWS, GROUP_SCHEMA),
        spark.createDataFrame(HOSPITAL_ROWS if hospital_rows is None else hospital_rows, HOSPITAL_SCHEMA),
    )
