"""Parsing expressions against plain-Python versions on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from epiframe.functions import derive_group_id, int_text, parse_report_date

INT_RE = re.compile(r"^\s*([+-]?[0-9]+)\s*$", re.ASCII)
DATE_RE = re.compile(r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$", re.ASCII)


def int_reference(s):
    if s is None:
        return None
    m = INT_RE.match(s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def date_reference(s):
    if s is None:
        return None
    m = DATE_RE.match(s[:10])
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def group_reference(sex, age):
    if sex is None or age is None:
        return None
    runs = re.findall(r"[0-9]+", age, re.ASCII)
    if len(runs) == 2:
        return sex.lower() + runs[0] + "_" + runs[1]
    if len(runs) == 1:
        return sex.lower() + "80_pl"
    return "-1"


int_text_values = st.one_of(
    st.none(),
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.builds(lambda a, n, b: f"{a}{n}{b}", st.sampled_from(["", " ", "  ", "+", "-"]), st.integers(0, 10**6),
              st.sampled_from(["", " ", ".0", "x"])),
    st.text(alphabet="0123456789+- .ax", max_size=8),
)
date_values = st.one_of(
    st.none(),
    st.builds(
        lambda y, m, d, sep, tail: f"{y:04d}{sep}{m}{sep}{d}{tail}",
        st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32),
        st.sampled_from(["/", "-", "."]), st.sampled_from(["", " 00:00:00", "x"]),
    ),
    st.builds(
        lambda y, m, d, tail: f"{y:04d}/{m:02d}/{d:02d}{tail}",
        st.integers(1900, 2100), st.integers(1, 12), st.integers(1, 31), st.sampled_from(["", " 00:00:00"]),
    ),
)
age_values = st.one_of(st.none(), st.text(alphabet="A0123456789+- ku", max_size=10))
sex_values = st.one_of(st.none(), st.sampled_from(["M", "W", "m", "w", " W", "unbekannt", "Ｍ"]))

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(int_text_values, min_size=1, max_size=40))
def test_int_text_matches_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(int_text("s")).collect()]
    assert got == [int_reference(v) for v in values]


@SETTINGS
@given(st.lists(date_values, min_size=1, max_size=40))
def test_report_date_matches_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_report_date("s")).collect()]
    assert got == [date_reference(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(sex_values, age_values), min_size=1, max_size=40))
def test_group_id_matches_reference(spark, values):
    df = spark.createDataFrame(values, "sex string, age string")
    got = [r[0] for r in df.select(derive_group_id("sex", "age")).collect()]
    assert got == [group_reference(s, a) for s, a in values]
