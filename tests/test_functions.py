"""Column expressions on small hand-made values, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest

from epiframe.functions import (
    derive_group_id,
    int_text,
    merge_district_range,
    parse_report_date,
    share_ratio,
)


def _eval(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) if not isinstance(v, tuple) else v for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


INT_CASES = [
    ("12", 12), (" 12 ", 12), ("+5", 5), ("-1", -1), ("0", 0), ("00012", 12),
    ("2147483647", 2147483647), ("2147483648", None), ("-2147483649", None),
    ("1.0", None), ("", None), (None, None), ("NA", None), ("zwei", None),
    ("１２", None), ("1e3", None), ("+ 5", None), ("--1", None),
]


def test_int_text(spark):
    got = _eval(spark, [v for v, _ in INT_CASES], "s string", int_text("s"))
    assert got == [e for _, e in INT_CASES]


DATE_CASES = [
    ("2020/04/14 00:00:00", dt.date(2020, 4, 14)),
    ("2020/4/14", dt.date(2020, 4, 14)),
    ("2020/4/1", dt.date(2020, 4, 1)),
    ("2020-04-14 00:00:00", None),
    ("14.04.2020", None),
    ("2020/02/30 00:00:00", None),
    ("2020/13/01 00:00:00", None),
    ("2020/02/29 00:00:00", dt.date(2020, 2, 29)),
    ("2021/02/29 00:00:00", None),
    ("2020/4/14 00:00:00", None),  # the first ten characters end in a blank
    ("", None),
    (None, None),
]


def test_parse_report_date(spark):
    got = _eval(spark, [v for v, _ in DATE_CASES], "s string", parse_report_date("s"))
    assert got == [e for _, e in DATE_CASES]


GROUP_CASES = [
    (("M", "A15-A34"), "m15_34"),
    (("W", "A80+"), "w80_pl"),
    (("M", "A60+"), "m80_pl"),
    (("M", "A5-A14"), "m5_14"),
    (("M", "A15 - A34"), "m15_34"),
    (("unbekannt", "A00-A04"), "unbekannt00_04"),
    (("M", "unbekannt"), "-1"),
    (("M", "A1-A2-A3"), "-1"),
    ((" W", "A15-A34"), " w15_34"),
    (("Ｍ", "A15-A34"), "ｍ15_34"),
    ((None, "A15-A34"), None),
    (("M", None), None),
]


def test_derive_group_id(spark):
    got = _eval(spark, [v for v, _ in GROUP_CASES], "sex string, age string", derive_group_id("sex", "age"))
    assert got == [e for _, e in GROUP_CASES]


def test_merge_district_range(spark):
    values = [10999, 11000, 11001, 11999, 12000, -1, None]
    got = _eval(spark, values, "d int", merge_district_range("d"))
    assert got == [10999, 11000, 11000, 11000, 12000, -1, None]


def test_share_ratio(spark):
    df = spark.createDataFrame([(2, 3), (0, 0), (5, 0)], "g long, t long")
    rows = df.select(share_ratio("g", "t", 0).alias("plain"), share_ratio("g", "t", 1).alias("plus")).collect()
    assert rows[0]["plain"] == pytest.approx(2 / 3) and rows[0]["plus"] == pytest.approx(0.5)
    assert rows[1]["plain"] is None and rows[1]["plus"] == 0.0
    assert rows[2]["plain"] is None and rows[2]["plus"] == 5.0


def test_expressions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("M", "A15-A34", "2020/04/14", "7")], "sex string, age string, d string, n string")
    plan = df.select(
        derive_group_id("sex", "age"), parse_report_date("d"), int_text("n")
    )._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
