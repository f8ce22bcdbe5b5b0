"""Report versions over snapshots, facts by month, and ids that earlier batches hold."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from epiframe.plans.history import add_snapshot, report_versions, reports_known_on
from epiframe.sources.months import read_months, write_by_month
from epiframe.streaming.ingest_stream import batches_that_may_hold, id_filter

FACTS = "report_id bigint, district_id int, group_id string, report_date date, cases int, deaths int, recoveries int"

NAMES = [column.split()[0] for column in FACTS.split(", ")]


def _report(number: int, cases: int = 1, deaths: int | None = 0, day: dt.date | None = dt.date(2021, 1, 5)) -> tuple:
    return number, 1, "m15_34", day, cases, deaths, 0


def test_every_snapshot_can_be_read_back(spark, tmp_path):
    source, root = random.Random(4), str(tmp_path / "history")
    days = [dt.date(2021, 1, 1) + dt.timedelta(7 * i) for i in range(5)]
    taken = {}
    for day in days:
        taken[day] = {_report(i, source.randint(1, 2), source.choice([0, None])) for i in range(40) if source.random() < 0.7}
        for _ in range(2):  # again: nothing changes
            add_snapshot(spark.createDataFrame(sorted(taken[day], key=str), FACTS), day, root)
    assert {tuple(r) for r in reports_known_on(spark, root, days[0] - dt.timedelta(1)).collect()} == set()
    for day in days:
        for later in (0, 6):
            found = reports_known_on(spark, root, day + dt.timedelta(later)).collect()
            assert len(found) == len(taken[day]) and {tuple(r) for r in found} == taken[day]
    versions = report_versions(spark, root).collect()
    expected = set()
    for number in range(40):
        held = [next((r for r in taken[day] if r[0] == number), None) for day in days]
        for i, row in enumerate(held):
            if row and (i == 0 or held[i - 1] != row):
                end = next((k for k in range(i, 5) if held[k] != row), None)
                expected.add((number, days[i], end and days[end], *row[1:]))
    assert len(versions) == len(expected) and {tuple(r) for r in versions} == expected
    with pytest.raises(ValueError, match="before the latest"):
        add_snapshot(spark.createDataFrame([], FACTS), days[2], root)


def test_the_latest_snapshot_can_be_corrected(spark, tmp_path):
    root = str(tmp_path / "history")
    for day, cases in ((1, 1), (2, 5), (2, 1)):
        add_snapshot(spark.createDataFrame([_report(1, cases)], FACTS), dt.date(2021, 1, day), root)
    assert [tuple(r)[:3] for r in report_versions(spark, root).collect()] == [(1, dt.date(2021, 1, 1), None)]


def test_a_date_range_reads_only_its_months(spark, tmp_path):
    days = [dt.date(2020, 1, 1) + dt.timedelta(9 * i) for i in range(60)] + [None]
    facts = [_report(i, day=day) for i, day in enumerate(days)]
    path = str(tmp_path / "months")
    write_by_month(spark.createDataFrame(facts, FACTS), path)
    low, high = dt.date(2020, 4, 15), dt.date(2020, 6, 3)
    for limits in ((low, high), (low, None), (None, high), (None, None)):
        inside = {r for r in facts if limits == (None, None) or r[3] and (limits[0] or r[3]) <= r[3] <= (limits[1] or r[3])}
        assert {tuple(r) for r in read_months(spark, path, *limits).select(NAMES).collect()} == inside
    ranged = read_months(spark, path, low, high)
    assert "PartitionFilters: [isnotnull(month" in ranged._jdf.queryExecution().toString()
    files = {r[0].split("month=")[1][:7] for r in ranged.select(F.input_file_name()).collect()}
    assert files == {"2020-04", "2020-05", "2020-06"}


def test_a_large_part_of_a_month_is_divided_before_it_is_sorted(spark, tmp_path):
    names = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    usual = [spark.conf.get(name) for name in names]
    reports = spark.range(0, 40_000, 1, 8).selectExpr("id as report_id", "date'2020-04-01' as report_date", *[
        f"{column} as {name}" for name, column in (("district_id", "1"), ("group_id", "'a'"), ("cases", "rand(1)"))
    ])
    try:
        for name, value in zip(names, ("1", "64k")):
            spark.conf.set(name, value)
        write_by_month(reports, str(tmp_path / "months"))
    finally:
        for name, value in zip(names, usual):
            spark.conf.set(name, value)
    stored = read_months(spark, str(tmp_path / "months"))
    assert stored.select(F.input_file_name()).distinct().count() > 3
    assert stored.select("report_id").distinct().count() == stored.count() == 40_000


def test_only_batches_that_hold_an_id_are_named(spark):
    def ids(numbers):
        return spark.createDataFrame([(i,) for i in numbers], "object_id bigint")

    held = {0: range(5000), 1: range(5000, 5040), 2: range(90_000, 90_500), 3: range(0)}
    filters = [id_filter(ids(numbers)).withColumn("batch", F.lit(batch)) for batch, numbers in held.items()]
    stored = filters[0].union(filters[1]).union(filters[2]).union(filters[3]).persist()
    assert set(batches_that_may_hold(ids([17, 5039]), stored)) >= {0, 1}
    assert all(0 in batches_that_may_hold(ids([i]), stored) for i in (0, 4999))
    wrong = batches_that_may_hold(ids(range(200_000, 200_010)), stored)
    assert len(wrong) < 3 and batches_that_may_hold(ids([]), stored) == []


def test_an_id_sets_bits_in_one_word_of_a_filter(spark):
    for number in range(0, 50, 10):
        words = id_filter(spark.createDataFrame([(number,)], "object_id bigint")).collect()
        assert len(words) == 1 and words[0].word < words[0].bits // 64
