"""Stored tables: versions, strict loads, deletes, appends, CSV and JDBC round trips."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from epiframe.indicator_sql import SITUATION_SQL
from epiframe.operators.keys import partitions_for
from epiframe.plans import indicators, publish
from epiframe.plans.context import CaseData
from epiframe.plans.ingest import RejectedLinesError
from epiframe.sources.csv import read_csv, read_positional, write_csv
from epiframe.sources.inputs import RawInputs
from epiframe.sources.store import TableSpec, TableStore, ensure_shared_folder
from fixture import FEED_ROWS, feed_row, raw_inputs
from support import assert_same_rows, duck_for, rows_of_duck, rows_of_spark, sample


def _scratch(spark, prefix):
    return os.path.join(ensure_shared_folder(spark).removeprefix("file:"), f"{prefix}-{uuid.uuid4().hex[:8]}")


@pytest.fixture()
def store(spark):
    s = publish.open_store(TableStore.in_shared_folder(spark))
    publish.build_dimensions(s, raw_inputs(spark))
    return s


def test_build_dimensions_counts(spark):
    s = publish.open_store(TableStore.in_shared_folder(spark))
    counts = [tuple(r) for r in publish.build_dimensions(s, raw_inputs(spark)).collect()]
    assert counts == [
        ("states", 3), ("districts", 4), ("postal_areas", 5),
        ("district_postal", 5), ("demographic_groups", 12), ("population", 36),
    ]


def test_publish_switches_versions_and_keeps_the_old(spark, store):
    inputs = raw_inputs(spark)
    publish.ingest_reports(store, inputs.case_feed)
    first = store.location("report_facts")
    publish.ingest_reports(store, inputs.case_feed)
    second = store.location("report_facts")
    assert first != second
    assert spark.read.parquet(first).count() == spark.read.parquet(second).count() == 7


def test_measure_views_hold_positive_counts(spark, store):
    publish.ingest_reports(store, raw_inputs(spark).case_feed)
    assert store.sql("SELECT count(*) FROM cases").first()[0] == 6
    assert store.sql("SELECT count(*) FROM deaths").first()[0] == 1
    assert store.sql("SELECT count(*) FROM recoveries").first()[0] == 2


def test_strict_load_leaves_old_facts(spark, store):
    clean = [r for r in FEED_ROWS if r[-1] in (2, 3, 4)]
    publish.ingest_reports(store, spark.createDataFrame(clean, raw_inputs(spark).case_feed.schema), strict=True)
    before = sorted(tuple(r) for r in store.table("report_facts").collect())
    assert len(before) == 3
    with pytest.raises(RejectedLinesError) as err:
        publish.ingest_reports(store, raw_inputs(spark).case_feed, strict=True)
    assert err.value.rejected == 4
    assert sorted(tuple(r) for r in store.table("report_facts").collect()) == before


def test_cascade_delete(spark, store):
    inputs = raw_inputs(spark)
    publish.load_hospitals(store, inputs.hospital_beds.select("line_no", "district_code", "hospitals", "beds"))
    publish.ingest_reports(store, inputs.case_feed)
    deleted = publish.delete_rows(store, "districts", F.col("district_id") == 11000)
    assert deleted["districts"] == 1 and deleted["report_facts"] == 2
    assert deleted["population"] == 12 and deleted["hospitals"] == 1 and deleted["district_postal"] == 1
    assert sorted(r[0] for r in store.table("report_facts").select("report_id").collect()) == [1, 2, 5, 6, 10]
    assert store.table("postal_areas").count() == 5 and store.table("states").count() == 3
    assert store.sql("SELECT count(*) FROM cases WHERE report_id IN (3, 4)").first()[0] == 0


def test_restricted_delete_changes_nothing(spark, store):
    publish.ingest_reports(store, raw_inputs(spark).case_feed)
    states = sorted(tuple(r) for r in store.table("states").collect())
    with pytest.raises(publish.ReferencedRowsError, match="districts"):
        publish.delete_rows(store, "states", F.col("state_code") == "HL")
    with pytest.raises(publish.ReferencedRowsError, match="report_facts"):
        publish.delete_rows(store, "demographic_groups", F.col("group_id") == "m15_34")
    assert sorted(tuple(r) for r in store.table("states").collect()) == states
    assert store.table("population").count() == 36


def test_hospital_load_is_all_or_nothing(spark, store):
    rows = [("x", "01001", "a", "1", "10", 1), ("x", "01002", "b", "2", "-", 2)]
    bad = spark.createDataFrame(rows, "ref_date string, district_code string, district_name string, "
                                      "hospitals string, beds string, line_no bigint")
    with pytest.raises(publish.InvalidHospitalLinesError):
        publish.load_hospitals(store, bad.select("line_no", "district_code", "hospitals", "beds"))
    assert store.table("hospitals").count() == 0


def test_append_matches_columns_by_position(spark, store):
    store.create_tables([TableSpec("pairs", publish.SPECS["hospitals"].schema, ())])
    store.append("pairs", spark.createDataFrame([(1, 2, 3)], "c int, b int, a int"))
    store.append("pairs", spark.createDataFrame([(4, 5, 6)], "x int, y int, z int"))
    assert sorted(tuple(r) for r in store.table("pairs").collect()) == [(1, 2, 3), (4, 5, 6)]


def test_csv_round_trip_keeps_text(spark):
    # Made-up values with separators, quotes, apostrophes, blanks and non-ASCII letters.
    rows = [("a,b", "it's", ' "q" ', "Fjörd"), (None, "", "x", "line")]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string, c4 string")
    folder = _scratch(spark, "csv")
    path = write_csv(df, folder)
    back = read_csv(spark, path, line_numbers="line_no").orderBy("line_no").collect()
    assert [r["line_no"] for r in back] == [2, 3]
    assert tuple(back[0])[:4] == ("a,b", "it's", ' "q" ', "Fjörd")
    assert back[1]["c3"] == "x" and back[1]["c1"] is None


def test_positional_read_numbers_lines(spark):
    folder = _scratch(spark, "positional")
    os.makedirs(folder)
    with open(os.path.join(folder, "beds.csv"), "w", encoding="utf-8") as fh:
        for i in range(1, 6):
            fh.write(f"31.12.2019;0100{i};Ort {i};{i};{i * 100}\n")
    df = read_positional(spark, folder, {1: "district_code", 3: "hospitals", 4: "beds"})
    rows = [tuple(r) for r in df.orderBy("line_no").collect()]
    assert rows[0] == (1, "01001", "1", "100") and rows[-1] == (5, "01005", "5", "500")


def test_report_csv_export_round_trip(spark):
    from epiframe.plans import reports
    from epiframe.plans.context import CaseData

    data = CaseData(spark, raw_inputs(spark))
    report = reports.case_report(data.cube, data.districts, data.states, data.groups, data.population,
                                 level="state", older_than=14, younger_than=80)
    path = write_csv(report, _scratch(spark, "export"), order_by=["state_code", "state_name", "date"])
    text = open(path.removeprefix("file:"), encoding="utf-8").read().splitlines()
    assert text[0] == "state_code,state_name,date,cases,deaths,recoveries,total_population,target_population"
    assert text[1].startswith("HL,Hauptland,2020-03-01,")
    assert len(text) == 1 + report.count()


def test_snapshot_replacement(spark, store):
    inputs = raw_inputs(spark)
    publish.ingest_reports(store, inputs.case_feed)
    old = store.table("report_facts").where(F.col("report_date") < F.lit(dt.date(2020, 3, 5)))
    store.publish("report_facts", old.withColumn("cases", F.col("cases") + 1))
    assert store.table("report_facts").count() == 5
    publish.ingest_reports(store, inputs.case_feed)
    got = {r["report_id"]: r["cases"] for r in store.table("report_facts").collect()}
    assert got == {1: 2, 2: 1, 3: 4, 4: 3, 5: 5, 6: 0, 10: 6}


def test_feed_with_extra_bad_lines(spark, store):
    # Made-up corrupt lines: impossible date, text count, blank district.
    extra = [
        feed_row(20, "01001", "M", "A15-A34", "2020/02/30 00:00:00", 1, 0, 0, 20),
        feed_row(21, "01001", "M", "A15-A34", "2020/03/02 00:00:00", "zwei", 0, 0, 21),
        feed_row(22, "", "M", "A15-A34", "2020/03/02 00:00:00", 1, 0, 0, 22),
    ]
    publish.ingest_reports(store, spark.createDataFrame(FEED_ROWS + extra, raw_inputs(spark).case_feed.schema))
    reasons = {r["line_no"]: r["reason"] for r in store.table("feed_rejects").collect()}
    assert reasons[20] == "bad_date" and reasons[21] == "bad_count" and reasons[22] == "bad_district"


def test_a_later_session_reports_from_the_published_folder(spark):
    inputs = RawInputs.from_folder(spark, sample("sf0.001"))
    store = publish.open_store(TableStore.in_shared_folder(spark))
    publish.build_dimensions(store, inputs)
    publish.ingest_reports(store, inputs.case_feed)
    later = TableStore.open(spark.newSession(), store.root)
    assert later.specs == store.specs
    assert later.sql("SELECT sum(n) FROM cases").first() == store.sql("SELECT sum(n) FROM cases").first()
    data = CaseData.from_store(later)
    situation = indicators.situation(data.cube, data.eligible)
    assert_same_rows(rows_of_spark(situation), rows_of_duck(duck_for(sample("sf0.001")), SITUATION_SQL))
    later.publish("report_facts", later.table("report_facts").limit(5))
    assert TableStore.open(spark, store.root).table("report_facts").count() == 5


def test_an_empty_folder_holds_no_tables(spark):
    root = TableStore.in_shared_folder(spark).root
    with pytest.raises(FileNotFoundError):
        TableStore.open(spark, root)


def test_inserted_rows_must_keep_the_keys(spark, store):
    rows = spark.createDataFrame(
        [(1001, "late", 5), (1001, "first", 2), (1002, "stored", 3), (99, "no such district", 1), (None, "none", 4)],
        "district_id int, note string, line_no int",
    )
    to_districts = {("district_id",): ("districts", ("district_id",), publish.CASCADE)}
    store.create_tables([TableSpec("notes", rows.drop("line_no").schema, ("district_id",), to_districts)])
    assert publish.insert_rows(store, "notes", rows.where("note = 'stored'"), "line_no") == 0
    assert publish.insert_rows(store, "notes", rows, "line_no") == 4
    assert sorted(r.note for r in store.table("notes").collect()) == ["first", "stored"]


def test_tables_of_one_job_switch_together(spark, store, monkeypatch):
    publish.ingest_reports(store, raw_inputs(spark).case_feed)
    before = {name: store.table(name).count() for name in ("districts", "report_facts", "population")}

    def stopped(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, "_record", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        publish.delete_rows(store, "districts", F.col("district_id") == 11000)
    later = TableStore.open(spark, store.root)
    assert {name: later.table(name).count() for name in before} == before


def test_large_tables_are_joined_in_more_partitions(spark):
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    with partitions_for(spark, 4000, rows_per_partition=100):
        assert spark.conf.get(name) == "40"
    with partitions_for(spark, 300, rows_per_partition=100):
        assert spark.conf.get(name) == usual
    with pytest.raises(ValueError), partitions_for(spark, 4000, rows_per_partition=100):
        raise ValueError
    assert spark.conf.get(name) == usual


def test_partitions_of_large_tables_are_not_put_together_without_bound(spark):
    # Hashes don't compress, so these 600,000 rows take some 17 MB on disk.
    rows = spark.range(600_000).select("id", F.xxhash64("id").alias("a"), F.xxhash64(F.col("id") + 1).alias("b"), F.rand(1).alias("c"))
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    usual = spark.conf.get(name)
    with partitions_for(spark, 600_000, rows_per_partition=20_000, joined_size="1m"):
        dealt = rows.repartition("id").groupBy(F.spark_partition_id())
        per_task = dealt.agg(F.count("id").alias("count"), F.max("a"), F.max("b"), F.max("c")).collect()
    assert sum(r["count"] for r in per_task) == 600_000
    assert max(r["count"] for r in per_task) <= 60_000
    assert spark.conf.get(name) == usual


def test_rows_are_added_and_deleted_in_as_many_partitions_as_the_tables_need(spark, monkeypatch):
    name, seen = "spark.sql.shuffle.partitions", []
    usual = spark.conf.get(name)
    monkeypatch.setattr(publish, "partitions_for", lambda session, rows: partitions_for(session, rows, 1))
    store = TableStore.in_shared_folder(spark)
    days = StructType([StructField("day", LongType())])
    store.create_tables([TableSpec("days", days, ("day",)), TableSpec("notes", days, ("day",), {("day",): ("days", ("day",), "cascade")})])
    store.append("days", spark.range(30).toDF("day"))
    stage = store.stage
    monkeypatch.setattr(store, "stage", lambda *given: seen.append(spark.conf.get(name)) or stage(*given))
    assert publish.insert_rows(store, "notes", spark.range(20, 40).selectExpr("id as day", "id as line_no"), "line_no") == 10
    assert seen == ["30"]
    assert publish.delete_rows(store, "days", F.col("day") >= 25) == {"days": 5, "notes": 5}
    assert spark.conf.get(name) == usual
