"""Replaced files, text files and refused loads: what a job sees is what lies there now."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from support import rows_of_spark, sample

from epiframe import queries
from epiframe.operators.dimensions import population_share
from epiframe.plans import publish
from epiframe.plans.ingest import RejectedLinesError
from epiframe.sources.inputs import TABLE_NAMES, RawInputs
from epiframe.sources.store import TableStore, TableSpec


def test_a_replaced_file_is_read_afresh(spark, tmp_path):
    folder = tmp_path / "inputs"
    folder.mkdir()
    for name in TABLE_NAMES:  # contents only: the sample may be read-only
        shutil.copyfile(f"{sample('sf0.001')}/{name}.parquet", folder / f"{name}.parquet")
    assert queries.dim_states(spark, str(folder)).count() == 16
    accepted = queries.control_totals(spark, str(folder)).first()["accepted"]
    postal = spark.read.parquet(f"{folder}/postal_codes.parquet").where("state_code in ('HH', 'SL', 'BE', 'HB')")
    postal.write.parquet(f"{tmp_path}/fewer")
    left = postal.select("state_code").distinct().count()
    os.remove(folder / "postal_codes.parquet")
    shutil.copytree(tmp_path / "fewer", folder / "postal_codes.parquet")
    assert left < 16 and queries.dim_states(spark, str(folder)).count() == left
    assert queries.control_totals(spark, str(folder)).first()["accepted"] < accepted
    built = {r.table_name: r.rows for r in queries.build_dimensions(spark, str(folder)).collect()}
    assert built["states"] == left


def test_text_files_give_the_same_facts_and_rejects(spark, tmp_path):
    stored = RawInputs.from_folder(spark, sample("sf0.001"))
    for name in ("case_feed", "postal_codes", "population_wide", "demographic_groups", "hospital_beds"):
        table = getattr(stored, name).toPandas()
        if "line_no" in table:
            table = table.sort_values("line_no").drop(columns="line_no")
        plain = name == "hospital_beds"
        for column in ("object_id", "district_code", *(f"{s}_{i}" for s in "mw" for i in range(6))):
            if column in table and table[column].dtype == float:
                table[column] = table[column].astype("Int64")
        table.to_csv(tmp_path / f"{name}.csv", index=False, header=not plain, sep=";" if plain else ",")
    text = RawInputs.from_text(spark, str(tmp_path))
    results = []
    for inputs in (stored, text):
        store = publish.open_store(TableStore.in_shared_folder(spark))
        sizes = rows_of_spark(publish.build_dimensions(store, inputs))
        facts = publish.ingest_reports(store, inputs.case_feed)
        rejects = store.table("feed_rejects").groupBy("reason").count()
        results.append((sizes, sorted(rows_of_spark(facts)), sorted(rows_of_spark(rejects))))
        assert not os.path.exists(f"{store.root}/_stage") or not os.listdir(f"{store.root}/_stage")
    assert results[0] == results[1]


def test_lines_without_a_usable_id_are_rejected(spark):
    inputs = RawInputs.from_folder(spark, sample("sf0.001"))
    store = publish.open_store(TableStore.in_shared_folder(spark))
    publish.build_dimensions(store, inputs)
    line = F.col("line_no")
    bad = F.when(line == 2, "x1").when(line == 3, None).otherwise(F.col("object_id").cast("string"))
    publish.ingest_reports(store, inputs.case_feed.withColumn("object_id", bad))
    refused = store.table("feed_rejects").where("reason = 'bad_id'")
    assert sorted(r.line_no for r in refused.collect()) == [2, 3]


def test_a_refused_strict_load_writes_nothing(spark):
    inputs = RawInputs.from_folder(spark, sample("sf0.001"))
    store = publish.open_store(TableStore.in_shared_folder(spark))
    publish.build_dimensions(store, inputs)
    files = sorted(os.walk(store.root.removeprefix("file:")))
    with pytest.raises(RejectedLinesError):
        publish.ingest_reports(store, inputs.case_feed, strict=True)
    assert sorted(os.walk(store.root.removeprefix("file:"))) == files


def test_a_delete_reaches_tables_declared_later(spark):
    inputs = RawInputs.from_folder(spark, sample("sf0.001"))
    store = publish.open_store(TableStore.in_shared_folder(spark))
    publish.build_dimensions(store, inputs)
    rows = spark.createDataFrame([(11000, "a"), (1001, "b"), (None, "c")], "district_id int, note string")
    key = {("district_id",): ("districts", ("district_id",), "cascade")}
    store.create_tables([TableSpec("notes", rows.schema, ("district_id",), key)])
    store.publish("notes", rows)
    assert publish.delete_rows(store, "districts", F.col("district_id") == 11000)["notes"] == 1
    assert sorted(r.note for r in store.table("notes").collect()) == ["b", "c"]


def test_shares_of_an_empty_population_are_null(spark):
    nobody = spark.createDataFrame([("m00_04", 0)], "group_id string, population int")
    assert population_share(nobody).first()["population_share"] is None
