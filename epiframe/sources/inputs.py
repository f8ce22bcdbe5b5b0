"""Raw inputs of the case-surveillance jobs.

The jobs receive five inputs: the daily case feed snapshot and four reference files
(postal geography, population by district and band, demographic group definitions and
hospital statistics). In a deployment they arrive as text files and are read with
:mod:`epiframe.sources.csv`; here they may also be Parquet copies of those files, one
table per input, with the same columns as text plus ``line_no``, the row's line in its
source file (it fixes source order, so "first line wins" means lowest ``line_no``).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.sources.csv import read_csv, read_positional, with_line_numbers

# Columns of each raw input, in file order, as the jobs receive them.
CASE_FEED_COLUMNS = (
    "object_id", "state_id", "state_name", "district_name", "age_group", "sex",
    "n_cases", "n_deaths", "report_date", "district_code", "data_as_of", "new_case",
    "ref_date", "n_recovered", "is_onset", "line_no",
)
POSTAL_COLUMNS = (
    "zipcode", "place", "state", "state_code", "province", "community",
    "community_code", "latitude", "longitude", "line_no",
)
POPULATION_COLUMNS = (
    "district_code",
    "m_0", "m_1", "m_2", "m_3", "m_4", "m_5",
    "w_0", "w_1", "w_2", "w_3", "w_4", "w_5",
    "line_no",
)
GROUP_COLUMNS = ("group_id", "sex", "age_from", "age_to", "age_label")
HOSPITAL_COLUMNS = ("ref_date", "district_code", "district_name", "hospitals", "beds", "line_no")

TABLE_NAMES = ("case_feed", "postal_codes", "population_wide", "demographic_groups", "hospital_beds")

# Declared schemas of the inputs, so reading them needs no schema discovery.
SCHEMAS = {
    "case_feed": (
        "object_id bigint, state_id string, state_name string, district_name string, age_group string, "
        "sex string, n_cases string, n_deaths string, report_date string, district_code string, "
        "data_as_of string, new_case string, ref_date string, n_recovered string, is_onset string, "
        "line_no bigint"
    ),
    "postal_codes": (
        "zipcode string, place string, state string, state_code string, province string, community string, "
        "community_code string, latitude double, longitude double, line_no bigint"
    ),
    "population_wide": (
        "district_code int, m_0 int, m_1 int, m_2 int, m_3 int, m_4 int, m_5 int, "
        "w_0 int, w_1 int, w_2 int, w_3 int, w_4 int, w_5 int, line_no bigint"
    ),
    "demographic_groups": "group_id string, sex string, age_from int, age_to int, age_label string",
    "hospital_beds": (
        "ref_date string, district_code string, district_name string, hospitals string, beds string, line_no bigint"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table stored as ``<folder>/<name>.parquet`` with its declared schema."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(os.path.join(folder, f"{name}.parquet"))


@dataclass(frozen=True)
class RawInputs:
    """The five raw inputs, as lazily read DataFrames."""

    case_feed: DataFrame
    postal_codes: DataFrame
    population_wide: DataFrame
    demographic_groups: DataFrame
    hospital_beds: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "RawInputs":
        """Read all inputs from a folder holding one Parquet table per input."""
        return cls(*(read_table(spark, folder, name) for name in TABLE_NAMES))

    @classmethod
    def from_text(cls, spark: SparkSession, folder: str) -> "RawInputs":
        """Read all inputs from delimited text files, ``<folder>/<name>.csv``.

        The hospital file has no header and separates its fields by semicolons; the others
        have a header and commas. A table may also be a folder of such files; those then need
        a ``line_no`` column that fixes the order of all lines. Feed values stay text, for its jobs check them line by
        line; reference values that don't fit their declared type become null.
        """
        tables = []
        for name in TABLE_NAMES:
            path = os.path.join(folder, f"{name}.csv")
            if name == "hospital_beds":
                fields = dict(enumerate(HOSPITAL_COLUMNS[:-1]))
                table = read_positional(spark, path, fields).select(*HOSPITAL_COLUMNS)
            else:
                table = read_csv(spark, path)
                if "line_no" not in table.columns:
                    table = with_line_numbers(table, first_line=2)
            if name != "case_feed":
                declared = [column.split() for column in SCHEMAS[name].split(", ")]
                table = table.select(*[F.col(c).try_cast(kind).alias(c) for c, kind in declared])
            tables.append(table)
        return cls(*tables)
