"""Report facts stored by month, so that a date range reads only the months it touches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Column that holds the first day of a row's month; it names the folders.
MONTH = "month"


def write_by_month(facts: DataFrame, path: str, date: str = "report_date") -> None:
    """Write ``facts`` to a new folder, one sub-folder for each month of ``date``.

    Rows are spread within a month by their other values, so a month with most of the rows is
    written by several tasks. A task sorts its rows by month, so Spark is asked to divide large
    partitions (``spark.sql.adaptive.advisoryPartitionSizeInBytes``). Rows without a date are stored too, in a folder of their own.
    """
    others = [c for c in facts.columns if c != date]
    files = F.pmod(F.xxhash64(*others), F.lit(8))
    dated = facts.withColumn(MONTH, F.trunc(date, "month")).withColumn("_file", files)
    dated.hint("rebalance", F.col(MONTH), F.col("_file")).drop("_file").write.partitionBy(MONTH).mode("errorifexists").parquet(path)


def read_months(
    spark: SparkSession,
    path: str,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
    date: str = "report_date",
) -> DataFrame:
    """Rows dated from ``date_from`` to ``date_to``, both included; None sets no limit.

    Files of other months are not opened. Without any limit, undated rows are returned too.
    """
    facts = spark.read.parquet(path)
    if date_from:
        facts = facts.where((F.col(MONTH) >= F.lit(date_from.replace(day=1))) & (F.col(date) >= F.lit(date_from)))
    if date_to:
        facts = facts.where((F.col(MONTH) <= F.lit(date_to)) & (F.col(date) <= F.lit(date_to)))
    return facts.drop(MONTH)
