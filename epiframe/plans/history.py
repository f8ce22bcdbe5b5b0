"""Every version of each report over successive snapshots of the feed.

Snapshots are added in order of their dates. Adding one compares it with the reports that
were valid until then: versions that changed or went missing get an end date and are stored for
good, and the valid ones are written anew. So the work for a snapshot depends on its size and not
on the length of the history. A snapshot counts once its commit row is written, after all else.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators.validation import REPORT_FACT_COLUMNS
from epiframe.sources.store import path_exists

_FACTS = "report_id bigint, district_id int, group_id string, report_date date, cases int, deaths int, recoveries int"
_VERSIONS = f"{_FACTS}, valid_from date, valid_to date, snapshot date, attempt string"
_COMMITS = "snapshot date, number bigint, attempt string"
COLUMNS = ("report_id", "valid_from", "valid_to", *REPORT_FACT_COLUMNS[1:])


def add_snapshot(reports: DataFrame, taken_on: dt.date, root: str) -> None:
    """Add the accepted reports of one day to the history in the folder ``root``.

    A report that is missing from a snapshot and returns later starts a new version. Adding the
    latest snapshot again replaces it: with the same reports, nothing changes. An earlier day
    than the latest is refused.
    """
    spark = reports.sparkSession
    commits = _commits(spark, root)
    known = {r.snapshot: r for r in commits.collect()}  # one row for each snapshot
    if any(day > taken_on for day in known):
        raise ValueError(f"{taken_on} lies before the latest snapshot, {max(known)}")
    earlier = [r for day, r in known.items() if day < taken_on]
    valid = _versions(spark, root, "valid", [max(earlier)] if earlier else [])
    values = F.struct(*REPORT_FACT_COLUMNS[1:])
    old = valid.select("report_id", "valid_from", values.alias("old"))
    new = reports.select("report_id", values.alias("new"))
    compared = old.join(new, "report_id", "full")
    same = F.col("old").eqNullSafe(F.col("new"))
    attempt, day = f"run-{uuid.uuid4().hex}", F.lit(taken_on)
    ended = compared.where(F.col("old").isNotNull() & ~same).select("report_id", "old.*", "valid_from", day.alias("valid_to"))
    started = F.when(same, F.col("valid_from")).otherwise(day).alias("valid_from")
    going_on = compared.where(F.col("new").isNotNull()).select("report_id", "new.*", started, F.lit(None).cast("date").alias("valid_to"))
    for table, rows in (("ended", ended), ("valid", going_on)):
        rows.write.parquet(f"{root}/{table}/snapshot={taken_on}/attempt={attempt}")
    number = max((r.number for r in known.values()), default=0) + 1
    commit = spark.createDataFrame([(taken_on, number, attempt)], _COMMITS)
    commit.coalesce(1).write.mode("append").parquet(f"{root}/commits")


def report_versions(spark: SparkSession, root: str) -> DataFrame:
    """All versions: the report, the snapshot it first held for, and the first it no longer did."""
    snapshots = sorted(_commits(spark, root).collect())
    ended = _versions(spark, root, "ended", snapshots)
    return ended.unionByName(_versions(spark, root, "valid", snapshots[-1:])).select(*COLUMNS)


def reports_known_on(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """The reports as they were known on ``day``; none before the first snapshot.

    Of the ended versions, only those that ended later are read.
    """
    snapshots = sorted(_commits(spark, root).collect())
    later = _versions(spark, root, "ended", [s for s in snapshots if s.snapshot > day])
    versions = later.unionByName(_versions(spark, root, "valid", snapshots[-1:]))
    return versions.where(F.col("valid_from") <= F.lit(day)).select(*REPORT_FACT_COLUMNS)


def _commits(spark: SparkSession, root: str) -> DataFrame:
    """The last commit of each snapshot."""
    if not path_exists(spark, f"{root}/commits"):
        return spark.createDataFrame([], _COMMITS)
    last = F.max(F.struct("number", "attempt")).alias("last")
    return spark.read.schema(_COMMITS).parquet(f"{root}/commits").groupBy("snapshot").agg(last).select("snapshot", "last.*")


def _versions(spark: SparkSession, root: str, table: str, commits: list) -> DataFrame:
    """Rows that the given commits wrote to a table."""
    if not commits:
        return spark.createDataFrame([], _VERSIONS)
    folders = [f"{root}/{table}/snapshot={c.snapshot}/attempt={c.attempt}" for c in commits]
    return spark.read.schema(_VERSIONS).option("basePath", f"{root}/{table}").parquet(*folders)
