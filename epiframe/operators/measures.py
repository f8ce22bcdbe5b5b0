"""Report facts in long and wide form.

Stored facts keep one wide row per report (absent measures as 0), which spares the
three joins a normalised layout (reports plus one table per measure) would need for
every query. These operators convert between the forms: :func:`split_measures` gives
one record per report and measure with a count above zero, :func:`widen_measures` puts
normalised tables back together. Widening is one union and one aggregation on the
report id instead of a chain of outer joins, so it shuffles once whatever the number
of measures, and no report id can be skewed (it is unique per report).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ("cases", "deaths", "recoveries")


def split_measures(facts: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row (report_id, measure, n) per report and measure whose count is above zero."""
    long = facts.unpivot("report_id", list(measures), "measure", "n")
    return long.where(F.col("n") > 0)


def widen_measures(reports: DataFrame, records: Mapping[str, DataFrame]) -> DataFrame:
    """Attach measure records to reports: one row per report id, absent measures null.

    ``reports`` has report_id and the report columns; ``records`` maps a measure name to
    a table of (report_id, n). A record without a report still gives a row (its report
    columns null), as a full outer join would.
    """
    key = "report_id"
    report_cols = [c for c in reports.columns if c != key]
    report_struct = F.struct(*report_cols)
    struct_type = reports.select(report_struct).schema[0].dataType
    tagged = [
        reports.select(
            key,
            report_struct.alias("_report"),
            F.lit(None).cast("string").alias("_measure"),
            F.lit(None).cast("int").alias("_n"),
        )
    ]
    for name, table in records.items():
        tagged.append(
            table.select(
                key,
                F.lit(None).cast(struct_type).alias("_report"),
                F.lit(name).alias("_measure"),
                F.col("n").cast("int").alias("_n"),
            )
        )
    union = tagged[0]
    for part in tagged[1:]:
        union = union.unionByName(part)
    wide = union.groupBy(key).agg(
        F.max("_report").alias("_report"),
        *[F.max(F.when(F.col("_measure") == name, F.col("_n"))).alias(name) for name in records],
    )
    return wide.select(key, *[F.col(f"_report.{c}").alias(c) for c in report_cols], *records.keys())
