"""Delimited text files: the form in which the feed and the reference files arrive.

* :func:`read_csv` reads a file with a header by column name, every value as text, so
  that the validation jobs see exactly what the file says (no type inference, no
  trimming, quoted separators and quotes kept intact).
* :func:`read_positional` reads a header-less file and keeps chosen fields by position,
  numbering each row with its line in the file.
* :func:`write_csv` writes a result as standard CSV with one header line.

Reads stay splittable (no multi-line records by default), so a large feed is read by
many tasks in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Standard CSV: fields quoted with '"', a quote inside a field doubled, blanks kept.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    encoding: str = "UTF-8",
    multi_line: bool = False,
    line_numbers: str | None = None,
) -> DataFrame:
    """Read delimited text with a header line; every column is text.

    With ``line_numbers`` set, a column of that name holds each row's line in its file
    (the header being line 1), which fixes source order for first-line-wins rules.
    """
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("header", "true")
        .option("inferSchema", "false")
        .option("sep", sep)
        .option("encoding", encoding)
        .option("multiLine", str(multi_line).lower())
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    if line_numbers:
        df = with_line_numbers(df, first_line=2, name=line_numbers)
    return df


def read_positional(
    spark: SparkSession,
    path: str,
    fields: dict[int, str],
    sep: str = ";",
    encoding: str = "UTF-8",
    line_numbers: str = "line_no",
) -> DataFrame:
    """Read a header-less file and keep the fields at the given zero-based positions.

    ``fields`` maps position to output name, e.g. ``{1: "district_code"}``; values stay
    text. The result starts with ``line_numbers``: each row's line in its file, from 1.
    """
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("header", "false")
        .option("inferSchema", "false")
        .option("sep", sep)
        .option("encoding", encoding)
        .csv(path)
    )
    numbered = with_line_numbers(df, first_line=1, name=line_numbers)
    return numbered.select(line_numbers, *[F.col(f"_c{pos}").alias(name) for pos, name in fields.items()])


def with_line_numbers(df: DataFrame, first_line: int = 1, name: str = "line_no") -> DataFrame:
    """Number the rows of a freshly read text source by their position in each file.

    ``df`` must come straight from a file scan. Each row is tagged with its file and
    split start (from the scan's metadata) and a row id that counts up within a task;
    the rows of all earlier splits of the same file are counted per split (a small
    table, one row per split), and the running count gives each row its line. Blank lines
    are not rows and are not counted, so lines keep their order but not always their
    number in the file. ``name`` becomes the last column. This
    is two passes over the input and no sort of the rows themselves.
    """
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
    )
    splits = tagged.groupBy("_file", "_split").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first_row")
    )
    earlier = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_split", "_first_row", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = tagged.join(offsets, ["_file", "_split"])
    line = F.col("_before") + (F.col("_row") - F.col("_first_row")) + F.lit(first_line)
    return numbered.select(*df.columns, line.cast("bigint").alias(name))


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] | None = None) -> str:
    """Write ``df`` as one standard CSV file with a single header line; return its path.

    Dates are written as yyyy-MM-dd, nulls as empty fields, and fields holding a comma,
    quote or line break are quoted. The result is expected to be report-sized: it is
    gathered into one file, in ``order_by`` order when given.
    """
    out = df.orderBy(*order_by) if order_by else df
    (
        out.coalesce(1)
        .write.options(**CSV_OPTIONS)
        .option("header", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .mode("errorifexists")
        .csv(path)
    )
    parts = [p for p in _list_files(df.sparkSession, path) if p.rsplit("/", 1)[-1].startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV file in {path}, found {len(parts)}")
    return parts[0]


def _list_files(spark: SparkSession, folder: str) -> list[str]:
    return [r["path"] for r in spark.read.format("binaryFile").load(folder).select("path").collect()]
