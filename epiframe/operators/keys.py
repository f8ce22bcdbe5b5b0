"""Key handling: first-line-wins selection, size-checked broadcast hints and reasons.

Spark does not enforce primary or foreign keys, so the jobs check them explicitly.
"First line wins" is an aggregate (``min`` over a struct led by the line number), not a
window: the map side keeps one candidate per key and partition before the shuffle, so a
key holding a large share of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest table, in bytes of its values written as text, that is hinted for broadcast.
BROADCAST_BYTES = 32_000_000
#: Rows for each partition, about, when large tables are joined by key.
ROWS_PER_PARTITION = 1_000_000
#: Size up to which Spark may put such partitions together again, as they lie compressed on disk.
JOINED_PARTITION_SIZE = "16m"


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: str = "line_no", count_as: str | None = None
) -> DataFrame:
    """One row per distinct ``keys``: the row with the lowest ``order`` value.

    Rows that tie on ``order`` are copies of the same source line, so any of them may
    win. Output columns keep the input order; with ``count_as``, a last column of that
    name counts the key's rows, from the same aggregation.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != order]
    best = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_best")
    extra = [count_as] if count_as else []
    picked = df.groupBy(*keys).agg(best, *[F.count(F.lit(1)).alias(c) for c in extra])
    values = [F.col(f"_best.{c}").alias(c) for c in [order, *others]]
    return picked.select(*keys, *values, *extra).select(*df.columns, *extra)


def broadcast_if_small(stored: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a stored table for broadcast when its measured size fits ``max_bytes``.

    The size is read from the rows themselves, so ``stored`` should be a table that is
    cheap to read again. Beyond the limit it is returned as it is and Spark joins it by
    shuffle: size changes the join and nothing else.
    """
    size = stored.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(stored) if size <= max_bytes else stored


@contextmanager
def partitions_for(
    spark: SparkSession,
    rows: int,
    rows_per_partition: int = ROWS_PER_PARTITION,
    joined_size: str = JOINED_PARTITION_SIZE,
) -> Iterator[None]:
    """Within this block, ``rows`` rows are shuffled into partitions of bounded size.

    A join by key sorts each partition, so with a fixed number of them a task's memory would
    grow with the tables. The session's own number holds where it is larger, and again after
    the block. Adaptive execution puts small partitions together, but only up to
    ``joined_size``. Only what is computed inside the block is affected.
    """
    number, size = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    usual = {name: spark.conf.get(name) for name in (number, size)}
    spark.conf.set(number, max(int(usual[number]), -(-rows // rows_per_partition)))
    spark.conf.set(size, joined_size)
    try:
        yield
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)


def null_safe_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """All pairs equal, with two nulls counting as equal."""
    pairs = [a.eqNullSafe(b) for a, b in zip(left, right, strict=True)]
    return reduce(lambda x, y: x & y, pairs, F.lit(True))


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The label of the first failing check, or null when every check passes.

    Each check is ``(passes, label)``; a null ``passes`` counts as a failure.
    """
    expr = None
    for passes, label in reversed(checks):
        failing = F.coalesce(~passes, F.lit(True))
        expr = F.when(failing, F.lit(label)) if expr is None else F.when(failing, F.lit(label)).otherwise(expr)
    return expr if expr is not None else F.lit(None).cast("string")
