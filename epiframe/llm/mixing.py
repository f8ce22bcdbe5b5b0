"""Mixing sources: flatten their token shares by a temperature, then draw whole blocks."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.operators.keys import broadcast_if_small
from epiframe.sources.store import materialize

#: A source's documents are dealt into so many blocks to find where a partial pass ends.
BLOCK_BITS = 14
#: Exponents tried in one pass over the source table; six passes settle 24 bits.
TRIED = 15
PASSES = 6


def mix_sources(
    docs: DataFrame,
    source: str = "source",
    target_entropy: float | None = None,
    max_repeats: float = 2.0,
    budget_tokens: int | None = None,
) -> DataFrame:
    """Draw documents so that sources approach equal weight, as far as limits allow.

    ``docs`` needs ``doc_id``, ``text`` and the column ``source`` (null is a source of its
    own). A source's weight is its token share raised to an exponent between 0 (all equal)
    and 1 (as they are), normalised. The exponent is the smallest with which the weights'
    entropy is at most ``target_entropy`` (in nats; None: no target) and no source is used
    more than ``max_repeats`` times. Without ``budget_tokens``, the budget is the least that
    uses every source whole at least once, so no document is lost.

    Each source fills its part of the budget with blocks: full passes over its documents,
    then the start of one more, each in an order of its own. Returns the columns of ``docs``
    once per draw, with ``mix_pass`` (from 0) and ``mix_order`` (0 to 1): sorted by it, every
    stretch of the output has the target weights. Equal rows share their place. Tokens are
    taken as a fourth of the text's bytes, at least one. An empty table stays empty.
    """
    tokens = F.greatest(F.ceil(F.octet_length(F.coalesce("text", F.lit(""))) / 4), F.lit(1)).cast("bigint")
    key = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    place = F.shiftrightunsigned(F.xxhash64("doc_id", tokens), 1)
    placed = docs.select(key.alias("_source"), place.alias("_place"), tokens.alias("_tokens"))
    blocks = materialize(placed.groupBy("_source", _block().alias("block")).agg(F.sum("_tokens").alias("tokens")))
    sizes = materialize(blocks.groupBy("_source").agg(F.sum("tokens").alias("size")))
    uses = _uses(sizes, target_entropy, max_repeats, budget_tokens)
    cuts = broadcast_if_small(materialize(_cuts(placed, blocks, uses)))
    within = F.shiftrightunsigned(F.xxhash64("_place", "_pass"), 11) / float(1 << 53)
    share = F.least(F.lit(1.0), F.col("_uses") - F.col("_pass"))
    return (
        docs.drop("mix_pass", "mix_order")
        .withColumns({"_source": key, "_place": place})
        .join(cuts, "_source")
        .withColumn("_pass", F.explode(F.sequence(F.lit(0), "_full")))
        .where((F.col("_pass") < F.col("_full")) | (F.col("_place") <= F.col("_cut")))
        .withColumn("mix_order", (F.col("_pass") + within * share) / F.col("_uses"))
        .withColumnRenamed("_pass", "mix_pass")
        .drop("_source", "_place", "_uses", "_full", "_cut")
    )


def _block() -> Column:
    return F.shiftright("_place", 63 - BLOCK_BITS)


def _uses(
    sizes: DataFrame, target_entropy: float | None, max_repeats: float, budget_tokens: int | None
) -> DataFrame:
    """How many times each source is passed over: ``_source``, ``size`` and ``uses``.

    The exponent is found by repeated division of an interval. Each pass reads the source
    table once and brings two sums per tried exponent to the driver.
    """
    total, smallest, largest = sizes.agg(F.sum("size"), F.min("size"), F.max("size")).first()
    if total is None:
        return sizes.withColumn("uses", F.lit(1.0))
    log_share = F.ln(F.col("size") / F.lit(float(total)))
    spread, rarest = math.log(largest / smallest), math.log(smallest / total)

    def sums(exponents: list[float]) -> list[tuple[float, float]]:
        powers = [F.exp(log_share * x) for x in exponents]
        row = sizes.agg(*[F.sum(v) for p in powers for v in (p, p * log_share)]).first()
        return list(zip(row[::2], row[1::2]))

    def too_flat(exponent: float, weights: float, logs: float) -> bool:
        entropy = math.log(weights) - exponent * logs / weights
        if budget_tokens is None:
            repeats = (1 - exponent) * spread
        else:
            repeats = math.log(budget_tokens / total / weights) + (exponent - 1) * rarest
        return repeats > math.log(max_repeats) or (target_entropy is not None and entropy > target_entropy)

    low, high = 0.0, 1.0
    if not too_flat(0.0, *sums([0.0])[0]):
        high = 0.0
    for _ in range(PASSES if high else 0):
        tried = [low + (high - low) * i / (TRIED + 1) for i in range(1, TRIED + 1)]
        flat = [x for x, found in zip(tried, sums(tried)) if too_flat(x, *found)]
        step = (high - low) / (TRIED + 1)
        low = max(flat, default=low)
        high = min(high, low + step)
    if budget_tokens is None:
        scale = math.exp((1 - high) * math.log(largest / total))
    else:
        scale = budget_tokens / total / sums([high])[0][0]
    return sizes.withColumn("uses", F.exp(log_share * (high - 1)) * scale)


def _cuts(placed: DataFrame, blocks: DataFrame, uses: DataFrame) -> DataFrame:
    """Full passes over each source, and the last place that its partial pass takes.

    Running sums over the blocks find the block in which the budget ends; only that block's
    documents, a 16,384th of the source, are then summed one by one.
    """
    full = F.floor(F.col("uses") + 1e-9)
    rest = F.greatest(F.lit(0.0), F.col("uses") - F.col("full")) * F.col("size")
    uses = uses.withColumn("full", full.cast("int")).withColumn("rest", rest)
    before = Window.partitionBy("_source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        blocks.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
        .join(uses, "_source")
        .where(F.col("before") <= F.col("rest"))
        .groupBy("_source", "uses", "full", "rest")
        .agg(F.max(F.struct("block", "before")).alias("end"))
        .select("_source", "uses", "full", "rest", "end.block", "end.before")
    )
    ends = broadcast_if_small(materialize(ends))
    so_far = Window.partitionBy("_source").orderBy("_place").rangeBetween(Window.unboundedPreceding, 0)
    fitting = (
        placed.join(ends.select("_source", "block", "before", "rest"), "_source")
        .where(_block() == F.col("block"))
        .withColumn("taken", F.col("before") + F.sum("_tokens").over(so_far))
        .where(F.col("taken") <= F.col("rest"))
        .groupBy("_source")
        .agg(F.max("_place").alias("fits"))
    )
    block_start = F.shiftleft(F.col("block").cast("bigint"), 63 - BLOCK_BITS)
    return ends.join(fitting, "_source", "left").select(
        "_source",
        F.col("uses").alias("_uses"),
        F.col("full").alias("_full"),
        F.coalesce("fits", block_start - 1).alias("_cut"),
    )
