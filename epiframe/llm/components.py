"""Connected components of a link table, without a driver-side graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.sources.store import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node that has a link.

    ``links`` has two bigint columns, ``a`` and ``b``; direction, repeats, self-links and
    links with a null end do not matter. Returns ``node`` and ``component`` for nodes with
    a link to another node; an empty table gives an empty result.

    Each round points every node, and every larger neighbour of it, at the smallest node
    in its neighbourhood, so paths shorten by halves and the table ends as one star per
    component. Smallest neighbours are combined before the shuffle and joined back, so a
    node with very many links is never gathered into one task. Every round's table is
    written to the shared checkpoint folder.
    """
    edges = materialize(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    state = _state(edges)
    while state[0]:
        edges = materialize(_contract(_contract(edges, larger=True), larger=False))
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _contract(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each node to its smallest neighbour."""
    pairs = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        pairs = pairs.union(edges.select("b", "a"))
    lowest = pairs.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    moved = pairs.join(lowest, "u")
    if larger:
        moved = moved.where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).union(
            lowest.select(F.col("u").alias("a"), F.col("m").alias("b"))
        )
    return moved.where(F.col("a") != F.col("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum, which stay the same once nothing moves."""
    return tuple(edges.select(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
