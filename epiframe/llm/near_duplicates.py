"""Near-duplicate documents: SuperMinHash banding, exact confirmation and grouping."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.components import connected_components
from epiframe.llm.superminhash import band_keys, shingle_set, signature
from epiframe.operators.keys import broadcast_if_small
from epiframe.sources.store import materialize

#: Most slots of a signature, most slots of a band, and how often a pair that is just similar
#: enough may share no band.
MOST_SLOTS, MOST_ROWS, MISSED = 144, 6, 1.5e-5
#: Shingles that one side of a comparison task holds at most, on average.
BLOCK_SHINGLES = 400_000
#: Signatures that one side of a comparison task holds at most, on average.
BLOCK_SIGNATURES = 1_000


def near_duplicates(
    docs: DataFrame, min_percent: int = 85, words_per_shingle: int = 5, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Group documents whose word-shingle sets overlap by at least ``min_percent``.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored. Returns a
    row per input row: ``doc_id``, ``n_shingles`` (size of the document's shingle set),
    ``component_id`` (smallest id reachable over links, its own without any) and ``kept``
    (whether it is that smallest document). Documents are linked where
    ``100 * |A and B| >= min_percent * |A or B|``. A null or wordless text has an empty set
    and no links. Rows are told apart by id and text: of rows that repeat an id, each is judged
    by its own text, and only the group's first stays. ``text_key``, a hash of the text, tells
    them apart in the result; rows that repeat both are kept or not together. Ids that are null
    come after all others, and a group without any id has a null one.

    1. Each text gives the digest of its whole shingle set and the band keys of its
       signature (see :func:`banding`). Equal sets collapse to one class before anything is compared, so
       thousands of exact copies cost one row per task.
    2. Classes that share a band key fall into one candidate cluster. In a cluster above the
       bound of the next step, only those stay together whose signatures agree nearly enough,
       so texts that have no more than boilerplate in common part before they are compared.
    3. Clusters meet in tasks of bounded size, which compare full shingle sets and return
       a spanning forest of the confirmed links, never the pairs. A cluster above the
       bound is cut into blocks, and every pair of blocks meets once.
    """
    sketch = materialize(_sketches(docs, words_per_shingle, *banding(min_percent)))
    member = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    classes = materialize(
        sketch.where(F.col("set_key").isNotNull())
        .groupBy("set_key")
        .agg(F.min(member).alias("member"), *[F.first(c).alias(c) for c in ("n_shingles", "bands", "tags")])
        .withColumn("node", F.monotonically_increasing_id())
    )
    clusters = part_clusters(clusters_by_band(classes), classes, least_agreement(min_percent), block_shingles)
    links = _confirmed_links(docs, classes, clusters, min_percent, words_per_shingle, block_shingles)
    groups = materialize(classes.select("set_key", "node", "member").join(connected_components(links), "node"))
    leaders = broadcast_if_small(materialize(groups.groupBy("component").agg(F.min("member").alias("leader"))))
    led = groups.join(leaders, "component").select("set_key", "leader")
    labels = classes.select("set_key", "member").join(led, "set_key", "left").select(
        "set_key", F.coalesce("leader", "member").alias("leader")
    )
    own = F.col("set_key").isNull()
    return sketch.join(labels, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(own, F.col("doc_id")).otherwise(F.col("leader.doc_id")).alias("component_id"),
        (own | member.eqNullSafe(F.col("leader"))).alias("kept"),
        "text_key",
    )


def banding(min_percent: int) -> tuple[int, int]:
    """Number of bands and slots in each: the longest bands that miss too few pairs to matter.

    24 bands of 6 miss a pair of similarity 0.85 once in 86,000 times, 28 bands of 5 one of
    0.80 once in 67,000 times.
    """
    for rows in range(MOST_ROWS, 0, -1):
        shared = min(max(min_percent, 1) / 100, 0.99) ** rows
        bands = math.ceil(math.log(MISSED) / math.log1p(-shared))
        if bands * rows <= MOST_SLOTS:
            break
    return bands, rows


def least_agreement(min_percent: int) -> int:
    """Slots in which the signatures of a similar pair agree but for one pair in a million."""
    bands, rows = banding(min_percent)
    share = min(max(min_percent, 1) / 100, 0.99)
    return math.floor(bands * rows * share - 5 * math.sqrt(bands * rows * share * (1 - share)))


def _sketches(docs: DataFrame, words_per_shingle: int, bands: int, rows_per_band: int) -> DataFrame:
    """Set size, set digest, band keys and a byte of each signature slot; nulls for an empty set."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                elements = shingle_set(text, words_per_shingle)
                if len(elements):
                    digest = hashlib.blake2b(elements.tobytes(), digest_size=16).digest()
                    signed = signature(elements, bands * rows_per_band)
                    rows.append((len(elements), digest, band_keys(signed, rows_per_band), signed.astype(np.uint8).tobytes()))
                else:
                    rows.append((0, None, None, None))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands", "tags"])
            yield pd.concat([batch[["doc_id", "text_key"]], out.set_index(batch.index)], axis=1)

    return _keyed(docs).mapInPandas(
        sketch, "doc_id bigint, text_key bigint, n_shingles bigint, set_key binary, bands array<bigint>, tags binary"
    )


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")


def clusters_by_band(classes: DataFrame) -> DataFrame:
    """``node``, ``cluster`` and ``n_shingles`` of every class that shares a band key with another."""
    keys = classes.select("node", F.explode("bands").alias("key"))
    buckets = keys.groupBy("key").agg(F.min("node").alias("lowest"), F.max("node").alias("highest"))
    links = (
        keys.join(buckets.where("lowest < highest").select("key", "lowest"), "key")
        .where("node > lowest")
        .select(F.col("node").alias("a"), F.col("lowest").alias("b"))
    )
    members = connected_components(links).withColumnRenamed("component", "cluster")
    return materialize(members.join(classes.select("node", "n_shingles"), "node"))


def part_clusters(clusters: DataFrame, classes: DataFrame, least: int, block_shingles: int) -> DataFrame:
    """Clusters whose texts fit one task as they are, larger ones parted by their signatures.

    Two classes stay together if they share a band key and agree in ``least`` slots, or others
    join them in this way. Signatures are compared by band key; texts are not sent for this.
    """
    sizes = clusters.groupBy("cluster").agg((F.sum("n_shingles") > block_shingles).alias("crowded"))
    sized = materialize(clusters.join(sizes, "cluster"))
    crowded = sized.where("crowded").select("node", "n_shingles")
    if crowded.isEmpty():
        return clusters
    keys = materialize(crowded.join(classes, "node").select("node", F.explode("bands").alias("key")))
    meetings = materialize(_meetings(keys.withColumn("size", F.lit(1)), "key", BLOCK_SIGNATURES))
    # Small buckets share a task, as most hold two or three signatures.
    tasks = -(-meetings.count() // (2 * BLOCK_SIGNATURES))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("key", kind="stable")
        nodes, keys = group["node"].to_numpy(), group["key"].to_numpy()
        tags = np.frombuffer(b"".join(group["tags"]), dtype=np.uint8).reshape(len(group), -1)
        ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys))
        lowest = [alike(nodes[i:j], tags[i:j], least) for i, j in zip([0, *ends[:-1]], ends)]
        links = pd.DataFrame({"a": nodes, "b": np.concatenate(lowest)})
        return links[links["a"] != links["b"]].drop_duplicates()

    links = (
        meetings.join(classes.select("node", "tags"), "node")
        .groupBy(F.pmod("key", F.lit(tasks)).alias("task"), "left", "right")
        .applyInPandas(link, "a bigint, b bigint")
    )
    parted = connected_components(links).withColumnRenamed("component", "cluster").join(crowded, "node")
    return materialize(sized.where("not crowded").drop("crowded").unionByName(parted))


def alike(nodes: np.ndarray, tags: np.ndarray, least: int) -> np.ndarray:
    """Smallest node reachable from each over pairs whose tags agree in ``least`` places.

    A node once reached is not compared with later ones again, so near copies of one text
    cost about one comparison each.
    """
    lowest = nodes.copy()
    left = np.argsort(nodes, kind="stable")
    while len(left) > 1:
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            near = np.count_nonzero(tags[left] == tags[reached.pop()], axis=1) >= least
            lowest[left[near]] = nodes[first]
            reached.extend(left[near])
            left = left[~near]
    return lowest


def _meetings(members: DataFrame, group: str, bound: int) -> DataFrame:
    """``node``, group, ``left`` and ``right``: which blocks of its group each member meets in.

    A group whose ``size`` adds up to more than ``bound`` is cut into blocks, of which every two
    meet once; a smaller one meets whole. Groups of one member are left out.
    """
    totals = members.groupBy(group).agg(
        F.ceil(F.sum("size") / bound).cast("int").alias("blocks"), F.count("*").alias("members")
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # One block meets itself; of several, each meets every other one.
    others = F.expr("filter(sequence(0, greatest(blocks - 1, 0)), i -> i != own or blocks = 1)")
    return (
        members.join(totals.where("members > 1"), group)
        .withColumn("own", own)
        .select("node", group, "own", F.explode(others).alias("other"))
        .select("node", group, F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))
    )


def _confirmed_links(
    docs: DataFrame,
    classes: DataFrame,
    clusters: DataFrame,
    min_percent: int,
    words_per_shingle: int,
    block_shingles: int,
) -> DataFrame:
    """Spanning links (``a``, ``b``) of the similar pairs in each cluster.

    Only texts that stand for a class in a cluster are shuffled, and one of rows repeated whole.
    """
    meetings = _meetings(clusters.withColumnRenamed("n_shingles", "size"), "cluster", block_shingles)
    wanted = clusters.select("node").join(classes, "node").select("node", "member.doc_id", "member.text_key")
    wanted = broadcast_if_small(materialize(wanted)).alias("wanted")
    keyed = _keyed(docs).alias("keyed")
    same = (F.col("keyed.text_key") == F.col("wanted.text_key")) & F.col("keyed.doc_id").eqNullSafe(F.col("wanted.doc_id"))
    texts = keyed.join(wanted, same).groupBy("node").agg(F.min("text").alias("text"))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        nodes = group["node"].to_numpy()
        lowest = similar_groups(nodes, [shingle_set(t, words_per_shingle) for t in group["text"]], min_percent)
        return pd.DataFrame({"a": nodes, "b": lowest})[nodes != lowest]

    return (
        texts.join(materialize(meetings), "node")
        .groupBy("cluster", "left", "right")
        .applyInPandas(link, "a bigint, b bigint")
    )


def similar_groups(nodes: np.ndarray, sets: list[np.ndarray], min_percent: int) -> np.ndarray:
    """Smallest node reachable from each set over pairs that overlap by ``min_percent``.

    Intersections are counted over an inverted list of the elements, so sets without a
    common element cost nothing.
    """
    order = np.argsort(nodes, kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    owners = np.repeat(np.arange(len(order)), sizes)
    _, element = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    by_element = owners[np.argsort(element, kind="stable")]
    ends = np.cumsum(np.bincount(element))
    starts = np.concatenate([[0], ends[:-1]])
    first = np.concatenate([[0], np.cumsum(sizes)])
    root = np.arange(len(order))
    for i in range(len(order)):
        own = element[first[i] : first[i + 1]]
        own = own[ends[own] - starts[own] > 1]
        if not len(own):
            continue
        shared = np.bincount(np.concatenate([by_element[starts[e] : ends[e]] for e in own]), minlength=len(order))
        near = np.flatnonzero(100 * shared >= min_percent * (sizes + sizes[i] - shared))
        joined = np.unique(root[np.append(near, i)])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    out = np.empty_like(nodes)
    out[order] = nodes[order][root]
    return out
