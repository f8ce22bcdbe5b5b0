"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept. All but the last return the
columns of ``documents``; between stages the documents are stored as Parquet in the shared
folder, so a lost executor costs a re-read and never an earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.mixing import mix_sources
from epiframe.llm.near_duplicates import near_duplicates
from epiframe.llm.packing import pack_certified, token_pieces
from epiframe.llm.quality import quality_rules, without_lines
from epiframe.llm.secret_scan import find_secrets, redact
from epiframe.operators.keys import broadcast_if_small
from epiframe.sources.store import ensure_shared_folder, materialize


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that many of a host's share.

    Every row is judged by its own text.
    """
    verdicts = (
        quality_rules(docs)
        .where("not kept or size(frequent_lines) > 0")
        .groupBy("doc_id", "text_key")
        .agg(F.min("kept").alias("good"), F.max("frequent_lines").alias("stock"))
    )
    judged = docs.alias("docs").join(broadcast_if_small(materialize(verdicts)).alias("v"), _same_text(), "left")
    text = without_lines(F.col("docs.text"), F.col("v.stock")).alias("text")
    kept = judged.where(F.coalesce("v.good", F.lit(True)))
    return _with_lengths(kept.select(*[text if c == "text" else F.col(f"docs.`{c}`") for c in docs.columns]))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, which share four fifths of their shingles.

    Of rows that repeat both id and text, one stays.
    """
    judged = materialize(near_duplicates(docs, min_percent=80).groupBy("doc_id", "text_key", "kept").count())
    rejected = broadcast_if_small(judged.where("not kept")).alias("v")
    left = docs.alias("docs").join(rejected, _same_text(), "left_anti").select(docs.columns)
    repeated = judged.where("kept and count > 1")
    if repeated.isEmpty():
        return left
    repeated = broadcast_if_small(repeated).alias("v")
    once = left.alias("docs").join(repeated, _same_text(), "left_semi").select(docs.columns)
    return left.alias("docs").join(repeated, _same_text(), "left_anti").select(docs.columns).unionByName(
        once.dropDuplicates(["doc_id", "text"])
    )


def documents_without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with every secret in their texts masked."""
    masked = find_secrets(docs).withColumn("text", redact(F.col("text"), F.col("secret_spans")))
    return _with_lengths(masked).select(docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, those of small sources up to twice, so that sources weigh more alike."""
    return mix_sources(docs).select(docs.columns)


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all document pieces in as few sequences of 2,048 tokens as can be had."""
    return pack_certified(token_pieces(docs))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("secrets", documents_without_secrets),
    ("source mix", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``; returns the packing."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{ensure_shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return STAGES[-1][1](spark, docs, sf_dir)


def _with_lengths(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def _same_text() -> Column:
    """Whether a document is the one that a verdict ``v`` speaks of."""
    return (F.xxhash64("docs.text") == F.col("v.text_key")) & F.col("docs.doc_id").eqNullSafe(F.col("v.doc_id"))
