"""Corpus-preparation jobs: functions of a session and a folder of input tables.

Each job reads its tables from ``<folder>/<table>.parquet`` and applies one operator with
production parameters to the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.llm.license_scan import license_digests
from epiframe.llm.main_text import extract_main_text
from epiframe.llm.mixing import mix_sources
from epiframe.llm.near_duplicates import near_duplicates
from epiframe.llm.packing import pack_certified, packed_sequences, token_pieces
from epiframe.llm.phrases import collocations
from epiframe.llm.quality import quality_rules
from epiframe.llm.secret_scan import secret_digests
from epiframe.llm.url_filter import filter_urls


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies and the copy to keep, for every document."""
    return near_duplicates(read(spark, folder, "documents"))


def packed_token_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids with segment boundaries."""
    return packed_sequences(read(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in the fewest sequences of 2,048 tokens."""
    return pack_certified(token_pieces(read(spark, folder, "documents")))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    return secret_digests(read(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return filter_urls(read(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics, shared lines and verdict of every document."""
    return quality_rules(read(spark, folder, "documents")).drop("frequent_lines")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every draw of a document in a mix that evens out the sources."""
    return mix_sources(read(spark, folder, "documents")).select("doc_id", "source", "mix_pass", "mix_order")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read(spark, folder, "pages"))


def licenses_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return license_digests(read(spark, folder, "documents"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language that hold together most firmly."""
    return collocations(read(spark, folder, "documents"))
