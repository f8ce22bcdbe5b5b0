"""Main text of web pages, by a trained sequence model over their blocks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.block_labels import BlockLabeller, train
from epiframe.llm.page_blocks import page_blocks
from epiframe.llm.training_pages import labelled_pages


@lru_cache(maxsize=1)
def default_labeller() -> BlockLabeller:
    """The model trained on the library's own 600 labelled pages."""
    return train_on_pages(labelled_pages())


def train_on_pages(pages: list[str]) -> BlockLabeller:
    """Train on pages whose tags carry ``data-main`` labels; unlabelled blocks count as 0."""
    parsed = [page_blocks(page) for page in pages]
    return train([(blocks, [b.label == "1" for b in blocks]) for blocks in parsed if blocks])


def extract_text(html: str | None, labeller: BlockLabeller) -> str:
    """Main text of one page: its blocks in order, joined by empty lines."""
    blocks = page_blocks(html)
    return "\n\n".join(b.text for b, main in zip(blocks, labeller.label(blocks)) if main)


def extract_main_text(pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """Main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Returns a
    row per input row: ``page_id``, ``url``, ``text`` (empty if there is none, as for null
    or empty ``html``) and ``n_chars``. Pages are parsed where they are read, whole and one
    at a time; the model, a few hundred weights, travels with the task.
    """
    model = labeller or default_labeller()

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="html").assign(text=[extract_text(html, model) for html in batch["html"]])

    texts = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html").mapInPandas(
        extract, "page_id bigint, url string, text string"
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
