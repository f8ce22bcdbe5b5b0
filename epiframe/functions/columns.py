"""Small helpers shared by the column-expression modules."""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Union[Column, str]


def as_column(col: ColumnOrName) -> Column:
    """Accept a column name or a ``Column``."""
    return F.col(col) if isinstance(col, str) else col


def text_fits(col: ColumnOrName, max_chars: int) -> Column:
    """True when the text is null or at most ``max_chars`` characters long."""
    c = as_column(col)
    return c.isNull() | (F.length(c) <= max_chars)
