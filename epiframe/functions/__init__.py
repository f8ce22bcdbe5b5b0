"""Column expressions: text parsing, recoding and ratio helpers."""

from epiframe.functions.columns import as_column, text_fits
from epiframe.functions.parsing import (
    CAPITAL_BOROUGH_RANGE,
    CAPITAL_DISTRICT,
    derive_group_id,
    int_text,
    is_int_text,
    merge_district_range,
    null_to_zero,
    parse_report_date,
    positive_or_null,
    positive_or_zero,
    share_ratio,
)

__all__ = [
    "CAPITAL_BOROUGH_RANGE",
    "CAPITAL_DISTRICT",
    "as_column",
    "derive_group_id",
    "int_text",
    "is_int_text",
    "merge_district_range",
    "null_to_zero",
    "parse_report_date",
    "positive_or_null",
    "positive_or_zero",
    "share_ratio",
    "text_fits",
]
