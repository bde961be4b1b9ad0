"""Reusable column expressions (revenue, strict dates, exact rounding, labels)."""

from ledgerflow.functions.columns import (
    CANONICAL_CHANNELS,
    CANONICAL_REGIONS,
    canonical_of,
    label_key,
    mean_half_up,
    money_label,
    month_label,
    normalize_label,
    ratio_half_up,
    revenue,
    strict_date,
    trim_label,
)

__all__ = [
    "CANONICAL_CHANNELS",
    "CANONICAL_REGIONS",
    "canonical_of",
    "label_key",
    "mean_half_up",
    "money_label",
    "month_label",
    "normalize_label",
    "ratio_half_up",
    "revenue",
    "strict_date",
    "trim_label",
]
