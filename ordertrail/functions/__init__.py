"""Column expressions shared by the operators."""

from ordertrail.functions.columns import (
    contains_ord,
    first_key,
    is_masked_legacy,
    last_key,
    minute_index,
    minutes_between,
    month_start,
    not_in,
)

__all__ = [
    "contains_ord",
    "first_key",
    "is_masked_legacy",
    "last_key",
    "minute_index",
    "minutes_between",
    "month_start",
    "not_in",
]
