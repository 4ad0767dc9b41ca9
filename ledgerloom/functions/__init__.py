"""Column expressions shared by every layer."""

from ledgerloom.functions.columns import (
    date_key,
    div0,
    exact_timestamp,
    exact_quotient,
    hash_key,
    hash_parts,
    lenient_date,
    lenient_timestamp,
    month_end,
    month_number,
    month_start,
    strict_greatest,
)

__all__ = [
    "date_key",
    "div0",
    "exact_timestamp",
    "exact_quotient",
    "hash_key",
    "hash_parts",
    "lenient_date",
    "lenient_timestamp",
    "month_end",
    "month_number",
    "month_start",
    "strict_greatest",
]
