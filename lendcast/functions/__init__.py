"""Column expressions shared by the operators: parsing, dates, text and hashing."""

from lendcast.functions.parse import (
    TIME_FORMAT,
    bibnum,
    checkout_time,
    code,
    digits_to_long,
    key_id,
    month_start,
    plus_months,
    time_text_range,
    valid_lengths,
)

__all__ = [
    "TIME_FORMAT",
    "bibnum",
    "checkout_time",
    "code",
    "digits_to_long",
    "key_id",
    "month_start",
    "plus_months",
    "time_text_range",
    "valid_lengths",
]
