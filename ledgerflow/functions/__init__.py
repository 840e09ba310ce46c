"""Column expressions shared by the operators."""

from ledgerflow.functions.dates import (
    day_text,
    month_text,
    parse_day,
    parse_int_day,
    utc_date,
    utc_midnight_micros,
)
from ledgerflow.functions.numeric import exact_mean_half_up, flow, round_half_even

__all__ = [
    "day_text",
    "exact_mean_half_up",
    "flow",
    "month_text",
    "parse_day",
    "parse_int_day",
    "round_half_even",
    "utc_date",
    "utc_midnight_micros",
]
