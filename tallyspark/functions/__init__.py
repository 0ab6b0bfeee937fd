"""Column expressions shared by every model: keys, money, time and flags."""

from tallyspark.functions.keys import SURROGATE_NULL, surrogate_key
from tallyspark.functions.money import cents_to_usd, safe_ratio
from tallyspark.functions.text import parse_flag
from tallyspark.functions.time import (
    days_between,
    month_start,
    quarter_start,
    timestamp_literal,
    utc_date,
    week_start,
)

__all__ = [
    "SURROGATE_NULL",
    "surrogate_key",
    "cents_to_usd",
    "safe_ratio",
    "parse_flag",
    "days_between",
    "month_start",
    "quarter_start",
    "timestamp_literal",
    "utc_date",
    "week_start",
]
