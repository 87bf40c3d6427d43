"""Column expressions shared by the reports."""

from chronicle.functions.dates import DAY_MONTH_YEAR, parse_day_month_year
from chronicle.functions.keys import null_safe_key
from chronicle.functions.measures import product64
from chronicle.functions.months import (
    INVALID_MONTH,
    MONTH_NAMES,
    month_name,
    register_month_name_function,
)

__all__ = [
    "DAY_MONTH_YEAR",
    "INVALID_MONTH",
    "MONTH_NAMES",
    "month_name",
    "null_safe_key",
    "parse_day_month_year",
    "product64",
    "register_month_name_function",
]
