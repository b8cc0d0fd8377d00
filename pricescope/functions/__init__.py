"""Column expressions shared by the operators."""

from pricescope.functions.dates import (
    day_of_text,
    day_ordinal,
    month_number,
    month_start,
    names_a_day,
    weekday_name,
)
from pricescope.functions.rowwise import log_positive, nan_to_null, row_mean, row_null_count

__all__ = [
    "day_of_text",
    "day_ordinal",
    "log_positive",
    "month_number",
    "month_start",
    "names_a_day",
    "nan_to_null",
    "row_mean",
    "row_null_count",
    "weekday_name",
]
