"""Column expressions shared by batch and streaming jobs.

Each function returns a ``Column`` built from Spark's built-in functions, so
it stays inside whole-stage code generation and works on streams too.
"""

from fareline.functions.casts import (
    default_zero,
    lenient_int,
    parse_timestamp,
    strict_int,
    to_money,
    nan_to_null,
    replace_text,
)
from fareline.functions.codes import payment_description
from fareline.functions.keys import surrogate_key
from fareline.functions.names import lower_underscore, snake_case
from fareline.functions.times import duration_hours, duration_micros, micros_to_interval, month_start, pickup_date, ntz

__all__ = [
    "default_zero",
    "replace_text",
    "duration_hours",
    "duration_micros",
    "lenient_int",
    "lower_underscore",
    "micros_to_interval",
    "month_start",
    "nan_to_null",
    "ntz",
    "parse_timestamp",
    "payment_description",
    "pickup_date",
    "snake_case",
    "strict_int",
    "surrogate_key",
    "to_money",
]
