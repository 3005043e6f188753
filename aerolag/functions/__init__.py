"""Column expressions used across the jobs. All are built-in Spark SQL expressions,
so they stay inside whole-stage code generation."""

from aerolag.functions.clock import (
    clock_text,
    date_key,
    day_part,
    departure_hour,
    is_valid_clock,
    match_flag,
    weekday_name,
)
from aerolag.functions.codes import normalize_code

__all__ = [
    "clock_text",
    "date_key",
    "day_part",
    "departure_hour",
    "is_valid_clock",
    "match_flag",
    "normalize_code",
    "weekday_name",
]
