"""Column functions: text parsing, calendar attributes and numeric helpers."""

from sensorframe.functions.calendar import (
    calendar_day,
    ceil_hour,
    day_of_week,
    floor_hour,
    format_timestamp,
    season,
)
from sensorframe.functions.numeric import clip_non_negative, round_half_even
from sensorframe.functions.parsing import parse_code, parse_number, parse_timestamp, strip_blanks

__all__ = [
    "calendar_day",
    "ceil_hour",
    "clip_non_negative",
    "day_of_week",
    "floor_hour",
    "format_timestamp",
    "parse_code",
    "parse_number",
    "parse_timestamp",
    "round_half_even",
    "season",
    "strip_blanks",
]
