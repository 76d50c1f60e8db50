"""Column expressions used by the operators: all JVM-side built-ins, no Python UDFs."""

from tickloom.functions.names import (
    archive_name,
    member_name,
    output_name,
    run_date_from_name,
)
from tickloom.functions.text import (
    MISSING_TOKENS,
    WHITE_SPACE,
    csv_field_count,
    is_present,
    present_or_null,
    strip_white_space,
)
from tickloom.functions.time import (
    bar_interval,
    bar_start,
    bar_width_seconds,
    parse_event_time,
    to_local_time,
)

__all__ = [
    "MISSING_TOKENS",
    "WHITE_SPACE",
    "archive_name",
    "bar_interval",
    "bar_start",
    "bar_width_seconds",
    "csv_field_count",
    "is_present",
    "member_name",
    "output_name",
    "parse_event_time",
    "present_or_null",
    "run_date_from_name",
    "strip_white_space",
    "to_local_time",
]
