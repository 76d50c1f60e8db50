"""Time helpers: tick event time, bar buckets and run-time zone conversion."""

from __future__ import annotations

import re
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.text import present_or_null

_UNIT_SECONDS = {
    "second": 1,
    "minute": 60,
    "hour": 3600,
    "day": 86400,
}


def bar_width_seconds(every: str | timedelta) -> int:
    """Bar width in whole seconds, from a timedelta or text like '1 minute' or '5 minutes'."""
    if isinstance(every, timedelta):
        secs = every.total_seconds()
    else:
        m = re.fullmatch(r"\s*(\d+)\s*(second|minute|hour|day)s?\s*", every.lower())
        if not m:
            raise ValueError(f"bar width must look like '5 minutes', got {every!r}")
        secs = int(m.group(1)) * _UNIT_SECONDS[m.group(2)]
    if secs <= 0 or secs != int(secs) or 86400 % int(secs) != 0:
        raise ValueError(f"bar width must be a whole number of seconds dividing a day, got {every!r}")
    return int(secs)


def bar_interval(every: str | timedelta) -> Column:
    """The bar width as a day-time interval column (used as a sequence step)."""
    return F.make_dt_interval(secs=F.lit(bar_width_seconds(every)))


def bar_start(ts: str | Column, every: str | timedelta) -> Column:
    """Start of the tumbling bucket [t, t + every) holding ts, keeping TIMESTAMP_NTZ.

    Buckets are aligned to midnight, so 5-minute buckets start at multiples of five
    minutes and hourly buckets on the hour.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.window(ts, f"{bar_width_seconds(every)} seconds").start


DEFAULT_DATE_FORMAT = "yyyyMMdd"
DEFAULT_TIME_FORMAT = "HHmmss"


def parse_event_time(
    txn_date: str | Column,
    txn_time: str | Column,
    date_format: str = DEFAULT_DATE_FORMAT,
    time_format: str = DEFAULT_TIME_FORMAT,
) -> Column:
    """Wall-clock TIMESTAMP_NTZ of a trade date and time, never converted.

    NULL when either part is missing or the pair does not read in the given
    formats (by default exactly eight and six ASCII digits, yyyyMMdd and HHmmss,
    so time 256100 or date 20250230 is invalid). Callers decide whether an
    invalid pair fails the job. Independent of the session time zone.
    """
    if (date_format, time_format) != (DEFAULT_DATE_FORMAT, DEFAULT_TIME_FORMAT):
        # Read the text as a UTC instant and take its UTC wall clock: no
        # daylight-saving gap or overlap can shift it, whatever the session's zone.
        text = F.concat(present_or_null(txn_date), F.lit(" "), present_or_null(txn_time), F.lit(" +0000"))
        instant = F.try_to_timestamp(text, F.lit(f"{date_format} {time_format} xx"))
        return _utc_wall_clock(instant)
    d = F.col(txn_date) if isinstance(txn_date, str) else txn_date
    t = F.col(txn_time) if isinstance(txn_time, str) else txn_time
    shaped = d.rlike(r"^[0-9]{8}\z") & t.rlike(r"^[0-9]{4}[0-5][0-9]\z")

    def part(s: Column, pos: int, n: int) -> Column:
        return F.substring(s, pos, n).cast("int")

    made = F.call_function(
        "try_make_timestamp_ntz",
        part(d, 1, 4),
        part(d, 5, 2),
        part(d, 7, 2),
        part(t, 1, 2),
        part(t, 3, 2),
        part(t, 5, 2),
    )
    return F.when(shaped, made)


def _utc_wall_clock(instant: Column) -> Column:
    """An instant's wall-clock time in UTC, counted from 1970 so that the session's zone has no part in it."""
    seconds = (F.unix_micros(instant).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def to_local_time(instant: str | Column, tz: str = "UTC") -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) of a zoned instant in zone tz.

    Independent of the session time zone; NULL stays NULL.
    """
    instant = F.col(instant) if isinstance(instant, str) else instant
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _utc_wall_clock(instant.cast("timestamp")))
