"""File names of a run: the dated archive, its CSV member and the bar file."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dated(prefix: str, run_date: Column, suffix: str) -> Column:
    return F.concat(F.lit(prefix), F.date_format(run_date, "yyyy_MM_dd"), F.lit(suffix))


def archive_name(run_date: Column) -> Column:
    """Daily_yyyy_MM_dd.zip, the archive the exchange publishes for a date."""
    return _dated("Daily_", run_date, ".zip")


def member_name(run_date: Column) -> Column:
    """Daily_yyyy_MM_dd.csv, the tick file inside that archive."""
    return _dated("Daily_", run_date, ".csv")


def output_name(run_date: Column) -> Column:
    """futures_1min_yyyy_MM_dd.csv, the bar file written for a run."""
    return _dated("futures_1min_", run_date, ".csv")


def run_date_from_name(name: str | Column, prefix: str = "Daily_", suffix: str = r"\.(?:csv|zip)") -> Column:
    """The run date encoded as yyyy_MM_dd in a file name or path ending in prefix + date + suffix."""
    name = F.col(name) if isinstance(name, str) else name
    text = F.regexp_extract(name, rf"{prefix}([0-9]{{4}}_[0-9]{{2}}_[0-9]{{2}}){suffix}$", 1)
    return F.replace(F.nullif(text, F.lit("")), F.lit("_"), F.lit("-")).cast("date")
