"""The daily job and multi-day loads composed from operators and sources."""

from tickloom.plans.backfill import range_backfill, write_stage_runs
from tickloom.plans.daily import (
    archive_ticks,
    daily_load,
    download_daily_archive,
    load_main,
    load_stage,
    transform_to_bar_files,
)
from tickloom.plans.restate import restate_main

__all__ = [
    "archive_ticks",
    "daily_load",
    "download_daily_archive",
    "load_main",
    "load_stage",
    "range_backfill",
    "restate_main",
    "transform_to_bar_files",
    "write_stage_runs",
]
