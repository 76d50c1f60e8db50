"""Sources and sinks: archives, tick and bar CSV files, the stage and main tables, JDBC."""

from tickloom.sources.archives import download_archives, fetch_archives, unzip_archives
from tickloom.sources.bar_files import bar_file_summary, read_bars_csv, write_bars_csv
from tickloom.sources.jdbc import jdbc_insert_if_absent, jdbc_replace_stage
from tickloom.sources.manifest import local_run_times, match_archives, missing_archives, run_manifest
from tickloom.sources.tables import (
    LoadLedger,
    MainTable,
    insert_if_absent,
    insert_new_rows,
    new_rows_only,
    read_stage,
    replace_stage,
    restate_rows,
    stored_within,
)
from tickloom.sources.tick_csv import read_tick_csv

__all__ = [
    "LoadLedger",
    "MainTable",
    "bar_file_summary",
    "download_archives",
    "fetch_archives",
    "insert_if_absent",
    "insert_new_rows",
    "jdbc_insert_if_absent",
    "jdbc_replace_stage",
    "local_run_times",
    "match_archives",
    "missing_archives",
    "new_rows_only",
    "read_bars_csv",
    "read_stage",
    "read_tick_csv",
    "replace_stage",
    "restate_rows",
    "run_manifest",
    "stored_within",
    "unzip_archives",
    "write_bars_csv",
]
