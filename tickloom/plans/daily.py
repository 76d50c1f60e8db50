"""The daily job: archive to ticks, one-minute bars, stage, front month, main table.

Each task of the original daily workflow is a function here, and ``daily_load``
chains them for any number of runs in one Spark job. Every run keeps its own
grid, fill and front-month choice (run_date is part of every key until the main
insert), and where two runs give the same new main key the earlier run wins.

The stage table is written once per load and read back, so the bars are
computed once and later steps (bar files, front month, key check) start from a
materialized table instead of recomputing the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.config import RUN_COL
from tickloom.operators.bars import ohlcv_bars
from tickloom.operators.contracts import front_month_series
from tickloom.operators.ticks import clean_ticks, lines_to_tick_rows
from tickloom.sources.archives import download_archives, unzip_archives
from tickloom.sources.bar_files import read_bars_csv, write_bars_csv
from tickloom.sources.manifest import match_archives, run_manifest
from tickloom.sources.tables import MainTable, insert_if_absent, replace_stage
from tickloom.sources.tick_csv import read_tick_csv


def download_daily_archive(
    runs: DataFrame, base_url: str, landing_dir: str, tz: str = "UTC", on_missing: str = "error"
) -> DataFrame:
    """Resolve runs to dated archives, fetch each date once, land and extract it.

    Returns run_date, archive_name, csv_name and csv_bytes (the CSV member as stored).
    """
    return download_archives(run_manifest(runs, tz), base_url, landing_dir, on_missing)


def archive_ticks(archives: DataFrame) -> DataFrame:
    """Clean ticks of landed archives (path, content): unzip, split the CSV, type and check."""
    rows = read_tick_csv(unzip_archives(archives))
    return clean_ticks(lines_to_tick_rows(rows))


def transform_to_bar_files(archives: DataFrame, bars_dir: str, stage_path: str) -> DataFrame:
    """Turn each archive's ticks into gap-filled one-minute bars and write one bar file per run.

    The bars are written to the stage table at stage_path first and the files are
    written from it, so the rows returned (the stage read back) equal the files.
    """
    stage = replace_stage(ohlcv_bars(archive_ticks(archives)), stage_path)
    write_bars_csv(stage, bars_dir)
    return stage


def load_stage(spark: SparkSession, bar_files: str | list[str], stage_path: str) -> DataFrame:
    """Empty the stage table and refill it from bar files; a malformed line fails the load.

    Rows are parsed while the stage is written, and Spark commits the new files
    only when every task has succeeded, so a failed load leaves no partial stage.
    """
    return replace_stage(read_bars_csv(spark, bar_files), stage_path)


def load_main(stage: DataFrame, main: MainTable) -> DataFrame:
    """Insert the front-month rows of the stage whose (datetime, commodity_id) is not stored.

    Earliest run wins among runs giving the same new key; stored rows are never
    updated. Returns the main table afterwards.
    """
    insert_if_absent(front_month_series(stage), main, source=stage)
    return main.read(stage.sparkSession)


def daily_load(
    spark: SparkSession,
    runs: DataFrame,
    archives: DataFrame,
    main: MainTable,
    stage_path: str,
    bars_dir: str,
    tz: str = "UTC",
    on_missing: str = "error",
) -> DataFrame:
    """Run the whole daily job for every run in runs and return the main table afterwards.

    Runs sharing a run date load once. A run date without a landed archive fails
    the load, or is skipped with on_missing='skip'. A malformed tick fails it.
    """
    if on_missing not in ("error", "skip"):
        raise ValueError("on_missing must be 'error' or 'skip'")
    manifest = run_manifest(runs, tz)
    matched = match_archives(manifest, archives)
    if on_missing == "error":
        missing = manifest.join(matched.select(RUN_COL), RUN_COL, "left_anti").select(RUN_COL).limit(1).collect()
        if missing:
            raise FileNotFoundError(f"no archive landed for run date {missing[0][RUN_COL]}")
    stage = transform_to_bar_files(matched.select("path", "content"), bars_dir, stage_path)
    return load_main(stage, main)
