"""Many daily files in one job, restartable.

A range load equals loading its runs one at a time in date order: bars and the
front month are computed per run, and among runs that give the same new main
key the earliest wins. Runs can be taken in batches of consecutive dates; after
each batch's main rows are appended, its runs are recorded in a ledger, so a
restart skips finished batches and redoes an interrupted one. Redoing is safe
because the main insert skips every key already stored, including rows the
interrupted attempt appended.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.config import RUN_COL
from tickloom.functions.names import run_date_from_name
from tickloom.operators.bars import OHLCV_BARS_SQL, ohlcv_bars
from tickloom.operators.contracts import front_month_of_bars_sql, front_month_series
from tickloom.operators.ticks import clean_ticks
from tickloom.sources.tables import (
    STAGE_COLUMNS,
    LoadLedger,
    MainTable,
    current_stage,
    insert_if_absent,
    main_after_insert_sql,
    read_stage,
)


def write_stage_runs(bars: DataFrame, stage_path: str) -> None:
    """Write bars into the stage, replacing only the runs they contain and keeping the others."""
    (
        bars.select(*STAGE_COLUMNS)
        .hint("rebalance", RUN_COL)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(RUN_COL)
        .parquet(current_stage(bars.sparkSession, stage_path))
    )


def range_backfill(
    lines: DataFrame,
    main: MainTable,
    stage_path: str,
    ledger: LoadLedger | None = None,
    runs_per_batch: int | None = None,
    after_append: Callable[[list[date]], None] | None = None,
) -> DataFrame:
    """Load all tick lines (one run per source_file) into the main table; return it afterwards.

    The stage keeps every run of the range under its run_date. With a ledger,
    runs it records as loaded are skipped. runs_per_batch splits the range into
    batches of consecutive run dates (default: one batch). after_append, if
    given, is called with each batch's run dates once its main rows are
    appended and before they are recorded. A malformed tick, or a file name without
    a date, fails the load.
    """
    spark = lines.sparkSession
    runs = lines.select(run_date_from_name("source_file").alias(RUN_COL)).distinct()
    done: set[date] = set()
    if ledger is not None:
        done = {r[RUN_COL] for r in ledger.loaded(spark).collect()}
    # One row per run date: small however many ticks the range holds.
    found = {r[RUN_COL] for r in runs.collect()}
    if None in found:
        raise ValueError("malformed tick lines: their source_file has no run date")
    todo = sorted(found - done)
    size = runs_per_batch or max(len(todo), 1)
    if len(todo) > size:
        # A malformed tick of a later batch must fail the load before the first one is stored.
        clean_ticks(lines.where(run_date_from_name("source_file").isin(todo))).count()
    for start in range(0, len(todo), size):
        batch = todo[start : start + size]
        part = lines.where(run_date_from_name("source_file").isin(batch))
        write_stage_runs(ohlcv_bars(clean_ticks(part)), stage_path)
        stage = read_stage(spark, stage_path).where(F.col(RUN_COL).isin(batch))
        insert_if_absent(front_month_series(stage), main, source=stage)
        if after_append is not None:
            after_append(batch)
        if ledger is not None:
            ledger.record(spark.createDataFrame([(d,) for d in batch], f"{RUN_COL} date"))
    return main.read(spark)


def _range_backfill_sql() -> str:
    front_month = front_month_of_bars_sql(OHLCV_BARS_SQL)
    return main_after_insert_sql(
        "SELECT run_date, datetime, commodity_id, open_price, high_price, low_price, close_price, volume "
        f"FROM ({front_month})"
    )


# DuckDB statement of the main table after loading every file of tick_rows, with
# bar_main as the rows already stored.
RANGE_BACKFILL_SQL = _range_backfill_sql()
