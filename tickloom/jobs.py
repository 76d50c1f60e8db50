"""Ready-made jobs over a folder of Parquet tables, one per question the package answers.

Each job takes a SparkSession and the folder holding the tables (``tick_rows``,
``tick_archives``, ``bar_stage``, ``bar_main``, ``job_runs``, each as
``<name>.parquet``) and returns a DataFrame. Jobs that write (files, the stage,
the main table) do so in a fresh folder under the session's shared checkpoint
folder and return what they wrote, read back; the input tables are never
changed. ``bar_main`` serves as the rows already stored in the main table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import operators as ops
from tickloom import plans, sources
from tickloom.config import MAIN_KEY, RUN_COL
from tickloom.functions.names import run_date_from_name
from tickloom.functions.time import bar_start
from tickloom.sources.tables import MainTable
from tickloom.workspace import new_job_dir


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "tick_rows")


def _ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.clean_ticks(_lines(spark, base_dir))


def _stage(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "bar_stage")


def _main_table(spark: SparkSession, base_dir: str, job_dir: str) -> MainTable:
    return MainTable(f"{job_dir}/main", snapshots=(_table_path(base_dir, "bar_main"),))


# Tick lines ---------------------------------------------------------------


def clean_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed ticks of every tick line; fails on a malformed line."""
    return _ticks(spark, base_dir)


def validate_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tick line the bar job would drop or fail on, with the reason."""
    return ops.validate_ticks(_lines(spark, base_dir))


def event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's trade date and time as one wall-clock timestamp."""
    return ops.event_time(_lines(spark, base_dir))


def trim_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's product and expiry codes without surrounding white space."""
    return ops.trim_keys(_lines(spark, base_dir))


def cast_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's price and volume, strictly typed."""
    return ops.cast_measures(_lines(spark, base_dir))


def drop_unkeyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines that have a product, an expiry and a trade time."""
    return ops.drop_unkeyed(_lines(spark, base_dir))


def order_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each contract's ticks in a run numbered by trade time, then file order."""
    return ops.order_ticks(_ticks(spark, base_dir))


def repeated_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of identical lines within a daily file."""
    return ops.repeated_ticks(_lines(spark, base_dir))


def file_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per daily file: line, kept, dropped, missing-price, repeated and out-of-order counts."""
    return ops.file_quality_summary(_lines(spark, base_dir))


def late_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks inside the time already covered by earlier files for the same contract."""
    return ops.late_ticks(_ticks(spark, base_dir))


def load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run of tick_rows: lines, kept ticks, bars, front-month rows and what the main insert would do."""
    lines = _lines(spark, base_dir)
    minutes = ops.clean_ticks(lines).select(bar_start("txn_dt", "1 minute").alias("datetime"))
    return ops.load_report(lines, sources.stored_within(table(spark, base_dir, "bar_main"), minutes))


# Bars ---------------------------------------------------------------------


def time_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks and priced ticks per run, contract and one-minute bucket."""
    return ops.time_bucket(_ticks(spark, base_dir))


def bar_open(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opening price of each traded one-minute bucket."""
    return ops.bar_open(_ticks(spark, base_dir))


def bar_high(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest price of each traded one-minute bucket."""
    return ops.bar_high(_ticks(spark, base_dir))


def bar_low(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest price of each traded one-minute bucket."""
    return ops.bar_low(_ticks(spark, base_dir))


def bar_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closing price of each traded one-minute bucket."""
    return ops.bar_close(_ticks(spark, base_dir))


def bar_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume of each traded one-minute bucket."""
    return ops.bar_volume(_ticks(spark, base_dir))


def align_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five bucket measures side by side, from one aggregate over the ticks.

    Joining five separately computed measure frames (``operators.align_measures``)
    gives the same rows at five scans and four joins; the fused aggregate scans once.
    """
    return ops.bucket_measures(_ticks(spark, base_dir))


def densify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every minute of each contract's span in a run, without filling."""
    return ops.densify(ops.bucket_measures(_ticks(spark, base_dir)))


def forward_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The densified bars with prices filled from each series' last known value."""
    return ops.forward_fill(ops.densify(ops.bucket_measures(_ticks(spark, base_dir))))


def ohlcv_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-filled one-minute bars per contract and run."""
    return ops.ohlcv_bars(_ticks(spark, base_dir))


def ohlcv_bars_5min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-filled five-minute bars per contract and run."""
    return ops.ohlcv_bars(_ticks(spark, base_dir), every="5 minutes")


def ohlcv_bars_60min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-filled hourly bars per contract and run."""
    return ops.ohlcv_bars(_ticks(spark, base_dir), every="1 hour")


def stage_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bars in stage column order."""
    return ops.stage_projection(ops.ohlcv_bars(_ticks(spark, base_dir)))


def contract_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and contract: first and last minute, grid size, traded minutes, ticks, volume."""
    return ops.contract_spans(_ticks(spark, base_dir))


def volume_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and contract: tick volume against bar volume."""
    t = _ticks(spark, base_dir)
    return ops.volume_reconciliation(t, ops.ohlcv_bars(t))


def front_month_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """From raw ticks: each product's front-month bar for every minute of every run."""
    return ops.front_month_bars(_ticks(spark, base_dir))


# Staged bars and the front month -----------------------------------------------


def monthly_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged bars of monthly expiry codes."""
    return ops.monthly_only(_stage(spark, base_dir))


def nearest_expiry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest monthly expiry per run, minute and product."""
    return ops.nearest_expiry(_stage(spark, base_dir))


def front_month_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged bar of each chosen expiry."""
    s = _stage(spark, base_dir)
    return ops.front_month_join(ops.nearest_expiry(s), s)


def main_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chosen bars in main-table layout, with run_date."""
    s = _stage(spark, base_dir)
    return ops.main_projection(ops.front_month_join(ops.nearest_expiry(s), s))


def front_month_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """One continuous series per product and run from the staged bars."""
    return ops.front_month_series(_stage(spark, base_dir))


def front_month_rolls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each product's series switches expiry."""
    return ops.front_month_rolls(_stage(spark, base_dir))


def front_month_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranges of minutes inside each product's series (built from the ticks) with no front-month bar."""
    return ops.front_month_gaps(ops.front_month_bars(_ticks(spark, base_dir)))


def back_adjusted_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """From raw ticks: each product's continuous series without the price jumps at contract rolls."""
    bars = ops.ohlcv_bars(ops.monthly_only(_ticks(spark, base_dir)))
    return ops.back_adjusted_series(sources.replace_stage(bars, f"{new_job_dir(spark, 'adjusted')}/stage"))


def trading_day_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """From raw ticks: each product's continuous series by trading day, every trade counted once."""
    runs = _lines(spark, base_dir).select(run_date_from_name("source_file").alias(RUN_COL))
    return ops.trading_day_series(_ticks(spark, base_dir), runs)


def return_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """From raw ticks: how closely each pair of products moves together minute by minute."""
    return ops.return_correlations(ops.front_month_bars(_ticks(spark, base_dir)))


def spread_leg_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every calendar-spread trade with the last prices of its two legs before it."""
    return ops.spread_leg_check(_ticks(spark, base_dir))


def series_daily_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily bars of each product's day and night sessions, from the stored series."""
    return ops.series_daily_bars(table(spark, base_dir, "bar_main"))


def check_bar_invariants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged bars that break the rules of a gap-filled series, with the rule."""
    return ops.check_bar_invariants(_stage(spark, base_dir))


def new_rows_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Front-month rows whose main key is not stored yet, earliest run per key."""
    stage = _stage(spark, base_dir)
    stored = sources.stored_within(table(spark, base_dir, "bar_main"), stage)
    new = sources.new_rows_only(ops.front_month_series(stage), stored)
    return new.select(*MAIN_KEY, "open_price", "high_price", "low_price", "close_price", "volume", RUN_COL)


def main_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main keys produced by several runs or already stored, with the insert's winner."""
    stage = _stage(spark, base_dir)
    return ops.main_key_conflicts(stage, sources.stored_within(table(spark, base_dir, "bar_main"), stage))


# Runs and archives ----------------------------------------------------------


def to_local_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's logical instant as UTC wall-clock time."""
    return sources.local_run_times(table(spark, base_dir, "job_runs"), "UTC")


def run_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run date: the archive to fetch, the member to read and the bar file to write."""
    return sources.run_manifest(table(spark, base_dir, "job_runs"), "UTC")


def missing_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run dates without a landed archive."""
    return sources.missing_archives(table(spark, base_dir, "job_runs"), table(spark, base_dir, "tick_archives"))


def unzip_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbered, decoded lines of each landed archive's tick file."""
    return sources.unzip_archives(table(spark, base_dir, "tick_archives"))


def read_tick_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine text fields of every data line of each landed archive."""
    return sources.read_tick_csv(sources.unzip_archives(table(spark, base_dir, "tick_archives")))


# Loads ----------------------------------------------------------------------


def write_bars_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the staged bars as one CSV per run; one row per file written."""
    files = sources.write_bars_csv(_stage(spark, base_dir), f"{new_job_dir(spark, 'bar-files')}")
    return sources.bar_file_summary(spark, files)


def read_bars_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bar files written from the staged bars, read back into stage columns."""
    files = sources.write_bars_csv(_stage(spark, base_dir), new_job_dir(spark, "bar-files"))
    return sources.read_bars_csv(spark, files)


def replace_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """A stage table replaced by the latest run's bars, read back."""
    s = _stage(spark, base_dir)
    latest = s.agg(F.max(RUN_COL).alias(RUN_COL))
    # A one-row aggregate: broadcasting it is bounded by construction.
    rows = s.join(F.broadcast(latest), RUN_COL)
    return sources.replace_stage(rows, f"{new_job_dir(spark, 'stage')}/stage")


def load_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stage table reloaded from bar files written from the staged bars."""
    job = new_job_dir(spark, "load-stage")
    files = sources.write_bars_csv(_stage(spark, base_dir), f"{job}/bars")
    return plans.load_stage(spark, files, f"{job}/stage")


def insert_if_absent(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main table after appending the staged front-month rows whose key is new."""
    job = new_job_dir(spark, "insert")
    main = _main_table(spark, base_dir, job)
    stage = _stage(spark, base_dir)
    sources.insert_if_absent(ops.front_month_series(stage), main, source=stage)
    return main.read(spark)


def load_main(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main load task over the staged bars; returns the main table afterwards."""
    job = new_job_dir(spark, "load-main")
    return plans.load_main(_stage(spark, base_dir), _main_table(spark, base_dir, job))


def transform_to_bar_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars of every landed archive, written as one bar file per run; the rows written."""
    job = new_job_dir(spark, "transform")
    return plans.transform_to_bar_files(table(spark, base_dir, "tick_archives"), f"{job}/bars", f"{job}/stage")


def daily_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole daily job for every run with a landed archive; the main table afterwards."""
    job = new_job_dir(spark, "daily")
    return plans.daily_load(
        spark,
        table(spark, base_dir, "job_runs"),
        table(spark, base_dir, "tick_archives"),
        _main_table(spark, base_dir, job),
        stage_path=f"{job}/stage",
        bars_dir=f"{job}/bars",
        tz="UTC",
        on_missing="skip",
    )


def range_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every daily file of tick_rows loaded in one job; the main table afterwards."""
    job = new_job_dir(spark, "backfill")
    return plans.range_backfill(
        _lines(spark, base_dir),
        _main_table(spark, base_dir, job),
        f"{job}/stage",
        ledger=sources.LoadLedger(f"{job}/ledger"),
    )


def restate_main(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main table corrected from every file of tick_rows, with what changed for each key."""
    job = new_job_dir(spark, "restate")
    main = _main_table(spark, base_dir, job)
    return plans.restate_main(_lines(spark, base_dir), main, f"{job}/stage", f"{job}/changes")
