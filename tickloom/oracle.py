"""DuckDB statements of the jobs' results, by job name, for tests over the same tables.

Each statement is defined beside the code of the query it states; this module
only collects them. Jobs whose result SQL cannot state (archive bytes, files on
disk, a streamed load) have no entry.
"""

from __future__ import annotations

from tickloom.operators import bars, contracts, quality, spreads, ticks
from tickloom.plans import backfill, restate
from tickloom.sources import bar_files, manifest, tables

STATEMENTS: dict[str, str] = {
    "clean_ticks": ticks.CLEAN_TICKS_SQL,
    "validate_ticks": ticks.VALIDATE_TICKS_SQL,
    "event_time": ticks.EVENT_TIME_SQL,
    "trim_keys": ticks.TRIM_KEYS_SQL,
    "cast_measures": ticks.CAST_MEASURES_SQL,
    "drop_unkeyed": ticks.DROP_UNKEYED_SQL,
    "order_ticks": ticks.ORDER_TICKS_SQL,
    "bar_open": bars.BAR_OPEN_SQL,
    "bar_high": bars.BAR_HIGH_SQL,
    "bar_low": bars.BAR_LOW_SQL,
    "bar_close": bars.BAR_CLOSE_SQL,
    "bar_volume": bars.BAR_VOLUME_SQL,
    "align_measures": bars.ALIGN_MEASURES_SQL,
    "time_bucket": bars.TIME_BUCKET_SQL,
    "densify": bars.DENSIFY_SQL,
    "forward_fill": bars.FORWARD_FILL_SQL,
    "ohlcv_bars": bars.OHLCV_BARS_SQL,
    "ohlcv_bars_5min": bars.OHLCV_BARS_5MIN_SQL,
    "ohlcv_bars_60min": bars.OHLCV_BARS_60MIN_SQL,
    "stage_projection": bars.STAGE_PROJECTION_SQL,
    "monthly_only": contracts.MONTHLY_ONLY_SQL,
    "nearest_expiry": contracts.NEAREST_EXPIRY_SQL,
    "front_month_join": contracts.FRONT_MONTH_JOIN_SQL,
    "main_projection": contracts.MAIN_PROJECTION_SQL,
    "front_month_series": contracts.FRONT_MONTH_SERIES_SQL,
    "front_month_rolls": contracts.FRONT_MONTH_ROLLS_SQL,
    "front_month_gaps": contracts.FRONT_MONTH_GAPS_SQL,
    "front_month_bars": contracts.FRONT_MONTH_BARS_SQL,
    "repeated_ticks": quality.REPEATED_TICKS_SQL,
    "file_quality_summary": quality.FILE_QUALITY_SUMMARY_SQL,
    "late_ticks": quality.LATE_TICKS_SQL,
    "contract_spans": quality.CONTRACT_SPANS_SQL,
    "volume_reconciliation": quality.VOLUME_RECONCILIATION_SQL,
    "check_bar_invariants": quality.CHECK_BAR_INVARIANTS_SQL,
    "main_key_conflicts": quality.MAIN_KEY_CONFLICTS_SQL,
    "load_report": quality.LOAD_REPORT_SQL,
    "to_local_time": manifest.LOCAL_RUN_TIMES_SQL,
    "run_manifest": manifest.RUN_MANIFEST_SQL,
    "missing_archives": manifest.MISSING_ARCHIVES_SQL,
    "new_rows_only": tables.NEW_ROWS_ONLY_SQL,
    "insert_if_absent": tables.INSERT_IF_ABSENT_SQL,
    "load_main": tables.LOAD_MAIN_SQL,
    "replace_stage": tables.REPLACE_STAGE_SQL,
    "read_bars_csv": tables.STAGE_ROWS_SQL,
    "load_stage": tables.STAGE_ROWS_SQL,
    "write_bars_csv": bar_files.BAR_FILE_SUMMARY_SQL,
    "spread_leg_check": spreads.SPREAD_LEG_CHECK_SQL,
    "restate_main": restate.RESTATE_MAIN_SQL,
    "range_backfill": backfill.RANGE_BACKFILL_SQL,
    "resume_after_stop": backfill.RANGE_BACKFILL_SQL,
}
