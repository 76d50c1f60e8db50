"""DataFrame operators: tick cleaning, bars, front-month choice, ordering and checks."""

from tickloom.operators.bars import (
    align_measures,
    bar_close,
    bar_high,
    bar_low,
    bar_open,
    bar_volume,
    bucket_measures,
    densify,
    forward_fill,
    ohlcv_bars,
    stage_projection,
    time_bucket,
)
from tickloom.operators.contracts import (
    first_per_key,
    front_month_bars,
    front_month_choice,
    front_month_gaps,
    front_month_join,
    front_month_rolls,
    front_month_series,
    main_projection,
    monthly_only,
    nearest_expiry,
)
from tickloom.operators.quality import (
    check_bar_invariants,
    contract_spans,
    file_quality_summary,
    late_ticks,
    load_report,
    main_key_conflicts,
    repeated_ticks,
    volume_reconciliation,
)
from tickloom.operators.spreads import spread_leg_check
from tickloom.operators.ticks import (
    cast_measures,
    clean_ticks,
    drop_unkeyed,
    event_time,
    lines_to_tick_rows,
    order_ticks,
    parse_tick_lines,
    trim_keys,
    validate_ticks,
)

__all__ = [
    "align_measures",
    "bar_close",
    "bar_high",
    "bar_low",
    "bar_open",
    "bar_volume",
    "bucket_measures",
    "cast_measures",
    "check_bar_invariants",
    "clean_ticks",
    "contract_spans",
    "densify",
    "drop_unkeyed",
    "event_time",
    "file_quality_summary",
    "first_per_key",
    "forward_fill",
    "front_month_bars",
    "front_month_choice",
    "front_month_gaps",
    "front_month_join",
    "front_month_rolls",
    "front_month_series",
    "late_ticks",
    "lines_to_tick_rows",
    "load_report",
    "main_key_conflicts",
    "main_projection",
    "monthly_only",
    "nearest_expiry",
    "ohlcv_bars",
    "order_ticks",
    "parse_tick_lines",
    "repeated_ticks",
    "spread_leg_check",
    "stage_projection",
    "time_bucket",
    "trim_keys",
    "validate_ticks",
    "volume_reconciliation",
]
