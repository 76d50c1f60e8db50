"""Names and defaults shared by the whole package."""

from __future__ import annotations

# Column that identifies a run (one daily file) everywhere after parsing.
RUN_COL = "run_date"

# A contract: product code and expiry code.
CONTRACT_KEYS: tuple[str, ...] = ("commodity_id", "expired_date")

# Bars are built per run and contract; nothing (grid, fill, order) crosses runs.
BAR_KEYS: tuple[str, ...] = (RUN_COL, *CONTRACT_KEYS)

# Key of the stored continuous series: one row per minute and product.
MAIN_KEY: tuple[str, ...] = ("datetime", "commodity_id")

PRICE_COLS: tuple[str, ...] = ("open_price", "high_price", "low_price", "close_price")
MEASURE_COLS: tuple[str, ...] = (*PRICE_COLS, "volume")

# The nine positional fields of a tick line in a daily file.
RAW_TICK_FIELDS: tuple[str, ...] = (
    "txn_date",
    "commodity_id",
    "expired_date",
    "txn_time",
    "price",
    "volume",
    "near_price",
    "far_price",
    "call_auction",
)

# Monthly expiry codes are the ones of exactly this many characters (yyyyMM);
# weekly (yyyyMMWn) and spread (yyyyMM/yyyyMM) codes are longer.
MONTHLY_CODE_LENGTH = 6

DEFAULT_BAR_WIDTH = "1 minute"
