"""Staged bars to one continuous front-month series per product.

Per run, minute and product the series takes the bar of the smallest monthly
expiry code present, filled or traded, so a zero-volume bar of the near month
beats a traded bar of a later one, and the series may switch and switch back.
Prices are not adjusted at a roll.

The choice is a top-1-per-group window (``row_number() == 1``), which Spark plans
as a window group limit with a partial limit before the shuffle; its groups are
the few expiries of one product at one minute, so no group can grow large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.config import MAIN_KEY, MEASURE_COLS, MONTHLY_CODE_LENGTH, RUN_COL
from tickloom.functions.time import bar_interval, bar_width_seconds
from tickloom.operators.bars import OHLCV_BARS_SQL, ohlcv_bars

MINUTE_PRODUCT: tuple[str, ...] = (RUN_COL, "datetime", "commodity_id")


def first_per_key(rows: DataFrame, key: Sequence[str], order: Sequence[str] = (RUN_COL,)) -> DataFrame:
    """One row for each key: the first by order, which is the one of the earliest run."""
    w = Window.partitionBy(*key).orderBy(*order)
    return rows.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def monthly_only(bars: DataFrame, code_length: int = MONTHLY_CODE_LENGTH) -> DataFrame:
    """Bars whose expiry code is exactly code_length characters (yyyyMM); digits are not checked."""
    return bars.where(F.char_length("expired_date") == F.lit(code_length))


def nearest_expiry(bars: DataFrame, code_length: int = MONTHLY_CODE_LENGTH) -> DataFrame:
    """Per run, minute and product: the smallest monthly expiry code present (as text)."""
    return (
        monthly_only(bars, code_length)
        .groupBy(*MINUTE_PRODUCT)
        .agg(F.min("expired_date").alias("expired_date"))
    )


def front_month_join(nearest: DataFrame, bars: DataFrame) -> DataFrame:
    """Fetch the bar of each chosen expiry: a left join on run, minute, product and expiry.

    A bar staged twice gives two identical rows, as in the plain join.
    """
    on = [*MINUTE_PRODUCT, "expired_date"]
    return nearest.join(bars.select(*on, *MEASURE_COLS), on, "left")


def main_projection(rows: DataFrame) -> DataFrame:
    """Main-table layout: datetime, commodity_id, the five measures, then run_date."""
    return rows.select(*MAIN_KEY, *MEASURE_COLS, RUN_COL)


def front_month_choice(bars: DataFrame, code_length: int = MONTHLY_CODE_LENGTH) -> DataFrame:
    """One monthly bar per run, minute and product: the one with the smallest expiry.

    Identical repeated bars give one row; among differing bars sharing the chosen
    expiry any one is returned.
    """
    w = Window.partitionBy(*MINUTE_PRODUCT).orderBy("expired_date")
    ranked = monthly_only(bars, code_length).withColumn("_pick", F.row_number().over(w))
    return ranked.where(F.col("_pick") == 1).drop("_pick")


def front_month_series(bars: DataFrame, code_length: int = MONTHLY_CODE_LENGTH) -> DataFrame:
    """Continuous series per product from staged bars: main columns plus run_date."""
    return front_month_choice(bars, code_length).select(RUN_COL, *MAIN_KEY, *MEASURE_COLS)


def front_month_bars(
    ticks: DataFrame, every: str = "1 minute", code_length: int = MONTHLY_CODE_LENGTH
) -> DataFrame:
    """From clean ticks: each product's front-month bar for every minute of every run.

    Only monthly contracts can be chosen and a contract's bars depend only on its
    own ticks, so other codes are dropped before the aggregate. The bars come out
    of the fill laid out by run and product, which is what the choice needs, so
    the whole answer costs one shuffle of ticks (after partial aggregation) and
    one of sparse bars.
    """
    bars = ohlcv_bars(monthly_only(ticks, code_length), every=every)
    return front_month_choice(bars, code_length).select(
        RUN_COL, "datetime", "commodity_id", "expired_date", *MEASURE_COLS
    )


def front_month_rolls(bars: DataFrame) -> DataFrame:
    """Minutes where a product's chosen expiry differs from its previous choice in the run.

    The first choice of a run is no roll; a switch back is a roll too.
    """
    chosen = nearest_expiry(bars)
    w = Window.partitionBy(RUN_COL, "commodity_id").orderBy("datetime")
    with_prev = chosen.withColumn("from_expiry", F.lag("expired_date").over(w))
    return with_prev.where(
        F.col("from_expiry").isNotNull() & (F.col("from_expiry") != F.col("expired_date"))
    ).select(RUN_COL, "commodity_id", "datetime", "from_expiry", F.col("expired_date").alias("to_expiry"))



def front_month_gaps(series: DataFrame, every: str = "1 minute") -> DataFrame:
    """Holes in each product's continuous series within a run, as ranges of minutes.

    series holds run_date, commodity_id and datetime of the front-month bars
    (from front_month_series or front_month_bars). Between two consecutive
    minutes of a product's series in a run, the minutes in between have no bar:
    gap_start and gap_end are the first and last missing minute and minutes
    counts them. Such holes appear where the near contract's span ends before
    the next contract trades.
    """
    width = bar_width_seconds(every)
    chosen = series.select(RUN_COL, "commodity_id", "datetime")
    w = Window.partitionBy(RUN_COL, "commodity_id").orderBy("datetime")
    step = bar_interval(every)
    nxt = chosen.withColumn("_next", F.lead("datetime").over(w))
    gaps = nxt.where(F.col("_next") > F.col("datetime") + step)
    span = F.timestamp_diff("SECOND", F.col("datetime"), F.col("_next"))
    return gaps.select(
        RUN_COL,
        "commodity_id",
        (F.col("datetime") + step).alias("gap_start"),
        (F.col("_next") - step).alias("gap_end"),
        (F.floor(span / F.lit(width)) - 1).cast("bigint").alias("minutes"),
    )

# DuckDB statements of what the front-month operators return, over a view named
# bar_stage (and tick_rows for the bars built from ticks): the smallest monthly
# expiry per minute and product, then a join back to fetch its bar.

MONTHLY_ONLY_SQL = """
SELECT run_date, datetime, commodity_id, expired_date,
       open_price, high_price, low_price, close_price, volume
FROM bar_stage WHERE length(expired_date) = 6
"""

NEAREST_EXPIRY_SQL = """
SELECT run_date, datetime, commodity_id, min(expired_date) AS expired_date
FROM bar_stage WHERE length(expired_date) = 6
GROUP BY run_date, datetime, commodity_id
"""

FRONT_MONTH_JOIN_SQL = f"""
SELECT n.run_date, n.datetime, n.commodity_id, n.expired_date,
       s.open_price, s.high_price, s.low_price, s.close_price, s.volume
FROM ({NEAREST_EXPIRY_SQL}) n
LEFT JOIN bar_stage s
  ON s.run_date = n.run_date AND s.datetime = n.datetime
 AND s.commodity_id = n.commodity_id AND s.expired_date = n.expired_date
"""

MAIN_PROJECTION_SQL = f"""
SELECT datetime, commodity_id, open_price, high_price, low_price, close_price, volume, run_date
FROM ({FRONT_MONTH_JOIN_SQL})
"""

FRONT_MONTH_SERIES_SQL = f"""
SELECT DISTINCT run_date, datetime, commodity_id, open_price, high_price, low_price, close_price, volume
FROM ({FRONT_MONTH_JOIN_SQL})
"""

FRONT_MONTH_ROLLS_SQL = f"""
SELECT run_date, commodity_id, datetime, from_expiry, expired_date AS to_expiry FROM (
  SELECT *, lag(expired_date) OVER (PARTITION BY run_date, commodity_id ORDER BY datetime) AS from_expiry
  FROM ({NEAREST_EXPIRY_SQL}))
WHERE from_expiry IS NOT NULL AND from_expiry <> expired_date
"""


def front_month_of_bars_sql(bars_sql: str) -> str:
    return f"""
WITH bars AS ({bars_sql}),
nearest AS (
  SELECT run_date, datetime, commodity_id, min(expired_date) AS expired_date
  FROM bars WHERE length(expired_date) = 6
  GROUP BY run_date, datetime, commodity_id)
SELECT b.run_date, b.datetime, b.commodity_id, b.expired_date,
       b.open_price, b.high_price, b.low_price, b.close_price, b.volume
FROM nearest n JOIN bars b
  ON b.run_date = n.run_date AND b.datetime = n.datetime
 AND b.commodity_id = n.commodity_id AND b.expired_date = n.expired_date
"""


FRONT_MONTH_BARS_SQL = front_month_of_bars_sql(OHLCV_BARS_SQL)

FRONT_MONTH_GAPS_SQL = f"""
SELECT run_date, commodity_id, datetime + INTERVAL 1 MINUTE AS gap_start, next_dt - INTERVAL 1 MINUTE AS gap_end,
       CAST(date_diff('minute', datetime, next_dt) - 1 AS BIGINT) AS minutes
FROM (SELECT run_date, commodity_id, datetime,
             lead(datetime) OVER (PARTITION BY run_date, commodity_id ORDER BY datetime) AS next_dt
      FROM ({FRONT_MONTH_BARS_SQL}))
WHERE next_dt > datetime + INTERVAL 1 MINUTE
"""
