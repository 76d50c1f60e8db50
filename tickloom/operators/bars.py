"""Ticks to gap-filled open/high/low/close/volume bars.

Plan at scale: one hash aggregate per (run, contract, bucket) with map-side
partial aggregation, so a heavily traded contract is combined before any shuffle;
then one shuffle of the (much smaller) sparse bars by run and product, where a
single window pass fills prices and finds each bar's successor, and a generator
emits the empty buckets in between. A window partition holds one product's bars
of one run, which the run's time span bounds however many ticks there are.

Open and close follow trade time, then file order. They are ``min_by``/``max_by``
over one number that packs the tick's time of day above its line number, which
keeps the aggregate a hash aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.config import BAR_KEYS, DEFAULT_BAR_WIDTH, MEASURE_COLS, PRICE_COLS, RUN_COL
from tickloom.functions.time import bar_interval, bar_start
from tickloom.operators.ordering import time_then_run
from tickloom.operators.ticks import CLEAN_TICKS_SQL

# The second of the day takes 17 bits of a BIGINT, which leaves these for the line number.
_LINE_BITS = 46


def _order_key(subsecond: bool) -> Column:
    """Number ordering ticks in a bucket by (txn_dt, line_no); NULL for unpriced ticks.

    Buckets divide a day, so the time of day orders the ticks of one; it is computed
    from the wall-clock fields, with no time-zone step.
    """
    ts, line = F.col("txn_dt"), F.col("line_no")
    second = F.second(ts)
    of_day = (F.hour(ts) * F.lit(3600) + F.minute(ts) * F.lit(60) + second).cast("bigint")
    fraction = F.extract(F.lit("SECOND"), ts) - second
    ordered = (line >= F.lit(0)) & (line < F.lit(1 << _LINE_BITS))
    if subsecond:
        micros = of_day * F.lit(1_000_000) + (fraction * F.lit(1_000_000)).cast("bigint")
        packed = micros.cast("decimal(12,0)") * F.lit(1 << _LINE_BITS).cast("decimal(15,0)") + line.cast("decimal(15,0)")
    else:
        ordered &= fraction == F.lit(0)
        packed = of_day * F.lit(1 << _LINE_BITS) + line
    problem = f"a tick has a line_no outside [0, 2^{_LINE_BITS}), or a fraction of a second without subsecond=True"
    checked = F.when(ordered, packed).otherwise(F.raise_error(F.lit(problem)).cast("bigint"))
    return F.when(F.col("price").isNotNull(), checked)


def _bucketed(ticks: DataFrame, every: str | timedelta) -> DataFrame:
    return ticks.withColumn("datetime", bar_start("txn_dt", every))


def time_bucket(ticks: DataFrame, keys: Sequence[str] = BAR_KEYS, every: str | timedelta = DEFAULT_BAR_WIDTH) -> DataFrame:
    """One row per run, contract and bucket holding ticks: ticks and priced_ticks counts."""
    return _bucketed(ticks, every).groupBy(keys[0], "datetime", *keys[1:]).agg(
        F.count(F.lit(1)).alias("ticks"), F.count("price").alias("priced_ticks")
    )


def bucket_measures(
    ticks: DataFrame,
    keys: Sequence[str] = BAR_KEYS,
    every: str | timedelta = DEFAULT_BAR_WIDTH,
    measures: Sequence[str] = MEASURE_COLS,
    subsecond: bool = False,
) -> DataFrame:
    """Measures of each traded bucket in one aggregate: open, high, low, close, volume.

    Open and close are the prices of the first and last priced ticks by txn_dt,
    then line_no; high and low ignore missing prices; volume sums every tick.
    Prices are NULL when no tick of the bucket has one. Empty buckets give no row.
    Trade times are whole seconds; ticks with fractions need subsecond, which
    orders them by a wider and slower number.
    """
    b, k = _bucketed(ticks, every), _order_key(subsecond)
    exprs = {
        "open_price": F.min_by("price", k).alias("open_price"),
        "high_price": F.max("price").alias("high_price"),
        "low_price": F.min("price").alias("low_price"),
        "close_price": F.max_by("price", k).alias("close_price"),
        "volume": F.sum("volume").cast("bigint").alias("volume"),
    }
    return b.groupBy(keys[0], "datetime", *keys[1:]).agg(*[exprs[m] for m in measures])


def measures_across_runs(
    ticks: DataFrame, keys: Sequence[str], every: str | timedelta = DEFAULT_BAR_WIDTH
) -> DataFrame:
    """bucket_measures where a bucket holds ticks of several runs: these stand by txn_dt, then run_date, then line_no.

    Each run's part of a bucket is measured first, then the parts are put together.
    """
    k = _order_key(False)
    priced_dt = F.when(F.col("price").isNotNull(), F.col("txn_dt"))
    parts = _bucketed(ticks, every).groupBy(keys[0], "datetime", *keys[1:], RUN_COL).agg(
        F.min_by("price", k).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", k).alias("close_price"),
        F.sum("volume").alias("volume"),
        F.min(priced_dt).alias("_first"),
        F.max(priced_dt).alias("_last"),
    )
    return parts.groupBy(keys[0], "datetime", *keys[1:]).agg(
        F.min_by("open_price", time_then_run("_first")).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", time_then_run("_last")).alias("close_price"),
        F.sum("volume").cast("bigint").alias("volume"),
    )


def bar_open(ticks: DataFrame, keys: Sequence[str] = BAR_KEYS, every: str | timedelta = DEFAULT_BAR_WIDTH) -> DataFrame:
    """Opening price per traded bucket: first priced tick by trade time, then file order."""
    return bucket_measures(ticks, keys, every, ["open_price"])


def bar_high(ticks: DataFrame, keys: Sequence[str] = BAR_KEYS, every: str | timedelta = DEFAULT_BAR_WIDTH) -> DataFrame:
    """Highest price per traded bucket."""
    return bucket_measures(ticks, keys, every, ["high_price"])


def bar_low(ticks: DataFrame, keys: Sequence[str] = BAR_KEYS, every: str | timedelta = DEFAULT_BAR_WIDTH) -> DataFrame:
    """Lowest price per traded bucket."""
    return bucket_measures(ticks, keys, every, ["low_price"])


def bar_close(ticks: DataFrame, keys: Sequence[str] = BAR_KEYS, every: str | timedelta = DEFAULT_BAR_WIDTH) -> DataFrame:
    """Closing price per traded bucket: last priced tick by trade time, then file order."""
    return bucket_measures(ticks, keys, every, ["close_price"])


def bar_volume(ticks: DataFrame, keys: Sequence[str] = BAR_KEYS, every: str | timedelta = DEFAULT_BAR_WIDTH) -> DataFrame:
    """Volume per traded bucket, ticks without a price included."""
    return bucket_measures(ticks, keys, every, ["volume"])


def align_measures(frames: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Put per-bucket measure frames side by side with 1:1 inner joins on the bucket key.

    ``bucket_measures`` gives the same rows from one aggregate and is what the
    bar job uses; this is the general form for measures computed separately.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, list(on), "inner")
    return out


def _series_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("datetime")


def _cluster_by_product(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Lay sparse bars out by run and product (every key but the expiry): the
    # series windows run per contract inside these partitions, and a later
    # per-minute choice among a product's expiries needs no further shuffle.
    return bars.repartition(*keys[:-1])


def _explode_gaps(
    bars: DataFrame,
    keys: Sequence[str],
    every: str | timedelta,
    gap_prices: dict[str, Column],
) -> DataFrame:
    """Emit every bucket from each bar up to (not including) the next bar of its series."""
    step = bar_interval(every)
    nxt = F.coalesce(F.col("_next") - step, F.col("datetime"))
    grid = bars.withColumn("_minute", F.explode(F.sequence(F.col("datetime"), nxt, step)))
    traded = F.col("_minute") == F.col("datetime")
    cols = [F.col(keys[0]), F.col("_minute").alias("datetime"), *[F.col(k) for k in keys[1:]]]
    for p in PRICE_COLS:
        cols.append(F.when(traded, F.col(p)).otherwise(gap_prices[p]).alias(p))
    cols.append(F.when(traded, F.col("volume")).otherwise(F.lit(0).cast("bigint")).alias("volume"))
    return grid.select(*cols)


def densify(
    sparse: DataFrame,
    keys: Sequence[str] = BAR_KEYS,
    every: str | timedelta = DEFAULT_BAR_WIDTH,
    max_span: timedelta | None = None,
) -> DataFrame:
    """Every bucket from each series' first traded bucket to its last, without filling.

    Traded buckets keep their values; empty ones get NULL prices and volume 0.
    max_span, if given, fails the job when a gap between two traded buckets is
    longer, which catches a wrong date before it floods the output with rows.
    """
    w = _series_window(keys)
    b = _cluster_by_product(sparse, keys).withColumn("_next", F.lead("datetime").over(w))
    b = _check_span(b, max_span)
    nulls = {p: F.lit(None).cast("double") for p in PRICE_COLS}
    return _explode_gaps(b, keys, every, nulls)


def forward_fill(
    bars: DataFrame,
    cols: Sequence[str] = PRICE_COLS,
    keys: Sequence[str] = BAR_KEYS,
) -> DataFrame:
    """Fill NULLs in cols from the same series' latest earlier non-NULL value, without limit.

    Values before a series' first non-NULL stay NULL; nothing crosses runs or contracts.
    """
    w = _series_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = bars
    for c in cols:
        out = out.withColumn(c, F.last(c, ignorenulls=True).over(w))
    return out


def _check_span(bars: DataFrame, max_span: timedelta | None) -> DataFrame:
    if max_span is None:
        return bars
    limit = F.make_dt_interval(secs=F.lit(int(max_span.total_seconds())))
    too_long = F.col("_next").isNotNull() & (F.col("_next") > F.col("datetime") + limit)
    return bars.where(
        F.when(too_long, F.raise_error(F.lit(f"gap between bars longer than {max_span}"))).otherwise(F.lit(True))
    )


def ohlcv_bars(
    ticks: DataFrame,
    keys: Sequence[str] = BAR_KEYS,
    every: str | timedelta = DEFAULT_BAR_WIDTH,
    max_span: timedelta | None = None,
    subsecond: bool = False,
) -> DataFrame:
    """Gap-filled bars: every bucket from a series' first tick to its last.

    Traded buckets carry their measures, with prices filled from the previous
    bucket when none of its ticks is priced; empty buckets repeat the previous
    bucket's four prices, each on its own, with volume 0. Prices before a series'
    first price stay NULL. Each (run, contract) series stands alone.
    """
    return fill_gaps(bucket_measures(ticks, keys, every, subsecond=subsecond), keys, every, max_span)


def fill_gaps(
    sparse: DataFrame,
    keys: Sequence[str] = BAR_KEYS,
    every: str | timedelta = DEFAULT_BAR_WIDTH,
    max_span: timedelta | None = None,
) -> DataFrame:
    """Traded buckets (from bucket_measures) to the gap-filled bars that ohlcv_bars describes."""
    w = _series_window(keys)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = _cluster_by_product(sparse, keys).select(
        *keys,
        "datetime",
        *[F.last(p, ignorenulls=True).over(running).alias(p) for p in PRICE_COLS],
        "volume",
        F.lead("datetime").over(w).alias("_next"),
    )
    filled = _check_span(filled, max_span)
    carried = {p: F.col(p) for p in PRICE_COLS}
    return _explode_gaps(filled, keys, every, carried)


def stage_projection(bars: DataFrame) -> DataFrame:
    """Stage layout: datetime, commodity_id, expired_date, the five measures, then run_date."""
    return bars.select("datetime", "commodity_id", "expired_date", *MEASURE_COLS, RUN_COL)


# DuckDB statements of what the bar operators return, over a view named tick_rows:
# ordered first/last aggregates per bucket, then a generated grid left-joined to
# the traded buckets and filled with last_value(... IGNORE NULLS).


def _bucket_measures_sql(width: str) -> str:
    return f"""
SELECT run_date, datetime, commodity_id, expired_date,
       first(price ORDER BY txn_dt, line_no) FILTER (WHERE price IS NOT NULL) AS open_price,
       max(price) AS high_price,
       min(price) AS low_price,
       last(price ORDER BY txn_dt, line_no) FILTER (WHERE price IS NOT NULL) AS close_price,
       CAST(sum(volume) AS BIGINT) AS volume,
       CAST(count(*) AS BIGINT) AS ticks,
       CAST(count(price) AS BIGINT) AS priced_ticks
FROM (SELECT *, time_bucket(INTERVAL '{width}', txn_dt) AS datetime FROM ({CLEAN_TICKS_SQL}))
GROUP BY run_date, datetime, commodity_id, expired_date
"""


def _dense_sql(width: str) -> str:
    return f"""
WITH sparse AS ({_bucket_measures_sql(width)}),
spans AS (
  SELECT run_date, commodity_id, expired_date, min(datetime) AS lo, max(datetime) AS hi
  FROM sparse GROUP BY run_date, commodity_id, expired_date),
grid AS (
  SELECT run_date, commodity_id, expired_date,
         unnest(generate_series(lo, hi, INTERVAL '{width}')) AS datetime
  FROM spans)
SELECT g.run_date, g.datetime, g.commodity_id, g.expired_date,
       s.open_price, s.high_price, s.low_price, s.close_price,
       CAST(coalesce(s.volume, 0) AS BIGINT) AS volume
FROM grid g
LEFT JOIN sparse s
  ON s.run_date = g.run_date AND s.datetime = g.datetime
 AND s.commodity_id = g.commodity_id AND s.expired_date = g.expired_date
"""


def _filled_sql(width: str) -> str:
    return f"""
SELECT run_date, datetime, commodity_id, expired_date,
       last_value(open_price IGNORE NULLS) OVER w AS open_price,
       last_value(high_price IGNORE NULLS) OVER w AS high_price,
       last_value(low_price IGNORE NULLS) OVER w AS low_price,
       last_value(close_price IGNORE NULLS) OVER w AS close_price,
       volume
FROM ({_dense_sql(width)})
WINDOW w AS (PARTITION BY run_date, commodity_id, expired_date ORDER BY datetime
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


_KEY_SQL = "run_date, datetime, commodity_id, expired_date"

BUCKET_MEASURES_SQL = _bucket_measures_sql("1 minute")
BAR_OPEN_SQL = f"SELECT {_KEY_SQL}, open_price FROM ({BUCKET_MEASURES_SQL})"
BAR_HIGH_SQL = f"SELECT {_KEY_SQL}, high_price FROM ({BUCKET_MEASURES_SQL})"
BAR_LOW_SQL = f"SELECT {_KEY_SQL}, low_price FROM ({BUCKET_MEASURES_SQL})"
BAR_CLOSE_SQL = f"SELECT {_KEY_SQL}, close_price FROM ({BUCKET_MEASURES_SQL})"
BAR_VOLUME_SQL = f"SELECT {_KEY_SQL}, volume FROM ({BUCKET_MEASURES_SQL})"
ALIGN_MEASURES_SQL = (
    f"SELECT {_KEY_SQL}, open_price, high_price, low_price, close_price, volume FROM ({BUCKET_MEASURES_SQL})"
)
TIME_BUCKET_SQL = f"SELECT {_KEY_SQL}, ticks, priced_ticks FROM ({BUCKET_MEASURES_SQL})"
DENSIFY_SQL = _dense_sql("1 minute")
OHLCV_BARS_SQL = _filled_sql("1 minute")
FORWARD_FILL_SQL = OHLCV_BARS_SQL
OHLCV_BARS_5MIN_SQL = _filled_sql("5 minutes")
OHLCV_BARS_60MIN_SQL = _filled_sql("1 hour")
STAGE_PROJECTION_SQL = f"""
SELECT datetime, commodity_id, expired_date, open_price, high_price, low_price, close_price, volume, run_date
FROM ({OHLCV_BARS_SQL})
"""
