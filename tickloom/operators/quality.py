"""Checks and reports over ticks, bars and the stored series.

They answer the questions asked before and after a load: which lines will be
dropped or fail, which ticks repeat or arrive late, how big each contract's grid
is, whether bars carry the ticks' volume, whether staged bars keep the rules of
a gap-filled series, and which main keys collide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.config import BAR_KEYS, CONTRACT_KEYS, MAIN_KEY, MEASURE_COLS, PRICE_COLS, RAW_TICK_FIELDS, RUN_COL
from tickloom.functions.time import bar_interval, bar_start, bar_width_seconds
from tickloom.operators.bars import BUCKET_MEASURES_SQL, OHLCV_BARS_SQL
from tickloom.operators.contracts import FRONT_MONTH_SERIES_SQL, front_month_bars, front_month_series
from tickloom.operators.ordering import running_max_before
from tickloom.operators.ticks import CLEAN_TICKS_SQL, PARSED_TICK_LINES_SQL, clean_ticks, parse_tick_lines


def repeated_ticks(lines: DataFrame) -> DataFrame:
    """Groups of two or more lines of one file equal in all nine raw fields (exact text, NULL = NULL).

    One row per group: source_file, first_line_no (smallest line_no) and copies.
    """
    g = lines.groupBy("source_file", *RAW_TICK_FIELDS).agg(
        F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("copies")
    )
    return g.where(F.col("copies") >= 2).select("source_file", "first_line_no", "copies")


def file_quality_summary(lines: DataFrame, block_size: int = 1_000_000) -> DataFrame:
    """Per daily file: lines, kept, dropped, missing_price, repeated, out_of_order, contracts.

    ``repeated`` counts lines equal to an earlier line of the file in all nine raw
    fields; ``out_of_order`` counts kept ticks traded before some kept tick of a
    smaller line number. The running maximum behind the latter is blocked by
    line number (block_size lines per block), so a large file is scanned in
    parallel instead of in one task.
    """
    p = parse_tick_lines(lines).withColumn("_kept", ~F.col("missing_time") & ~F.col("missing_code"))
    scanned = running_max_before(
        p, ["source_file"], "line_no", "txn_dt", "_prior_max", block_size, only_when=F.col("_kept")
    )
    per_file = scanned.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_kept")).alias("kept"),
        F.count_if(F.col("_kept") & F.col("price").isNull()).alias("missing_price"),
        F.count_if(F.col("_kept") & (F.col("txn_dt") < F.col("_prior_max"))).alias("out_of_order"),
    )
    repeated = (
        lines.groupBy("source_file", *RAW_TICK_FIELDS)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("source_file")
        .agg(F.sum(F.col("_n") - 1).alias("repeated"))
    )
    contracts = (
        p.where("_kept")
        .groupBy("source_file", *CONTRACT_KEYS)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("contracts"))
    )
    out = per_file.join(repeated, "source_file", "left").join(contracts, "source_file", "left")
    return out.select(
        "source_file",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("kept").cast("bigint").alias("kept"),
        (F.col("lines") - F.col("kept")).cast("bigint").alias("dropped"),
        F.col("missing_price").cast("bigint").alias("missing_price"),
        F.coalesce(F.col("repeated"), F.lit(0)).cast("bigint").alias("repeated"),
        F.col("out_of_order").cast("bigint").alias("out_of_order"),
        F.coalesce(F.col("contracts"), F.lit(0)).cast("bigint").alias("contracts"),
    )


def late_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks at or before the latest trade time of the same contract in earlier runs.

    prior_last_dt is that latest time. Only a per-run, per-contract summary is
    laid out per contract; the ticks meet it in an equi-join, which adaptive
    execution broadcasts when the summary is small and splits when a contract
    is skewed.
    """
    last = ticks.groupBy(RUN_COL, *CONTRACT_KEYS).agg(F.max("txn_dt").alias("_last_dt"))
    earlier = Window.partitionBy(*CONTRACT_KEYS).orderBy(RUN_COL).rowsBetween(Window.unboundedPreceding, -1)
    prior = last.select(RUN_COL, *CONTRACT_KEYS, F.max("_last_dt").over(earlier).alias("prior_last_dt")).where(
        F.col("prior_last_dt").isNotNull()
    )
    joined = ticks.join(prior, [RUN_COL, *CONTRACT_KEYS])
    return joined.where(F.col("txn_dt") <= F.col("prior_last_dt")).select(
        "source_file", "line_no", RUN_COL, *CONTRACT_KEYS, "txn_dt", "prior_last_dt"
    )


def contract_spans(ticks: DataFrame, every: str = "1 minute") -> DataFrame:
    """Per run and contract: first and last traded minute, grid size, traded minutes, ticks, volume.

    ``minutes`` counts the minutes from first to last inclusive, the number of
    bars the gap fill makes. Two partial aggregates, no distinct count.
    """
    per_min = (
        ticks.withColumn("datetime", bar_start("txn_dt", every))
        .groupBy(*BAR_KEYS, "datetime")
        .agg(F.count(F.lit(1)).alias("_ticks"), F.sum("volume").alias("_volume"))
    )
    g = per_min.groupBy(*BAR_KEYS).agg(
        F.min("datetime").alias("first_minute"),
        F.max("datetime").alias("last_minute"),
        F.count(F.lit(1)).alias("traded_minutes"),
        F.sum("_ticks").alias("ticks"),
        F.sum("_volume").alias("volume"),
    )
    span = F.timestamp_diff("SECOND", F.col("first_minute"), F.col("last_minute"))
    minutes = F.floor(span / F.lit(bar_width_seconds(every)))
    return g.select(
        *BAR_KEYS,
        "first_minute",
        "last_minute",
        (minutes + 1).cast("bigint").alias("minutes"),
        F.col("traded_minutes").cast("bigint"),
        F.col("ticks").cast("bigint"),
        F.col("volume").cast("bigint"),
    )


def volume_reconciliation(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Per run and contract: tick volume, bar volume and whether they match (missing side = 0)."""
    tv = ticks.groupBy(*BAR_KEYS).agg(F.sum("volume").alias("tick_volume"))
    bv = bars.groupBy(*BAR_KEYS).agg(F.sum("volume").alias("bar_volume"))
    j = tv.join(bv, list(BAR_KEYS), "full_outer")
    t = F.coalesce(F.col("tick_volume"), F.lit(0)).cast("bigint")
    b = F.coalesce(F.col("bar_volume"), F.lit(0)).cast("bigint")
    return j.select(*BAR_KEYS, t.alias("tick_volume"), b.alias("bar_volume"), (t == b).alias("matches"))


def _null_safe_equal(cols: tuple[str, ...], prefix: str) -> Column:
    eq = F.lit(True)
    for c in cols:
        eq = eq & F.col(c).eqNullSafe(F.col(prefix + c))
    return eq


def check_bar_invariants(stage: DataFrame, every: str = "1 minute") -> DataFrame:
    """One row per staged bar and rule it breaks.

    Rules: partial_null (some but not all prices NULL); range (low above high, or
    open or close outside [low, high]); negative_volume; gap (previous bucket
    missing although an earlier one exists); fill_mismatch (volume 0 and the
    previous bucket exists with different prices, NULL equal to NULL).
    Exactly repeated rows count once.
    """
    # Laid out by series first: the dedupe (grouping by every column) and the
    # series window both accept that layout, so the stage is shuffled once.
    s = stage.select(RUN_COL, "datetime", *CONTRACT_KEYS, *MEASURE_COLS).repartition(*BAR_KEYS).distinct()
    w = Window.partitionBy(*BAR_KEYS).orderBy("datetime")
    prev = s.select(
        "*",
        F.lag("datetime").over(w).alias("_prev_dt"),
        *[F.lag(p).over(w).alias("_prev_" + p) for p in PRICE_COLS],
    )
    nulls = sum((F.col(p).isNull().cast("int") for p in PRICE_COLS), F.lit(0))
    lo, hi = F.col("low_price"), F.col("high_price")
    out_of_range = (lo > hi) | (F.col("open_price") < lo) | (F.col("open_price") > hi)
    out_of_range = out_of_range | (F.col("close_price") < lo) | (F.col("close_price") > hi)
    prev_is_adjacent = F.col("_prev_dt") == (F.col("datetime") - bar_interval(every))
    rules = {
        "partial_null": (nulls > 0) & (nulls < len(PRICE_COLS)),
        "range": F.coalesce(out_of_range, F.lit(False)),
        "negative_volume": F.coalesce(F.col("volume") < 0, F.lit(False)),
        "gap": F.col("_prev_dt").isNotNull() & ~prev_is_adjacent,
        "fill_mismatch": F.coalesce(
            (F.col("volume") == 0) & prev_is_adjacent & ~_null_safe_equal(PRICE_COLS, "_prev_"), F.lit(False)
        ),
    }
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    flagged = prev.select(RUN_COL, "datetime", *CONTRACT_KEYS, F.explode(names).alias("rule"))
    return flagged.where(F.col("rule").isNotNull())


def main_key_conflicts(stage: DataFrame, main: DataFrame) -> DataFrame:
    """Main keys produced by two or more runs, or by one and already stored, with the insert's winner.

    runs counts producing run dates; stored tells whether the main table holds the
    key; winner_run_date is the earliest producing run, or NULL when the stored
    row wins; differs is true when the candidate rows (stored one included) do
    not all carry the same five measures, NULL equal to NULL.
    """
    cand = front_month_series(stage).select(*MAIN_KEY, *MEASURE_COLS, RUN_COL, F.lit(False).alias("_stored"))
    stored = main.select(*MAIN_KEY, *MEASURE_COLS, F.lit(None).cast("date").alias(RUN_COL), F.lit(True).alias("_stored"))
    # Only stored keys that some run produces can conflict.
    stored = stored.join(cand.select(*MAIN_KEY).distinct(), list(MAIN_KEY), "left_semi")
    g = cand.unionByName(stored).groupBy(*MAIN_KEY).agg(
        F.count(RUN_COL).alias("runs"),
        F.max("_stored").alias("stored"),
        F.min(RUN_COL).alias("_first_run"),
        F.count_distinct(F.struct(*MEASURE_COLS)).alias("_versions"),
    )
    g = g.where((F.col("runs") >= 2) | ((F.col("runs") >= 1) & F.col("stored")))
    return g.select(
        *MAIN_KEY,
        F.col("runs").cast("bigint").alias("runs"),
        "stored",
        F.when(~F.col("stored"), F.col("_first_run")).alias("winner_run_date"),
        (F.col("_versions") > 1).alias("differs"),
    )



def _zero_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def load_report(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """What a load of these tick lines would do, per run, before it is run.

    lines and kept_ticks count the run's lines and the ticks clean_ticks keeps;
    bars counts gap-filled one-minute bars, front_month_rows the minutes and
    products of the continuous series. Of those, new_main_rows would be
    inserted, already_stored have a key in stored, and taken_by_earlier_run
    lose a new key to an earlier run.
    """
    p = parse_tick_lines(lines)
    per_run = p.groupBy(RUN_COL).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("missing_time") & ~F.col("missing_code")).alias("kept_ticks"),
    )
    ticks = clean_ticks(lines)
    # A contract's gap-filled bars are exactly the minutes of its span, so the
    # count needs no grid; the front month needs only monthly contracts' bars.
    bar_counts = contract_spans(ticks).groupBy(RUN_COL).agg(F.sum("minutes").alias("bars"))
    chosen = front_month_bars(ticks).select(RUN_COL, *MAIN_KEY)
    keys = stored.select(*MAIN_KEY).distinct().withColumn("_stored", F.lit(True))
    flagged = chosen.join(keys, list(MAIN_KEY), "left").withColumn("_stored", F.coalesce("_stored", F.lit(False)))
    first = Window.partitionBy(*MAIN_KEY)
    flagged = flagged.withColumn("_first_run", F.min(RUN_COL).over(first))
    wins = ~F.col("_stored") & (F.col(RUN_COL) == F.col("_first_run"))
    outcome = flagged.groupBy(RUN_COL).agg(
        F.count(F.lit(1)).alias("front_month_rows"),
        F.count_if(wins).alias("new_main_rows"),
        F.count_if(F.col("_stored")).alias("already_stored"),
        F.count_if(~F.col("_stored") & ~wins).alias("taken_by_earlier_run"),
    )
    out = per_run.join(bar_counts, RUN_COL, "left").join(outcome, RUN_COL, "left")
    z = _zero_if_null
    return out.select(
        RUN_COL,
        z("lines"),
        z("kept_ticks"),
        (F.col("lines") - F.col("kept_ticks")).cast("bigint").alias("dropped_lines"),
        z("bars"),
        z("front_month_rows"),
        z("new_main_rows"),
        z("already_stored"),
        z("taken_by_earlier_run"),
    )

# DuckDB statements of what the checks return, over views named like the tables.


_RAW_FIELDS_SQL = "txn_date, commodity_id, expired_date, txn_time, price, volume, near_price, far_price, call_auction"

REPEATED_TICKS_SQL = f"""
SELECT source_file, min(line_no) AS first_line_no, CAST(count(*) AS BIGINT) AS copies
FROM tick_rows GROUP BY source_file, {_RAW_FIELDS_SQL} HAVING count(*) >= 2
"""

FILE_QUALITY_SUMMARY_SQL = f"""
WITH p AS (
  SELECT *, (has_time AND coalesce(commodity_id, '') <> '' AND coalesce(expired_date, '') <> '') AS kept
  FROM ({PARSED_TICK_LINES_SQL})),
k AS (
  SELECT source_file, line_no, txn_dt, price, commodity_id, expired_date,
         max(txn_dt) OVER (PARTITION BY source_file ORDER BY line_no
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM p WHERE kept),
lines AS (SELECT source_file, count(*) AS lines FROM tick_rows GROUP BY source_file),
kept AS (
  SELECT source_file, count(*) AS kept, count(*) FILTER (WHERE price IS NULL) AS missing_price,
         count(*) FILTER (WHERE txn_dt < prior_max) AS out_of_order,
         count(DISTINCT (commodity_id, expired_date)) AS contracts
  FROM k GROUP BY source_file),
rep AS (
  SELECT source_file, sum(n - 1) AS repeated
  FROM (SELECT source_file, count(*) AS n FROM tick_rows GROUP BY source_file, {_RAW_FIELDS_SQL})
  GROUP BY source_file)
SELECT l.source_file, CAST(l.lines AS BIGINT) AS lines,
       CAST(coalesce(k.kept, 0) AS BIGINT) AS kept,
       CAST(l.lines - coalesce(k.kept, 0) AS BIGINT) AS dropped,
       CAST(coalesce(k.missing_price, 0) AS BIGINT) AS missing_price,
       CAST(coalesce(r.repeated, 0) AS BIGINT) AS repeated,
       CAST(coalesce(k.out_of_order, 0) AS BIGINT) AS out_of_order,
       CAST(coalesce(k.contracts, 0) AS BIGINT) AS contracts
FROM lines l LEFT JOIN kept k USING (source_file) LEFT JOIN rep r USING (source_file)
"""

LATE_TICKS_SQL = f"""
WITH t AS ({CLEAN_TICKS_SQL}),
last_per_run AS (
  SELECT run_date, commodity_id, expired_date, max(txn_dt) AS last_dt
  FROM t GROUP BY run_date, commodity_id, expired_date)
SELECT * FROM (
  SELECT t.source_file, t.line_no, t.run_date, t.commodity_id, t.expired_date, t.txn_dt,
         (SELECT max(l.last_dt) FROM last_per_run l
          WHERE l.commodity_id = t.commodity_id AND l.expired_date = t.expired_date
            AND l.run_date < t.run_date) AS prior_last_dt
  FROM t)
WHERE prior_last_dt IS NOT NULL AND txn_dt <= prior_last_dt
"""

CONTRACT_SPANS_SQL = f"""
SELECT run_date, commodity_id, expired_date,
       min(datetime) AS first_minute, max(datetime) AS last_minute,
       CAST(date_diff('minute', min(datetime), max(datetime)) + 1 AS BIGINT) AS minutes,
       CAST(count(*) AS BIGINT) AS traded_minutes,
       CAST(sum(ticks) AS BIGINT) AS ticks,
       CAST(sum(volume) AS BIGINT) AS volume
FROM ({BUCKET_MEASURES_SQL})
GROUP BY run_date, commodity_id, expired_date
"""

VOLUME_RECONCILIATION_SQL = f"""
WITH tv AS (SELECT run_date, commodity_id, expired_date, sum(volume) AS v
            FROM ({CLEAN_TICKS_SQL}) GROUP BY ALL),
bv AS (SELECT run_date, commodity_id, expired_date, sum(volume) AS v
       FROM ({OHLCV_BARS_SQL}) GROUP BY ALL)
SELECT coalesce(tv.run_date, bv.run_date) AS run_date,
       coalesce(tv.commodity_id, bv.commodity_id) AS commodity_id,
       coalesce(tv.expired_date, bv.expired_date) AS expired_date,
       CAST(coalesce(tv.v, 0) AS BIGINT) AS tick_volume,
       CAST(coalesce(bv.v, 0) AS BIGINT) AS bar_volume,
       coalesce(tv.v, 0) = coalesce(bv.v, 0) AS matches
FROM tv FULL OUTER JOIN bv
  ON tv.run_date = bv.run_date AND tv.commodity_id = bv.commodity_id AND tv.expired_date = bv.expired_date
"""

CHECK_BAR_INVARIANTS_SQL = """
WITH s AS (SELECT DISTINCT run_date, datetime, commodity_id, expired_date,
                  open_price, high_price, low_price, close_price, volume FROM bar_stage),
p AS (
  SELECT s.*, prev.datetime AS prev_dt,
         prev.open_price AS p_open, prev.high_price AS p_high,
         prev.low_price AS p_low, prev.close_price AS p_close,
         (SELECT count(*) FROM s e WHERE e.run_date = s.run_date AND e.commodity_id = s.commodity_id
            AND e.expired_date = s.expired_date AND e.datetime < s.datetime) AS earlier
  FROM s LEFT JOIN s prev
    ON prev.run_date = s.run_date AND prev.commodity_id = s.commodity_id
   AND prev.expired_date = s.expired_date AND prev.datetime = s.datetime - INTERVAL 1 MINUTE),
flags AS (
  SELECT run_date, datetime, commodity_id, expired_date, 'partial_null' AS rule FROM p
  WHERE (open_price IS NULL)::INT + (high_price IS NULL)::INT + (low_price IS NULL)::INT
        + (close_price IS NULL)::INT BETWEEN 1 AND 3
  UNION ALL
  SELECT run_date, datetime, commodity_id, expired_date, 'range' FROM p
  WHERE coalesce(low_price > high_price OR open_price < low_price OR open_price > high_price
                 OR close_price < low_price OR close_price > high_price, false)
  UNION ALL
  SELECT run_date, datetime, commodity_id, expired_date, 'negative_volume' FROM p WHERE volume < 0
  UNION ALL
  SELECT run_date, datetime, commodity_id, expired_date, 'gap' FROM p WHERE prev_dt IS NULL AND earlier > 0
  UNION ALL
  SELECT run_date, datetime, commodity_id, expired_date, 'fill_mismatch' FROM p
  WHERE volume = 0 AND prev_dt IS NOT NULL
    AND NOT (open_price IS NOT DISTINCT FROM p_open AND high_price IS NOT DISTINCT FROM p_high
             AND low_price IS NOT DISTINCT FROM p_low AND close_price IS NOT DISTINCT FROM p_close))
SELECT * FROM flags
"""

MAIN_KEY_CONFLICTS_SQL = f"""
WITH c AS ({FRONT_MONTH_SERIES_SQL}),
keys AS (SELECT datetime, commodity_id, count(*) AS runs, min(run_date) AS first_run
         FROM c GROUP BY datetime, commodity_id),
versions AS (
  SELECT datetime, commodity_id, count(DISTINCT (open_price, high_price, low_price, close_price, volume)) AS n
  FROM (SELECT datetime, commodity_id, open_price, high_price, low_price, close_price, volume FROM c
        UNION ALL
        SELECT m.datetime, m.commodity_id, m.open_price, m.high_price, m.low_price, m.close_price, m.volume
        FROM bar_main m WHERE EXISTS (SELECT 1 FROM keys k WHERE k.datetime = m.datetime
                                      AND k.commodity_id = m.commodity_id))
  GROUP BY datetime, commodity_id)
SELECT k.datetime, k.commodity_id, CAST(k.runs AS BIGINT) AS runs,
       EXISTS (SELECT 1 FROM bar_main m WHERE m.datetime = k.datetime AND m.commodity_id = k.commodity_id) AS stored,
       CASE WHEN EXISTS (SELECT 1 FROM bar_main m WHERE m.datetime = k.datetime
                         AND m.commodity_id = k.commodity_id) THEN NULL ELSE k.first_run END AS winner_run_date,
       v.n > 1 AS differs
FROM keys k JOIN versions v USING (datetime, commodity_id)
WHERE k.runs >= 2
   OR EXISTS (SELECT 1 FROM bar_main m WHERE m.datetime = k.datetime AND m.commodity_id = k.commodity_id)
"""

LOAD_REPORT_SQL = f"""
WITH p AS ({PARSED_TICK_LINES_SQL}),
per_run AS (
  SELECT run_date, count(*) AS lines,
         count(*) FILTER (WHERE has_time AND coalesce(commodity_id, '') <> '' AND coalesce(expired_date, '') <> '')
           AS kept_ticks
  FROM p GROUP BY run_date),
bars AS ({OHLCV_BARS_SQL}),
bar_counts AS (SELECT run_date, count(*) AS bars FROM bars GROUP BY run_date),
chosen AS (
  SELECT run_date, datetime, commodity_id FROM bars WHERE length(expired_date) = 6
  GROUP BY run_date, datetime, commodity_id),
flagged AS (
  SELECT c.*, EXISTS (SELECT 1 FROM bar_main m WHERE m.datetime = c.datetime AND m.commodity_id = c.commodity_id)
           AS is_stored,
         min(run_date) OVER (PARTITION BY datetime, commodity_id) AS first_run
  FROM chosen c),
outcome AS (
  SELECT run_date, count(*) AS front_month_rows,
         count(*) FILTER (WHERE NOT is_stored AND run_date = first_run) AS new_main_rows,
         count(*) FILTER (WHERE is_stored) AS already_stored,
         count(*) FILTER (WHERE NOT is_stored AND run_date <> first_run) AS taken_by_earlier_run
  FROM flagged GROUP BY run_date)
SELECT r.run_date, CAST(r.lines AS BIGINT) AS lines, CAST(r.kept_ticks AS BIGINT) AS kept_ticks,
       CAST(r.lines - r.kept_ticks AS BIGINT) AS dropped_lines,
       CAST(coalesce(b.bars, 0) AS BIGINT) AS bars,
       CAST(coalesce(o.front_month_rows, 0) AS BIGINT) AS front_month_rows,
       CAST(coalesce(o.new_main_rows, 0) AS BIGINT) AS new_main_rows,
       CAST(coalesce(o.already_stored, 0) AS BIGINT) AS already_stored,
       CAST(coalesce(o.taken_by_earlier_run, 0) AS BIGINT) AS taken_by_earlier_run
FROM per_run r LEFT JOIN bar_counts b USING (run_date) LEFT JOIN outcome o USING (run_date)
"""
