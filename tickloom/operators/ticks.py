"""Raw tick lines to typed ticks.

A tick line carries the nine text fields of a daily file plus its position:
``source_file`` (``Daily_yyyy_MM_dd.csv``, whose date is the run date) and
``line_no`` (file order). Everything here but ``order_ticks`` is a projection or
filter on the JVM, so it fuses into the scan's whole-stage code and never
shuffles.

Validity checks that must fail the job are placed in a filter condition rather
than a projected column: a filter is evaluated for every row that reaches it,
while an unused projected column would be pruned away with its check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.config import RUN_COL
from tickloom.functions.names import member_name, run_date_from_name
from tickloom.functions.text import MISSING_TOKENS, WHITE_SPACE, is_present, present_or_null, strip_white_space
from tickloom.functions.time import DEFAULT_DATE_FORMAT, DEFAULT_TIME_FORMAT, parse_event_time
from tickloom.operators.ordering import numbered_within

# Problems a line can have, in the order in which the first one is reported.
# The first three make a load fail; the last two only drop the line.
FATAL_REASONS: tuple[str, ...] = ("bad_volume", "bad_price", "bad_time")
DROP_REASONS: tuple[str, ...] = ("missing_time", "missing_code")


def _run_date(lines: DataFrame) -> Column:
    if RUN_COL in lines.columns:
        return F.col(RUN_COL)
    return run_date_from_name("source_file")


def _price() -> Column:
    # Only digits, signs, points and blanks: a cast alone also takes "5F", "inf" or "0x1p3".
    return F.when(F.col("price").rlike(r"^[0-9+\-. ]+\z"), F.col("price")).try_cast("double")


def _volume() -> Column:
    # Spark's strict cast takes an optional sign and digits, with surrounding
    # blanks, and rejects decimals such as 1.0.
    return F.when(F.col("volume").rlike(r"^[0-9+\- ]+\z"), F.col("volume")).try_cast("bigint")


def parse_tick_lines(
    lines: DataFrame,
    carry: Sequence[str] = (),
    date_format: str = DEFAULT_DATE_FORMAT,
    time_format: str = DEFAULT_TIME_FORMAT,
) -> DataFrame:
    """Typed values and problem flags for every tick line, one row per line.

    Gives ``source_file``, ``line_no``, ``run_date``, ``txn_dt``, trimmed
    ``commodity_id``/``expired_date``, numeric ``price``/``volume``, the boolean
    flags ``bad_volume``, ``bad_price``, ``bad_time``, ``missing_time`` and
    ``missing_code``, and the columns named in carry, unchanged. Dates and
    times are read in date_format and time_format (default yyyyMMdd, HHmmss).
    """
    has_time = is_present("txn_date") & is_present("txn_time")
    values = {
        "source_file": F.col("source_file"),
        "line_no": F.col("line_no"),
        RUN_COL: _run_date(lines),
        "txn_dt": parse_event_time("txn_date", "txn_time", date_format, time_format),
        "commodity_id": strip_white_space(present_or_null("commodity_id")),
        "expired_date": strip_white_space(present_or_null("expired_date")),
        "price": _price(),
        "volume": _volume(),
        "_has_time": has_time,
        "_has_price": is_present("price"),
    }
    # Each line becomes one struct, so every field is read once. A filter on plain projected
    # columns would be pushed below them and read the fields again, in a method too large to be compiled.
    line = F.struct(*[v.alias(name) for name, v in values.items()])
    read = lines.select(F.inline(F.array(line)), *carry)
    missing_code = F.coalesce("commodity_id", F.lit("")).eqNullSafe("") | F.coalesce("expired_date", F.lit("")).eqNullSafe("")
    return read.select(
        *[name for name in values if not name.startswith("_")],
        F.col("volume").isNull().alias("bad_volume"),
        (F.col("_has_price") & F.col("price").isNull()).alias("bad_price"),
        (F.col("_has_time") & F.col("txn_dt").isNull()).alias("bad_time"),
        (~F.col("_has_time")).alias("missing_time"),
        missing_code.alias("missing_code"),
        *carry,
    )


def first_reason(reasons: Sequence[str] = (*FATAL_REASONS, *DROP_REASONS)) -> Column:
    """Name of the first flag that is set, in the given order; NULL if none."""
    expr = F.lit(None).cast("string")
    for r in reversed(reasons):
        expr = F.when(F.col(r), F.lit(r)).otherwise(expr)
    return expr


def _fail_where(df: DataFrame, bad: Column, what: str, keep: Column | None = None) -> DataFrame:
    """Rows for which keep holds; the job fails if any row reaching the filter is bad."""
    message = F.concat(
        F.lit(f"{what} in "),
        F.coalesce(F.col("source_file"), F.lit("?")),
        F.lit(" line "),
        F.coalesce(F.col("line_no").cast("string"), F.lit("?")),
    )
    keep = F.lit(True) if keep is None else keep
    return df.where(F.when(bad, F.raise_error(message)).otherwise(keep))


def clean_ticks(
    lines: DataFrame, date_format: str = DEFAULT_DATE_FORMAT, time_format: str = DEFAULT_TIME_FORMAT
) -> DataFrame:
    """Typed ticks: trimmed codes, one timestamp, numeric price and volume, file order kept.

    Lines with a missing code, date or time are dropped. The job fails if any line,
    kept or dropped, has an unreadable date, time, price or volume, a missing
    volume, or a file name without a run date. Dates and times are read in
    date_format and time_format (default yyyyMMdd and HHmmss).
    """
    p = parse_tick_lines(lines, date_format=date_format, time_format=time_format)
    fatal = F.col("bad_volume") | F.col("bad_price") | F.col("bad_time") | F.col(RUN_COL).isNull()
    keep = ~F.col("missing_time") & ~F.col("missing_code")
    checked = _fail_where(p, fatal, "malformed tick line", keep)
    return checked.select(
        "source_file", "line_no", RUN_COL, "txn_dt", "commodity_id", "expired_date", "price", "volume"
    )


def validate_ticks(lines: DataFrame) -> DataFrame:
    """Every line the bar job would fail on or drop, with the first reason that applies.

    Reasons, in order: bad_volume, bad_price, bad_time (these fail a load),
    missing_time, missing_code (these drop the line). A missing price alone is fine.
    """
    p = parse_tick_lines(lines).withColumn("reason", first_reason())
    return p.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason")


def event_time(lines: DataFrame) -> DataFrame:
    """source_file, line_no and the wall-clock txn_dt of each line (NULL if date or time missing).

    Fails the job if a present date and time do not read as yyyyMMdd HHmmss.
    """
    txn_dt = parse_event_time("txn_date", "txn_time")
    has_time = is_present("txn_date") & is_present("txn_time")
    df = lines.select("source_file", "line_no", txn_dt.alias("txn_dt"), has_time.alias("_has_time"))
    return _fail_where(df, F.col("_has_time") & F.col("txn_dt").isNull(), "unreadable trade time").drop(
        "_has_time"
    )


def trim_keys(lines: DataFrame) -> DataFrame:
    """source_file, line_no and the product and expiry codes without surrounding white space."""
    return lines.select(
        "source_file",
        "line_no",
        strip_white_space("commodity_id").alias("commodity_id"),
        strip_white_space("expired_date").alias("expired_date"),
    )


def cast_measures(lines: DataFrame) -> DataFrame:
    """source_file, line_no, price as DOUBLE (NULL if missing) and volume as BIGINT.

    Strict: fails the job on a present price that is not a number or a volume that
    is missing or not an integer.
    """
    p = lines.select("source_file", "line_no", _price().alias("price"), _volume().alias("volume"), is_present("price").alias("_priced"))
    bad = F.col("volume").isNull() | (F.col("_priced") & F.col("price").isNull())
    checked = _fail_where(p, bad, "bad price or volume")
    return checked.select("source_file", "line_no", "price", "volume")


def drop_unkeyed(lines: DataFrame) -> DataFrame:
    """source_file and line_no of the lines that can reach a bar: codes, date and time present."""
    cid = strip_white_space(present_or_null("commodity_id"))
    exp = strip_white_space(present_or_null("expired_date"))
    keyed = (
        F.coalesce(cid != F.lit(""), F.lit(False))
        & F.coalesce(exp != F.lit(""), F.lit(False))
        & is_present("txn_date")
        & is_present("txn_time")
    )
    return lines.where(keyed).select("source_file", "line_no")


def lines_to_tick_rows(csv_rows: DataFrame) -> DataFrame:
    """Give rows read from a daily CSV (run_date, seq, nine fields) the tick-line layout.

    ``seq`` becomes ``line_no`` and ``source_file`` is the member name of the run.
    """
    return csv_rows.select(
        member_name(F.col(RUN_COL)).alias("source_file"),
        F.col("seq").alias("line_no"),
        RUN_COL,
        *[c for c in csv_rows.columns if c not in (RUN_COL, "seq")],
    )


def order_ticks(ticks: DataFrame) -> DataFrame:
    """Number each run's and contract's ticks from 1 by trade time, then file order.

    Identical ticks on different lines get different numbers in line order. The
    numbering is blocked by trade second (see ``ordering.numbered_within``), so
    even a contract with a large share of all ticks is ranked in parallel.
    """
    numbered = numbered_within(
        ticks.select("source_file", "line_no", RUN_COL, "commodity_id", "expired_date", "txn_dt"),
        group_cols=[RUN_COL, "commodity_id", "expired_date"],
        block_col="txn_dt",
        tie_cols=["line_no", "source_file"],
        out_col="tick_no",
    )
    return numbered.select("source_file", "line_no", RUN_COL, "commodity_id", "expired_date", "txn_dt", "tick_no")


# DuckDB statements of what the tick operators return, over a view named tick_rows.
# They restate the results a second way for tests; malformed-line failures are not modelled.

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
WHITE_SPACE_SQL = "(" + " || ".join(f"chr({ord(c)})" for c in WHITE_SPACE) + ")"


def _present_sql(c: str) -> str:
    return f"(CASE WHEN {c} = '' OR {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END)"


PARSED_TICK_LINES_SQL = f"""
SELECT source_file, line_no,
       CAST(try_strptime(regexp_extract(source_file, 'Daily_([0-9_]+)[.]csv$', 1), '%Y_%m_%d') AS DATE) AS run_date,
       CASE WHEN regexp_full_match(d, '[0-9]+') AND length(d) = 8
             AND regexp_full_match(t, '[0-9]+') AND length(t) = 6
            THEN try_strptime(d || ' ' || t, '%Y%m%d %H%M%S') END AS txn_dt,
       (d IS NOT NULL AND t IS NOT NULL) AS has_time,
       trim(c, {WHITE_SPACE_SQL}) AS commodity_id,
       trim(e, {WHITE_SPACE_SQL}) AS expired_date,
       CASE WHEN isnan(TRY_CAST(p AS DOUBLE)) THEN NULL ELSE TRY_CAST(p AS DOUBLE) END AS price,
       (p IS NOT NULL AND TRY_CAST(p AS DOUBLE) IS NULL) AS bad_price,
       CASE WHEN regexp_full_match(v, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim(v) AS BIGINT) END AS volume
FROM (SELECT source_file, line_no,
             {_present_sql('txn_date')} AS d, {_present_sql('txn_time')} AS t,
             {_present_sql('commodity_id')} AS c, {_present_sql('expired_date')} AS e,
             {_present_sql('price')} AS p, {_present_sql('volume')} AS v
      FROM tick_rows)
"""

CLEAN_TICKS_SQL = f"""
SELECT source_file, line_no, run_date, txn_dt, commodity_id, expired_date, price, volume
FROM ({PARSED_TICK_LINES_SQL})
WHERE has_time AND coalesce(commodity_id, '') <> '' AND coalesce(expired_date, '') <> ''
"""

VALIDATE_TICKS_SQL = f"""
SELECT source_file, line_no, reason FROM (
  SELECT source_file, line_no,
         CASE WHEN volume IS NULL THEN 'bad_volume'
              WHEN bad_price THEN 'bad_price'
              WHEN has_time AND txn_dt IS NULL THEN 'bad_time'
              WHEN NOT has_time THEN 'missing_time'
              WHEN coalesce(commodity_id, '') = '' OR coalesce(expired_date, '') = '' THEN 'missing_code'
         END AS reason
  FROM ({PARSED_TICK_LINES_SQL}))
WHERE reason IS NOT NULL
"""

EVENT_TIME_SQL = f"SELECT source_file, line_no, txn_dt FROM ({PARSED_TICK_LINES_SQL})"

TRIM_KEYS_SQL = f"""
SELECT source_file, line_no,
       trim(commodity_id, {WHITE_SPACE_SQL}) AS commodity_id,
       trim(expired_date, {WHITE_SPACE_SQL}) AS expired_date
FROM tick_rows
"""

CAST_MEASURES_SQL = f"SELECT source_file, line_no, price, volume FROM ({PARSED_TICK_LINES_SQL})"

DROP_UNKEYED_SQL = f"""
SELECT source_file, line_no FROM ({PARSED_TICK_LINES_SQL})
WHERE has_time AND coalesce(commodity_id, '') <> '' AND coalesce(expired_date, '') <> ''
"""

ORDER_TICKS_SQL = f"""
SELECT source_file, line_no, run_date, commodity_id, expired_date, txn_dt,
       row_number() OVER (PARTITION BY run_date, commodity_id, expired_date
                          ORDER BY txn_dt, line_no, source_file) AS tick_no
FROM ({CLEAN_TICKS_SQL})
"""
