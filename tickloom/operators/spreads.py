"""Calendar spreads against the contracts they are made of.

A contract can hold a large share of all ticks over a long time, so its last
price is found hour by hour; only each hour's last price is laid out by contract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.config import RUN_COL
from tickloom.operators.bars import _order_key
from tickloom.functions.time import bar_start
from tickloom.operators.ordering import time_then_run
from tickloom.operators.ticks import CLEAN_TICKS_SQL

_TICK = ("source_file", "line_no", "commodity_id", "expired_date", "txn_dt", "price")


def spread_leg_check(ticks: DataFrame, decimals: int = 6) -> DataFrame:
    """Each priced calendar-spread trade with the last prices of its two legs before it.

    ticks come from clean_ticks. A spread's expiry is two codes joined by one slash, the
    near one first; its legs are the same product's contracts with these codes. Ticks of
    all files stand in one order: trade time, run date, line. near_last and far_last are
    the legs' last known prices before the trade in that order, however old, near_dt and
    far_dt their times, NULL if there are none. deviation is the spread's price minus
    (far_last - near_last). Repeated lines give a row each.
    """
    priced = ticks.where(F.col("price").isNotNull())
    ordered = priced.withColumn("hour", bar_start("txn_dt", "1 hour"))
    order = ["txn_dt", RUN_COL, "line_no"]
    place = ["commodity_id", "code", "hour"]
    legs = ordered.where(~F.contains("expired_date", F.lit("/"))).select(
        "commodity_id", F.col("expired_date").alias("code"), "hour", *order, "price"
    )
    codes = F.split("expired_date", "/")
    sides = F.posexplode(F.array(codes[0], codes[1])).alias("side", "code")
    spreads = ordered.where(F.col("expired_date").rlike(r"^[^/]+/[^/]+\z"))
    asked = spreads.select("commodity_id", "hour", *order, F.struct(*_TICK).alias("tick"), sides)
    both = legs.unionByName(asked, allowMissingColumns=True)

    # The last price inside the hour, else the last of an earlier hour.
    last = F.when(F.col("price").isNotNull(), F.struct("price", "txn_dt"))
    so_far = Window.partitionBy(*place).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = both.withColumn("within", F.last(last, ignorenulls=True).over(so_far)).where(F.col("tick").isNotNull())
    # An hour's last price: that of each run first, then the last of these.
    priced_dt = F.when(F.col("price").isNotNull(), F.col("txn_dt"))
    of_runs = both.groupBy(*place, RUN_COL).agg(
        F.max_by("price", _order_key(False)).alias("price"), F.max(priced_dt).alias("txn_dt")
    )
    hours = of_runs.groupBy(*place).agg(
        F.max_by("price", time_then_run("txn_dt")).alias("price"), F.max("txn_dt").alias("txn_dt")
    )
    earlier = Window.partitionBy("commodity_id", "code").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(*place, F.last(last, ignorenulls=True).over(earlier).alias("carried"))
    found = within.join(carried, place).select("tick", "side", F.coalesce("within", "carried").alias("leg"))

    # Both legs of a trade on one row again; repeated lines have the same legs.
    near, far = F.col("side") == 0, F.col("side") == 1
    trades = found.groupBy(*[F.col(f"tick.{c}").alias(c) for c in _TICK]).agg(
        F.max(F.when(near, F.col("leg.price"))).alias("near_last"),
        F.max(F.when(near, F.col("leg.txn_dt"))).alias("near_dt"),
        F.max(F.when(far, F.col("leg.price"))).alias("far_last"),
        F.max(F.when(far, F.col("leg.txn_dt"))).alias("far_dt"),
        F.count(F.when(near, True)).cast("int").alias("times"),
    )
    trades = trades.withColumn("_", F.explode(F.array_repeat(F.lit(0), F.col("times")))).drop("_", "times")
    return trades.withColumn("deviation", F.round(F.col("price") - (F.col("far_last") - F.col("near_last")), decimals))


SPREAD_LEG_CHECK_SQL = f"""
WITH t AS MATERIALIZED (
  SELECT *, row_number() OVER (ORDER BY txn_dt, run_date, line_no) AS place FROM ({CLEAN_TICKS_SQL}) WHERE price IS NOT NULL),
s AS (SELECT *, split_part(expired_date, '/', 1) AS near_code, split_part(expired_date, '/', 2) AS far_code
      FROM t WHERE regexp_full_match(expired_date, '[^/]+/[^/]+'))
SELECT s.source_file, s.line_no, s.commodity_id, s.expired_date, s.txn_dt, s.price,
       n.price AS near_last, n.txn_dt AS near_dt, f.price AS far_last, f.txn_dt AS far_dt,
       round(s.price - (f.price - n.price), 6) AS deviation
FROM s
ASOF LEFT JOIN t n ON n.commodity_id = s.commodity_id AND n.expired_date = s.near_code AND s.place > n.place
ASOF LEFT JOIN t f ON f.commodity_id = s.commodity_id AND f.expired_date = s.far_code AND s.place > f.place
"""
