"""Correct the stored main table from re-issued daily files.

Loads never change a stored row, so a file that the exchange corrects later has no
effect on them. A restatement builds the rows that its files give, as a range load
into an empty table would, and lets these count from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.config import MAIN_KEY
from tickloom.operators.bars import OHLCV_BARS_SQL, ohlcv_bars
from tickloom.operators.contracts import front_month_of_bars_sql, front_month_series, monthly_only
from tickloom.operators.ticks import clean_ticks
from tickloom.sources.tables import MainTable, replace_stage, restate_rows


def restate_main(lines: DataFrame, main: MainTable, stage_path: str, changes_path: str) -> DataFrame:
    """Restate main from corrected tick lines; return it afterwards with each key's change.

    change is added, replaced or same for the keys that the lines give a row, and kept
    for the others; no row is deleted. The bars are staged first, so a malformed tick
    fails the job while the table is as it was. changes_path is a new folder.
    """
    ticks = monthly_only(clean_ticks(lines))
    stage = replace_stage(ohlcv_bars(ticks), stage_path)
    changes = restate_rows(front_month_series(stage), main, changes_path)
    now = main.read(lines.sparkSession).join(changes, list(MAIN_KEY), "left")
    return now.withColumn("change", F.coalesce("change", F.lit("kept")))


# DuckDB statement of the main table after restating bar_main from every file of tick_rows.
RESTATE_MAIN_SQL = f"""
WITH f AS ({front_month_of_bars_sql(OHLCV_BARS_SQL)}),
r AS (SELECT * FROM f
      WHERE run_date = (SELECT min(g.run_date) FROM f g WHERE g.datetime = f.datetime AND g.commodity_id = f.commodity_id))
SELECT coalesce(r.datetime, m.datetime) AS datetime, coalesce(r.commodity_id, m.commodity_id) AS commodity_id,
       CASE WHEN r.datetime IS NULL THEN m.open_price ELSE r.open_price END AS open_price,
       CASE WHEN r.datetime IS NULL THEN m.high_price ELSE r.high_price END AS high_price,
       CASE WHEN r.datetime IS NULL THEN m.low_price ELSE r.low_price END AS low_price,
       CASE WHEN r.datetime IS NULL THEN m.close_price ELSE r.close_price END AS close_price,
       CASE WHEN r.datetime IS NULL THEN m.volume ELSE r.volume END AS volume,
       CASE WHEN r.datetime IS NULL THEN 'kept' WHEN m.datetime IS NULL THEN 'added'
            WHEN r.open_price IS NOT DISTINCT FROM m.open_price AND r.high_price IS NOT DISTINCT FROM m.high_price
             AND r.low_price IS NOT DISTINCT FROM m.low_price AND r.close_price IS NOT DISTINCT FROM m.close_price
             AND r.volume IS NOT DISTINCT FROM m.volume THEN 'same'
            ELSE 'replaced' END AS change
FROM r FULL OUTER JOIN bar_main m ON r.datetime = m.datetime AND r.commodity_id = m.commodity_id
"""
