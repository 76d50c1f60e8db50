"""tickloom: futures tick data to one-minute bars and a continuous front-month series, on Spark.

The package turns daily archives of exchange trade ticks into gap-filled
open/high/low/close/volume bars per contract, picks the nearest monthly
contract per product and minute, and loads the result into an append-only
table so that reruns never duplicate or change stored rows.

Every step is a function from DataFrame to DataFrame (or a writer of one), so
one call handles a single day or years of history in one Spark job:

* ``tickloom.functions``  column expressions (missing markers, trimming, times, file names)
* ``tickloom.operators``  tick cleaning, bar building, front-month choice, data checks
* ``tickloom.sources``    archives, CSV files, stage and main tables, JDBC
* ``tickloom.plans``      the daily job and multi-day backfills built from the above
* ``tickloom.streaming``  the same load driven by archives landing in a folder
* ``tickloom.jobs``       ready-made jobs over a folder of Parquet tables
"""

from tickloom.config import BAR_KEYS, MAIN_KEY, RUN_COL

__all__ = ["BAR_KEYS", "MAIN_KEY", "RUN_COL"]
