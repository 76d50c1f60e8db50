"""Bar files: one UTF-8 CSV per run, futures_1min_yyyy_MM_dd.csv, time first.

All runs are written by one distributed job (one task per run, so each run's
rows land in a single file) into a staging folder next to the target; each file
is then renamed over the run's earlier file, which replaces it in one step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.config import MEASURE_COLS, RUN_COL
from tickloom.functions.names import run_date_from_name
from tickloom.schemas import BAR_FILE
from tickloom.sources import fs

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
FILE_PREFIX = "futures_1min_"
HEADER: tuple[str, ...] = ("txn_dt", "commodity_id", "expired_date", *MEASURE_COLS)


def write_bars_csv(bars: DataFrame, folder: str) -> list[str]:
    """Write each run's bars (stage columns) as folder/futures_1min_yyyy_MM_dd.csv.

    Header ``txn_dt,commodity_id,expired_date,open_price,...,volume``; time as
    yyyy-MM-dd HH:mm:ss; NULL as an empty field. A rerun replaces a run's file.
    Returns the paths written.
    """
    spark = bars.sparkSession
    staging = fs.fresh_child(folder, "_staging")
    out = bars.select(F.col("datetime").alias("txn_dt"), *HEADER[1:], RUN_COL)
    (
        out.repartition(RUN_COL)
        .write.partitionBy(RUN_COL)
        .option("header", True)
        .option("timestampNTZFormat", TIME_FORMAT)
        .option("encoding", "UTF-8")
        .csv(staging)
    )
    written = []
    try:
        for run_dir in fs.list_dirs(spark, staging):
            day = run_dir.rsplit("=", 1)[-1].replace("-", "_")
            parts = fs.list_files(spark, run_dir, ".csv")
            if len(parts) != 1:
                raise RuntimeError(f"expected one bar file for run {day}, found {len(parts)}")
            target = f"{folder.rstrip('/')}/{FILE_PREFIX}{day}.csv"
            fs.replace_file(spark, parts[0], target)
            written.append(target)
    finally:
        fs.remove_own(spark, staging)
    return written


def read_bars_csv(spark: SparkSession, paths: str | Sequence[str], with_file_name: bool = False) -> DataFrame:
    """Read bar files into stage columns by position, skipping each file's header.

    run_date comes from the file name. A line that does not parse into the stage
    types fails the job.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = (
        spark.read.schema(BAR_FILE)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", TIME_FORMAT)
        .option("pathGlobFilter", f"{FILE_PREFIX}*.csv")
        .csv(paths)
    )
    run_date = run_date_from_name(F.col("_metadata.file_name"), prefix=FILE_PREFIX, suffix=r"\.csv")
    extra = [F.col("_metadata.file_name").alias("file_name")] if with_file_name else []
    return df.select(run_date.alias(RUN_COL), *[f.name for f in BAR_FILE.fields], *extra)


def bar_file_summary(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Per written file: run_date, file_name, data_lines and the sum of its volume fields."""
    df = read_bars_csv(spark, paths, with_file_name=True)
    return df.groupBy(RUN_COL, "file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("data_lines"), F.sum("volume").cast("bigint").alias("volume")
    )


# DuckDB statement of the per-file summary of bar files written from bar_stage.
BAR_FILE_SUMMARY_SQL = """
SELECT run_date, 'futures_1min_' || strftime(run_date, '%Y_%m_%d') || '.csv' AS file_name,
       CAST(count(*) AS BIGINT) AS data_lines, CAST(sum(volume) AS BIGINT) AS volume
FROM bar_stage GROUP BY run_date
"""
