"""Runs of the daily job: their dates, archive names and what is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.config import RUN_COL
from tickloom.functions.names import archive_name, member_name, output_name
from tickloom.functions.time import to_local_time
from tickloom.sources.archives import archive_file_name


def local_run_times(runs: DataFrame, tz: str = "UTC") -> DataFrame:
    """run_id and local_ts: each run's logical instant as wall-clock time in zone tz."""
    return runs.select("run_id", to_local_time("logical_ts", tz).alias("local_ts"))


def run_manifest(runs: DataFrame, tz: str = "UTC") -> DataFrame:
    """One row per run date (local date of logical_ts in tz): archive, member and bar-file names, runs.

    Fails the job if any logical_ts is NULL, before anything else is done.
    Dates are listed whether or not an archive exists.
    """
    checked = runs.where(
        F.when(F.col("logical_ts").isNull(), F.raise_error(F.lit("a run has no logical time"))).otherwise(F.lit(True))
    )
    dated = checked.select(F.to_date(to_local_time("logical_ts", tz)).alias(RUN_COL))
    per_date = dated.groupBy(RUN_COL).agg(F.count(F.lit(1)).cast("bigint").alias("runs"))
    d = F.col(RUN_COL)
    return per_date.select(
        RUN_COL,
        archive_name(d).alias("archive_name"),
        member_name(d).alias("member_name"),
        output_name(d).alias("output_name"),
        "runs",
    )


def match_archives(manifest: DataFrame, archives: DataFrame) -> DataFrame:
    """Manifest rows joined with the landed archive whose path ends in their archive name.

    Two landed archives of one run date fail the job, as both would add to its volumes.
    """
    named = archives.withColumn("archive_name", archive_file_name("path"))
    landed = named.groupBy("archive_name").agg(F.count(F.lit(1)).alias("_landed"))
    # The message names the manifest's date, so only dates that are to be loaded are judged.
    twice = F.concat(F.lit("more than one archive landed for run date "), F.col(RUN_COL).cast("string"))
    once = manifest.join(landed, "archive_name").where(
        F.when(F.col("_landed") > 1, F.raise_error(twice)).otherwise(F.lit(True))
    )
    return once.drop("_landed").join(named, "archive_name", "inner")


def missing_archives(runs: DataFrame, archives: DataFrame, tz: str = "UTC") -> DataFrame:
    """Run dates that are scheduled or triggered but have no archive landed: run_date, archive_name, runs."""
    manifest = run_manifest(runs, tz)
    landed = archives.select(archive_file_name("path").alias("archive_name"))
    return manifest.join(landed, "archive_name", "left_anti").select(RUN_COL, "archive_name", "runs")


# DuckDB statements of what the run operators return (zone UTC), over views named
# job_runs and tick_archives.

LOCAL_RUN_TIMES_SQL = "SELECT run_id, timezone('UTC', logical_ts) AS local_ts FROM job_runs"

RUN_MANIFEST_SQL = """
SELECT run_date,
       'Daily_' || strftime(run_date, '%Y_%m_%d') || '.zip' AS archive_name,
       'Daily_' || strftime(run_date, '%Y_%m_%d') || '.csv' AS member_name,
       'futures_1min_' || strftime(run_date, '%Y_%m_%d') || '.csv' AS output_name,
       CAST(count(*) AS BIGINT) AS runs
FROM (SELECT CAST(timezone('UTC', logical_ts) AS DATE) AS run_date FROM job_runs)
GROUP BY run_date
"""

MISSING_ARCHIVES_SQL = f"""
SELECT run_date, archive_name, runs FROM ({RUN_MANIFEST_SQL}) m
WHERE NOT EXISTS (SELECT 1 FROM tick_archives a WHERE ends_with(a.path, m.archive_name))
"""
