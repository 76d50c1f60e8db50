"""Archives landing in a folder, loaded as a stream into the main table.

The folder is read with Structured Streaming's binary-file source, whose
checkpoint records which files were processed, so each archive is taken once
across stops and restarts. Every micro-batch runs the daily job on its archives
(unzip, clean, bars, front month) and inserts the new keys; the insert skips
keys already stored, so a batch replayed after a failure adds nothing. Within a
batch the earliest-landed archive wins a shared key, as it would across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.config import RUN_COL
from tickloom.functions.names import run_date_from_name
from tickloom.operators.bars import ohlcv_bars
from tickloom.operators.contracts import front_month_series
from tickloom.plans.daily import archive_ticks
from tickloom.sources.tables import MainTable, insert_if_absent, replace_stage

# The fixed schema of Spark's binary-file source.
_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def load_archive_batch(archives: DataFrame, main: MainTable, stage_path: str) -> None:
    """Load one batch of landed archives (path, modification_time, content) into main."""
    landed = archives.select(
        run_date_from_name("path", suffix=r"\.zip").alias(RUN_COL), "modification_time"
    ).groupBy(RUN_COL).agg(F.min("modification_time").alias("landed_at"))
    stage = replace_stage(ohlcv_bars(archive_ticks(archives.select("path", "content"))), stage_path)
    rows = front_month_series(stage).join(landed, RUN_COL)
    insert_if_absent(rows, main, order=("landed_at", RUN_COL))


def archive_stream_load(
    spark: SparkSession,
    landing_dir: str,
    main: MainTable,
    checkpoint_dir: str,
    stage_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every archive landed so far (and not processed before), then return the main table.

    Files are taken in modification-time order. Call again later, or after a
    stop, with the same checkpoint_dir to pick up newly landed archives only.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE).option("pathGlobFilter", "Daily_*.zip")
    # By default a file a week older than the newest one is passed over for good.
    reader = reader.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(landing_dir)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        # The binary-file source names the landing time modificationTime.
        load_archive_batch(batch.withColumnRenamed("modificationTime", "modification_time"), main, stage_path)

    query = (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return main.read(spark)
