"""The stage table, the main table and the load ledger.

Loads only ever add to the main table: rows whose key (minute, product) is already
stored are skipped, never updated, so loading the same runs again changes
nothing. Spark has no enforced keys, so the rule is an anti-join against the
stored keys followed by an append; one writer at a time is assumed. Only a
restatement, which is asked for by name, puts other rows in place of stored ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.config import MAIN_KEY, MEASURE_COLS, RUN_COL
from tickloom.operators.contracts import FRONT_MONTH_SERIES_SQL, first_per_key
from tickloom.schemas import MAIN, STAGE
from tickloom.sources import fs

MAIN_COLUMNS: tuple[str, ...] = (*MAIN_KEY, *MEASURE_COLS)
STAGE_COLUMNS: tuple[str, ...] = tuple(f.name for f in STAGE.fields)
_PART = "trade_date"


# The stage has two places for its rows, and a small file that names the one in use.
_STAGE_PLACES = ("a", "b")
_IN_USE = "_in_use"


def current_stage(spark: SparkSession, path: str) -> str:
    """The folder that holds the rows of the stage table at path."""
    return f"{path.rstrip('/')}/{fs.read_text(spark, f'{path}/{_IN_USE}') or _STAGE_PLACES[0]}"


def replace_stage(bars: DataFrame, path: str) -> DataFrame:
    """Empty the stage table at path and refill it with bars; return the table read back.

    The new rows go to the place not in use, over what the load before the last left
    there. Only when all are written does the table switch to them, in one step. So a
    load that fails anywhere, on a malformed row or while writing, leaves the old
    stage readable, and no reader sees a mix. The table is partitioned by run date, so
    each later step can prune to its runs, and rows are gathered by run date first, so
    the number of files follows the runs and their size.
    """
    spark = bars.sparkSession
    first, second = _STAGE_PLACES
    target = second if current_stage(spark, path).endswith(f"/{first}") else first
    (
        bars.select(*STAGE_COLUMNS)
        .hint("rebalance", RUN_COL)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(RUN_COL)
        .parquet(f"{path.rstrip('/')}/{target}")
    )
    fs.write_text(spark, f"{path.rstrip('/')}/{_IN_USE}", target)
    return read_stage(spark, path)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """The stage table at path, in stage column order (run_date first)."""
    return spark.read.schema(STAGE).parquet(current_stage(spark, path)).select(*STAGE_COLUMNS)


def new_rows_only(
    rows: DataFrame,
    stored: DataFrame,
    key: Sequence[str] = MAIN_KEY,
    order: Sequence[str] = (RUN_COL,),
) -> DataFrame:
    """Rows whose key is not stored yet, one per key: the first by order (earliest run).

    Stored values are not compared. The per-key choice is a top-1 window over the
    few runs that share a minute and product.
    """
    return first_per_key(rows, key, order).join(stored.select(*key), list(key), "left_anti")


def restate_rows(
    rows: DataFrame,
    table: MainTable,
    changes_path: str,
    key: Sequence[str] = MAIN_KEY,
    order: Sequence[str] = (RUN_COL,),
) -> DataFrame:
    """Store rows (first by order per key) in place of what the table holds for their keys.

    Returns key and change of each: added (was not stored), replaced (at least one
    measure differed) or same (all equal, NULL equal to NULL). These are written to
    changes_path, a new folder, before the table changes. Only rows that are added or
    differ are stored, so running it again stores nothing.
    """
    spark = rows.sparkSession
    lo, hi = rows.agg(F.min("datetime"), F.max("datetime")).first()
    stored = table.read(spark, lo, hi) if lo is not None else spark.createDataFrame([], MAIN)
    stored = stored.select(*key, F.struct(*MEASURE_COLS).alias("_stored"))
    same = F.lit(True)
    for m in MEASURE_COLS:
        same &= F.col(m).eqNullSafe(F.col(f"_stored.{m}"))
    change = F.when(F.col("_stored").isNull(), "added").when(same, "same").otherwise("replaced")
    judged = first_per_key(rows, key, order).join(stored, list(key), "left").withColumn("change", change)
    judged.select(*key, *MEASURE_COLS, "change").write.parquet(changes_path)
    judged = spark.read.parquet(changes_path)
    differ = judged.where(F.col("change") != "same")
    if not differ.isEmpty():
        table.replace(differ)
    return judged.select(*key, "change")


def stored_within(stored: DataFrame, times: DataFrame) -> DataFrame:
    """The stored rows in the range of minutes that times (with a datetime column) covers.

    The range is found first, with one small aggregate, so that the bounds reach the
    scan of the stored table and skip its other files and row groups.
    """
    lo, hi = times.agg(F.min("datetime"), F.max("datetime")).first()
    return stored.where(F.lit(False) if lo is None else F.col("datetime").between(wall_clock(lo), wall_clock(hi)))


def wall_clock(t: datetime) -> Column:
    """A literal of a wall-clock time. From text: a datetime would become an instant in the machine's zone."""
    return F.lit(str(t)).cast("timestamp_ntz")


@dataclass(frozen=True)
class MainTable:
    """The stored continuous series: Parquet folders of rows that are never changed in place.

    ``path`` is the folder new rows are appended to, partitioned by trade date.
    ``snapshots`` are folders or files of rows stored before (for example an
    export of the table kept elsewhere); they are read, never written. Restated
    rows lie in a folder beside path, one version for each restatement; the latest
    version of a key counts instead of the row stored for it.
    """

    path: str
    snapshots: tuple[str, ...] = field(default_factory=tuple)

    def read(self, spark: SparkSession, lo=None, hi=None) -> DataFrame:
        """All stored rows; with lo/hi, only rows whose datetime lies in [lo, hi].

        The bounds prune the appended folder by trade-date partition and every
        file by its row-group statistics.
        """

        def of_dates(df: DataFrame) -> DataFrame:
            return df if lo is None else df.where(F.col(_PART).between(*[wall_clock(t).cast("date") for t in (lo, hi)]))

        parts = [spark.read.schema(MAIN).parquet(*self.snapshots).select(*MAIN_COLUMNS)] if self.snapshots else []
        if fs.has_data_files(spark, self.path):
            own = of_dates(spark.read.parquet(self.path))
            parts.append(own.select(*[F.col(c).cast(MAIN[c].dataType) for c in MAIN_COLUMNS]))
        out = parts[0] if parts else spark.createDataFrame([], MAIN)
        for p in parts[1:]:
            out = out.unionByName(p)
        if self._versions(spark):
            versions = of_dates(spark.read.parquet(self.restated))
            latest = versions.groupBy(*MAIN_KEY).agg(F.max_by(F.struct(*MEASURE_COLS), "version").alias("row"))
            out = out.join(latest.select(*MAIN_KEY), list(MAIN_KEY), "left_anti")
            out = out.unionByName(latest.select(*MAIN_KEY, "row.*"))
        if lo is not None:
            out = out.where(F.col("datetime").between(wall_clock(lo), wall_clock(hi)))
        return out

    @property
    def restated(self) -> str:
        """The folder of restated rows."""
        return f"{self.path.rstrip('/')}-restated"

    def append(self, rows: DataFrame) -> None:
        """Append rows (main columns) in trade-date partitions, sorted for tight file statistics.

        Rows are clustered by trade date first, so a load adds one file per date
        it touches rather than one per task and date; a date holds at most one
        row per product and minute, so no cluster can grow with the data.
        """
        self._write(rows, self.path)

    def replace(self, rows: DataFrame) -> None:
        """Let rows, one for a key, count from now on, whether their keys are stored or not.

        They are written out of readers' sight and become the newest version in one
        rename, so a failure before it leaves the table as it was.
        """
        spark = rows.sparkSession
        ready = fs.fresh_child(self.restated, "_ready")
        self._write(rows, ready)
        fs.move_new(spark, ready, f"{self.restated}/version={max(self._versions(spark), default=0) + 1}")

    def _versions(self, spark: SparkSession) -> list[int]:
        return [int(d.rpartition("=")[2]) for d in fs.list_dirs(spark, self.restated) if "/version=" in d]

    @staticmethod
    def _write(rows: DataFrame, path: str) -> None:
        (
            rows.select(*MAIN_COLUMNS)
            .withColumn(_PART, F.to_date("datetime"))
            .repartition(_PART)
            .sortWithinPartitions(_PART, "commodity_id", "datetime")
            .write.mode("append")
            .partitionBy(_PART)
            .parquet(path)
        )


def insert_new_rows(
    rows: DataFrame,
    read_stored_keys: Callable[[object, object], DataFrame],
    append: Callable[[DataFrame], None],
    key: Sequence[str] = MAIN_KEY,
    order: Sequence[str] = (RUN_COL,),
    source: DataFrame | None = None,
) -> None:
    """The insert-if-absent rule for any store: append rows whose key is not stored, first by order.

    read_stored_keys(lo, hi) returns the stored keys with datetime in [lo, hi]
    (the time range of rows, found with one small aggregate), so a store only
    has to serve that range; append writes the new rows. source, if given, is a
    table with at least the times of rows that is cheaper to take the range from,
    such as the one rows are computed from.
    """
    lo, hi = (rows if source is None else source).agg(F.min("datetime"), F.max("datetime")).first()
    if lo is None:
        return
    append(new_rows_only(rows, read_stored_keys(lo, hi), key, order))


def insert_if_absent(
    rows: DataFrame,
    table: MainTable,
    key: Sequence[str] = MAIN_KEY,
    order: Sequence[str] = (RUN_COL,),
    source: DataFrame | None = None,
) -> None:
    """Append the rows whose key the table lacks (first by order per key); skip the rest.

    Only stored rows inside the time range of the new rows (or of source, which
    must hold their times) are read for the key check. Running it again with the
    same rows appends nothing.
    """
    spark = rows.sparkSession
    insert_new_rows(rows, lambda lo, hi: table.read(spark, lo, hi), table.append, key, order, source)


@dataclass(frozen=True)
class LoadLedger:
    """Which runs a load has finished: one row per run date, appended after each batch."""

    path: str

    def loaded(self, spark: SparkSession) -> DataFrame:
        if not fs.has_data_files(spark, self.path):
            return spark.createDataFrame([], f"{RUN_COL} date")
        return spark.read.parquet(self.path).select(RUN_COL).distinct()

    def record(self, runs: DataFrame) -> None:
        runs.select(RUN_COL).distinct().withColumn("loaded_at", F.current_timestamp()).write.mode("append").parquet(
            self.path
        )


# DuckDB statements of what the main-table operators return over the staged bars,
# with bar_main as the rows already stored.


def new_rows_sql(front_month_sql: str) -> str:
    return f"""
SELECT datetime, commodity_id, open_price, high_price, low_price, close_price, volume, run_date FROM (
  SELECT c.*, min(run_date) OVER (PARTITION BY datetime, commodity_id) AS first_run
  FROM ({front_month_sql}) c
  WHERE NOT EXISTS (SELECT 1 FROM bar_main m WHERE m.datetime = c.datetime AND m.commodity_id = c.commodity_id))
WHERE run_date = first_run
"""


def main_after_insert_sql(front_month_sql: str) -> str:
    return f"""
SELECT datetime, commodity_id, open_price, high_price, low_price, close_price, volume FROM bar_main
UNION ALL
SELECT datetime, commodity_id, open_price, high_price, low_price, close_price, volume
FROM ({new_rows_sql(front_month_sql)})
"""


NEW_ROWS_ONLY_SQL = new_rows_sql(FRONT_MONTH_SERIES_SQL)
INSERT_IF_ABSENT_SQL = main_after_insert_sql(FRONT_MONTH_SERIES_SQL)
LOAD_MAIN_SQL = INSERT_IF_ABSENT_SQL

REPLACE_STAGE_SQL = """
SELECT run_date, datetime, commodity_id, expired_date, open_price, high_price, low_price, close_price, volume
FROM bar_stage WHERE run_date = (SELECT max(run_date) FROM bar_stage)
"""

STAGE_ROWS_SQL = """
SELECT run_date, datetime, commodity_id, expired_date, open_price, high_price, low_price, close_price, volume
FROM bar_stage
"""
