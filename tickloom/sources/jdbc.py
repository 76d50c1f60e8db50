"""The stage replace and main insert-if-absent against a relational database over JDBC.

The database is the caller's (any JDBC driver on the classpath). Stage mode
truncates the stage table, keeping its definition, and refills it in parallel;
main mode reads the stage back, picks the front month, reads only the stored
keys in the new rows' time range and appends the rows whose key is new.
Neither step is one transaction: a stopped stage load leaves a partial stage
(rerun it), and two concurrent main loads could both append a key. Use a
primary key on (datetime, commodity_id) in the database as the final guard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.config import MAIN_KEY
from tickloom.operators.contracts import front_month_series
from tickloom.sources.tables import MAIN_COLUMNS, STAGE_COLUMNS, insert_new_rows, wall_clock


def jdbc_replace_stage(bars: DataFrame, url: str, table: str, properties: dict[str, str], partitions: int = 8) -> None:
    """Truncate the database stage table (keeping its definition) and fill it with bars."""
    (
        bars.select(*STAGE_COLUMNS)
        .repartition(partitions)
        .write.option("truncate", "true")
        .jdbc(url, table, mode="overwrite", properties=properties)
    )


def jdbc_insert_if_absent(
    spark: SparkSession,
    url: str,
    stage_table: str,
    main_table: str,
    properties: dict[str, str],
) -> DataFrame:
    """Append the front-month rows of the database stage whose key the database main table lacks.

    The rule is the one the Parquet main table uses (``insert_new_rows``); only
    the reads and the append go through JDBC. Returns the main table read back.
    """
    stage = spark.read.jdbc(url, stage_table, properties=properties)
    rows = front_month_series(stage).cache()

    def stored_keys(lo, hi) -> DataFrame:
        # The range predicate is pushed into the database query.
        return (
            spark.read.jdbc(url, main_table, properties=properties)
            .select(*MAIN_KEY)
            .where(F.col("datetime").between(wall_clock(lo), wall_clock(hi)))
        )

    def append(new: DataFrame) -> None:
        new.select(*MAIN_COLUMNS).write.jdbc(url, main_table, mode="append", properties=properties)

    try:
        insert_new_rows(rows, stored_keys, append)
    finally:
        rows.unpersist()
    return spark.read.jdbc(url, main_table, properties=properties).select(*MAIN_COLUMNS)
