"""Tables written between steps, in the shared folder of the session.

A written table cuts the lineage, survives a lost executor and gives adaptive
execution real sizes to plan the next step with.
"""

from __future__ import annotations

import shutil
import tempfile
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sources.fs import remove_own
from tickloom.workspace import new_job_dir


_PACKAGE = Path(__file__).resolve().parents[1]
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ship_package(spark: SparkSession) -> None:
    """Let Spark hand this package to the executors' Python workers, once per application."""
    context = spark.sparkContext
    if not getattr(context, "_has_tickloom", False):
        archive = f"{tempfile.mkdtemp(prefix='tickloom-')}/{_PACKAGE.name}"
        context.addPyFile(shutil.make_archive(archive, "zip", _PACKAGE.parent, _PACKAGE.name))
        context._has_tickloom = True


@contextmanager
def shuffles_dropped(spark: SparkSession):
    """Writes inside delete their shuffle files once they are done, rather than when the driver next collects garbage."""
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


class Scratch:
    """One job's intermediate tables: each saved under a fresh folder, dropped once it is superseded."""

    def __init__(self, spark: SparkSession, label: str):
        ship_package(spark)
        self.spark = spark
        self.root = new_job_dir(spark, label)
        self.saved = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write df and return the table read back."""
        self.saved += 1
        path = f"{self.root}/{self.saved}"
        with shuffles_dropped(self.spark):
            df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        out._scratch_path = path
        return out

    def again(self, df: DataFrame) -> DataFrame:
        """The same saved table as a DataFrame of its own, to be joined with the first."""
        return self.spark.read.schema(df.schema).parquet(df._scratch_path)

    def drop(self, df: DataFrame) -> None:
        """Delete a table that save() returned; nothing may read it afterwards."""
        remove_own(self.spark, df._scratch_path)


def text_key(text: str | Column) -> Column:
    """What identifies a text in joins: 96 bits of two hashes and its length, NULL as an empty text.

    Rows are joined on this key rather than on an id, so rows with a missing or
    a repeated id get the result of their own text.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b"), F.octet_length(text).alias("n"))
