"""Decoded daily tick files to nine text fields per line, on the JVM."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.config import RAW_TICK_FIELDS, RUN_COL
from tickloom.functions.text import csv_field_count, present_or_null

_FIELDS_DDL = ", ".join(f"{name} STRING" for name in RAW_TICK_FIELDS)


def read_tick_csv(lines: DataFrame) -> DataFrame:
    """Split decoded lines (run_date, seq, line) into the nine tick fields by position.

    Line 1 of each file (the header, whatever it says) and empty lines are
    skipped. Standard CSV quoting applies. Empty fields and missing markers
    become NULL; other text keeps its padding. A shorter line leaves the last
    fields NULL; a line with more than nine fields fails the job.
    """
    data = lines.where((F.col("seq") > 1) & (F.col("line") != F.lit("")))
    too_many = csv_field_count("line") > F.lit(len(RAW_TICK_FIELDS))
    message = F.concat(
        F.lit("tick line with more than nine fields: run "),
        F.coalesce(F.col(RUN_COL).cast("string"), F.lit("?")),
        F.lit(" line "),
        F.coalesce(F.col("seq").cast("string"), F.lit("?")),
    )
    checked = data.where(F.when(too_many, F.raise_error(message)).otherwise(F.lit(True)))
    parsed = checked.select(
        RUN_COL,
        "seq",
        F.from_csv(F.col("line"), _FIELDS_DDL, {"escape": '"'}).alias("_f"),
    )
    return parsed.select(RUN_COL, "seq", *[present_or_null(F.col("_f")[c]).alias(c) for c in RAW_TICK_FIELDS])
