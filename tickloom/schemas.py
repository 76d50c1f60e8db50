"""Schemas of the tables the job reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tickloom.config import RAW_TICK_FIELDS

# Nine text fields of a tick line, by position.
RAW_TICK = StructType([StructField(f, StringType()) for f in RAW_TICK_FIELDS])

TICK_ROWS = StructType(
    [StructField("source_file", StringType()), StructField("line_no", LongType()), *RAW_TICK.fields]
)

CSV_LINES = StructType(
    [StructField("run_date", DateType()), StructField("seq", LongType()), StructField("line", StringType())]
)

_MEASURES = [
    StructField("open_price", DoubleType()),
    StructField("high_price", DoubleType()),
    StructField("low_price", DoubleType()),
    StructField("close_price", DoubleType()),
    StructField("volume", LongType()),
]

# A bar file: time first (named txn_dt in the header), then the contract and measures.
BAR_FILE = StructType(
    [
        StructField("datetime", TimestampNTZType()),
        StructField("commodity_id", StringType()),
        StructField("expired_date", StringType()),
        *_MEASURES,
    ]
)

STAGE = StructType([StructField("run_date", DateType()), *BAR_FILE.fields])

MAIN = StructType(
    [StructField("datetime", TimestampNTZType()), StructField("commodity_id", StringType()), *_MEASURES]
)

ARCHIVE = StructType(
    [
        StructField("path", StringType()),
        StructField("modification_time", TimestampType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)
