"""Loads must not depend on the session's zone, and malformed values must not pass."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tickloom import jobs
from tickloom import operators as ops
from tickloom.functions.text import csv_field_count
from tickloom.functions.time import parse_event_time, to_local_time
from tickloom.sources.tables import MainTable, replace_stage


@pytest.fixture(params=["UTC", "Asia/Taipei", "America/New_York", "Australia/Sydney"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_main_keys_stay_unique_in_every_zone(spark, sf0001, zone):
    main = jobs.load_main(spark, sf0001)
    assert main.groupBy("datetime", "commodity_id").count().where("count > 1").count() == 0


def test_main_keys_stay_unique_when_the_machine_has_another_zone(data_root):
    code = (
        "import sys; from pyspark.sql import SparkSession; from tickloom import jobs; from tickloom.session import configure\n"
        "s = configure(SparkSession.builder.master('local[2]'), {'spark.ui.enabled': 'false'}).getOrCreate()\n"
        "m = jobs.load_main(s, sys.argv[1])\n"
        "print('REPEATED', m.groupBy('datetime', 'commodity_id').count().where('count > 1').count())"
    )
    done = subprocess.run(
        [sys.executable, "-c", code, f"{data_root}/sf0.001"],
        env=os.environ | {"TZ": "Asia/Taipei"},
        capture_output=True,
        text=True,
    )
    assert "REPEATED 0" in done.stdout, done.stderr[-2000:]


def test_local_time_at_the_end_of_summer_time(spark, zone):
    instant = F.timestamp_micros(F.lit(1743870600000000))  # 2025-04-05 16:30 UTC
    local = spark.range(1).select(to_local_time(instant, "Asia/Taipei").cast("string").alias("t")).first().t
    assert local == "2025-04-06 00:30:00"


def test_custom_time_format_in_every_zone(spark, zone):
    row = spark.createDataFrame([("2025-10-05", "02:30")], "d string, t string")
    read = row.select(parse_event_time("d", "t", "yyyy-MM-dd", "HH:mm").cast("string").alias("t"))
    assert read.first().t == "2025-10-05 02:30:00"


def _line(spark, price="1", volume="1"):
    fields = ("Daily_2025_03_03.csv", 2, "20250303", "NX", "202503", "090000", price, volume, None, None, None)
    names = "source_file string, line_no long, txn_date string, commodity_id string, expired_date string, txn_time string"
    return spark.createDataFrame(
        [fields], names + ", price string, volume string, near_price string, far_price string, call_auction string"
    )


@pytest.mark.parametrize("price", ["100d", "5F", "0x1p3", "inf", "Infinity", "NAN"])
def test_text_that_is_no_decimal_number_is_a_bad_price(spark, price):
    assert ops.validate_ticks(_line(spark, price)).count() == 1
    with pytest.raises(Exception):
        ops.clean_ticks(_line(spark, price)).collect()


def test_valid_signed_decimals_pass(spark):
    assert ops.clean_ticks(_line(spark, "-12.50", "+3")).first().price == -12.5
    assert ops.validate_ticks(_line(spark, volume="\x013")).count() == 1


def test_a_quote_inside_a_field_does_not_hide_a_comma(spark):
    lines = spark.createDataFrame([('a,b,c,d,e,f,g,h"x,i"y,j',), ('"a,b",c',)], "line string")
    assert [r[0] for r in lines.select(csv_field_count("line")).collect()] == [10, 2]


def test_a_failed_refill_keeps_the_old_stage(spark, sf0001, tmp_dir):
    stage = spark.read.parquet(f"{sf0001}/bar_stage.parquet").limit(50)
    path = f"{tmp_dir}/stage"
    assert replace_stage(stage, path).count() == 50
    broken = stage.withColumn("volume", F.raise_error(F.lit("malformed")).cast("long"))
    with pytest.raises(Exception):
        replace_stage(broken, path)
    assert spark.read.parquet(path).count() == 50
    assert MainTable(f"{tmp_dir}/main").read(spark).count() == 0
