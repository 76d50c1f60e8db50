"""Hand-worked rows for the steps between ticks and the stage, and loads that must fail early.

All ticks, bars and archives here are made up for the tests.
"""

import io
import zipfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.test_ticks import lines
from tickloom import operators as ops
from tickloom import plans
from tickloom.sources.archives import download_archives
from tickloom.sources.manifest import match_archives
from tickloom.sources.tables import MainTable

DAY = date(2025, 3, 3)
BARS = (
    "run_date date, datetime timestamp_ntz, commodity_id string, expired_date string, "
    "open_price double, high_price double, low_price double, close_price double, volume long"
)


def _at(minute, second=0, micro=0):
    return datetime(2025, 3, 3, 8, minute, second, micro)


@pytest.fixture
def sparse(spark):
    rows = [
        (DAY, _at(45), "NX", "202503", 10.0, 12.0, 9.0, 11.0, 5),
        (DAY, _at(48), "NX", "202503", None, None, None, None, 2),
        (DAY, _at(46), "NX", "202504", 20.0, 21.0, 19.0, 20.5, 1),
    ]
    return spark.createDataFrame(rows, BARS)


def _rows(df):
    return [tuple(r) for r in df.orderBy("expired_date", "datetime").collect()]


def test_densify_adds_the_empty_minutes_of_each_contract(sparse):
    none = (None,) * 4
    assert _rows(ops.densify(sparse)) == [
        (DAY, _at(45), "NX", "202503", 10.0, 12.0, 9.0, 11.0, 5),
        (DAY, _at(46), "NX", "202503", *none, 0),
        (DAY, _at(47), "NX", "202503", *none, 0),
        (DAY, _at(48), "NX", "202503", *none, 2),
        (DAY, _at(46), "NX", "202504", 20.0, 21.0, 19.0, 20.5, 1),
    ]


def test_forward_fill_repeats_each_price_of_its_own_contract(sparse):
    filled = (10.0, 12.0, 9.0, 11.0)
    assert _rows(ops.forward_fill(ops.densify(sparse))) == [
        (DAY, _at(45), "NX", "202503", *filled, 5),
        (DAY, _at(46), "NX", "202503", *filled, 0),
        (DAY, _at(47), "NX", "202503", *filled, 0),
        (DAY, _at(48), "NX", "202503", *filled, 2),
        (DAY, _at(46), "NX", "202504", 20.0, 21.0, 19.0, 20.5, 1),
    ]


def test_stage_projection_orders_the_columns(sparse):
    got = ops.stage_projection(sparse.where("volume = 5")).collect()
    assert [tuple(r) for r in got] == [(_at(45), "NX", "202503", 10.0, 12.0, 9.0, 11.0, 5, DAY)]


def _ticks(spark, *rows):
    full = [(DAY, "NX", "202503", at, line, price, 1) for at, line, price in rows]
    names = "run_date date, commodity_id string, expired_date string, txn_dt timestamp_ntz, line_no long, price double, volume long"
    return spark.createDataFrame(full, names)


@pytest.mark.parametrize("every", ["1 minute", "1 day"])
def test_open_and_close_follow_very_large_line_numbers(spark, every):
    ticks = _ticks(spark, (_at(45), 1 << 45, 2.0), (_at(45), 7, 1.0), (_at(45, 30), 3, 3.0), (_at(45, 30), 1 << 45, 4.0))
    bar = ops.bucket_measures(ticks, every=every).first()
    assert (bar.open_price, bar.close_price) == (1.0, 4.0)


def test_fractions_of_a_second_order_ticks_when_asked_for(spark):
    ticks = _ticks(spark, (_at(45, 1, 500_000), 2, 2.0), (_at(45, 1, 250_000), 9, 1.0), (_at(45, 1, 750_000), 1, 3.0))
    bars = ops.bucket_measures(ticks, subsecond=True)
    assert (bars.first().open_price, bars.first().close_price) == (1.0, 3.0)
    assert "SortAggregate" not in bars._jdf.queryExecution().toString()
    with pytest.raises(Exception, match="fraction of a second"):
        ops.bucket_measures(ticks).collect()


def test_a_bad_tick_in_a_later_batch_stores_nothing(spark, tmp_dir):
    both = lines(spark, ("20250303", "NX", "202503", "084500", "1", "1"), ("20250304", "NX", "202503", "084500", "x", "1"))
    later = F.when(F.col("line_no") == 3, F.lit("Daily_2025_03_04.csv")).otherwise(F.col("source_file"))
    main = MainTable(f"{tmp_dir}/main")
    with pytest.raises(Exception, match="malformed tick line"):
        plans.range_backfill(both.withColumn("source_file", later), main, f"{tmp_dir}/stage", runs_per_batch=1)
    assert main.read(spark).count() == 0


def test_two_archives_of_a_run_date_fail(spark):
    manifest = spark.createDataFrame([(DAY, "Daily_2025_03_03.zip")], "run_date date, archive_name string")
    # The date that is landed twice but not asked for does no harm.
    paths = ["a/Daily_2025_03_03.zip", "a/Daily_2025_03_04.zip", "b/Daily_2025_03_04.zip"]
    archives = spark.createDataFrame([(p, b"") for p in paths], "path string, content binary")
    assert [r.path for r in match_archives(manifest, archives).collect()] == paths[:1]
    again = archives.union(spark.createDataFrame([("b/Daily_2025_03_03.zip", b"")], archives.schema))
    with pytest.raises(Exception, match="more than one archive landed for run date 2025-03-03"):
        match_archives(manifest, again).collect()


def test_extracted_members_keep_their_folders(spark, tmp_path):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        for name in ("Daily_2025_03_03.csv", "old/notice.txt", "new/notice.txt", "../outside.txt"):
            z.writestr(name, name)
    (tmp_path / "served").mkdir()
    (tmp_path / "served" / "Daily_2025_03_03.zip").write_bytes(packed.getvalue())
    manifest = spark.createDataFrame([(DAY, "Daily_2025_03_03.zip")], "run_date date, archive_name string")
    landed = tmp_path / "landed"
    assert download_archives(manifest, f"file://{tmp_path}/served", f"file://{landed}").count() == 1
    assert (landed / "old/notice.txt").read_text() == "old/notice.txt"
    assert (landed / "new/notice.txt").read_text() == "new/notice.txt"
    assert (landed / "outside.txt").exists() and not (tmp_path / "outside.txt").exists()
