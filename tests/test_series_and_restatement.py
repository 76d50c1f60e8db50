"""Adjusted series, daily bars and restatements on hand-worked rows, and the stage's switch."""

import os
from datetime import date, datetime

import pytest

from tests.helpers import rows
from tickloom import operators as ops
from tickloom import plans, sources
from tickloom.operators.ticks import clean_ticks
from tickloom.sources import fs
from tickloom.sources.tables import MainTable, restate_rows

MEASURES = "open_price double, high_price double, low_price double, close_price double, volume bigint"
STAGE = f"run_date date, datetime timestamp_ntz, commodity_id string, expired_date string, {MEASURES}"
MAIN = f"datetime timestamp_ntz, commodity_id string, {MEASURES}"
RAW = "source_file string, line_no long, txn_date string, commodity_id string, expired_date string, txn_time string, " \
    "price string, volume string, near_price string, far_price string, call_auction string"


def _t(s):
    return datetime.strptime(f"2025-03-{s}", "%Y-%m-%d %H:%M")


def _bar(run, at, code, close, volume=1, product="NX"):
    price = None if close is None else float(close)
    return date(2025, 3, run), _t(at), product, code, price, price, price, price, volume


def _tick(run, line, at, code, price, volume=1, product="NX"):
    at = datetime.strptime(f"2025-03-{at}", "%Y-%m-%d %H:%M:%S")
    return f"Daily_2025_03_{run:02}.csv", line, date(2025, 3, run), at, product, code, price, volume


TICK = "source_file string, line_no long, run_date date, txn_dt timestamp_ntz, commodity_id string, expired_date string, price double, volume bigint"


def test_spreads_meet_the_last_prices_of_their_legs(spark):
    # Made-up ticks. The near leg last traded in an earlier file, hours before; the far leg in the same second.
    ticks = [
        _tick(3, 2, "03 09:00:00", "202503", 100.0), _tick(3, 3, "03 09:00:00", "202503", 101.0), _tick(3, 9, "03 10:00:00", "202503", None),
        _tick(4, 2, "04 09:00:00", "202504", 110.0), _tick(4, 3, "04 09:00:00", "202503/202504", 8.5), _tick(4, 3, "04 09:00:00", "202503/202504", 8.5),
        _tick(4, 4, "04 09:00:00", "202504", 999.0), _tick(4, 5, "04 09:00:01", "202503/202505", 7.0),
        _tick(4, 6, "04 09:00:02", "202503/202504/202505", 7.0), _tick(4, 7, "04 09:00:02", "/202504", 7.0), _tick(4, 8, "04 09:00:02", "202503/202504", None),
    ]
    got = ops.spread_leg_check(spark.createDataFrame(ticks, TICK)).select("line_no", "near_last", "far_last", "deviation", "near_dt").collect()
    at = datetime(2025, 3, 3, 9)
    assert rows(got) == rows([(3, 101.0, 110.0, -0.5, at), (3, 101.0, 110.0, -0.5, at), (5, 101.0, None, None, at)])


# More lines than a 32-bit number counts.
FAR = 2**31 + 10**11


def test_spreads_find_legs_on_lines_of_any_number(spark):
    # Made-up trades: the legs' last prices stand in the hour of the spread and in the one before.
    ticks = [
        _tick(3, FAR + 1, "03 09:00:05", "202503", 10.0), _tick(3, FAR + 2, "03 09:00:05", "202503", 11.0),
        _tick(4, 5, "03 08:59:59", "202504", 14.0), _tick(3, FAR + 3, "03 08:59:59", "202504", 99.0),
        _tick(3, FAR + 4, "03 09:00:05", "202503/202504", 3.5),
    ]
    got = ops.spread_leg_check(spark.createDataFrame(ticks, TICK)).select("near_last", "far_last", "deviation").collect()
    assert [tuple(r) for r in got] == [(11.0, 14.0, 0.5)]


def _lines(spark, *fields):
    return spark.createDataFrame([(f, i + 2, *r, "-", "-", None) for i, (f, *r) in enumerate(fields)], RAW)


def test_a_restatement_replaces_adds_and_keeps(spark, tmp_dir):
    # Made-up stored rows and corrected ticks.
    stored = [(_t("03 09:00"), "NX", 1.0, 1.0, 1.0, 1.0, 1), (_t("03 09:01"), "NX", 7.0, 7.0, 7.0, 7.0, 2), (_t("03 09:09"), "NX", 5.0, 5.0, 5.0, 5.0, 1)]
    snapshot = os.path.join(tmp_dir, "stored.parquet")
    spark.createDataFrame(stored, MAIN).write.parquet(snapshot)
    main = MainTable(os.path.join(tmp_dir, "main"), (snapshot,))
    day = "Daily_2025_03_03.csv"
    good = [(day, "20250303", "NX ", "202503", f"09000{i}", p, "1") for i, p in ((0, "2"), (1, "3"))]
    good += [(day, "20250303", "NX", "202503", "090100", "7", "2"), (day, "20250303", "NX", "202503", "090200", "8", "1")]
    want = [
        (_t("03 09:00"), "NX", 2.0, 3.0, 2.0, 3.0, 2, "replaced"), (_t("03 09:01"), "NX", 7.0, 7.0, 7.0, 7.0, 2, "same"),
        (_t("03 09:02"), "NX", 8.0, 8.0, 8.0, 8.0, 1, "added"), (_t("03 09:09"), "NX", 5.0, 5.0, 5.0, 5.0, 1, "kept"),
    ]

    def restate(lines, name):
        return rows(plans.restate_main(lines, main, f"{tmp_dir}/stage", f"{tmp_dir}/{name}").collect())

    with pytest.raises(Exception, match="malformed"):
        restate(_lines(spark, *good, (day, "20250303", "NX", "202503", "090300", "x", "1")), "bad")
    assert rows(main.read(spark).collect()) == rows(stored)
    assert restate(_lines(spark, *good), "first") == rows(want)
    again = [(*r[:-1], "kept" if r[-1] == "kept" else "same") for r in want]
    assert restate(_lines(spark, *good), "second") == rows(again)
    assert len(fs.list_dirs(spark, main.restated)) == 1
    # A later correction counts over the first, and a load adds nothing to restated keys.
    later = [(day, "20250303", "NX", "202503", "090200", "9", "1")]
    assert (_t("03 09:02"), "NX", 9.0, 9.0, 9.0, 9.0, 1, "replaced") in restate(_lines(spark, *later), "third")
    loaded = rows(plans.range_backfill(_lines(spark, *good), main, f"{tmp_dir}/loads").collect())
    assert len(loaded) == 4 and (_t("03 09:02"), "NX", 9.0, 9.0, 9.0, 9.0, 1) in loaded


def test_a_restatement_that_fails_before_its_switch_changes_nothing(spark, tmp_dir, monkeypatch):
    main = MainTable(os.path.join(tmp_dir, "main"))
    row = spark.createDataFrame([_bar(3, "03 09:00", "202503", 1)], STAGE)
    sources.insert_if_absent(row, main)

    def stop(*_):
        raise OSError("the file system is gone")

    with monkeypatch.context() as m:
        m.setattr(fs, "move_new", stop)
        with pytest.raises(OSError):
            restate_rows(spark.createDataFrame([_bar(3, "03 09:00", "202503", 2)], STAGE), main, f"{tmp_dir}/changes")
    assert [r.close_price for r in main.read(spark).collect()] == [1.0]


def test_the_old_stage_stays_until_the_switch(spark, tmp_dir, monkeypatch):
    path = f"{tmp_dir}/stage"
    old, new = (spark.createDataFrame([_bar(3, "03 09:00", "202503", p)], STAGE) for p in (1, 2))
    for bars in (old, new, old):
        sources.replace_stage(bars, path)

    def stop(*_):
        raise OSError("the file system is gone")

    with monkeypatch.context() as m:
        m.setattr(fs, "write_text", stop)
        with pytest.raises(OSError):
            sources.replace_stage(new, path)
    assert [r.close_price for r in sources.read_stage(spark, path).collect()] == [1.0]
    # The stage can be refilled from itself.
    again = sources.replace_stage(sources.read_stage(spark, path).union(new), path)
    assert sorted(r.close_price for r in again.collect()) == [1.0, 2.0]


def test_separators_around_codes_are_trimmed(spark):
    lines = _lines(spark, ("Daily_2025_03_03.csv", "20250303", "\x1cTX\x1f", "\x1e202503\x1d", "090000", "1", "1"))
    assert [(r.commodity_id, r.expired_date) for r in ops.trim_keys(lines).collect()] == [("TX", "202503")]
    only = _lines(spark, ("Daily_2025_03_03.csv", "20250303", "\x1c", "202503", "090000", "1", "1"))
    assert clean_ticks(only).count() == 0 and ops.drop_unkeyed(only).count() == 0


def test_a_file_name_without_a_date_fails_the_load(spark, tmp_dir):
    lines = _lines(spark, ("ticks.csv", "20250303", "NX", "202503", "090000", "1", "1"))
    with pytest.raises(ValueError, match="no run date"):
        plans.range_backfill(lines, MainTable(f"{tmp_dir}/main"), f"{tmp_dir}/stage")


def test_the_key_check_reads_only_the_new_rows_range(spark, tmp_dir):
    path = f"{tmp_dir}/stored.parquet"
    spark.createDataFrame([(_t("03 09:00"), "NX", 1.0, 1.0, 1.0, 1.0, 1)], MAIN).write.parquet(path)
    times = spark.createDataFrame([(_t("04 09:00"),), (_t("05 09:00"),)], "datetime timestamp_ntz")
    bounded = sources.stored_within(spark.read.parquet(path), times)
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = bounded._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    assert "GreaterThanOrEqual(datetime,2025-03-04" in plan and "LessThanOrEqual(datetime,2025-03-05" in plan
    assert sources.stored_within(spark.read.parquet(path), times.where("false")).count() == 0
