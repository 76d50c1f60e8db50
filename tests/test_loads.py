"""Stage, bar files and the append-only main table: replacement, idempotence, earliest run wins."""

import os
from datetime import date, datetime

from pyspark.sql import functions as F

from tests.helpers import rows
from tickloom import jobs, plans, sources
from tickloom import operators as ops
from tickloom.sources.tables import MainTable

STAGE_COLS = "run_date date, datetime timestamp_ntz, commodity_id string, expired_date string, " \
    "open_price double, high_price double, low_price double, close_price double, volume bigint"
MAIN_COLS = "datetime timestamp_ntz, commodity_id string, open_price double, high_price double, " \
    "low_price double, close_price double, volume bigint"


def _t(s):
    return datetime.strptime(s, "%Y-%m-%d %H:%M")


def test_insert_if_absent_keeps_stored_rows_and_is_idempotent(spark, tmp_dir):
    # Made-up stored row and staged bars.
    stored = spark.createDataFrame([(_t("2025-03-03 08:45"), "NX", 1.0, 1.0, 1.0, 1.0, 1)], MAIN_COLS)
    stored_path = os.path.join(tmp_dir, "stored.parquet")
    stored.write.parquet(stored_path)
    stage = spark.createDataFrame(
        [
            (date(2025, 3, 3), _t("2025-03-03 08:45"), "NX", "202503", 9.0, 9.0, 9.0, 9.0, 9),
            (date(2025, 3, 3), _t("2025-03-03 08:46"), "NX", "202503", 2.0, 2.0, 2.0, 2.0, 2),
            (date(2025, 3, 4), _t("2025-03-03 08:46"), "NX", "202503", 3.0, 3.0, 3.0, 3.0, 3),
            (date(2025, 3, 4), _t("2025-03-03 08:47"), "NX", "202504", 4.0, 4.0, 4.0, 4.0, 4),
            (date(2025, 3, 4), _t("2025-03-03 08:47"), "NX", "202503W1", 5.0, 5.0, 5.0, 5.0, 5),
        ],
        STAGE_COLS,
    )
    main = MainTable(os.path.join(tmp_dir, "main"), snapshots=(stored_path,))
    expected = [
        (_t("2025-03-03 08:45"), "NX", 1.0, 1.0, 1.0, 1.0, 1),
        (_t("2025-03-03 08:46"), "NX", 2.0, 2.0, 2.0, 2.0, 2),
        (_t("2025-03-03 08:47"), "NX", 4.0, 4.0, 4.0, 4.0, 4),
    ]
    first = plans.load_main(stage, main)
    assert rows(first.collect()) == rows(expected)
    again = plans.load_main(stage, main)
    assert rows(again.collect()) == rows(expected)


def test_replace_stage_holds_only_new_rows(spark, tmp_dir):
    path = os.path.join(tmp_dir, "stage")
    a = spark.createDataFrame([(date(2025, 3, 3), _t("2025-03-03 08:45"), "NX", "202503", 1.0, 1.0, 1.0, 1.0, 1)], STAGE_COLS)
    b = spark.createDataFrame([(date(2025, 3, 4), _t("2025-03-04 08:45"), "NX", "202503", 2.0, 2.0, 2.0, 2.0, 2)] * 2, STAGE_COLS)
    sources.replace_stage(a, path)
    got = sources.replace_stage(b, path).collect()
    assert len(got) == 2 and {r.run_date for r in got} == {date(2025, 3, 4)}


def test_bar_files_round_trip_and_rerun_replaces(spark, data_root, tmp_dir):
    stage = jobs.table(spark, os.path.join(data_root, "sf0.01"), "bar_stage")
    folder = os.path.join(tmp_dir, "bars")
    first = sources.write_bars_csv(stage, folder)
    again = sources.write_bars_csv(stage.limit(3), folder)
    visible = sorted(n for n in os.listdir(folder) if not n.startswith((".", "_")))
    assert visible == sorted(os.path.basename(p) for p in first) and len(visible) > 1
    back = sources.read_bars_csv(spark, folder)
    touched = {os.path.basename(p) for p in again}
    with open(os.path.join(folder, sorted(touched)[0]), encoding="utf-8") as f:
        head = f.readline().strip()
    assert head == "txn_dt,commodity_id,expired_date,open_price,high_price,low_price,close_price,volume"
    assert back.count() == 3 + stage.where(~F.col("run_date").isin(
        [date.fromisoformat(n[len("futures_1min_"):-4].replace("_", "-")) for n in touched])).count()
    sources.write_bars_csv(stage, folder)
    assert rows(sources.read_bars_csv(spark, folder).collect()) == rows(stage.select(*sources.tables.STAGE_COLUMNS).collect())


def test_malformed_bar_file_fails(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "bad")
    os.makedirs(folder)
    with open(os.path.join(folder, "futures_1min_2025_03_03.csv"), "w", encoding="utf-8") as f:
        f.write("whatever\n2025-03-03 08:45:00,NX,202503,1,1,1,1,notanumber\n")
    try:
        sources.read_bars_csv(spark, folder).collect()
    except Exception as e:
        assert "Malformed" in str(e) or "FAILFAST" in str(e) or "malformed" in str(e).lower()
    else:
        raise AssertionError("a malformed bar line must fail the read")


def test_range_load_equals_day_by_day_and_resumes(spark, sf0001, tmp_dir):
    lines = jobs.table(spark, sf0001, "tick_rows")
    snap = (os.path.join(sf0001, "bar_main.parquet"),)
    whole = plans.range_backfill(lines, MainTable(os.path.join(tmp_dir, "a"), snap), os.path.join(tmp_dir, "sa"))
    files = sorted(r.source_file for r in lines.select("source_file").distinct().collect())
    daily_main = MainTable(os.path.join(tmp_dir, "b"), snap)
    for f in files[:4]:
        plans.range_backfill(lines.where(F.col("source_file") == f), daily_main, os.path.join(tmp_dir, "sb"))
    rest = plans.range_backfill(lines.where(~F.col("source_file").isin(files[:4])), daily_main, os.path.join(tmp_dir, "sb"))
    assert rows(whole.collect()) == rows(rest.collect())

    class Stop(Exception):
        pass

    def stop(batch):
        raise Stop()

    main = MainTable(os.path.join(tmp_dir, "c"), snap)
    ledger = sources.LoadLedger(os.path.join(tmp_dir, "ledger"))
    try:
        plans.range_backfill(lines, main, os.path.join(tmp_dir, "sc"), ledger, 7, stop)
    except Stop:
        pass
    resumed = plans.range_backfill(lines, main, os.path.join(tmp_dir, "sc"), ledger, 7)
    assert rows(resumed.collect()) == rows(whole.collect())
    keys = resumed.groupBy("datetime", "commodity_id").count().where("count > 1").count()
    assert keys == 0


def test_results_do_not_depend_on_partition_count(spark, sf0001):
    ticks = jobs.clean_ticks(spark, sf0001)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows(ops.front_month_bars(ticks).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows(ops.front_month_bars(ticks.repartition(5)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_run_dates_in_another_zone_and_session_zone(spark):
    runs = spark.createDataFrame(
        [(1, datetime.fromisoformat("2020-12-01T16:00:00+00:00"))], "run_id bigint, logical_ts timestamp"
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session_zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", session_zone)
            utc = sources.run_manifest(runs, "UTC").collect()[0]
            taipei = sources.run_manifest(runs, "Asia/Taipei").collect()[0]
            assert utc.archive_name == "Daily_2020_12_01.zip"
            assert taipei.archive_name == "Daily_2020_12_02.zip"
            assert taipei.output_name == "futures_1min_2020_12_02.csv"
            local = sources.local_run_times(runs, "Asia/Taipei").collect()[0].local_ts
            assert str(local) == "2020-12-02 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_null_run_time_fails(spark):
    runs = spark.createDataFrame([(1, None)], "run_id bigint, logical_ts timestamp")
    try:
        sources.run_manifest(runs).collect()
    except Exception as e:
        assert "no logical time" in str(e)
    else:
        raise AssertionError("a NULL run time must fail the manifest")
