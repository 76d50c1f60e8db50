"""A hand-worked day through the whole archive path: Big5 ZIP to stage bars and main rows.

The ticks are made up for the test; the expected bars were worked out by hand.
"""

import io
import zipfile
from datetime import datetime

from tests.helpers import rows
from tickloom import operators as ops
from tickloom.plans import archive_ticks

# Made-up trade lines (header text is arbitrary).
GOLDEN_CSV = """日期,商品,月份,時間,價格,數量,近月,遠月,競價
20240102,TX  ,202401  ,084530,101,2,-,-,
20240102,TX  ,202401  ,084500,100,4,-,-,*
20240102,TX  ,202401  ,084500,105,2,-,-,
20240102,TX  ,202401  ,084559,98,6,-,-,
20240102,TX  ,202401  ,084559,102,2,-,-,
20240102,TX  ,202401  ,084700,110,8,-,-,
20240102,TX  ,202402  ,084410,200,2,-,-,
20240102,TX  ,202402  ,084620,201,4,-,-,
20240102,TX  ,202402  ,084805,203,2,-,-,
20240102,TX  ,202401/202402,084515,-3,4,101,98,
20240102,MTX ,202401W1,084501,99,2,-,-,
20240102,MTX ,202401  ,235950,50,2,-,-,
20240103,MTX ,202401  ,000110,51,4,-,-,
"""

EXPECTED_STAGE = """2024-01-02 23:59:00,MTX,202401,50,50,50,50,2
2024-01-03 00:00:00,MTX,202401,50,50,50,50,0
2024-01-03 00:01:00,MTX,202401,51,51,51,51,4
2024-01-02 08:45:00,MTX,202401W1,99,99,99,99,2
2024-01-02 08:45:00,TX,202401,100,105,98,102,16
2024-01-02 08:46:00,TX,202401,100,105,98,102,0
2024-01-02 08:47:00,TX,202401,110,110,110,110,8
2024-01-02 08:45:00,TX,202401/202402,-3,-3,-3,-3,4
2024-01-02 08:44:00,TX,202402,200,200,200,200,2
2024-01-02 08:45:00,TX,202402,200,200,200,200,0
2024-01-02 08:46:00,TX,202402,201,201,201,201,4
2024-01-02 08:47:00,TX,202402,201,201,201,201,0
2024-01-02 08:48:00,TX,202402,203,203,203,203,2"""

EXPECTED_MAIN = """2024-01-02 23:59:00,MTX,50,50,50,50,2
2024-01-03 00:00:00,MTX,50,50,50,50,0
2024-01-03 00:01:00,MTX,51,51,51,51,4
2024-01-02 08:44:00,TX,200,200,200,200,2
2024-01-02 08:45:00,TX,100,105,98,102,16
2024-01-02 08:46:00,TX,100,105,98,102,0
2024-01-02 08:47:00,TX,110,110,110,110,8
2024-01-02 08:48:00,TX,203,203,203,203,2"""


def _parse(text, with_expiry):
    out = []
    for line in text.splitlines():
        f = line.split(",")
        ts = datetime.strptime(f[0], "%Y-%m-%d %H:%M:%S")
        n = 3 if with_expiry else 2
        prices = [float(x) for x in f[n : n + 4]]
        out.append((ts, *f[1:n], *prices, int(f[n + 4])))
    return rows(out)


def golden_archive(spark, csv_text=GOLDEN_CSV, name="Daily_2024_01_03"):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(f"{name}.csv", csv_text.replace("\n", "\r\n").encode("big5"))
    return spark.createDataFrame([(f"/landing/{name}.zip", buf.getvalue())], "path string, content binary")


def test_stage_bars(spark):
    bars = ops.ohlcv_bars(archive_ticks(golden_archive(spark)))
    got = bars.select("datetime", "commodity_id", "expired_date", *ops.bars.MEASURE_COLS)
    assert rows(got.collect()) == _parse(EXPECTED_STAGE, True)
    assert {r.run_date.isoformat() for r in bars.select("run_date").distinct().collect()} == {"2024-01-03"}


def test_main_rows(spark):
    bars = ops.ohlcv_bars(archive_ticks(golden_archive(spark)))
    main = ops.front_month_series(bars).drop("run_date")
    assert rows(main.collect()) == _parse(EXPECTED_MAIN, False)


def test_front_month_from_ticks_equals_stage_then_choice(spark):
    ticks = archive_ticks(golden_archive(spark))
    direct = ops.front_month_bars(ticks).drop("expired_date")
    via_stage = ops.front_month_series(ops.ohlcv_bars(ticks))
    assert rows(direct.collect()) == rows(via_stage.select(*direct.columns).collect())


def test_joined_measures_equal_the_fused_aggregate(spark):
    ticks = archive_ticks(golden_archive(spark))
    key = ["run_date", "datetime", "commodity_id", "expired_date"]
    frames = [ops.bar_open(ticks), ops.bar_high(ticks), ops.bar_low(ticks), ops.bar_close(ticks), ops.bar_volume(ticks)]
    joined = ops.align_measures(frames, key)
    fused = ops.bucket_measures(ticks)
    assert rows(joined.select(*fused.columns).collect()) == rows(fused.collect())
    assert len(rows(fused.collect())) == 9
