"""Tick lines: missing markers, trimming, strict casts, failures, Big5 archives and CSV fields.

All tick lines here are made up for the tests.
"""

import io
import re
import zipfile

import pytest
from pyspark.errors import PythonException
from pyspark.sql.utils import AnalysisException

from tickloom import operators as ops
from tickloom import sources

COLS = "source_file string, line_no bigint, txn_date string, commodity_id string, expired_date string, " \
    "txn_time string, price string, volume string, near_price string, far_price string, call_auction string"
FILE = "Daily_2025_03_03.csv"


def lines(spark, *rows):
    full = [(FILE, i + 2, *r, *([None] * (9 - len(r)))) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, COLS)


def test_missing_markers_and_trimming(spark):
    df = lines(
        spark,
        ("20250303", "NX  ", "202503  ", "084500", "NA", "1"),
        ("20250303", "NX\t", "202503　", "084501", "NULL", "2"),
        ("20250303", " NX ", " 202503", "084502", "", "3"),
        ("20250303", "NX", "202503", "084503", "22150.5", "4"),
    )
    got = ops.clean_ticks(df).orderBy("line_no").collect()
    assert {(r.commodity_id, r.expired_date) for r in got} == {("NX", "202503")}
    assert [r.price for r in got] == [None, None, None, 22150.5]
    assert [r.volume for r in got] == [1, 2, 3, 4]


def test_unkeyed_lines_are_dropped_not_failed(spark):
    df = lines(
        spark,
        ("20250303", None, "202503", "084500", "1", "1"),
        ("20250303", "   ", "202503", "084500", "1", "1"),
        ("20250303", "NX", "NA", "084500", "1", "1"),
        (None, "NX", "202503", "084500", "1", "1"),
        ("20250303", "NX", "202503", "", "1", "1"),
        ("20250303", "NX", "202503", "084500", "1", "1"),
    )
    assert [r.line_no for r in ops.clean_ticks(df).collect()] == [7]
    reasons = {r.line_no: r.reason for r in ops.validate_ticks(df).collect()}
    assert reasons == {2: "missing_code", 3: "missing_code", 4: "missing_code", 5: "missing_time", 6: "missing_time"}


@pytest.mark.parametrize(
    "bad",
    [
        ("20250303", "NX", "202503", "084500", "-", "1"),
        ("20250303", "NX", "202503", "084500", "1", ""),
        ("20250303", "NX", "202503", "084500", "1", "1.0"),
        ("20250303", "NX", "202503", "256100", "1", "1"),
        ("20250230", "NX", "202503", "084500", "1", "1"),
        # A dropped line (no product) still fails the job when its volume is unreadable.
        ("20250303", None, "202503", "084500", "1", "x"),
    ],
)
def test_malformed_line_fails_the_job(spark, bad):
    df = lines(spark, ("20250303", "NX", "202503", "084500", "1", "1"), bad)
    with pytest.raises(Exception, match="malformed tick line"):
        ops.clean_ticks(df).collect()


def test_validate_reports_first_reason(spark):
    df = lines(
        spark,
        ("20250303", "NX", "202503", "084500", "x", "1.5"),
        ("20250303", "NX", "202503", "084500", "x", "1"),
        ("20250303", None, "202503", "999999", "1", "1"),
        ("20250303", "NX", "202503", "084500", None, "1"),
    )
    reasons = {r.line_no: r.reason for r in ops.validate_ticks(df).collect()}
    assert reasons == {2: "bad_volume", 3: "bad_price", 4: "bad_time"}


def test_event_time_and_casts(spark):
    df = lines(spark, ("20250303", "NX", "202503", "000000", "-35", "+7"), ("NA", "NX", "202503", "084500", "1", "1"))
    t = {r.line_no: r.txn_dt for r in ops.event_time(df).collect()}
    assert str(t[2]) == "2025-03-03 00:00:00" and t[3] is None
    m = {r.line_no: (r.price, r.volume) for r in ops.cast_measures(df).collect()}
    assert m[2] == (-35.0, 7)


def test_trim_keys_keeps_case_and_inner_characters(spark):
    df = lines(spark, ("20250303", "　 mx f\t", "  ", "084500", "1", "1"))
    r = ops.trim_keys(df).collect()[0]
    assert (r.commodity_id, r.expired_date) == ("mx f", "")


def test_identical_lines_each_count(spark):
    t = ("20250303", "NX", "202503", "084500", "10", "3")
    bars = ops.bucket_measures(ops.clean_ticks(lines(spark, t, t))).collect()
    assert len(bars) == 1 and bars[0].volume == 6


def test_first_tick_without_price_opens_with_next_price(spark):
    df = lines(
        spark,
        ("20250303", "NX", "202503", "084500", None, "5"),
        ("20250303", "NX", "202503", "084510", "11", "1"),
        ("20250303", "NX", "202503", "084520", "12", "1"),
        ("20250303", "NX", "202503", "084530", None, "1"),
    )
    b = ops.bucket_measures(ops.clean_ticks(df)).collect()[0]
    assert (b.open_price, b.close_price, b.volume) == (11.0, 12.0, 8)


def test_leading_unpriced_minute_stays_null_and_later_one_fills(spark):
    df = lines(
        spark,
        ("20250303", "NX", "202503", "084500", None, "1"),
        ("20250303", "NX", "202503", "084610", "11", "1"),
        ("20250303", "NX", "202503", "084800", None, "2"),
    )
    got = [(str(r.datetime)[11:16], r.open_price, r.volume) for r in ops.ohlcv_bars(ops.clean_ticks(df)).orderBy("datetime").collect()]
    assert got == [("08:45", None, 1), ("08:46", 11.0, 1), ("08:47", 11.0, 0), ("08:48", 11.0, 2)]


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def _archives(spark, content, name="Daily_2025_03_03.zip"):
    return spark.createDataFrame([(f"/landing/{name}", content)], "path string, content binary")


def test_unzip_decodes_big5_and_splits_lines(spark):
    # 許功 has 0x5C as its second byte in Big5; made-up text for the test.
    text = "head\r\n20250303,許功,202503,084500,1,1,-,-,\n\r\nlast\r"
    data = _zip({"Daily_2025_03_03.csv": text.encode("big5"), "notice.txt": b"x", "Daily_2025_03_03_old.csv": b"y"})
    got = sources.unzip_archives(_archives(spark, data)).orderBy("seq").collect()
    assert [r.line for r in got] == ["head", "20250303,許功,202503,084500,1,1,-,-,", "", "last"]
    assert [r.seq for r in got] == [1, 2, 3, 4]
    fields = sources.read_tick_csv(sources.unzip_archives(_archives(spark, data))).orderBy("seq").collect()
    assert [f.seq for f in fields] == [2, 4]
    assert fields[0].commodity_id == "許功" and fields[0].call_auction is None
    # A short line leaves its last fields NULL.
    assert fields[1].txn_date == "last" and fields[1].commodity_id is None


@pytest.mark.parametrize(
    "content",
    [b"not a zip", _zip({"other.csv": b"a"})],
)
def test_bad_archives_fail(spark, content):
    with pytest.raises((PythonException, Exception), match="ZIP|member"):
        sources.unzip_archives(_archives(spark, content)).collect()


def test_csv_fields_quotes_short_and_long_lines(spark):
    lines_df = spark.createDataFrame(
        [(None, 1, "header"), (None, 2, '20250303,"N,X",202503,084500,1,1'), (None, 3, "")],
        "run_date date, seq bigint, line string",
    )
    got = sources.read_tick_csv(lines_df).collect()
    assert len(got) == 1 and got[0].commodity_id == "N,X" and got[0].near_price is None
    too_long = spark.createDataFrame([(None, 2, "a,b,c,d,e,f,g,h,i,")], "run_date date, seq bigint, line string")
    with pytest.raises(Exception, match="more than nine fields"):
        sources.read_tick_csv(too_long).collect()


def test_header_only_archive_gives_empty_bars_with_schema(spark):
    from tickloom.plans import archive_ticks

    data = _zip({"Daily_2025_03_03.csv": "a,b\r\n".encode("big5")})
    bars = ops.ohlcv_bars(archive_ticks(_archives(spark, data)))
    assert bars.count() == 0
    assert bars.columns == ["run_date", "datetime", "commodity_id", "expired_date", "open_price", "high_price",
                            "low_price", "close_price", "volume"]


def test_no_analysis_error_on_empty_input(spark):
    try:
        ops.clean_ticks(lines(spark)).collect()
    except AnalysisException as e:
        pytest.fail(str(e))


def test_span_guard_fails_instead_of_flooding(spark):
    from datetime import timedelta

    df = lines(
        spark,
        ("20250303", "NX", "202503", "084500", "1", "1"),
        ("20250310", "NX", "202503", "084500", "1", "1"),
    )
    with pytest.raises(Exception, match="gap between bars longer than"):
        ops.ohlcv_bars(ops.clean_ticks(df), max_span=timedelta(days=2)).collect()
    assert ops.ohlcv_bars(ops.clean_ticks(df)).count() == 7 * 1440 + 1


def test_other_date_and_time_formats_read_the_same_wall_clock(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        # 2025-03-09 02:30 does not exist in New York; a wall-clock reading must not shift it.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = lines(spark, ("2025-03-09", "NX", "202503", "02:30:15", "1", "1"), ("2025-03-09", "NX", "202503", "02:61:00", "1", "1"))
        p = {r.line_no: r for r in ops.parse_tick_lines(df, date_format="yyyy-MM-dd", time_format="HH:mm:ss").collect()}
        assert str(p[2].txn_dt) == "2025-03-09 02:30:15" and not p[2].bad_time
        assert p[3].txn_dt is None and p[3].bad_time
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_monthly_code_length_is_a_parameter(spark):
    df = lines(spark, ("20250303", "NX", "2025M3", "084500", "1", "1"), ("20250303", "NX", "202503W1", "084500", "2", "1"))
    ticks = ops.clean_ticks(df)
    assert [r.expired_date for r in ops.front_month_bars(ticks).collect()] == ["2025M3"]
    assert [r.expired_date for r in ops.front_month_bars(ticks, code_length=8).collect()] == ["202503W1"]


def test_bars_do_not_depend_on_the_session_time_zone(spark):
    # Made-up ticks around the 2025-03-09 clock change in New York: 02:30 does not
    # exist there, but trade times are wall-clock values and are never converted.
    df = lines(
        spark,
        ("20250309", "NX", "202503", "015930", "10", "1"),
        ("20250309", "NX", "202503", "023000", "11", "1"),
        ("20250309", "NX", "202503", "023000", "9", "1"),
        ("20250309", "NX", "202503", "030010", "12", "1"),
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Asia/Taipei"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = ops.ohlcv_bars(ops.clean_ticks(df)).orderBy("datetime").collect()
            results.append([(str(r.datetime), r.open_price, r.close_price, r.volume) for r in got])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
    assert len(results[0]) == 62
    assert results[0][31] == ("2025-03-09 02:30:00", 11.0, 9.0, 2)


def test_reading_ticks_makes_methods_small_enough_to_be_compiled(spark, sf0001):
    # The JVM only interprets methods of 8000 bytes or more, many times slower.
    from tickloom import jobs

    for job in (jobs.clean_ticks, jobs.validate_ticks):
        text = job(spark, sf0001)._jdf.queryExecution().debug().codegenToSeq().toString()
        sizes = [int(n) for n in re.findall(r"ByteCodeStats\((\d+)", text)]
        assert sizes and max(sizes) < 8000
