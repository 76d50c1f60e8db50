"""Fetching from a file:// source, landing and extracting, the daily load, and the streaming load.

Archives are built here from made-up tick lines.
"""

import io
import os
import zipfile
from datetime import datetime

import pytest

from tests.helpers import rows
from tickloom import plans, sources, streaming
from tickloom.sources.tables import MainTable

HEADER = "日期,商品,月份,時間,價格,數量,近月,遠月,競價"


def _zip(day: str, body: list[str], extra: dict | None = None) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(f"Daily_{day}.csv", "\r\n".join([HEADER, *body]).encode("big5"))
        for name, data in (extra or {}).items():
            z.writestr(name, data)
    return buf.getvalue()


DAY1 = ["20250303,NX  ,202503  ,084500,100,1,-,-,", "20250303,NX  ,202503  ,084700,101,2,-,-,"]
# The second file re-sends the 08:47 minute (with another price) and adds 08:48.
DAY2 = ["20250303,NX  ,202503  ,084700,999,1,-,-,", "20250303,NX  ,202503  ,084800,201,3,-,-,"]


def _source(folder):
    os.makedirs(folder, exist_ok=True)
    files = {"Daily_2025_03_03.zip": _zip("2025_03_03", DAY1, {"notice.txt": b"made up"}),
             "Daily_2025_03_04.zip": _zip("2025_03_04", DAY2)}
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    return files


def _runs(spark, *stamps):
    return spark.createDataFrame(
        [(i, datetime.fromisoformat(s)) for i, s in enumerate(stamps)], "run_id bigint, logical_ts timestamp"
    )


def test_fetch_skips_or_fails_on_missing_dates(spark, tmp_dir):
    files = _source(os.path.join(tmp_dir, "src"))
    runs = _runs(spark, "2025-03-03T00:00:00+00:00", "2025-03-04T09:00:00+00:00", "2025-03-05T00:00:00+00:00")
    manifest = sources.run_manifest(runs)
    got = sources.fetch_archives(manifest, f"file://{tmp_dir}/src", os.path.join(tmp_dir, "land"), on_missing="skip")
    fetched = {r.path.rsplit("/", 1)[-1]: bytes(r.content) for r in got.collect()}
    assert fetched == files
    assert sorted(os.listdir(os.path.join(tmp_dir, "land"))) == sorted(files)
    with pytest.raises(Exception, match="Daily_2025_03_05.zip|No such file|not found"):
        sources.fetch_archives(manifest, f"file://{tmp_dir}/src", os.path.join(tmp_dir, "land2")).collect()


def test_download_extracts_members_next_to_the_archive(spark, tmp_dir):
    _source(os.path.join(tmp_dir, "src"))
    runs = _runs(spark, "2025-03-03T00:00:00+00:00")
    got = plans.download_daily_archive(runs, f"file://{tmp_dir}/src", os.path.join(tmp_dir, "land")).collect()
    assert [(r.archive_name, r.csv_name) for r in got] == [("Daily_2025_03_03.zip", "Daily_2025_03_03.csv")]
    assert bytes(got[0].csv_bytes).decode("big5").startswith(HEADER)
    assert sorted(os.listdir(os.path.join(tmp_dir, "land"))) == ["Daily_2025_03_03.csv", "Daily_2025_03_03.zip", "notice.txt"]


def _archives_df(spark, files, when):
    return spark.createDataFrame(
        [(f"/landing/{n}", when[n], len(d), d) for n, d in files.items()],
        "path string, modification_time timestamp, length bigint, content binary",
    )


EXPECTED_MAIN = [
    (datetime(2025, 3, 3, 8, 45), "NX", 100.0, 100.0, 100.0, 100.0, 1),
    (datetime(2025, 3, 3, 8, 46), "NX", 100.0, 100.0, 100.0, 100.0, 0),
    (datetime(2025, 3, 3, 8, 47), "NX", 101.0, 101.0, 101.0, 101.0, 2),
    (datetime(2025, 3, 3, 8, 48), "NX", 201.0, 201.0, 201.0, 201.0, 3),
]


def test_daily_load_missing_archive_policy(spark, tmp_dir):
    files = _source(os.path.join(tmp_dir, "src"))
    when = {n: datetime(2025, 3, 4) for n in files}
    runs = _runs(spark, "2025-03-03T00:00:00+00:00", "2025-03-04T00:00:00+00:00", "2025-03-06T00:00:00+00:00")
    main = MainTable(os.path.join(tmp_dir, "main"))
    args = dict(stage_path=os.path.join(tmp_dir, "stage"), bars_dir=os.path.join(tmp_dir, "bars"))
    with pytest.raises(FileNotFoundError):
        plans.daily_load(spark, runs, _archives_df(spark, files, when), main, **args)
    got = plans.daily_load(spark, runs, _archives_df(spark, files, when), main, on_missing="skip", **args)
    # The re-sent 08:47 line of 2025-03-03 in the second file loses to the first file's row.
    assert rows(got.collect()) == rows(EXPECTED_MAIN)
    visible = sorted(n for n in os.listdir(args["bars_dir"]) if not n.startswith("."))
    assert visible == ["futures_1min_2025_03_03.csv", "futures_1min_2025_03_04.csv"]
    again = plans.daily_load(spark, runs, _archives_df(spark, files, when), main, on_missing="skip", **args)
    assert rows(again.collect()) == rows(EXPECTED_MAIN)


def test_stream_load_takes_each_archive_once_across_restarts(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    first = {"Daily_2025_03_03.zip": _zip("2025_03_03", DAY1)}
    with open(os.path.join(landing, "Daily_2025_03_03.zip"), "wb") as f:
        f.write(first["Daily_2025_03_03.zip"])
    main = MainTable(os.path.join(tmp_dir, "main"))
    args = dict(main=main, checkpoint_dir=os.path.join(tmp_dir, "ckpt"), stage_path=os.path.join(tmp_dir, "stage"))
    after_first = streaming.archive_stream_load(spark, landing, **args)
    assert after_first.count() == 3
    with open(os.path.join(landing, "Daily_2025_03_04.zip"), "wb") as f:
        f.write(_zip("2025_03_04", DAY2))
    after_second = streaming.archive_stream_load(spark, landing, **args)
    assert rows(after_second.collect()) == rows(EXPECTED_MAIN)
    assert rows(streaming.archive_stream_load(spark, landing, **args).collect()) == rows(EXPECTED_MAIN)
