"""Bars and the front month on generated tick lines, against a plain-Python brute force.

The tick lines are made up by hypothesis: few products, expiries and minutes, so
ties on the same second, missing prices, repeated lines and several files occur.
"""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import rows
from tickloom import operators as ops

COLS = "source_file string, line_no bigint, txn_date string, commodity_id string, expired_date string, " \
    "txn_time string, price string, volume string, near_price string, far_price string, call_auction string"
BASE = datetime(2025, 3, 3, 23, 50)

tick = st.tuples(
    st.sampled_from(["Daily_2025_03_04.csv", "Daily_2025_03_05.csv"]),
    st.sampled_from(["NX ", "NX\t", "MNX"]),
    st.sampled_from(["202503", "202504 ", "202503W1"]),
    st.integers(0, 25 * 60),
    st.one_of(st.none(), st.sampled_from(["NA", ""]), st.integers(-5, 30).map(str)),
    st.integers(0, 9),
)


def _lines(spark, ticks):
    out = []
    for i, (f, cid, exp, sec, price, vol) in enumerate(ticks):
        t = BASE + timedelta(seconds=sec)
        out.append((f, i + 2, t.strftime("%Y%m%d"), cid, exp, t.strftime("%H%M%S"), price, str(vol), "-", "-", None))
    return spark.createDataFrame(out, COLS)


def _brute_bars(ticks):
    series = {}
    for i, (f, cid, exp, sec, price, vol) in enumerate(ticks):
        run = datetime.strptime(f[6:16], "%Y_%m_%d").date()
        p = None if price in (None, "NA", "") else float(price)
        t = BASE + timedelta(seconds=sec)
        series.setdefault((run, cid.strip(), exp.strip()), []).append((t, i + 2, p, vol))
    bars = []
    for (run, cid, exp), ts in series.items():
        ts.sort(key=lambda x: (x[0], x[1]))
        first = min(x[0] for x in ts).replace(second=0)
        last = max(x[0] for x in ts).replace(second=0)
        prev = (None, None, None, None)
        m = first
        while m <= last:
            inside = [x for x in ts if m <= x[0] < m + timedelta(minutes=1)]
            priced = [x[2] for x in inside if x[2] is not None]
            vol = sum(x[3] for x in inside)
            if priced:
                prev = (priced[0], max(priced), min(priced), priced[-1])
            bars.append((run, m, cid, exp, *prev, vol))
            m += timedelta(minutes=1)
    return bars


def _brute_front(bars):
    best = {}
    for b in bars:
        if len(b[3]) != 6:
            continue
        k = (b[0], b[1], b[2])
        if k not in best or b[3] < best[k][3]:
            best[k] = b
    return list(best.values())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(tick, min_size=1, max_size=40))
def test_bars_and_front_month_match_brute_force(spark, ticks):
    clean = ops.clean_ticks(_lines(spark, ticks))
    bars = _brute_bars(ticks)
    assert rows(ops.ohlcv_bars(clean).collect()) == rows(bars)
    assert rows(ops.front_month_bars(clean).collect()) == rows(_brute_front(bars))


# Trades carry a positive volume; a traded minute whose ticks all had volume 0
# would look like a filled minute to the fill_mismatch rule.
traded_tick = tick.map(lambda t: (*t[:5], t[5] + 1))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(traded_tick, min_size=1, max_size=40))
def test_bar_invariants_hold(spark, ticks):
    bars = ops.ohlcv_bars(ops.clean_ticks(_lines(spark, ticks)))
    assert ops.check_bar_invariants(bars).count() == 0
    recon = ops.volume_reconciliation(ops.clean_ticks(_lines(spark, ticks)), bars)
    assert recon.where("NOT matches").count() == 0
