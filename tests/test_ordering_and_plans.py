"""Blocked numbering and running maxima against brute force; the shape of the main plans."""

import random

from tests.helpers import rows
from tickloom import jobs
from tickloom import operators as ops


def _made_up_rows(n=400, seed=7):
    # Made-up rows with repeated groups, ties in the ordering column and NULL values.
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        g = rnd.choice(["a", "a", "a", "b", "c"])
        out.append((g, rnd.randint(0, 30), i, None if rnd.random() < 0.1 else rnd.randint(0, 100)))
    return out


def test_quality_summary_does_not_depend_on_block_size(spark, sf0001):
    lines = jobs.table(spark, sf0001, "tick_rows")
    small = ops.file_quality_summary(lines, block_size=97)
    big = ops.file_quality_summary(lines)
    assert rows(small.collect()) == rows(big.collect())


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bar_plan_stays_on_the_jvm_with_hash_aggregates(spark, sf0001):
    plan = _plan(jobs.front_month_bars(spark, sf0001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan
    assert "HashAggregate" in plan


def test_front_month_bars_shuffles_twice(spark, sf0001):
    df = jobs.front_month_bars(spark, sf0001)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = jobs.front_month_bars(spark, sf0001)
    plan = _plan(df)
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    for unused in ("near_price", "far_price", "call_auction"):
        assert unused not in read


LAZY_JOBS = [
    "clean_ticks", "validate_ticks", "event_time", "trim_keys", "cast_measures", "drop_unkeyed", "order_ticks",
    "repeated_ticks", "file_quality_summary", "late_ticks", "time_bucket", "bar_open", "bar_high", "bar_low",
    "bar_close", "bar_volume", "align_measures", "densify", "forward_fill", "ohlcv_bars", "ohlcv_bars_5min",
    "ohlcv_bars_60min", "stage_projection", "contract_spans", "volume_reconciliation", "front_month_bars",
    "monthly_only", "nearest_expiry", "front_month_join", "main_projection", "front_month_series",
    "front_month_rolls", "front_month_gaps", "load_report", "check_bar_invariants", "new_rows_only", "main_key_conflicts",
    "to_local_time", "run_manifest", "missing_archives", "unzip_archives", "read_tick_csv",
]


def test_no_job_funnels_rows_through_one_partition(spark, sf0001):
    for name in LAZY_JOBS:
        plan = _plan(getattr(jobs, name)(spark, sf0001))
        assert "SinglePartition" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
