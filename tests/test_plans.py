"""Physical plans: hot keys are split, filters and columns reach the scan, and
only size-checked tables are broadcast."""

from __future__ import annotations

import pytest

from tidal.operators import rolling
from tidal.plans import sensors, transforms


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_running_window_is_split_by_segment(spark, small):
    df = spark.read.parquet(f"{small}/sensor_readings.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(rolling.rolling_sum(df, width=50_000))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "windowspecdefinition(_k0" in plan and "_seg" in plan
    # the large side is shuffled once: the join's left child is the window itself,
    # whose input exchange already partitions by (key, segment)
    lines = plan.splitlines()
    join = next(i for i, line in enumerate(lines) if "SortMergeJoin" in line)
    left = lines[join + 1]
    assert "Exchange" not in left and ("Window" in left or "Project" in left)


def test_filter_and_columns_reach_the_scan(spark, small):
    plan = _plan(transforms.one_sensor(spark, small))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,sensor_9)]" in plan
    assert "ReadSchema: struct<seq:bigint,id:string,ts:bigint,vc:int>" in plan


def test_control_table_is_broadcast(spark, small):
    plan = _plan(sensors.rule_branches(spark, small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_counts_combine_before_the_shuffle(spark, small):
    plan = _plan(sensors.tumbling_sum(spark, small))
    assert plan.count("HashAggregate") >= 2


def test_tasks_that_combine_time_windows_grow_in_number(spark, small, monkeypatch):
    from tidal.operators import windows
    want = sensors.sliding_sum(spark, small)
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 200)
    tasks = -(-sensors.readings(spark, small).count() // 200)
    got = sensors.sliding_sum(spark, small)
    plan = _plan(got)
    assert any("REPARTITION_BY_NUM" in line and f", {tasks})" in line for line in plan.splitlines())
    assert plan.count("HashAggregate") >= 2
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


@pytest.mark.parametrize("job", [sensors.count_sliding_totals, sensors.count_window_pairs])
def test_count_windows_build_no_groups_in_memory(spark, small, job):
    plan = _plan(job(spark, small))
    assert "Aggregate" not in plan and plan.count("Exchange hashpartitioning") == 1


PYTHON_OPERATORS = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                    "AggregateInPandas", "FlatMapCoGroupsInPandas", "PythonDataSource")


def _native_jobs():
    from tidal.plans import logins, orders, shop, text
    return [sensors.running_sum, sensors.running_avg, sensors.running_max, sensors.running_max_by,
            sensors.running_reduce, sensors.total_changelog, sensors.cumulative_sum_by_time,
            sensors.named_window_aggregates, sensors.rows_frame_sum, sensors.time_range_sum,
            sensors.count_window_pairs, sensors.count_sliding_totals, sensors.event_sessions,
            sensors.dynamic_gap_sessions, sensors.watermark_windows, sensors.watermark_trace,
            sensors.refiring_windows, sensors.late_rows, sensors.level_jumps,
            sensors.first_seen_replay, sensors.silence_gaps, sensors.rule_branches,
            transforms.id_length, transforms.split_id, transforms.json_roundtrip,
            text.word_count, text.tokens, shop.hourly_pv_uv, shop.unique_visitors,
            logins.fail_runs_2_to_4, logins.fail_runs_until_success, logins.fail_next_success,
            logins.fail_followed_by_any_success, logins.fail_pair_combinations,
            logins.greedy_fail_loop, logins.fail_success_twice, logins.login_fail_bursts,
            orders.order_timeouts, orders.payment_reconciliation]


def _unpartitioned_window_over_scan(plan: str) -> bool:
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Window [" not in line or "windowspecdefinition(" not in line:
            continue
        spec = line.split("windowspecdefinition(", 1)[1]
        first_arg = spec.split(",", 1)[0]
        if "ASC" not in first_arg and "DESC" not in first_arg:
            continue  # partitioned
        for below in lines[i + 1:]:
            if "HashAggregate" in below:
                break  # the window runs over a small pre-aggregated summary
            if "FileScan" in below:
                return True
    return False


def test_busy_keys_never_meet_an_unpartitioned_window(spark, small, monkeypatch):
    from tidal.operators import segments
    monkeypatch.setattr(segments, "DEFAULT_ROWS_PER_SEGMENT", 150)
    offenders = [job.__name__ for job in _native_jobs()
                 if _unpartitioned_window_over_scan(_plan(job(spark, small)))]
    assert offenders == []


def test_native_jobs_stay_in_the_jvm(spark, small):
    offenders = [job.__name__ for job in _native_jobs()
                 if any(op in _plan(job(spark, small)) for op in PYTHON_OPERATORS)]
    assert offenders == []
