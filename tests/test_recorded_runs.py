"""The two recorded runs of the windowing demos, rebuilt as small tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidal.operators import lateness, windows


def test_sessions_with_three_second_gap(spark):
    times = [1, 6, 14, 17, 22, 23, 31]
    df = spark.createDataFrame([("s1", i, t * 1000, 1) for i, t in enumerate(times)],
                               "id string, seq long, ts long, vc int")
    out = windows.gap_sessions(df, ["id"], "ts", 3000, aggs=[F.count(F.lit(1)).alias("cnt")],
                               width=4000)
    got = sorted((r.session_start // 1000, r.session_end // 1000, r.cnt) for r in out.collect())
    assert got == [(1, 4, 1), (6, 9, 1), (14, 20, 2), (22, 26, 2), (31, 34, 1)]


def test_late_data_with_allowed_lateness(spark):
    # arrival order and event times in seconds, one key
    times = [1, 10, 2, 2, 6, -1]
    df = spark.createDataFrame([("s1", i, t * 1000, 1) for i, t in enumerate(times)],
                               "id string, seq long, ts long, vc int")
    out = lateness.late_window_outputs(df, ["id"], 5000, 5000, 3000, windows.millis, width=2)
    final = {(r.window_start.second, r.cnt) for r in out["windows"].collect()}
    assert final == {(0, 3), (5, 1), (10, 1)}
    fired = sorted((r.window_start.second, r.fired_by, r.cnt) for r in out["firings"].collect()
                   if r.window_start.second == 0 and r.fired_by is not None)
    assert fired == [(0, 2, 2), (0, 3, 3)]
    late = [(r.seq, r.ts) for r in out["late"].collect()]
    assert late == [(5, -1000)]


def test_monotonic_watermark_drops_every_closed_window(spark):
    df = spark.createDataFrame([("s1", 0, 6000, 1), ("s1", 1, 1000, 1), ("s1", 2, 7000, 2)],
                               "id string, seq long, ts long, vc int")
    out = lateness.drop_late_windows(df, ["id"], 5000, 0, windows.millis, width=1)
    assert sorted((r.window_start.second, r.cnt) for r in out.collect()) == [(5, 2)]
