"""The segmented scan equals a plain per-key window for any segment width,
including a hot key, null values, ties and an empty table."""

from __future__ import annotations

import random

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidal.operators.segments import positions, running, segment_of


def _frame(spark, rows):
    return spark.createDataFrame(rows, "k string, seq long, v int")


def _plain(df, kind, inclusive=True, reverse=False):
    order = F.col("seq").desc() if reverse else F.col("seq")
    w = Window.partitionBy("k").orderBy(order)
    w = w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    fn = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count}[kind]
    return df.withColumn("r", fn("v").over(w))


def _compare(spark, rows, width, kind, inclusive=True, reverse=False):
    df = _frame(spark, rows)
    got = running(df, ["k"], ["seq"], segment_of("seq", width), {"r": (kind, F.col("v"))},
                  inclusive=inclusive, reverse=reverse).select("k", "seq", "r")
    want = _plain(df, kind, inclusive, reverse).select("k", "seq", "r")
    g = got.toPandas().sort_values("seq").reset_index(drop=True)
    w = want.toPandas().sort_values("seq").reset_index(drop=True)
    pd.testing.assert_frame_equal(g, w, check_dtype=False)


def _rows(seed, n=300):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 5)}"
        value = None if rnd.random() < 0.1 else rnd.randint(-20, 20)
        out.append((key, i * 3 + rnd.randint(0, 2), value))
    return out


@settings(max_examples=12, deadline=None)
@given(seed=st.integers(0, 10_000), width=st.sampled_from([1, 7, 50, 10_000]),
       kind=st.sampled_from(["sum", "max", "min", "count"]), inclusive=st.booleans(),
       reverse=st.booleans())
def test_running_matches_plain_window(spark, seed, width, kind, inclusive, reverse):
    _compare(spark, _rows(seed), width, kind, inclusive, reverse)


def test_positions_are_dense_per_key(spark):
    df = _frame(spark, _rows(3))
    pos = positions(df, ["k"], ["seq"], segment_of("seq", 11)).toPandas()
    for _, g in pos.groupby("k"):
        assert sorted(g.sort_values("seq")["pos"]) == list(range(1, len(g) + 1))
        assert list(g.sort_values("seq")["pos"]) == list(range(1, len(g) + 1))


def test_peers_share_a_value(spark):
    rows = [("a", 1, 1), ("a", 1, 2), ("a", 2, 4), ("a", 5, None), ("a", 5, 8)]
    df = spark.createDataFrame(rows, "k string, ts long, v int")
    got = running(df, ["k"], ["ts"], segment_of("ts", 2), {"c": ("sum", F.col("v"))}, peers=True)
    assert sorted(r.c for r in got.collect()) == [3, 3, 7, 15, 15]


def test_empty_input(spark):
    df = _frame(spark, [])
    assert running(df, ["k"], ["seq"], segment_of("seq", 5), {"r": ("sum", F.col("v"))}).count() == 0


def _merge_brute(rows):
    out = []
    for key in sorted({r[0] for r in rows}):
        spans = sorted((s, e) for k, s, e in rows if k == key)
        cur = None
        for s, e in spans:
            if cur is not None and s <= cur[1]:
                cur = (cur[0], max(cur[1], e), cur[2] + 1)
            else:
                if cur is not None:
                    out.append((key, *cur))
                cur = (s, e, 1)
        out.append((key, *cur))
    return sorted(out)


@settings(max_examples=10, deadline=None)
@given(seed=st.integers(0, 10_000), width=st.sampled_from([1, 5, 40, 100_000]))
def test_merge_intervals_matches_brute_force(spark, seed, width):
    from tidal.operators.windows import merge_intervals
    rnd = random.Random(seed)
    rows = []
    for _ in range(200):
        key = "hot" if rnd.random() < 0.5 else rnd.choice(["a", "b"])
        s = rnd.randint(0, 400)
        rows.append((key, s, s + (rnd.randint(50, 120) if rnd.random() < 0.05 else rnd.randint(0, 6))))
    df = spark.createDataFrame(rows, "k string, s long, e long")
    got = merge_intervals(df, ["k"], "s", "e", aggs=[F.count(F.lit(1)).alias("n")], width=width)
    assert sorted(tuple(r) for r in got.select("k", "session_start", "session_end", "n").collect()) \
        == _merge_brute(rows)


def test_only_hot_keys_are_split(spark):
    from tidal.operators.segments import plan_segments
    rows = [("hot", i, 1) for i in range(4000)] + [(f"c{i % 50}", 4000 + i, 1) for i in range(1000)]
    df = spark.createDataFrame(rows, "k string, seq long, v int")
    seg = plan_segments(df, ["k"], "seq", rows_per_segment=500)
    per_key = {r.k: r.n for r in df.withColumn("s", seg).groupBy("k").agg(
        F.countDistinct("s").alias("n")).collect()}
    assert per_key["hot"] >= 4
    assert all(n == 1 for k, n in per_key.items() if k != "hot")
    got = running(df, ["k"], ["seq"], seg, {"r": ("count", F.col("v"))})
    assert got.where(F.col("k") == "hot").agg(F.max("r")).first()[0] == 4000


def test_stray_order_value_leaves_segments_even(spark):
    from tidal.operators.segments import plan_segments

    df = spark.range(20_000).select(
        F.lit("busy").alias("k"), F.when(F.col("id") == 7, 10 ** 15).otherwise(F.col("id")).alias("seq"))
    sizes = df.groupBy(plan_segments(df, ["k"], "seq", rows_per_segment=1000).alias("s")).count().toPandas()["count"]
    assert sizes.max() <= 3000


def test_grown_input_is_sized_afresh(spark, tmp_path):
    from tidal.operators.segments import plan_segments

    path = str(tmp_path / "rows")
    count = lambda: (lambda df: df.select(plan_segments(df, ["k"], "seq", rows_per_segment=1000)).distinct().count())(
        spark.read.parquet(path))
    rows = lambda n: spark.range(n).select(F.lit("busy").alias("k"), F.col("id").alias("seq"))
    rows(10).write.parquet(path)
    assert count() == 1
    rows(20_000).write.mode("append").parquet(path)
    assert count() >= 10
