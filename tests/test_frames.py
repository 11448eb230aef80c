"""Moving frames and the join by latest event equal plain Python, with busy keys cut into pieces."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidal.operators import segments
from tidal.operators.frames import Frame, add_frames
from tidal.operators.windows import count_sliding, count_tumbling


def made_up_rows(seed: int, n: int = 600) -> list[tuple]:
    """One busy key, a null key, ties, null values and a stray time."""
    rnd = random.Random(seed)
    rows = [(rnd.choice(["busy", "busy", "busy", "a", "b", None]), rnd.randint(0, 900), i,
             rnd.choice([None, rnd.randint(-50, 50)])) for i in range(n)]
    return [*rows, ("busy", 10 ** 12, n, 5)]


def expected(rows: list[tuple], span: int, last: int) -> list[tuple]:
    out = []
    for key, time, tie, _ in rows:
        own = sorted((t, i, v) for k, t, i, v in rows if k == key)
        here = [(t, i) for t, i, _ in own].index((time, tie))
        near = [v for t, _, v in own if time - span <= t <= time and v is not None]
        few = [v for *_, v in own[max(0, here - last + 1):here + 1] if v is not None]
        before = [v for *_, v in own[:here] if v is not None]
        out.append((tie, sum(near) if near else None, len(near), max(near, default=None),
                    sum(few) if few else None, min(few, default=None), max(before, default=None), len(before)))
    return sorted(out)


@pytest.mark.parametrize("size,span,last", [(10_000, 20, 5), (50, 20, 5), (50, 0, 1), (50, 300, 2), (50, 3, 120)])
def test_frames_match_brute_force(spark, size, span, last):
    rows = made_up_rows(size + span)
    df = spark.createDataFrame(rows, "k string, t long, i long, v int")
    v = F.col("v")
    got = add_frames(df, ["k"], "t", "i", {
        "near": Frame("sum", v, span=span), "near_n": Frame("count", v, span=span), "near_max": Frame("max", v, span=span),
        "few": Frame("sum", v, rows=last), "few_min": Frame("min", v, rows=last),
        "top": Frame("max", v), "seen": Frame("count", v)}, rows_per_segment=size)
    assert got.columns[:4] == df.columns
    assert sorted(tuple(r)[2:3] + tuple(r)[4:] for r in got.collect()) == expected(rows, span, last)


def test_context_is_small_and_pieces_are_even(spark):
    """A stray time does not stretch the pieces, and few rows are copied into the next one."""
    from tidal.operators.frames import CONTEXT, with_context
    df = spark.range(20_000).select(F.lit("busy").alias("k"), F.col("id").alias("i"),
                                    F.when(F.col("id") == 7, 10 ** 15).otherwise(F.col("id")).alias("t"))
    segment = segments.plan_cuts(df, ["k"], F.col("t"), rows_per_segment=1000, apart=10)
    base = df.withColumns({segments.SEG: segment(F.col("t")), CONTEXT: F.lit(False)})
    sizes = with_context(base, ["k"], "t", "i", segment(F.col("t") + 10), 30).groupBy(segments.SEG).agg(
        F.count("*").alias("n"), F.count_if(CONTEXT).alias("copied")).toPandas()
    assert len(sizes) >= 10 and sizes["n"].max() <= 3000
    assert sizes["copied"].max() == 30


def test_one_shuffle_and_one_sort_serve_both_frames(spark):
    df = spark.createDataFrame(made_up_rows(1), "k string, t long, i long, v int")
    got = add_frames(df, ["k"], "t", "i", {"a": Frame("sum", F.col("v"), span=9), "b": Frame("sum", F.col("v"), rows=3),
                                           "c": Frame("max", F.col("v"))})
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1


def test_count_windows_across_cuts(spark):
    rows = [("hot" if seq % 5 else "b", seq, None if seq % 7 == 0 else seq) for seq in range(301)]
    df = spark.createDataFrame(rows, "id string, seq long, vc int")
    total = lambda part: sum(vc for _, _, vc in part if vc is not None) if any(vc is not None for _, _, vc in part) else None
    by_id = [[row for row in rows if row[0] == name] for name in ("hot", "b")]
    sliding = {(part[at][0], part[at][1], min(at + 1, 5), total(part[max(0, at - 4):at + 1]))
               for part in by_id for at in range(1, len(part), 2)}
    assert {tuple(r) for r in count_sliding(df, 5, 2, rows_per_segment=40).collect()} == sliding
    groups = {(part[at][0], at // 3 + 1, part[at][1], part[at + 2][1], total(part[at:at + 3]))
              for part in by_id for at in range(0, len(part) - 2, 3)}
    assert {tuple(r) for r in count_tumbling(df, 3, rows_per_segment=40).collect()} == groups
