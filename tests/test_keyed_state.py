"""Keyed state operators against direct simulation."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest


def _simulate_rising(rows, delay_us):
    out = []
    for key in sorted({r[0] for r in rows}):
        last = due = armed = None
        for _, seq, vc, t in sorted((r for r in rows if r[0] == key and r[2] is not None),
                                    key=lambda r: r[1]):
            if due is not None and due <= t:
                out.append((key, armed, due))
                last = due = armed = None
            if last is None or vc > last:
                if due is None:
                    due, armed = t + delay_us, seq
            else:
                due = armed = None
            last = vc
        if due is not None:
            out.append((key, armed, due))
    return sorted(out)


def _random_levels(seed, n=1500):
    rnd = random.Random(seed)
    rows, t = [], 0
    for seq in range(n):
        t += rnd.choice([0, 200_000, 900_000, 2_000_000, 4_000_000])
        vc = None if rnd.random() < 0.05 else rnd.randint(0, 12)
        rows.append(("hot" if rnd.random() < 0.7 else rnd.choice(["a", "b"]), seq, vc, t))
    return rows


def test_python_steps_ship_after_plans_are_remembered(spark, small):
    """Jobs with executor-side Python keep working once segment plans are memoised."""
    from tidal.plans import sensors, transforms
    for _ in range(2):
        assert transforms.keyed_process_demo(spark, small).count() > 0
        assert sensors.rising_alerts(spark, small).count() > 0
        assert sensors.running_top3(spark, small).count() > 0
