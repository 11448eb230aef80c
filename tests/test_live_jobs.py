"""Live jobs give the same rows however the input is cut, and after stops.

All logins, readings and lines here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests.conftest import assert_same
from tidal.plans import live, text
from tidal.schemas import TABLES
from tidal.session import STATE_STORE, run_dir
from tidal.streaming import timed


def append(spark, base: str, table: str, rows: list[tuple], files: int) -> None:
    """Add ``rows`` to a table as several files, in order."""
    size = -(-len(rows) // files)
    for at in range(0, len(rows), size):
        spark.createDataFrame(rows[at:at + size], TABLES[table]).coalesce(1).write.mode("append").parquet(f"{base}/{table}.parquet")


def made_up_logins(count: int = 500) -> list[tuple]:
    rnd = random.Random(11)
    rows, now = [], 1_000_000
    for seq in range(count):
        now += rnd.choice([0, 0, 1, 1, 2, 5, 40])
        behind = rnd.choice([0, 0, 0, 1, 2, 3, 4, 9])
        rows.append((rnd.randrange(3), None, rnd.choice(["fail", "fail", "fail", "success"]), now - behind, seq))
        if rnd.random() < 0.02:
            now += 800
    # The last lock's user sends nothing more, but others do.
    now += 100
    rows += [(9, None, "fail", now + i, count + i) for i in range(3)] + [(8, None, "success", now + 2000, count + 3)]
    return rows


def made_up_readings(count: int = 500) -> list[tuple]:
    rnd = random.Random(12)
    rows, now = [], 1_000_000
    for seq in range(count):
        now += rnd.choice([0, 100, 900, 2500])
        time = now - rnd.choice([0, 0, 0, 3000, 6000, 9500, 11_000, 80_000])
        rows.append((seq, rnd.choice("ab"), time, rnd.choice([None, 1, 2, 3]), None))
        if rnd.random() < 0.1:
            rows[-1] = (seq, *rnd.choice(rows)[1:])
    return rows


def plain_lockouts(rows: list[tuple]) -> list[tuple]:
    users, latest, found = defaultdict(list), None, []
    for user, _, event, time, seq in rows:
        if latest is None or time >= latest - 3:
            users[user].append((time, seq, event))
        latest = max(latest or time, time)
    for user, events in users.items():
        events, counted, lock = sorted(events), [], None
        for time, seq, event in events:
            if lock and time < lock[1] + 900:
                lock[2] += 1
                continue
            if lock:
                found.append((user, *lock))
                counted, lock = [], None
            counted.append((time, event))
            if [e for _, e in counted[-3:]] == ["fail"] * 3 and time - counted[-3][0] < 60:
                lock = [seq, time, 0]
        if lock:
            found.append((user, *lock))
    return sorted(found)


def test_lockouts_equal_a_plain_walk_and_come_out_in_time(spark):
    rows = made_up_logins()
    base, work = run_dir(spark, "tables"), run_dir(spark, "work")
    append(spark, base, "login_log", rows[:300], 3)
    early = live.account_lockouts(spark, base, work, files=1, ended=False).count()
    append(spark, base, "login_log", rows[300:], 3)
    # User 9's lock is over although only another user's event says how late it is.
    running = live.account_lockouts(spark, base, work, files=1, ended=False)
    assert 0 < early < running.count() and running.where("user_id = 9").count() == 1
    got = [(r["user_id"], r["locked_seq"], int(r["locked_time"].timestamp()), r["blocked"])
           for r in live.account_lockouts(spark, base, work).collect()]
    assert sorted(got) == plain_lockouts(rows) and len(got) > 5
    latest, late = rows[0][3], 0
    for *_, time, _ in rows:
        late, latest = late + (time < latest - 3), max(latest, time)
    assert timed.late_events(spark, work).count() == late > 0


@pytest.mark.parametrize("job,table,rows", [
    (live.login_fail_bursts, "login_log", made_up_logins()), (live.window_firings, "sensor_readings", made_up_readings()),
    (live.clean_minute_stats, "sensor_readings", made_up_readings())], ids=["bursts", "firings", "minutes"])
def test_batches_and_stops_change_nothing(spark, job, table, rows):
    whole = run_dir(spark, "tables")
    append(spark, whole, table, rows, 1)
    want = job(spark, whole).toPandas()
    base, work = run_dir(spark, "tables"), run_dir(spark, "work")
    append(spark, base, table, rows[:250], 2)
    before = job(spark, base, work, files=1, ended=False).toPandas()
    append(spark, base, table, rows[250:], 2)
    got = job(spark, base, work, files=1).toPandas()
    assert 0 < len(before) < len(got)
    assert_same(got, want)


@pytest.mark.parametrize("job,table,rows", [
    (live.account_lockouts, "login_log", made_up_logins()), (live.login_fail_bursts, "login_log", made_up_logins()),
    (live.window_firings, "sensor_readings", made_up_readings())], ids=["lockouts", "bursts", "firings"])
def test_timers_need_no_setting_of_the_session(spark, job, table, rows):
    base, ours = run_dir(spark, "tables"), spark.conf.get(STATE_STORE)
    append(spark, base, table, rows, 1)
    want = job(spark, base).toPandas()
    default = ours.replace("RocksDB", "HDFSBacked")
    spark.conf.set(STATE_STORE, default)
    try:
        assert_same(job(spark, base).toPandas(), want)
        assert spark.conf.get(STATE_STORE) == default
    finally:
        spark.conf.set(STATE_STORE, ours)
