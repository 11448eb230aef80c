"""Pattern jobs against direct enumeration in Python on random small logs.

The logs are made up for the test: a few users, failures and successes with
repeated timestamps, some IPv6 addresses, and one user with most events.
"""

from __future__ import annotations

import random

import pytest

from tidal.plans import logins, orders


def _log(seed: int, n: int = 120):
    rnd = random.Random(seed)
    rows = []
    for seq in range(n):
        user = 1 if rnd.random() < 0.5 else rnd.randint(2, 5)
        kind = "fail" if rnd.random() < 0.6 else "success"
        ip = "2001:db8::1" if rnd.random() < 0.3 else f"192.0.2.{rnd.randint(1, 9)}"
        rows.append((user, ip, kind, rnd.randint(0, 40), seq))
    return rows


def _by_user(rows):
    users = {}
    for r in sorted(rows, key=lambda r: (r[3], r[4])):
        users.setdefault(r[0], []).append(r)
    return users


def _df(spark, rows):
    return spark.createDataFrame(rows, "user_id long, ip string, event_type string, "
                                       "event_time long, seq long")


def _fail_runs(rows, lo, hi, adjacent):
    out = set()
    for user, evs in _by_user(rows).items():
        if adjacent:
            groups, cur = [], []
            for e in evs:
                if e[2] == "fail":
                    cur.append(e)
                else:
                    groups.append(cur)
                    cur = []
            groups.append(cur)
        else:
            groups = [[e for e in evs if e[2] == "fail"]]
        for g in groups:
            for i in range(len(g)):
                for n in range(lo, (hi or len(g)) + 1):
                    if i + n <= len(g):
                        out.add((user, g[i][4], n, tuple(e[4] for e in g[i:i + n])))
    return out


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("lo,hi,adjacent", [(2, 4, False), (2, None, False), (2, None, True)])
def test_fail_runs(spark, seed, lo, hi, adjacent):
    rows = _log(seed)
    got = {(r.user_id, r.first_seq, r.n, tuple(r.seqs))
           for r in logins.fail_runs(_df(spark, rows), lo, hi, adjacent).collect()}
    assert got == _fail_runs(rows, lo, hi, adjacent)


@pytest.mark.parametrize("seed", [3, 4])
def test_pairs(spark, seed):
    rows = _log(seed)
    df = _df(spark, rows)
    fails_any, fail_success_any = set(), set()
    for user, evs in _by_user(rows).items():
        for i, a in enumerate(evs):
            for b in evs[i + 1:]:
                if a[2] == "fail" and b[2] == "fail":
                    fails_any.add((user, a[4], b[4]))
                if a[2] == "fail" and b[2] == "success":
                    fail_success_any.add((user, a[4], b[4]))
    assert {tuple(r) for r in logins.fail_pairs_any(df).collect()} == fails_any
    assert {tuple(r) for r in logins.fail_success_pairs_any(df).collect()} == fail_success_any


@pytest.mark.parametrize("seed", [5, 6])
def test_greedy_and_group(spark, seed):
    rows = _log(seed)
    df = _df(spark, rows)
    greedy, group = set(), set()
    for user, evs in _by_user(rows).items():
        fails = [i for i, e in enumerate(evs) if e[2] == "fail"]
        for k in range(len(fails)):
            for n in (2, 3):
                if k + n > len(fails):
                    continue
                last = fails[k + n - 1]
                if last + 1 >= len(evs):
                    continue
                nxt = evs[last + 1]
                if ":" in nxt[1] and (n == 3 or nxt[2] != "fail"):
                    greedy.add((user, evs[fails[k]][4], tuple(evs[f][4] for f in fails[k:k + n]), nxt[4]))
        occ = [(evs[i][4], evs[i + 1][4]) for i in range(len(evs) - 1)
               if evs[i][2] == "fail" and evs[i + 1][2] == "success"]
        for x, y in zip(occ, occ[1:]):
            group.add((user, x[0], x[1], y[0], y[1]))
    got = {(r.user_id, r.first_seq, tuple(r.loop_seqs), r.next_seq)
           for r in logins.greedy_fails_then_ipv6(df).collect()}
    assert got == greedy
    assert {tuple(r) for r in logins.repeated_fail_success(df).collect()} == group


@pytest.mark.parametrize("seed", [7, 8])
def test_bursts(spark, seed):
    rows = _log(seed)
    want = set()
    for user, evs in _by_user(rows).items():
        for i in range(len(evs)):
            for j in range(i + 1, len(evs)):
                run = evs[i:j + 1]
                if all(e[2] == "fail" for e in run) and run[-1][3] - run[0][3] < 2:
                    want.add((user, run[0][4], run[-1][4], len(run)))
    got = {(r.user_id, r.first_seq, r.last_seq, r.fails)
           for r in logins.fail_bursts(_df(spark, rows)).collect()}
    assert got == want


def test_order_timeouts(spark):
    # made-up order events: paid in time, paid too late, duplicated create, pay without create
    rows = [(1, "create", "", 0, 0), (1, "pay", "t1", 10, 1),
            (2, "create", "", 0, 2), (2, "pay", "t2", 15, 3),
            (3, "create", "", 0, 4), (3, "create", "", 5, 5),
            (4, "pay", "t4", 3, 6), (5, "create", None, 100, 7)]
    df = spark.createDataFrame(rows, "order_id long, event_type string, tx_id string, "
                                     "event_time long, seq long")
    out = orders.payment_timeouts(df, 15)
    assert {(r.order_id, r.create_seq) for r in out["paid"].collect()} == {(1, 0)}
    assert {(r.order_id, r.create_seq) for r in out["timeouts"].collect()} == {(2, 2), (3, 5), (5, 7)}


def test_reconciliation_pairs_in_order(spark):
    # made-up payments and receipts, one transaction id repeated on both sides
    pays = spark.createDataFrame(
        [(1, "pay", "tx", 5, 0), (2, "pay", "tx", 9, 1), (3, "pay", "", 1, 2), (4, "create", "tx", 1, 3)],
        "order_id long, event_type string, tx_id string, event_time long, seq long")
    receipts = spark.createDataFrame([("tx", "card", 7, 10), ("tx", None, 2, 11), ("tx", "bank", 20, 12)],
                                     "tx_id string, pay_channel string, event_time long, seq long")
    got = sorted((r.order_id, r.receipt_seq, r.pay_channel)
                 for r in orders.reconcile_payments(pays, receipts).collect())
    assert got == [(1, 11, None), (2, 10, "card")]
