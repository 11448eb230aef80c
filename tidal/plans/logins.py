"""Pattern jobs over the login log: failed-login patterns, bursts and recovery.

Every job keys by ``user_id`` and orders a user's events by ``(event_time, seq)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidal.operators import patterns as P
from tidal.operators.frames import Frame, add_frames
from tidal.operators.lateness import drop_late_events
from tidal.operators.segments import join_on
from tidal.sources.tables import read_table

FAIL = P.field_is("event_type", "fail")
SUCCESS = P.field_is("event_type", "success")


def logins(spark: SparkSession, base: str) -> DataFrame:
    """The login log with its declared schema."""
    return read_table(spark, base, "login_log")


def login_events(df: DataFrame, width: int | None = None) -> P.Events:
    """Login events keyed by user, ordered by event time then arrival."""
    return P.Events(df, keys=["user_id"], time="event_time", seq="seq",
                    fields=["event_type", "ip"], width=width)


def fail_stage(df: DataFrame) -> DataFrame:
    """One named stage, every failed login, projected per match."""
    return P.single(login_events(df), FAIL).select(
        "user_id", "seq", F.timestamp_seconds("event_time").alias("event_time"), "ip")


def combined_condition(df: DataFrame) -> DataFrame:
    """``where(fail).where(ip in the documentation range).or_(ip is null)``."""
    cond = P.Condition(FAIL).where(lambda at: at("ip").startswith("203.0.113.")) \
        .or_(lambda at: at("ip").isNull())
    return P.single(login_events(df), cond).select("user_id", "seq", "event_type", "ip")


def fail_then_success(df: DataFrame, within: int | None = None) -> DataFrame:
    """A failure directly followed by a success (optionally under ``within`` seconds)."""
    return P.strict_next(login_events(df), FAIL, SUCCESS, within).drop("a_time")


def fail_not_followed_by_success(df: DataFrame) -> DataFrame:
    """Failures whose next event of the user exists and is not a success."""
    return P.not_next(login_events(df), FAIL, SUCCESS)


def success_with_optional_fail(df: DataFrame) -> DataFrame:
    """Each success alone and, when a failure directly precedes it, with that failure."""
    return P.optional_then(login_events(df), FAIL, SUCCESS)


def consecutive_fails(df: DataFrame) -> DataFrame:
    """Pairs of adjacent failures of a user (strict contiguity, overlapping)."""
    res = P.strict_next(login_events(df), FAIL, FAIL)
    return res.select("user_id", "a_seq", "b_seq")


def first_success_after_fail(df: DataFrame) -> DataFrame:
    """Each failure with the user's first later success (events between skipped)."""
    res = P.followed_by(login_events(df), FAIL, SUCCESS)
    return res.where(F.col("b_seq").isNotNull()).select("user_id", "a_seq", "b_seq")


def fail_recovery(df: DataFrame, within: int = 60) -> dict[str, DataFrame]:
    """Failures recovered by a success within ``within`` seconds, and expired ones."""
    return P.followed_by_within(login_events(df), FAIL, SUCCESS, within)


def _fail_positions(df: DataFrame, width: int | None = None) -> tuple[P.Events, DataFrame]:
    ev = login_events(df, width)
    counted = ev.with_counts({"fpos": P.holds(FAIL), "apos": F.lit(True)})
    return ev, counted


def fail_runs(df: DataFrame, min_len: int, max_len: int | None,
              adjacent: bool = False) -> DataFrame:
    """Runs of failures: ``min_len`` to ``max_len`` consecutive among a user's
    failures (other events skipped), or, with ``adjacent``, with no other event
    of the user between them (a success ends the run and is not part of it)."""
    _, counted = _fail_positions(df)
    fails = counted.where(F.col("event_type") == "fail")
    if adjacent:
        fails = fails.withColumn("_island", F.col("apos") - F.col("fpos"))
        return P.runs(fails, ["user_id"], "fpos", "seq", min_len, max_len, island="_island")
    return P.runs(fails, ["user_id"], "fpos", "seq", min_len, max_len)


def fail_pairs_any(df: DataFrame) -> DataFrame:
    """Every ordered pair of a user's failures, other failures between allowed."""
    ev = login_events(df)
    before = ev.with_counts({"_fb": P.holds(FAIL)}, inclusive=False)
    counted = ev.with_counts({"_fa": P.holds(FAIL)}, inclusive=False, df=before, reverse=True)
    fails = counted.where(F.col("event_type") == "fail")
    left = fails.select("user_id", F.col("seq").alias("a_seq"), (F.col("_fb") + 1).alias("_at"), "_fa")
    right = fails.select("user_id", (F.col("_fb") + 1).alias("_bpos"), F.col("seq").alias("b_seq"))
    return P.pairs_after(left, right, ["user_id"], "_at", "_fa", "_bpos") \
        .select("user_id", "a_seq", "b_seq")


def fail_success_pairs_any(df: DataFrame) -> DataFrame:
    """Every failure with every later success of the same user."""
    ev = login_events(df)
    before = ev.with_counts({"_sb": P.holds(SUCCESS)}, inclusive=False)
    counted = ev.with_counts({"_sa": P.holds(SUCCESS)}, inclusive=False, df=before, reverse=True)
    succ = counted.where(F.col("event_type") == "success").select(
        "user_id", (F.col("_sb") + 1).alias("_spos"), F.col("seq").alias("b_seq"))
    fails = counted.where(F.col("event_type") == "fail").select(
        "user_id", F.col("seq").alias("a_seq"), "_sb", "_sa")
    return P.pairs_after(fails, succ, ["user_id"], "_sb", "_sa", "_spos") \
        .select("user_id", "a_seq", "b_seq")


def greedy_fails_then_ipv6(df: DataFrame, low: int = 2, high: int = 3) -> DataFrame:
    """``low``..``high`` failures (consecutive among failures), then strictly the
    next event with an IPv6 address; a shorter loop is invalid when the next
    event is itself a failure, since the greedy loop must take it."""
    ev = login_events(df)
    with_next = ev.with_next("nxt")
    loops = fail_runs(df, low, high)
    nxt = with_next.select(F.col("seq").alias("_last"), "nxt")
    matched = loops.withColumn("_last", F.element_at("seqs", -1))
    matched = join_on(matched, nxt, ["_last"], how="inner")
    ok = (F.col("nxt").isNotNull() & F.coalesce(F.col("nxt.ip").contains(":"), F.lit(False))
          & ((F.col("n") >= high) | (F.col("nxt.event_type") != "fail")))
    return matched.where(ok).select("user_id", "first_seq", F.col("seqs").alias("loop_seqs"),
                                    F.col("nxt.s").alias("next_seq"))


def repeated_fail_success(df: DataFrame) -> DataFrame:
    """A fail-then-success pair followed (relaxed) by the next such pair."""
    ev = login_events(df)
    pairs = P.strict_next(ev, FAIL, SUCCESS)
    occ = P.Events(pairs.select("user_id", F.col("a_seq").alias("seq"), "b_seq",
                                F.col("a_time").alias("event_time")),
                   keys=["user_id"], time="event_time",
                   seq="seq", fields=["b_seq"])
    res = occ.with_next("nx")
    return res.where(F.col("nx").isNotNull()).select(
        "user_id", F.col("seq").alias("a1_seq"), F.col("b_seq").alias("b1_seq"),
        F.col("nx.s").alias("a2_seq"), F.col("nx.b_seq").alias("b2_seq"))


def fail_bursts(df: DataFrame, span: int = 2, min_fails: int = 2) -> DataFrame:
    """Runs of ``min_fails`` or more adjacent failures whose last minus first
    time is under ``span`` seconds; every such run, nested ones included.

    Failures are grouped into islands of adjacent failures; candidate run ends
    are found with a band join on ``(user, island, time bucket)`` where buckets
    are ``span`` wide, so each start meets only the failures of its own and the
    next bucket.
    """
    _, counted = _fail_positions(df)
    fails = counted.where(F.col("event_type") == "fail") \
        .withColumn("_island", F.col("apos") - F.col("fpos")) \
        .withColumn("_bucket", F.floor(F.col("event_time") / span))
    starts = fails.select("user_id", "_island", F.col("fpos").alias("_ipos"),
                          F.col("seq").alias("first_seq"), F.col("event_time").alias("_t0"),
                          F.explode(F.array(F.col("_bucket"), F.col("_bucket") + 1)).alias("_bucket"))
    ends = fails.select("user_id", "_island", "_bucket", F.col("fpos").alias("_jpos"),
                        F.col("seq").alias("last_seq"), F.col("event_time").alias("_t1"))
    pairs = starts.join(ends, ["user_id", "_island", "_bucket"]).where(
        (F.col("_jpos") - F.col("_ipos") + 1 >= min_fails) & (F.col("_t1") - F.col("_t0") < span))
    return pairs.select("user_id", "first_seq", "last_seq",
                        (F.col("_jpos") - F.col("_ipos") + 1).cast("int").alias("fails"),
                        F.timestamp_seconds("_t0").alias("first_time"),
                        F.timestamp_seconds("_t1").alias("last_time"))


def fail_bursts_on_time(df: DataFrame, delay: int = 3, span: int = 2) -> DataFrame:
    """Bursts among the events a ``delay``-second watermark keeps, in arrival order."""
    return fail_bursts(drop_late_events(df, delay, order="seq", time="event_time"), span)


# --- jobs: (spark, base) -> DataFrame -------------------------------------------


def failed_logins(spark: SparkSession, base: str) -> DataFrame:
    """Every failed login as a single-stage match."""
    return fail_stage(logins(spark, base))


def condition_matches(spark: SparkSession, base: str) -> DataFrame:
    """Logins meeting (failure and documentation-range address) or no address."""
    return combined_condition(logins(spark, base))


def fail_runs_2_to_4(spark: SparkSession, base: str) -> DataFrame:
    """Every run of two to four consecutive failures among a user's failures."""
    return fail_runs(logins(spark, base), 2, 4)


def fail_runs_2_or_more(spark: SparkSession, base: str) -> DataFrame:
    """Every run of two or more consecutive failures among a user's failures."""
    return fail_runs(logins(spark, base), 2, None)


def fail_runs_until_success(spark: SparkSession, base: str) -> DataFrame:
    """Every run of two or more adjacent failures, a success ending the run."""
    return fail_runs(logins(spark, base), 2, None, adjacent=True)


def fail_next_success(spark: SparkSession, base: str) -> DataFrame:
    """A failure directly followed by a success, with the gap in seconds."""
    return fail_then_success(logins(spark, base)).select("user_id", "a_seq", "b_seq", "gap_s")


def fail_next_success_within(spark: SparkSession, base: str, within: int = 3) -> DataFrame:
    """A failure directly followed by a success less than ``within`` seconds later."""
    return fail_then_success(logins(spark, base), within).select("user_id", "a_seq", "b_seq", "gap_s")


def fail_followed_by_success(spark: SparkSession, base: str) -> DataFrame:
    """Each failure with the user's first later success."""
    return first_success_after_fail(logins(spark, base))


def fail_followed_by_any_success(spark: SparkSession, base: str) -> DataFrame:
    """Each failure with every later success of the user."""
    return fail_success_pairs_any(logins(spark, base))


def fail_not_next_success(spark: SparkSession, base: str) -> DataFrame:
    """Failures whose next event exists and is not a success."""
    return fail_not_followed_by_success(logins(spark, base))


def adjacent_fail_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of failures with no other event of the user between them."""
    return consecutive_fails(logins(spark, base))


def fail_pair_combinations(spark: SparkSession, base: str) -> DataFrame:
    """Every ordered pair of a user's failures."""
    return fail_pairs_any(logins(spark, base))


def greedy_fail_loop(spark: SparkSession, base: str) -> DataFrame:
    """Two or three failures taken greedily, then strictly an IPv6 login."""
    return greedy_fails_then_ipv6(logins(spark, base))


def optional_fail_before_success(spark: SparkSession, base: str) -> DataFrame:
    """Successes optionally preceded directly by a failure, both forms."""
    return success_with_optional_fail(logins(spark, base))


def fail_success_twice(spark: SparkSession, base: str) -> DataFrame:
    """A fail-then-success pair and the user's next such pair."""
    return repeated_fail_success(logins(spark, base))


def recovery_or_timeout(spark: SparkSession, base: str, within: int = 60) -> DataFrame:
    """Matched recoveries and timed-out failures, the two outputs stacked."""
    out = fail_recovery(logins(spark, base), within)
    return out["matched"].unionByName(out["timeouts"])


def login_fail_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Runs of two or more adjacent failures within two seconds."""
    return fail_bursts(logins(spark, base))


def login_fail_bursts_on_time(spark: SparkSession, base: str) -> DataFrame:
    """Failed-login bursts among the events a 3-second watermark keeps."""
    return fail_bursts_on_time(logins(spark, base))


def risk_features(df: DataFrame, span_s: int = 60, attempts: int = 5) -> DataFrame:
    """What a risk score needs to know at each login attempt: the user's failures of the last
    ``span_s`` seconds, those among the last ``attempts`` events, and how long ago the user
    last succeeded before."""
    fail = F.when(F.col("event_type") == "fail", 1)
    out = add_frames(df, ["user_id"], "event_time", "seq", {
        "fails_minute": Frame("count", fail, span=span_s),
        "fails_last5": Frame("count", fail, rows=attempts),
        "_success": Frame("max", F.when(F.col("event_type") == "success", F.col("event_time"))),
    })
    return out.select("seq", "user_id", "fails_minute", "fails_last5",
                      (F.col("event_time") - F.col("_success")).alias("seconds_since_success"))


def login_risk_features(spark: SparkSession, base: str) -> DataFrame:
    """Recent failures and time since the last success, for every login attempt."""
    return risk_features(logins(spark, base))


# --- reference SQL (DuckDB dialect, tables as views under their names) -------------
# Brute-force statements of each pattern: plain per-user windows and self-joins.

_W = "PARTITION BY user_id ORDER BY event_time, seq"
_NEXT = f"""
WITH o AS (SELECT *, lead(seq) OVER w AS nseq, lead(event_type) OVER w AS ntype,
                  lead(event_time) OVER w AS ntime, lead(ip) OVER w AS nip,
                  lag(seq) OVER w AS pseq, lag(event_type) OVER w AS ptype
           FROM login_log WINDOW w AS ({_W}))"""
_AFTER = "(b.event_time > a.event_time OR (b.event_time = a.event_time AND b.seq > a.seq))"
_FAILS = f"""
WITH f AS (SELECT user_id, seq, event_time,
                  row_number() OVER (PARTITION BY user_id ORDER BY event_time, seq) AS rn
           FROM login_log WHERE event_type = 'fail')"""

FAILED_LOGINS_SQL = """
SELECT user_id, seq, make_timestamp(event_time * 1000000) AS event_time, ip
FROM login_log WHERE event_type = 'fail'"""

CONDITION_MATCHES_SQL = """
SELECT user_id, seq, event_type, ip FROM login_log
WHERE (event_type = 'fail' AND starts_with(ip, '203.0.113.')) OR ip IS NULL"""

FAIL_NEXT_SUCCESS_SQL = _NEXT + """
SELECT user_id, seq AS a_seq, nseq AS b_seq, ntime - event_time AS gap_s
FROM o WHERE event_type = 'fail' AND ntype = 'success'"""

FAIL_NEXT_SUCCESS_WITHIN_SQL = FAIL_NEXT_SUCCESS_SQL + " AND ntime - event_time < 3"

FAIL_NOT_NEXT_SUCCESS_SQL = _NEXT + """
SELECT user_id, seq, nseq AS next_seq FROM o
WHERE event_type = 'fail' AND nseq IS NOT NULL AND ntype <> 'success'"""

ADJACENT_FAIL_PAIRS_SQL = _NEXT + """
SELECT user_id, seq AS a_seq, nseq AS b_seq FROM o WHERE event_type = 'fail' AND ntype = 'fail'"""

OPTIONAL_FAIL_SQL = _NEXT + """
SELECT user_id, seq AS b_seq, false AS has_a, CAST(NULL AS BIGINT) AS a_seq
FROM o WHERE event_type = 'success'
UNION ALL
SELECT user_id, seq, true, pseq FROM o WHERE event_type = 'success' AND ptype = 'fail'"""

FOLLOWED_BY_SQL = f"""
SELECT user_id, a_seq, b_seq FROM (
  SELECT user_id, seq AS a_seq, event_type,
         first_value(CASE WHEN event_type = 'success' THEN seq END IGNORE NULLS)
           OVER ({_W} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS b_seq
  FROM login_log)
WHERE event_type = 'fail' AND b_seq IS NOT NULL"""

FOLLOWED_BY_ANY_SQL = f"""
SELECT a.user_id, a.seq AS a_seq, b.seq AS b_seq
FROM login_log a JOIN login_log b ON a.user_id = b.user_id AND {_AFTER}
WHERE a.event_type = 'fail' AND b.event_type = 'success'"""

COMBINATIONS_SQL = f"""
SELECT a.user_id, a.seq AS a_seq, b.seq AS b_seq
FROM login_log a JOIN login_log b ON a.user_id = b.user_id AND {_AFTER}
WHERE a.event_type = 'fail' AND b.event_type = 'fail'"""

RUNS_2_TO_4_SQL = _FAILS + """
SELECT a.user_id, a.seq AS first_seq, CAST(n AS INTEGER) AS n, list(b.seq ORDER BY b.rn) AS seqs
FROM f a, range(2, 5) r(n), f b
WHERE b.user_id = a.user_id AND b.rn BETWEEN a.rn AND a.rn + n - 1
GROUP BY a.user_id, a.seq, n HAVING count(*) = n"""

RUNS_2_OR_MORE_SQL = _FAILS + """
SELECT a.user_id, a.seq AS first_seq, CAST(e.rn - a.rn + 1 AS INTEGER) AS n,
       list(b.seq ORDER BY b.rn) AS seqs
FROM f a JOIN f e ON e.user_id = a.user_id AND e.rn > a.rn
JOIN f b ON b.user_id = a.user_id AND b.rn BETWEEN a.rn AND e.rn
GROUP BY a.user_id, a.seq, a.rn, e.rn"""

RUNS_UNTIL_SUCCESS_SQL = """
WITH all_rn AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, seq) AS ar
                FROM login_log),
f AS (SELECT user_id, seq, ar - row_number() OVER (PARTITION BY user_id ORDER BY ar) AS island,
             row_number() OVER (PARTITION BY user_id ORDER BY ar) AS rn
      FROM all_rn WHERE event_type = 'fail')
SELECT a.user_id, a.seq AS first_seq, CAST(e.rn - a.rn + 1 AS INTEGER) AS n,
       list(b.seq ORDER BY b.rn) AS seqs
FROM f a JOIN f e ON e.user_id = a.user_id AND e.island = a.island AND e.rn > a.rn
JOIN f b ON b.user_id = a.user_id AND b.rn BETWEEN a.rn AND e.rn
GROUP BY a.user_id, a.seq, a.rn, e.rn"""

GREEDY_SQL = _NEXT + """,
f AS (SELECT user_id, seq, nseq, ntype, nip,
             row_number() OVER (PARTITION BY user_id ORDER BY event_time, seq) AS rn
      FROM o WHERE event_type = 'fail'),
loops AS (
  SELECT a.user_id, a.seq AS first_seq, n, list(b.seq ORDER BY b.rn) AS loop_seqs,
         max(b.rn) AS last_rn
  FROM f a, range(2, 4) r(n), f b
  WHERE b.user_id = a.user_id AND b.rn BETWEEN a.rn AND a.rn + n - 1
  GROUP BY a.user_id, a.seq, n HAVING count(*) = n)
SELECT l.user_id, l.first_seq, l.loop_seqs, x.nseq AS next_seq
FROM loops l JOIN f x ON x.user_id = l.user_id AND x.rn = l.last_rn
WHERE x.nseq IS NOT NULL AND contains(x.nip, ':') AND (l.n = 3 OR x.ntype <> 'fail')"""

REPEATED_PAIR_SQL = _NEXT + """,
occ AS (SELECT user_id, seq AS a_seq, nseq AS b_seq,
               row_number() OVER (PARTITION BY user_id ORDER BY event_time, seq) AS k
        FROM o WHERE event_type = 'fail' AND ntype = 'success')
SELECT x.user_id, x.a_seq AS a1_seq, x.b_seq AS b1_seq, y.a_seq AS a2_seq, y.b_seq AS b2_seq
FROM occ x JOIN occ y ON y.user_id = x.user_id AND y.k = x.k + 1"""

RECOVERY_SQL = f"""
WITH p AS (
  SELECT user_id, seq AS a_seq, event_time, event_type,
         first_value(CASE WHEN event_type = 'success' THEN seq END IGNORE NULLS)
           OVER ({_W} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS b_seq,
         first_value(CASE WHEN event_type = 'success' THEN event_time END IGNORE NULLS)
           OVER ({_W} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS b_time
  FROM login_log)
SELECT user_id, a_seq,
       CASE WHEN b_seq IS NOT NULL AND b_time - event_time < 60 THEN 'matched' ELSE 'timeout' END
         AS status,
       CASE WHEN b_seq IS NOT NULL AND b_time - event_time < 60 THEN b_seq END AS b_seq,
       CASE WHEN b_seq IS NOT NULL AND b_time - event_time < 60 THEN NULL
            ELSE make_timestamp((event_time + 60) * 1000000) END AS timeout_time
FROM p WHERE event_type = 'fail'"""


def _bursts_sql(source: str) -> str:
    return f"""
WITH src AS ({source}),
all_rn AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, seq) AS ar
           FROM src),
f AS (SELECT user_id, seq, event_time,
             ar - row_number() OVER (PARTITION BY user_id ORDER BY ar) AS island,
             row_number() OVER (PARTITION BY user_id ORDER BY ar) AS rn
      FROM all_rn WHERE event_type = 'fail')
SELECT a.user_id, a.seq AS first_seq, b.seq AS last_seq, CAST(b.rn - a.rn + 1 AS INTEGER) AS fails,
       make_timestamp(a.event_time * 1000000) AS first_time,
       make_timestamp(b.event_time * 1000000) AS last_time
FROM f a JOIN f b ON a.user_id = b.user_id AND a.island = b.island AND b.rn > a.rn
WHERE b.event_time - a.event_time < 2"""


BURSTS_SQL = _bursts_sql("SELECT * FROM login_log")

ON_TIME_LOGINS = """
SELECT * FROM (SELECT *, max(event_time) OVER (ORDER BY seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM login_log)
WHERE pm IS NULL OR event_time >= pm - 3"""

BURSTS_ON_TIME_SQL = _bursts_sql(ON_TIME_LOGINS)

RISK_FEATURES_SQL = """
SELECT seq, user_id,
       count(*) FILTER (event_type = 'fail') OVER (PARTITION BY user_id ORDER BY event_time
           RANGE BETWEEN 60 PRECEDING AND CURRENT ROW) AS fails_minute,
       count(*) FILTER (event_type = 'fail') OVER (PARTITION BY user_id ORDER BY event_time, seq
           ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS fails_last5,
       event_time - max(event_time) FILTER (event_type = 'success') OVER (PARTITION BY user_id
           ORDER BY event_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seconds_since_success
FROM login_log"""
