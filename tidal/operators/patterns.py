"""Event-pattern matching over each key's events in event-time order.

Events of a key are ordered by ``(time, seq)``.  Stage conditions are Spark
boolean columns.  Contiguity rules map to scans and joins:

* strict (``next``): the key's very next event, a reverse segmented scan;
* relaxed (``followedBy``): the first later event meeting a condition, the same
  scan over conditional values;
* loops (``times``, ``oneOrMore``, ``until``, ``consecutive``): dense positions
  among the matching events, then every run is enumerated by sending each event
  to the run starts that cover it and grouping on ``(key, start)``;
* non-deterministic relaxed (``followedByAny``, ``allowCombinations``): pairs by
  position lookup -- each left event expands to the positions of its partners,
  joined on ``(key, position)`` -- so output is spread evenly over the cluster
  however many events one key has.

Matches are emitted as rows of sequence numbers; every match is reported,
overlapping ones included.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidal.operators.segments import SEG, join_on, plan_segments, running, segment_of


Pred = Callable[[Callable[[str], Column]], Column]


def here(name: str) -> Column:
    """Field accessor for the current event."""
    return F.col(name)


def on(struct_col: str) -> Callable[[str], Column]:
    """Field accessor for a carried neighbour event (a struct column)."""
    return lambda name: F.col(struct_col)[name]


def holds(pred: Pred, at: Callable[[str], Column] = here) -> Column:
    """Evaluate a predicate; a null result counts as false."""
    return F.coalesce(pred(at), F.lit(False))


def field_is(name: str, value) -> Pred:
    """A stage condition: field ``name`` equals ``value``."""
    return lambda at: at(name) == F.lit(value)


class Condition:
    """A stage condition built from simple conditions.

    ``Condition(a).where(b).or_(c)`` is ``(a AND b) OR c``.  Each part is a
    predicate over a field accessor, so the same condition can be evaluated on
    the current event or on a neighbour carried as a struct; a null part is false.
    """

    def __init__(self, pred: Pred):
        self.pred = pred

    def where(self, other: Pred) -> Condition:
        a = self.pred
        return Condition(lambda at: holds(a, at) & holds(other, at))

    def or_(self, other: Pred) -> Condition:
        a = self.pred
        return Condition(lambda at: holds(a, at) | holds(other, at))

    def __call__(self, at: Callable[[str], Column]) -> Column:
        return holds(self.pred, at)


class Events:
    """Keyed events with an order, ready for pattern operators.

    ``keys`` partition the events, ``time`` and ``seq`` order them (``seq``
    breaks ties and identifies an event), ``fields`` are carried into matches.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str] = ("user_id",),
                 time: str = "event_time", seq: str = "seq",
                 fields: Sequence[str] = ("event_type", "ip"), width: int | None = None):
        self.df = df
        self.keys = list(keys)
        self.time = time
        self.seq = seq
        self.fields = list(fields)
        self._width = width
        self._segment = None

    def segment(self) -> Column:
        if self._width:
            return segment_of(self.time, self._width)
        if self._segment is None:
            self._segment = plan_segments(self.df, self.keys, self.time)
        return self._segment

    def order(self) -> list[str]:
        return [self.time, self.seq]

    def record(self) -> Column:
        return F.struct(F.col(self.time).alias("t"), F.col(self.seq).alias("s"),
                        *[F.col(f).alias(f) for f in self.fields])

    def with_next(self, name: str = "nxt", when: Pred | None = None,
                  df: DataFrame | None = None) -> DataFrame:
        """Add the key's next event (or next event meeting ``when``) as a struct."""
        rec = self.record()
        rec = F.when(holds(when), rec) if when is not None else rec
        return running(df if df is not None else self.df, self.keys, self.order(),
                       self.segment(), {name: ("min", rec)}, inclusive=False,
                       reverse=True).drop(SEG)

    def with_prev(self, name: str = "prv", df: DataFrame | None = None) -> DataFrame:
        """Add the key's previous event as a struct."""
        return running(df if df is not None else self.df, self.keys, self.order(),
                       self.segment(), {name: ("max", self.record())},
                       inclusive=False).drop(SEG)

    def with_counts(self, counts: dict[str, Column], inclusive: bool = True,
                    df: DataFrame | None = None, reverse: bool = False) -> DataFrame:
        """Add running counts of rows meeting each condition, in event order
        (or, with ``reverse``, counts over the rows after each one)."""
        return running(df if df is not None else self.df, self.keys, self.order(),
                       self.segment(),
                       {n: ("count", F.when(c, F.lit(1))) for n, c in counts.items()},
                       inclusive=inclusive, reverse=reverse).drop(SEG)


def single(ev: Events, stage: Pred) -> DataFrame:
    """Every event meeting one stage is a match."""
    return ev.df.where(holds(stage))


def strict_next(ev: Events, first: Pred, then: Pred, within: int | None = None) -> DataFrame:
    """Event ``a`` meeting ``first`` whose very next event ``b`` meets ``then``
    (and, with ``within``, ``b.time - a.time < within``)."""
    res = ev.with_next("nxt")
    cond = holds(first) & F.col("nxt").isNotNull() & holds(then, on("nxt"))
    if within is not None:
        cond = cond & (F.col("nxt.t") - F.col(ev.time) < within)
    return res.where(cond).select(
        *ev.keys, F.col(ev.seq).alias("a_seq"), F.col("nxt.s").alias("b_seq"),
        (F.col("nxt.t") - F.col(ev.time)).alias("gap_s"), F.col(ev.time).alias("a_time"))


def not_next(ev: Events, first: Pred, then: Pred) -> DataFrame:
    """Event meeting ``first`` whose next event exists and does not meet ``then``."""
    res = ev.with_next("nxt")
    return res.where(holds(first) & F.col("nxt").isNotNull() & ~holds(then, on("nxt"))).select(
        *ev.keys, F.col(ev.seq).alias(ev.seq), F.col("nxt.s").alias("next_seq"))


def optional_then(ev: Events, optional: Pred, then: Pred) -> DataFrame:
    """Events meeting ``then``, each once without and, if the event directly
    before meets ``optional``, once with that event."""
    res = ev.with_prev("prv").where(holds(then))
    with_a = F.col("prv").isNotNull() & holds(optional, on("prv"))
    forms = F.array(
        F.struct(F.lit(False).alias("has_a"), F.lit(None).cast("long").alias("a_seq")),
        F.when(with_a, F.struct(F.lit(True).alias("has_a"), F.col("prv.s").alias("a_seq"))))
    return res.select(*ev.keys, F.col(ev.seq).alias("b_seq"), F.explode(forms).alias("_m")) \
        .where(F.col("_m").isNotNull()) \
        .select(*ev.keys, "b_seq", "_m.has_a", "_m.a_seq")


def followed_by(ev: Events, first: Pred, then: Pred) -> DataFrame:
    """Each event meeting ``first`` with the first later event meeting ``then``
    (relaxed contiguity); ``b`` is null when there is none."""
    res = ev.with_next("fb", when=then)
    return res.where(holds(first)).select(
        *ev.keys, F.col(ev.seq).alias("a_seq"), F.col(ev.time).alias("a_time"),
        F.col("fb.s").alias("b_seq"), F.col("fb.t").alias("b_time"))


def followed_by_within(ev: Events, first: Pred, then: Pred, within: int,
                       to_ts=F.timestamp_seconds) -> dict[str, DataFrame]:
    """Relaxed ``first -> then`` within ``within``: matched pairs and timed-out
    partial matches (timeout instant ``a.time + within``) as two outputs.  The
    end of input fires every pending timeout."""
    pairs = followed_by(ev, first, then)
    ok = F.col("b_seq").isNotNull() & (F.col("b_time") - F.col("a_time") < within)
    matched = pairs.where(ok).select(*ev.keys, "a_seq", F.lit("matched").alias("status"),
                                     "b_seq", F.lit(None).cast("timestamp").alias("timeout_time"))
    timeouts = pairs.where(~ok).select(
        *ev.keys, "a_seq", F.lit("timeout").alias("status"), F.lit(None).cast("long").alias("b_seq"),
        to_ts(F.col("a_time") + F.lit(within)).alias("timeout_time"))
    return {"matched": matched, "timeouts": timeouts}


# --- loops -----------------------------------------------------------------


def with_positions(ev: Events, member: Column, name: str = "mpos",
                   full: str | None = None) -> DataFrame:
    """Number the events meeting ``member`` 1, 2, ... per key (null for others);
    with ``full``, also number all events."""
    counts = {name: member}
    if full:
        counts[full] = F.lit(True)
    res = ev.with_counts(counts)
    return res.withColumn(name, F.when(member, F.col(name)))


def runs(members: DataFrame, keys: Sequence[str], pos: str, seq: str, min_len: int,
         max_len: int | None = None, island: str | None = None) -> DataFrame:
    """Every run of consecutive positions ``[i, j]`` with ``min_len <= j-i+1 <= max_len``.

    ``members`` holds one row per member event with its dense position ``pos``.
    With ``island``, runs stay inside rows sharing that column (positions are
    contiguous within an island).  Each member is sent to the starts of the runs
    covering it and grouped on ``(key, island, start)``; a group holds at most
    ``max_len`` events.  Returns keys, ``first_seq``, ``n`` and ``seqs``.
    """
    keys = list(keys)
    group = keys + ([island] if island else [])
    if max_len is None or island:
        lows = members.groupBy(*group).agg(F.min(pos).alias("_lo"))
        members = join_on(members, lows, group, how="inner")
        lo = F.col("_lo") if max_len is None else F.greatest(F.col("_lo"), F.col(pos) - (max_len - 1))
    else:
        lo = F.greatest(F.lit(1), F.col(pos) - (max_len - 1))
    starts = members.select(*group, pos, seq, F.explode(F.sequence(lo, F.col(pos))).alias("_start"))
    grouped = starts.groupBy(*group, "_start").agg(
        F.sort_array(F.collect_list(F.struct(F.col(pos).alias("p"), F.col(seq).alias("s"))))
        .alias("_run"))
    top = F.size("_run") if max_len is None else F.least(F.size("_run"), F.lit(max_len))
    lengths = F.sequence(F.lit(min_len), top)
    return grouped.where(F.size("_run") >= min_len).select(
        *keys, F.col("_run")[0]["s"].alias("first_seq"),
        F.col("_run.s").alias("_seqs"), F.explode(lengths).alias("n")
    ).select(*keys, "first_seq", F.col("n").cast("int").alias("n"),
             F.slice("_seqs", 1, F.col("n")).alias("seqs"))


def pairs_after(left: DataFrame, right: DataFrame, keys: Sequence[str], before: str,
                after: str, right_pos: str) -> DataFrame:
    """Every ``(a, b)`` with ``b`` a right event after left event ``a``.

    ``before`` is the number of right positions up to ``a`` (including ``a``
    when it is itself a right event) and ``after`` the number of right events
    after it; right events carry their dense position.  ``a`` expands to the positions
    ``before + 1 .. before + after`` and joins on ``(key, position)``, which is
    unique on the right, so a key with many events spreads over all tasks.
    """
    keys = list(keys)
    expanded = left.where(F.col(after) > 0).select(
        "*", F.explode(F.sequence(F.col(before) + 1, F.col(before) + F.col(after))).alias(right_pos))
    return join_on(expanded, right, keys + [right_pos], how="inner")
