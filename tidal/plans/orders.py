"""Shop order jobs: payment timeouts and payment/receipt reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidal.functions.codecs import parse_delimited
from tidal.functions.udfs import mean_by
from tidal.operators import patterns as P
from tidal.operators.lateness import drop_late_events
from tidal.operators.segments import join_on, plan_segments, positions
from tidal.operators.windows import floor_seconds
from tidal.sources.tables import read_table

CREATE = P.field_is("event_type", "create")


def payment_timeouts(orders: DataFrame, within: int = 15,
                     width: int | None = None) -> dict[str, DataFrame]:
    """Classify each order creation as paid (the order's very next event is a
    pay under ``within`` seconds later) or timed out (nothing follows within
    ``within``; the timeout instant is creation + ``within``).  A creation whose
    next event is something else inside the bound yields nothing.  Returns the
    two outputs ``paid`` and ``timeouts``; end of input fires every timeout."""
    ev = P.Events(orders, keys=["order_id"], time="event_time", seq="seq",
                  fields=["event_type"], width=width)
    res = ev.with_next("nxt").where(P.holds(CREATE))
    gap = F.col("nxt.t") - F.col("event_time")
    created = F.timestamp_seconds("event_time").alias("create_time")
    base = [F.col("order_id"), F.col("seq").alias("create_seq")]
    paid = res.where(F.col("nxt").isNotNull() & (F.col("nxt.event_type") == "pay") & (gap < within)) \
        .select(*base, F.lit("paid").alias("status"), created,
                F.timestamp_seconds("nxt.t").alias("pay_time"),
                F.lit(None).cast("timestamp").alias("timeout_time"))
    timeouts = res.where(F.col("nxt").isNull() | (gap >= within)) \
        .select(*base, F.lit("timeout").alias("status"), created,
                F.lit(None).cast("timestamp").alias("pay_time"),
                F.timestamp_seconds(F.col("event_time") + within).alias("timeout_time"))
    return {"paid": paid, "timeouts": timeouts}


def payment_timeouts_on_time(orders: DataFrame, within: int = 15,
                             delay: int = 3) -> dict[str, DataFrame]:
    """Payment timeouts over the events a ``delay``-second watermark keeps."""
    return payment_timeouts(drop_late_events(orders, delay, order="seq", time="event_time"), within)


def reconcile_payments(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Pair each transaction's pays with its receipts in order: the n-th pay
    (by time, then arrival) with the n-th receipt.  Surplus rows on either side
    are not reported, and there is no time bound.

    Both sides are numbered per ``tx_id`` with a segmented count and joined on
    ``(tx_id, n)``, which is unique on both sides, so a transaction id shared by
    many events cannot overload one task.
    """
    pays = orders.where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull()
                        & (F.col("tx_id") != ""))
    p = positions(pays, ["tx_id"], ["event_time", "seq"],
                  plan_segments(pays, ["tx_id"], "event_time"), "n") \
        .select("tx_id", "n", "order_id", F.col("seq").alias("pay_seq"),
                F.timestamp_seconds("event_time").alias("pay_time"))
    receipts = receipts.where(F.col("tx_id").isNotNull())
    r = positions(receipts, ["tx_id"], ["event_time", "seq"],
                  plan_segments(receipts, ["tx_id"], "event_time"), "n") \
        .select("tx_id", "n", F.col("seq").alias("receipt_seq"),
                F.timestamp_seconds("event_time").alias("receipt_time"), "pay_channel")
    return join_on(p, r, ["tx_id", "n"], how="inner").select(
        "order_id", "tx_id", "pay_seq", "receipt_seq", "pay_time", "receipt_time", "pay_channel")


def unreconciled(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Pays and receipts left without a partner by :func:`reconcile_payments`:
    the n-th pay of a transaction has no partner when the transaction has fewer
    than n receipts, and vice versa.  ``kind`` is 'pay' or 'receipt'."""
    pays = orders.where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull()
                        & (F.col("tx_id") != ""))
    p = positions(pays, ["tx_id"], ["event_time", "seq"],
                  plan_segments(pays, ["tx_id"], "event_time"), "n")
    receipts = receipts.where(F.col("tx_id").isNotNull())
    r = positions(receipts, ["tx_id"], ["event_time", "seq"],
                  plan_segments(receipts, ["tx_id"], "event_time"), "n")
    lone_pays = p.join(r.select("tx_id", "n"), ["tx_id", "n"], "left_anti").select(
        F.lit("pay").alias("kind"), "tx_id", "seq", F.timestamp_seconds("event_time").alias("event_time"))
    lone_receipts = r.join(p.select("tx_id", "n"), ["tx_id", "n"], "left_anti").select(
        F.lit("receipt").alias("kind"), "tx_id", "seq", F.timestamp_seconds("event_time").alias("event_time"))
    return lone_pays.unionByName(lone_receipts)


def settlement_by_hour(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per UTC hour of creation: orders, those paid, those whose payment has a receipt, and the
    mean seconds from creation to payment.

    An order is created by its first 'create' event and paid by its first 'pay' from then on.
    A payment without a transaction id is never settled; repeated receipts change nothing.
    """
    created = orders.where(F.col("event_type") == "create").groupBy("order_id").agg(F.min("event_time").alias("created"))
    pays = orders.where(F.col("event_type") == "pay").select("order_id", "event_time", "seq", "tx_id")
    paid = pays.join(created, "order_id").where(F.col("event_time") >= F.col("created")).groupBy("order_id").agg(
        F.min(F.struct("event_time", "seq", "tx_id")).alias("pay"))
    received = receipts.where("tx_id <> ''").select("tx_id").distinct().withColumn("settled", F.lit(1))
    per_order = created.join(paid, "order_id", "left").select(
        "order_id", floor_seconds("created", 3600).alias("window_start"), F.col("pay.tx_id").alias("tx_id"),
        (F.col("pay.event_time") - F.col("created")).alias("pay_seconds"))
    counts = per_order.join(received, "tx_id", "left").groupBy("window_start").agg(
        F.count(F.lit(1)).alias("orders"), F.count("pay_seconds").alias("paid"), F.count("settled").alias("settled"))
    means = mean_by(per_order, ["window_start"], "pay_seconds", "order_id", orders.count(), "mean_pay_seconds", "mean_seconds")
    return counts.join(means, "window_start")


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Typed rows from lines ``order_id,event_type,tx_id,event_time`` in the column ``line``.

    An empty ``tx_id`` becomes null and ``event_time``, in epoch seconds, a timestamp; text is
    kept as it is.  A line with another number of fields, or with an ``order_id`` or
    ``event_time`` that is no integer, stops the job.
    """
    rows = parse_delimited(lines, "line", ",", "order_id bigint, event_type string, tx_id string, event_time bigint")
    return rows.select("order_id", "event_type", F.nullif("tx_id", F.lit("")).alias("tx_id"),
                       F.timestamp_seconds("event_time").alias("event_time"))


def order_log(spark, base: str) -> DataFrame:
    """The order log with its declared schema."""
    return read_table(spark, base, "order_log")


def order_timeouts(spark, base: str) -> DataFrame:
    """Paid and timed-out creations, the two outputs stacked."""
    out = payment_timeouts(order_log(spark, base))
    return out["paid"].unionByName(out["timeouts"])


def order_timeouts_on_time(spark, base: str) -> DataFrame:
    """Paid and timed-out creations among events a 3-second watermark keeps."""
    out = payment_timeouts_on_time(order_log(spark, base))
    return out["paid"].unionByName(out["timeouts"])


def payment_orphans(spark, base: str) -> DataFrame:
    """Pays and receipts that reconciliation leaves without a partner."""
    return unreconciled(order_log(spark, base), read_table(spark, base, "receipt_log"))


def payment_reconciliation(spark, base: str) -> DataFrame:
    """Pays paired with receipts per transaction id, n-th with n-th."""
    return reconcile_payments(order_log(spark, base), read_table(spark, base, "receipt_log"))


def order_settlement_hourly(spark, base: str) -> DataFrame:
    """How many orders of each hour were paid and settled, and how fast."""
    return settlement_by_hour(order_log(spark, base), read_table(spark, base, "receipt_log"))


# --- reference SQL (DuckDB dialect, tables as views under their names) -------------


def _timeouts_sql(source: str) -> str:
    return f"""
WITH src AS ({source}),
o AS (SELECT *, lead(event_type) OVER w AS ntype, lead(event_time) OVER w AS ntime
      FROM src WINDOW w AS (PARTITION BY order_id ORDER BY event_time, seq))
SELECT order_id, seq AS create_seq, 'paid' AS status,
       make_timestamp(event_time * 1000000) AS create_time,
       make_timestamp(ntime * 1000000) AS pay_time, CAST(NULL AS TIMESTAMP) AS timeout_time
FROM o WHERE event_type = 'create' AND ntype = 'pay' AND ntime - event_time < 15
UNION ALL
SELECT order_id, seq, 'timeout', make_timestamp(event_time * 1000000), NULL,
       make_timestamp((event_time + 15) * 1000000)
FROM o WHERE event_type = 'create' AND (ntime IS NULL OR ntime - event_time >= 15)"""


ORDER_TIMEOUTS_SQL = _timeouts_sql("SELECT * FROM order_log")

ORDER_TIMEOUTS_ON_TIME_SQL = _timeouts_sql("""
SELECT * FROM (SELECT *, max(event_time) OVER (ORDER BY seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM order_log)
WHERE pm IS NULL OR event_time >= pm - 3""")

RECONCILIATION_SQL = """
WITH p AS (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY event_time, seq) AS n
           FROM order_log WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY event_time, seq) AS n
      FROM receipt_log WHERE tx_id IS NOT NULL)
SELECT p.order_id, p.tx_id, p.seq AS pay_seq, r.seq AS receipt_seq,
       make_timestamp(p.event_time * 1000000) AS pay_time,
       make_timestamp(r.event_time * 1000000) AS receipt_time, r.pay_channel
FROM p JOIN r ON p.tx_id = r.tx_id AND p.n = r.n"""

ORPHANS_SQL = """
WITH p AS (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY event_time, seq) AS n
           FROM order_log WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY event_time, seq) AS n
      FROM receipt_log WHERE tx_id IS NOT NULL)
SELECT 'pay' AS kind, tx_id, seq, make_timestamp(event_time * 1000000) AS event_time FROM p
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.tx_id = p.tx_id AND r.n = p.n)
UNION ALL
SELECT 'receipt', tx_id, seq, make_timestamp(event_time * 1000000) FROM r
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.tx_id = r.tx_id AND p.n = r.n)"""

SETTLEMENT_SQL = """
WITH c AS (SELECT order_id, min(event_time) AS created FROM order_log WHERE event_type = 'create' GROUP BY order_id),
p AS (SELECT c.order_id, o.event_time, o.tx_id FROM order_log o JOIN c USING (order_id)
      WHERE o.event_type = 'pay' AND o.event_time >= c.created
      QUALIFY row_number() OVER (PARTITION BY c.order_id ORDER BY o.event_time, o.seq) = 1)
SELECT make_timestamp((created - created % 3600) * 1000000) AS window_start, count(*) AS orders, count(p.order_id) AS paid,
       count(*) FILTER (p.tx_id <> '' AND p.tx_id IN (SELECT tx_id FROM receipt_log WHERE tx_id IS NOT NULL)) AS settled,
       avg(p.event_time - created) AS mean_pay_seconds
FROM c LEFT JOIN p USING (order_id) GROUP BY window_start"""
