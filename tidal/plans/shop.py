"""Shop-app analytics: page views, visitors, marketing channels and ad clicks.

All counts are grouped aggregates, which Spark combines map-side before the
shuffle, so a hot channel or ad costs no more than a cold one.  Exact distinct
counts deduplicate on ``(group, user)`` first, which spreads a hot group's
users over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidal.operators.joins import latest_event
from tidal.operators.segments import SEG, null_safe_keys, plan_segments, scan, whole_segment
from tidal.operators.windows import floor_millis, floor_seconds
from tidal.sources.tables import read_table

HOUR, DAY = 3600, 86400


def page_view_rows(spark: SparkSession, base: str) -> DataFrame:
    """Behaviour rows that are page views: ``behavior`` equal to 'pv' exactly."""
    return read_table(spark, base, "behavior_log").where(F.col("behavior") == "pv")


def page_views(spark: SparkSession, base: str) -> DataFrame:
    """Number of page views in the behaviour log."""
    return page_view_rows(spark, base).agg(F.count(F.lit(1)).alias("pv"))


def unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    """All-time distinct visitors: distinct users first, then a count."""
    return page_view_rows(spark, base).select("user_id").distinct() \
        .agg(F.count(F.lit(1)).alias("uv"))


def _views_and_visitors(rows: DataFrame, bucket) -> DataFrame:
    """pv and exact uv per time bucket, via a per-(bucket, user) pre-aggregate."""
    per_user = rows.groupBy(bucket.alias("window_start"), "user_id").agg(
        F.count(F.lit(1)).alias("_views"))
    return per_user.groupBy("window_start").agg(
        F.sum("_views").alias("pv"), F.count(F.lit(1)).alias("uv"))


def hourly_pv_uv(spark: SparkSession, base: str) -> DataFrame:
    """Page views and exact distinct visitors per UTC hour."""
    rows = page_view_rows(spark, base)
    return _views_and_visitors(rows, floor_seconds("timestamp", HOUR)).select("window_start", "pv", "uv")


def daily_unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct visitors and page views per UTC day."""
    rows = page_view_rows(spark, base)
    return _views_and_visitors(rows, floor_seconds("timestamp", DAY)).select(
        F.col("window_start").alias("day_start"), "uv", "pv")


def hourly_visitors_estimate(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct visitors per hour with a HyperLogLog++ sketch whose
    size depends only on ``rsd``, not on the number of users."""
    rows = page_view_rows(spark, base)
    return rows.groupBy(floor_seconds("timestamp", HOUR).alias("window_start")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("uv_estimate"))


def marketing(spark: SparkSession, base: str) -> DataFrame:
    """The marketing actions with their declared schema."""
    return read_table(spark, base, "marketing_actions")


def channel_counts(spark: SparkSession, base: str) -> DataFrame:
    """Marketing actions per channel (a null channel is its own group)."""
    return marketing(spark, base).groupBy("channel").agg(F.count(F.lit(1)).alias("cnt"))


def channel_behavior_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counts per (channel, behaviour), grouped on the two columns, never on a joined string."""
    return marketing(spark, base).groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("cnt"))


def channel_hourly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Marketing actions per UTC hour, channel and behaviour."""
    hour = floor_millis("timestamp", HOUR * 1000)
    return marketing(spark, base).groupBy(hour.alias("window_start"), "channel", "behavior") \
        .agg(F.count(F.lit(1)).alias("cnt"))


def ad_clicks(spark: SparkSession, base: str) -> DataFrame:
    """The ad click log with its declared schema."""
    return read_table(spark, base, "ad_click_log")


def clicks_by_province(spark: SparkSession, base: str) -> DataFrame:
    """Ad clicks per province and ad."""
    return ad_clicks(spark, base).groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


def hourly_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Ad clicks per UTC hour, province and ad."""
    hour = floor_seconds("timestamp", HOUR)
    return ad_clicks(spark, base).groupBy(hour.alias("window_start"), "province", "ad_id") \
        .agg(F.count(F.lit(1)).alias("clicks"))


def user_activity(spark: SparkSession, base: str) -> DataFrame:
    """The three app logs merged into one activity shape, duplicates kept."""
    behavior = read_table(spark, base, "behavior_log").select(
        "user_id", F.timestamp_seconds("timestamp").alias("event_time"),
        F.lit("behavior").alias("source"), F.col("behavior").alias("action"))
    mkt = marketing(spark, base).select(
        "user_id", F.timestamp_millis("timestamp").alias("event_time"),
        F.lit("marketing").alias("source"), F.col("behavior").alias("action"))
    clicks = ad_clicks(spark, base).select(
        "user_id", F.timestamp_seconds("timestamp").alias("event_time"),
        F.lit("ad_click").alias("source"), F.lit("click").alias("action"))
    return behavior.unionByName(mkt).unionByName(clicks)


def hot_items(spark: SparkSession, base: str, top: int = 3, size_s: int = HOUR, slide_s: int = 300) -> DataFrame:
    """The most viewed items of each hour, an hour starting every five minutes.

    Views are counted per item and slide first, so only counts are copied into the windows.
    Equal counts go by item id.
    """
    slide = F.col("timestamp") - F.pmod("timestamp", F.lit(slide_s))
    counts = page_view_rows(spark, base).groupBy(slide.alias("slide"), "item_id").agg(F.count(F.lit(1)).alias("views"))
    start = F.explode(F.sequence(F.col("slide") - (size_s - slide_s), F.col("slide"), F.lit(slide_s)))
    windows = counts.select(start.alias("start"), "item_id", "views").groupBy("start", "item_id").agg(
        F.sum("views").alias("views"))
    place = F.row_number().over(Window.partitionBy("start").orderBy(F.col("views").desc(), "item_id"))
    return windows.withColumn("place", place).where(F.col("place") <= top).select(
        F.timestamp_seconds("start").alias("window_start"), F.timestamp_seconds(F.col("start") + size_s).alias("window_end"),
        "place", "item_id", "views")


def clicks_until_now(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per user, ad, province and second, with the user's clicks on the ad that day so far.

    A user's day has at most 86,400 seconds, so no task holds more than that of one user and
    ad, however often they click.
    """
    per_second = ad_clicks(spark, base).groupBy("user_id", "ad_id", "province", "timestamp").agg(
        F.count(F.lit(1)).alias("clicks"))
    day = F.floor(F.col("timestamp") / DAY)
    so_far = Window.partitionBy("user_id", "ad_id", "day").orderBy("timestamp").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per_second.withColumn("day", day).withColumn("so_far", F.sum("clicks").over(so_far))


def blocked_clickers(spark: SparkSession, base: str, limit: int = 50) -> DataFrame:
    """Users blocked for an ad for the rest of a day, from the click that exceeds ``limit`` on."""
    return clicks_until_now(spark, base).where(F.col("so_far") > limit).groupBy("user_id", "ad_id", "day").agg(
        F.timestamp_seconds(F.min("timestamp")).alias("blocked_from")).withColumn(
        "day", F.timestamp_seconds(F.col("day") * DAY))


def valid_clicks(spark: SparkSession, base: str, limit: int = 50) -> DataFrame:
    """Clicks per province and ad, and those that remain when blocked users' clicks don't count."""
    valid = F.when(F.col("so_far") <= limit, F.col("clicks")).otherwise(0)
    per_user = clicks_until_now(spark, base).groupBy("province", "ad_id", "user_id").agg(
        F.sum("clicks").alias("clicks"), F.sum(valid).alias("valid"))
    return per_user.groupBy("province", "ad_id").agg(
        F.sum("clicks").alias("clicks"), F.sum("valid").alias("valid_clicks"),
        F.count_if(F.col("valid") > 0).alias("valid_users"))


def abandoned_carts(spark: SparkSession, base: str, patience_s: int = 1800) -> DataFrame:
    """Carts whose user bought nothing within half an hour of adding the last item.

    Adding an item joins the open cart or opens one; any purchase closes it.  Within a
    second, items are added before the purchase.
    """
    rows = read_table(spark, base, "behavior_log").where(F.col("behavior").isin("cart", "buy")).select(
        "user_id", "item_id", "timestamp", (F.col("behavior") == "buy").alias("bought"))
    segment = plan_segments(rows, ["user_id"], "timestamp")
    split = str(segment) != str(whole_segment())
    rows, user = null_safe_keys(rows.withColumn(SEG, segment), ["user_id"])
    event = F.struct("timestamp", "bought")
    rows = scan(rows, user, ["timestamp", "bought"], {"before": ("max", event)}, split, inclusive=False)
    rows = scan(rows, user, [F.col("timestamp"), F.col("bought")], {"after": ("min", event)}, split,
                inclusive=False, reverse=True)
    now = F.col("timestamp")
    opens = F.col("before").isNull() | F.col("before.bought") | (now - F.col("before.timestamp") >= patience_s)
    closes = F.coalesce(F.col("after.bought") & (F.col("after.timestamp") - now < patience_s), F.lit(False))
    added = scan(rows.where(~F.col("bought")), user, ["timestamp"], {"start": ("max", F.when(opens, now))}, split, peers=True)
    items = added.groupBy("user_id", "start", "item_id").agg(F.max(now).alias("last"), F.max(closes).alias("closed"))
    carts = items.groupBy("user_id", "start").agg(
        F.max("last").alias("last"), F.max("closed").alias("closed"), F.count(F.lit(1)).alias("items"))
    return carts.where(~F.col("closed")).select(
        "user_id", F.timestamp_seconds("start").alias("start_time"), F.timestamp_seconds("last").alias("last_time"),
        F.timestamp_seconds(F.col("last") + patience_s).alias("abandoned_time"), "items")


def credit_last_click(purchases: DataFrame, clicks: DataFrame, within_s: int = 24 * HOUR) -> DataFrame:
    """Clicks, purchases and buyers per ad, each purchase credited to the ad its buyer clicked last.

    Only clicks from the last ``within_s`` seconds up to the purchase's own second count.  Of
    clicks in one second the smallest ad wins.
    """
    credited = latest_event(purchases.select("user_id", "timestamp"), clicks, ["user_id"], "timestamp", "timestamp",
                            {"ad_id": F.min("ad_id")}, within_s).where("ad_id IS NOT NULL")
    sales = credited.groupBy("ad_id", "user_id").agg(F.count(F.lit(1)).alias("n")).groupBy("ad_id").agg(
        F.sum("n").alias("purchases"), F.count("user_id").alias("buyers"))
    return clicks.groupBy("ad_id").agg(F.count(F.lit(1)).alias("clicks")).join(sales, "ad_id", "left").select(
        "ad_id", "clicks", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("purchases", "buyers")])


def last_click_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Which ads sell: purchases credited to the last ad clicked in the day before."""
    bought = read_table(spark, base, "behavior_log").where(F.col("behavior") == "buy")
    return credit_last_click(bought, ad_clicks(spark, base))


# --- reference SQL (DuckDB dialect, tables as views under their names) -------------

PAGE_VIEWS_SQL = "SELECT count(*) AS pv FROM behavior_log WHERE behavior = 'pv'"

UNIQUE_VISITORS_SQL = "SELECT count(DISTINCT user_id) AS uv FROM behavior_log WHERE behavior = 'pv'"

HOURLY_PV_UV_SQL = """
SELECT make_timestamp(("timestamp" // 3600) * 3600 * 1000000) AS window_start,
       count(*) AS pv, count(DISTINCT user_id) AS uv
FROM behavior_log WHERE behavior = 'pv' GROUP BY 1"""

DAILY_UNIQUE_VISITORS_SQL = """
SELECT make_timestamp(("timestamp" // 86400) * 86400 * 1000000) AS day_start,
       count(DISTINCT user_id) AS uv, count(*) AS pv
FROM behavior_log WHERE behavior = 'pv' GROUP BY 1"""

CHANNEL_COUNTS_SQL = "SELECT channel, count(*) AS cnt FROM marketing_actions GROUP BY channel"

CHANNEL_BEHAVIOR_COUNTS_SQL = """
SELECT channel, behavior, count(*) AS cnt FROM marketing_actions GROUP BY channel, behavior"""

CHANNEL_HOURLY_COUNTS_SQL = """
SELECT make_timestamp(("timestamp" // 3600000) * 3600 * 1000000) AS window_start,
       channel, behavior, count(*) AS cnt
FROM marketing_actions GROUP BY 1, 2, 3"""

CLICKS_BY_PROVINCE_SQL = """
SELECT province, ad_id, count(*) AS clicks FROM ad_click_log GROUP BY province, ad_id"""

HOURLY_CLICKS_SQL = """
SELECT make_timestamp(("timestamp" // 3600) * 3600 * 1000000) AS window_start,
       province, ad_id, count(*) AS clicks
FROM ad_click_log GROUP BY 1, 2, 3"""

USER_ACTIVITY_SQL = """
SELECT user_id, make_timestamp("timestamp" * 1000000) AS event_time, 'behavior' AS source,
       behavior AS action FROM behavior_log
UNION ALL
SELECT user_id, make_timestamp("timestamp" * 1000), 'marketing', behavior FROM marketing_actions
UNION ALL
SELECT user_id, make_timestamp("timestamp" * 1000000), 'ad_click', 'click' FROM ad_click_log"""

HOT_ITEMS_SQL = """
SELECT make_timestamp(start * 1000000) AS window_start, make_timestamp((start + 3600) * 1000000) AS window_end,
       CAST(place AS INTEGER) AS place, item_id, views
FROM (SELECT start, item_id, count(*) AS views,
             row_number() OVER (PARTITION BY start ORDER BY count(*) DESC, item_id) AS place
      FROM (SELECT item_id, ("timestamp" // 300 - back) * 300 AS start
            FROM behavior_log, range(12) AS r(back) WHERE behavior = 'pv')
      GROUP BY start, item_id)
WHERE place <= 3"""

_NUMBERED_CLICKS = """
WITH numbered AS (SELECT *, "timestamp" // 86400 AS day, row_number() OVER (
                      PARTITION BY user_id, ad_id, "timestamp" // 86400 ORDER BY "timestamp") AS n FROM ad_click_log),
     blocked AS (SELECT user_id, ad_id, day, "timestamp" AS since FROM numbered WHERE n = 51)"""

BLOCKED_CLICKERS_SQL = _NUMBERED_CLICKS + """
SELECT user_id, ad_id, make_timestamp(day * 86400000000) AS day, make_timestamp(since * 1000000) AS blocked_from
FROM blocked"""

VALID_CLICKS_SQL = _NUMBERED_CLICKS + """
SELECT province, ad_id, count(*) AS clicks, count(*) FILTER (since IS NULL OR "timestamp" < since) AS valid_clicks,
       count(DISTINCT user_id) FILTER (since IS NULL OR "timestamp" < since) AS valid_users
FROM numbered LEFT JOIN blocked USING (user_id, ad_id, day) GROUP BY province, ad_id"""

ABANDONED_CARTS_SQL = """
WITH adds AS (SELECT DISTINCT user_id, "timestamp" AS t FROM behavior_log WHERE behavior = 'cart'),
     next_buy AS (SELECT a.user_id, a.t, min(b."timestamp") AS buy FROM adds a LEFT JOIN behavior_log b
                  ON b.user_id = a.user_id AND b.behavior = 'buy' AND b."timestamp" >= a.t GROUP BY 1, 2),
     cut AS (SELECT *, lag(t) OVER w AS before, lag(buy) OVER w AS bought FROM next_buy
             WINDOW w AS (PARTITION BY user_id ORDER BY t)),
     numbered AS (SELECT *, count(*) FILTER (before IS NULL OR t - before >= 1800 OR bought < t)
                      OVER (PARTITION BY user_id ORDER BY t) AS cart FROM cut),
     carts AS (SELECT user_id, cart, min(t) AS first, max(t) AS last, arg_max(coalesce(buy, 9000000000000), t) AS buy
               FROM numbered GROUP BY 1, 2)
SELECT c.user_id, make_timestamp(first * 1000000) AS start_time, make_timestamp(last * 1000000) AS last_time,
       make_timestamp((last + 1800) * 1000000) AS abandoned_time, count(DISTINCT item_id) AS items
FROM carts c JOIN behavior_log b ON b.user_id = c.user_id AND b.behavior = 'cart' AND b."timestamp" BETWEEN first AND last
WHERE buy >= last + 1800 GROUP BY c.user_id, first, last"""

LAST_CLICK_SQL = """
WITH c AS (SELECT user_id, "timestamp" AS t, min(ad_id) AS ad_id FROM ad_click_log GROUP BY ALL),
p AS (SELECT b.user_id, c.ad_id FROM behavior_log b ASOF JOIN c ON b.user_id = c.user_id AND b."timestamp" >= c.t
      WHERE b.behavior = 'buy' AND b."timestamp" - c.t <= 86400),
s AS (SELECT ad_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM p GROUP BY ad_id)
SELECT ad_id, count(*) AS clicks, coalesce(any_value(purchases), 0) AS purchases, coalesce(any_value(buyers), 0) AS buyers
FROM ad_click_log LEFT JOIN s USING (ad_id) GROUP BY ad_id"""
