"""Approximate counts stay within their error bound; processing time is one
value per query."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidal.plans import shop, transforms


def test_hourly_visitor_estimates_within_five_percent(spark, data_root):
    tables = f"{data_root}/sf0.01"
    est = {r.window_start: r.uv_estimate for r in shop.hourly_visitors_estimate(spark, tables).collect()}
    exact = {r.window_start: r.uv for r in shop.hourly_pv_uv(spark, tables).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_processing_time_is_one_value_within_the_run(spark, small):
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    out = transforms.with_processing_time(spark, small)
    stats = out.agg(F.min("proc_time").alias("lo"), F.max("proc_time").alias("hi"),
                    F.count(F.lit(1)).alias("n")).first()
    after = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert stats.lo == stats.hi and stats.n > 0
    assert before - dt.timedelta(seconds=1) <= stats.lo <= after + dt.timedelta(seconds=1)


def test_utc_buckets_ignore_the_session_time_zone(spark, small):
    def buckets(job, col):
        return sorted(tuple(r) for r in job(spark, small).select(F.unix_seconds(col), "pv").collect())

    utc = (buckets(shop.hourly_pv_uv, "window_start"), buckets(shop.daily_unique_visitors, "day_start"))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = (buckets(shop.hourly_pv_uv, "window_start"), buckets(shop.daily_unique_visitors, "day_start"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
    assert all(s % 86400 == 0 for s, _ in utc[1])
