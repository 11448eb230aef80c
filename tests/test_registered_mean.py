"""The mean registered for SQL, on the value itself and over bounded portions of a busy group."""

import pytest
from pyspark.sql import functions as F

from tidal.functions.udfs import mean_by, register_mean
from tidal.plans.orders import parse_order_lines


def made_up(spark):
    return spark.range(3000).select(
        "id", F.when(F.col("id") % 10 > 0, "busy").otherwise(F.concat(F.lit("k"), F.col("id") % 70)).alias("k"),
        F.when((F.col("id") % 7 > 0) & (F.col("id") % 70 != 10), F.col("id")).alias("v"))


def test_callable_from_sql(spark):
    register_mean(spark, "mean_of")
    made_up(spark).createOrReplaceTempView("made_up")
    rows = spark.sql("SELECT k, mean_of(v) AS m, avg_v FROM made_up JOIN (SELECT k, avg(v) AS avg_v FROM made_up GROUP BY k) "
                     "USING (k) GROUP BY k, avg_v").collect()
    assert len(rows) == 8 and all(r.m == r.avg_v for r in rows) and any(r.m is None for r in rows)


@pytest.mark.parametrize("portion", [100, 1_000_000])
def test_portions_change_nothing(spark, portion):
    df = made_up(spark)
    got = mean_by(df, ["k"], "v", "id", 3000, "m", "mean_of", portion)
    assert {r.k: r.m for r in got.collect()} == {r.k: r.m for r in df.groupBy("k").agg(F.avg("v").alias("m")).collect()}


@pytest.mark.parametrize("line", ["1,pay,t", "1,pay,t,5,6", "x,pay,t,5", "1,pay,t,5.5", "1,pay,t,"])
def test_broken_order_lines_stop_the_job(spark, line):
    """The lines are made up for the test."""
    with pytest.raises(Exception, match="expected 4 fields|CAST_INVALID_INPUT"):
        parse_order_lines(spark.createDataFrame([("7,create,,3",), (line,)], "line string")).collect()
