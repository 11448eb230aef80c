"""Streams give the batch result whatever the batch boundaries and restarts."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidal.plans import text
from tidal.schemas import TEXT_LINES
from tidal.streaming import jobs
from tidal.streaming.sinks import latest_per_key, read_batches, run_until_done, write_batch


def _land_in_files(spark, rows, schema, folder, order, files):
    df = spark.createDataFrame(rows, schema)
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    step = (hi - lo) // files + 1
    for i in range(files):
        df.where((F.col(order) >= lo + i * step) & (F.col(order) < lo + (i + 1) * step)) \
            .coalesce(1).write.mode("append").parquet(folder)


def test_word_count_survives_restarts(spark):
    work = tempfile.mkdtemp(prefix="run-")
    rnd = random.Random(5)
    words = ["flux", "Flux", "café", "café", "", "a\tb", "x"]
    rows = [(i, " ".join(rnd.choice(words) for _ in range(rnd.randint(0, 6)))) for i in range(300)]
    rows.append((300, None))
    _land_in_files(spark, rows, TEXT_LINES, f"{work}/in", "line_id", 5)
    for _ in range(3):  # three starts; each processes at most two new files, then stops
        lines = spark.readStream.schema(TEXT_LINES).option("maxFilesPerTrigger", 1).parquet(f"{work}/in")
        query = jobs.word_count_stream(lines).writeStream.outputMode("update") \
            .option("checkpointLocation", f"{work}/ckpt") \
            .foreachBatch(lambda b, i: write_batch(b, i, f"{work}/out")) \
            .trigger(availableNow=True).start()
        query.awaitTermination()
    got = {r.word: r.cnt for r in latest_per_key(spark, f"{work}/out", ["word"]).collect()}
    want = {r.word: r.cnt for r in text.word_counts(spark.createDataFrame(rows, TEXT_LINES)).collect()}
    assert got == want


def test_csv_declaration_reads_as_table_and_stream(spark):
    from tidal.schemas import READING
    from tidal.sources.files import declare_csv_table
    work = tempfile.mkdtemp(prefix="run-")
    rows = [("sensor_1", 10, 5), ("sensor_2", 11, None), ("sensor_1", 10, 5)]
    spark.createDataFrame(rows, READING).coalesce(1).write.option("nullValue", "").csv(f"{work}/in")
    table = declare_csv_table(spark, "csv_readings_test", f"{work}/in", READING)
    assert sorted(tuple(r) for r in spark.sql("SELECT * FROM csv_readings_test").collect()) == \
        sorted(rows, key=lambda r: (r[0], r[1]))
    assert table.where(F.col("vc").isNull()).count() == 1
    stream = declare_csv_table(spark, "csv_readings_stream", f"{work}/in", READING, streaming=True)
    run_until_done(lambda: stream.writeStream.option("checkpointLocation", f"{work}/ckpt")
                   .foreachBatch(lambda b, i: write_batch(b, i, f"{work}/out"))
                   .trigger(availableNow=True).start())
    assert read_batches(spark, f"{work}/out").count() == 3


def test_text_lines_kept_byte_for_byte(spark):
    from tidal.sources.files import read_lines, stream_lines
    work = tempfile.mkdtemp(prefix="run-")
    lines = ["plain", "", "  spaced  ", "tab\there", "carriage\rreturn", "naïve café 水位 😀"]
    with open(f"{work}/a.txt", "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))
    assert sorted(r.value for r in read_lines(spark, work).collect()) == sorted(lines)
    stream = stream_lines(spark, work)
    run_until_done(lambda: stream.writeStream.format("parquet").option("path", f"{work}-out")
                   .option("checkpointLocation", f"{work}-ckpt").trigger(availableNow=True).start())
    assert sorted(r.value for r in spark.read.parquet(f"{work}-out").collect()) == sorted(lines)


def test_native_watermark_windows_on_ordered_data(spark):
    import datetime as dt
    from tidal.operators.windows import time_windows
    work = tempfile.mkdtemp(prefix="run-")
    base = dt.datetime(2026, 3, 2)
    rows = [(f"s{i % 3}", base + dt.timedelta(seconds=i), i) for i in range(60)]
    schema = "id string, t timestamp, vc int"
    for lo in (0, 20, 40):
        spark.createDataFrame(rows[lo:lo + 20], schema).coalesce(1).write.mode("append").parquet(f"{work}/in")
    # a row far ahead closes every open window
    spark.createDataFrame([("flush", base + dt.timedelta(hours=1), 0)], schema) \
        .coalesce(1).write.mode("append").parquet(f"{work}/in")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/in")
    counted = jobs.windowed_with_watermark(stream, ["id"], "t", "10 seconds", "5 seconds",
                                           [F.count(F.lit(1)).alias("cnt")])
    run_until_done(lambda: counted.writeStream.outputMode("append").option("checkpointLocation", f"{work}/ckpt")
                   .foreachBatch(lambda b, i: write_batch(b, i, f"{work}/out"))
                   .trigger(availableNow=True).start())
    got = {(r.id, r.window_start, r.cnt) for r in read_batches(spark, f"{work}/out").collect()}
    want = {(r.id, r.window_start, r.cnt) for r in time_windows(
        spark.createDataFrame(rows, schema), ["id"], F.col("t"), "10 seconds",
        aggs=[F.count(F.lit(1)).alias("cnt")]).collect()}
    assert got == want


@pytest.mark.parametrize("bound", [None, 60])
def test_stream_join_reconciles_unique_transactions(spark, bound):
    from tidal.plans.orders import reconcile_payments
    from tidal.schemas import ORDER_LOG, RECEIPT_LOG
    work = tempfile.mkdtemp(prefix="run-")
    rnd = random.Random(8)
    orders, receipts = [], []
    for i in range(120):
        orders.append((i, "create", "", 1000 + i * 10, 2 * i))
        if rnd.random() < 0.8:
            orders.append((i, "pay", f"tx{i}", 1005 + i * 10, 2 * i + 1))
        if rnd.random() < 0.85:
            receipts.append((f"tx{i}", rnd.choice(["card", None]), 1000 + i * 10 + rnd.randint(-30, 30), i))
    _land_in_files(spark, orders, ORDER_LOG, f"{work}/orders", "seq", 3)
    _land_in_files(spark, receipts, RECEIPT_LOG, f"{work}/receipts", "seq", 3)
    o = spark.readStream.schema(ORDER_LOG).option("maxFilesPerTrigger", 1).parquet(f"{work}/orders")
    r = spark.readStream.schema(RECEIPT_LOG).option("maxFilesPerTrigger", 1).parquet(f"{work}/receipts")
    joined = jobs.reconcile_stream(o, r, bound_seconds=bound)
    run_until_done(lambda: joined.writeStream.option("checkpointLocation", f"{work}/ckpt")
                   .foreachBatch(lambda b, i: write_batch(b, i, f"{work}/out"))
                   .trigger(availableNow=True).start())
    got = sorted((x.pay_seq, x.receipt_seq) for x in read_batches(spark, f"{work}/out").collect())
    want = sorted((x.pay_seq, x.receipt_seq) for x in reconcile_payments(
        spark.createDataFrame(orders, ORDER_LOG), spark.createDataFrame(receipts, RECEIPT_LOG)).collect())
    assert got == want and len(got) > 50
