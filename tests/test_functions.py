"""Decoders, text splitting, registered functions, JSON round trips and per-task maps."""

from __future__ import annotations

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidal.functions import udfs
from tidal.functions.codecs import split_valid
from tidal.functions.text import split_keep_inner
from tidal.plans import text, transforms

# made-up topic payloads covering each accepted and rejected form
FRAMES = [
    ("sensor_1,1772409600000,5", True),
    (" sensor_1 , 1772409600000 , 5 ", True),
    ('{"id": "sensor_2", "ts": 1772409600001, "vc": 7}', True),
    ('  {"vc": 8, "id": "ß-sensor", "ts": 1772409600002, "unit": "cm"}', True),
    ("sensor_1,1772409600000,5,", False),
    ("sensor_1 1772409600000 5", False),
    ("sensor_1,1772409600000", False),
    ("sensor_1,1772409600000,5.5", False),
    ("sensor_1,1772409600.5,5", False),
    ("sensor_1,1772409600000,99999999999", False),
    ('{"id": "sensor_2", "ts": "1772409600001", "vc": "7"}', False),
    ('{"id": null, "ts": 1, "vc": 1}', False),
    ('{"id": 3, "ts": 1, "vc": 1}', False),
    ('{"id": "sensor_', False),
    ("id,ts,vc", False),
    (",,", False),
    ("", False),
    ("   ", False),
    (None, False),
]


def test_payload_rules(spark):
    frames = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(FRAMES)], "offset long, value string")
    out = split_valid(frames)
    valid = {r.offset for r in out["valid"].collect()}
    assert valid == {i for i, (_, ok) in enumerate(FRAMES) if ok}
    rejected = out["quarantine"].collect()
    assert len(rejected) == sum(1 for _, ok in FRAMES if not ok)
    assert all(r.reject for r in rejected)
    typed = {r.offset: (r.id, r.ts, r.vc) for r in out["valid"].collect()}
    assert typed[1] == ("sensor_1", 1772409600000, 5)
    assert typed[3] == ("ß-sensor", 1772409600002, 8)


def test_split_keeps_inner_and_leading_empties(spark):
    lines = ["a b", " a  b  ", "", "   ", "x\ty", None]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, line string")
    got = {r.line_id: r.t for r in df.select("line_id", split_keep_inner("line").alias("t")).collect()}
    assert got == {0: ["a", "b"], 1: ["", "a", "", "b"], 2: [""], 3: [], 4: ["x\ty"], 5: None}
    counts = {r.word: r.cnt for r in text.word_counts(df).collect()}
    assert counts == {"a": 2, "b": 2, "": 3, "x\ty": 1}


def test_registered_functions(spark):
    udfs.register_utf16_length(spark)
    udfs.register_split_pieces(spark)
    df = spark.createDataFrame([("sensor_1",), ("a😀",), ("__x__",), ("__",), ("",), (None,)], "s string")
    df.createOrReplaceTempView("ids_for_test")
    lengths = {r.s: r.n for r in spark.sql("SELECT s, utf16_length(s) AS n FROM ids_for_test").collect()}
    assert lengths == {"sensor_1": 8, "a😀": 3, "__x__": 5, "__": 2, "": 0, None: None}
    inline = {r.s: r.n for r in df.select("s", udfs.utf16_length("s").alias("n")).collect()}
    assert inline == lengths
    pieces = [(r.s, r.pos, r.piece) for r in spark.sql(
        "SELECT s, p.pos, p.piece FROM ids_for_test LEFT JOIN LATERAL split_pieces(s) p ON TRUE").collect()]
    assert ("__", None, None) in pieces and ("", 0, "") in pieces and (None, None, None) in pieces
    assert sorted(p for p in pieces if p[0] == "__x__") == [("__x__", 0, ""), ("__x__", 1, ""),
                                                            ("__x__", 2, "x")]
    inner = [r.s for r in spark.sql(
        "SELECT s FROM ids_for_test, LATERAL split_pieces(s) p").collect()]
    assert "__" not in inner and None not in inner
    inline = [(r.s, r.pos, r.piece) for r in df.select(
        "s", F.posexplode_outer(udfs.split_pieces("s")).alias("pos", "piece")).collect()]
    assert sorted(inline, key=str) == sorted(pieces, key=str)


def test_json_round_trip_keeps_every_row(spark, small):
    out = transforms.json_roundtrip(spark, small)
    src = spark.read.parquet(f"{small}/sensor_readings.parquet").select("seq", "id", "ts", "vc")
    assert out.select("seq", "id", "ts", "vc").exceptAll(src).count() == 0
    assert src.exceptAll(out.select("seq", "id", "ts", "vc")).count() == 0
    sample = out.where(F.col("vc").isNull()).first()
    if sample is not None:
        assert json.loads(sample.payload)["vc"] is None
    special = spark.createDataFrame([(1, "ß-名前-😀", 5, None)], "seq long, id string, ts long, vc int")
    back = transforms.decode_readings(transforms.encode_readings(special)).first()
    assert (back.id, back.ts, back.vc) == ("ß-名前-😀", 5, None)


def test_top_n_table_aggregate_ties(spark):
    df = spark.createDataFrame([("a", 60), ("a", 60), ("a", 30), ("b", 5)], "id string, vc int")
    out = udfs.table_aggregate(df, ["id"], udfs.top_n_accumulator(2, "vc", ["id"]),
                               udfs.top_n_emitter(2, "vc", "id"), "id string, vc int",
                               "id string, value int, rank int")
    assert sorted(tuple(r) for r in out.collect()) == [("a", 60, 1), ("a", 60, 2), ("b", 5, 1)]


def test_map_with_setup_runs_once_per_task(spark):
    df = spark.range(0, 1000, numPartitions=4).select(F.col("id").alias("seq"))

    def fn(pdf, state, ctx):
        return pd.DataFrame({"seq": pdf["seq"], "task": state})

    out = udfs.map_with_setup(df, fn, "seq long, task long", setup=lambda ctx: ctx.partitionId())
    rows = out.collect()
    assert len(rows) == 1000
    assert len({r.task for r in rows}) == 4


def test_strict_parse_fails_on_malformed_lines(spark):
    from pyspark.errors import PySparkException
    from tidal.functions.codecs import parse_delimited
    good = spark.createDataFrame([("sensor_1 1000 5",)], "line string")
    row = parse_delimited(good, "line", " ", "id string, ts long, vc int").first()
    assert (row.id, row.ts, row.vc) == ("sensor_1", 1000, 5)
    bad = spark.createDataFrame([("sensor_1 1000",)], "line string")
    try:
        parse_delimited(bad, "line", " ", "id string, ts long, vc int").collect()
    except PySparkException:
        pass
    else:
        raise AssertionError("a malformed line must fail the job")


@pytest.mark.parametrize("payload", [
    '{"id":"a","ts":1,"vc":2} xyz', '{"id":"a","ts":1,"vc":2}}', '{"id":"a","ts":1,"vc":2}{"id":"b","ts":1,"vc":2}',
    '{"id":"a","ts":1,"vc":2},0', "a,1,2\n"])
def test_anything_after_a_payload_makes_it_invalid(spark, payload):
    from tidal.functions.codecs import decode_readings

    row = decode_readings(spark.createDataFrame([(payload,)], "value string")).first()
    assert row["reject"] is not None


def test_only_trailing_separators_are_dropped(spark):
    from tidal.functions.text import split_keep_inner

    row = spark.createDataFrame([("abc \n",)], "line string").select(split_keep_inner("line")).first()
    assert row[0] == ["abc", "\n"]
