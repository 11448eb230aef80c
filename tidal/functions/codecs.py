"""Decoding sensor payloads from topic frames, with a reason for every reject.

A payload is JSON when, trimmed of spaces, it starts with ``{``: it must parse
as an object whose ``id`` is a JSON string and whose ``ts`` and ``vc`` are JSON
integers (quoted numbers and fractions are rejected; extra fields are ignored).
Otherwise it is CSV: exactly three comma-separated fields, each trimmed of
spaces, a non-empty id and base-10 integers ts and vc (vc within 32 bits).

JSON is parsed into a VARIANT value, whose per-field type check tells a number
from a quoted number; everything stays inside JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_INT_RE = r"^-?[0-9]+\z"


def decode_readings(frames: DataFrame, value: str = "value") -> DataFrame:
    """Add ``id``, ``ts``, ``vc`` and ``reject`` (null when the payload is valid)."""
    raw = F.col(value)
    text = F.trim(raw)
    is_json = text.startswith("{")
    # The parser stops after the first value.  Only a text that is one value in full keeps
    # the zero that follows it, both in an array and in an object.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    named = F.try_parse_json(F.concat(F.lit('{"a":'), text, F.lit(',"z":0}')))
    alone = ((F.try_variant_get(listed, "$[1]", "string") == "0")
             & (F.try_variant_get(named, "$.z", "string") == "0"))
    v = F.when(alone, F.try_parse_json(text))

    def kind(path: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(v, path, "variant"))

    json_id = F.try_variant_get(v, "$.id", "string")
    json_ts = F.try_variant_get(v, "$.ts", "long")
    json_vc = F.try_variant_get(v, "$.vc", "int")
    json_reject = (
        F.when(v.isNull(), F.lit("json: not parseable"))
        .when(~F.schema_of_variant(v).startswith("OBJECT"), F.lit("json: not an object"))
        .when(F.coalesce(kind("$.id"), F.lit("")) != "STRING", F.lit("json: id is not a string"))
        .when(~F.coalesce(kind("$.ts"), F.lit("")).isin(*INTEGER_TYPES), F.lit("json: ts is not an integer"))
        .when(~F.coalesce(kind("$.vc"), F.lit("")).isin(*INTEGER_TYPES), F.lit("json: vc is not an integer"))
        .when(json_vc.isNull(), F.lit("json: vc out of range")))

    parts = F.split(raw, ",", -1)
    f_id, f_ts, f_vc = (F.trim(F.get(parts, i)) for i in range(3))
    csv_ts = f_ts.try_cast("long")
    csv_vc = f_vc.try_cast("int")
    csv_reject = (
        F.when(F.size(parts) != 3, F.lit("csv: not three fields"))
        .when(f_id == "", F.lit("csv: empty id"))
        .when(~f_ts.rlike(_INT_RE) | csv_ts.isNull(), F.lit("csv: ts is not an integer"))
        .when(~f_vc.rlike(_INT_RE) | csv_vc.isNull(), F.lit("csv: vc is not a 32-bit integer")))

    reject = (F.when(raw.isNull(), F.lit("null value"))
              .when(is_json, json_reject)
              .otherwise(csv_reject))
    return frames.withColumns({
        "reject": reject,
        "id": F.when(is_json, json_id).otherwise(f_id),
        "ts": F.when(is_json, json_ts).otherwise(csv_ts),
        "vc": F.when(is_json, json_vc).otherwise(csv_vc),
    })


def split_valid(frames: DataFrame, value: str = "value") -> dict[str, DataFrame]:
    """Named outputs ``valid`` (typed readings) and ``quarantine`` (frames with a reason)."""
    decoded = decode_readings(frames, value)
    valid = decoded.where(F.col("reject").isNull()).drop("reject")
    quarantine = decoded.where(F.col("reject").isNotNull()).drop("id", "ts", "vc")
    return {"valid": valid, "quarantine": quarantine}


def parse_delimited(df: DataFrame, line: str, sep: str, schema: str) -> DataFrame:
    """Strictly parse delimited lines into typed columns (``schema`` as
    ``"name type, ..."``): a line with the wrong field count or a field that
    does not cast fails the job, as ANSI casts do."""
    fields = [f.strip().split() for f in schema.split(",")]
    parts = F.split(F.col(line), sep, -1)
    width = F.size(parts)
    checked = F.when(width == len(fields), parts).otherwise(
        F.raise_error(F.concat(F.lit(f"expected {len(fields)} fields: "), F.col(line))))
    return df.select(*[checked[i].cast(t).alias(n) for i, (n, t) in enumerate(fields)])
