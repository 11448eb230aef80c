"""Credentials in text, with weak candidates confirmed by the parts they belong with.

A credential has parts: an access identifier, a secret and often an endpoint.  Strong
forms of the first two are reported wherever they stand.  A weak part, such as a bare
random-looking string or a user name, is reported only if a part that complements it
stands in the same scope: close by, in the same block of lines.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Strong forms with the characters they need at least: in group 2 for the assignment,
# in the whole match for the others.
STRONG = (
    ("assign", 8, re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE)),
    ("access", 16, re.compile(r"AKIA[A-Z0-9]+")),
    ("hex", 32, re.compile(r"[0-9a-f]{32,}")),
)
# In lower case, a text with a match holds one of these; a plain search is much cheaper.
HINTS = {"assign": ("passw", "secret", "token", "apikey", "api_key"),
         "weak_id": ("user", "login", "account", "client", "key"),
         "weak_secret": tuple("0123456789"),
         "endpoint": ("://", "host")}

WEAK = (
    ("weak_id", re.compile(
        r"\b(?:user(?:name)?|login|account|client_?id|(?:access_?)?key_?id)[\"']?\x20*[:=]\x20*[\"']?"
        r"[A-Za-z0-9@._-]{3,}", re.ASCII | re.IGNORECASE)),
    ("weak_secret", re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])")),
    ("endpoint", re.compile(r"\b[a-z][a-z0-9+]{1,11}://[^\s\"'<>]{4,}|\bhost(?:name)?\x20*[:=]\x20*[A-Za-z0-9.-]{4,}",
                            re.ASCII | re.IGNORECASE)),
)
ROLE = {"assign": "secret", "hex": "secret", "weak_secret": "secret", "access": "id", "weak_id": "id",
        "endpoint": "endpoint"}
# The roles of which one must stand in scope before a weak part counts.
COMPLEMENTS = {"weak_id": ("secret",), "weak_secret": ("id", "endpoint"), "endpoint": ("secret",)}
ORDER = {kind: i for i, kind in enumerate(ROLE)} | {"assign": 0, "access": 1, "hex": 2}

SCOPE_CHARS = 300
Span = tuple[str, int, int]


def strong_spans(text: str) -> Iterator[Span]:
    lowered = text.lower()
    for kind, least, pattern in STRONG:
        if kind in HINTS and not any(hint in lowered for hint in HINTS[kind]):
            continue
        for match in pattern.finditer(text):
            if len(match[2] if kind == "assign" else match[0]) >= least:
                yield kind, match.start(), match.end()


def looks_random(value: str) -> bool:
    """Whether a bare string mixes cases and digits as generated secrets do."""
    digits = sum(c.isdigit() for c in value)
    return (3 <= digits < len(value) and value.lower() != value and value.upper() != value
            and len(set(value)) >= 12)


def weak_spans(text: str, taken: list[Span]) -> Iterator[Span]:
    """Weak parts outside the strong ones."""
    taken = sorted((start, end) for _, start, end in taken)
    starts = [start for start, _ in taken]
    reach = [0]
    for _, end in taken:
        reach.append(max(reach[-1], end))
    lowered = text.lower()
    for kind, pattern in WEAK:
        if not any(hint in lowered for hint in HINTS[kind]):
            continue
        for match in pattern.finditer(text):
            free = reach[bisect_left(starts, match.end())] <= match.start()
            if free and (kind != "weak_secret" or looks_random(match[0])):
                yield kind, match.start(), match.end()


def linked(text: str, parts: list[Span], scope_chars: int) -> Iterator[Span]:
    """The weak parts that have a complement in their scope.

    An interval join by position: each weak part looks up its nearest neighbours of a
    complementary role on either side, so many parts in one text cost no pair list.
    """
    places: dict[str, list[tuple[int, int]]] = {"id": [], "secret": [], "endpoint": []}
    for kind, start, end in sorted(parts, key=lambda part: part[1]):
        places[ROLE[kind]].append((start, end))
    for kind, start, end in parts:
        for role in COMPLEMENTS.get(kind, ()):
            others = places[role]
            at = bisect_left(others, (start, end))
            for other_start, other_end in others[max(0, at - 1):at + 1]:
                left, right = min(end, other_end), max(start, other_start)
                if right - left <= scope_chars and "\n\n" not in text[left:right]:
                    yield kind, start, end
                    break
            else:
                continue
            break


def find_spans(text: str | None, scope_chars: int = SCOPE_CHARS) -> list[Span]:
    """All reported spans of ``text`` in order of start, then kind; none for a null text."""
    if not text:
        return []
    found = list(strong_spans(text))
    weak = list(weak_spans(text, found))
    if weak:
        found += linked(text, found + weak, scope_chars)
    return sorted(found, key=lambda span: (span[1], ORDER[span[0]]))


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                       T.StructField("end", T.IntegerType())])))
def secret_spans(texts: pd.Series) -> pd.Series:
    """Spans of credentials, in code points with the end exclusive."""
    return texts.map(lambda text: [dict(zip(("kind", "start", "end"), s)) for s in find_spans(text)])


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every reported span replaced by its kind in angle brackets.

    Overlapping spans become one replacement, named for the first.
    """
    state = F.aggregate(
        spans, F.struct(F.lit("").alias("done"), F.lit(0).alias("upto")),
        lambda acc, s: F.when(
            s["start"] >= acc["upto"],
            F.struct(F.concat(acc["done"], F.substring(text, acc["upto"] + 1, s["start"] - acc["upto"]),
                              F.lit("<"), s["kind"], F.lit(">")).alias("done"), s["end"].alias("upto")))
        .otherwise(F.struct(acc["done"].alias("done"), F.greatest(acc["upto"], s["end"]).alias("upto"))),
        lambda acc: F.concat(acc["done"], F.substring(text, acc["upto"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, state).otherwise(text)


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every document for credentials: counts per strong form, their digest, and all spans.

    ``base_sha256`` covers the strong forms alone, so it stays comparable when the weak
    forms are tuned.  Documents without text have no spans.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = docs.select("doc_id", secret_spans("text").alias("found"))
    strong = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(joined(strong), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"))
