"""Licenses that texts state, by the share of a known wording that they hold.

The templates are short statements, file headers and whole license texts.  Documents and
templates are seen as runs of five words (shingles), in overlapping windows of three.  A
window has a MinHash for each band, its shingle that comes first in the band's order, and a
document is checked against the templates with which it shares one.  There a template
counts as present where a stretch of its own length holds at least 80% of its shingles.

A statement of a single shingle is missed if it is neither the least nor the greatest in any
of its three windows.  That happens in one order in 15, and in all five in about 1 of 760,000
cases.  Longer statements have more shingles to be found by.  Templates under five words are
one run of their own length, which is looked up as it is.

The AGPL-3.0 text was put together from that of GPL-3.0 and its own passages; the BSD, MIT
and ISC texts were typed in.  None was compared with an official copy.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidal.llm.store import land

SHINGLE = 5
SIMILARITY = 0.8
WINDOW = 3
# Each order of shingles compares their hashes from another bit on, and makes two bands: one
# keeps the least shingle of a window, the other the greatest.
ORDERS = (0, 12, 24, 36, 48)
# Up to so many template shingles are sent to every task; more are joined by shuffling.
BROADCAST_SHINGLES = 2_000_000
SPLIT = r"[^\p{L}\p{N}]+"
# Whole license texts, one file per SPDX identifier.
TEXTS = Path(__file__).parent / "license_texts"


def gnu_names(kind: str, short: str, version: int) -> tuple[str, ...]:
    """The ways to name one version of a GNU license."""
    return (f"GNU {kind} License, version {version}", f"GNU {kind} License v{version}",
            f"version {version} of the GNU {kind} License", f"GNU {short} version {version}", f"GNU {short} v{version}",
            f"GNU {short}v{version}", f"{short} version {version}", f"{short} v{version}")


def creative_commons_names(kind: str, short: str) -> tuple[str, ...]:
    return (f"CC {short} 4.0", f"Creative Commons {kind} 4.0 International License", f"Creative Commons {kind} 4.0 License",
            f"Creative Commons {kind} International License 4.0")


# How licenses are named in statements, by SPDX identifier.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License", "Apache License 2.0", "Apache Software License 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"),
    "CC-BY-4.0": creative_commons_names("Attribution", "BY"),
    "CC-BY-NC-4.0": creative_commons_names("Attribution-NonCommercial", "BY-NC"),
    "CC-BY-SA-4.0": creative_commons_names("Attribution-ShareAlike", "BY-SA"),
    "GPL-2.0": gnu_names("General Public", "GPL", 2),
    "GPL-3.0": gnu_names("General Public", "GPL", 3),
    "AGPL-3.0": gnu_names("Affero General Public", "AGPL", 3),
    "LGPL-3.0": gnu_names("Lesser General Public", "LGPL", 3),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"),
    "ISC": ("ISC License",),
}
STATEMENTS = [f"{verb} under {article}{{}}" for verb in ("licensed", "released", "distributed", "available", "published", "provided")
              for article in ("the ", "a ", "an ", "")]
STATEMENTS += ["under the terms of the {}", "under the terms of {}", "under the terms and conditions of the {}"]

GNU_HEADERS = (
    "you can redistribute it and/or modify it under the terms of the GNU {kind} License as published by the Free Software "
    "Foundation, either version {version} of the License, or (at your option) any later version",
    "under the terms of the GNU {kind} License as published by the Free Software Foundation, version {version}",
    "under the terms of the GNU {kind} License version {version} as published by the Free Software Foundation",
)
CREATIVE_COMMONS_TERMS = (
    "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this "
    "Creative Commons {kind} 4.0 International Public License",
)
# Headers of files, and passages that only one license's text holds.
HEADERS = {
    "GPL-2.0": [form.format(kind="General Public", version=2) for form in GNU_HEADERS],
    "GPL-3.0": [form.format(kind="General Public", version=3) for form in GNU_HEADERS],
    "AGPL-3.0": [form.format(kind="Affero General Public", version=3) for form in GNU_HEADERS],
    "LGPL-3.0": [form.format(kind="Lesser General Public", version=3) for form in GNU_HEADERS],
    "CC-BY-4.0": [form.format(kind="Attribution") for form in CREATIVE_COMMONS_TERMS],
    "CC-BY-NC-4.0": [form.format(kind="Attribution-NonCommercial") for form in CREATIVE_COMMONS_TERMS],
    "CC-BY-SA-4.0": [form.format(kind="Attribution-ShareAlike") for form in CREATIVE_COMMONS_TERMS],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction'],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted"],
    "Apache-2.0": ["you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"],
    "BSD-3-Clause": ["Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written permission"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at"],
}


def word_list(text: Column) -> Column:
    """Words of letters and digits in lower case."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), SPLIT), lambda word: word != "")


def shingles(words: Column, length: int = SHINGLE) -> Column:
    """Hashes of the runs of ``length`` words; none for a shorter text."""
    at = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)])
    return F.when(F.size(words) >= length, F.transform(F.sequence(F.lit(0), F.size(words) - length), at)).otherwise(
        F.array().cast("array<bigint>"))


def text_shingles(text: Column, length: int = SHINGLE) -> Column:
    # An array of one binds the words, which are used many times, so that they are computed once.
    return F.flatten(F.transform(F.array(word_list(text)), lambda words: shingles(words, length)))


def turned(value: Column, bits: int) -> Column:
    """A 64-bit hash with its first ``bits`` bits moved to the end."""
    return value if bits % 64 == 0 else F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def min_hashes(runs: Column) -> Column:
    """The different MinHashes of all windows of ``runs``, of every band.

    Those are the runs that are the least or greatest of some window in some order: two
    neighbours in the window are both above or both below.  Orders are tried in turn, and most
    runs qualify in the first.  A text shorter than a window is one itself.
    """
    def chosen(run: Column, at: Column) -> Column:
        near = [F.get(runs, at + k) for k in range(1 - WINDOW, WINDOW) if k]

        def extreme(bits: int) -> Column:
            below = [turned(other, bits) < turned(run, bits) for other in near]
            return reduce(Column.__or__, [one == following for one, following in zip(below, below[1:])])
        # Of three runs, two equal ones are always the least or the greatest.
        return reduce(Column.__or__, [*map(extreme, ORDERS), *[other == run for other in near]])

    return F.array_distinct(F.when(F.size(runs) < WINDOW, runs).otherwise(F.filter(runs, chosen)))


def retrieve(docs: DataFrame, known: DataFrame, short: DataFrame, lengths: list[int]) -> DataFrame:
    """``doc_id`` of each document that shares a MinHash with a template, with those ``templates``.

    ``short`` has the templates under five words, of the given ``lengths``.
    """
    keys = known.select("template", F.explode(min_hashes(F.col("runs"))).alias("key")).union(short.select("template", "key"))
    # An array of one binds the words, and then the runs, so that they are computed once.
    words = F.array(word_list(F.col("text")))
    runs = F.transform(words, lambda found: F.struct(shingles(found).alias("runs"), F.concat(
        F.array().cast("array<bigint>"), *[shingles(found, length) for length in lengths]).alias("short")))
    own = F.flatten(F.transform(runs, lambda found: F.concat(min_hashes(found["runs"]), found["short"])))
    return (docs.select("doc_id", F.explode(own).alias("key")).join(F.broadcast(keys), "key")
            .groupBy("doc_id").agg(F.collect_set("template").alias("templates")))


def templates(spark: SparkSession) -> DataFrame:
    """The known statements, headers and texts as ``license``, ``template``."""
    rows = [(license_id, form.format(name)) for license_id, names in NAMES.items() for name in names
            for form in STATEMENTS]
    rows += [(license_id, f"SPDX-License-Identifier: {license_id}") for license_id in NAMES]
    rows += [(license_id, header) for license_id, headers in HEADERS.items() for header in headers]
    rows += [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    return spark.createDataFrame(rows, "license string, template string")


def find_passages(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Where a stretch of a template's length, from one of its shingles on, holds enough of them.

    Gives ``doc_id``, a ``row`` number, ``license``, ``shared`` (different shingles found),
    ``contained`` (their share) and the words from ``begin`` up to ``end``.
    """
    named = known.where("license is not null and template is not null")
    listed = named.select("license", text_shingles(F.col("template")).alias("runs")).where(F.size("runs") > 0).distinct()
    listed = listed.withColumn("template", F.xxhash64("license", "runs"))
    words = named.select("license", word_list(F.col("template")).alias("words"))
    short = words.where(F.size("words").between(1, SHINGLE - 1)).select(
        "license", F.size("words").alias("length"), F.xxhash64(F.lit("short"), "license", "words").alias("template"),
        F.coalesce(*[F.when(F.size("words") == length, shingles(F.col("words"), length)[0]) for length in range(1, SHINGLE)])
        .alias("key")).distinct()
    lengths = sorted(row["length"] for row in short.select("length").distinct().collect())
    # Landed, so that Spark knows how few documents there are before it joins their texts.
    candidates = land(retrieve(docs, listed, short, lengths), "license-candidates")
    checked = docs.join(candidates.withColumnRenamed("doc_id", "candidate"), F.col("doc_id").eqNullSafe(F.col("candidate"))).select(
        "doc_id", "templates", "text", F.monotonically_increasing_id().alias("row"))

    single = listed.select(
        "template", "license", F.size("runs").alias("length"), F.size(F.array_distinct("runs")).alias("total"),
        F.explode(F.array_distinct("runs")).alias("shingle"))
    if single.count() <= BROADCAST_SHINGLES:
        single = F.broadcast(single)
    others = ["doc_id"]
    found = (checked.select("doc_id", "row", "templates", F.posexplode(text_shingles(F.col("text"))).alias("at", "shingle"))
             .join(single, "shingle").where(F.array_contains("templates", F.col("template"))))
    whole = [checked.select("doc_id", "row", F.posexplode(text_shingles(F.col("text"), length)).alias("begin", "key"))
             .join(F.broadcast(short.where(F.col("length") == length)), "key")
             .select("doc_id", "row", "license", F.lit(1).cast("long").alias("shared"), F.lit(1.0).alias("contained"), "begin",
                     (F.col("begin") + length).alias("end")) for length in lengths]

    # A stretch that ends at a place counts each shingle from where it is found until it is
    # found again or falls out of the stretch, so running sums give all stretches' counts.
    pair = ["row", "template"]
    enough = F.col("total") * SIMILARITY
    again = F.lead("at").over(Window.partitionBy(*pair, "shingle").orderBy("at"))
    event = lambda place, change, at, begin: F.struct(
        place.alias("place"), F.lit(change).alias("change"), at.alias("at"), begin.alias("begin"))
    at, none = F.col("at"), F.lit(None).cast("int")
    so_far = Window.partitionBy(*pair).orderBy("place", F.col("begin").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    passages = (found.withColumn("hits", F.count("*").over(Window.partitionBy(*pair))).where(F.col("hits") >= enough)
            .withColumn("again", again)
            .select(*others, *pair, "license", "total", F.inline(F.array(
                event(at, 1, at, none), event(F.least("again", at + F.col("length")), -1, none, none),
                event(at + F.col("length") - 1, 0, none, at))))
            .withColumns({"shared": F.sum("change").over(so_far), "end": F.max("at").over(so_far) + SHINGLE})
            .where(F.col("begin").isNotNull() & (F.col("shared") >= enough))
            .select(*others, "row", "license", "shared", (F.col("shared") / F.col("total")).alias("contained"), "begin", "end"))
    return reduce(DataFrame.union, whole, passages)


def best_passages(passages: DataFrame) -> DataFrame:
    """``passages`` without those whose words, for half or more, a better one covers.

    The better one shares more shingles, or as many and a larger part of its template.
    Licenses that fit the same words equally well all stay.
    """
    ordered = Window.partitionBy("row").orderBy("begin", "end", "license", "shared", "contained")
    before = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    # Passages that overlap, directly or through others, form a group.
    groups = passages.withColumn("opens", (F.col("begin") >= F.coalesce(before, F.lit(0))).cast("int")).withColumn(
        "group", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    ranked = F.array_sort(F.collect_list(F.struct(
        (-F.col("shared")).alias("rank"), (-F.col("contained")).alias("missing"), "begin", "license", "end")))

    def covers(kept: Column, other: Column) -> Column:
        common = F.least(kept["end"], other["end"]) - F.greatest(kept["begin"], other["begin"])
        better = (kept["license"] == other["license"]) | (kept["rank"] < other["rank"]) | (kept["missing"] < other["missing"])
        return better & (2 * common >= other["end"] - other["begin"])

    add = lambda kept, other: F.when(F.exists(kept, lambda one: covers(one, other)), kept).otherwise(
        F.concat(kept, F.array(other)))
    return (groups.groupBy("row", "group").agg(F.first("doc_id").alias("doc_id"), ranked.alias("ranked"))
            .select("doc_id", F.inline(F.aggregate("ranked", F.slice("ranked", 1, 0), add)))
            .select("doc_id", "license", "begin", (-F.col("missing")).alias("contained")))


def find_licenses(docs: DataFrame, known: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``license``, ``word`` and ``contained`` for each license a document states.

    ``word`` is where the statement's first shingle begins, counted from 1, and
    ``contained`` the share of the template's shingles found there; of several places and
    templates of a license, the first place and the best share.  Nulls in ``known``
    (``license``, ``template``) and templates without a word are ignored.  Null and empty
    texts state nothing.  Rows that share an id, repeated ones too, count as one document.
    Very long texts are checked whole; only the runs that match a template leave a task.
    """
    passages = find_passages(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), known)
    return best_passages(passages).groupBy("doc_id", "license").agg(
        F.max("contained").alias("contained"), (F.min("begin") + 1).alias("word"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license that a document says it is under."""
    return find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"), templates(spark))
