"""Fingerprints, hard negatives and the manifest against plain Python, odd rows included.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidal.llm import fingerprints, manifest, negatives

WORDS = "river level sensor water stone wall town quiet report morning".split()


def prose(seed: int, words: int = 80) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + str(rnd.randrange(50)) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null and empty texts, repeated rows, a repeated and a null id, a very long text, clashing columns."""
    rows = [(1, None), (2, ""), (3, prose(1)), (3, prose(1)), (4, prose(1) + " end"), (None, prose(2)), (5, prose(3, 60_000)),
            (6, "İ 😀 \x00 é"), (7, " \n\t ")]
    return spark.createDataFrame([(i, t, "a", 7) for i, t in rows], "doc_id long, text string, term string, row int").cache()


def test_every_row_gets_a_fingerprint(odd_docs):
    rows = fingerprints.fingerprints(odd_docs, ["doc_id", "row"]).collect()
    assert len(rows) == odd_docs.count() and all(r["row"] == 7 for r in rows)
    found = defaultdict(set)
    for r in rows:
        found[r["doc_id"]].add(r["fingerprint"])
    assert found[1] == found[2] == found[7] and len(found[3]) == 1 and found[3] != found[5]
    (a,), (b,) = found[3], found[4]
    assert (a ^ b & (1 << 64) - 1).bit_count() < 16
    assert fingerprints.fingerprints(odd_docs.limit(0)).count() == 0


def test_fingerprint_bits_are_majorities(spark):
    text = prose(5, 40)
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    hashes = df.select(fingerprints.term_hashes(F.col("text"))).first()[0]
    assert len(hashes) == 36
    wanted = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert fingerprints.fingerprints(df).first()["fingerprint"] & (1 << 64) - 1 == wanted


def test_close_pairs_equal_comparing_all(spark):
    rnd = random.Random(4)
    prints = [rnd.getrandbits(64) for _ in range(60)]
    prints += [p ^ sum(1 << bit for bit in rnd.sample(range(64), rnd.randrange(6))) for p in prints for _ in range(6)]
    rows = [(fingerprints.signed(p),) for p in prints] + [(None,)]
    df = spark.createDataFrame(rows, "fingerprint long")
    different = {r[0] for r in rows} - {None}
    close = lambda a, b, radius: ((a ^ b) & (1 << 64) - 1).bit_count() <= radius
    for radius, blocks in ((3, 6), (1, 3), (3, 5)):
        got = [(r["a"], r["b"]) for r in fingerprints.close_pairs(df, radius, blocks).collect()]
        assert sorted(got) == sorted((a, b) for a in different for b in different if a != b and close(a, b, radius))
    counts = {r["fingerprint"]: r["neighbours"] for r in fingerprints.neighbour_counts(df.dropna()).collect()}
    assert counts == {a: sum(close(a, b[0], 3) for b in rows[:-1]) - 1 for a in different}


def plain_negatives(rows, anchors):
    """What :func:`negatives.hard_negatives` returns, by sorting all rows for each anchor."""
    found = []
    for anchor, label, vector in sorted({r for r in rows if r[0] in anchors}):
        scored = sorted({(-sum(a * b for a, b in zip(vector, v)), i, own) for i, own, v in rows if i != anchor})
        for best, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and 50 * -best <= 100 * -s[0] <= 95 * -best][:3]
            found += [(anchor, positive, rank + 1, i, -best, -score) for rank, (score, i, _) in enumerate(inside)]
    return sorted(found)


def test_hard_negatives_equal_sorting_everything(spark):
    rnd = random.Random(6)
    # Few different components make many ties, zero and negative scores among them.
    rows = [(i, rnd.randrange(3), tuple(rnd.randrange(-2, 3) for _ in range(4))) for i in range(1500)]
    rows += rows[:40]
    stored = [(i, label, [x / 256 for x in vector], "x") for i, label, vector in rows]
    broken = [(2000, None, [1.0], "x"), (2001, 1, None, "x"), (2002, 1, [float("nan")], "x"), (2003, 1, [1.0, None], "x"),
              (2004, 1, [float("inf")], "x"), (None, 1, [1.0], "x")]
    schema = "vec_id long, label int, embedding array<double>, score string"
    df = spark.createDataFrame(stored + broken, schema).repartition(5)
    for anchors in (1024, 7):
        got = negatives.hard_negatives(df, F.col("id") % 100 == 0, anchors=anchors)
        assert sorted(map(tuple, got.collect())) == plain_negatives(rows, set(range(0, 1500, 100)))
    assert negatives.hard_negatives(df.limit(0), F.col("id") > 0).count() == 0
    assert negatives.hard_negatives(df, F.col("id") < 0).count() == 0


def hashed(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def plain_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [hashed(*nodes[at:at + 16]) for at in range(0, len(nodes), 16)]
    return nodes[0]


def test_manifest_proves_rows(spark):
    sizes = {None: 17, "": 1, "é": 16, "z": 4500, "a": 256, "b": 257}
    rows = [(i, group, f"Text {i}") for group, size in sizes.items() for i in range(size)] + [(3, "b", "Text 3"), (None, "a", None)]
    df = spark.createDataFrame(rows, "at long, digest string, text string").repartition(7)
    proofs = manifest.merkle_manifest(df, manifest.row_digest("at", "text"), "digest", ["at"]).select(
        "row.*", "leaf", "subroot", "root", "path", manifest.folded(F.col("path"), F.col("leaf")).alias("again"),
        manifest.folded(F.col("path"), F.lit("x")).alias("other")).collect()
    assert len(proofs) == len(rows)

    leaf = lambda i, text: hashed(*("-" if v is None else f"{len(str(v))}:{v}" for v in (i, text)))
    leaves = defaultdict(list)
    for i, group, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        leaves[group].append(leaf(i, text))
    subroots = {group: plain_root(found) for group, found in leaves.items()}
    root = plain_root([subroots[group] for group in sorted(subroots, key=lambda g: (g is not None, (g or "").encode()))])
    for r in proofs:
        assert (r["leaf"], r["subroot"], r["root"]) == (leaf(r["at"], r["text"]), subroots[r["digest"]], root)
        assert r["again"] == root != r["other"]
    assert manifest.merkle_manifest(df.limit(0), F.lit("x"), "digest", ["at"]).count() == 0
