"""Personal data in text, with doubtful finds judged by labelers that vote.

Addresses and numbers in an unmistakable form are always reported.  Doubtful forms, such
as a phone number without a country code, get votes from labelers that look at the format,
at lists of known values and at the words around.  Expectation-maximisation over the
counts of all vote patterns estimates how reliable each labeler is, without labelled data;
a logistic classifier trained on the outcome then decides each span.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidal.llm.store import land

# Java patterns.  A match can only begin where a run of its characters does, or where the
# last match ended (\G), so long runs are read once; possessive quantifiers never retry.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
DOUBTFUL = {
    "local_phone": r"(?<![0-9A-Za-z+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9A-Za-z-])",
    "national_id": r"(?<![0-9A-Za-z.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
    "person": r"(?<![A-Za-z])(?:Mr|Mrs|Ms|Dr|Prof)\.?\x20[A-Z][a-z]{1,20}+(?:\x20[A-Z][a-z]{1,20}+)?",
}
KINDS = [*BASE, *DOUBTFUL]
# A text without this pattern cannot hold the kind; it is cheap to look for.
NEEDED = {"email": "@", "phone": r"\+", "person": r"(?:M(?:r|rs|s)|Dr|Prof)\b"}

# Values known to be personal, and words that announce each kind.
FIRST_NAMES = ("James Mary John Anna Robert Maria David Laura Peter Julia Thomas Sarah Michael Sophie Paul Emma "
               "Carlos Elena Hans Claire Pierre Marie Juan Lucia").split()
CUES = {
    "local_phone": r"\b(?:phone|tel|telephone|call|mobile|cell|fax|contact|reach)\b",
    "national_id": r"\b(?:ssn|social|security|tax|insurance|identity|passport)\b",
    "person": r"\b(?:dear|by|from|contact|regards|sincerely|patient|signed|meet|call)\b",
}
AGAINST = r"(?:\b(?:version|part|item|order|serial|invoice|page|isbn|figure|room)\b\W*|[#=*/_])$"
LABELERS = ("format", "known", "cue", "setting")


def located(text: Column, kind: str, pattern: str) -> Column:
    """Matches of ``pattern`` in order, each with the length of the gap before it and its context."""
    cut = F.array(F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"),
                           F.split(text, pattern, -1).alias("gaps")))
    spans = F.flatten(F.transform(cut, lambda c: F.transform(c["values"], lambda value, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("number"), F.length(c["gaps"][i]).alias("gap"), value.alias("value"),
        F.right(c["gaps"][i], F.lit(40)).alias("before")))))
    return F.when(text.rlike(NEEDED.get(kind, "[0-9]")), spans)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits' check sum holds: every second from the right counts double."""
    def term(total: Column, i: Column) -> Column:
        digit = F.substring(value, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(value)), F.lit(0), term) % 10 == 0


def is_valid(kind: Column, value: Column) -> Column:
    """What the patterns cannot say about the base kinds."""
    number = digits(value)
    return (F.when(kind == "ip", F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) < 4)
                   & F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(0)) <= 255))
            .when(kind == "card", passes_luhn(number))
            .when(kind == "phone", F.length(number).between(9, 15)).otherwise(True))


def candidate_spans(docs: DataFrame) -> DataFrame:
    """``row``, ``kind``, ``start``, ``end``, ``value`` and ``before`` of all matches in ``spans`` of ``docs``."""
    rows = docs.select("row", F.inline("spans"))
    upto = F.sum(F.col("gap") + F.length("value")).over(Window.partitionBy("row", "kind").orderBy("number"))
    placed = rows.select("row", "kind", (upto - F.length("value")).alias("start"), upto.alias("end"), "value", "before")
    return placed.where(is_valid(F.col("kind"), F.col("value")))


def outside_base(spans: DataFrame) -> DataFrame:
    """Base spans, and doubtful ones that no base span overlaps."""
    base = F.col("kind").isin(*BASE)
    text = Window.partitionBy("row").orderBy("start", "end")
    earlier = F.max(F.when(base, F.col("end"))).over(text.rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(F.when(base, F.col("start"))).over(text.rowsBetween(1, Window.unboundedFollowing))
    return (spans.withColumns({"earlier": earlier, "later": later})
            .where(base | ((F.coalesce("earlier", F.lit(0)) <= F.col("start"))
                           & (F.coalesce("later", F.col("end")) >= F.col("end"))))
            .drop("earlier", "later"))


def votes() -> dict[str, Column]:
    """Each labeler's vote on a doubtful span: 1 for personal, -1 against, 0 without opinion."""
    kind, value, before = F.col("kind"), F.col("value"), F.lower("before")
    number = digits(value)
    vote = lambda yes, no=F.lit(False): F.when(yes, 1).when(no, -1).otherwise(0)
    cue = reduce(lambda found, item: found.when(kind == item[0], before.rlike(item[1])), CUES.items(), F)
    return {
        "format": vote(((kind == "local_phone") & value.startswith("(")) | (kind == "national_id")
                       | ((kind == "person") & value.rlike(r"\x20[A-Z][a-z]+\x20[A-Z]"))),
        "known": vote((kind == "person") & F.split(value, " ")[1].isin(*FIRST_NAMES),
                      ((kind == "national_id") & number.rlike("^(?:000|666|9)|^...00|0000$"))
                      | ((kind == "local_phone") & number.rlike("^[01]|^...[01]"))),
        "cue": vote(cue),
        "setting": vote(F.lit(False), before.rlike(AGAINST)),
    }


def estimate(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> list[float]:
    """The probability that spans with each vote pattern are personal, by expectation-maximisation.

    ``patterns`` pairs votes with how often they occur.  Labelers err independently given
    the truth; each has its own chance of each vote for either truth.  Starts from the
    majority of votes.
    """
    belief = [1 / (1 + math.exp(-1.5 * sum(votes) - 0.1)) for votes, _ in patterns]
    for _ in range(rounds):
        chance = []
        for side in (lambda b: b, lambda b: 1 - b):
            weight = sum(side(b) * n for b, (_, n) in zip(belief, patterns))
            table = {(i, vote): (1 + sum(side(b) * n for b, (votes, n) in zip(belief, patterns) if votes[i] == vote))
                     / (3 + weight) for i in range(len(LABELERS)) for vote in (-1, 0, 1)}
            chance.append((weight + 1, table))
        odds = [math.log(chance[0][0] / chance[1][0]) + sum(
            math.log(chance[0][1][i, vote] / chance[1][1][i, vote]) for i, vote in enumerate(votes))
            for votes, _ in patterns]
        belief = [1 / (1 + math.exp(-max(-30.0, min(30.0, o)))) for o in odds]
    return belief


def features(kind: str, votes: tuple[int, ...]) -> list[float]:
    return [1.0, *(float(kind == k) for k in DOUBTFUL), *map(float, votes)]


def train(rows: list[tuple[str, tuple[int, ...], int]], steps: int = 400) -> list[float]:
    """Weights of a logistic classifier fitted to the estimated beliefs, by gradient descent."""
    belief = estimate([(votes, n) for _, votes, n in rows])
    inputs, total = [features(kind, votes) for kind, votes, _ in rows], sum(n for *_, n in rows)
    weights = [0.0] * len(features("", (0,) * len(LABELERS)))
    for _ in range(steps):
        slope = [0.001 * w for w in weights]
        for x, target, (*_, n) in zip(inputs, belief, rows):
            error = 1 / (1 + math.exp(-sum(map(lambda w, v: w * v, weights, x)))) - target
            slope = [s + error * v * n / total for s, v in zip(slope, x)]
        weights = [w - s for w, s in zip(weights, slope)]
    return weights


def personal_spans(docs: DataFrame) -> DataFrame:
    """The spans to report from the rows of :func:`scan`: ``row``, ``kind``, ``start``, ``end``, ``value``.

    Positions are code points with the end exclusive.  Only the counts of vote patterns, a
    few hundred rows at most, reach the driver.
    """
    spans = outside_base(candidate_spans(docs)).withColumns(votes())
    doubtful = F.col("kind").isin(*DOUBTFUL)
    counted = spans.where(doubtful).groupBy("kind", *LABELERS).count().collect()
    columns = ["row", "kind", "start", "end", "value"]
    if not counted:
        return spans.select(columns)
    weights = train(sorted((r["kind"], tuple(r[name] for name in LABELERS), r["count"]) for r in counted))
    inputs = [F.lit(1.0), *[(F.col("kind") == kind).cast("double") for kind in DOUBTFUL], *map(F.col, LABELERS)]
    score = reduce(add, [w * x for w, x in zip(weights, inputs)])
    return spans.where(~doubtful | (score > 0)).select(columns)


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One stored row per document with a ``row`` number and all candidate ``spans`` of its text.

    Null texts have none.  Row numbers keep documents apart that share an id.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    found = [F.coalesce(located(content, kind, pattern), F.array()) for kind, pattern in (BASE | DOUBTFUL).items()]
    return land(docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                            F.concat(*found).alias("spans")), "spans")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data in every document: counts per base kind, their digest, and all spans."""
    docs = scan(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    listed = (personal_spans(docs).groupBy("row")
              .agg(F.sort_array(F.collect_list(F.struct(order.alias("order"), "start", "end", "kind"))).alias("found")))
    found = F.coalesce("found", F.array())
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return docs.select("row", "doc_id").join(listed, "row", "left").select(
        "doc_id", *map(count, BASE),
        F.sha2(joined(F.filter(found, lambda s: s["order"] <= len(BASE))), 256).alias("base_sha256"),
        joined(found).alias("spans"))
