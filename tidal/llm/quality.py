"""Quality rules whose cutoffs are chosen on labelled documents with a risk guarantee.

Each rule relates a count to what is customary, and a document's score is the rule it
breaks by most.  For each stratum, such as a language, the cutoff on that score comes from
labelled documents: an exact binomial bound shows that good documents are rejected at no
more than the stated rate, and the error probability covers all strata and cutoffs tried.
A stratum with too few labels to show that rejects nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidal.llm.store import fresh_name, land

ASCII_SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MARKS = "!?"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_lines"]

# A measure, what it is counted against, and the share that is customary at most.
RULES = (("n_symbols", "n_words", 0.1), ("n_marks", "n_words", 0.2), ("n_dup_lines", "n_lines", 0.3),
         ("n_repeat_words", "n_words", 0.4))
# Scores that may become cutoffs, from lenient to strict: multiples of what is customary.
CUTOFFS = [8.0, 6.0, 4.0, 3.0, 2.5, 2.0, 1.75, 1.5, 1.25, 1.0, 0.85, 0.7, 0.6, 0.5]
FALSE_REJECTIONS = 0.02
ERROR = 0.05


def repeated_words(words: list[bytes]) -> int:
    """Words covered by three-word windows that occur at least twice in ``words``."""
    if len(words) < 4:
        return 0
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    codes = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    pairs = codes[:-1] * len(number) + codes[1:]
    if len(number) > 2_000_000:  # three factors would no longer fit in 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(number) + codes[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    covered = np.zeros(len(words), bool)
    for twice in (order[1:][same], order[:-1][same]):
        for offset in range(3):
            covered[twice + offset] = True
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES``; zeros for a null text."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(ASCII_SPACES)]
    return (len(words), len(text) - sum(map(text.count, ASCII_SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), sum(map(text.count, MARKS)), len(lines))


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def text_measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(text) for text in texts], columns=MEASURES)


def base_failed(measures: Column) -> Column:
    """Too short, or mostly repetition: rejected whatever the labels say."""
    return (measures["n_words"] < 50) | (100 * measures["n_repeat_words"] > 50 * measures["n_words"])


def badness(measures: Column) -> Column:
    """How many times the most broken rule's customary share is exceeded."""
    return F.greatest(*[measures[count] / F.greatest(measures[of], F.lit(1)) / customary
                        for count, of, customary in RULES])


def rate_bound(errors: int, trials: int, error: float) -> float:
    """The exact (Clopper-Pearson) upper bound on a rate, wrong with probability ``error`` at most."""
    if errors >= trials:
        return 1.0
    ways = [math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1) for k in range(errors + 1)]
    low, high = errors / trials, 1.0
    for _ in range(50):
        rate = (low + high) / 2
        at_most = sum(math.exp(way + k * math.log(rate) + (trials - k) * math.log1p(-rate))
                      for k, way in enumerate(ways))
        low, high = (rate, high) if at_most > error else (low, rate)
    return high


def choose_cutoff(good: list[int], bad: list[int], false_rejections: float, error: float) -> float:
    """The best of the cutoffs that are shown to be safe; infinity if none is.

    ``good`` and ``bad`` count the labelled documents above each of ``CUTOFFS``, then all
    of them.  Cutoffs are tested from lenient to strict up to the first that fails, so the
    tests share one error probability.  The best rejects most bad documents, less good ones.
    """
    best, gain = math.inf, 0
    for cutoff, wrong, right in zip(CUTOFFS, good, bad):
        if rate_bound(wrong, good[-1], error) > false_rejections:
            break
        if right - wrong > gain:
            best, gain = cutoff, right - wrong
    return best


def calibrate(judged: DataFrame, false_rejections: float = FALSE_REJECTIONS,
              error: float = ERROR) -> dict[str, float]:
    """A cutoff per stratum from ``stratum``, ``score`` and ``good`` of labelled documents.

    Only counts leave the executors: one row for each stratum.  Strata should be few.
    """
    above = lambda good: F.array(*[F.count_if((F.col("good") == F.lit(good)) & (F.col("score") > cutoff))
                                   for cutoff in CUTOFFS], F.count_if(F.col("good") == F.lit(good)))
    counts = judged.groupBy("stratum").agg(above(True).alias("good"), above(False).alias("bad")).collect()
    return {row["stratum"]: choose_cutoff(row["good"], row["bad"], false_rejections, error / len(counts))
            for row in counts if row["good"][-1]}


def judge(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
          stratum: str = "lang", keep_text: bool = True) -> DataFrame:
    """``docs`` with two more columns: ``measures`` of the text, and ``verdict``.

    ``labels`` (``doc_id``, ``quality`` 1 for good) covers some documents; rows with null
    labels are ignored and an id labelled twice counts as good if any label says so.  The
    verdict's ``base_failed`` holds the fixed rules, ``kept`` is false if they or the
    stratum's cutoff reject the document.  Null strata form one; a null or empty text fails
    the fixed rules.  The measured documents are written once and read twice.  Where
    ``docs`` has such columns, the new ones get underscores appended.
    """
    measures, verdict = fresh_name(docs, "measures"), fresh_name(docs, "verdict")
    measured = docs.withColumn(measures, text_measures(F.col(text)))
    measured = land(measured if keep_text else measured.drop(text), "measured")
    layer = F.coalesce(F.col(stratum).cast("string"), F.lit(""))
    found = F.col(measures)
    marks = (labels.where("doc_id is not null and quality is not null")
             .groupBy(F.col("doc_id").alias("_labelled")).agg((F.max("quality") == 1).alias("good")))
    judged = (measured.where(~base_failed(found))
              .select(F.col(doc_id).alias("_labelled"), layer.alias("stratum"), badness(found).alias("score"))
              .join(marks, "_labelled"))
    cutoffs = calibrate(judged)
    pairs = [F.lit(x) for item in cutoffs.items() for x in item]
    cutoff = F.coalesce(F.create_map(*pairs)[layer], F.lit(math.inf)) if pairs else F.lit(math.inf)
    return measured.withColumn(verdict, F.struct(
        base_failed(found).alias("base_failed"),
        (~base_failed(found) & (badness(found) <= cutoff)).alias("kept")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and say whether it is good enough to train on."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang", "text")
    judged = judge(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), keep_text=False)
    return judged.select("doc_id", *[f"measures.{name}" for name in MEASURES[:5]],
                         "verdict.base_failed", "verdict.kept")
