"""Turn raw documents into training input: filter, deduplicate, clean and encode.

Each stage reads what the one before it wrote, so a run can resume at any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidal.llm import contamination, pieces, quality, secret_scan, simhash
from tidal.llm.store import fresh_name, land


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, whose cutoffs come from the labelled ones."""
    judged = quality.judge(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    verdict = judged.columns[-1]
    return judged.where(F.col(f"{verdict}.kept")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    found, leaks = contamination.with_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(F.size(leaks) == 0).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their text replaced by what kind they were."""
    spans = fresh_name(docs, "secrets")
    masked = docs.withColumn(spans, secret_scan.secret_spans("text")).withColumn(
        "text", secret_scan.redact(F.col("text"), F.col(spans)))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, the vocabulary piece ids of each text, and what the next best segmentation has in their place.

    Training can draw from both segmentations (see :func:`tidal.llm.pieces.changed_pieces`).
    """
    found, segmented = pieces.with_pieces(docs.select("doc_id", "text"), remembered=50_000)
    return found.select("doc_id", segmented["pieces"].alias("pieces"), segmented["changes"].alias("changes"))


STAGES = [
    ("quality rules", drop_poor_text),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; the result is the last one's."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
