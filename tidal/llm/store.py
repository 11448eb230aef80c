"""Intermediate tables below the cluster's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidal.session import run_dir


def land(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder below ``spark.checkpoint.dir`` and reread it.

    Cuts the lineage: what follows reads files that every executor reaches, so losing
    an executor never repeats the work before this point.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fresh_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or ``wanted`` with underscores appended until no column has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
