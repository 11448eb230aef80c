"""Typed readers for the event logs stored as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidal.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` below ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one log with its declared schema (column pruning and filters reach the scan)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it lives."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one log as a file stream; each new Parquet file is a unit of progress.

    A table stored as a folder of files is streamed as is; a table stored as a
    single file is streamed from its folder with a file-name filter.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, name)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
