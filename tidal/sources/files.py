"""File sources: folders of text lines and declared delimited tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per line of every text file under ``path``.

    Lines break only at ``\\n``, so a carriage return or any other character
    inside a line is kept byte for byte.
    """
    return spark.read.option("lineSep", "\n").option("wholetext", "false").text(path)


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of files arriving in a landing folder, as an unbounded stream.

    The file source lists the folder each trigger and records the files it has
    read in the query's checkpoint, so each file is read exactly once, also
    across restarts.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def declare_csv_table(spark: SparkSession, name: str, path: str, schema: StructType | str,
                      sep: str = ",", streaming: bool = False) -> DataFrame:
    """Declare a typed table over headerless delimited files and register it as ``name``.

    The schema is given, never inferred; an empty field reads as null.  With
    ``streaming`` the same declaration reads the folder as a stream.
    """
    reader = spark.readStream if streaming else spark.read
    df = reader.schema(schema).option("header", "false").option("sep", sep) \
        .option("nullValue", "").option("mode", "FAILFAST").csv(path)
    df.createOrReplaceTempView(name)
    return df
