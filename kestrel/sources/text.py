"""Plain-text sources and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str | list[str], with_file: bool = False) -> DataFrame:
    """One row per line of a file or folder of text files (``value string``).

    Plain and compressed files (bz2, gzip, ...) on any Hadoop file system are
    read; bz2 files are splittable, so one large file still spreads over many
    tasks. Lines keep their text exactly, without the line terminator. With
    ``with_file`` the source path is added as ``file``.
    """
    df = spark.read.text(path)
    if with_file:
        df = df.select("value", F.col("_metadata.file_path").alias("file"))
    return df


def write_lines(df: DataFrame, path: str, col: str = "line", compression: str | None = None) -> None:
    """Write one string column as text part files, replacing earlier output."""
    writer = df.select(F.col(col).alias("value")).write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
