"""Access to a dataset folder that holds one parquet file per input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the dataset folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stream_source(data_dir: str, name: str) -> str:
    """A path the file stream source accepts for one table file.

    The stream source wants a folder or a glob; a one-character class in the
    extension turns the single file into a glob that matches only itself.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"
