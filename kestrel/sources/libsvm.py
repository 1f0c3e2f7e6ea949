"""LIBSVM example files: ``label index:value ...`` with 1-based indices."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.numbers import parse_decimal


def write_libsvm_lines(lines: DataFrame, path: str, col: str = "line") -> None:
    """Write pre-rendered LIBSVM lines as text part files, replacing earlier output."""
    lines.select(F.col(col).alias("value")).write.mode("overwrite").text(path)


def write_libsvm(examples: DataFrame, path: str, label: str = "label", features: str = "features") -> None:
    """Write (label, vector) examples with Spark's LIBSVM writer (1-based indices)."""
    (examples.select(F.col(label).alias("label"), F.col(features).alias("features"))
     .write.mode("overwrite").format("libsvm").save(path))


def read_libsvm(spark: SparkSession, path: str, num_features: int, as_array: bool = True) -> DataFrame:
    """Load LIBSVM files as ``label double`` and fixed-width ``features``, one row per line.

    Absent indices and values that are not numbers read as 0.0, so no line is
    lost to one odd field. With ``as_array`` the features are an
    ``array<double>``; otherwise an ML vector.
    """
    terms = F.split("value", " ")
    value = F.transform(F.sequence(F.lit(1), F.lit(num_features)), lambda i: F.coalesce(
        parse_decimal(F.get(F.split(F.get(
            F.filter(terms, lambda t: t.startswith(F.concat(i.cast("string"), F.lit(":")))), F.lit(0)), ":", 2), F.lit(1))), F.lit(0.0)))
    df = spark.read.text(path).select(parse_decimal(terms[0]).alias("label"), value.alias("features"))
    return df if as_array else df.select("label", array_to_vector("features").alias("features"))
