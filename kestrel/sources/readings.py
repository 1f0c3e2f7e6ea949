"""Station readings: headerless by-year CSV files to a typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.numbers import parse_decimal

# Field layout of one by-year CSV line; later fields, if any, are ignored.
RAW_READINGS_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("obs_date", T.StringType()),
    T.StructField("element", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("m_flag", T.StringType()),
    T.StructField("q_flag", T.StringType()),
    T.StructField("s_flag", T.StringType()),
    T.StructField("obs_time", T.StringType()),
])


def read_readings_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw readings from headerless CSV files, all fields as text.

    ``source_file`` is the file's base name (e.g. ``1887.csv``). Empty fields
    stay empty strings so that "empty" and "absent" remain distinguishable.
    """
    return (
        spark.read.schema(RAW_READINGS_SCHEMA)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(path)
        .withColumn("source_file", F.col("_metadata.file_name"))
    )


def parse_obs_date(c: Column) -> Column:
    """A date written as 'yyyyMMdd' or 'yyyy-MM-dd' that names a real day, else null."""
    compact = F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))
    dashed = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
    return F.coalesce(compact, dashed)


def year_prefix(c: Column) -> Column:
    """The first four characters of the date text as an int, when they are digits."""
    return F.when(c.rlike(r"^[0-9]{4}"), F.substring(c, 1, 4).cast("int"))


def type_readings(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Typed readings, one row per raw row (repeats kept).

    ``obs_date`` is parsed from either date form, ``year`` is the date text's
    four-digit prefix and ``value`` the number its text parses to; anything
    else becomes null. With ``strict`` a row with a null date or value fails
    the job instead.
    """
    obs_date = parse_obs_date(F.col("obs_date"))
    value = parse_decimal(F.col("value"))
    if strict:
        obs_date = F.coalesce(obs_date, F.raise_error(
            F.concat(F.lit("unparseable obs_date: "), F.coalesce(F.col("obs_date"), F.lit("null")))).cast("date"))
        value = F.coalesce(value, F.raise_error(
            F.concat(F.lit("unparseable value: "), F.coalesce(F.col("value"), F.lit("null")))).cast("double"))
    return raw.select(
        "station",
        obs_date.alias("obs_date"),
        year_prefix(F.col("obs_date")).alias("year"),
        "element",
        value.alias("value"),
        "source_file",
    )


def read_readings(spark: SparkSession, path: str | list[str], strict: bool = False) -> DataFrame:
    """Headerless by-year CSV files straight to typed readings (see ``type_readings``)."""
    return type_readings(read_readings_csv(spark, path), strict=strict)
