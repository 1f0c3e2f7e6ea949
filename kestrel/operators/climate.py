"""Trusted daily values, monthly summaries and temperature trends from raw station readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.sources.readings import type_readings

#: Readings that one task combines, on average at most.
ROWS_PER_TASK = 1_000_000


def tasks_for(readings: DataFrame) -> int:
    """Tasks to combine the rows in: the shuffle partitions, or more if there are more rows than these can take."""
    return max(int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions")), readings.count() // ROWS_PER_TASK)


def clean_daily(raw: DataFrame) -> DataFrame:
    """(station, obs_date, element, value, n_values): one value per station, day and element.

    Rows with a quality flag, or without a date or number, are left out. Where reports disagree, the
    value is the mean of the distinct numbers and n_values says how many there were; repeats of a
    report change nothing.

    Few reports are repeated, so combining them before the shuffle would hold nearly all rows of an
    input split in memory to save little. Rows are dealt out by station, day and element first, to more
    tasks the more rows there are.
    """
    passed = type_readings(raw.where("coalesce(q_flag, '') = ''")).where("obs_date is not null and value is not null")
    key = ["station", "obs_date", "element"]
    return (passed.select(*key, "value").repartition(tasks_for(raw), *key).distinct()
            .groupBy(*key).agg(F.avg("value").alias("value"), F.count("*").alias("n_values")))


def monthly_summary(daily: DataFrame, tasks: int | None = None) -> DataFrame:
    """Mean low, mean high and total precipitation per station and month of ``clean_daily`` rows.

    A mean or total is null in a month without such values; n_days counts the days with any.

    Each month's rows are brought together first, in ``tasks`` tasks (by default, as many as suit the
    rows): combining days inside each input split would hold most of its rows in memory.
    """
    elements = ("TMIN", "TMAX", "PRCP")
    month = ["station", "year", "month"]
    days = (daily.where(F.col("element").isin(*elements))
            .select("station", F.year("obs_date").alias("year"), F.month("obs_date").alias("month"), "obs_date", "element", "value")
            .repartition(tasks or tasks_for(daily), *month).groupBy(*month, "obs_date")
            .agg(*(F.max(F.when(F.col("element") == e, F.col("value"))).alias(e) for e in elements)))
    return (days.groupBy(*month)
            .agg(F.avg("TMIN").alias("mean_tmin"), F.avg("TMAX").alias("mean_tmax"), F.sum("PRCP").alias("total_prcp"),
                 F.count("*").alias("n_days")))


def temperature_trends(monthly: DataFrame) -> DataFrame:
    """Per station, the slope per decade of its monthly highs over time, without the seasons.

    From each month's mean high the station's average for that calendar month is taken off; the
    least-squares line goes through what is left. The trend is null for a single month.
    """
    usual = F.avg("mean_tmax").over(Window.partitionBy("station", "month"))
    anomalies = monthly.where("mean_tmax is not null").select(
        "station", "year", (F.col("year") + (F.col("month") - 1) / 12).alias("time"), (F.col("mean_tmax") - usual).alias("anomaly"))
    return anomalies.groupBy("station").agg(
        F.count("*").alias("n_months"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.when(F.count("*") > 1, F.regr_slope("anomaly", "time") * 10).alias("trend"))
