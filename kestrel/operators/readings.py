"""Station-reading operators: temperature means, partial sums, yearly series.

All aggregations are plain ``groupBy`` aggregates, so Spark combines partial
sums map-side before the shuffle: a station holding a large share of all rows
costs one partial row per task, not one shuffled row per reading.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.numbers import is_decimal, round_half_up
from kestrel.sources.readings import parse_obs_date, year_prefix
from kestrel.sources.reports import report_lines

TEMPERATURE_ELEMENTS = ("TMIN", "TMAX")


def filter_readings(readings: DataFrame, elements: tuple[str, ...] = TEMPERATURE_ELEMENTS) -> DataFrame:
    """Rows of the chosen elements (exact, case-sensitive) that have a value.

    Quality flags are ignored: flagged values stay.
    """
    return readings.where(F.col("element").isin(*elements) & F.col("value").isNotNull())


def temperature_readings(readings: DataFrame) -> DataFrame:
    """Typed TMIN/TMAX rows with a value: station, obs_date, year, element, value."""
    return filter_readings(readings).select("station", "obs_date", "year", "element", "value")


def station_mean(readings: DataFrame, element: str = "TMAX") -> DataFrame:
    """Unrounded mean and count of one element per station (stations without it absent)."""
    return (
        filter_readings(readings, (element,))
        .groupBy("station")
        .agg(F.avg("value").alias("mean"), F.count("value").alias("n"))
    )


def _element_mean(element: str) -> Column:
    return F.avg(F.when(F.col("element") == element, F.col("value")))


def _rounded(c: Column, missing: float | None) -> Column:
    r = round_half_up(c, 2)
    return r if missing is None else F.coalesce(r, F.lit(float(missing)))


def station_min_max_means(readings: DataFrame, missing: float | None = None,
                          keys: tuple[str, ...] = ("station",)) -> DataFrame:
    """Mean TMIN and TMAX per key in one pass, rounded to two places (halves up).

    A mean is null when the key has no value of that element, or ``missing``
    when given (0.0 reproduces the classic report).
    """
    return (
        filter_readings(readings)
        .groupBy(*keys)
        .agg(_element_mean("TMIN").alias("mean_tmin"), _element_mean("TMAX").alias("mean_tmax"))
        .select(*keys,
                _rounded(F.col("mean_tmin"), missing).alias("mean_tmin"),
                _rounded(F.col("mean_tmax"), missing).alias("mean_tmax"))
    )


def station_year_means(readings: DataFrame, missing: float | None = None) -> DataFrame:
    """Rounded mean TMIN and TMAX per station and year; rows without a year are left out."""
    return station_min_max_means(readings.where(F.col("year").isNotNull()), missing,
                                 keys=("station", "year"))


def station_series(readings: DataFrame, missing: float | None = None) -> DataFrame:
    """One row per station with its yearly means as a year-ordered array.

    Aggregates by (station, year) first, so each station's series holds one
    small struct per year, then sorts those arrays; no reading-level sort.
    """
    yearly = station_year_means(readings, missing)
    return (
        yearly.groupBy("station")
        .agg(F.array_sort(F.collect_list(F.struct("year", "mean_tmin", "mean_tmax"))).alias("series"))
    )


def partial_means(readings: DataFrame, keys: tuple[str, ...] = ("station",)) -> DataFrame:
    """Mergeable sum and count of temperature values per key and element."""
    return (
        filter_readings(readings)
        .groupBy(*keys, "element")
        .agg(F.sum("value").alias("total"), F.count("value").alias("n"))
    )


def merge_means(*partials: DataFrame, keys: tuple[str, ...] = ("station",)) -> DataFrame:
    """Count-weighted merge of partial sums into unrounded means, without rescanning readings."""
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                   [p.select(*keys, "element", "total", "n") for p in partials])
    return (
        union.groupBy(*keys, "element")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        .select(*keys, "element",
                F.try_divide(F.col("total"), F.col("n")).alias("mean"),
                F.col("n").cast("long").alias("n"))
    )


def secondary_sort(df: DataFrame, group_by: list[str], order_by: list[str | Column]) -> DataFrame:
    """Lay rows out so each group is contiguous and ordered inside.

    Uses a range-partitioned sort on (group keys, order keys): groups come out
    adjacent and ordered, and a group far larger than the rest is split over
    consecutive partitions instead of overloading one task.
    """
    return df.orderBy(*[F.col(g).asc() for g in group_by], *order_by)


def sorted_station_readings(temps: DataFrame) -> DataFrame:
    """Temperature rows with each station's rows adjacent and ordered by year (nulls last)."""
    return secondary_sort(
        temps.select("station", "year", "element", "value"),
        ["station"], [F.col("year").asc_nulls_last()])


# ---- data quality -----------------------------------------------------------

def readings_quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows that fail a check, with the first failing reason.

    Order: 'bad_date' (null or not a real yyyyMMdd / yyyy-MM-dd date),
    'no_value' (null or empty), 'bad_value' (not a decimal number).
    """
    reason = (
        F.when(parse_obs_date(F.col("obs_date")).isNull(), F.lit("bad_date"))
        .when(F.col("value").isNull() | (F.col("value") == ""), F.lit("no_value"))
        .when(~is_decimal(F.col("value")), F.lit("bad_value"))
    )
    return (
        raw.select("station", "obs_date", "element", "value", "source_file", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def duplicate_readings(raw: DataFrame) -> DataFrame:
    """(station, obs_date, element) keys reported more than once, and how many values disagree."""
    return (
        raw.where(F.col("obs_date").isNotNull())
        .groupBy("station", "obs_date", "element")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("value").alias("n_values"))
        .where(F.col("n_rows") > 1)
    )


def late_readings_by_file(raw: DataFrame) -> DataFrame:
    """Per by-year file: all rows, rows dated before the file's year, rows without a year."""
    file_year = F.when(F.col("source_file").rlike(r"^[0-9]{4}"),
                       F.substring("source_file", 1, 4).cast("int"))
    row_year = year_prefix(F.col("obs_date"))
    return (
        raw.select("source_file", file_year.alias("file_year"), row_year.alias("row_year"))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("n_rows"),
             F.count_if(F.col("row_year") < F.col("file_year")).alias("n_late"),
             F.count_if(F.col("row_year").isNull()).alias("n_undated"))
    )


def station_element_profile(readings: DataFrame) -> DataFrame:
    """Per (station, element): rows, usable values and the parseable date range."""
    return (
        readings.groupBy("station", "element")
        .agg(F.count(F.lit(1)).alias("n_rows"),
             F.count("value").alias("n_values"),
             F.min("obs_date").alias("first_date"),
             F.max("obs_date").alias("last_date"))
    )


# ---- report lines -------------------------------------------------------------

def means_report_lines(means: DataFrame) -> DataFrame:
    """'station TAB tmin, tmax' per station; a missing mean prints as 0.0."""
    return report_lines(means, "means")


def series_report_lines(series: DataFrame) -> DataFrame:
    """'station TAB [(year, tmin, tmax),...]' per station, in ascending year."""
    return report_lines(series, "series")


_NO_DAY = 2 ** 31 - 1


def station_extremes(readings: DataFrame) -> DataFrame:
    """Per station and year: the highest TMAX and lowest TMIN with the day each occurred.

    Ties go to the earliest day; a value without a parseable date is chosen
    only when no dated value ties with it. One pass, with partial aggregation.
    """
    day = F.coalesce(F.unix_date("obs_date"), F.lit(_NO_DAY))
    hot = F.max(F.when(F.col("element") == "TMAX",
                       F.struct(F.col("value").alias("v"), (-day).alias("d"))))
    cold = F.min(F.when(F.col("element") == "TMIN",
                        F.struct(F.col("value").alias("v"), day.alias("d"))))

    def as_date(d: Column) -> Column:
        return F.when(d != F.lit(_NO_DAY), F.date_from_unix_date(d))

    return (
        filter_readings(readings).where(F.col("year").isNotNull())
        .groupBy("station", "year").agg(hot.alias("hot"), cold.alias("cold"))
        .select("station", "year",
                F.col("hot.v").alias("max_tmax"), as_date(-F.col("hot.d")).alias("max_tmax_date"),
                F.col("cold.v").alias("min_tmin"), as_date(F.col("cold.d")).alias("min_tmin_date"))
    )


def station_coverage_gaps(readings: DataFrame) -> DataFrame:
    """Runs of missing days between usable readings, per station and element.

    A usable reading has a parseable date and value. Days are made distinct
    first, so each (station, element) window holds at most one row per
    calendar day however many readings a station reports; a gap is every
    stretch of days strictly between two consecutive usable days.
    """
    days = (readings.where(F.col("obs_date").isNotNull() & F.col("value").isNotNull())
            .select("station", "element", "obs_date").distinct())
    w = Window.partitionBy("station", "element").orderBy("obs_date")
    nxt = F.lead("obs_date").over(w)
    return (
        days.select("station", "element", "obs_date", nxt.alias("next_date"))
        .where(F.datediff("next_date", "obs_date") > 1)
        .select("station", "element",
                F.date_add("obs_date", 1).alias("gap_start"),
                F.date_sub("next_date", 1).alias("gap_end"),
                (F.datediff("next_date", "obs_date") - 1).cast("int").alias("n_days"))
    )


def station_year_anomalies(readings: DataFrame, element: str = "TMAX") -> DataFrame:
    """Each station-year's mean of ``element`` against the station's mean over all its years.

    Per (station, year): n, mean, the station's overall mean (count-weighted
    over all its readings, years without a date left out) and anomaly = mean
    minus overall. The overall figure is merged from the per-year sums, so
    readings are scanned once; unrounded.
    """
    yearly = (filter_readings(readings, (element,)).where(F.col("year").isNotNull())
              .groupBy("station", "year")
              .agg(F.sum("value").alias("total"), F.count("value").alias("n")))
    station = Window.partitionBy("station")
    overall = F.sum("total").over(station) / F.sum("n").over(station)
    return yearly.select(
        "station", "year", "n",
        (F.col("total") / F.col("n")).alias("mean"),
        overall.alias("station_mean"),
        (F.col("total") / F.col("n") - overall).alias("anomaly"))
