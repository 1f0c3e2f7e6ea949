"""Station-reading jobs over a dataset folder holding the ``readings`` table.

The ``readings`` table carries by-year CSV lines already split into text
fields (station, obs_date, element, value, flags, source_file, loaded_at).
Each job types those fields, aggregates, and where it is a report job writes
a result table and text report lines to a fresh run folder, returning the
stored result.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; tests compare them with the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import readings as ops
from kestrel.plans.dataset import load
from kestrel.session import new_run_dir
from kestrel.sources.readings import type_readings
from kestrel.sources.tables import read_table, write_table
from kestrel.sources.text import write_lines


def typed_readings(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return type_readings(load(spark, data_dir, "readings"), strict=strict)


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings, one row per raw row, unparseable dates and values null."""
    return typed_readings(spark, data_dir)


def temperature_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """TMIN and TMAX rows with a parseable value."""
    return ops.temperature_readings(typed_readings(spark, data_dir))


def station_tmax_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean and count of TMAX per station."""
    return ops.station_mean(typed_readings(spark, data_dir), "TMAX")


def station_means_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rounded mean TMIN and TMAX per station; writes a table and 'station TAB tmin, tmax' lines."""
    out = output_dir or new_run_dir(spark, "station-means")
    means = ops.station_min_max_means(typed_readings(spark, data_dir))
    write_table(means, out, "means")
    stored = read_table(spark, out, "means")
    write_lines(ops.means_report_lines(stored), f"{out}/report")
    return stored


def station_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded mean TMIN and TMAX per station and year (flat form of the series)."""
    return ops.station_year_means(typed_readings(spark, data_dir))


def station_series_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each station's yearly means as one year-ordered series; writes a table and report lines."""
    out = output_dir or new_run_dir(spark, "station-series")
    series = ops.station_series(typed_readings(spark, data_dir))
    write_table(series, out, "series")
    stored = read_table(spark, out, "series")
    write_lines(ops.series_report_lines(stored), f"{out}/report")
    return stored


def station_partial_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count of temperature values per (source_file, station, element)."""
    return ops.partial_means(typed_readings(spark, data_dir), keys=("source_file", "station"))


def file_year() -> F.Column:
    """The year a by-year file covers: the four digits its name starts with, else null."""
    return F.when(F.col("source_file").rlike(r"^[0-9]{4}"), F.substring("source_file", 1, 4).cast("int"))


def with_file_batches(df: DataFrame, n_batches: int) -> DataFrame:
    """Adds ``file_batch`` in 0..n-1: files grouped into consecutive ranges of their year.

    By-year files land in year order, so batch 0 holds the earliest files and
    the last batch the latest (plus files whose name carries no year). Every
    file falls in exactly one batch. The year range comes from one small
    aggregate over the file names.
    """
    lo, hi = df.agg(F.min(file_year()), F.max(file_year())).first()
    if lo is None:
        return df.withColumn("file_batch", F.lit(n_batches - 1))
    width = (hi - lo + 1) / n_batches
    batch = F.least(F.floor((file_year() - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(n_batches - 1))
    return df.withColumn("file_batch", F.coalesce(batch, F.lit(n_batches - 1)))


def merged_station_means(spark: SparkSession, data_dir: str, n_groups: int = 3) -> DataFrame:
    """Station means merged from per-file-group partial sums, never rescanning readings.

    The files are split into ``n_groups`` disjoint groups of consecutive years,
    each group's partial sums are kept apart (one scan tags every row with its
    group), and the summaries are then merged by count weight.
    """
    typed = with_file_batches(typed_readings(spark, data_dir), n_groups)
    partials = ops.partial_means(typed, keys=("file_batch", "station"))
    return ops.merge_means(partials)


def sorted_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature rows laid out by station, ordered by year within each station."""
    return ops.sorted_station_readings(ops.temperature_readings(typed_readings(spark, data_dir)))


def readings_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Unusable raw rows with their reason; written to a quarantine table."""
    out = output_dir or new_run_dir(spark, "readings-quarantine")
    write_table(ops.readings_quarantine(load(spark, data_dir, "readings")), out, "quarantine")
    return read_table(spark, out, "quarantine")


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys reported more than once and the number of distinct values among them."""
    return ops.duplicate_readings(load(spark, data_dir, "readings"))


def late_readings_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per by-year file: rows, late rows (earlier year) and undated rows."""
    return ops.late_readings_by_file(load(spark, data_dir, "readings"))


def station_element_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (station, element) coverage: rows, values, first and last date."""
    return ops.station_element_profile(typed_readings(spark, data_dir))


def means_report_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The station means report lines, written as text part files."""
    out = output_dir or new_run_dir(spark, "means-report")
    lines = ops.means_report_lines(ops.station_min_max_means(typed_readings(spark, data_dir)))
    write_lines(lines, f"{out}/report")
    return spark.read.text(f"{out}/report").select(F.col("value").alias("line"))


def series_report_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The station series report lines, written as text part files."""
    out = output_dir or new_run_dir(spark, "series-report")
    lines = ops.series_report_lines(ops.station_series(typed_readings(spark, data_dir)))
    write_lines(lines, f"{out}/report")
    return spark.read.text(f"{out}/report").select(F.col("value").alias("line"))


# ---- expected-result SQL (DuckDB) -------------------------------------------------

_TYPED_READINGS_SQL = r"""
SELECT station,
       COALESCE(
         CASE WHEN regexp_full_match(obs_date, '[0-9]{8}')
              THEN CAST(TRY_STRPTIME(obs_date, '%Y%m%d') AS DATE) END,
         CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(TRY_STRPTIME(obs_date, '%Y-%m-%d') AS DATE) END) AS obs_date,
       CASE WHEN regexp_matches(obs_date, '^[0-9]{4}')
            THEN CAST(substr(obs_date, 1, 4) AS INTEGER) END AS year,
       element,
       CASE WHEN regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(value AS DOUBLE) END AS value,
       source_file
FROM readings
"""

READ_READINGS_SQL = _TYPED_READINGS_SQL

TEMPERATURE_READINGS_SQL = f"""
SELECT station, obs_date, year, element, value
FROM ({_TYPED_READINGS_SQL}) t
WHERE element IN ('TMIN', 'TMAX') AND value IS NOT NULL
"""

STATION_TMAX_MEAN_SQL = f"""
SELECT station, avg(value) AS mean, count(value) AS n
FROM ({_TYPED_READINGS_SQL}) t
WHERE element = 'TMAX' AND value IS NOT NULL
GROUP BY station
"""

STATION_MEANS_SQL = f"""
SELECT station,
       floor(avg(value) FILTER (WHERE element = 'TMIN') * 100 + 0.5) / 100 AS mean_tmin,
       floor(avg(value) FILTER (WHERE element = 'TMAX') * 100 + 0.5) / 100 AS mean_tmax
FROM ({_TYPED_READINGS_SQL}) t
WHERE element IN ('TMIN', 'TMAX') AND value IS NOT NULL
GROUP BY station
"""

STATION_YEAR_MEANS_SQL = f"""
SELECT station, year,
       floor(avg(value) FILTER (WHERE element = 'TMIN') * 100 + 0.5) / 100 AS mean_tmin,
       floor(avg(value) FILTER (WHERE element = 'TMAX') * 100 + 0.5) / 100 AS mean_tmax
FROM ({_TYPED_READINGS_SQL}) t
WHERE element IN ('TMIN', 'TMAX') AND value IS NOT NULL AND year IS NOT NULL
GROUP BY station, year
"""

STATION_PARTIAL_SUMS_SQL = f"""
SELECT source_file, station, element, sum(value) AS total, count(value) AS n
FROM ({_TYPED_READINGS_SQL}) t
WHERE element IN ('TMIN', 'TMAX') AND value IS NOT NULL
GROUP BY source_file, station, element
"""

MERGED_STATION_MEANS_SQL = f"""
SELECT station, element, sum(value) / count(value) AS mean, count(value) AS n
FROM ({_TYPED_READINGS_SQL}) t
WHERE element IN ('TMIN', 'TMAX') AND value IS NOT NULL
GROUP BY station, element
"""

SORTED_STATION_READINGS_SQL = f"""
SELECT station, year, element, value
FROM ({_TYPED_READINGS_SQL}) t
WHERE element IN ('TMIN', 'TMAX') AND value IS NOT NULL
"""

READINGS_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT r.station, r.obs_date, r.element, r.value, r.source_file,
         CASE WHEN t.obs_date IS NULL THEN 'bad_date'
              WHEN r.value IS NULL OR r.value = '' THEN 'no_value'
              WHEN t.value IS NULL THEN 'bad_value' END AS reason
  FROM readings r,
       LATERAL (SELECT
         COALESCE(
           CASE WHEN regexp_full_match(r.obs_date, '[0-9]{{8}}')
                THEN CAST(TRY_STRPTIME(r.obs_date, '%Y%m%d') AS DATE) END,
           CASE WHEN regexp_full_match(r.obs_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN CAST(TRY_STRPTIME(r.obs_date, '%Y-%m-%d') AS DATE) END) AS obs_date,
         CASE WHEN regexp_full_match(r.value, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(r.value AS DOUBLE) END AS value) t
) q WHERE reason IS NOT NULL
"""

DUPLICATE_READINGS_SQL = """
SELECT station, obs_date, element, count(*) AS n_rows, count(DISTINCT value) AS n_values
FROM readings
WHERE obs_date IS NOT NULL
GROUP BY station, obs_date, element
HAVING count(*) > 1
"""

LATE_READINGS_BY_FILE_SQL = """
SELECT source_file, count(*) AS n_rows,
       count(*) FILTER (WHERE row_year < file_year) AS n_late,
       count(*) FILTER (WHERE row_year IS NULL) AS n_undated
FROM (
  SELECT source_file,
         CASE WHEN regexp_matches(source_file, '^[0-9]{4}')
              THEN CAST(substr(source_file, 1, 4) AS INTEGER) END AS file_year,
         CASE WHEN regexp_matches(obs_date, '^[0-9]{4}')
              THEN CAST(substr(obs_date, 1, 4) AS INTEGER) END AS row_year
  FROM readings) t
GROUP BY source_file
"""

STATION_ELEMENT_PROFILE_SQL = f"""
SELECT station, element, count(*) AS n_rows, count(value) AS n_values,
       min(obs_date) AS first_date, max(obs_date) AS last_date
FROM ({_TYPED_READINGS_SQL}) t
GROUP BY station, element
"""


def station_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest TMAX and lowest TMIN per station and year, with their days."""
    return ops.station_extremes(typed_readings(spark, data_dir))


STATION_EXTREMES_SQL = f"""
WITH t AS (
  SELECT * FROM ({_TYPED_READINGS_SQL}) r
  WHERE element IN ('TMIN', 'TMAX') AND value IS NOT NULL AND year IS NOT NULL),
m AS (
  SELECT station, year,
         max(value) FILTER (WHERE element = 'TMAX') AS max_tmax,
         min(value) FILTER (WHERE element = 'TMIN') AS min_tmin
  FROM t GROUP BY station, year)
SELECT m.station, m.year, m.max_tmax,
       (SELECT min(obs_date) FROM t WHERE t.station = m.station AND t.year = m.year
          AND t.element = 'TMAX' AND t.value = m.max_tmax) AS max_tmax_date,
       m.min_tmin,
       (SELECT min(obs_date) FROM t WHERE t.station = m.station AND t.year = m.year
          AND t.element = 'TMIN' AND t.value = m.min_tmin) AS min_tmin_date
FROM m
"""


def station_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of days without a usable reading, per station and element."""
    return ops.station_coverage_gaps(typed_readings(spark, data_dir))


STATION_COVERAGE_GAPS_SQL = f"""
SELECT station, element, obs_date + 1 AS gap_start, next_date - 1 AS gap_end,
       CAST(next_date - obs_date - 1 AS INTEGER) AS n_days
FROM (
  SELECT station, element, obs_date,
         lead(obs_date) OVER (PARTITION BY station, element ORDER BY obs_date) AS next_date
  FROM (SELECT DISTINCT station, element, obs_date FROM ({_TYPED_READINGS_SQL}) r
        WHERE obs_date IS NOT NULL AND value IS NOT NULL) d) g
WHERE next_date - obs_date > 1
"""


def station_year_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean TMAX per station-year against the station's all-years mean."""
    return ops.station_year_anomalies(typed_readings(spark, data_dir))


STATION_YEAR_ANOMALIES_SQL = f"""
SELECT station, year, n, total / n AS mean,
       sum(total) OVER (PARTITION BY station) / sum(n) OVER (PARTITION BY station) AS station_mean,
       total / n - sum(total) OVER (PARTITION BY station) / sum(n) OVER (PARTITION BY station) AS anomaly
FROM (SELECT station, year, sum(value) AS total, count(value) AS n
      FROM ({_TYPED_READINGS_SQL}) r
      WHERE element = 'TMAX' AND value IS NOT NULL AND year IS NOT NULL
      GROUP BY station, year) y
"""
