"""Climate jobs over a dataset folder holding the raw ``readings`` table.

The ``*_SQL`` constants state the same results in DuckDB SQL over a view of that name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import climate as ops
from kestrel.plans.dataset import load
from kestrel.plans.readings import _TYPED_READINGS_SQL
from kestrel.session import new_run_dir
from kestrel.sources.tables import read_table, write_table


def clean_daily_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trusted value per station, day and element."""
    return ops.clean_daily(load(spark, data_dir, "readings"))


def monthly_climate_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the cleaned daily values (``daily``) and, from them, each station's months (``monthly``)."""
    out = output_dir or new_run_dir(spark, "monthly-climate")
    write_table(clean_daily_readings(spark, data_dir), out, "daily")
    write_table(ops.monthly_summary(read_table(spark, out, "daily")), out, "monthly")
    return read_table(spark, out, "monthly")


def station_temperature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each station warmed or cooled, in tenths of a degree per decade."""
    raw = load(spark, data_dir, "readings")
    return ops.temperature_trends(ops.monthly_summary(ops.clean_daily(raw), ops.tasks_for(raw)))


CLEAN_DAILY_SQL = f"""
SELECT station, obs_date, element, avg(DISTINCT value) AS value, count(DISTINCT value) AS n_values
FROM ({_TYPED_READINGS_SQL} WHERE q_flag IS NULL OR q_flag = '') r
WHERE obs_date IS NOT NULL AND value IS NOT NULL
GROUP BY station, obs_date, element
"""

MONTHLY_CLIMATE_SQL = f"""
SELECT station, year(obs_date) AS year, month(obs_date) AS month,
       avg(value) FILTER (WHERE element = 'TMIN') AS mean_tmin,
       avg(value) FILTER (WHERE element = 'TMAX') AS mean_tmax,
       sum(value) FILTER (WHERE element = 'PRCP') AS total_prcp,
       count(DISTINCT obs_date) AS n_days
FROM ({CLEAN_DAILY_SQL}) d
WHERE element IN ('TMIN', 'TMAX', 'PRCP')
GROUP BY station, year(obs_date), month(obs_date)
"""

TEMPERATURE_TRENDS_SQL = f"""
SELECT station, count(*) AS n_months, min(year) AS first_year, max(year) AS last_year,
       CASE WHEN count(*) > 1 THEN regr_slope(anomaly, time) * 10 END AS trend
FROM (SELECT station, year, year + (month - 1) / 12 AS time,
             mean_tmax - avg(mean_tmax) OVER (PARTITION BY station, month) AS anomaly
      FROM ({MONTHLY_CLIMATE_SQL}) m WHERE mean_tmax IS NOT NULL) a
GROUP BY station
"""
