from __future__ import annotations

import os

import pytest

from kestrel.operators import climate as ops
from kestrel.plans import climate as jobs
from tests.helpers import assert_matches_sql, duck

RAW = "station string, obs_date string, element string, value string, q_flag string, source_file string"


@pytest.mark.parametrize("dataset", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql", [(jobs.clean_daily_readings, jobs.CLEAN_DAILY_SQL), (jobs.monthly_climate_job, jobs.MONTHLY_CLIMATE_SQL)])
def test_matches_sql(spark, request, dataset, job, sql):
    folder = request.getfixturevalue(dataset)
    assert_matches_sql(job(spark, folder), sql, folder)


@pytest.mark.parametrize("dataset", ["sf001", "odd_dir"])
def test_trends_match_sql(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    expected = {r[0]: r[1:] for r in duck(folder).execute(jobs.TEMPERATURE_TRENDS_SQL).fetchall()}
    got = {r.station: tuple(r)[1:] for r in jobs.station_temperature_trends(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for station, (*counts, trend) in got.items():
        assert counts == list(expected[station][:3])
        assert trend == pytest.approx(expected[station][3], abs=1e-6) if trend is not None else expected[station][3] is None


def test_conflicting_and_repeated_reports(spark):
    rows = [("A", "18900101", "TMAX", "10", None, "f"), ("A", "1890-01-01", "TMAX", "10.0", "", "g"), ("A", "18900101", "TMAX", "20", None, "f"),
            ("A", "18900101", "TMAX", "999", "X", "f"), ("A", "18900101", "tmax", "5", None, "f"), ("A", None, "TMAX", "5", None, "f"),
            ("A", "18900102", "PRCP", "n/a", None, "f"), ("A", "18900103", "PRCP", "4", None, "f")]
    daily = ops.clean_daily(spark.createDataFrame(rows * 2, RAW))
    assert sorted((str(r.obs_date), r.element, r.value, r.n_values) for r in daily.collect()) == [
        ("1890-01-01", "TMAX", 15.0, 2), ("1890-01-01", "tmax", 5.0, 1), ("1890-01-03", "PRCP", 4.0, 1)]
    assert [tuple(r) for r in ops.monthly_summary(daily).collect()] == [("A", 1890, 1, None, 15.0, 4.0, 2)]


def test_more_readings_are_dealt_to_more_tasks_before_they_are_combined(spark, monkeypatch):
    monkeypatch.setattr(ops, "ROWS_PER_TASK", 100)
    raw = spark.range(2000).selectExpr("concat('S', id) station", "concat('189001', 10 + id % 9) obs_date", "concat('T', id % 7) element",
                                       "string(id) value", "string(null) q_flag", "'f' source_file")
    daily = ops.clean_daily(raw)
    plan = daily._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
    assert daily.rdd.getNumPartitions() == 20 and daily.count() == 2000


def test_months_are_brought_together_before_their_days_are_combined(spark, monkeypatch):
    monkeypatch.setattr(ops, "ROWS_PER_TASK", 100)
    daily = spark.range(2000).selectExpr("concat('S', id % 50) station", "date_add(date'1890-01-01', int(id)) obs_date",
                                         "'TMAX' element", "double(id) value")
    monthly = ops.monthly_summary(daily)
    plan = monthly._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
    assert monthly.rdd.getNumPartitions() == 20 and sum(r.n_days for r in monthly.collect()) == 2000


@pytest.mark.parametrize("offset", [0.0, 250.0])
def test_a_steady_rise_is_found_under_the_seasons(spark, offset):
    rows = [("A", 1880 + y, m, 12.0 * (y + (m - 1) / 12) + 100.0 * (m % 6) + offset) for y in range(20) for m in range(1, 13)] + [("B", 1890, 1, 5.0)]
    got = {r.station: r for r in ops.temperature_trends(spark.createDataFrame(rows, "station string, year int, month int, mean_tmax double")).collect()}
    assert got["A"].trend == pytest.approx(120, rel=0.01) and (got["A"].n_months, got["A"].first_year, got["A"].last_year) == (240, 1880, 1899)
    assert got["B"].trend is None


def test_both_tables_are_written(spark, sf0001, tmp_path):
    jobs.monthly_climate_job(spark, sf0001, str(tmp_path))
    assert {"daily", "monthly"} <= set(os.listdir(tmp_path))
