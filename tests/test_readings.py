from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.numbers import round_half_up
from kestrel.operators import readings as ops
from kestrel.plans import readings as jobs
from kestrel.sources.readings import RAW_READINGS_SCHEMA, type_readings
from tests.helpers import assert_matches_sql, assert_same_rows

SQL_CASES = [
    ("read_readings", jobs.read_readings, jobs.READ_READINGS_SQL),
    ("temperature_readings", jobs.temperature_readings, jobs.TEMPERATURE_READINGS_SQL),
    ("station_tmax_mean_job", jobs.station_tmax_mean_job, jobs.STATION_TMAX_MEAN_SQL),
    ("station_means_job", jobs.station_means_job, jobs.STATION_MEANS_SQL),
    ("station_year_means", jobs.station_year_means, jobs.STATION_YEAR_MEANS_SQL),
    ("station_partial_sums", jobs.station_partial_sums, jobs.STATION_PARTIAL_SUMS_SQL),
    ("merged_station_means", jobs.merged_station_means, jobs.MERGED_STATION_MEANS_SQL),
    ("sorted_station_readings", jobs.sorted_station_readings, jobs.SORTED_STATION_READINGS_SQL),
    ("readings_quarantine", jobs.readings_quarantine, jobs.READINGS_QUARANTINE_SQL),
    ("duplicate_readings", jobs.duplicate_readings, jobs.DUPLICATE_READINGS_SQL),
    ("late_readings_by_file", jobs.late_readings_by_file, jobs.LATE_READINGS_BY_FILE_SQL),
    ("station_element_profile", jobs.station_element_profile, jobs.STATION_ELEMENT_PROFILE_SQL),
    ("station_extremes", jobs.station_extremes, jobs.STATION_EXTREMES_SQL),
    ("station_coverage_gaps", jobs.station_coverage_gaps, jobs.STATION_COVERAGE_GAPS_SQL),
    ("station_year_anomalies", jobs.station_year_anomalies, jobs.STATION_YEAR_ANOMALIES_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001, name)


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir, name)


# Hand-made station lines: S2 gets seven more zero TMIN rows so its 1889 mean is -0.125.
FIXTURE_LINES = [
    "S1,18870101,TMAX,100,,,E,",
    "S1,18870102,TMAX,105,,,E,",
    "S1,18860101,TMAX,154,,,E,",
    "S1,18870101,TMIN,-10,,,E,",
    "S1,18870103,TMIN,,,,E,",
    "S1,18870101,PRCP,7,,,E,",
    "S2,18890101,TMIN,-1,,,E,",
    "S3,18890101,PRCP,3,,,E,",
] + ["S2,18890102,TMIN,0,,,E,"] * 7


RAW_WITH_FILE = T.StructType(RAW_READINGS_SCHEMA.fields + [T.StructField("source_file", T.StringType())])


@pytest.fixture(scope="module")
def fixture_readings(spark):
    rows = [tuple((line.split(",") + [""] * 8)[:8]) + ("1889.csv",) for line in FIXTURE_LINES]
    raw = spark.createDataFrame(rows, RAW_WITH_FILE)
    return type_readings(raw)


def test_fixture_station_mean(fixture_readings):
    assert_same_rows(ops.station_mean(fixture_readings, "TMAX").collect(),
                     [("S1", 359 / 3, 3)])


def test_fixture_means_with_missing_zero(fixture_readings):
    got = ops.station_min_max_means(fixture_readings, missing=0.0).collect()
    assert_same_rows(got, [("S1", -10.0, 119.67), ("S2", -0.12, 0.0)])


def test_fixture_means_default_null(fixture_readings):
    got = ops.station_min_max_means(fixture_readings).collect()
    assert_same_rows(got, [("S1", -10.0, 119.67), ("S2", -0.12, None)])


def test_fixture_series_and_report(fixture_readings):
    series = ops.station_series(fixture_readings)
    got = {r.station: [tuple(x) for x in r.series] for r in series.collect()}
    assert got == {"S1": [(1886, None, 154.0), (1887, -10.0, 102.5)], "S2": [(1889, -0.12, None)]}
    lines = sorted(r.line for r in ops.series_report_lines(series).collect())
    assert lines == ["S1\t[(1886, 0.0, 154.0),(1887, -10.0, 102.5)]", "S2\t[(1889, -0.12, 0.0)]"]
    means = ops.means_report_lines(ops.station_min_max_means(fixture_readings)).collect()
    assert sorted(r.line for r in means) == ["S1\t-10.0, 119.67", "S2\t-0.12, 0.0"]


def test_rounding_halves_go_up(spark):
    df = spark.createDataFrame([(-0.125,), (1.005,), (0.125,), (2.675,)], "x double")
    got = [r[0] for r in df.select(round_half_up(F.col("x"))).collect()]
    assert got == [-0.12, 1.0, 0.13, 2.68]


def test_merge_is_independent_of_grouping(spark, sf001):
    typed = jobs.typed_readings(spark, sf001)
    direct = ops.merge_means(ops.partial_means(typed)).collect()
    for n in (1, 2, 5):
        merged = jobs.merged_station_means(spark, sf001, n)
        assert_same_rows(merged.collect(), direct, f"{n} groups")


def test_sorted_station_readings_layout(spark, sf001):
    rows = jobs.sorted_station_readings(spark, sf001).collect()
    seen, last = set(), None
    for r in rows:
        if r.station != (last.station if last else None):
            assert r.station not in seen, "station rows are not adjacent"
            seen.add(r.station)
        elif last.year is not None:
            assert r.year is None or r.year >= last.year
        else:
            assert r.year is None
        last = r


def test_strict_mode_fails_on_bad_rows(spark, fixture_readings):
    rows = [("S1", "1887xx01", "TMAX", "1", "", "", "", "", "1887.csv")]
    raw = spark.createDataFrame(rows, RAW_WITH_FILE)
    with pytest.raises(Exception):
        type_readings(raw, strict=True).collect()


def test_extremes_break_ties_by_earliest_day(spark):
    rows = [("S1", "18870105", "TMAX", "30"), ("S1", "18870102", "TMAX", "30"),
            ("S1", "1887xx01", "TMAX", "30"), ("S1", "18870103", "TMIN", "-5"),
            ("S1", "18870101", "TMIN", "-4"), ("S2", "18880101", "TMIN", "1")]
    raw = spark.createDataFrame([r + ("", "", "", "", "1887.csv") for r in rows], RAW_WITH_FILE)
    got = {r.station: tuple(r)[1:] for r in ops.station_extremes(type_readings(raw)).collect()}
    import datetime as dt
    assert got["S1"] == (1887, 30.0, dt.date(1887, 1, 2), -5.0, dt.date(1887, 1, 3))
    assert got["S2"] == (1888, None, None, 1.0, dt.date(1888, 1, 1))
