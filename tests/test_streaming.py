from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from kestrel.plans import graph, text
from kestrel.session import new_run_dir
from kestrel.streaming.upsert import PartialsStore


def test_merging_files_again_changes_nothing(spark):
    schema = "source_file string, station string, element string, value double"
    rows = [("a", "S", "TMAX", 1.0), ("a", "S", "TMAX", 4.0), (None, "S", "TMAX", 7.0), ("b", "S", "PRCP", 9.0), ("c", "T", "TMIN", None)]
    store = PartialsStore(spark, new_run_dir(spark, "partials"))
    for part in (rows[:2], rows, rows, [("d", "S", "TMAX", 2.0)], []):
        store.merge(spark.createDataFrame(part, schema))
    assert [tuple(r) for r in store.summary().collect()] == [("S", "TMAX", 14.0, 4, 3.5)]
    assert {r.source_file for r in store.merged_files().collect()} == {"a", None, "d"}
