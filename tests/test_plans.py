from __future__ import annotations

import os
import re

import pytest

from kestrel.operators import ranking as rk
from kestrel.plans import graph, readings, text
from kestrel.session import cut_lineage, new_run_dir
from kestrel.sources.tables import open_bucketed_table, write_bucketed_table
from tests.helpers import assert_same_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_the_markup_scan_runs_python(spark, sf001):
    plan = _plan(graph.page_hrefs(spark, sf001))
    assert plan.count("MapInArrow") == 1


def test_mean_scan_is_pruned_and_pushed_down(spark, sf001):
    plan = _plan(readings.station_tmax_mean_job(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["element", "station", "value"]
    assert "EqualTo(element,TMAX)" in plan


def test_rank_step_does_not_shuffle_the_matrix(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        g = graph.page_graph(spark, sf001)
        folder = new_run_dir(spark, "plan-matrix")
        matrix = spark.table(write_bucketed_table(g.matrix("real"), folder, "src", 8))
        ranks = cut_lineage(rk.initial_ranks(g.nodes("no_real_link"), g.n_pages))
        plan = _plan(rk.rank_step(ranks, matrix, 0.85, 0.15 / g.n_pages, 1 / g.n_pages))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "Bucketed: true" in plan
    scan_line = next(i for i, line in enumerate(plan.splitlines()) if "Bucketed: true" in line)
    above = plan.splitlines()[max(0, scan_line - 2):scan_line]
    assert not any("Exchange" in line or "Sort" in line for line in above)
    assert "ShuffledHashJoin" in plan
    assert len([f for f in os.listdir(folder) if f.endswith(".parquet")]) <= 8


def test_a_stored_matrix_is_not_shuffled_either(spark, sf001):
    folder = new_run_dir(spark, "plan-graph")
    graph.store_graph(spark, sf001, folder)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        matrix = spark.table(open_bucketed_table(spark, f"{folder}/matrix", "col", 8)).selectExpr("col as src", "row as dst", "weight")
        ranks = cut_lineage(spark.range(10).selectExpr("id", "0.1D as rank"))
        plan = _plan(rk.matvec(matrix, ranks)).splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scan = next(i for i, line in enumerate(plan) if "Bucketed: true" in line)
    join = next(i for i, line in enumerate(plan) if "ShuffledHashJoin" in line)
    assert join < scan and not any("Exchange" in line or "Sort" in line for line in plan[join:scan])


@pytest.mark.parametrize("job", [
    readings.station_means_job, readings.station_series_job, text.word_count_job,
    graph.page_ids, graph.pagerank_standard_ranks, graph.transition_matrix,
], ids=lambda f: f.__name__)
def test_results_do_not_depend_on_partition_count(spark, sf001, job):
    default = job(spark, sf001).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        fewer = job(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(fewer, default, job.__name__)


@pytest.mark.parametrize("job", [readings.station_tmax_mean_job, text.top_words, text.corpus_stats],
                         ids=lambda f: f.__name__)
def test_hot_paths_run_in_generated_code(spark, sf001, job):
    df = job(spark, sf001)
    df.collect()
    plan = _plan(df)
    # '*(n)' marks operators compiled into one whole-stage generated function
    assert re.search(r"\*\(\d+\) HashAggregate", plan), plan
    assert re.search(r"\*\(\d+\) (ColumnarToRow|Filter|Project|Generate)", plan), plan
