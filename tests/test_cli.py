from __future__ import annotations

import bz2
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from kestrel.cli import main
from kestrel.plans import graph, readings, text
from tests.helpers import assert_same_rows, duck


def _column(data_dir: str, table: str, col: str) -> list:
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet"), columns=[col]).column(col).to_pylist()


def _report(spark, path: str) -> list[str]:
    return [r.value for r in spark.read.text(path).collect()]


def test_wordcount_on_plain_and_bz2_files(spark, sf001):
    folder = tempfile.mkdtemp(prefix="cli-text-")
    lines = _column(sf001, "text_lines", "value")
    half = len(lines) // 2
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8", newline="\n") as f:
        f.write("\n".join(lines[:half]) + "\n")
    with bz2.open(os.path.join(folder, "b.txt.bz2"), "wt", encoding="utf-8", newline="\n") as f:
        f.write("\n".join(lines[half:]) + "\n")
    out = tempfile.mkdtemp(prefix="cli-out-") + "/wc"
    main(["wordcount", folder, out], spark)
    got = [tuple(x.split("\t")) for x in _report(spark, out)]
    expected = duck(sf001).execute(text.WORD_COUNT_SQL).fetchall()
    # a carriage return may end or split a stored line, but it separates tokens either way
    assert_same_rows([(w, int(n)) for w, n in got], expected)


def test_station_means_on_csv(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "readings.parquet")).to_pylist()
    folder = tempfile.mkdtemp(prefix="cli-readings-")
    cols = ("station", "obs_date", "element", "value", "m_flag", "q_flag", "s_flag", "obs_time")
    by_file: dict[str, list[str]] = {}
    for row in table:
        by_file.setdefault(row["source_file"], []).append(",".join(row[c] or "" for c in cols))
    for name, rows in by_file.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join(rows) + "\n")
    out = tempfile.mkdtemp(prefix="cli-out-") + "/means"
    means = main(["station-means", folder, out], spark)
    assert_same_rows(means.collect(), duck(sf001).execute(readings.STATION_MEANS_SQL).fetchall())
    assert len(_report(spark, out)) == means.count()
    from kestrel.sources.readings import read_readings_csv
    files = {r.source_file for r in read_readings_csv(spark, folder).select("source_file").distinct().collect()}
    assert files == set(by_file)


def test_pagerank_on_bz2_dump(spark, sf001):
    folder = tempfile.mkdtemp(prefix="cli-dump-")
    with bz2.open(os.path.join(folder, "pages.xhtml.bz2"), "wt", encoding="utf-8", newline="\n") as f:
        f.write("\n".join(_column(sf001, "page_dump", "line")) + "\n")
    out = tempfile.mkdtemp(prefix="cli-out-") + "/ranks"
    top = main(["pagerank", folder, out, "--top", "20"], spark).collect()
    expected = sorted(graph.rank_pages(spark, sf001, k=20).collect(), key=lambda r: (-r.rank, r.name))
    assert [r.name for r in top] == [r.name for r in expected]
    for a, b in zip(top, expected):
        assert a.rank == pytest.approx(b.rank, rel=1e-9)
    lines = _report(spark, out)
    assert len(lines) == 20 and lines[0].split("\t")[0] == expected[0].name


def test_rank_a_stored_graph(spark, sf001, tmp_path):
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "pages.txt").write_text("\n".join(_column(sf001, "page_dump", "line")) + "\n", encoding="utf-8", newline="\n")
    folder, stored, out = (str(tmp_path / x) for x in ("dump", "graph", "ranks"))
    main(["store-graph", folder, stored], spark)
    top = main(["rank-graph", stored, out, "--top", "20"], spark).collect()
    expected = {r.name: r.rank for r in graph.pagerank_matrix_job(spark, sf001, k=20).collect()}
    assert {r.name: r.rank for r in top} == pytest.approx(expected, rel=1e-9)
    assert len(_report(spark, out)) == 20


def test_module_entry_point_runs_in_its_own_process(sf001):
    import subprocess
    import sys

    folder = tempfile.mkdtemp(prefix="cli-proc-")
    with open(os.path.join(folder, "in.txt"), "w") as f:
        f.write("b a b\n\nc\tb\n")
    out = os.path.join(folder, "out")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    subprocess.run([sys.executable, "-m", "kestrel", "wordcount", os.path.join(folder, "in.txt"), out],
                   check=True, env=env, cwd=folder, capture_output=True, timeout=600)
    lines = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name)) as f:
                lines += f.read().splitlines()
    assert sorted(lines) == ["a\t1", "b\t3", "c\t1"]
