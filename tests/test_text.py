from __future__ import annotations

import bz2
import os
import tempfile

import pytest

from kestrel.operators import text as ops
from kestrel.plans import text as jobs
from kestrel.sources.text import read_lines
from tests.helpers import assert_matches_sql, assert_same_rows, duck

SQL_CASES = [
    ("read_text_lines", jobs.read_text_lines, jobs.READ_TEXT_LINES_SQL),
    ("tokenize", jobs.tokenize, jobs.TOKENIZE_SQL),
    ("word_count_job", jobs.word_count_job, jobs.WORD_COUNT_SQL),
    ("top_words", jobs.top_words, jobs.TOP_WORDS_SQL),
    ("word_count_by_file", jobs.word_count_by_file, jobs.WORD_COUNT_BY_FILE_SQL),
    ("corpus_stats", jobs.corpus_stats, jobs.CORPUS_STATS_SQL),
    ("file_keywords", jobs.file_keywords, jobs.FILE_KEYWORDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001, name)


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir, name)


def test_top_words_order(spark, sf001):
    rows = [tuple(r) for r in jobs.top_words(spark, sf001).collect()]
    assert rows == sorted(rows, key=lambda r: (-r[1], r[0]))
    assert len(rows) == 100


def test_hand_fixture(spark):
    # vertical tab and no-break space are not separators
    df = spark.createDataFrame([("a A  a,",), ("\ta - -",), ("",), ("x\x0by\xa0z\f",)], "value string")
    got = ops.word_count(df).collect()
    assert_same_rows(got, [("a", 2), ("A", 1), ("a,", 1), ("-", 2), ("x\x0by\xa0z", 1)])
    stats = ops.corpus_stats(df).collect()
    assert [tuple(r) for r in stats] == [(4, 1, 7, 5)]


def test_tokenize_positions(spark):
    df = spark.createDataFrame([(1, "a A  a,"), (2, "   ")], "line_id long, value string")
    got = [tuple(r) for r in ops.tokenize(df).orderBy("line_id", "position").collect()]
    assert got == [(1, 1, "a"), (1, 2, "A"), (1, 3, "a,")]


def test_empty_input(spark):
    df = spark.createDataFrame([], "value string")
    assert ops.word_count(df).count() == 0
    assert [tuple(r) for r in ops.corpus_stats(df).collect()] == [(0, 0, 0, 0)]


def test_approx_distinct_within_bound(spark, sf001):
    est = jobs.approx_distinct_words(spark, sf001).collect()[0][0]
    exact = duck(sf001).execute(f"SELECT count(*) FROM ({jobs.WORD_COUNT_SQL}) c").fetchall()[0][0]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_top_words_bounds(spark, sf001):
    exact = dict(duck(sf001).execute(jobs.WORD_COUNT_SQL).fetchall())
    total = sum(exact.values())
    found = ops.approx_top_words(jobs.load(spark, sf001, "text_lines").repartition(7))
    assert "Python" not in found._jdf.queryExecution().toString()
    got = {r.word: r.n_est for r in found.collect()}
    for w, n in exact.items():
        if n >= 0.002 * total:
            assert w in got
        if n < 0.001 * total:
            assert w not in got
    assert all(abs(exact[w] - e) <= 0.0005 * total for w, e in got.items())


def test_read_lines_plain_and_bz2(spark):
    folder = tempfile.mkdtemp(prefix="kestrel-text-")
    lines = ["first line", "", "  spaced\ttab ", "last"]
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("\n".join(lines) + "\n")
    with bz2.open(os.path.join(folder, "b.txt.bz2"), "wt") as f:
        f.write("\n".join(lines) + "\n")
    got = sorted(r.value for r in read_lines(spark, folder).collect())
    assert got == sorted(lines * 2)


def test_keywords_at_the_cut_and_of_a_single_file(spark):
    rows = [("a", w, 2) for w in "zyxwvutsrqpo"] + [("a", "all", 99), ("b", "all", 1), ("b", "more", 3)]
    counts = spark.createDataFrame(rows, "file string, word string, n long")
    got = {(r.file, r.word) for r in ops.keywords(counts, "file").collect()}
    assert got == {("a", w) for w in "opqrstuvwx"} | {("b", "more")}
    assert ops.keywords(counts.where("file = 'a'"), "file").collect() == []
