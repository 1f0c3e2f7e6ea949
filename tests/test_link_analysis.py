"""Islands, hubs and authorities, and the search index, on hand-made graphs and against plain Python."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from kestrel.operators.xml_links import PAGES_AT_ONCE, scan_batches_with_text, scan_markup
from kestrel.plans import graph as jobs
from kestrel.plans import search
from tests.test_graph import GRAPH, page_batch


def _write_dump(spark, folder, lines):
    rows = [(i, "dump.txt", line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "line_id long, file string, line string").write.parquet(f"{folder}/page_dump.parquet")
    return str(folder)


def _page(name, links, text=""):
    anchors = "".join(f'<a href="./{x}.html"/>' for x in links)
    return f'{name}:<html>outside<div id="bodyContent">{text}{anchors}</div></html>'


@pytest.fixture(scope="module")
def small_dump(spark, tmp_path_factory):
    return _write_dump(spark, tmp_path_factory.mktemp("dump"), [_page(*page) for page in GRAPH.items()])


def test_islands_of_the_small_graph(spark, small_dump):
    got = {r.name: (r.cluster, r.n_pages) for r in jobs.page_clusters(spark, small_dump).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 2), "F": ("D", 2), "E": ("E", 1)}


def _adjacency(spark, data_dir):
    pages = {}
    for r in jobs.page_adjacency(spark, data_dir).collect():
        pages[r.name] = max(pages.get(r.name, []), list(r.links))
    return {name: [x for x in links if x in pages] for name, links in pages.items()}


def test_islands_equal_plain_python(spark, sf001):
    pages = _adjacency(spark, sf001)
    root = {p: p for p in pages}
    changed = True
    while changed:
        changed = False
        for p, links in pages.items():
            for x in links:
                low = min(root[p], root[x])
                changed |= root[p] != low or root[x] != low
                root[p] = root[x] = low
    size = Counter(root.values())
    got = {r.name: (r.cluster, r.n_pages) for r in jobs.page_clusters(spark, sf001).collect()}
    assert got == {p: (r, size[r]) for p, r in root.items()}


@pytest.mark.parametrize("steps,expected", [
    (1, {"A": (0.466667, 0.142857)}), (10, {"A": (0.607615, 0.088572), "B": (None, 0.499984)})])
def test_hubs_and_authorities_of_the_small_graph(spark, small_dump, steps, expected):
    got = {r.name: (r.hub, r.authority) for r in jobs.hub_authority_scores(spark, small_dump, steps).collect()}
    for name, values in expected.items():
        for value, want in zip(got[name], values):
            assert want is None or value == pytest.approx(want, abs=1e-6)
    assert got["D"][0] == got["E"][0] == got["E"][1] == got["F"][1] == 0.0
    assert sum(h for h, _ in got.values()) == pytest.approx(1) == sum(a for _, a in got.values())


def test_hubs_and_authorities_equal_plain_python(spark, sf001):
    pages = _adjacency(spark, sf001)
    hub = dict.fromkeys(pages, 1.0)
    for _ in range(10):
        authority = defaultdict(float)
        for p, links in pages.items():
            for x in links:
                authority[x] += hub[p]
        total = sum(authority.values())
        authority = {p: authority[p] / total for p in pages}
        hub = {p: sum(authority[x] for x in links) for p, links in pages.items()}
        total = sum(hub.values())
        hub = {p: h / total for p, h in hub.items()}
    for r in jobs.hub_authority_scores(spark, sf001).collect():
        assert (r.hub, r.authority) == pytest.approx((hub[r.name], authority[r.name]), abs=1e-12)


def test_graph_without_links(spark, tmp_path):
    folder = _write_dump(spark, tmp_path, [_page("A", []), _page("B", ["Z"])])
    assert sorted(map(tuple, jobs.page_clusters(spark, folder).collect())) == [("A", "A", 1), ("B", "B", 1)]
    assert sorted(map(tuple, jobs.hub_authority_scores(spark, folder).collect())) == [("A", 0.0, 0.0), ("B", 0.0, 0.0)]


def test_texts_of_large_batches_are_taken_a_few_pages_at_a_time():
    parts = list(scan_batches_with_text(iter([page_batch(1001), page_batch(0)])))
    assert max(p.num_rows for p in parts) == PAGES_AT_ONCE
    assert [(r["hrefs"], r["text"].strip()) for p in parts for r in p.to_pylist()] == [([str(i)], f"t{i}") for i in range(1001)]


def test_terms_and_layout_of_the_index(spark, tmp_path):
    folder = _write_dump(spark, tmp_path, [
        _page("A", ["B"], '<p title="no">Ka, ka<b>ren</b> 7</p>ka<!-- hidden -->ren &#233;T&#xE9; é'), _page("B", [], "KA ka_ka ٣"),
        _page("B", ["A"], "ka"), _page("Talk~A", [], "ka"), "Bad:<html>ka<br></html>", _page("C", [])])
    index = search.search_index_job(spark, folder, str(tmp_path / "out"))
    got = {(r.term, r.name): r.n for r in index.collect()}
    assert got == {("ka", "A"): 3, ("ren", "A"): 2, ("7", "A"): 1, ("été", "A"): 1, ("é", "A"): 1, ("ka", "B"): 4, ("٣", "B"): 1}
    ranks = {r.name: r.rank for r in jobs.pagerank_standard_ranks(spark, folder).collect()}
    assert all(r.rank == pytest.approx(ranks[r.name]) for r in index.collect())
    assert [r.name for r in search.pages_with_term(index, "Ka").collect()] == sorted("AB", key=lambda p: -ranks[p])


def test_one_term_is_read_without_the_whole_index(spark, sf001, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # this index would fit into one file
    try:
        index = search.search_index_job(spark, sf001, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    term = index.groupBy("term").count().orderBy("count", "term").first().term
    plan = search.pages_with_term(index, term)._jdf.queryExecution().toString()
    assert f"EqualTo(term,{term})" in plan
    ranges = []
    for file in sorted((tmp_path / "index").glob("*.parquet")):
        meta = pq.read_metadata(file)
        at = meta.schema.names.index("term")
        own = [meta.row_group(i).column(at).statistics for i in range(meta.num_row_groups)]
        ranges += [(s.min.encode(), s.max.encode()) for s in own]
    assert len(ranges) > 4 and sum(low <= term.encode() <= high for low, high in ranges) <= 2


def test_index_equals_plain_python(spark, sf001):
    expected = Counter()
    for r in jobs.content_pages(spark, sf001).collect():
        text: list[str] = []
        if scan_markup(r.html, text=text)[1]:
            letters = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in "".join(text))
            expected.update((term.lower(), r.name) for term in letters.split())
    got = {(r.term, r.name): r.n for r in search.search_index_job(spark, sf001).collect()}
    assert got == expected
