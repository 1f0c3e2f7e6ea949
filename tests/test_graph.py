from __future__ import annotations

import os
import time
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kestrel.operators import graph as g
from kestrel.operators import links as lk
from kestrel.operators.xml_links import PAGES_AT_ONCE, scan_batches, scan_markup
from kestrel.plans import graph as jobs
from kestrel.sources.pages import split_pages

# Hand-made dump lines covering scope, case, decoding, tildes and ill-formed markup.
DUMP = [
    'A:<html><a href="./Nav.html"/><div id="bodyContent"><p><a href="../x/B.html"/></p>'
    '<a href="./B.html"/><a/></div></html>',
    'B:<html><DIV id="BODYCONTENT"><A href="./a+b%2Cc.html"/><a href="./100%.html"/>'
    '<a href="../t~d/C.html"/></DIV></html>',
    'C:<html><div id="bodyContent"><a href="http://example.org/A.html"/><a href="./User~A.html"/>'
    '<a href="./A.html#s"/></div></html>',
    "D:<html><p>no container: still a page</p></html>",
    "Talk~A:<html/>",
    'Bad:<html><div id="bodyContent"><a href="./A.html"/></div><br></html>',
    "no colon here",
]


@pytest.fixture(scope="module")
def dump_adjacency(spark):
    lines = spark.createDataFrame(list(enumerate(DUMP)), "line_id long, line string")
    hrefs = lk.extract_links(lk.filter_pages(split_pages(lines)))
    return hrefs, lk.build_adjacency(hrefs)


def test_dump_fixture_adjacency(dump_adjacency):
    hrefs, adjacency = dump_adjacency
    got = {r.name: list(r.links) for r in adjacency.collect()}
    assert got == {"A": ["B", "B"], "B": ["a b,c", "100%", "C"], "C": [], "D": []}
    flags = {r.name: r.well_formed for r in hrefs.collect()}
    assert flags == {"A": True, "B": True, "C": True, "D": True, "Bad": False}


def test_dump_fixture_resolution(dump_adjacency):
    hrefs, _ = dump_adjacency
    rows = {(r.href, r.link) for r in lk.resolve_links(hrefs).collect()}
    assert ("./A.html#s", None) in rows and ("http://example.org/A.html", None) in rows
    assert ("./User~A.html", None) in rows and ("../t~d/C.html", "C") in rows
    assert ("./a+b%2Cc.html", "a b,c") in rows and ("./100%.html", "100%") in rows


def test_scan_rules():
    assert scan_markup('<r><div id="bodycontent"><a href="x"/></div><a href="y"/></r>') == (["x"], True)
    # a later matching div opens the scope again; nested anchors count
    assert scan_markup('<r><div id="bodyContent"/><p/><div id="BodyContent"><b><a href="z"/></b></div></r>') \
        == (["z"], True)
    # the attribute name must be exactly 'id'
    assert scan_markup('<r><div ID="bodyContent"><a href="x"/></div></r>') == ([], True)
    assert scan_markup("<r>&nbsp;</r>") == (None, False)
    assert scan_markup('<!DOCTYPE html PUBLIC "-//W3C//DTD XHTML 1.0 Strict//EN" '
                       '"http://www.w3.org/TR/xhtml1/DTD/xhtml1-strict.dtd"><r>&nbsp;</r>') == (None, False)
    assert scan_markup("<r>a & b</r>") == (None, False)
    assert scan_markup("<r>&amp;</r>") == ([], True)
    assert scan_markup("") == (None, False)


def page_batch(n):
    return pa.record_batch({"line_id": list(range(n)), "name": [f"P{i}" for i in range(n)], "n_chars": [9] * n,
                            "html": [f'<div id="bodyContent">t{i}<a href="{i}"/></div>' for i in range(n)]})


def test_large_batches_are_scanned_a_few_pages_at_a_time():
    parts = list(scan_batches(iter([page_batch(1001), page_batch(0)])))
    assert max(p.num_rows for p in parts) == PAGES_AT_ONCE
    assert [(r["line_id"], r["name"], r["hrefs"]) for p in parts for r in p.to_pylist()] == [(i, f"P{i}", [str(i)]) for i in range(1001)]


# Hand-made graph: Z is a ghost, D is dangling, E links only to a ghost, E and F have no in-links.
GRAPH = {"A": ["B", "B", "C", "Z"], "B": ["C"], "C": ["A", "C"], "D": [], "E": ["Z"], "F": ["D"]}

EXPECTED = {
    ("standard", 1): {"A": 0.143056, "B": 0.166667, "C": 0.331944, "D": 0.213889, "E": 0.072222,
                      "F": 0.072222},
    ("standard", 10): {"A": 0.228240, "B": 0.171359, "C": 0.438478, "D": 0.077851, "E": 0.042036,
                       "F": 0.042036},
    ("matrix", 1): {"A": 0.119444, "B": 0.143056, "C": 0.308333, "D": 0.190278, "E": 0.048611,
                    "F": 0.048611},
    ("matrix", 10): {"A": 0.184512, "B": 0.138507, "C": 0.354522, "D": 0.062719, "E": 0.033894,
                     "F": 0.033894},
    ("adjacency", 1): {"A": 0.124167, "B": 0.124167, "C": 0.301250, "D": 0.195000, "E": 0.053333,
                       "F": 0.053333},
    ("adjacency", 10): {"A": 0.182679, "B": 0.121758, "C": 0.325490, "D": 0.081059, "E": 0.043799,
                        "F": 0.043799},
    ("open", 1): {"A": 0.095833, "B": 0.095833, "C": 0.272917, "D": 0.166667, "E": 0.025000,
                  "F": 0.025000, "Z": 0.202083},
    ("open", 10): {"A": 0.106753, "B": 0.070863, "C": 0.190396, "D": 0.046250, "E": 0.025000,
                   "F": 0.025000, "Z": 0.069181},
}


@pytest.fixture(scope="module")
def hand_graph(spark):
    adjacency = spark.createDataFrame(
        [(i, name, links) for i, (name, links) in enumerate(GRAPH.items())],
        "line_id long, name string, links array<string>")
    return jobs.PageGraph(adjacency)


@pytest.mark.parametrize("profile,steps", sorted(EXPECTED))
def test_hand_graph_profiles(hand_graph, profile, steps):
    ranks, names, done = hand_graph.ranks(profile, steps)
    got = {r.name: r.rank for r in ranks.join(names, "id").collect()}
    assert done == steps
    assert set(got) == set(EXPECTED[(profile, steps)])
    for name, value in EXPECTED[(profile, steps)].items():
        assert got[name] == pytest.approx(value, abs=1e-6), name


def test_hand_graph_tables(hand_graph):
    ids = {r.name: r.id for r in hand_graph.vertices.collect()}
    assert ids == {"A": 0, "B": 1, "C": 2, "D": 3, "E": 4, "F": 5}
    matrix = {(r.src, r.dst): r.weight for r in hand_graph.matrix("real").collect()}
    assert matrix == {(0, 1): 2 / 3, (0, 2): 1 / 3, (1, 2): 1.0, (2, 0): 0.5, (2, 2): 0.5, (5, 3): 1.0}
    assert sorted(r.id for r in g.dangling_nodes(hand_graph.pages_ids).collect()) == [3]
    stats = g.graph_stats(hand_graph.pages).collect()[0]
    assert tuple(stats) == (6, 5, 1)
    ghosts = [tuple(r) for r in g.ghost_targets(hand_graph.edges, hand_graph.pages).collect()]
    assert ghosts == [("Z", 2, 2)]
    unlinked = g.pages_without_inlinks(hand_graph.vertices, hand_graph.real_edges)
    assert sorted(tuple(r) for r in unlinked.collect()) == [(4, "E"), (5, "F")]


def test_adjacency_without_links_fails(spark):
    adjacency = spark.createDataFrame([(0, "A", []), (1, "B", [])],
                                      "line_id long, name string, links array<string>")
    with pytest.raises(ValueError):
        jobs.PageGraph(adjacency).ranks("adjacency", 2)


def test_assign_ids_is_dense_and_ordered(spark):
    names = spark.createDataFrame([(f"n{i % 997:04d}x{i}",) for i in range(3000)], "name string")
    ids = g.assign_ids(names, num_partitions=7).collect()
    by_name = sorted(ids, key=lambda r: r.name.encode("utf-8"))
    assert [r.id for r in by_name] == list(range(3000))


def _brute_force_standard(pages: dict[str, list[str]], steps: int = 10, d: float = 0.85):
    n = len(pages)
    r = {p: 1.0 / n for p in pages}
    real = {p: [x for x in links if x in pages] for p, links in pages.items()}
    for _ in range(steps):
        s = defaultdict(float)
        dangling = 0.0
        for p, links in real.items():
            if not links:
                dangling += r[p]
            for x in links:
                s[x] += r[p] / len(links)
        r = {p: (1 - d) / n + d * (s[p] + dangling / n) for p in pages}
    return r


def _pages_from_dump(adjacency_rows):
    pages = {}
    for row in adjacency_rows:
        links = list(row.links)
        if row.name not in pages or links > pages[row.name]:
            pages[row.name] = links
    return pages


def test_standard_ranks_match_brute_force(spark, sf001):
    pages = _pages_from_dump(jobs._adjacency(spark, sf001).collect())
    expected = _brute_force_standard(pages)
    got = {r.name: r.rank for r in jobs.pagerank_standard_ranks(spark, sf001).collect()}
    assert set(got) == set(expected)
    for name, value in expected.items():
        assert got[name] == pytest.approx(value, rel=1e-9, abs=1e-15)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_link_tables_match_brute_force(spark, sf001):
    pages = _pages_from_dump(jobs._adjacency(spark, sf001).collect())
    edges = Counter((s, d) for s, links in pages.items() for d in links)
    got_edges = Counter((r.src, r.dst) for r in jobs.link_edges(spark, sf001).collect())
    assert got_edges == edges
    real = Counter({k: v for k, v in edges.items() if k[1] in pages})
    got_real = jobs.real_links(spark, sf001).collect()
    assert Counter((r.src, r.dst) for r in got_real) == real
    degree = Counter()
    for (s, _), c in real.items():
        degree[s] += c
    assert all(r.out_degree == degree[r.src] for r in got_real)
    ids = {r.name: r.id for r in jobs.page_ids(spark, sf001).collect()}
    assert sorted(ids, key=lambda x: x.encode("utf-8")) == sorted(ids, key=ids.get)
    assert sorted(ids.values()) == list(range(len(pages)))
    inl = {r.name: (r.n_inlinks, r.n_sources) for r in jobs.inlink_counts(spark, sf001).collect()}
    for p in pages:
        srcs = [s for (s, d), c in real.items() if d == p for _ in range(c)]
        assert inl[p] == (len(srcs), len(set(srcs)))


def test_row_and_column_products_agree(spark, sf001):
    row = {r.id: r.value for r in jobs.sparse_matvec(spark, sf001, "row").collect()}
    col = {r.id: r.value for r in jobs.sparse_matvec(spark, sf001, "column").collect()}
    assert row.keys() == col.keys()
    for k in row:
        assert row[k] == pytest.approx(col[k], rel=1e-12, abs=1e-18)


def test_resume_equals_uninterrupted(spark, sf001):
    full = {r.name: r.rank for r in jobs.pagerank_standard_ranks(spark, sf001).collect()}
    resumed = {r.name: r.rank for r in jobs.pagerank_resume(spark, sf001, interrupted_after=3).collect()}
    assert resumed.keys() == full.keys()
    for k in full:
        assert resumed[k] == pytest.approx(full[k], rel=1e-12)


def test_top_pages_and_jobs(spark, sf001):
    top = [tuple(r) for r in jobs.top_pages(spark, sf001).collect()]
    assert len(top) == 100
    assert top == sorted(top, key=lambda r: (-r[2], r[1]))
    flagship = [tuple(r) for r in jobs.rank_pages(spark, sf001).orderBy(F.desc("rank"), "name").collect()]
    assert [n for _, n, _ in top] == [n for n, _ in flagship]
    assert [r for _, _, r in top] == pytest.approx([r for _, r in flagship], rel=1e-12)


def test_matrix_job_strategies_agree(spark, sf001):
    row = {r.name: r.rank for r in jobs.pagerank_matrix_job(spark, sf001, "row").collect()}
    col = {r.name: r.rank for r in jobs.pagerank_matrix_job(spark, sf001, "column").collect()}
    assert row.keys() == col.keys()
    for k in row:
        assert row[k] == pytest.approx(col[k], rel=1e-12)
    with pytest.raises(ValueError):
        jobs.pagerank_matrix_job(spark, sf001, "diagonal")


def test_convergence_trace(spark, sf001):
    rows = [tuple(r) for r in jobs.pagerank_convergence_trace(spark, sf001).collect()]
    assert [r[0] for r in rows] == list(range(1, 11))
    assert all(r[2] == pytest.approx(1.0, abs=1e-9) for r in rows)
    assert rows[-1][1] < rows[0][1]
    ranks = {r.name: r.rank for r in jobs.pagerank_to_tolerance(spark, sf001, tolerance=rows[4][1] * 1.0001).collect()}
    assert len(ranks) > 0


def test_graph_store_round_trip(spark, hand_graph):
    from kestrel.session import new_run_dir
    from kestrel.sources.graph_store import read_graph, write_graph
    folder = new_run_dir(spark, "graph-store")
    write_graph({"vertices": hand_graph.vertices, "matrix": hand_graph.matrix("real")}, folder)
    stored = read_graph(spark, folder)
    assert sorted(stored) == ["matrix", "vertices"]
    assert sorted(map(tuple, stored["vertices"].collect())) == sorted(map(tuple, hand_graph.vertices.collect()))
    with pytest.raises(ValueError):
        write_graph({"edges": hand_graph.edges}, folder)


def _parse_report_line(line: str, layout: str) -> tuple[str, float]:
    if layout == "key_value":
        name, rank = line.split("\t")
    elif layout == "value_key":
        rank, name = line.split("\t")
    else:
        name, rank = line[1:-1].rsplit(",", 1)
    return name, float(rank)


@pytest.mark.parametrize("job,layout", [
    (jobs.rank_pages, "key_value"), (jobs.pagerank_adjacency_job, "value_key"),
    (jobs.pagerank_open_job, "tuple"),
])
def test_ranking_reports(spark, sf0001, job, layout):
    from kestrel.session import new_run_dir
    out = new_run_dir(spark, "report")
    top = sorted(job(spark, sf0001, k=10, output_dir=out).collect(), key=lambda r: (-r.rank, r.name))
    lines = [r.value for r in spark.read.text(f"{out}/report").collect()]
    # shortest round-trip text reads back to the same double
    assert [_parse_report_line(x, layout) for x in lines] == [(r.name, r.rank) for r in top]


def _brute_force(pages: dict[str, list[str]], profile: str, steps: int = 10, d: float = 0.85):
    """Plain-Python versions of the three other recurrences, for comparison."""
    n = len(pages)
    linking = [p for p, links in pages.items() if links]
    if profile == "open":
        nodes = set(pages) | {x for links in pages.values() for x in links}
        r = {v: 1.0 / n for v in nodes}
        for _ in range(steps):
            s = defaultdict(float)
            for p, links in pages.items():
                for x in links:
                    s[x] += r[p] / len(links)
            r = {v: (1 - d) / n + d * s[v] for v in nodes}
        return r
    r = {p: 1.0 / n for p in pages}
    for step in range(1, steps + 1):
        s = defaultdict(float)
        dangling = sum(r[p] for p, links in pages.items() if not links)
        for p, links in pages.items():
            real = [x for x in links if x in pages]
            degree = len(real) if profile == "matrix" else len(links)
            for x in real:
                s[x] += r[p] / degree
        if profile == "matrix":
            r = {p: (1 - d) / n + d * (s[p] + dangling / n) for p in pages}
        else:
            teleport = (1 - d) / (n if step == 1 else len(linking))
            r = {p: teleport + d * (s[p] + dangling / len(linking)) for p in pages}
    return r


@pytest.mark.parametrize("profile,job", [
    ("matrix", jobs.pagerank_matrix_ranks), ("adjacency", jobs.pagerank_adjacency_ranks),
    ("open", jobs.pagerank_open_ranks),
])
def test_other_profiles_match_brute_force(spark, sf001, profile, job):
    pages = _pages_from_dump(jobs._adjacency(spark, sf001).collect())
    expected = _brute_force(pages, profile)
    got = {r.name: r.rank for r in job(spark, sf001).collect()}
    assert set(got) == set(expected)
    for name, value in expected.items():
        assert got[name] == pytest.approx(value, rel=1e-9, abs=1e-15), name


def _python_link(href: str) -> str | None:
    import re
    from urllib.parse import unquote_plus
    decoded = href if re.search(r"%(?![0-9A-Fa-f]{2})", href) else unquote_plus(href, errors="replace")
    if not (decoded.startswith(".") and decoded.endswith(".html") and "/" in decoded):
        return None
    stem = decoded.rsplit("/", 1)[1][:-len(".html")]
    return stem if stem and "~" not in stem else None


@pytest.mark.parametrize("dataset", ["sf001", "odd_dir"])
def test_resolved_links_match_python_decoding(spark, request, dataset):
    rows = jobs.resolved_links(spark, request.getfixturevalue(dataset)).collect()
    assert rows
    mismatches = [(r.href, r.link, _python_link(r.href)) for r in rows if r.link != _python_link(r.href)]
    assert not mismatches, mismatches[:5]


def _page(name, *targets):
    links = "".join(f'<a href="../../articles/x/{t}.html">t</a>' for t in targets)
    return f'{name}:<html><div id="bodyContent">{links}</div></html>'


def _dump(spark, folder, *lines):
    rows = [(i, "f", line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "line_id long, file string, line string").write.parquet(f"{folder}/page_dump.parquet")
    return folder


def test_matrix_job_never_reuses_ranks_of_another_dump_or_step(spark):
    from kestrel.session import new_run_dir
    first = _dump(spark, new_run_dir(spark, "dump"), _page("A", "B"), _page("B", "A", "C"), _page("C", "A"))
    second = _dump(spark, new_run_dir(spark, "dump"), _page("A", "D"), _page("B", "D"), _page("D", "A"))
    out = new_run_dir(spark, "shared-output")
    for dump, steps in ((first, 10), (second, 10), (second, 1)):
        got = jobs.pagerank_matrix_job(spark, dump, "column", iterations=steps, output_dir=out).collect()
        assert got == jobs.pagerank_matrix_job(spark, dump, "column", iterations=steps).collect()
        assert [r.rank for r in got] == sorted((r.rank for r in got), reverse=True)


def test_adjacency_recurrence_fails_without_any_page(spark):
    from kestrel.session import new_run_dir
    with pytest.raises(ValueError, match="no page has a link"):
        jobs.pagerank_adjacency_ranks(spark, _dump(spark, new_run_dir(spark, "dump"), ""))


def test_reciprocal_links(spark):
    from kestrel.session import new_run_dir
    dump = _dump(spark, new_run_dir(spark, "dump"), _page("A", "B", "B", "C", "Z"), _page("B", "C"),
                 _page("C", "A", "C"), _page("D"), _page("E", "Z"), _page("F", "D"))
    got = {r.name: (r.n_links, r.n_reciprocal) for r in jobs.reciprocal_links(spark, dump).collect()}
    assert got == {"A": (3, 1), "B": (1, 0), "C": (2, 1), "D": (0, 0), "E": (0, 0), "F": (1, 0)}


@pytest.mark.parametrize("doctype", [
    '<!DOCTYPE html PUBLIC "-//W3C//DTD XHTML 1.0 Strict//EN" "http://example.org/xhtml1-strict.dtd">',
    "<!DOCTYPE html SYSTEM 'about:legacy-compat'>", "<!DOCTYPE html>", ""])
def test_undeclared_entities_make_a_page_ill_formed_under_any_doctype(doctype):
    from kestrel.operators.xml_links import scan_markup
    page = '<?xml version="1.0"?>\n<!-- c -->' + doctype + '<html><div id="bodyContent"><a href="./A%sB.html">%s</a></div></html>'
    assert scan_markup(page % ("&nbsp;", "")) == (None, False)
    assert scan_markup(page % ("", "&nbsp;")) == (None, False)
    assert scan_markup(page % ("&amp;", "&amp;")) == (["./A&B.html"], True)


def test_matrix_job_resumes_in_its_output_folder(spark, sf001, monkeypatch):
    from kestrel.session import new_run_dir
    out = new_run_dir(spark, "matrix-resume")
    jobs.pagerank_matrix_job(spark, sf001, "column", iterations=4, output_dir=out).collect()
    parse, parsed = lk.extract_links, []
    monkeypatch.setattr(lk, "extract_links", lambda *args, **kwargs: parsed.append(1) or parse(*args, **kwargs))
    resumed = {r.name: r.rank for r in
               jobs.pagerank_matrix_job(spark, sf001, "column", iterations=10, output_dir=out).collect()}
    assert not parsed and not os.path.exists(f"{out}/state/matrix")
    fresh = {r.name: r.rank for r in jobs.pagerank_matrix_job(spark, sf001, "column").collect()}
    assert parsed and resumed.keys() == fresh.keys()
    for k in fresh:
        assert resumed[k] == pytest.approx(fresh[k], rel=1e-12)
    run, = (x for x in os.listdir(f"{out}/state") if x.startswith("run="))
    steps = sorted(x for x in os.listdir(f"{out}/state/{run}/ranks") if x.startswith("step="))
    assert steps == [f"step={i}" for i in sorted(range(1, 11), key=str)]


@pytest.mark.parametrize("fn,profile", [
    (jobs.pagerank_matrix, "matrix"), (jobs.pagerank_adjacency, "adjacency"),
    (jobs.pagerank_open, "open"), (jobs.pagerank, "standard"),
])
def test_named_pagerank_entry_points(spark, fn, profile):
    adjacency = spark.createDataFrame(
        [(i, name, links) for i, (name, links) in enumerate(GRAPH.items())],
        "line_id long, name string, links array<string>")
    got = {r.name: r.rank for r in fn(adjacency, iterations=1).collect()}
    for name, value in EXPECTED[(profile, 1)].items():
        assert got[name] == pytest.approx(value, abs=1e-6), name


@pytest.mark.parametrize("profile,job", [
    ("matrix", jobs.pagerank_matrix_ranks), ("adjacency", jobs.pagerank_adjacency_ranks),
    ("open", jobs.pagerank_open_ranks),
])
def test_profiles_match_brute_force_on_odd_rows(spark, odd_dir, profile, job):
    pages = _pages_from_dump(jobs._adjacency(spark, odd_dir).collect())
    expected = _brute_force(pages, profile)
    got = {r.name: r.rank for r in job(spark, odd_dir).collect()}
    assert set(got) == set(expected)
    for name, value in expected.items():
        assert got[name] == pytest.approx(value, rel=1e-9, abs=1e-15), name


def test_standard_ranks_match_brute_force_on_odd_rows(spark, odd_dir):
    pages = _pages_from_dump(jobs._adjacency(spark, odd_dir).collect())
    expected = _brute_force_standard(pages)
    got = {r.name: r.rank for r in jobs.pagerank_standard_ranks(spark, odd_dir).collect()}
    assert set(got) == set(expected)
    for name, value in expected.items():
        assert got[name] == pytest.approx(value, rel=1e-9, abs=1e-15)


@pytest.mark.parametrize("doctype", ["", '<!DOCTYPE html PUBLIC "-//X//EN" "http://example.org/x.dtd">'])
@pytest.mark.parametrize("before", ["<!-- a -->" * 1000, "<!--<!DOCTYPE x SYSTEM 'y'>-->" * 1000, "<?p <a ?>" * 1000, "<!-- never closed " * 1000])
def test_many_comments_before_the_first_element(before, doctype):
    began = time.perf_counter()
    closed = "never" not in before
    assert scan_markup(f'{before}{doctype}<r><div id="bodyContent"><a href="x"/></div></r>') == ((["x"], True) if closed else (None, False))
    assert scan_markup(f'{before}{doctype}<r title="&nbsp;"/>') == (None, False)
    assert time.perf_counter() - began < 1


def test_jobs_over_a_small_dump(spark):
    from kestrel.session import new_run_dir
    dump = _dump(spark, new_run_dir(spark, "dump"), *(_page(name, *links) for name, links in GRAPH.items()), _page("A", "B"),
                 "Bad:<html><br></html>")

    def rows(job):
        return sorted(map(tuple, job(spark, dump).collect()))

    assert rows(jobs.duplicate_page_names) == [("A", 2)]
    assert [name for _, name, _ in rows(jobs.malformed_pages)] == ["Bad"]
    assert rows(jobs.pages_without_inlinks) == [(4, "E"), (5, "F")]
    assert rows(jobs.dangling_mass) == [(pytest.approx(1 / 6),)]
    assert dict(rows(jobs.write_graph_tables)) == {"adjacency": 6, "vertices": 6, "dangling": 1, "matrix": 6, "ranks": 6}
    assert dict(rows(jobs.stored_graph_ranks)) == pytest.approx(EXPECTED["matrix", 10], abs=1e-6)
    steps, before = 0, dict.fromkeys(GRAPH, 1 / 6)
    while True:
        steps += 1
        after = _brute_force_standard(GRAPH, steps)
        if sum(abs(after[p] - before[p]) for p in GRAPH) < 0.01:
            break
        before = after
    assert {r.n_steps for r in jobs.pagerank_to_tolerance(spark, dump, tolerance=0.01).collect()} == {steps}
