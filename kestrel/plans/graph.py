"""Page-dump, link-graph and PageRank jobs over a dataset folder holding ``page_dump``.

``page_dump`` holds one ``name:xhtml`` record per line (line_id, file, line).
The flow is: split records, keep article names, scan markup strictly for
content links, resolve them to page names (the adjacency), then encode the
graph with dense ids and a sparse transition matrix for ranking.

``PageGraph`` derives and materialises the shared tables once per job, so a
ranking job parses the dump a single time.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import graph as g
from kestrel.operators import links as lk
from kestrel.operators import ranking as rk
from kestrel.operators.clusters import clusters, hubs_and_authorities
from kestrel.operators.text import top_k
from kestrel.plans.dataset import load
from kestrel.session import cut_lineage, new_run_dir
from kestrel.sources.pages import split_pages
from kestrel.sources.reports import write_report
from kestrel.sources.graph_store import GRAPH_TABLES, write_graph
from kestrel.sources.tables import open_bucketed_table, read_table, write_bucketed_table, write_table

PROFILES = ("standard", "matrix", "adjacency", "open")


# ---- dump to adjacency ----------------------------------------------------------

def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump lines split at the first colon into name and markup."""
    return split_pages(load(spark, data_dir, "page_dump"))


def content_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that name an article page (non-empty, no '~')."""
    return lk.filter_pages(read_pages(spark, data_dir))


def _scanned(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.extract_links(content_pages(spark, data_dir))


def page_hrefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content-scope anchor targets per article record, and whether it is well-formed XML."""
    return _scanned(spark, data_dir).select("line_id", "name", "hrefs", "well_formed")


def resolved_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each harvested href with the page name it points to, or null."""
    return lk.resolve_links(_scanned(spark, data_dir))


def build_adjacency_table(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Parse the dump once and store the adjacency table; returns the stored table."""
    write_table(lk.build_adjacency(_scanned(spark, data_dir)), output_dir, "adjacency")
    return read_table(spark, output_dir, "adjacency")


def page_adjacency(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Dump-to-graph job: well-formed article records with their ordered links, stored."""
    return build_adjacency_table(spark, data_dir, output_dir or new_run_dir(spark, "adjacency"))


def malformed_pages(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Article records that are not well-formed XML, written to a quarantine table."""
    out = output_dir or new_run_dir(spark, "malformed-pages")
    write_table(lk.malformed_pages(_scanned(spark, data_dir)), out, "quarantine")
    return read_table(spark, out, "quarantine")


def _adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.build_adjacency(_scanned(spark, data_dir))


def duplicate_page_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names held by more than one well-formed record."""
    return lk.duplicate_page_names(_adjacency(spark, data_dir))


# ---- graph ----------------------------------------------------------------------

class PageGraph:
    """Derived graph tables over one adjacency table, each built on first use.

    The expensive or reused ones (distinct pages with ids, real id edges) are
    materialised, so later stages never re-run the markup scan.
    """

    def __init__(self, adjacency: DataFrame):
        self.adjacency = adjacency
        self.spark = adjacency.sparkSession

    @cached_property
    def pages(self) -> DataFrame:
        """(name, links): one record per name."""
        return g.distinct_pages(self.adjacency)

    @cached_property
    def vertices(self) -> DataFrame:
        """(name, id), ids dense in name order."""
        return g.assign_ids(self.pages)

    @cached_property
    def pages_ids(self) -> DataFrame:
        """(id, name, links), materialised (a checkpoint keeps no partitioning, so none is imposed)."""
        return cut_lineage(g.with_ids(self.pages, self.vertices))

    @cached_property
    def n_pages(self) -> int:
        return self.pages_ids.count()

    @cached_property
    def edges(self) -> DataFrame:
        """(src, dst, out_degree) by name, one row per link."""
        return g.link_edges(self.pages)

    @cached_property
    def real_edges(self) -> DataFrame:
        """Id-encoded links to real pages, materialised."""
        return cut_lineage(g.real_id_edges(self.pages_ids, self.vertices).select("src", "dst", "raw_degree"))

    def matrix(self, degree: str = "real") -> DataFrame:
        return g.transition_matrix(self.real_edges, degree)

    def nodes(self, dangling: str) -> DataFrame:
        """(id, dangling) for the pages; ``dangling`` is 'empty' or 'no_real_link'."""
        if dangling == "empty":
            return self.pages_ids.select("id", (F.size("links") == 0).alias("dangling"))
        if dangling == "no_real_link":
            linking = self.real_edges.select(F.col("src").alias("id")).distinct() \
                .withColumn("has_real", F.lit(True))
            return (self.pages_ids.select("id").join(linking, "id", "left")
                    .select("id", F.col("has_real").isNull().alias("dangling")))
        raise ValueError(f"unknown dangling rule {dangling!r}")

    def ranks(self, profile: str = "standard", iterations: int = 10, damping: float = 0.85,
              strategy: str = "column", state: rk.RankState | None = None,
              tolerance: float | None = None,
              trace: list | None = None) -> tuple[DataFrame, DataFrame, int]:
        """(ranks (id, rank, dangling), names (id, name), steps) for one profile."""
        n = self.n_pages
        if n == 0 and profile != "adjacency":  # that one fails below, as no page has a link
            empty = self.spark.createDataFrame([], "id long, rank double, dangling boolean")
            return empty, self.vertices.select("id", "name"), 0
        if profile == "standard":
            nodes, matrix, rec = self.nodes("no_real_link"), self.matrix("real"), rk.conserving(n, damping)
            names = self.vertices
        elif profile == "matrix":
            nodes, matrix, rec = self.nodes("empty"), self.matrix("real"), rk.conserving(n, damping)
            names = self.vertices
        elif profile == "adjacency":
            n_linking = self.pages_ids.where(F.size("links") > 0).count()
            rec = rk.linking_divisor(n, n_linking, damping)
            nodes, matrix, names = self.nodes("empty"), self.matrix("raw"), self.vertices
        elif profile == "open":
            nodes, matrix, names = self._open_graph()
            rec = rk.open_teleport(n, damping)
        else:
            raise ValueError(f"unknown profile {profile!r}: use one of {PROFILES}")
        ranks, steps = rk.rank_loop(nodes, matrix, rec, iterations, strategy, state, tolerance,
                                    trace=trace)
        return ranks, names.select("id", "name"), steps

    def _open_graph(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Nodes, matrix and names over pages plus ghosts (ghost ids follow page ids)."""
        all_links = self.pages_ids.select(
            F.col("id").alias("src"), F.size("links").cast("long").alias("raw_degree"),
            F.explode("links").alias("dst_name"))
        page_names = self.vertices.select(F.col("name").alias("dst_name"))
        ghost_names = all_links.select("dst_name").join(page_names, "dst_name", "left_anti")
        ghost_ids = g.assign_ids(ghost_names, "dst_name").select(
            F.col("dst_name").alias("name"), (F.col("id") + F.lit(self.n_pages)).alias("id"))
        names = cut_lineage(self.vertices.select("name", "id").unionByName(ghost_ids))
        targets = names.select(F.col("name").alias("dst_name"), F.col("id").alias("dst"))
        matrix = g.transition_matrix(all_links.join(targets, "dst_name"), "raw")
        nodes = names.select("id", F.lit(False).alias("dangling"))
        return nodes, matrix, names


def pagerank(adjacency: DataFrame, profile: str = "standard", iterations: int = 10,
             damping: float = 0.85, strategy: str = "column") -> DataFrame:
    """(name, rank) for every ranked node of an adjacency table (line_id, name, links).

    ``profile`` is 'standard' (mass-conserving), 'matrix', 'adjacency' or
    'open'; see ``kestrel.operators.ranking`` for their recurrences.
    """
    ranks, names, _ = PageGraph(adjacency).ranks(profile, iterations, damping, strategy)
    return ranks.join(names, "id").select("name", "rank")


def pagerank_matrix(adjacency: DataFrame, iterations: int = 10, damping: float = 0.85,
                    strategy: str = "column") -> DataFrame:
    """Sparse-matrix recurrence: only empty-list pages share their rank."""
    return pagerank(adjacency, "matrix", iterations, damping, strategy)


def pagerank_adjacency(adjacency: DataFrame, iterations: int = 10, damping: float = 0.85) -> DataFrame:
    """Adjacency-list recurrence: ghost links count in degrees; the divisor becomes the linking pages."""
    return pagerank(adjacency, "adjacency", iterations, damping)


def pagerank_open(adjacency: DataFrame, iterations: int = 10, damping: float = 0.85) -> DataFrame:
    """Pages plus missing targets, no dangling share; ghosts receive rank but pass none on."""
    return pagerank(adjacency, "open", iterations, damping)


def rank_page_records(pages: DataFrame, profile: str = "standard", iterations: int = 10,
                      k: int = 100, damping: float = 0.85, strategy: str = "column") -> DataFrame:
    """End to end over (line_id, name, html) page records: the k highest-ranked names.

    ``profile`` picks the recurrence ('standard', 'matrix', 'adjacency',
    'open'); ties at the cut go to the smaller name.
    """
    adjacency = cut_lineage(lk.build_adjacency(lk.extract_links(lk.filter_pages(pages))))
    ranks, names, _ = PageGraph(adjacency).ranks(profile, iterations, damping, strategy)
    return top_k(ranks.join(names, "id").select("name", "rank"), "rank", k, ("name",))


def page_graph(spark: SparkSession, data_dir: str) -> PageGraph:
    """The graph over the dump's adjacency, parsed once and materialised.

    Graph queries use the adjacency more than once (pages and edges); the
    markup scan, the costly step, must not run once per use.
    """
    return PageGraph(cut_lineage(_adjacency(spark, data_dir)))


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per link with the linking page's raw out-degree."""
    return page_graph(spark, data_dir).edges


def page_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids 0..N-1 for page names in binary name order."""
    return page_graph(spark, data_dir).vertices.select("name", "id")


def real_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links to real pages, out-degree recounted over those links."""
    graph = page_graph(spark, data_dir)
    return g.drop_ghost_links(graph.edges.select("src", "dst"), graph.pages)


def dangling_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose own link list is empty, by id."""
    return g.dangling_nodes(page_graph(spark, data_dir).pages_ids)


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row = target id, col = source id, weight = share of the source's real links)."""
    m = page_graph(spark, data_dir).matrix("real")
    return m.select(F.col("dst").alias("row"), F.col("src").alias("col"), "weight")


def pages_without_inlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages no real link points to."""
    graph = page_graph(spark, data_dir)
    return g.pages_without_inlinks(graph.vertices, graph.real_edges)


def graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages in total, with links and without."""
    return g.graph_stats(page_graph(spark, data_dir).pages)


def ghost_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing link targets ranked by demand: links and distinct linking pages."""
    graph = page_graph(spark, data_dir)
    return g.ghost_targets(graph.edges, graph.pages)


def inlink_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's real in-links and distinct linking pages."""
    graph = page_graph(spark, data_dir)
    real = g.drop_ghost_links(graph.edges.select("src", "dst"), graph.pages)
    return g.inlink_counts(graph.pages, real)


def write_graph_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store adjacency, vertices, dangling ids, matrix and start ranks; count them back."""
    out = output_dir or new_run_dir(spark, "graph-tables")
    graph = page_graph(spark, data_dir)
    start = rk.initial_ranks(graph.nodes("no_real_link"), max(graph.n_pages, 1)).select("id", "rank")
    write_graph({
        "adjacency": graph.pages,
        "vertices": graph.vertices.select("name", "id"),
        "dangling": g.dangling_nodes(graph.pages_ids),
        "matrix": graph.matrix("real").select(F.col("dst").alias("row"), F.col("src").alias("col"),
                                              "weight"),
        "ranks": start,
    }, out)
    return read_graph_table_counts(spark, out)


def read_graph_table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(table_name, n_rows) for each stored graph table, read back from storage."""
    counts = [read_table(spark, folder, t).agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(t).alias("table_name"), "n_rows") for t in GRAPH_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---- ranks ----------------------------------------------------------------------

def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page at 1/N."""
    graph = page_graph(spark, data_dir)
    return rk.initial_ranks(graph.nodes("empty"), max(graph.n_pages, 1)).select("id", "rank")


def dangling_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank held by empty-list pages in the start vector."""
    graph = page_graph(spark, data_dir)
    return rk.dangling_mass(rk.initial_ranks(graph.nodes("empty"), max(graph.n_pages, 1)))


def sparse_matvec(spark: SparkSession, data_dir: str, strategy: str = "column") -> DataFrame:
    """Transition matrix times the start vector, one value per page (0.0 without cells)."""
    graph = page_graph(spark, data_dir)
    x = rk.initial_ranks(graph.nodes("empty"), max(graph.n_pages, 1))
    product = rk.matvec(graph.matrix("real"), x, strategy)
    return (graph.pages_ids.select("id").join(product, "id", "left")
            .select("id", F.coalesce("value", F.lit(0.0)).alias("value")))


def one_rank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mass-conserving update from the start vector."""
    ranks, _, _ = page_graph(spark, data_dir).ranks("standard", iterations=1)
    return ranks.select("id", "rank")


def _named_ranks(spark: SparkSession, data_dir: str, profile: str, iterations: int = 10) -> DataFrame:
    ranks, names, _ = page_graph(spark, data_dir).ranks(profile, iterations)
    return ranks.join(names, "id").select("name", "rank")


def pagerank_standard_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mass-conserving PageRank of every page after ten steps."""
    return _named_ranks(spark, data_dir, "standard")


def pagerank_matrix_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse-matrix recurrence: only empty-list pages share their rank."""
    return _named_ranks(spark, data_dir, "matrix")


def pagerank_adjacency_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacency-list recurrence: ghost links count in degrees; divisor becomes L."""
    return _named_ranks(spark, data_dir, "adjacency")


def pagerank_open_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages plus missing targets, no dangling redistribution."""
    return _named_ranks(spark, data_dir, "open")


def top_pages(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k highest mass-conserving ranks with id and name."""
    ranks, names, _ = page_graph(spark, data_dir).ranks("standard")
    return rk.top_k_named(ranks, names, k)


def pagerank_resume(spark: SparkSession, data_dir: str, interrupted_after: int = 4,
                    iterations: int = 10, state_dir: str | None = None) -> DataFrame:
    """Finish a rank loop from its last stored step.

    Runs ``interrupted_after`` steps storing each one, then a second run over
    the same state folder picks up the stored ranks and step count and
    completes the remaining steps.
    """
    state = rk.RankState(spark, state_dir or new_run_dir(spark, "pagerank-state"))
    graph = page_graph(spark, data_dir)
    graph.ranks("standard", iterations=interrupted_after, state=state)
    ranks, names, _ = page_graph(spark, data_dir).ranks("standard", iterations=iterations, state=state)
    return ranks.join(names, "id").select("name", "rank")


def pagerank_to_tolerance(spark: SparkSession, data_dir: str, tolerance: float = 1e-8,
                          max_steps: int = 100) -> DataFrame:
    """Mass-conserving PageRank until the L1 change of a step is below ``tolerance``."""
    ranks, names, steps = page_graph(spark, data_dir).ranks(
        "standard", iterations=max_steps, tolerance=tolerance)
    return ranks.join(names, "id").select("name", "rank", F.lit(steps).cast("int").alias("n_steps"))


def pagerank_convergence_trace(spark: SparkSession, data_dir: str, iterations: int = 10,
                               profile: str = "standard") -> DataFrame:
    """Per step of the rank loop: the L1 change of the vector and its total rank.

    Shows how far ten steps are from convergence on a given dump, and whether
    a profile conserves rank mass. One small row per step.
    """
    trace: list = []
    page_graph(spark, data_dir).ranks(profile, iterations, trace=trace)
    return spark.createDataFrame(trace, "step int, l1_change double, total double")


# ---- end-to-end ranking jobs ---------------------------------------------------------

def _report_order() -> list:
    """Report lines list the highest rank first, ties by name."""
    return [F.col("rank").desc(), F.col("name").asc()]


def _ranking_job(spark: SparkSession, data_dir: str, profile: str, k: int, iterations: int,
                 output_dir: str | None, label: str, layout: str) -> DataFrame:
    """Parse once, rank by ``profile``, store the top k and write them as report lines."""
    out = output_dir or new_run_dir(spark, label)
    graph = PageGraph(build_adjacency_table(spark, data_dir, out))
    ranks, names, _ = graph.ranks(profile, iterations)
    named = ranks.join(names, "id").select("name", "rank")
    write_table(top_k(named, "rank", k, ("name",)), out, "top")
    top = read_table(spark, out, "top").orderBy(*_report_order())
    write_report(top, f"{out}/report", layout, "name", "rank", order_by=_report_order())
    return top


def rank_pages(spark: SparkSession, data_dir: str, k: int = 100, iterations: int = 10,
               output_dir: str | None = None) -> DataFrame:
    """Flagship job: dump in, the k highest mass-conserving PageRank pages out ('name TAB rank')."""
    return _ranking_job(spark, data_dir, "standard", k, iterations, output_dir, "rank-pages",
                        "key_value")


def pagerank_adjacency_job(spark: SparkSession, data_dir: str, k: int = 100, iterations: int = 10,
                           output_dir: str | None = None) -> DataFrame:
    """Adjacency-list PageRank, top k, report lines 'rank TAB name'."""
    return _ranking_job(spark, data_dir, "adjacency", k, iterations, output_dir,
                        "pagerank-adjacency", "value_key")


def pagerank_open_job(spark: SparkSession, data_dir: str, k: int = 100, iterations: int = 10,
                      output_dir: str | None = None) -> DataFrame:
    """Open PageRank over pages and ghosts, top k, report lines '(name,rank)'."""
    return _ranking_job(spark, data_dir, "open", k, iterations, output_dir, "pagerank-open", "tuple")


def pagerank_matrix_job(spark: SparkSession, data_dir: str, strategy: str = "row", k: int = 100,
                        iterations: int = 10, output_dir: str | None = None) -> DataFrame:
    """Id-keyed tables and a sparse matrix, ranked by repeated products; report 'name TAB rank'.

    Stores adjacency, page ids, dangling ids and the matrix, and the ranks
    after every completed step; re-running with the same ``output_dir``
    resumes from the last completed step, without parsing an unchanged dump again. ``strategy`` ('row' or 'column')
    only changes how the product is distributed.
    """
    if strategy not in ("row", "column"):
        raise ValueError(f"unknown strategy {strategy!r}: use 'row' or 'column'")
    out = output_dir or new_run_dir(spark, "pagerank-matrix")
    store_graph(spark, data_dir, out)
    return top_of_stored_graph(spark, out, strategy, k, iterations)


_SOURCE = "file string, bytes long, modified timestamp, buckets int"


def store_graph(spark: SparkSession, data_dir: str, out: str) -> None:
    """Store the dump's adjacency, page ids, dangling ids and matrix in ``out``.

    A graph stored there from the same files is left as it is, and the dump isn't parsed. Files count
    as the same by path, size and time of change, which no row has to be read for.
    """
    dump = load(spark, data_dir, "page_dump")
    files = sorted(map(tuple, dump.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct().collect()))
    try:
        stored = sorted(tuple(r)[:3] for r in read_table(spark, out, "source").collect())
    except AnalysisException:
        stored = []
    if not files or files != stored:
        store_pages(split_pages(dump), out, files)


def store_pages(pages: DataFrame, out: str, files: list[tuple] = ()) -> None:
    """Parse (line_id, name, html) page records and store their graph in ``out``.

    The matrix is laid out by source page, as ranking needs it. The table ``source`` says how, and
    names the ``files`` the pages came from. It is written last and emptied first, so that tables of an
    interrupted run are never taken for complete.
    """
    spark = pages.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_table(spark.createDataFrame([], _SOURCE), out, "source")
    write_table(lk.build_adjacency(lk.extract_links(lk.filter_pages(pages))), out, "adjacency")
    graph = PageGraph(read_table(spark, out, "adjacency"))
    write_graph({"vertices": graph.vertices.select("name", "id"), "dangling": g.dangling_nodes(graph.pages_ids)}, out)
    matrix = graph.matrix("real").select(F.col("dst").alias("row"), F.col("src").alias("col"), "weight")
    spark.sql(f"DROP TABLE {write_bucketed_table(matrix, f'{out}/matrix', 'col', buckets)}")  # the files stay
    write_table(spark.createDataFrame([(*f, buckets) for f in files or [(None, None, None)]], _SOURCE), out, "source")


def top_of_stored_graph(spark: SparkSession, out: str, strategy: str = "column", k: int = 100,
                        iterations: int = 10) -> DataFrame:
    """The k highest-ranked pages of a graph that ``store_graph`` left in ``out``; the dump is not read."""
    ranks = rank_stored_graph(spark, out, iterations, strategy)
    named = ranks.join(read_table(spark, out, "vertices"), "id").select("name", "rank")
    write_table(top_k(named, "rank", k, ("name",)), out, "top")
    top = read_table(spark, out, "top").orderBy(*_report_order())
    write_report(top, f"{out}/report", "key_value", "name", "rank", order_by=_report_order())
    return top


def rank_stored_graph(spark: SparkSession, folder: str, iterations: int = 10,
                      strategy: str = "column", damping: float = 0.85) -> DataFrame:
    """Sparse-matrix PageRank from stored vertices, dangling ids and matrix tables.

    Ranks after every step go to ``folder/state``; an interrupted run resumes
    from the last completed step.
    """
    vertices = read_table(spark, folder, "vertices")
    dangling = read_table(spark, folder, "dangling").select("id", F.lit(True).alias("is_dangling"))
    nodes = vertices.join(dangling, "id", "left").select(
        "id", F.col("is_dangling").isNotNull().alias("dangling"))
    n = vertices.count()
    if n == 0:
        return spark.createDataFrame([], "id long, rank double, dangling boolean")
    source = read_table(spark, folder, "source").first()
    if source is None:
        raise ValueError(f"the graph in {folder} is incomplete: store it again")
    table = open_bucketed_table(spark, f"{folder}/matrix", "col", source.buckets)
    matrix = spark.table(table).select(F.col("col").alias("src"), F.col("row").alias("dst"), "weight")
    state = rk.RankState(spark, f"{folder}/state")
    ranks, _ = rk.rank_loop(nodes, matrix, rk.conserving(n, damping), iterations, strategy, state, laid_out=True)
    spark.sql(f"DROP TABLE {table}")
    return ranks


def stored_graph_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the dump's graph, then rank it from the stored tables alone."""
    out = new_run_dir(spark, "stored-graph")
    store_graph(spark, data_dir, out)
    return top_of_stored_graph(spark, out)


def reciprocal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its real links, and how many of them point to another page that links back."""
    graph = page_graph(spark, data_dir)
    pairs = graph.real_edges.groupBy("src", "dst").agg(F.count("*").alias("n"))
    back = pairs.where("src != dst").select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1).alias("mutual"))
    counts = (pairs.join(back, ["src", "dst"], "left").groupBy("src")
              .agg(F.sum("n").alias("n_links"), F.sum(F.when(F.col("mutual") == 1, F.col("n"))).alias("n_reciprocal")))
    return (graph.vertices.select("name", F.col("id").alias("src")).join(counts, "src", "left")
            .select("name", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_reciprocal"))))


def page_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's island of the link graph: its smallest page name and its number of pages."""
    graph = page_graph(spark, data_dir)
    return named_clusters(graph.vertices, graph.real_edges)


def named_clusters(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(name, cluster, n_pages) of (name, id) vertices; a page without links is a cluster of its own.

    Ids ascend with the names, so the smallest id of a cluster stands for its smallest name.
    """
    of = vertices.join(clusters(edges), "id", "left").select("id", "name", F.coalesce("cluster", "id").alias("cluster"))
    sizes = of.groupBy("cluster").agg(F.count("*").alias("n_pages"))
    heads = vertices.select(F.col("id").alias("cluster"), F.col("name").alias("head")).join(sizes, "cluster")
    return of.join(heads, "cluster").select("name", F.col("head").alias("cluster"), "n_pages")


def hub_authority_scores(spark: SparkSession, data_dir: str, steps: int = 10) -> DataFrame:
    """Per page, how good a collection of links it is (hub) and how well collected (authority)."""
    graph = page_graph(spark, data_dir)
    scores = hubs_and_authorities(graph.vertices, graph.real_edges, steps)
    return graph.vertices.join(scores, "id").select("name", "hub", "authority")
