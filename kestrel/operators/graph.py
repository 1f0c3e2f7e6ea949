"""Link-graph operators: pages, edges, dense ids, real links, sparse matrix.

Terms: a *ghost* is a link target that names no page; a *dangling* page has
an empty link list. A page name held by several records keeps the record
whose link array is greatest (element-wise string order).

Skew: hub pages receive a large share of all links, so joins keyed on the
link target are skewed; adaptive execution splits skewed join partitions,
and the per-target sums use partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import cut_lineage


def distinct_pages(adjacency: DataFrame) -> DataFrame:
    """One row per page name: (name, links), keeping the greatest link array."""
    return adjacency.groupBy("name").agg(F.max("links").alias("links"))


def link_edges(pages: DataFrame) -> DataFrame:
    """One row per link: src, dst (may be a ghost or src itself) and src's raw out-degree."""
    return pages.select(F.col("name").alias("src"), F.explode("links").alias("dst"),
                        F.size("links").cast("long").alias("out_degree"))


def assign_ids(df: DataFrame, col: str = "name", num_partitions: int | None = None) -> DataFrame:
    """Dense ids 0..N-1 in ascending ``col`` order for the distinct values of ``col``.

    Range-partitions and sorts the values, materialises that layout (range
    bounds are sampled, so it must not be recomputed), numbers rows inside
    each partition, and adds each partition's offset, a running sum over one
    count per partition. No step gathers the values into one task.
    """
    values = df.select(col).distinct()
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = cut_lineage(values.repartitionByRange(n, col).sortWithinPartitions(col))
    local = laid_out.select(
        col,
        F.spark_partition_id().alias("part"),
        (F.monotonically_increasing_id()
         - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias("local_id"),
    )
    per_part = local.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    offsets = per_part.select(
        "part",
        F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("offset"))
    # one row per partition: bounded by the partition count, safe to broadcast
    return (local.join(F.broadcast(offsets), "part")
            .select(col, (F.col("offset") + F.col("local_id")).cast("long").alias("id")))


def with_ids(pages: DataFrame, vertices: DataFrame) -> DataFrame:
    """Pages with their ids: (id, name, links)."""
    return pages.join(vertices, "name").select("id", "name", "links")


def real_id_edges(pages_ids: DataFrame, vertices: DataFrame) -> DataFrame:
    """Links whose target is a page, id-encoded: (src, dst, src_name, dst_name, raw_degree)."""
    targets = vertices.select(F.col("name").alias("dst_name"), F.col("id").alias("dst"))
    return (
        pages_ids.select(F.col("id").alias("src"), F.col("name").alias("src_name"),
                         F.size("links").cast("long").alias("raw_degree"),
                         F.explode("links").alias("dst_name"))
        .join(targets, "dst_name")
    )


def drop_ghost_links(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Edges (src, dst names) to real pages, out_degree recounted over those edges."""
    names = pages.select(F.col("name").alias("dst"))
    real = edges.join(names, "dst", "left_semi")
    return real.select("src", "dst", F.count(F.lit(1)).over(Window.partitionBy("src")).alias("out_degree"))


def dangling_nodes(pages_ids: DataFrame) -> DataFrame:
    """Pages whose own link list is empty: (id, name)."""
    return pages_ids.where(F.size("links") == 0).select("id", "name")


def transition_matrix(real_edges: DataFrame, degree: str = "real",
                      num_partitions: int | None = None) -> DataFrame:
    """Sparse matrix (src, dst, weight): links src->dst divided by src's out-degree.

    ``degree='real'`` divides by the count of links to pages (each column
    sums to 1); ``degree='raw'`` by the full list length, ghosts included.
    The result is hash-partitioned by ``src`` into a fixed number of
    partitions, so once materialised, the rank loop's join on ``src`` reuses
    that layout and never shuffles the matrix again.
    """
    n = num_partitions or int(real_edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_src = real_edges.repartition(n, "src")
    pairs = by_src.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"),
                                              F.first("raw_degree").alias("raw_degree"))
    if degree == "real":
        denom = F.sum("mult").over(Window.partitionBy("src"))
    elif degree == "raw":
        denom = F.col("raw_degree")
    else:
        raise ValueError(f"unknown degree {degree!r}: use 'real' or 'raw'")
    return pairs.select("src", "dst", (F.col("mult") / denom).cast("double").alias("weight"))


def pages_without_inlinks(vertices: DataFrame, real_edges: DataFrame) -> DataFrame:
    """Pages that no real link points to (a self-link counts): (id, name)."""
    return vertices.join(real_edges.select(F.col("dst").alias("id")), "id", "left_anti") \
        .select("id", "name")


def graph_stats(pages: DataFrame) -> DataFrame:
    """One row: pages in total, pages with links, pages without."""
    return pages.agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if(F.size("links") > 0).alias("n_linking"),
        F.count_if(F.size("links") == 0).alias("n_dangling"),
    )


def ghost_targets(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Link targets without a page, with their link count and distinct linking pages."""
    names = pages.select(F.col("name").alias("dst"))
    return (
        edges.join(names, "dst", "left_anti")
        .groupBy("dst")
        .agg(F.count(F.lit(1)).alias("n_links"), F.countDistinct("src").alias("n_sources"))
        .select(F.col("dst").alias("name"), "n_links", "n_sources")
    )


def inlink_counts(pages: DataFrame, real_links: DataFrame) -> DataFrame:
    """Every page with its real in-link count and distinct linking pages (0 when none)."""
    per_target = (
        real_links.groupBy("dst")
        .agg(F.count(F.lit(1)).alias("n_inlinks"), F.countDistinct("src").alias("n_sources"))
    )
    return (
        pages.select("name").join(per_target, pages["name"] == per_target["dst"], "left")
        .select("name",
                F.coalesce("n_inlinks", F.lit(0)).cast("long").alias("n_inlinks"),
                F.coalesce("n_sources", F.lit(0)).cast("long").alias("n_sources"))
    )
