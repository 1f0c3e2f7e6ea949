"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.stages import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node of its neighbourhood."""
    both = edges.select("hi", "lo").unionAll(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    both = both.toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("m"))
    least = least.select("node", F.least("node", "m").alias("m"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("hi"), F.col("m").alias("lo"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = edges.join(least, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.unionAll(least.select("hi", F.col("m").alias("lo")))


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one link at most to a smaller one, which has none itself."""
    ends = edges.select(F.col("hi").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionAll(
        edges.select("lo", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return not nodes.agg(F.max(F.col("down") + F.col("up") > 1)).first()[0]


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (two id columns).

    ``component`` is the smallest id reachable. Links of a node to itself and
    null ids are ignored; the steps stop as soon as every node points straight
    at its component's smallest id, so links that do so already need none. Minima are
    pre-aggregated and the joins back can be split by adaptive execution, so a
    node with very many links does not end up in one task.
    """
    a, b = edges.columns
    edges = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).cast("long").alias("hi"), F.least(a, b).cast("long").alias("lo")).distinct())
    edges = stored(edges, "links")
    while not _settled(edges):
        edges = stored(_small_star(_large_star(edges).distinct()).distinct(), "links")
    roots = edges.select(F.col("lo").alias("id")).distinct()
    return (edges.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
            .unionAll(roots.select("id", F.col("id").alias("component"))))
