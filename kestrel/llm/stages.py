"""Intermediate tables, and grouped processing in sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import new_run_dir

#: Members of one bucket that a single comparison task holds from each side.
TILE_ROWS = 512
#: For each open ``temporary_tables`` block, the paths written within it.
_temporary: list[list[str]] = []


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return the written table.

    Cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = new_run_dir(df.sparkSession, label)
    for paths in _temporary[-1:]:
        paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Delete the tables that ``stored`` writes within the block when it ends, also by an error.

    Gives the list of their paths, the latest last; a path taken off it stays. What reads these
    tables has to be written before the block ends. Keeps no clear text behind.
    """
    _temporary.append([])
    try:
        yield _temporary[-1]
    finally:
        for path in map(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, _temporary.pop()):
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def tiled(members: DataFrame, size: str, key: str) -> DataFrame:
    """Deal each bucket's members into tiles that together cover every pair of them once.

    A bucket of m rows is cut into k = ceil(m / TILE_ROWS) slices and gets a
    tile for every pair of slices, so no task holds more than two slices and a
    row is copied k times. ``size`` names the bucket's row count, ``key`` the
    row's id. Adds ``side`` (the row's slice), ``tile_a`` and ``tile_b``.
    """
    slices = F.ceil(F.col(size) / TILE_ROWS).cast("int")
    return (members.withColumn("side", F.pmod(F.xxhash64(key), slices).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), slices - 1)))
            .withColumn("tile_a", F.least("side", "other")).withColumn("tile_b", F.greatest("side", "other"))
            .drop("other", size))


def in_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """Bring rows with equal keys next to each other in one partition."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of equal keys in sorted Arrow batches, also those that cross batches."""
    rest: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1), batch.num_rows]
        if rest and last != tuple(c[0] for c in columns):
            yield pa.Table.from_batches(rest)
            rest = []
        for a, b in zip(cuts, cuts[1:]):
            rest.append(batch.slice(a, b - a))
            if b < batch.num_rows:
                yield pa.Table.from_batches(rest)
                rest = []
        last = tuple(c[-1] for c in columns)
    if rest:
        yield pa.Table.from_batches(rest)


def roots_of(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n nodes, the smallest node it is linked with, over any number of links."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = np.minimum(new, new[new])
        if (new == root).all():
            return root
        root = new
