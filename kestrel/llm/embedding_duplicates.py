"""Near-duplicate embeddings from randomly rotated binary codes.

A vector's code holds the signs of its coordinates under several random
rotations, with a correction factor for each. From one vector's code and the
other vector itself follows an unbiased estimate of their cosine with a known
spread. Vectors that agree on one band of code bits meet in a bucket; there,
pairs whose estimate lies further below the threshold than the bound allows
are dropped, and the cosine of all others is computed in double precision.

The bits in a band grow with the logarithm of the table, so buckets stay small,
and the number of bands follows from them: a pair exactly at the threshold is
missed with probability ``MISS``, a closer one less often.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.stages import groups, in_groups, roots_of, stored, tiled

MISS = 1e-4
#: Mean number of unrelated vectors in a bucket.
BUCKET_ROWS = 256
#: Width of the confidence bound in standard deviations of the estimate.
DEVIATIONS = 5.0


@lru_cache(maxsize=8)
def rotations(dim: int, count: int) -> np.ndarray:
    """``count`` random orthogonal matrices, the same in every task."""
    random = np.random.default_rng(dim)
    return np.stack([np.linalg.qr(random.standard_normal((dim, dim)))[0] for _ in range(count)])


def band_plan(rows: int, threshold: float) -> tuple[int, int]:
    """Bits per band and number of bands for a table of ``rows`` distinct vectors."""
    bits = max(6, math.ceil(math.log2(max(rows, 1) / BUCKET_ROWS)))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(MISS) / math.log1p(-agree)) if agree < 1 else 1


def _unit(raw: list[bytes]) -> np.ndarray:
    x = np.frombuffer(b"".join(raw), np.float64).reshape(len(raw), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps squares of extreme values in range
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def encode(x: np.ndarray, bits: int, bands: int) -> tuple[np.ndarray, np.ndarray]:
    """Sign codes (True for positive) and correction factors of unit vectors."""
    dim = x.shape[1]
    turned = np.einsum("nd,rde->nre", x, rotations(dim, math.ceil(bits * bands / dim)))
    return (turned > 0).reshape(len(x), -1), np.abs(turned).sum(axis=2) / math.sqrt(dim)


def _codes(bits: int, bands: int):
    weight = np.int64(1) << np.arange(bits, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            raw = [np.asarray(v.values, np.float64).tobytes() for v in lists]
            sizes = np.array([len(r) // 8 for r in raw])
            for dim in np.unique(sizes):
                at = np.flatnonzero(sizes == dim)
                own = [raw[i] for i in at]
                signs, factors = encode(_unit(own), bits, bands)
                keys = signs[:, :bits * bands].reshape(len(at), bands, bits) @ weight
                keys = (keys * bands + np.arange(bands)) * 65_537 + dim
                yield pa.record_batch([
                    batch.column("id").take(pa.array(at)), batch.column("copies").take(pa.array(at)), pa.array(own, pa.binary()),
                    pa.array([s.tobytes() for s in np.packbits(signs, axis=1)], pa.binary()),
                    pa.array([f.tobytes() for f in factors], pa.binary()), pa.array(list(keys), pa.list_(pa.int64()))],
                    names=["id", "copies", "raw", "code", "factors", "bands"])
    return run


def _links(threshold: float, bits: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in groups(batches, ["bucket", "tile_a", "tile_b"]):
            ids, side, copies = (tile.column(c).to_numpy() for c in ("id", "side", "copies"))
            a, b = tile.column("tile_a")[0].as_py(), tile.column("tile_b")[0].as_py()
            band = tile.column("band")[0].as_py()
            x = _unit(tile.column("raw").to_pylist())
            dim = x.shape[1]
            factors = np.frombuffer(b"".join(tile.column("factors").to_pylist()), np.float64).reshape(len(ids), -1)
            turns = factors.shape[1]
            code = np.frombuffer(b"".join(tile.column("code").to_pylist()), np.uint8).reshape(len(ids), -1)
            signs = np.unpackbits(code, axis=1, count=turns * dim)
            rows, columns = np.flatnonzero(side == a), np.flatnonzero(side == b)
            scaled = (signs[rows].reshape(len(rows), turns, dim) * 2.0 - 1) / (factors[rows, :, None] * math.sqrt(dim) * turns)
            turned = np.einsum("nd,rde->nre", x[columns], rotations(dim, turns)).reshape(len(columns), -1)
            estimate = scaled.reshape(len(rows), -1).astype(np.float32) @ turned.T.astype(np.float32)
            spread = np.sqrt(((1 / factors[rows] ** 2 - 1).clip(0) / max(dim - 1, 1)).sum(axis=1)) / turns
            i, j = np.nonzero(estimate >= (threshold - DEVIATIONS * spread - 1e-4)[:, None])
            i, j = rows[i], columns[j]
            if a == b:
                i, j = i[i < j], j[i < j]
            for at in range(0, len(i), 100_000):
                p, q = i[at:at + 100_000], j[at:at + 100_000]
                first = (signs[p, :bits * bands] == signs[q, :bits * bands]).reshape(-1, bands, bits).all(axis=2).argmax(axis=1)
                good = (first == band) & (np.einsum("nd,nd->n", x[p], x[q]) >= threshold)
                p, q = p[good], q[good]
                if len(p):
                    links = np.bincount(p, copies[q], len(ids)) + np.bincount(q, copies[p], len(ids))
                    linked = np.flatnonzero(links)
                    root = roots_of(len(ids), p, q)
                    yield pa.record_batch([pa.array(ids[linked]), pa.array(links[linked].astype(np.int64)),
                                           pa.array(ids[root[linked]])], names=["id", "links", "other"])
    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = 0.9) -> DataFrame:
    """Groups of vectors whose cosine is ``threshold`` or more.

    Returns a row per input row: ``id_col``, n_links (other vectors linked
    directly), component_id (smallest id reachable over links, itself included)
    and kept (true for that smallest id).

    Null, empty and zero vectors and those with null or non-finite components
    link with nothing, nor do vectors of different lengths. Equal vectors are
    linked and handled as one, however many there are. An empty table gives an
    empty result; other columns are ignored.
    """
    v = F.col(vector_col).cast("array<double>")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.when(usable, v).alias("vector"))
    distinct = stored(rows.where("vector is not null").groupBy("vector")
                      .agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    bits, bands = band_plan(distinct.count(), threshold)
    codes = distinct.mapInArrow(_codes(bits, bands), "id long, copies long, raw binary, code binary, factors binary, bands array<long>")
    codes = stored(codes, "codes")
    members = codes.select("*", F.posexplode("bands").alias("band", "bucket")).drop("bands")
    sizes = codes.select(F.explode("bands").alias("bucket")).groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    tile = ["bucket", "tile_a", "tile_b"]
    found = stored(in_groups(tiled(members.join(sizes, "bucket"), "members", "id"), tile)
                   .mapInArrow(_links(threshold, bits, bands), "id long, links long, other long"), "links")
    classes = (distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
               .join(connected_components(found.select("id", "other")), "id", "left")
               .select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    return (rows.join(classes, "vector", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
