"""Hashed character n-grams over whole Arrow batches of text, and bounded training samples."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.words import text_bytes

_TABLES = np.random.default_rng(97).integers(0, 1 << 32, (8, 256), dtype=np.uint64).astype(np.uint32)


def padded_bytes(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the texts mapped by ``table``, each text between two spaces, and their starts."""
    space = pa.scalar(" ", pa.large_string())
    texts = pc.binary_join_element_wise(space, pc.fill_null(texts, "").cast(pa.large_string()), space,
                                        pa.scalar("", pa.large_string()))
    data, offsets = text_bytes(texts)
    return table[data], offsets


def gram_hashes(data: np.ndarray, size: int, bits: int) -> np.ndarray:
    """A bucket below ``2^bits`` for the n-gram of ``size`` bytes that starts at each position."""
    n = len(data) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    total = _TABLES[0][data[:n]]
    for k in range(1, size):
        total = total + _TABLES[k][data[k:n + k]]
    return ((total * np.uint32(2_654_435_769)) >> np.uint32(32 - bits)).astype(np.int64)


def sums(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sum of ``values[start:end]`` for each range; 0 for an empty one."""
    if not len(start):
        return np.zeros((0, *values.shape[1:]))
    end = np.maximum(np.minimum(end, len(values)), start)
    padded = np.concatenate([values, np.zeros((1, *values.shape[1:]), values.dtype)])
    where = np.minimum(np.stack([start, end], axis=1).ravel(), len(values))
    found = np.add.reduceat(padded, where, axis=0, dtype=np.float64)[::2]
    found[end == start] = 0
    return found


def sample_by_class(rows: DataFrame, key: Column, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label with distinct keys, the same on every run.

    Rows are taken by a hash of ``key`` at a rate set from each label's number of
    distinct keys, and one for each key. So the sample is bounded whatever the size or
    skew of the table, and rows repeated many times neither fill nor empty it.
    """
    rows = rows.withColumn("_hash", F.xxhash64(key, F.lit("sample")))
    counts = rows.select(label, "_hash").distinct().groupBy(label).agg(F.count("*").alias("_keys"))
    share = F.pmod("_hash", F.lit(1_000_000)) / 1_000_000
    return (rows.join(F.broadcast(counts), label).where(share < F.lit(per_class) / F.col("_keys"))
            .dropDuplicates([label, "_hash"]).drop("_hash", "_keys"))
