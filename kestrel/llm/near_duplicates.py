"""Near-duplicate documents by MinHash: universal hash minima, banding, verification, components.

1. Every document's distinct word shingles give ``BANDS * ROWS`` minima of
   universal hash functions. Documents with the same shingle set are one class
   from here on, however many there are.
2. Classes that agree on all minima of a band share a bucket. Each is first
   compared with the smallest id of its bucket, on full shingle sets.
3. Buckets whose classes are not yet all connected are searched pair by pair in
   tiles of bounded size: the minima drop pairs clearly below the threshold,
   full shingle sets confirm the rest. So a link that runs through two
   documents unlike the bucket's smallest is still found.

With 36 bands of 6 minima a pair at similarity 0.8 is missed with probability
2e-5, and a more similar one less often still.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.stages import groups, in_groups, roots_of, stored, tiled
from kestrel.llm.words import blocks, mix, shingle_sets, split_words

BANDS, ROWS = 36, 6
#: A shingle set that at least this share of all documents have is common: there can be 1,000 at most.
COMMON_SET = 1e-3
_random = np.random.default_rng(4_711)
_FACTOR = _random.integers(0, 1 << 32, (BANDS * ROWS, 1), dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_SHIFT = _random.integers(0, 1 << 32, (BANDS * ROWS, 1), dtype=np.uint64).astype(np.uint32)
_ROW_WEIGHT = _random.integers(1, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)
_EMPTY = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)


def minima(shingles: np.ndarray) -> np.ndarray:
    """Minimum of every universal hash function ``(a * x + b) mod 2^32`` over a shingle set."""
    lowest, x = _EMPTY, (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(x), 512):
        lowest = np.minimum(lowest, (_FACTOR * x[None, at:at + 512] + _SHIFT).min(axis=1))
    return lowest


def _sketches(width: int):
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("set_low", pa.int64()),
                        ("set_high", pa.int64()), ("bands", pa.list_(pa.int64())), ("sketch", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                sizes, low, high, mins = [], [], [], []
                for s in shingle_sets(split_words(part.column("text")), width):
                    sizes.append(len(s))
                    low.append(np.bitwise_xor.reduce(mix(s)) if len(s) else 0)
                    high.append(s.sum(dtype=np.uint64))
                    mins.append(minima(s))
                mins = np.array(mins)
                keys = mix((mins.reshape(-1, BANDS, ROWS) * _ROW_WEIGHT).sum(axis=2, dtype=np.uint64)
                           + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                ends = np.arange(0, (len(mins) + 1) * BANDS, BANDS, dtype=np.int32)
                yield pa.record_batch([
                    part.column("id"), pa.array(sizes, pa.int64()),
                    pa.array(np.array(low, np.uint64).view(np.int64)), pa.array(np.array(high, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(ends, keys.ravel()),
                    pa.array([m.tobytes() for m in mins.astype(np.uint8)], pa.binary())], schema=schema)
    return run


def _shingle_table(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                sets = [s.tobytes() for s in shingle_sets(split_words(part.column("text")), width)]
                yield pa.record_batch([part.column("id"), pa.array(sets, pa.binary())], names=["id", "shingles"])
    return run


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _confirmed(percent: int):
    """Pairs whose full shingle sets (``a_set``, ``b_set``) are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_alike(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64), percent)
                    for a, b in zip(batch.column("a_set"), batch.column("b_set"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _likely(percent: int):
    """Per tile, the classes that have a likely partner outside their component, and which.

    A pair is taken only in the first band whose bucket it shares, so no other tile tests it again.
    """
    share = percent / 100
    least = share + (1 - share) / 256 - 6 * (share * (1 - share) / (BANDS * ROWS)) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in groups(batches, ["bucket", "tile_a", "tile_b"]):
            ids, side, component, band, size = (tile.column(c).to_numpy() for c in
                                                ("id", "side", "component", "band", "n_shingles"))
            sketch = np.frombuffer(b"".join(tile.column("sketch").to_pylist()), np.uint8).reshape(len(ids), -1)
            buckets = tile.column("bands").combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
            a, b = tile.column("tile_a")[0].as_py(), tile.column("tile_b")[0].as_py()
            rows, columns = np.flatnonzero(side == a), np.flatnonzero(side == b)
            partners: dict[int, list[int]] = {}
            for i in rows:
                others = columns[(component[columns] != component[i])
                                 & (100 * np.minimum(size[columns], size[i]) >= percent * np.maximum(size[columns], size[i]))]
                if a == b:
                    others = others[others > i]
                if not len(others):
                    continue
                others = others[(sketch[others] == sketch[i]).mean(axis=1) >= least]
                found = others[(buckets[others] == buckets[i]).argmax(axis=1) == band[i]]
                if len(found):
                    partners[i] = ids[found].tolist()
                    for j in found:
                        partners.setdefault(j, [])
            if partners:
                at = np.fromiter(partners, int)
                yield pa.record_batch([tile.column(c).combine_chunks().take(pa.array(at)) for c in ("bucket", "tile_a", "tile_b", "id")]
                                      + [pa.array(list(partners.values()), pa.list_(pa.int64()))],
                                      names=["bucket", "tile_a", "tile_b", "id", "partners"])
    return run


def _links_in_tiles(percent: int):
    """Confirm likely partners on full shingle sets; a link to the smallest connected id for each class."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in groups(batches, ["bucket", "tile_a", "tile_b"]):
            ids = tile.column("id").to_numpy()
            at = {x: i for i, x in enumerate(ids.tolist())}
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in tile.column("shingles")]
            pairs = [(i, at[p]) for i, own in enumerate(tile.column("partners").to_pylist()) for p in own]
            good = np.array([(i, j) for i, j in pairs if _alike(sets[i], sets[j], percent)], int).reshape(-1, 2)
            root = roots_of(len(ids), good[:, 0], good[:, 1])
            linked = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.record_batch([pa.array(ids[linked]), pa.array(ids[root[linked]])], names=["a", "b"])
    return run


def _exact_copies(sketches: DataFrame) -> DataFrame:
    """(id, n_shingles, class) of all rows; class is the smallest id with the same shingle set.

    Sets that many rows share are too few to need a shuffle: they go to every task, and only the
    other rows meet their class by key.
    """
    same = ["set_low", "set_high", "n_shingles"]
    rows = sketches.select("id", *same)
    sets = rows.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("class"), F.count("*").alias("copies"))
    common = stored(sets.where(F.col("copies") >= max(COMMON_SET * rows.count(), 2)).drop("copies"), "common-sets")
    marked = rows.join(F.broadcast(common), same, "left")
    rare = marked.where("class is null").drop("class")
    first = rare.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("class"))
    return (marked.where("class is not null").select("id", "n_shingles", "class")
            .unionAll(rare.join(first, same, "left").select("id", "n_shingles", F.coalesce("class", "id").alias("class"))))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents.

    Two documents are linked when their sets of distinct ``width``-word shingles
    overlap by at least ``percent`` of their union. Returns a row per input row:
    ``id_col``, n_shingles, component_id (smallest id reachable over links,
    itself included) and kept (true for that smallest id).

    Null, empty and blank texts have no shingles and link with nothing. A text
    shorter than ``width`` words is one shingle. Repeated ids count as one
    document with several texts. An empty table gives an empty result; other
    columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = stored(docs.mapInArrow(_sketches(width), "id long, n_shingles long, set_low long, set_high long, "
                                      "bands array<long>, sketch binary"), "sketches")
    copies = stored(_exact_copies(sketches), "copies")
    firsts = copies.where("id = class and n_shingles > 0").select("id").distinct()

    bands = (sketches.join(firsts, "id", "left_semi")
             .select("id", "n_shingles", F.posexplode("bands").alias("band", "bucket")))
    shared = (bands.groupBy("bucket").agg(F.min(F.struct("id", "n_shingles")).alias("hub"), F.count("*").alias("members"))
              .where("members > 1"))
    members = stored(bands.join(shared, "bucket"), "buckets")
    sets = stored(docs.join(members.select("id").distinct(), "id", "left_semi")
                  .mapInArrow(_shingle_table(width), "id long, shingles binary"), "shingles")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return (pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
                .select("a", "b", "a_set", "b_set").mapInArrow(_confirmed(percent), "a long, b long"))

    small, large = F.least("n_shingles", "hub.n_shingles"), F.greatest("n_shingles", "hub.n_shingles")
    to_hub = (members.where((F.col("id") != F.col("hub.id")) & (100 * small >= percent * large))
              .select(F.col("id").alias("a"), F.col("hub.id").alias("b")).distinct())
    links = stored(confirmed(to_hub), "links")

    known = connected_components(links)
    members = members.join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_buckets = (members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                    .where("low < high").select("bucket"))
    members = (members.join(open_buckets, "bucket", "left_semi").drop("hub")
               .join(sketches.select("id", "sketch", "bands"), "id"))
    tile = ["bucket", "tile_a", "tile_b"]
    likely = in_groups(tiled(members, "members", "id"), tile).mapInArrow(
        _likely(percent), "bucket long, tile_a int, tile_b int, id long, partners array<long>")
    more = in_groups(stored(likely, "candidates").join(sets, "id"), tile).mapInArrow(
        _links_in_tiles(percent), "a long, b long")
    components = connected_components(known.unionAll(more))
    return (copies.join(components.withColumnRenamed("id", "class"), "class", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "class").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
