"""Packing of tokenised documents into sequences of a fixed capacity.

Which pieces share a sequence depends on lengths alone, and there are at most
``capacity`` different ones. The plan is therefore made from the count of each
length: combinations of two, three and four lengths that fill a sequence
exactly are taken first, as often as their counts allow, and what is left is
packed best-fit, longest first. Pieces then find their places by their number
among the pieces of their length, without moving any text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.stages import stored
from kestrel.llm.tokens import CACHE_ENTRIES, encoder_for
from kestrel.llm.words import blocks


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 1024, end_id: int = 2,
                 keep_ids: bool = True, id_col: str = "doc_id", text_col: str = "text",
                 most_words: int = CACHE_ENTRIES) -> DataFrame:
    """Encode every whole text, add ``end_id``, and cut documents longer than ``capacity``.

    A row per piece: doc_id, piece (from 0), start (the document's ids before it), length and
    ids_crc32, and ids if ``keep_ids``. Only the first piece of a cut document may be shorter than
    ``capacity``. part and nth number the pieces of each length within a task. A null or empty
    text is one piece of one id. A worker remembers the ids of up to ``most_words`` words, also
    after its task; fewer take less memory and more time.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = encoder_for(tokenizer.value, most_words), TaskContext.get().partitionId(), defaultdict(int)
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "nth"]
        for batch in batches:
            for block in blocks(batch, "text"):
                rows, kept = [], []
                for doc, text in zip(block.column("doc_id").to_pylist(), block.column("text").to_pylist()):
                    ids = encoder.encode(text) + end
                    n = len(ids) // 4
                    cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        own = ids[4 * a:4 * b]
                        rows.append((doc, k, a, b - a, crc32(own), seen[b - a]))
                        seen[b - a] += 1
                        if keep_ids:
                            kept.append(own)
                columns = dict(zip(names, map(pa.array, zip(*rows))))
                if keep_ids:
                    ends = np.cumsum([0, *(len(x) // 4 for x in kept)], dtype=np.int32)
                    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(kept))])
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(ends), values)
                yield pa.record_batch([*columns.values(), pa.array([part] * len(rows))], names=[*columns, "part"])

    fields = "doc_id long, piece long, start long, length long, ids_crc32 long, nth long, " + "ids array<int>, " * keep_ids
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, fields + "part long")
            .withColumns({c: F.col(c).cast("int") for c in ("piece", "part")}))


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences follow each; together they use up ``counts``.

    Exact combinations of many short pieces can use up what long ones need, so the plan is made
    with combinations of up to four, three and two pieces, and the one with fewest sequences wins.
    """
    plans = [_plan(counts, capacity, most) for most in (4, 3, 2)]
    return min(plans, key=lambda plan: sum(copies for _, copies in plan))


def _plan(counts: dict[int, int], capacity: int, most: int) -> list[tuple[tuple[int, ...], int]]:
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan: list[tuple[tuple[int, ...], int]] = []

    def take(*lengths: int) -> None:
        need = {x: lengths.count(x) for x in lengths}
        copies = min(int(left[x]) // k for x, k in need.items())
        if copies > 0:
            plan.append((lengths, copies))
            for x, k in need.items():
                left[x] -= k * copies

    def pairs(total: int, *with_: int) -> None:
        """Use every two lengths that add up to ``total`` together with ``with_``."""
        if total > 1:
            low = np.arange(1, total // 2 + 1)
            for x in low[(left[low] > 0) & (left[total - low] > 0)][::-1]:
                take(*with_, int(total - x), int(x))

    take(capacity)
    for a in range(capacity - 1, 0, -1):  # the longest first, as they have the fewest complements
        if left[a]:  # the complement of a length is another one ...
            take(a, capacity - a)
        if left[a] and most > 2:  # ... or a sum of two ...
            pairs(capacity - a, a)
        for b in range(min(a, capacity - a - 2) if most > 3 else 0, 0, -1):  # ... or of three
            if not left[a]:
                break
            if left[b]:
                pairs(capacity - a - b, a, b)

    open_: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)  # patterns by free room
    for length in range(capacity, 0, -1):
        count = int(left[length])
        for room in range(length, capacity):
            while count and open_[room]:
                pattern, copies = open_[room].pop()
                used = min(copies, count)
                if used < copies:
                    open_[room].append((pattern, copies - used))
                open_[room - length].append(((*pattern, length), used))
                count -= used
        each = capacity // length
        if count >= each:
            open_[capacity - each * length].append(((length,) * each, count // each))
        if count % each:
            open_[capacity - count % each * length].append(((length,) * (count % each), 1))
    return plan + [p for patterns in open_.values() for p in patterns]


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """Each place of each pattern: the numbers of a length that go there, sorted by length and number."""
    used: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for pattern, copies in plan:
        offset = 0
        for length in pattern:
            rows.append((length, used[length], sequence, offset))
            used[length] += copies
            offset += length
        sequence += copies
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return dict(zip(("length", "from", "sequence", "offset"), table.T))


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add sequence_id and offset (gapless from 0 in each sequence) to the rows of ``token_pieces``.

    Only the count of each length reaches the driver. An empty table stays empty.
    """
    pieces = stored(pieces, "pieces")
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = pieces.sparkSession.sparkContext.broadcast(_slots(packing_plan(counts, capacity)))
    numbered = (pieces.join(per_part.select("length", "part", before.alias("before")), ["length", "part"])
                .withColumn("nth", F.col("nth") + F.col("before")).drop("before", "part"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = slots.value
        span = np.int64(1) << 40
        keys = s["length"] * span + s["from"]
        for batch in batches:
            nth = batch.column("nth").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() * span + nth, side="right") - 1
            names = [n for n in batch.schema.names if n != "nth"]
            yield pa.record_batch([*(batch.column(n) for n in names), pa.array(s["sequence"][at] + nth - s["from"][at]),
                                   pa.array(s["offset"][at])], names=[*names, "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema.fields if f.name != "nth")
    return numbered.mapInArrow(run, f"{fields}, sequence_id long, offset long")
