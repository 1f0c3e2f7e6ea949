"""Token ids of a corpus in ORC files that can be read in parallel and pruned by document id.

ORC stores the ids with integer run-length encoding, in stripes that tasks read
independently. Rows are in ascending document order over all files, so the
minima and maxima in the row indexes rule out most row groups for one document,
and Bloom filters on the document id rule out most of the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.tokens import encoder_for
from kestrel.llm.words import blocks

#: Rows between two entries of the row index.
INDEX_STRIDE = 1_000


def write_token_store(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, add ``end_id``, and write the ids to the new folder ``path``.

    A row holds doc_id, part and start (which file, and the ids before the document there),
    n_tokens and ids. A null or empty text has the end id only. Repeated document ids keep a row
    each, next to one another; an empty table gives a readable empty store. Other columns are
    ignored.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = encoder_for(tokenizer.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in blocks(batch, "text"):
                ids = [encoder.encode(t) + end for t in rows.column("text").to_pylist()]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
                values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                yield pa.record_batch([
                    rows.column("doc_id"), pa.array(np.full(len(ids), part, np.int32)), pa.array(before + ends[:-1]),
                    pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)],
                    names=["doc_id", "part", "start", "n_tokens", "ids"])
                before += int(ends[-1])

    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    (ordered.mapInArrow(run, "doc_id long, part int, start long, n_tokens long, ids array<int>")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", INDEX_STRIDE)
     .option("orc.compress", "ZSTD").orc(path))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a token store: doc_id, start (ids of all documents before it), n_tokens and ids.

    A filter on doc_id reaches the files' indexes and Bloom filters.
    """
    rows = spark.read.schema("doc_id long, part int, start long, n_tokens long, ids array<int>").orc(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))  # a row per file
    bases = parts.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("base"))
    return (rows.join(F.broadcast(bases), "part")
            .select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids"))


def checksums(rows: DataFrame, ids_col: str = "ids") -> DataFrame:
    """Replace an array of token ids by ids_crc32: the CRC-32 of its little-endian 32-bit integers."""
    kept = [f for f in rows.schema.fields if f.name != ids_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(ids_col)
            values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            sums = [crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.record_batch([*(batch.column(f.name) for f in kept), pa.array(sums, pa.int64())],
                                  names=[*(f.name for f in kept), "ids_crc32"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return rows.mapInArrow(run, f"{fields}, ids_crc32 long")
