"""Benchmark passages in documents, also reworded ones, by latent semantic retrieval.

Benchmark passages become TF-IDF vectors, with document frequencies counted over
the whole corpus, and a distributed randomised SVD gives their latent space.
Overlapping windows of every document are projected into it and compared with
the passages by cosine. What comes close is checked word by word: the longest
common subsequence has to cover most of the passage, and the passage's rarest
words, which carry its answer, have to occur too.

A large benchmark is searched in blocks of bounded size, each with an index of
its own, so the memory that a search takes does not grow with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.stages import stored
from kestrel.llm.words import blocks, split_words

#: Dimensions of the latent space, and extra ones for the randomised range finder.
DIMENSIONS, EXTRA = 128, 16
#: Least cosine in the latent space, share of the passage in common order, and share of its rarest words.
LEAST_COSINE, LEAST_ORDER, LEAST_ANSWER = 0.6, 0.6, 0.6
_WINDOWS_AT_ONCE = 1_000
#: Characters of benchmark passages that are indexed at a time, on average.
BLOCK_LENGTH = 4_000_000


@dataclass
class LatentIndex:
    """``latent`` maps each word of ``vocabulary`` to the latent space; ``vectors`` are the passages there."""

    vocabulary: np.ndarray
    latent: np.ndarray
    ids: list[int]
    passages: list[np.ndarray]
    answers: list[np.ndarray]
    vectors: np.ndarray
    windows: np.ndarray


def _places(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Each word's row in the vocabulary; its length for other words."""
    at = np.searchsorted(vocabulary, hashes)
    return np.where(vocabulary[np.minimum(at, len(vocabulary) - 1)] == hashes, at, len(vocabulary))


def document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents (of how many) each word of the vocabulary occurs."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows, size = np.zeros(len(known.value) + 1, np.int64), 0, len(known.value) + 1
        for batch in batches:
            for part in blocks(batch, "text"):
                words = split_words(part.column("text"))
                doc = np.repeat(np.arange(part.num_rows), np.diff(words.first))
                total += np.bincount(np.unique(doc * size + _places(known.value, words.hashes)) % size, minlength=size)
                rows += part.num_rows
        at = np.flatnonzero(total[:-1])
        yield pa.record_batch([pa.array(np.append(at, -1)), pa.array(np.append(total[at], rows))], names=["word", "n"])

    counts = docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(len(vocabulary) + 1, np.int64)  # the last entry, at -1, is the number of documents
    found[counts["word"]] = counts["n"]
    return found[:-1], int(found[-1])


def latent_basis(passages: DataFrame, vocabulary: np.ndarray, idf: np.ndarray, rounds: int = 2) -> np.ndarray:
    """Leading right singular vectors of the passages' TF-IDF matrix, a row per word.

    Each round sends a matrix with a column per dimension to the tasks, which return the sum of
    ``A' A Q`` over their rows; so the matrix ``A`` itself is never brought together.
    """
    width = min(DIMENSIONS + EXTRA, len(vocabulary))
    basis = np.linalg.qr(np.random.default_rng(17).standard_normal((len(vocabulary), width)))[0]
    for step in range(rounds + 1):
        sent = passages.sparkSession.sparkContext.broadcast((vocabulary, idf, basis))
        last = step == rounds

        def run(batches: Iterator[pa.RecordBatch], sent=sent, last=last) -> Iterator[pa.RecordBatch]:
            known, weight, q = sent.value
            total = np.zeros((width, width) if last else q.shape)
            for batch in batches:
                words = split_words(batch.column("text"))
                at = _places(known, words.hashes)
                for a, b in zip(words.first[:-1], words.first[1:]):
                    if b > a:
                        word, n = np.unique(at[a:b], return_counts=True)
                        row = n * weight[word]
                        row = row / np.sqrt(row @ row)
                        y = row @ q[word]
                        if last:
                            total += np.outer(y, y)
                        else:
                            total[word] += np.outer(row, y)
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], names=["part"])

        parts = passages.select("text").mapInArrow(run, "part binary").toLocalIterator()
        total = sum(np.frombuffer(p[0], np.float64) for p in parts)
        if last:
            order = np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]
            return basis @ order[:, :DIMENSIONS]
        basis = np.linalg.qr(total.reshape(basis.shape))[0]
    return basis


def build_index(docs: DataFrame, passages: DataFrame) -> LatentIndex | None:
    """The latent index of a block of ``passages`` (id, text); None if they hold no word."""
    rows = passages.where("text is not null").orderBy("id").toArrow()
    words = split_words(rows["text"].combine_chunks() if rows.num_rows else pa.array([], pa.string()))
    vocabulary = np.unique(words.hashes)
    if not len(vocabulary):
        return None
    found, total = document_frequencies(docs, vocabulary)
    idf = np.log((total + 1) / (found + 1)) + 0.05
    latent = latent_basis(passages.where("text is not null"), vocabulary, idf) * idf[:, None]
    at = _places(vocabulary, words.hashes)
    keep = np.flatnonzero(np.diff(words.first))
    texts = [at[words.first[i]:words.first[i + 1]] for i in keep]
    vectors = np.array([latent[t].sum(axis=0) for t in texts])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-12
    answers = [np.unique(t)[np.argsort(-idf[np.unique(t)], kind="stable")][:max(len(t) // 3, 1)] for t in texts]
    sizes = 2 ** np.clip(np.round(np.log2([len(t) for t in texts])), 2, 12).astype(int)
    return LatentIndex(vocabulary, np.vstack([latent, np.zeros(latent.shape[1])]).astype(np.float32), rows["id"].take(pa.array(keep)).to_pylist(),
                       texts, answers, vectors.astype(np.float32), sizes)


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with a bit for each word of ``a``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for word in b.tolist():
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _close(index: LatentIndex, at: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
    """(text, passage, first word of the window, cosine) of windows near a passage.

    Windows with too few of the passages' rarest words around them are left out before the
    projection: no passage there could have its answer.
    """
    rare = np.zeros(len(index.vocabulary) + 1, np.int64)
    rare[np.concatenate(index.answers)] = 1
    telling = np.concatenate([[0], np.cumsum(rare[at])])
    for size in np.unique(index.windows):
        items = np.flatnonzero(index.windows == size)
        stride = max(int(size) // 4, 1)
        length = np.diff(first)
        count = np.where(length > 0, np.maximum(-(-(length - size) // stride), 0) + 1, 0)
        doc = np.repeat(np.arange(len(count)), count)
        start = first[doc] + (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * stride
        end = np.minimum(start + size, first[doc + 1])
        least = max(LEAST_ANSWER * min(len(index.answers[i]) for i in items), 1)
        near = (telling[np.minimum(end + 2 * size, first[doc + 1])]
                - telling[np.maximum(start - 2 * size, first[doc])]) >= least
        doc, start, end = doc[near], start[near], end[near]
        for cut in range(0, len(start), _WINDOWS_AT_ONCE):
            own = slice(cut, cut + _WINDOWS_AT_ONCE)
            places = start[own, None] + np.arange(size)
            word = np.where(places < end[own, None], at[np.minimum(places, len(at) - 1)], len(index.vocabulary))
            x = index.latent[word].sum(axis=1)
            x /= np.sqrt(np.einsum("nd,nd->n", x, x))[:, None] + 1e-6
            cosine = x @ index.vectors[items].T
            for w, k in zip(*np.nonzero(cosine >= LEAST_COSINE)):
                yield int(doc[cut + w]), int(items[k]), int(start[cut + w]), float(cosine[w, k])


def passage_blocks(passages: DataFrame, length: int) -> list[DataFrame]:
    """``passages`` (id, text) dealt at random into parts of about ``length`` characters each."""
    total = passages.agg(F.sum(F.length("text"))).first()[0] or 0
    count = max(-(-total // length), 1)
    if count == 1:
        return [passages]
    row = F.monotonically_increasing_id()  # repeated passages are dealt out too
    dealt = stored(passages.withColumn("block", F.pmod(F.xxhash64(row), F.lit(count))), "passages")
    return [dealt.where(F.col("block") == k).drop("block") for k in range(count)]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", passage_col: str = "text", block_length: int = BLOCK_LENGTH) -> DataFrame:
    """Which documents hold which benchmark passages: a row per document and passage found.

    ``id_col``, ``item_col``, first_word (where its best window starts, from 0), cosine, in_order
    and answer (shares of the passage's words found in order, and of its rarest words found at all).
    Every whole text is searched. Null and blank texts hold nothing, null and blank passages are
    found nowhere; without passages or documents the result is empty. Repeated rows and ids are each
    searched; other columns are ignored. Passages of more than ``block_length`` characters in all
    are searched in several passes over the documents.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    passages = benchmark.select(F.col(item_col).alias("id"), F.col(passage_col).cast("string").alias("text"))
    found = [_search(docs, block) for block in passage_blocks(passages, block_length)]
    return reduce(DataFrame.unionAll, found).withColumnsRenamed({"id": id_col, "item": item_col})


def _search(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """(id, item, first_word, cosine, in_order, answer) of one block of passages found in documents."""
    kind, item_kind = docs.schema["id"].dataType.simpleString(), passages.schema["id"].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(build_index(docs, passages))
    names = ["row", "item", "first_word", "cosine", "in_order", "answer"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            for part in blocks(batch, "text") if known else ():
                words = split_words(part.column("text"))
                at, best = _places(known.vocabulary, words.hashes), {}
                for doc, item, start, cosine in _close(known, at, words.first):
                    passage, answer = known.passages[item], known.answers[item]
                    room = len(passage)
                    low = max(start - room, words.first[doc])
                    region = at[low:min(start + known.windows[item] + room, words.first[doc + 1])]
                    told = float(np.isin(answer, region).mean())
                    if told < LEAST_ANSWER:
                        continue
                    order = common_subsequence(passage, region) / room
                    if order >= LEAST_ORDER:
                        best[doc, item] = max(best.get((doc, item), (-1.0,)), (order, cosine, told, int(start - words.first[doc])))
                if best:
                    rows = [(d, known.ids[i], w, c, o, t) for (d, i), (o, c, t, w) in best.items()]
                    columns = dict(zip(names, map(pa.array, zip(*rows))))
                    yield pa.record_batch([part.column("id").take(columns.pop("row")), *columns.values()], names=["id", *names[1:]])

    return docs.mapInArrow(run, f"id {kind}, item {item_kind}, first_word long, cosine double, in_order double, answer double")
