"""Toxicity scores from subword-bag embeddings and a linear softmax, trained jointly.

A word is the bag of its hashed character n-grams; its
embedding is their average. Misspelt and unseen words thus share most of their
vectors with the words they resemble. A linear softmax on top tells toxic from
clean. A document is as toxic as its most toxic word: labels are known for
documents only, so training spreads each document's gradient over its words by
their present scores, evenly at first and sharply later on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.grams import sample_by_class, sums
from kestrel.llm.words import Words, blocks, split_words

SIZES, BITS, DIM = (3, 4, 5), 17, 8
#: Upper bound (in expectation) of the labelled documents per class used for training.
SAMPLE_PER_CLASS = 2_000
_TABLE = np.random.default_rng(311).integers(0, 1 << 32, (8, 256), dtype=np.uint64).astype(np.uint32)
#: ASCII bytes that are not letters count as one mark, so glued punctuation changes few n-grams.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[[b for b in range(128) if not chr(b).isalpha()]] = ord("_")


@dataclass
class ToxicityModel:
    """``embedding`` has a row for each n-gram bucket; ``softmax`` two columns, clean and toxic."""

    embedding: np.ndarray
    softmax: np.ndarray
    bias: float

    def gram_scores(self) -> np.ndarray:
        """What each n-gram adds to the toxic side: the average over a word is linear in them."""
        return self.embedding @ (self.softmax[:, 1] - self.softmax[:, 0])


def _bare(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words without marks at their ends: bytes, starts and ends (a mark stands at either side)."""
    data = np.concatenate([[95], _SHAPE[words.data], [95]]).astype(np.uint8)
    start, end = words.start + 1, words.end + 1
    for _ in range(3):
        start = start + ((data[np.minimum(start, len(data) - 1)] == 95) & (start < end))
        end = end - ((data[end - 1] == 95) & (start < end))
    return data, start, end


def _grams(data: np.ndarray, size: int) -> np.ndarray:
    n = max(len(data) - size + 1, 0)
    total = np.full(n, size * 40_503, np.uint32)
    for k in range(size):
        total += _TABLE[k][data[k:n + k]]
    return ((total * np.uint32(2_654_435_769)) >> np.uint32(32 - BITS)).astype(np.int64)


def word_scores(model_scores: np.ndarray, bias: float, words: Words) -> np.ndarray:
    """The toxic-side score of every word."""
    data, start, end = _bare(words)
    total, count = np.zeros(len(start)), np.zeros(len(start))
    for size in SIZES:
        last = np.maximum(end - size + 1, start)
        total += sums(model_scores[_grams(data, size)], start, last)
        count += last - start
    return np.where(count > 0, total / np.maximum(count, 1), 0.0) + bias


def document_scores(model_scores: np.ndarray, bias: float, words: Words) -> np.ndarray:
    """Probability that each text is toxic."""
    n = len(words.first) - 1
    best = np.full(n, bias)
    if len(words.start):
        filled = words.first[1:] > words.first[:-1]
        best[filled] = np.maximum.reduceat(word_scores(model_scores, bias, words), words.first[:-1][filled])
    return 1 / (1 + np.exp(-np.clip(best, -30, 30)))


def _bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int, np.ndarray, np.ndarray]:
    """Words of each text without repeats (text and word numbers, count), and each word's n-grams.

    Texts are taken in blocks, so that memory holds the distinct words rather than all text.
    """
    known: dict[int, int] = {}
    doc, word, gram, owner, before = [], [], [], [], 0
    for part in blocks(pa.record_batch([texts], names=["text"]), "text"):
        words = split_words(part.column("text"))
        hashes, at, number = np.unique(words.hashes, return_index=True, return_inverse=True)
        fresh = np.array([h not in known for h in hashes.tolist()], bool)
        for h in hashes[fresh].tolist():
            known[h] = len(known)
        ids = np.array([known[h] for h in hashes.tolist()], np.int32)
        pair = np.unique(np.repeat(np.arange(part.num_rows), np.diff(words.first)) * max(len(at), 1) + number)
        doc.append((before + pair // max(len(at), 1)).astype(np.int32))
        word.append(ids[pair % max(len(at), 1)])
        before += part.num_rows
        data, start, end = _bare(words)
        start, end = start[at[fresh]], end[at[fresh]]
        for size in SIZES:
            count = np.maximum(end - size + 1, start) - start
            base = np.repeat(start - (np.cumsum(count) - count), count)
            gram.append(_grams(data, size)[base + np.arange(count.sum())].astype(np.int32))
            owner.append(np.repeat(ids[fresh], count))
    return np.concatenate(doc), np.concatenate(word), len(known), np.concatenate(gram), np.concatenate(owner)


def train(texts: pa.Array, toxic: np.ndarray, steps: int = 240, rate: float = 0.5) -> ToxicityModel:
    """Fit embeddings and softmax together by full-gradient steps with per-parameter rates."""
    doc, word, size, gram, owner = _bags(texts)
    share = 1 / np.maximum(np.bincount(owner, minlength=size), 1)
    random = np.random.default_rng(5)
    embedding = random.normal(0, 0.1, (1 << BITS, DIM))
    softmax, bias = random.normal(0, 0.5, (DIM, 2)), 0.0
    seen_e, seen_w, seen_b = np.full(1 << BITS, 1e-8), 1e-8, 1e-8
    balance = np.where(toxic > 0, 0.5 / max(toxic.sum(), 1), 0.5 / max((1 - toxic).sum(), 1))
    n = len(toxic)
    for t in range(steps):
        side = softmax[:, 1] - softmax[:, 0]
        score = np.bincount(owner, (embedding @ side)[gram], size) * share
        sharp = 8.0 * t / steps
        own = score[word]
        top = np.full(n, -np.inf)
        np.maximum.at(top, doc, own)
        part = np.exp(sharp * (own - top[doc]))
        part /= np.bincount(doc, part, n)[doc]
        pooled = np.bincount(doc, part * own, n) + bias
        error = (1 / (1 + np.exp(-np.clip(pooled, -30, 30))) - toxic) * balance
        per_gram = np.bincount(gram, (np.bincount(word, part * error[doc], size) * share)[owner], 1 << BITS)
        grad_side, grad_bias = per_gram @ embedding, error.sum()
        scale = per_gram ** 2 * (side @ side)
        seen_e = seen_e + scale
        embedding -= rate * (per_gram / np.sqrt(seen_e))[:, None] * side
        seen_w, seen_b = seen_w + grad_side @ grad_side, seen_b + grad_bias ** 2
        move = 0.1 * rate * grad_side / np.sqrt(seen_w)
        softmax[:, 1] -= move / 2
        softmax[:, 0] += move / 2
        bias -= 0.1 * rate * grad_bias / np.sqrt(seen_b)
    return ToxicityModel(embedding, softmax, float(bias))


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
                 per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn from rows with a text and a label 0 or 1; at most about ``per_class`` of each label.

    Equal texts of a label count once. A model learnt from no rows finds nothing toxic.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    rows = rows.where("text is not null and label in (0, 1)")
    sample = sample_by_class(rows, F.col("text"), "label", per_class).orderBy("label", F.xxhash64("text"), "text").toArrow()
    if not sample.num_rows:
        return ToxicityModel(np.zeros((1 << BITS, 1)), np.zeros((1, 2)), -30.0)
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy().astype(float))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add toxicity (0 to 1) to every row, from its whole text alone.

    Null and blank texts get the model's bias, the score of text without evidence. An existing
    column of that name is replaced; all others are kept.
    """
    docs = docs.drop("toxicity")
    known = docs.sparkSession.sparkContext.broadcast((model.gram_scores(), model.bias))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, text_col):
                scores = document_scores(*known.value, split_words(part.column(text_col)))
                yield pa.record_batch([*part.columns, pa.array(scores)], names=[*part.schema.names, "toxicity"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(run, f"{fields}, toxicity double")
