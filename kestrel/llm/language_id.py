"""Language identification in two steps: the language family, then the language within it.

Both steps use one-versus-one linear support vector machines on the relative
frequencies of hashed character n-grams. A classifier between two related
languages is thus trained on nothing but those two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.grams import gram_hashes, padded_bytes, sample_by_class, sums
from kestrel.llm.words import blocks

#: Families of languages by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is", "lb", "yi"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl", "oc"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"],
    "indo-aryan": ["hi", "ur", "bn", "pa", "gu", "mr", "ne"],
    "turkic": ["tr", "az", "kk", "uz", "ky", "tk"],
    "uralic": ["fi", "et", "hu"],
}
UNKNOWN = "und"
SIZES, BITS = (1, 2, 3), 11
#: Upper bound (in expectation) of the labelled texts per language used for training.
SAMPLE_PER_LANGUAGE = 300

_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    """``weights`` has a column for each pair in ``pairs``: positive for its first name."""

    families: dict[str, str]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    bias: np.ndarray


def frequencies(texts: pa.Array) -> np.ndarray:
    """Relative n-gram frequencies, a row for each text."""
    data, offsets = padded_bytes(texts, _LETTERS)
    out = np.zeros((len(texts), len(SIZES) << BITS), np.float32)
    for k, size in enumerate(SIZES):
        hashes = gram_hashes(data, size, BITS)
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            own = hashes[a:max(a, b - size + 1)]
            out[i, k << BITS:(k + 1) << BITS] = np.bincount(own, minlength=1 << BITS) / max(len(own), 1)
    return out


def _support_vector_machine(x: np.ndarray, y: np.ndarray, steps: int = 200, regular: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the regularised, class-balanced hinge loss of labels -1 and 1."""
    x = np.concatenate([x, np.ones((len(x), 1), np.float32)], axis=1)
    balance = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    step = (y * balance).astype(np.float32)  # single precision, as x: no copy of x at each step
    w = mean = np.zeros(x.shape[1], np.float32)
    for t in range(1, steps + 1):
        active = y * (x @ w) < 1
        w = w - np.float32(1 / (regular * (t + 100))) * (np.float32(regular) * w - (step * active) @ x)
        mean = mean + (w - mean) * np.float32(2 / (t + 1))
    return mean[:-1], float(mean[-1])


def train(features: np.ndarray, langs: list[str]) -> LanguageModel:
    family = {lang: name for name, members in FAMILIES.items() for lang in members}
    families = {lang: family.get(lang, lang) for lang in sorted(set(langs))}
    spread = features.std(axis=0) + 1e-4
    x = (features / spread / np.sqrt(features.shape[1])).astype(np.float32)
    lang_of, family_of = np.array(langs), np.array([families[lang] for lang in langs])
    tasks = [(a, b, family_of) for a, b in combinations(sorted(set(families.values())), 2)]
    for name in sorted(set(families.values())):
        tasks += [(a, b, lang_of) for a, b in combinations([g for g in families if families[g] == name], 2)]
    weights, bias = np.zeros((features.shape[1], len(tasks))), np.zeros(len(tasks))
    for k, (a, b, names) in enumerate(tasks):
        rows = (names == a) | (names == b)
        w, bias[k] = _support_vector_machine(x[rows], np.where(names[rows] == a, 1.0, -1.0))
        weights[:, k] = w / spread / np.sqrt(features.shape[1])
    kinds = [("family " if names is family_of else "") for _, _, names in tasks]
    return LanguageModel(families, [(k + a, k + b) for k, (a, b, _) in zip(kinds, tasks)], weights.astype(np.float32), bias)


def margins(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Every classifier's margin for every text, without building the texts' feature rows."""
    data, offsets = padded_bytes(texts, _LETTERS)
    total = np.tile(model.bias, (len(texts), 1))
    for k, size in enumerate(SIZES):
        own = model.weights[k << BITS:(k + 1) << BITS]
        hashes, ends = gram_hashes(data, size, BITS), offsets[1:] - size + 1
        count = np.maximum(ends - offsets[:-1], 1)
        for c in range(len(model.pairs)):
            total[:, c] += sums(own[:, c].copy()[hashes], offsets[:-1], ends) / count
    return total


def _winner(model: LanguageModel, names: list[str], margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the name with most one-versus-one wins, and the confidence of its closest win."""
    votes, closest = np.zeros((len(margin), len(names))), np.full((len(margin), len(names)), np.inf)
    for (a, b), m in zip(model.pairs, margin.T):
        if a in names and b in names:
            for name, value in ((a, m), (b, -m)):
                k = names.index(name)
                votes[:, k] += (value > 0) + np.tanh(value) / (4 * len(names))
                closest[:, k] = np.minimum(closest[:, k], value)
    best = votes.argmax(axis=1)
    return best, 1 / (1 + np.exp(-2 * np.clip(closest[np.arange(len(margin)), best], -30, 30)))


def predict(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Predicted language and a confidence from 0 to 1 for every text."""
    if not model.families:
        return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    margin = margins(model, texts)
    names = sorted(set(model.families.values()))
    family, sure = _winner(model, ["family " + n for n in names], margin)
    lang, score = np.empty(len(texts), object), np.zeros(len(texts))
    for k, name in enumerate(names):
        rows = np.flatnonzero(family == k)
        members = [g for g in model.families if model.families[g] == name]
        best, own = _winner(model, members, margin[rows])
        lang[rows], score[rows] = np.array(members, object)[best], own * sure[rows]
    return lang, score


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows with a text and a language; at most about ``per_language`` of each language.

    Equal texts of a language count once. Without such rows the model knows no language.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "lang is not null and text is not null")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                x = frequencies(part.column("text"))
                yield pa.record_batch([part.column("lang"), pa.array([r.tobytes() for r in x], pa.binary())], names=["lang", "x"])

    sample = (sample_by_class(rows, F.col("text"), "lang", per_language).select("lang", "text")
              .mapInArrow(run, "lang string, x binary").toArrow())
    if not sample.num_rows:
        return LanguageModel({}, [], np.zeros((len(SIZES) << BITS, 0)), np.zeros(0))
    x, langs = np.empty((sample.num_rows, len(SIZES) << BITS), np.float32), sample["lang"].to_numpy()
    for row, own in zip(x, sample["x"]):  # no Python object for each row, whose memory would stay taken
        row[:] = np.frombuffer(own.as_buffer(), np.float32)
    order = np.lexsort((x.view(f"S{x.strides[0]}").ravel(), langs))  # the same model for any row order
    return train(x[order], langs[order].tolist())


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add lang_pred and score (0 to 1) to every row, from its whole text alone.

    ``und`` with score 0 stands for a null text, one without any letter, and all texts if the model
    knows no language. Existing columns of
    these two names are replaced; all others are kept.
    """
    docs = docs.drop("lang_pred", "score")
    flag = "has_letters"
    while flag in map(str.lower, docs.columns):
        flag += "_"
    letters = F.coalesce(F.regexp_like(F.col(text_col), F.lit(r"\p{L}")), F.lit(False))
    known = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, text_col):
                lang, score = predict(known.value, part.column(text_col))
                none = ~part.column(flag).to_numpy(zero_copy_only=False)
                lang[none], score[none] = UNKNOWN, 0.0
                names = [n for n in part.schema.names if n != flag]
                yield pa.record_batch([*(part.column(n) for n in names), pa.array(lang, pa.string()), pa.array(score)],
                                      names=[*names, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.withColumn(flag, letters).mapInArrow(run, f"{fields}, lang_pred string, score double")
