"""Log probabilities of texts under a language model and a unigram baseline.

The model predicts subword ids. Counts over all training texts say how likely an
id is after the one before it. A causal self-attention model, which sees more of
the text, changes that by a factor for each class of ids; frequent ids are
classes of their own, the others share classes by frequency. Long texts are
scored in overlapping windows, each id once.

The baseline counts words over all training texts. Frequent words and pairs of
ids, whose number is bounded by their least share of all, are known to every
task; counts of the others meet the documents that use them in bins of hashes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.attention import AttentionModel, window_places, windows
from kestrel.llm.stages import groups, in_groups, stored
from kestrel.llm.tokens import PIECE_PATTERN
from kestrel.llm.words import Words, blocks, mix, split_words

#: Ids with a class of their own, and classes for all others.
OWN_CLASSES, SHARED_CLASSES = 112, 16
CLASSES = OWN_CLASSES + SHARED_CLASSES
#: Learning rate of each round of training, windows in a step, and the least steps of a task in a round.
RATES, BATCH_WINDOWS, LEAST_STEPS = (0.02, 0.01, 0.003), 128, 100
#: Tasks whose weights are added up together before they reach the driver.
_TASKS_SUMMED = 32
#: A word with at least this share of all words is frequent: there can be 500,000 at most.
FREQUENT = 2e-6
#: The same for pairs of neighbouring ids, 2,000,000 at most.
FREQUENT_PAIR = 5e-7
#: Taken from every pair's count in favour of pairs not counted.
_DISCOUNT = 0.75
#: Added to the number of different ids that each id follows, so that none is impossible.
_UNSEEN = 0.05
_END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text among word hashes
_PENDING = 1_000_000
#: Few enough for their logits to stay in a core's cache.
_WINDOWS_AT_ONCE = 8


def read_ranks(path: str) -> bytes:
    """A tiktoken rank file's content, read by the calling process and sent along with the tasks."""
    with open(path, "rb") as file:
        return file.read()


@dataclass
class Subwords:
    """A byte-level BPE encoder, and which of its ids start with a space; ``end`` closes each text."""

    encoding: tiktoken.Encoding
    spaced: np.ndarray

    @property
    def end(self) -> int:
        return self.encoding.n_vocab

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each word with one space before it and an end id after each text, and their starts.

        No id spans two words, so each distinct word is encoded once.
        """
        _, place, word = np.unique(words.hashes, return_index=True, return_inverse=True)
        lengths = words.end[place] - words.start[place]
        plain = np.full(lengths.sum() + len(lengths), 32, np.uint8)
        plain[np.repeat(np.arange(1, len(lengths) + 1), lengths) + np.arange(lengths.sum())] = words.data[_runs(words.start[place], lengths)]
        text = plain.tobytes().decode()
        ids = self.encoding.encode_to_numpy(text, disallowed_special=())
        begins = np.flatnonzero(self.spaced[ids])
        if len(begins) < len(lengths):  # an id spans two words that consist of or end in rare white space
            alone = [self.encoding.encode_to_numpy(" " + w, disallowed_special=()) for w in text.split(" ")[1:]]
            ids, begins = np.concatenate(alone), np.cumsum([0, *map(len, alone[:-1])])
        ids, begins = np.append(ids, self.end).astype(np.int64), np.append(begins, len(ids))
        item = np.insert(word, words.first[1:], len(lengths))  # the last entry is the end id
        counts = np.diff(begins, append=len(ids))[item]
        first = np.concatenate([[0], np.cumsum(counts)])[words.first + np.arange(len(words.first))]
        return ids[_runs(begins[item], counts)], first


def _runs(start: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``start[i]`` to ``start[i] + lengths[i] - 1`` for every ``i``, one after another."""
    return np.repeat(start - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


_known: dict[int, Subwords] = {}


def subword_encoder(ranks: bytes) -> Subwords:
    """The encoder of a tiktoken rank file's content, built once in each process."""
    key = hash(ranks)
    if key not in _known:
        pairs = (line.split() for line in ranks.splitlines())
        tokens = {base64.b64decode(t): int(r) for t, r in pairs}
        encoding = tiktoken.Encoding("subwords", pat_str=PIECE_PATTERN, special_tokens={}, mergeable_ranks=tokens)
        spaced = np.zeros(encoding.n_vocab, bool)
        spaced[[r for t, r in tokens.items() if t.startswith(b" ")]] = True
        _known[key] = Subwords(encoding, spaced)
    return _known[key]


def _neighbours(ids: np.ndarray) -> np.ndarray:
    """Each id's predecessor; the first id of a text follows an end id."""
    return np.append(ids[-1:], ids[:-1])  # every text closes with an end id, the last one too


def _pair(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return (before << 32 | after).astype(np.uint64)


def _split(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _counts_of(wanted: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The count of each wanted key, 0 for those not among the sorted ``keys``."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, counts[at], 0)


class PairCounts:
    """How likely each subword id is after another one, from counts of ids and of all pairs.

    Frequent pairs are held here; for the others their counts must be given. ``prior`` holds the
    probability of each class of ids after each id. What pairs leave over goes to ids by how many
    different ids they follow: one that is frequent after a single other id is unlikely elsewhere.
    """

    def __init__(self, ids: np.ndarray) -> None:
        rank = np.empty(len(ids), np.int64)
        rank[np.argsort(-ids, kind="stable")] = np.arange(len(ids))
        shared = np.log2((rank - OWN_CLASSES).clip(0) + 1) * SHARED_CLASSES / np.log2(len(ids))
        self.class_of = np.where(rank < OWN_CLASSES, rank, OWN_CLASSES + np.minimum(shared.astype(np.int64), SHARED_CLASSES - 1))
        self.total = ids + 1.0

    def add_pairs(self, counted: Iterable[tuple[np.ndarray, np.ndarray]], pairs: np.ndarray, counts: np.ndarray) -> None:
        """Take over the sums that ``_class_sums`` made of all pairs, and the frequent pairs with their counts."""
        self.prior = np.zeros((len(self.total), CLASSES + 2), np.float32)
        for key, n in counted:
            self.prior[_split(key)] = n
        varied = self.prior[:, CLASSES + 1].astype(np.float64) + _UNSEEN
        self.share = varied / varied.sum()
        self.rest = (_DISCOUNT * self.prior[:, CLASSES] + 1) / self.total
        self.prior = self.prior[:, :CLASSES] / (4 * self.total[:, None]).astype(np.float32)
        self.prior += self.rest[:, None].astype(np.float32) * np.bincount(self.class_of, self.share, CLASSES).astype(np.float32)
        self.pairs, self.counts = pairs, counts

    def probabilities(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability of each pair's second id after its first; those of all ids after one sum up to 1."""
        before, after = _split(pairs)
        return (counts - _DISCOUNT).clip(0) / self.total[before] + self.rest[before] * self.share[after]

    def places(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``prior`` and classes of ids; the place -1 is that of an end id as a row and none as a class."""
        return ids, np.append(self.class_of[ids], -1)


def _class_sums(class_of, bins: int):
    """Of all pairs, for each first id: discounted counts by class of the second, in quarters to stay whole, and how many pairs.

    And for each id, how many pairs it is the second of.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist()):
                (before, after), n = _split(np.frombuffer(keys, np.uint64)), np.frombuffer(counts, np.int64)
                one = np.ones(len(n), np.int64)
                sums = _summed([_pair(before, class_of.value[after]), _pair(before, CLASSES * one), _pair(after, (CLASSES + 1) * one)],
                               [(4 * (n - _DISCOUNT)).astype(np.int64), one, one])
                yield _rows([*_by_bin(*sums, bins)], ["bin", "keys", "counts"])
    return run


@dataclass
class LanguageModel:
    """Pair probabilities, and the attention model that corrects them."""

    pairs: PairCounts
    attention: AttentionModel

    def score(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """log10 probability of each text but for its pairs that are not frequent; these pairs, and the text of each."""
        rows, classes = self.pairs.places(ids)
        sequence, start = windows(np.diff(first))
        pair = _pair(_neighbours(ids), ids)
        count = _counts_of(pair, self.pairs.pairs, self.pairs.counts)
        rare = np.flatnonzero(count == 0)
        known = np.log(self.pairs.probabilities(pair, count))
        known[rare] = 0
        total = np.add.reduceat(known, first[:-1])
        for cut in range(0, len(sequence), _WINDOWS_AT_ONCE):
            own = slice(cut, cut + _WINDOWS_AT_ONCE)
            inputs, targets = window_places(first, sequence[own], start[own])
            found = self.attention.log_factors(rows[inputs], classes[targets]).sum(axis=1, dtype=np.float64)
            np.add.at(total, sequence[own], found)
        return total / np.log(10), pair[rare], np.searchsorted(first, rare, side="right") - 1


def _by_bin(hashes: np.ndarray, values: np.ndarray, bins: int) -> Iterator[tuple[int, bytes, bytes]]:
    at = (mix(hashes) >> np.uint64(32)).astype(np.int64) % bins
    order = np.argsort(at, kind="stable")
    cuts = np.searchsorted(at[order], np.arange(bins + 1))
    for k in np.flatnonzero(np.diff(cuts)):
        own = order[cuts[k]:cuts[k + 1]]
        yield int(k), hashes[own].tobytes(), values[own].tobytes()


def _summed(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate(hashes), return_inverse=True)
    return keys, np.bincount(at, np.concatenate(counts), len(keys)).astype(np.int64)


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c) for c in zip(*rows)], names=names)


def _count(ranks, bins: int):
    """Word counts by bin of their hashes, subword counts in bin -1, and counts of subword pairs in bins below."""
    def packed(words: list[tuple], pairs: list[tuple]) -> pa.RecordBatch:
        rows = [*_by_bin(*_summed(*zip(*words)), bins)]
        rows += [(-2 - k, *own) for k, *own in _by_bin(*_summed(*zip(*pairs)), bins)]
        return _rows(rows, ["bin", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = subword_encoder(ranks.value)
        ids, words, pairs = np.zeros(encoder.end + 1, np.int64), [], []
        for batch in batches:
            for part in blocks(batch, "text"):
                own = split_words(part.column("text"))
                words += [np.unique(own.hashes, return_counts=True), (np.array([_END]), np.array([part.num_rows]))]
                found = encoder.encode(own)[0]
                ids += np.bincount(found, minlength=len(ids))
                pairs.append(np.unique(_pair(_neighbours(found), found), return_counts=True))
                if sum(len(keys) for keys, _ in words + pairs) > _PENDING:
                    yield packed(words, pairs)
                    words, pairs = [], []
        if words:
            yield packed(words, pairs)
        seen = np.flatnonzero(ids)
        yield _rows([(-1, seen.astype(np.uint64).tobytes(), ids[seen].tobytes())], ["bin", "keys", "counts"])
    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in groups(batches, ["bin"]):
        keys, counts = _summed(*([np.frombuffer(x, kind) for x in group.column(c).to_pylist()]
                                 for c, kind in (("keys", np.uint64), ("counts", np.int64))))
        yield _rows([(group.column("bin")[0].as_py(), keys.tobytes(), counts.tobytes(), len(keys), int(counts.sum()))],
                    ["bin", "keys", "counts", "distinct", "total"])


def _frequent(counts: DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """All keys counted ``least`` times or more, in order, and their counts."""
    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, n in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist()):
                n = np.frombuffer(n, np.int64)
                at = n >= max(least, 1)
                yield pa.record_batch([pa.array(np.frombuffer(k, np.int64)[at]), pa.array(n[at])], names=["key", "n"])

    found = counts.select("keys", "counts").mapInArrow(chosen, "key long, n long").toArrow()
    key = found["key"].to_numpy().view(np.uint64)
    order = np.argsort(key)
    return key[order], found["n"].to_numpy()[order]


def _training_batches(parts: Iterator[tuple[np.ndarray, np.ndarray]], pairs: PairCounts,
                      used: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All windows of all parts in batches, again if they are too few; ``used`` counts the ids they show."""
    random, steps, again = np.random.default_rng(3), 0, []

    def dealt(ids: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rows, classes = pairs.places(ids)
        sequence, start = windows(np.diff(first))
        order = random.permutation(len(sequence))
        for cut in range(0, len(order), BATCH_WINDOWS):
            own = order[cut:cut + BATCH_WINDOWS]
            inputs, targets = window_places(first, sequence[own], start[own])
            yield rows[inputs], classes[targets]

    for part in parts:
        used += np.bincount(part[0], minlength=len(used))
        if steps < LEAST_STEPS:
            again.append(part)
        for batch in dealt(*part):
            yield batch
            steps += 1
    while again and steps < LEAST_STEPS:
        for part in again:
            for batch in dealt(*part):
                yield batch
                steps += 1


def _train(ranks, pairs, weights, rate: float):
    """Train on a task's texts; the change of all weights, times the ids it was learnt from, and these numbers of ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, model = subword_encoder(ranks.value), AttentionModel(pairs.value.prior)
        model.weights = {k: v.copy() for k, v in weights.value.items()}
        used = np.zeros(len(pairs.value.total), np.float32)
        parts = (encoder.encode(split_words(part.column("text"))) for batch in batches for part in blocks(batch, "text"))
        model.fit(_training_batches(parts, pairs.value, used), rate)
        if used.any():
            change = [((w - weights.value[k]) * (used[:, None] if k == "token" else used.sum())).ravel() for k, w in model.weights.items()]
            yield _rows([(TaskContext.get().partitionId() // _TASKS_SUMMED, np.concatenate([used, *change]).tobytes())], ["bin", "sums"])
    return run


def _add_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in groups(batches, ["bin"]):
        total = sum(np.frombuffer(x.as_buffer(), np.float32) for x in group.column("sums"))
        yield _rows([(total.tobytes(),)], ["sums"])


def _train_attention(texts: DataFrame, pairs: PairCounts, ranks) -> AttentionModel:
    """Learn from all texts, each in one of several rounds.

    In a round every task trains on its own texts, from the same weights. The mean of their results, by
    the ids that each learnt from, starts the next round; an id's own vector counts by that id alone.
    """
    context, model = texts.sparkSession.sparkContext, AttentionModel(pairs.prior)
    sent = context.broadcast(pairs)
    for k, rate in enumerate(RATES):
        own = texts.where(F.pmod(F.xxhash64("text", F.lit("round")), F.lit(len(RATES))) == k)
        changes = own.mapInArrow(_train(ranks, sent, context.broadcast(model.weights), rate), "bin long, sums binary")
        total = sum(np.frombuffer(r[0], np.float32) for r in in_groups(changes, ["bin"]).mapInArrow(_add_changes, "sums binary").collect())
        if np.ndim(total):
            used, at = total[:len(pairs.total)], len(pairs.total)
            for name, w in model.weights.items():
                count = np.maximum(used, 1)[:, None] if name == "token" else used.sum()
                model.weights[name] = w + total[at:at + w.size].reshape(w.shape) / count
                at += w.size
    sent.unpersist()
    return model


def score_texts(docs: DataFrame, ranks: bytes, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probability of every whole text under the model and under the word baseline.

    ``training`` tells which rows to learn from. Returns a row per input row: ``id_col``, n_tokens
    (words and one end), n_known (those that occur in training), train_tokens, base_score and score.
    Texts are scored with A-Z lower-cased and each run of white space as one space. A null or blank
    text is just its end. Without training rows all counts are 0 and the model is untrained.
    Repeated rows and ids keep a row each; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.coalesce(training, F.lit(False)).alias("learn"))
    bins = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sent = spark.sparkContext.broadcast(ranks)
    known = rows.where("learn").select("text")
    counts = stored(in_groups(known.mapInArrow(_count(sent, bins), "bin long, keys binary, counts binary"), ["bin"])
                    .mapInArrow(_merge, "bin long, keys binary, counts binary, distinct long, total long"), "word-counts")
    words = counts.where("bin >= 0")
    distinct, total = (x or 0 for x in words.agg(F.sum("distinct"), F.sum("total")).first())

    table = _frequent(words, FREQUENT * total)
    ids = np.zeros(subword_encoder(ranks).end + 1, np.int64)
    for row in counts.where("bin = -1").select("keys", "counts").collect():
        ids[np.frombuffer(row[0], np.uint64).astype(np.int64)] = np.frombuffer(row[1], np.int64)
    pairs, all_pairs = PairCounts(ids), counts.where("bin < -1")
    sums = (in_groups(all_pairs.select("keys", "counts").mapInArrow(_class_sums(spark.sparkContext.broadcast(pairs.class_of), bins),
                                                                    "bin long, keys binary, counts binary"), ["bin"])
            .mapInArrow(_merge, "bin long, keys binary, counts binary, distinct long, total long").select("keys", "counts").collect())
    pairs.add_pairs(((np.frombuffer(k, np.uint64), np.frombuffer(n, np.int64)) for k, n in sums),
                    *_frequent(all_pairs, FREQUENT_PAIR * ids.sum()))
    model = spark.sparkContext.broadcast((LanguageModel(pairs, _train_attention(known, pairs, sent)), table))
    floor = float(np.log10(total + 0.5 * (distinct + 1))) if total else float(np.log10(0.5))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (language, (word, count)), encoder = model.value, subword_encoder(sent.value)
        for batch in batches:
            for part in blocks(batch, "text"):
                own, row = split_words(part.column("text")), part.column("row").to_numpy()
                n = part.num_rows
                hashes = np.append(own.hashes, np.full(n, _END))
                doc = np.append(np.repeat(np.arange(n), np.diff(own.first)), np.arange(n))
                found = _counts_of(hashes, word, count)
                hit = found > 0
                base = np.bincount(doc[hit], np.log10(found[hit] + 0.5), n)
                likely, pair, user = language.score(*encoder.encode(own))
                yield pa.record_batch([
                    pa.array(np.full(n, -1)), pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary()), part.column("row"), part.column("id"),
                    pa.array(np.bincount(doc, minlength=n)), pa.array(np.bincount(doc[hit], minlength=n)), pa.array(base),
                    pa.array(likely)], names=names)
                rare = [*_by_bin(hashes[~hit], row[doc[~hit]], bins), *((-2 - k, *own) for k, *own in _by_bin(pair, row[user], bins))]
                if rare:
                    k = len(rare)
                    yield pa.record_batch([*(pa.array(c) for c in zip(*rare)), *(pa.nulls(k, t) for t in (
                        pa.int64(), part.column("id").type, pa.int64(), pa.int64(), pa.float64(), pa.float64()))], names=names)

    names = ["bin", "keys", "rows", "row", "id", "n_tokens", "n_known", "base", "score"]
    kind = docs.schema[id_col].dataType.simpleString()
    scored = stored(rows.select("id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
        score, f"bin long, keys binary, rows binary, row long, id {kind}, n_tokens long, n_known long, base double, score double"), "scores")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = model.value[0].pairs
        for group in groups(batches, ["bin"]):
            hashes = [np.frombuffer(k, np.uint64) for k in group.column("keys").to_pylist()]
            users, tallies = group.column("rows").to_pylist(), group.column("counts").to_pylist()
            counted = [(h, np.frombuffer(c, np.int64)) for h, c in zip(hashes, tallies) if c is not None]
            used = [(h, np.frombuffer(r, np.int64)) for h, r in zip(hashes, users) if r is not None]
            if used:
                wanted, row = (np.concatenate(c) for c in zip(*used))
                n = _counts_of(wanted, *(counted or [(wanted[:0], row[:0])])[0])  # sorted, and one row for each bin
                own, where = np.unique(row, return_inverse=True)
                none = np.zeros(len(own))
                if group.column("bin")[0].as_py() < 0:
                    sums = [none, none, np.bincount(where, np.log10(pairs.probabilities(wanted, n)))]
                else:
                    sums = [np.bincount(where, n > 0), np.bincount(where, np.log10(n + 0.5)), none]
                yield _rows([*_by_bin(own.view(np.uint64), np.stack(sums, axis=1), bins)], ["bin", "rows", "sums"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["bin"]):
            row, values = (np.frombuffer(b"".join(group.column(c).to_pylist()), kind) for c, kind in (("rows", np.int64), ("sums", np.float64)))
            own, where = np.unique(row, return_inverse=True)
            known, base, score = (np.bincount(where, v) for v in values.reshape(-1, 3).T)
            yield pa.record_batch([pa.array(own), pa.array(known.astype(np.int64)), pa.array(base), pa.array(score)],
                                  names=["row", "more_known", "more_base", "more_score"])

    rare = scored.where("bin != -1").select("bin", "keys", "rows", F.lit(None).cast("binary").alias("counts"))
    both = rare.unionAll(counts.where("bin != -1").select("bin", "keys", F.lit(None).cast("binary"), "counts"))
    found = in_groups(both, ["bin"]).mapInArrow(look_up, "bin long, rows binary, sums binary")
    more = in_groups(found, ["bin"]).mapInArrow(add_up, "row long, more_known long, more_base double, more_score double")
    return (scored.where("bin = -1").drop("bin", "keys", "rows").join(more, "row", "left")
            .fillna({"more_known": 0, "more_base": 0.0, "more_score": 0.0})
            .select(F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.col("more_known")).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("base") + F.col("more_base") - floor * F.col("n_tokens")).alias("base_score"),
                    (F.col("score") + F.col("more_score")).alias("score")))
