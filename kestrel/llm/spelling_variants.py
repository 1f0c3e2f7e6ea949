"""Groups of words that differ by single letters, with the likely intended spelling of each.

Words within one edit are found by finite-state composition: an acceptor of the vocabulary, a
transducer that changes one letter, and the acceptor again accept exactly these pairs. One edit
leaves the leading or the trailing half of a word as it is. The automata are therefore split by the
state that this half leads to, read from the front and from the back, and each part is a small
composition of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.stages import in_groups, stored, tiled

#: Letters that make up words.
LETTERS = r"A-Za-zÀ-ÿ"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def vocabulary(docs: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n): runs of letters of whole texts, with A-Z in lower case, that are long and frequent enough."""
    runs = F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    counts = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    return (counts.groupBy(F.translate("run", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


class Acceptor:
    """Minimal deterministic acceptors over a shared set of states, so that equal rests are one state.

    A state is a number; ``steps[state]`` maps a letter to the next state, ``final[state]`` tells
    whether a word may end there.
    """

    def __init__(self) -> None:
        self._known: dict[tuple, int] = {}
        self.steps: list[dict[str, int]] = []
        self.final: list[bool] = []
        self._rests: dict[tuple[int, int], list[str]] = {}

    def _state(self, steps: dict[str, int], final: bool) -> int:
        key = (final, *steps.items())
        if key not in self._known:
            self._known[key] = len(self.steps)
            self.steps.append(steps)
            self.final.append(final)
        return self._known[key]

    def accepting(self, words: list[str]) -> int:
        """The start state of an acceptor of exactly these words."""
        path: list[tuple[dict[str, int], bool]] = [({}, False)]  # states along the last word, not merged yet
        last = ""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                steps, final = path.pop()
                path[-1][0][last[len(path) - 1]] = self._state(steps, final)

        for word in sorted(set(words)):
            same = 0
            while same < len(last) and last[same] == word[same]:
                same += 1
            close(same)
            path += [({}, False) for _ in word[same:]]
            path[-1] = (path[-1][0], True)
            last = word
        close(0)
        return self._state(*path[0])

    def common_rests(self, a: int, b: int) -> list[str]:
        """All letter sequences that lead to an end from both states."""
        key = (a, b) if a < b else (b, a)
        if key not in self._rests:
            found, open_ = [], [(a, b, "")]
            while open_:
                x, y, rest = open_.pop()
                if self.final[x] and self.final[y]:
                    found.append(rest)
                open_ += [(x_next, self.steps[y][c], rest + c) for c, x_next in self.steps[x].items() if c in self.steps[y]]
            self._rests[key] = found
        return self._rests[key]

    def one_edit_apart(self, a: int, b: int) -> Iterator[tuple[str, str]]:
        """(u, v), u accepted from ``a`` and v from ``b``, where v has one letter replaced or inserted.

        The edit is taken at the first letter that differs, so each pair comes once.
        """
        open_ = [(a, b, "")]
        while open_:
            x, y, start = open_.pop()
            for c, y_next in self.steps[y].items():
                if self.final[x] and self.final[y_next]:
                    yield start, start + c
                for d, x_next in self.steps[x].items():
                    if c == d:
                        open_.append((x_next, y_next, start + c))
                        continue
                    for rest in self.common_rests(x_next, y_next):
                        yield start + d + rest, start + c + rest
                    if d in self.steps[y_next]:
                        for rest in self.common_rests(x_next, self.steps[y_next][d]):
                            yield start + d + rest, start + c + d + rest


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compose each part: rows (length, mirrored, half, tile_a, tile_b, side, word, n) sorted by all but the last three."""
    columns = ("length", "mirrored", "half", "tile_a", "tile_b", "side", "word", "n")
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns)))
    out: list[tuple[str, int, str, int]] = []
    for (length, mirrored, half, tile_a, tile_b), own in groupby(rows, itemgetter(0, 1, 2, 3, 4)):
        count, sides = {}, {tile_a: [], tile_b: []}
        for *_, side, word, n in own:
            rest = word[len(half):] if not mirrored else word[::-1][len(half):]
            count[rest] = (word, n)
            sides[side].append(rest)
        if len(count) < 2:
            continue
        acceptor = Acceptor()
        short = {s: acceptor.accepting([w for w in words if len(w) + len(half) == length]) for s, words in sides.items()}
        every = {s: acceptor.accepting(words) for s, words in sides.items()}
        for s, t in {(tile_a, tile_b), (tile_b, tile_a)}:
            for u, v in acceptor.one_edit_apart(short[s], every[t]):
                (u, n), (v, m) = count[u], count[v]
                if len(u) == len(v) and u > v or mirrored and u[:length // 2] == v[:length // 2]:
                    continue  # comes the other way round too, or from the part that shares the leading half
                out += [(u, n, v, m), (v, m, u, n)]
        if len(out) > 10_000:
            yield _batch(out)
            out = []
    yield _batch(out)


def _batch(rows: list[tuple[str, int, str, int]]) -> pa.RecordBatch:
    kinds = {"word": pa.string(), "n": pa.int64(), "other": pa.string(), "other_n": pa.int64()}
    columns = list(zip(*rows)) or [[]] * len(kinds)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds.values())], names=list(kinds))


def one_edit_pairs(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n), both ways round, of distinct ``words`` (word, n) one edit apart.

    An edit inserts, deletes or replaces one code point. Parts with very many words are dealt into
    tiles that together hold every pair of them once.
    """
    size = F.length("word")
    parts = words.where(size > 1).select("word", "n", F.explode(F.array(size, size - 1)).alias("length"))  # as the longer word of a pair too
    lead = F.floor(F.col("length") / 2).cast("int")
    front = F.struct(F.lit(False).alias("mirrored"), F.substring("word", F.lit(1), lead).alias("half"))
    back = F.struct(F.lit(True).alias("mirrored"), F.substring(F.reverse("word"), F.lit(1), F.col("length") - lead).alias("half"))
    parts = parts.select("word", "n", "length", F.inline(F.array(front, back)))
    keys = ["length", "mirrored", "half"]
    parts = parts.withColumn("members", F.count("*").over(Window.partitionBy(*keys))).where("members > 1")
    return (in_groups(tiled(parts, "members", "word"), [*keys, "tile_a", "tile_b"])
            .mapInArrow(_pairs, "word string, n long, other string, other_n long"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from each word ends. Each step doubles the way followed."""
    links = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        links = stored(links, "spelling-roots")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))


def spelling_variants(docs: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Each word of the corpus with the more usual spelling it may be a variant of.

    Words are runs of letters of whole texts with at least ``least_length`` letters and
    ``least_count`` occurrences n. n_near counts the words one edit apart. form is the most frequent
    of them (the first in code-point order among equals) if it occurs at least ``ratio`` times as
    often, else null, and form_n its n. root follows forms to the last; it is the word itself without
    one. Null and empty texts have no words, repeated rows count each time, other columns are
    ignored, and an empty table gives an empty result.
    """
    words = stored(vocabulary(docs, text_col, least_length, least_count), "vocabulary")
    best = F.min(F.struct((-F.col("other_n")).alias("m"), F.col("other").alias("other")))
    near = one_edit_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.m") >= ratio * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.other")).alias("form"), F.when(usual, -F.col("best.m")).alias("form_n")), "spelling-forms")
    return (found.join(_roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
