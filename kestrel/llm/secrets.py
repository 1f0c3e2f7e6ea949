"""Secret scans: fixed credential patterns, and formats learnt from what they find.

The fixed patterns yield labelled credentials. From a sample of them a prefix
tree of character classes is built, and states whose continuations are
statistically compatible are merged into a probabilistic automaton. It then
scores every other long run of credential characters in the corpus: a run whose
likelihood per character matches that of known credentials is reported too.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.stages import stored
from kestrel.llm.words import blocks, text_bytes

#: An assigned value, an access key id and a hexadecimal string, with the least length of each.
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED, LEAST_ACCESS = 12, 18
KINDS = ("assign", "access", "hex", "format")
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Runs of these characters with a letter and a digit are candidates for a learnt format.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}", re.A)

#: Upper bound of the labelled credentials the automaton is learnt from.
TRAINING_CREDENTIALS = 3_000

_FOUND = "array<struct<kind:int,start:int,end:int,value:string>>"


def fixed_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(kind, start, end, value) of every match of the fixed patterns, by start and kind."""
    found = [(0, m.start(), m.end(), m[2]) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [(1, m.start(), m.end(), m[0]) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    found += [(2, m.start(), m.end(), m[0]) for m in HEXADECIMAL.finditer(text)]
    return sorted(found, key=lambda f: (f[1], f[0]))


def candidates(text: str, taken: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Long runs of credential characters that overlap no span in ``taken``, which is sorted by start."""
    starts = [start for _, start, _, _ in taken]
    ends = [0, *accumulate((end for _, _, end, _ in taken), max)]  # the furthest end of the first i spans
    return [(3, m.start(), m.end(), m[0]) for m in CANDIDATE.finditer(text)
            if ends[bisect_left(starts, m.end())] <= m.start()]


_SYMBOLS = np.zeros(256, np.uint8)
for _class, _chars in enumerate((b"0123456789", b"abcdef", b"ghijklmnopqrstuvwxyz", b"ABCDEF", b"GHIJKLMNOPQRSTUVWXYZ"), 1):
    _SYMBOLS[list(_chars)] = _class
#: Characters in each class; 0 holds all marks.
_CLASS_SIZE = np.array([6, 10, 6, 20, 6, 20])


@dataclass
class FormatAutomaton:
    """``step[state][symbol]`` is the next state or -1, ``cost`` what the symbol costs in bits there.

    ``limit`` is the greatest cost per character that still counts as a credential; without
    known credentials nothing does.
    """

    step: np.ndarray
    cost: np.ndarray
    limit: float = -math.inf

    def bits(self, value: str) -> float:
        """Negative log2 likelihood per character; infinite if no known format fits."""
        state, total = 0, 0.0
        for symbol in _SYMBOLS[np.frombuffer(value.encode("latin-1", "replace"), np.uint8)]:
            total += self.cost[state, symbol] + math.log2(_CLASS_SIZE[symbol])
            state = self.step[state, symbol]
            if state < 0:
                return math.inf
        return (total + self.cost[state, -1]) / max(len(value), 1)


def learn_formats(values: list[str], alpha: float = 0.05, quantile: float = 0.95) -> FormatAutomaton:
    """Merge compatible states of the values' prefix tree, breadth first.

    Two states are compatible if the shares of each next symbol, and of ending, differ by no more
    than the Hoeffding bound at confidence ``alpha``, in them and in all states below.
    """
    ends = len(_CLASS_SIZE)
    child, count = [[-1] * ends], [[0] * (ends + 1)]
    for value in sorted(values):
        state = 0
        for s in _SYMBOLS[np.frombuffer(value.encode("latin-1", "replace"), np.uint8)].tolist():
            count[state][s] += 1
            if child[state][s] < 0:
                child[state][s] = len(child)
                child.append([-1] * ends)
                count.append([0] * (ends + 1))
            state = child[state][s]
        count[state][ends] += 1
    width = math.sqrt(0.5 * math.log(2 / alpha))

    def compatible(a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            m, n = sum(count[a]), sum(count[b])
            if m and n:
                bound = width * (m ** -0.5 + n ** -0.5)
                if any(abs(x / m - y / n) > bound for x, y in zip(count[a], count[b])):
                    return False
            pairs += [(x, y) for x, y in zip(child[a], child[b]) if x >= 0 and y >= 0 and x != y]
        return True

    def fold(a: int, b: int) -> None:
        """Add the tree below ``b`` to state ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            count[a] = [x + y for x, y in zip(count[a], count[b])]
            for s, below in enumerate(child[b]):
                if below >= 0:
                    if child[a][s] < 0:
                        child[a][s] = below
                    else:
                        pairs.append((child[a][s], below))

    kept, front = [0], [(0, s) for s in range(ends) if child[0][s] >= 0]
    while front:
        parent, s = front.pop(0)
        state = child[parent][s]
        if state in kept:
            continue
        same = next((k for k in kept if compatible(k, state)), None)
        if same is None:
            kept.append(state)
            front += [(state, x) for x in range(ends) if child[state][x] >= 0]
        else:
            child[parent][s] = same
            fold(same, state)
            front += [(k, x) for k in kept for x in range(ends) if child[k][x] >= 0 and child[k][x] not in kept and (k, x) not in front]
    number = {state: i for i, state in enumerate(kept)}
    step = np.array([[number.get(c, -1) for c in child[k]] for k in kept])
    share = np.array([count[k] for k in kept]) + 1e-3
    automaton = FormatAutomaton(step, -np.log2(share / share.sum(axis=1, keepdims=True)))
    if values:
        automaton.limit = float(np.quantile([automaton.bits(v) for v in values], quantile))
    return automaton


def _long_runs(inside: np.ndarray, least: int = 16) -> np.ndarray:
    """Starts of the runs of True that are at least ``least`` long."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    return edges[::2][edges[1::2] - edges[::2] >= least]


_HEX = np.isin(np.arange(256), list(b"0123456789abcdef"))
_RUN = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"))


def _suspects(texts: pa.Array) -> np.ndarray:
    """Whether each text has a run of characters long enough for a hexadecimal string or a candidate."""
    data, offsets = text_bytes(texts)
    data = np.insert(data, offsets[1:], 32)  # a space after each text, so that no run goes on into the next one
    offsets = offsets + np.arange(len(offsets))
    starts = _long_runs(_HEX[data])
    digit = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
    runs = _long_runs(_RUN[data])
    ends = np.flatnonzero(~_RUN[data])
    runs = runs[digit[ends[np.searchsorted(ends, runs)]] > digit[runs]]  # a digit inside
    found = np.zeros(len(texts), bool)
    for at in (starts, runs):
        found[np.searchsorted(offsets, at, side="right") - 1] = True
    return found


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 training: int = TRAINING_CREDENTIALS) -> DataFrame:
    """All secrets in every whole text: a row per input row with ``id_col`` and spans.

    spans is an array of (kind, start, end, value), by start and then kind: 0 assigned value,
    1 access key id, 2 hexadecimal string, 3 learnt format. Positions count code points; end is
    exclusive. Null, empty and clean texts have an empty array, an empty table gives an empty
    result. Repeated rows and ids keep a row each; other columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))
        for batch in batches:
            for part in blocks(batch, "text"):
                rows = []
                for text, suspect in zip(part.column("text").to_pylist(), _suspects(part.column("text"))):
                    text = text or ""
                    low = text.lower() if not suspect else ""
                    if suspect or "AKIA" in text or any(k in low for k in _KEYWORDS):
                        fixed = fixed_spans(text)
                        rows.append([dict(zip(("kind", "start", "end", "value"), f)) for f in fixed + candidates(text, fixed)])
                    else:
                        rows.append([])
                yield pa.record_batch([part.column("id"), pa.array(rows, kind)], names=["id", "found"])

    found = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
                   .mapInArrow(scan, f"id {docs.schema[id_col].dataType.simpleString()}, found {_FOUND}"), "credentials")
    labelled = (found.select(F.explode("found").alias("f")).where("f.kind < 3").select("f.value").distinct()
                .orderBy(F.xxhash64("value"), "value").limit(training).collect())
    automaton = docs.sparkSession.sparkContext.broadcast(learn_formats([r[0] for r in labelled]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = automaton.value
        for batch in batches:
            spans = [sorted((f for f in own if f["kind"] < 3 or known.bits(f["value"]) <= known.limit),
                            key=lambda f: (f["start"], f["kind"])) if own else [] for own in batch.column("found").to_pylist()]
            yield pa.record_batch([batch.column("id"), pa.array(spans, batch.column("found").type)], names=["id", "spans"])

    return found.mapInArrow(score, f"id {docs.schema[id_col].dataType.simpleString()}, spans {_FOUND}").withColumnRenamed("id", id_col)
