"""Format-preserving pseudonyms for personal data, by keyed Feistel permutations.

Each value found is validated, read as a number within all values of its format,
and moved to another place by a permutation that only the key determines. The
result has the same format, length and check digits, and equal values get equal
pseudonyms in every document, so links between documents stay.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kestrel.llm.words import blocks, text_bytes

ROUNDS = 10


def permute(value: int, size: int, key: bytes, valid: Callable[[int], bool] | None = None) -> int:
    """A keyed permutation of the valid numbers below ``size``: Feistel rounds, repeated until valid."""
    half = max(((size - 1).bit_length() + 1) // 2, 1)
    mask, n = (1 << half) - 1, value
    while True:
        left, right = n >> half, n & mask
        for r in range(ROUNDS):
            digest = blake2b(b"%d:%d:%d" % (size, r, right), key=key, digest_size=16).digest()
            left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
        n = left << half | right
        if n < size and (valid is None or valid(n)):
            return n


def _mixed(text: str, key: bytes) -> str:
    """Permute letters among letters and digits among digits; all other characters stay."""
    slots = [(10, 48) if c in "0123456789" else (26, 97) if "a" <= c <= "z" else (26, 65) if "A" <= c <= "Z" else None for c in text]
    value, size = 0, 1
    for c, slot in zip(text, slots):
        if slot:
            value, size = value * slot[0] + ord(c) - slot[1], size * slot[0]
    if size == 1:
        return text
    shape = "".join("-" if s is None else "d" if s[0] == 10 else "l" for s in slots).encode()
    value, out = permute(value, size, blake2b(shape, key=key, digest_size=32).digest()), []
    for c, slot in zip(reversed(text), reversed(slots)):
        if slot:
            value, digit = divmod(value, slot[0])
            c = chr(digit + slot[1])
        out.append(c)
    return "".join(reversed(out))


def _refill(shape: str, digits: str) -> str:
    """Put ``digits`` in the places of the digits of ``shape``."""
    own = iter(digits)
    return "".join(next(own) if c.isdigit() else c for c in shape)


def check_digit(digits: str) -> str:
    """The Luhn check digit that completes ``digits``."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _card(m: re.Match, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", m[0])
    if not 13 <= len(digits) <= 19 or check_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    body = str(permute(int(digits[:-1]), 10 ** (len(digits) - 1), key)).zfill(len(digits) - 1)
    return _refill(m[0], body + check_digit(body))


def _email(m: re.Match, key: bytes) -> str:
    return _mixed(m[1], key) + m[2]


def _phone(m: re.Match, key: bytes) -> str | None:
    head, rest = m[1] or "", m[2]
    digits = re.sub(r"\D", "", rest)
    if not 7 <= len(digits) <= 14:
        return None
    return head + _refill(rest, str(permute(int(digits), 10 ** len(digits), key)).zfill(len(digits)))


_OCTETS = {1: (0, 10), 2: (10, 90), 3: (100, 156)}


def _address(m: re.Match, key: bytes) -> str | None:
    parts = m[0].split(".")
    if any(int(p) > 255 or p != str(int(p)) for p in parts):
        return None
    value, size = 0, 1
    for p in parts:
        low, count = _OCTETS[len(p)]
        value, size = value * count + int(p) - low, size * count
    value, out = permute(value, size, key + bytes(map(len, parts))), []
    for p in reversed(parts):
        low, count = _OCTETS[len(p)]
        value, own = divmod(value, count)
        out.append(str(own + low))
    return ".".join(reversed(out))


def _social(m: re.Match, key: bytes) -> str | None:
    def valid(n: int) -> bool:
        area, group, serial = n // 1_000_000, n // 10_000 % 100, n % 10_000
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    value = int(m[0].replace("-", ""))
    return _refill(m[0], str(permute(value, 10 ** 9, key, valid)).zfill(9)) if valid(value) else None


def _account(m: re.Match, key: bytes) -> str | None:
    """International bank account numbers: the country stays, the check digits are made anew."""
    plain = m[0].replace(" ", "")

    def rest(code: str) -> int:
        return int("".join(str(int(c, 36)) for c in code)) % 97

    if not 15 <= len(plain) <= 34 or rest(plain[4:] + plain[:4]) != 1:
        return None
    body = _mixed(plain[4:], key)
    own = iter(plain[:2] + f"{98 - rest(body + plain[:2] + '00'):02d}" + body)
    return "".join(c if c == " " else next(own) for c in m[0])


_FIRST, _DAYS = date(1900, 1, 1), (date(2100, 1, 1) - date(1900, 1, 1)).days


def _date(order: str) -> Callable[[re.Match, bytes], str | None]:
    def replace(m: re.Match, key: bytes) -> str | None:
        fields, mark = [int(g) for g in m.group(1, 3, 4)], m[2]
        # 25/12/1990 can only have the day first; dates read that way stay among themselves
        late = order == "mdy" and fields[0] > 12
        use = "dmy" if late else order
        try:
            day = date(*(fields[use.index(c)] for c in "ymd"))
        except ValueError:
            return None
        value = (day - _FIRST).days
        if not 0 <= value < _DAYS:
            return None
        valid = (lambda n: (_FIRST + timedelta(n)).day > 12) if late else None
        new = _FIRST + timedelta(permute(value, _DAYS, key + use.encode(), valid))
        return mark.join(f"{getattr(new, {'y': 'year', 'm': 'month', 'd': 'day'}[c]):0{4 if c == 'y' else 2}d}" for c in use)
    return replace


#: What is looked for, in this order; a part of a text is replaced once only.
RULES: list[tuple[str, re.Pattern, Callable[[re.Match, bytes], str | None]]] = [
    ("email", re.compile(r"(?<![A-Za-z0-9._%+-])([A-Za-z0-9._%+-]{1,64}@(?:[A-Za-z0-9-]+\.)*[A-Za-z0-9-]+)(\.[A-Za-z]{2,})"), _email),
    ("account", re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]){11,30}\b", re.A), _account),
    ("card", re.compile(r"(?<![\w.])\d(?:[ -]?\d){12,18}(?!\w)", re.A), _card),
    ("date", re.compile(r"(?<![\w./-])(\d{4})([-/.])(\d{2})\2(\d{2})(?![\w/-])", re.A), _date("ymd")),
    ("date", re.compile(r"(?<![\w./-])(\d{2})(\.)(\d{2})\2(\d{4})(?![\w/-])", re.A), _date("dmy")),
    ("date", re.compile(r"(?<![\w./-])(\d{2})([/-])(\d{2})\2(\d{4})(?![\w/-])", re.A), _date("mdy")),
    ("social", re.compile(r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])", re.A), _social),
    ("address", re.compile(r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)", re.A), _address),
    ("phone", re.compile(r"(?<![\w.+])(\+\d{1,3}[ .-]?)(\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4})(?!\w)", re.A), _phone),
    ("phone", re.compile(r"(?<![\w.+(-])()(\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4})(?![\w-])", re.A), _phone),
]


#: How most cards are written. Any grouping is accepted, but next to other numbers this one tells what belongs together.
_CARD_GROUPS = re.compile(r"[3-6]\d{12,18}|[3-6]\d{3}([ -])(?:\d{4}\1\d{4}\1\d{4}(?:\1\d{1,3})?|\d{6}\1\d{4,5})", re.A)


def _values(text: str, pattern: re.Pattern, valid: Callable[[re.Match], str | None],
            at: int = 0, end: int | None = None) -> Iterator[tuple[int, int, str]]:
    """Start, end and pseudonym of the values of one kind in a part of a text.

    Other digits or capitals may stand next to a value. So all stretches of whole groups that start
    within a match are tried, those grouped like a card first and then the longest.
    """
    end = len(text) if end is None else end
    while m := pattern.search(text, at, end):
        stretches = []
        for a in (m.start(), *(i + 1 for i in range(m.start(), m.end()) if text[i] in " -")):
            if longest := pattern.match(text, a, end):
                stretches += [(a, b) for b in (*(i for i in range(a, longest.end()) if text[i] in " -"), longest.end())]
        at = m.end()
        for a, b in sorted(stretches, key=lambda s: (not _CARD_GROUPS.fullmatch(text, *s), s[0] - s[1])):
            part = pattern.fullmatch(text, a, b)
            new = valid(part) if part else None
            if new is not None:
                if a > m.start():
                    yield from _values(text, pattern, valid, m.start(), a)
                yield a, b, new
                at = b
                break


def pseudonymise_text(text: str, key: bytes) -> tuple[str, int]:
    """The text with every personal value replaced, and how many were."""
    found: list[tuple[int, int, str]] = []
    for name, pattern, rule in RULES:
        own = blake2b(name.encode(), key=key, digest_size=32).digest()
        found.sort()
        starts, ends = [a for a, _, _ in found], [0, *(b for _, b, _ in found)]  # found values don't overlap
        found += _values(text, pattern, lambda m: rule(m, own) if ends[bisect_left(starts, m.end())] <= m.start() else None)
    parts, at = [], 0
    for a, b, new in sorted(found):
        parts += [text[at:a], new]
        at = b
    return "".join(parts) + text[at:] if found else text, len(found)


_TELLING = np.isin(np.arange(256), list(b"0123456789@"))


def pseudonymise(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """Replace personal data in every whole text and add n_replaced.

    Emails, bank accounts, payment cards, dates, social security numbers, IPv4 addresses and phone
    numbers are replaced if valid. All else in a text, its length and all other columns stay as they
    are. A null text stays null with 0 replaced. An existing column n_replaced is replaced. ``key``
    is a secret of 1 to 64 bytes: whoever has it can link and undo pseudonyms.
    """
    docs = docs.drop("n_replaced")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, text_col):
                texts = part.column(text_col)
                data, offsets = text_bytes(texts)
                telling = np.zeros(len(texts), bool)
                telling[np.searchsorted(offsets, np.flatnonzero(_TELLING[data]), side="right") - 1] = True
                counts, new = np.zeros(len(texts), np.int32), texts
                if telling.any():
                    rows = np.flatnonzero(telling)
                    done = [pseudonymise_text(t, key) for t in texts.take(pa.array(rows)).to_pylist()]
                    counts[rows] = [n for _, n in done]
                    new = pc.replace_with_mask(texts, pa.array(telling), pa.array([t for t, _ in done], texts.type))
                yield pa.record_batch([*(new if n == text_col else part.column(n) for n in part.schema.names), pa.array(counts)],
                                      names=[*part.schema.names, "n_replaced"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(run, f"{fields}, n_replaced int")
