"""Fast exact encoding with a byte-level BPE tokenizer of the ``tokenizers`` library.

A byte-level BPE never merges across the pieces of its split pattern, and a
piece always starts at a space that is followed by a non-space. Texts are
therefore cut at those spaces and each distinct chunk is encoded once per
worker; its ids are reused wherever the chunk recurs. The result equals
encoding the whole text.
"""

from __future__ import annotations

import os
import re

import regex
from tokenizers import Tokenizer

#: Split pattern of the byte-level BPE vocabulary.
PIECE_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Distinct words a worker remembers before it starts over, if not told otherwise; bounds its memory.
CACHE_ENTRIES = 800_000

#: Marks that often end a word; each is a piece of its own there.
_MARKS = frozenset(",.;:!?")
_PIECES = regex.compile(PIECE_PATTERN)
_CUT = re.compile(r" (?=\S)")
_SPACE_RUN = re.compile(r" (?:\s|$)")
#: Control characters on which Unicode libraries disagree whether they are white space.
_UNSURE = re.compile("[\x1c-\x1f\x85᠎​﻿]")


def _byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    table = {b: chr(b) for b in plain}
    others = (b for b in range(256) if b not in table)
    return table | {b: chr(0x100 + i) for i, b in enumerate(others)}


class BpeEncoder(dict):
    """Maps a word to the token ids of " word", as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__()
        self.most_words = CACHE_ENTRIES
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark tasks already fill the cores
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._model = self._tokenizer.model
        self._alphabet = _byte_alphabet()
        self._packed = [i.to_bytes(4, "little") for i in range(self._tokenizer.get_vocab_size())]
        self._bare: dict[str, bytes] = {}  # pieces without a space before them
        self._marks = {mark: self._piece(mark) for mark in _MARKS}

    def _piece(self, piece: str) -> bytes:
        word = piece.encode().decode("latin-1").translate(self._alphabet)
        packed = self._packed
        return b"".join([packed[t.id] for t in self._model.tokenize(word)])

    def _pieces(self, text: str) -> bytes:
        bare = self._bare
        return b"".join([self[p[1:]] if p[0] == " " and len(p) > 1 and p[1] != " " else
                         bare.get(p) or self._bare_piece(p) for p in _PIECES.findall(text)])

    def _bare_piece(self, piece: str) -> bytes:
        ids = self._piece(piece)
        if len(piece) < 32:
            if len(self._bare) >= CACHE_ENTRIES // 8:
                self._bare.clear()
            self._bare[piece] = ids
        return ids

    def __missing__(self, chunk: str) -> bytes:
        if chunk.isalpha():
            ids = self._piece(" " + chunk)
        elif chunk[-1:] in _MARKS and chunk[:-1].isalpha():
            ids = self[chunk[:-1]] + self._marks[chunk[-1]]
        else:
            pieces = _PIECES.findall(" " + chunk)
            ids = self._piece(pieces[0]) if len(pieces) == 1 else self._pieces(" " + chunk)
        if len(chunk) < 32:
            if len(self) >= self.most_words:
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; empty for an empty or missing text."""
        if not text:
            return b""
        if _UNSURE.search(text):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            return b"".join(i.to_bytes(4, "little") for i in ids)
        chunks = _CUT.split(text) if _SPACE_RUN.search(text) else text.split(" ")
        if text[0] == " " and not chunks[0]:
            head = b""
        else:
            head = self._pieces(chunks[0])
        return head + b"".join(map(self.__getitem__, chunks[1:]))


_ENCODERS: dict[int, BpeEncoder] = {}


def encoder_for(tokenizer_json: str, most_words: int = CACHE_ENTRIES) -> BpeEncoder:
    """This worker's encoder for a tokenizer, kept between tasks so its words stay known, ``most_words`` at most."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = BpeEncoder(tokenizer_json)
    _ENCODERS[key].most_words = most_words
    return _ENCODERS[key]


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON, read by the calling process and sent along with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


