"""Byte-level BPE encoding of whole texts with character positions, and exact decoding.

A byte-level vocabulary holds byte strings. The ``tokenizers`` library works on characters, so a
printable character stands for each byte; decoding reverses that table. Tokens may begin or end
inside a character: positions then name the character they begin in, and decoding puts bytes
together before it reads characters.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from kestrel.llm.tokens import PIECE_PATTERN
from kestrel.llm.words import blocks, text_bytes

#: Bytes of text whose distinct words are looked up together.
BLOCK_BYTES = 2_000_000
#: Distinct words a worker remembers before it starts over; bounds its memory.
KNOWN_WORDS = 300_000


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it is printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def tokenizer_of_ranks(ranks: bytes) -> str:
    """The JSON of a ``tokenizers`` BPE that encodes by the ranks in a .tiktoken file's content.

    Neighbours merge whenever their bytes together are a token, the lowest rank first, so every
    way to cut a token into two others is a merge with that token's rank.
    """
    character = byte_characters()
    rank_of = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    name = {token: "".join(character[b] for b in token) for token in rank_of}
    merges = [(name[token[:cut]], name[token[cut:]]) for token in sorted(rank_of, key=rank_of.get)
              for cut in range(1, len(token)) if token[:cut] in name and token[cut:] in name]
    tokenizer = Tokenizer(models.BPE({name[token]: rank for token, rank in rank_of.items()}, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(PIECE_PATTERN), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer.to_str()


#: Bytes after a space that surely begin a word: no white space, nor the first byte of any.
_BEGINS_WORD = np.ones(256, bool)
_BEGINS_WORD[[*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False


@dataclass
class Encoded:
    """Token ids of several texts; those of text ``i`` are at ``first[i]`` to ``first[i + 1]``.

    ``start`` is the character each token begins in, ``split`` whether it begins after that
    character's first byte.
    """

    ids: np.ndarray
    start: np.ndarray
    split: np.ndarray
    first: np.ndarray


class ByteCodec:
    """Encodes and decodes batches of texts with one tokenizer."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark tasks already fill the cores
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        byte = {ord(c): b for b, c in enumerate(byte_characters())}
        names = sorted(self._tokenizer.get_vocab().items(), key=lambda item: item[1])
        self._tokens = pa.array([name.translate(byte).encode("latin-1") for name, _ in names], pa.large_binary())
        self._lengths = np.diff(np.frombuffer(self._tokens.buffers()[1], np.int64)[:len(names) + 1])
        self._known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[str], heads: list[str]) -> None:
        """Remember the packed ids of new words, and of ``heads`` that begin a text.

        Words begin with their space, so they are encoded as one text, which is much faster, and
        cut apart by their lengths in bytes.
        """
        self._known.update((head, self._ids(head).tobytes()) for head in heads)
        ids = self._ids("".join(words))
        ends = np.cumsum([len(w.encode()) for w in words])
        bounds = 4 * np.searchsorted(np.cumsum(self._lengths[ids]), ends, side="right")
        packed, before = ids.tobytes(), 0
        for word, end in zip(words, bounds.tolist()):
            self._known[word] = packed[before:end]
            before = end

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode whole texts; null is empty.

        A token never spans a space that begins a word, so the texts are cut there and each
        distinct word is encoded once.
        """
        data, offsets = text_bytes(texts)
        if not len(data):
            none = np.zeros(0, np.uint32)
            return Encoded(none, none, none.astype(bool), np.zeros(len(offsets), np.int64))
        cut = np.zeros(len(data), bool)
        cut[:-1] = (data[:-1] == 0x20) & _BEGINS_WORD[data[1:]]
        full = offsets[1:] > offsets[:-1]
        cut[offsets[1:][full] - 1] = False  # what follows is another text
        cut[offsets[:-1][full]] = True
        begins = np.append(np.flatnonzero(cut), len(data))
        words = pa.Array.from_buffers(pa.large_binary(), len(begins) - 1, [None, pa.py_buffer(begins), pa.py_buffer(data)]).dictionary_encode()
        if len(self._known) > KNOWN_WORDS:
            self._known.clear()
        distinct = words.dictionary.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        heads = {distinct[i] for i in words.indices.to_numpy()[np.searchsorted(begins, offsets[:-1][full])]}
        self._learn([w for w in distinct if w not in self._known and w not in heads], [w for w in heads if w not in self._known])
        found = [self._known[w] for w in distinct]
        bounds = np.cumsum([0, *map(len, found)]) // 4
        lists = pa.LargeListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(found), "<u4")))
        taken = lists.take(words.indices)
        ids = taken.values.to_numpy()
        first = taken.offsets.to_numpy()[np.searchsorted(begins, offsets)]
        lengths = self._lengths[ids]
        place = np.cumsum(lengths) - lengths  # of each token's first byte
        leads = (data & 0xC0) != 0x80
        character = np.cumsum(leads)
        before = np.append(0, character)[offsets[:-1]]  # characters of all texts before
        start = character[place] - 1 - np.repeat(before, np.diff(first))
        return Encoded(ids, start.astype(np.uint32), ~leads[place], first)

    def decode(self, ids: np.ndarray, first: np.ndarray) -> pa.Array:
        """The bytes of each run of ids; an id that the vocabulary lacks is an error."""
        joined = self._tokens.take(pa.array(ids))
        places = np.frombuffer(joined.buffers()[1], np.int64)[:len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(places[first]), joined.buffers()[2]])


@lru_cache(maxsize=1)
def codec_for(tokenizer_json: str) -> ByteCodec:
    """This worker's codec for a tokenizer, kept between tasks."""
    return ByteCodec(tokenizer_json)


def _packed(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """Each run of values as little-endian unsigned 32-bit integers."""
    return pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(first * 4), pa.py_buffer(values.astype("<u4"))])


def encode_texts(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: a row per input row with id_col, n_tokens, n_split, ids and starts.

    ids and starts are binary, little-endian unsigned 32-bit integers: the token ids, and the
    character that each begins in. n_split counts the tokens that begin inside a character. Null
    and empty texts have no tokens; an empty table gives an empty result. Repeated rows and ids
    keep a row each; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(tokenizer_json)
        for batch in batches:
            for part in blocks(batch, "text", BLOCK_BYTES):
                found = codec.encode(part.column("text"))
                n_split = np.diff(np.append(0, np.cumsum(found.split))[found.first])
                yield pa.record_batch([part.column("id"), pa.array(np.diff(found.first)), pa.array(n_split.astype(np.int64)),
                                       _packed(found.ids, found.first).cast(pa.binary()), _packed(found.start, found.first).cast(pa.binary())],
                                      names=["id", "n_tokens", "n_split", "ids", "starts"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, f"id {kind}, n_tokens long, n_split long, ids binary, starts binary").withColumnRenamed("id", id_col))


def decode_ids(rows: DataFrame, tokenizer_json: str, ids_col: str = "ids") -> DataFrame:
    """All columns of ``rows`` and ``decoded``: the bytes that the token ids in ``ids_col`` stand for.

    ids are packed as ``encode_texts`` does. Ids of a whole text give its exact UTF-8 bytes. A part
    of them may begin or end inside a character; ``make_valid_utf8`` then replaces the incomplete
    ones. Null ids give empty bytes. An existing column ``decoded`` is replaced.
    """
    kept = [f for f in rows.schema.fields if f.name != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(tokenizer_json)
        for batch in batches:
            for part in blocks(batch, ids_col, BLOCK_BYTES):
                packed = part.column(ids_col).fill_null(b"")
                first = np.cumsum([0, *pc.binary_length(packed).to_numpy()]) // 4
                decoded = codec.decode(np.frombuffer(b"".join(packed.to_pylist()), "<u4"), first).cast(pa.binary())
                yield pa.record_batch([*(part.column(f.name) for f in kept), decoded], names=[*(f.name for f in kept), "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return rows.select(*(f"`{f.name}`" for f in kept)).mapInArrow(run, f"{fields}, decoded binary")
