"""Byte-level BPE against the tiktoken library, on texts made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from kestrel.llm import byte_bpe, queries
from kestrel.llm.language_model import read_ranks
from kestrel.llm.tokens import PIECE_PATTERN

ODD = [None, "", "  \n\t", "a", " ", "x" * 5_000, "<|endoftext|>", "a\x1c b\x85  c", "日本 😀!", "don't  stop\r\n  now "]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    tokens = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("test", pat_str=PIECE_PATTERN, mergeable_ranks=tokens, special_tokens={})


def _texts():
    rnd = random.Random(6)
    return ODD + ["".join(rnd.choices(" \n\ta1é,.'s 日 　“😀", k=rnd.randint(0, 25))) for _ in range(2_000)]


def test_ids_positions_and_bytes_equal_the_library(spark, ranks, library):
    tokenizer = byte_bpe.tokenizer_of_ranks(ranks)
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(_texts())], "doc_id long, text string, id string, decoded string")
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, tokenizer), tokenizer).orderBy("doc_id").collect()
    for r, text in zip(got, _texts(), strict=True):
        ids = library.encode_ordinary(text or "")
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids), repr(text)
        assert np.frombuffer(r.starts, "<u4").tolist() == library.decode_with_offsets(ids)[1]
        assert r.decoded == (text or "").encode()
        assert r.n_split == sum(library.decode_single_token_bytes(i)[0] & 0xC0 == 0x80 for i in ids)
    assert byte_bpe.encode_texts(docs.limit(0), tokenizer).collect() == []


def test_parts_of_characters_decode_to_their_bytes(spark, ranks, library):
    ids = library.encode_ordinary("x 東")
    halves = [np.array(part, "<u4").tobytes() for part in (ids[:-1], ids[-1:])] + [None]
    got = byte_bpe.decode_ids(spark.createDataFrame([(i, p) for i, p in enumerate(halves)], "part int, ids binary"), byte_bpe.tokenizer_of_ranks(ranks))
    a, b, none = got.orderBy("part").selectExpr("decoded", "make_valid_utf8(cast(decoded as string)) as text").collect()
    assert a.decoded + b.decoded == "x 東".encode() and none.decoded == b""
    assert a.text.startswith("x ") and "�" in b.text


def test_words_are_forgotten_in_time(ranks, library, monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(byte_bpe, "KNOWN_WORDS", 3)
    codec = byte_bpe.ByteCodec(byte_bpe.tokenizer_of_ranks(ranks))
    for text in ("ba be bi bo bu", "ba be", "bi bo ku ba"):
        assert codec.encode(pa.array([text])).ids.tolist() == library.encode_ordinary(text)


def test_round_trip_query(spark, library, tmp_path):
    spark.createDataFrame(list(enumerate(_texts()[:60])), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for r in queries.document_round_trip(spark, str(tmp_path)).collect():
        text = _texts()[r.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
