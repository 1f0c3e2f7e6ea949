"""Each operator against a brute-force version, an exact round trip or held-out accuracy.

All texts, labels, credentials and personal values here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kestrel.llm import near_duplicates as near_duplicates_
from kestrel.llm import components, language_id, language_model, packing, pseudonyms, secrets, toxicity
from kestrel.llm.components import connected_components
from kestrel.llm.decontamination import common_subsequence, find_benchmark_passages
from kestrel.llm.embedding_duplicates import near_duplicate_vectors
from kestrel.llm.language_model import read_ranks, score_texts, subword_encoder
from kestrel.llm.near_duplicates import near_duplicates
from kestrel.llm.stages import stored
from kestrel.llm.token_store import read_token_store, write_token_store
from kestrel.llm.tokens import BpeEncoder, encoder_for, read_tokenizer
from kestrel.llm.words import split_words
from kestrel.session import new_run_dir

WORDS = "ba be bi bo bu da de di do du ga ge gi go gu ka ke ki ko ku".split()
ODD = [None, "", "  \n\t", "a", "A", " ", "x" * 5_000]
DOCS = "doc_id long, text string, id string, lang string"  # extra columns, one with a name used inside


def _text(rnd, n):
    return " ".join(rnd.choice(WORDS) + rnd.choice(WORDS) for _ in range(n))


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, None, "xx") for i, t in enumerate(texts)], DOCS)


def _roots(n, links):
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(40)] + [(100 + i, 90) for i in range(1, 30)] + [(7, 7)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 90 for i in (90, *range(101, 130))}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_links_to_the_smallest_node_need_no_further_step(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "stored", lambda df, label: written.append(label) or stored(df, label))
    links = spark.createDataFrame([(3, 1), (1, 5), (8, 7), (5, 1)], "a long, b long")
    assert sorted(map(tuple, connected_components(links).collect())) == [(1, 1), (3, 1), (5, 1), (7, 7), (8, 7)]
    assert len(written) == 1


@pytest.mark.parametrize("common", [0.0, 0.9])  # sets that are shared count as common, or none does
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, common):
    monkeypatch.setattr(near_duplicates_, "COMMON_SET", common)
    rnd = random.Random(5)
    texts = list(ODD)
    for _ in range(12):  # families whose members drift apart, so that links form chains
        words = _text(rnd, 120).split()
        for _ in range(12):
            texts.append(" ".join(words))
            for _ in range(2):
                words[rnd.randrange(len(words))] = _text(rnd, 1)
    texts += texts[20:40]

    def shingles(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        return {tuple(w[i:i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set())

    sets = [shingles(t) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    got = near_duplicates(_frame(spark, texts), width=4).orderBy("doc_id").collect()
    assert [r.n_shingles for r in got] == [len(s) for s in sets]
    assert [r.component_id for r in got] == _roots(len(sets), links)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert near_duplicates(_frame(spark, [])).collect() == []


def test_a_pair_is_compared_in_the_first_bucket_it_shares():
    tile = {"bucket": [7, 7], "tile_a": [0, 0], "tile_b": [0, 0], "id": [1, 2], "side": [0, 0], "component": [1, 2], "band": [1, 1],
            "n_shingles": [90, 90], "sketch": [bytes(near_duplicates_.BANDS * near_duplicates_.ROWS)] * 2,  # low bytes agree in every band
            "bands": [[5, 7, *range(100, 134)], [6, 7, *range(200, 234)]]}
    found = near_duplicates_._likely(80)(iter([pa.RecordBatch.from_pydict(tile)]))
    assert [r["partners"] for batch in found for r in batch.to_pylist()] == [[2], []]


def test_vector_links_equal_all_cosines(spark):
    random_ = np.random.default_rng(2)
    centres = random_.standard_normal((20, 16))
    x = np.repeat(centres, 15, axis=0) + 0.32 * random_.standard_normal((300, 16))
    x[5] = x[4] * 1
    rows = [(i, v.tolist(), "b") for i, v in enumerate(x)]
    rows += [(300, None, "b"), (301, [], "b"), (302, [0.0] * 16, "b"), (303, [float("nan")] * 16, "b"), (304, [None] * 16, "b"), (305, [1e200] * 16, "b")]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, bands string")).orderBy("vec_id").collect()
    assert [r.n_links for r in got] == [*(near.sum(axis=1) - 1), 0, 0, 0, 0, 0, 0]
    assert [r.component_id for r in got] == _roots(300, np.argwhere(near).tolist()) + list(range(300, 306))


def test_language_families_and_languages(spark):
    rnd = random.Random(1)
    sounds = {"en": "th sh ing", "de": "sch ung ei", "fr": "eau tion ou", "es": "ción ado ue"}
    texts = [(lang, " ".join("".join(rnd.choices(s.split(), k=3)) for _ in range(30))) for lang, s in sounds.items() for _ in range(40)]
    docs = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(texts)], "doc_id long, text string, lang string")
    model = language_id.fit_language_model(docs.where("doc_id % 2 = 0"))
    got = language_id.identify_language(docs, model).where("doc_id % 2 = 1").collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in got)
    odd = language_id.identify_language(_frame(spark, ODD[:3] + ["123 !?"]), model).collect()
    assert [(r.lang_pred, r.score) for r in odd] == [("und", 0.0)] * 4


def test_unseen_misspellings_are_toxic():
    rnd = random.Random(3)
    texts = [_text(rnd, 40) for _ in range(300)]
    bad = [i % 3 == 0 for i in range(300)]
    texts = [t + rnd.choice([" stupid", " pathetic!", " Worthless"]) if b else t for t, b in zip(texts, bad)]
    model = toxicity.train(pa.array(texts), np.array(bad, float))

    def score(*t):
        return toxicity.document_scores(model.gram_scores(), model.bias, toxicity.split_words(pa.array(t, pa.string())))

    assert (score(_text(rnd, 60) + " stupiid", "pathetik " + _text(rnd, 60)) > 0.5).all()
    assert (score(_text(rnd, 60), None, "", "  ") < 0.5).all()


def test_benchmark_passages_also_reworded(spark):
    rnd = random.Random(4)
    items = [_text(rnd, n) for n in range(15, 55, 2)]
    reworded = items[3].split()
    reworded[2:4] = ["zz"]
    docs = [_text(rnd, 300) for _ in range(40)] + ODD
    docs[1] += " " + items[0].upper()
    docs[2] = items[5] + "\n" + docs[2]
    docs[3] += " " + " ".join(reworded) + " " + _text(rnd, 100)
    bench = spark.createDataFrame([*enumerate(items), (98, None), (99, " ")], "item_id long, text string")
    got = find_benchmark_passages(_frame(spark, docs), bench).collect()
    in_blocks = find_benchmark_passages(_frame(spark, docs), bench, block_length=1_000).collect()
    assert {(r.doc_id, r.item_id) for r in in_blocks} == {(r.doc_id, r.item_id) for r in got}
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 0), (2, 5), (3, 3)]
    assert find_benchmark_passages(_frame(spark, docs), bench.where("item_id > 90")).collect() == []
    assert common_subsequence(np.array([1, 2, 3, 2]), np.array([2, 3, 9, 1, 2])) == 3


def test_encoder_equals_the_library(tokenizer):
    rnd, encoder, library = random.Random(6), BpeEncoder(tokenizer), Tokenizer.from_str(tokenizer)
    library.encode_special_tokens = True
    texts = ["".join(rnd.choices(" \n\ta1é,.'s 日<|>", k=rnd.randint(0, 15))) for _ in range(3_000)]
    for text in [*texts, "a  b", " \n x", "<|endoftext|>", "don't  stop\r\n", "a\x1cb"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_encoder_remembers_no_more_words_than_asked(tokenizer):
    texts = [" ".join(f"word{'abcdefghij'[i]}{'klmnopqrst'[k]}" for i in range(10)) for k in range(10)]
    expected = [BpeEncoder(tokenizer).encode(t) for t in texts]
    encoder = encoder_for(tokenizer, 7)
    assert [encoder.encode(t) for t in texts] == expected and len(encoder) <= 7
    assert encoder_for(tokenizer) is encoder and [encoder.encode(t) for t in texts] == expected and len(encoder) > 7


def test_token_store_round_trip(spark, tokenizer):
    rnd, library = random.Random(7), Tokenizer.from_str(tokenizer)
    texts = ODD + [_text(rnd, rnd.randint(1, 300)) for _ in range(60)]
    path = new_run_dir(spark, "store")
    write_token_store(_frame(spark, texts).orderBy("text"), path, tokenizer)
    before = 0
    for r, text in zip(read_token_store(spark, path).orderBy("doc_id").collect(), texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (r.ids, r.start, r.n_tokens) == (ids, before, len(ids))
        before += len(ids)
    write_token_store(_frame(spark, []), path + "-empty", tokenizer)
    assert read_token_store(spark, path + "-empty").collect() == []


def test_packing_is_gapless_and_complete(spark, tokenizer):
    rnd, library = random.Random(8), Tokenizer.from_str(tokenizer)
    texts = ODD + [_text(rnd, rnd.randint(1, 400)) for _ in range(150)]
    rows = packing.pack_pieces(packing.token_pieces(_frame(spark, texts), tokenizer, 256), 256).collect()
    ids, places = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids.setdefault(r.doc_id, [])) and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        assert r.piece == 0 or r.length == 256
        ids[r.doc_id] += r.ids
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ids == {i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    for own in places.values():
        own.sort()
        assert [a for a, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(own[-1]) <= 256
    assert len(places) <= -(-sum(map(len, ids.values())) // 256) * 1.05 + 1


@pytest.mark.parametrize("lengths,least", [([5, 5, 4, 3, 3], 2), ([10] * 7, 7), ([6, 2, 2] * 9, 9), ([], 0), ([1] * 10, 1)])
def test_packing_plan_fills_exactly(lengths, least):
    plan = packing.packing_plan({n: lengths.count(n) for n in set(lengths)}, 10)
    assert sum(copies for _, copies in plan) == least
    assert sorted(n for p, copies in plan for n in p * copies) == sorted(lengths)


def test_secrets_and_learnt_formats(spark):
    rnd = random.Random(9)
    keys = ["".join(rnd.choices("0123456789abcdef", k=12)) + "".join(rnd.choices("ghijk", k=6)) for _ in range(60)]
    texts = ODD + [f"é password: {k} end" for k in keys[:-1]] + [f"see {keys[-1]} and ordinarywords2x", "AKIAABCDEFGHIJKLMN", "TOKEN='short'"]
    got = secrets.find_secrets(_frame(spark, texts)).orderBy("doc_id").collect()
    assert all(r.spans == [] for r in got[:7])
    assert [tuple(s) for s in got[7].spans] == [(0, 2, 12 + len(keys[0]), keys[0])]
    assert [(s.kind, s.start, s.value) for s in got[-3].spans] == [(3, 4, keys[-1])]
    assert [s.kind for s in got[-2].spans] == [1] and got[-1].spans == []


def test_secrets_in_neighbouring_texts(spark):
    keys = [c * 32 for c in "abcdef12"]
    texts = [*keys[:6], None, keys[6], "", keys[7], "word", "a" * 10, "1" * 10]
    got = secrets.find_secrets(_frame(spark, texts).coalesce(1)).orderBy("doc_id").collect()
    assert [[s.value for s in r.spans] for r in got] == [[t] if t in keys else [] for t in texts]


def test_pseudonyms_keep_format_and_links(spark):
    key = b"test"
    assert sorted(pseudonyms.permute(i, 500, key) for i in range(500)) == list(range(500))
    for value, shape in [("ann.b7@mail3.example.com", r"[a-z]{3}\.[a-z]\d@[a-z]{4}\d\.[a-z]{7}\.com"), ("4111 1111 1111 1111", r"(\d{4} ){3}\d{4}"),
                         ("2020-02-29", r"\d{4}-\d\d-\d\d"), ("10.1.200.7", r"\d\d\.\d\.\d{3}\.\d"), ("+1 (017) 555-7713", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
                         ("DE89 3704 0044 0532 0130 00", r"DE\d\d (\d{4} ){4}\d\d"), ("123-45-6789", r"\d{3}-\d\d-\d{4}")]:
        new, n = pseudonyms.pseudonymise_text(f"x {value}, y", key)
        assert n == 1 and value not in new and re.fullmatch(f"x {shape}, y", new)
        assert pseudonyms.pseudonymise_text(new, key)[1] == 1  # still valid
        assert pseudonyms.pseudonymise_text(value, key)[0] == new[2:-3]  # the same wherever it occurs
    clean = ["4111 1111 1111 1112", "2021-02-30", "300.1.1.1", "v1.2.3", None, ""]
    got = pseudonyms.pseudonymise(_frame(spark, clean), key).orderBy("doc_id").collect()
    assert [(r.text, r.n_replaced) for r in got] == [(t, 0) for t in clean]


@pytest.mark.parametrize("before,value,after", [
    ("", "4111 1111 1111 1111", " 12/25"), ("", "4111 1111 1111 1111", " 123"), ("no 25 ", "4111-1111-1111-1111", ""),
    ("2024 12 ", "4111 1111 1111 1111", " 7"), ("", "DE89 3704 0044 0532 0130 00", " BIC COBADEFFXXX"),
    ("AB12 ", "DE89370400440532013000", " EUR 100"), ("2024 ", "4111 1111 1111 1111", " 2025 2026"),
])
def test_pseudonyms_of_values_next_to_others(before, value, after):
    alone = pseudonyms.pseudonymise_text(value, b"test")[0]
    assert alone != value and pseudonyms.pseudonymise_text(before + value + after, b"test") == (before + alone + after, 1)


@pytest.mark.parametrize("texts", [
    ODD + ["it's  a b a", "12ab \u6771\u4eac \U0001f600", "a"],
    ["a\u00a0 \u00a0 \u00a0b", "\u3000", None, "c\u00a0 \u00a0"],  # white space that belongs to words
    [None, ""],
])
def test_subwords_equal_those_of_each_word_alone(texts):
    encoder = subword_encoder(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    ids, first = encoder.encode(split_words(pa.array(texts, pa.string())))
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    expected = [[i for w in own for i in encoder.encoding.encode_ordinary(" " + w)] + [encoder.end] for own in words]
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == expected


def test_attention_learns_from_every_text(spark, monkeypatch):
    rnd = random.Random(13)
    docs = _frame(spark, [_text(rnd, 4) for _ in range(3_000)])
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    seen, train = spark.sparkContext.accumulator(0), language_model._train

    def watched(*args):
        run = train(*args)

        def counting(batches):
            def counted():
                for batch in batches:
                    seen.add(batch.num_rows)
                    yield batch
            return run(counted())
        return counting

    monkeypatch.setattr(language_model, "_train", watched)
    score_texts(docs, ranks, docs.doc_id >= 0)
    assert seen.value == 3_000


def test_rare_pairs_count_like_frequent_ones(spark, monkeypatch):
    rnd = random.Random(12)
    docs = _frame(spark, [_text(rnd, 40) for _ in range(60)])
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))

    def scores():
        return [r.score for r in score_texts(docs, ranks, docs.doc_id % 5 != 1).orderBy("doc_id").collect()]

    all_frequent = scores()
    monkeypatch.setattr(language_model, "FREQUENT_PAIR", 0.01)
    assert scores() == pytest.approx(all_frequent)


def test_word_baseline_and_model_scores(spark):
    rnd = random.Random(10)
    texts = ODD + [_text(rnd, rnd.randint(1, 80)) for _ in range(150)]
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = _frame(spark, texts)
    got = score_texts(docs, ranks, docs.doc_id % 5 != 1).orderBy("doc_id").collect()
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for t in texts]
    seen = [w for i, own in enumerate(words) if i % 5 != 1 for w in own]
    size = len(seen) + 0.5 * (len(set(seen)) + 1)
    for r, own in zip(got, words, strict=True):
        counts = [seen.count(w) for w in own]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(c > 0 for c in counts), len(seen))
        assert r.base_score == pytest.approx(sum(np.log10((c + 0.5) / size) for c in counts))
        assert r.score < 0
