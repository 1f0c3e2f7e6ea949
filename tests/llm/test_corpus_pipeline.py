"""Stages of the corpus preparation on made-up documents without ids."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline
from kestrel.session import checkpoint_root


def _texts(count):
    rnd = random.Random(11)
    return [" ".join("".join(rnd.choices("abdegiklmnorstu", k=6)) for _ in range(60)) for _ in range(count)]


def test_documents_without_id_are_kept_once(spark):
    a, b, c, d = _texts(4)
    docs = spark.createDataFrame([(None, a), (None, b), (None, b + " end"), (5, c), (None, c), (4, c), (6, d), (None, None)], "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, (r.text or "").removesuffix(" end")) for r in got) == sorted([(0, a), (0, b), (4, c), (6, d), (0, "")])


def test_benchmark_leaks_without_id_are_dropped(spark, tmp_path):
    a, b, c, passage = _texts(4)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, a), (None, f"{b} {passage}"), (3, c)], "doc_id long, text string")
    got = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(r.text for r in got) == sorted([a, c])


def test_whole_run_on_made_up_documents(spark, tmp_path):
    """One near copy, one leak and one text without letters go; personal data is replaced, also in what stays on disk."""
    a, b, c, passage = _texts(4)
    address = "jane.made-up@mail.example.com"
    docs = [(1, f"{a} {address}"), (2, f"{a} {address} end"), (3, f"{b} {passage}"), (4, c), (5, "12 34"), (6, None)]
    spark.createDataFrame([(i, t, "en") for i, t in docs], "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in got} == {1, 4}
    assert len({(r.sequence_id, r.offset) for r in got}) == len(got)
    assert [name.split("-")[0] for name in set(os.listdir(root)) - before] == ["packing"]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        text = Tokenizer.from_str(file.read()).decode(next(list(r.ids) for r in got if r.doc_id == 1))
    assert text.startswith(a) and address not in text and "@" in text
