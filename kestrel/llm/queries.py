"""The language-data operators over a dataset folder, with their production parameters."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.byte_bpe import decode_ids, encode_texts, tokenizer_of_ranks
from kestrel.llm.decontamination import find_benchmark_passages
from kestrel.llm.embedding_duplicates import near_duplicate_vectors
from kestrel.llm.grams import sample_by_class
from kestrel.llm.language_id import fit_language_model, identify_language
from kestrel.llm.language_model import read_ranks, score_texts
from kestrel.llm.near_duplicates import near_duplicates
from kestrel.llm.packing import pack_pieces, token_pieces
from kestrel.llm.pseudonyms import pseudonymise
from kestrel.llm.secrets import KINDS as SECRET_KINDS
from kestrel.llm.secrets import find_secrets
from kestrel.llm.token_store import checksums, read_token_store, write_token_store
from kestrel.llm.tokens import read_tokenizer
from kestrel.llm.toxicity import SAMPLE_PER_CLASS, fit_toxicity, score_toxicity
from kestrel.plans.dataset import load
from kestrel.session import new_run_dir


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles."""
    return near_duplicates(load(spark, data_dir, "documents"), width=4)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at cosine 0.9."""
    return near_duplicate_vectors(load(spark, data_dir, "embeddings"))


def _fold(count: int) -> Column:
    """A document's fold, from its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(count))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three of four folds."""
    docs = load(spark, data_dir, "documents")
    model = fit_language_model(docs.where(_fold(4) != 2))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four of five folds."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    labels = load(spark, data_dir, "labels").where(_fold(5) != 0).where("toxic in (0, 1)").select("doc_id", "toxic")
    sample = sample_by_class(labels, F.col("doc_id"), "toxic", SAMPLE_PER_CLASS)  # before the join: few texts move
    scored = score_toxicity(docs, fit_toxicity(docs.join(F.broadcast(sample), "doc_id")))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def byte_tokenizer() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as ORC and describe what the files hold."""
    path = new_run_dir(spark, "token-store")
    write_token_store(load(spark, data_dir, "documents"), path, byte_tokenizer())
    return checksums(read_token_store(spark, path))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of sequences of 1024 tokens."""
    pieces = token_pieces(load(spark, data_dir, "documents"), byte_tokenizer(), keep_ids=False)
    return pack_pieces(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by fixed pattern, their digest, and all spans as text."""
    found = find_secrets(load(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, SECRET_KINDS))

    def listed(least_kind: int) -> Column:
        own = F.filter("spans", lambda s: s.kind < least_kind)
        return F.array_join(F.transform(own, lambda s: F.concat_ws(":", names[s.kind], s.start, s.end)), ",")

    def counted(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{SECRET_KINDS[kind]}")

    counts = [counted(kind) for kind in range(3)]
    return found.select("doc_id", *counts, F.sha2(listed(3).cast("binary"), 256).alias("base_sha256"), listed(4).alias("spans"))


def pseudonym_key() -> bytes:
    """The key in PSEUDONYM_KEY; without it a new random one, which links values within one run only."""
    return os.environ.get("PSEUDONYM_KEY", "").encode()[:64] or secrets.token_bytes(32)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced, and how many values were."""
    return pseudonymise(load(spark, data_dir, "documents").select("doc_id", "text"), pseudonym_key())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, and where."""
    return find_benchmark_passages(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learnt from four of five folds."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    scores = score_texts(load(spark, data_dir, "documents"), ranks, training=_fold(5) != 1)
    return scores.select("doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents by the ranks of the byte-level BPE, decode the ids, and digest both."""
    tokenizer = tokenizer_of_ranks(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    tokens = encode_texts(load(spark, data_dir, "documents"), tokenizer).drop("starts")
    return decode_ids(tokens, tokenizer).select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                                                F.sha2("decoded", 256).alias("decoded_sha256"), "n_split")
