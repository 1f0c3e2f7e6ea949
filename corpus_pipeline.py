"""Prepares a document corpus for training: from raw documents to packed token sequences.

STAGES lists the steps in order. Each takes all rows that the one before kept,
and its result is written before the next one reads it, so a lost executor
never costs more than the stage at hand. Once a stage is done, everything
written for it is deleted, so that no personal data is left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.decontamination import find_benchmark_passages
from kestrel.llm.language_id import UNKNOWN, fit_language_model, identify_language
from kestrel.llm.near_duplicates import near_duplicates
from kestrel.llm.packing import pack_pieces, token_pieces
from kestrel.llm.pseudonyms import pseudonymise
from kestrel.llm.queries import byte_tokenizer, pseudonym_key
from kestrel.llm.stages import stored, temporary_tables
from kestrel.plans.dataset import load


#: Tells rows apart, as document ids may be null or repeated; stays with a row up to packing.
ROW = "_row"
#: Words whose token ids a worker remembers: few, as the memory stays taken while other steps run.
PACKING_WORDS = 200_000


def _with_rows(docs: DataFrame) -> DataFrame:
    """The documents with their row numbers, written first if they have none yet, so that the numbers stay."""
    return docs if ROW in docs.columns else stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any text in a language; lang becomes the predicted one."""
    found = identify_language(docs, fit_language_model(docs)).where(f"lang_pred != '{UNKNOWN}'")
    return found.withColumn("lang", found["lang_pred"]).select(*docs.columns, F.monotonically_increasing_id().alias(ROW))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; one without an id only if all are."""
    docs = _with_rows(docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    kept = (docs.select("doc_id", ROW).join(near_duplicates(docs, ROW), ROW)
            .groupBy("component_id").agg(F.min(order).alias("first")).select(f"first.{ROW}"))
    return docs.join(kept, ROW, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    docs = _with_rows(docs)
    found = find_benchmark_passages(docs, load(spark, data_dir, "benchmark"), ROW)
    return docs.join(found.select(ROW).distinct(), ROW, "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data; no document is dropped."""
    return pseudonymise(docs, pseudonym_key()).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents as pieces of sequences of 1024 tokens."""
    return pack_pieces(token_pieces(docs, byte_tokenizer(), most_words=PACKING_WORDS)).drop("ids_crc32")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder; the last stage's result."""
    docs, before = load(spark, data_dir, "documents"), []
    for name, stage in STAGES:
        with temporary_tables(spark) as tables:
            tables += before
            docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
            before = [tables.pop()]
    return docs
