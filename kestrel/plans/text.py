"""Text jobs over a dataset folder holding the ``text_lines`` table.

``text_lines`` holds one row per stored line (line_id, file, line_no,
value). Report jobs write 'word TAB n' lines to a fresh run folder and read
them back, so the returned rows are exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import text as ops
from kestrel.plans.dataset import load
from kestrel.session import new_run_dir
from kestrel.sources.tables import rewritten
from kestrel.sources.text import write_lines


def read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored line exactly as stored, blank lines included."""
    return load(spark, data_dir, "text_lines").select("line_id", "file", "line_no", "value")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence: line_id, 1-based position, word."""
    return ops.tokenize(load(spark, data_dir, "text_lines"))


def word_count_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Count every token of the corpus and write 'word TAB n' report lines.

    The result is read back from the written report (tokens never contain a
    tab or line break, so the round trip is exact).
    """
    out = output_dir or new_run_dir(spark, "word-count")
    counts = ops.word_count(load(spark, data_dir, "text_lines"))
    write_lines(counts.select(F.concat_ws("\t", "word", F.col("n").cast("string")).alias("line")),
                f"{out}/report")
    return read_word_count_report(spark, f"{out}/report")


def read_word_count_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse 'word TAB n' report lines back into (word, n)."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(parts[0].alias("word"), parts[1].cast("long").alias("n"))


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent tokens, ties by word ascending."""
    return ops.top_k(ops.word_count(load(spark, data_dir, "text_lines")), "n", k, ("word",))


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per source file."""
    return ops.word_count_by(load(spark, data_dir, "text_lines"), "file")


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that best set each file apart from the others."""
    return ops.keywords(rewritten(word_count_by_file(spark, data_dir), "word-counts"), "file")


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, blank lines, token occurrences and distinct tokens."""
    return ops.corpus_stats(load(spark, data_dir, "text_lines"))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct token count."""
    return ops.approx_distinct_words(load(spark, data_dir, "text_lines"))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent tokens (at least ~0.15% of all tokens) with approximate counts."""
    return ops.approx_top_words(load(spark, data_dir, "text_lines"))


# ---- expected-result SQL (DuckDB) -------------------------------------------------

_TOKENS_SQL = r"""
SELECT line_id, file, regexp_extract_all(value, '[^ \t\n\r\f]+') AS toks FROM text_lines
"""

READ_TEXT_LINES_SQL = "SELECT line_id, file, line_no, value FROM text_lines"

TOKENIZE_SQL = f"""
SELECT line_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS position, unnest(toks) AS word
FROM ({_TOKENS_SQL}) t
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest(toks) AS word FROM ({_TOKENS_SQL}) t) w GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT word, n FROM ({WORD_COUNT_SQL}) c ORDER BY n DESC, word LIMIT 100
"""

WORD_COUNT_BY_FILE_SQL = f"""
SELECT file, word, count(*) AS n
FROM (SELECT file, unnest(toks) AS word FROM ({_TOKENS_SQL}) t) w
GROUP BY file, word
"""

FILE_KEYWORDS_SQL = f"""
WITH c AS ({WORD_COUNT_BY_FILE_SQL}),
     s AS (SELECT file, word, n, n * ln((SELECT count(DISTINCT file) FROM c) / count(*) OVER (PARTITION BY word)) AS score FROM c)
SELECT file, word, n, score FROM s WHERE score > 0
QUALIFY row_number() OVER (PARTITION BY file ORDER BY round(score, 9) DESC, word) <= 10
"""

CORPUS_STATS_SQL = f"""
SELECT (SELECT count(*) FROM text_lines) AS n_lines,
       (SELECT count(*) FROM ({_TOKENS_SQL}) t WHERE len(toks) = 0) AS n_blank,
       (SELECT coalesce(sum(len(toks)), 0) FROM ({_TOKENS_SQL}) t) AS n_tokens,
       (SELECT count(*) FROM ({WORD_COUNT_SQL}) c) AS n_words
"""
