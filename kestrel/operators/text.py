"""Text operators: tokens, word counts, corpus totals and approximate counts.

Token extraction is one JVM regex per line (``regexp_extract_all``), so it
stays inside whole-stage code generation; counting is a ``groupBy`` whose
partial aggregation combines repeated words inside each task before the
shuffle, which keeps very frequent words from becoming a hot key.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.text import tokens


def tokenize(df: DataFrame, col: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token occurrence: the kept columns, 1-based ``position`` and ``word``."""
    return (
        df.select(*keep, F.posexplode(tokens(col)).alias("pos", "word"))
        .select(*keep, (F.col("pos") + 1).cast("int").alias("position"), "word")
    )


def words(df: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """The token stream without positions (cheaper than ``tokenize`` when order is unused)."""
    return df.select(*keep, F.explode(tokens(col)).alias("word"))


def word_count(df: DataFrame, col: str = "value") -> DataFrame:
    """(word, n): occurrences of each distinct token over all rows."""
    return words(df, col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_by(df: DataFrame, key: str, col: str = "value") -> DataFrame:
    """(key, word, n): token counts per value of ``key`` (e.g. per file)."""
    return words(df, col, keep=(key,)).groupBy(key, "word").agg(F.count(F.lit(1)).alias("n"))


def top_k(df: DataFrame, score: str, k: int = 100, tiebreak: tuple[str, ...] = ()) -> DataFrame:
    """The k rows with the highest ``score``, ties broken by ``tiebreak`` ascending.

    Planned as a per-task top-k followed by a merge of k rows per task
    (TakeOrderedAndProject), so no full sort or single-task gather happens.
    """
    return df.orderBy(F.col(score).desc(), *[F.col(c).asc() for c in tiebreak]).limit(k)


def corpus_stats(df: DataFrame, col: str = "value") -> DataFrame:
    """One row: lines, lines without tokens, token occurrences and distinct tokens.

    One scan: every line yields its tokens, or a single null token when blank;
    the per-word aggregate also counts first positions, which is one per line.
    """
    per_word = (
        df.select(F.posexplode_outer(tokens(col)).alias("pos", "word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"),
             F.count_if(F.coalesce(F.col("pos") == 0, F.lit(True))).alias("n_first"))
    )
    is_word = F.col("word").isNotNull()
    return per_word.agg(
        F.coalesce(F.sum("n_first"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.sum(F.when(~is_word, F.col("n"))), F.lit(0)).cast("long").alias("n_blank"),
        F.coalesce(F.sum(F.when(is_word, F.col("n"))), F.lit(0)).cast("long").alias("n_tokens"),
        F.count_if(is_word).cast("long").alias("n_words"),
    )


def approx_distinct_words(df: DataFrame, col: str = "value", rsd: float = 0.01) -> DataFrame:
    """One row: HyperLogLog++ estimate of the number of distinct tokens.

    Each task keeps a fixed-size sketch; sketches merge, so the estimate does
    not depend on how the input is split or ordered beyond its error bound.
    """
    return words(df, col).agg(F.approx_count_distinct("word", rsd).cast("long").alias("n_words_est"))


def approx_top_words(df: DataFrame, col: str = "value", support: float = 0.0015,
                     capacity: int = 10_000) -> DataFrame:
    """Frequent tokens with approximate counts, from a mergeable sketch of bounded size.

    The sketch tracks ``capacity`` tokens; its estimates are off by a small
    share of the total token count T that shrinks with ``capacity``. Rows whose
    estimate reaches ``support * T`` are returned as (word, n_est); there can be
    1 / support of them at most.
    """
    most = math.ceil(1.5 / support)
    top = words(df, col).agg(F.expr(f"approx_top_k(word, {most}, {max(capacity, most)})").alias("top"),
                             F.count("word").alias("total"))
    return (
        top.select("total", F.inline("top").alias("word", "n_est"))
        .where(F.col("n_est") >= F.col("total") * F.lit(support))
        .select("word", F.col("n_est").cast("long").alias("n_est"))
    )


def keywords(counts: DataFrame, key: str, k: int = 10) -> DataFrame:
    """(key, word, n, score): the k words that best set each value of ``key`` apart from the others.

    ``counts`` holds (key, word, n). A word scores its count times the logarithm of how many times
    more values of ``key`` there are than values that hold it. Scores are compared to nine places,
    ties go to the smaller word. Words that all values hold are never keywords.
    """
    spread = counts.groupBy("word").agg(F.count("*").alias("holders"))
    total = counts.agg(F.countDistinct(key).alias("keys"))
    scored = (counts.join(spread, "word").crossJoin(F.broadcast(total)).where("holders < keys")
              .withColumn("score", F.col("n") * F.log(F.col("keys") / F.col("holders"))))
    place = F.row_number().over(Window.partitionBy(key).orderBy(F.round("score", 9).desc(), "word"))
    return scored.withColumn("place", place).where(F.col("place") <= k).select(key, "word", "n", "score")
