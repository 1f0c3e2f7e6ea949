"""Full-text search over a page dump: an inverted index laid out by term.

A page's text is the character data of its content block. A term is a maximal run of letters,
combining marks and digits in lower case, and every tag or comment ends one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import links as lk
from kestrel.plans.graph import PageGraph, content_pages
from kestrel.session import new_run_dir
from kestrel.sources.tables import read_table, write_table

TERM_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def term_counts(pages: DataFrame) -> DataFrame:
    """(term, name, rank, n) from (name, rank, text) rows; records of one name are added up.

    Rows hashed by name stay where they are, as all terms of a page are counted there.
    """
    terms = F.regexp_extract_all("text", F.lit(TERM_PATTERN), F.lit(0))
    return (pages.select("name", "rank", F.explode(terms).alias("term"))
            .groupBy("name", "rank", F.lower("term").alias("term")).agg(F.count("*").alias("n")))


def write_search_index(index: DataFrame, folder: str) -> DataFrame:
    """Store (term, name, n, rank) so that each term's pages lie together, the highest rank first.

    Files hold ranges of terms, and their statistics tell which range. A filter on ``term`` thus
    reads one term's part of the index. A term on very many pages spans several files.
    """
    laid = index.repartitionByRange("term", F.col("rank").desc(), "name")
    write_table(laid.sortWithinPartitions("term", F.col("rank").desc(), "name"), folder, "index")
    return read_table(index.sparkSession, folder, "index")


def search_index_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """For every term of the dump, the pages that hold it, how often, and each page's rank.

    The markup is parsed once, for links and text alike.
    """
    out = output_dir or new_run_dir(spark, "search-index")
    scanned = lk.extract_links(content_pages(spark, data_dir), with_text=True).where("well_formed")
    write_table(scanned, out, "pages")
    pages = read_table(spark, out, "pages")
    ranks, names, _ = PageGraph(lk.build_adjacency(pages)).ranks("standard")
    ranked = ranks.join(names, "id").select("name", "rank")
    index = term_counts(pages.select("name", "text").join(ranked, "name"))
    return write_search_index(index.select("term", "name", "n", "rank"), out)


def pages_with_term(index: DataFrame, term: str) -> DataFrame:
    """Pages of a stored index that hold ``term`` (in any case), the highest rank first."""
    return index.where(F.col("term") == F.lower(F.lit(term))).orderBy(F.col("rank").desc(), "name")
