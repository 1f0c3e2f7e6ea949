"""From a page dump to an adjacency table of article links.

Order of work: the cheap name filter runs first and only the needed columns
reach the Python XML scan (the one step that runs Python on executors);
link resolution is JVM-side array code, and no step shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.links import article_name
from kestrel.functions.shipping import ship_by_value
from kestrel.operators import xml_links
from kestrel.session import parse_partitions

ARTICLE_NAME_PATTERN = "^([^~]+)$"


def filter_pages(pages: DataFrame, pattern: str = ARTICLE_NAME_PATTERN) -> DataFrame:
    """Records naming an article page: non-empty names without '~'."""
    return pages.where(F.col("name").rlike(pattern))


def extract_links(pages: DataFrame, partitions: int | None = None, with_text: bool = False) -> DataFrame:
    """(line_id, name, n_chars, hrefs, well_formed) per page, by a strict XML scan.

    ``hrefs`` are the anchor targets inside the content scope in document
    order, null when the page is not well-formed XML. ``partitions`` deals the
    pages out before the scan; by default the session setting decides. With
    ``with_text`` the same scan adds ``text``, the content scope's character data with
    a line feed for each tag and comment.
    """
    ship_by_value(xml_links)
    narrow = pages.select("line_id", "name", "html", F.length("html").alias("n_chars"))
    partitions = partitions or parse_partitions(pages.sparkSession)
    if partitions and not pages.isStreaming:
        narrow = narrow.repartition(partitions)
    if with_text:
        return narrow.mapInArrow(xml_links.scan_batches_with_text, f"{xml_links.OUTPUT_SCHEMA}, text string")
    return narrow.mapInArrow(xml_links.scan_batches, xml_links.OUTPUT_SCHEMA)


def resolve_links(hrefs: DataFrame) -> DataFrame:
    """One row per harvested href: line_id, position, href and the page it names (or null)."""
    return (
        hrefs.where(F.col("well_formed"))
        .select("line_id", F.posexplode("hrefs").alias("pos", "href"))
        .select("line_id", (F.col("pos") + 1).cast("int").alias("position"), "href",
                article_name(F.col("href")).alias("link"))
    )


def build_adjacency(hrefs: DataFrame) -> DataFrame:
    """Well-formed pages with their ordered article links (repeats, self-links, ghosts kept)."""
    links = F.filter(F.transform("hrefs", lambda h: article_name(h)), lambda x: x.isNotNull())
    return hrefs.where(F.col("well_formed")).select("line_id", "name", links.alias("links"))


def malformed_pages(hrefs: DataFrame) -> DataFrame:
    """Article records whose markup is not well-formed XML, with their size."""
    return hrefs.where(~F.col("well_formed")).select("line_id", "name", "n_chars")


def duplicate_page_names(adjacency: DataFrame) -> DataFrame:
    """Names held by more than one well-formed record."""
    return (
        adjacency.groupBy("name").agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )
