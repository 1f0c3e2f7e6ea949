"""Page dumps: one ``name:xhtml`` record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.text import read_lines


def split_pages(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Split each dump line at its first colon into ``name`` and ``html``.

    Neither part is trimmed or decoded. Lines without a colon (including empty
    ones) give no row; repeated names stay separate rows.
    """
    line = F.col(line_col)
    pos = F.instr(line, ":")
    return (
        lines.where(pos > 0)
        .select(*keep,
                F.substring(line, F.lit(1), pos - F.lit(1)).alias("name"),
                F.substring(line, pos + F.lit(1), F.length(line)).alias("html"))
    )


def read_page_dump(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Pages from dump files (plain or bz2), with a stable per-line ``line_id``.

    ``line_id`` is made from the file and the line's offset inside the read
    partition, so it is unique but not dense.
    """
    lines = read_lines(spark, path, with_file=True).withColumn(
        "line_id", F.monotonically_increasing_id())
    return split_pages(lines, line_col="value", keep=("line_id",))


def read_pages(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Page records (line_id, name, html) from dump files; lines without a colon are skipped."""
    return read_page_dump(spark, path)
