"""Stored graph tables, so ranking jobs can start from them instead of the dump.

A stored graph is a folder with one parquet table per name: ``adjacency``
(name, links), ``vertices`` (name, id), ``dangling`` (id, name), ``matrix``
(row, col, weight) and ``ranks`` (id, rank); any subset may be present.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kestrel.sources.tables import read_table, write_tables

GRAPH_TABLES = ("adjacency", "vertices", "dangling", "matrix", "ranks")


def write_graph(tables: dict[str, DataFrame], path: str) -> dict[str, str]:
    """Write each named graph table to its own folder under ``path``."""
    unknown = set(tables) - set(GRAPH_TABLES)
    if unknown:
        raise ValueError(f"unknown graph tables {sorted(unknown)}: use {GRAPH_TABLES}")
    return write_tables(tables, path)


def read_graph(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The graph tables stored under ``path``, by name (missing ones are left out)."""
    found = {}
    for name in GRAPH_TABLES:
        try:
            found[name] = read_table(spark, path, name)
        except AnalysisException:
            continue
    return found
