"""Parquet table storage for job outputs and stored graphs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import new_run_dir


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def write_table(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as parquet to ``folder/name``, replacing earlier output."""
    path = table_path(folder, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def rewritten(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a fresh folder under the checkpoint root, and read back.

    Cuts the lineage like a checkpoint, but the result has the size of its files. A checkpoint keeps
    its plan's estimate, and where a loop joins a table with itself that grows beyond all bounds.
    """
    folder = new_run_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write several tables, each to its own folder under ``folder``."""
    return {name: write_table(df, folder, name) for name, df in tables.items()}


def write_predictions(predictions: DataFrame, path: str, single_file: bool = False,
                      id_col: str = "event_id", prediction_col: str = "prediction") -> None:
    """Headerless ``id,prediction`` CSV, replacing earlier output.

    ``single_file`` funnels the rows into one part file through a single task;
    use it only for outputs known to be small.
    """
    out = predictions.select(id_col, prediction_col)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", "false").csv(path)


def write_bucketed_table(df: DataFrame, path: str, key: str, num_buckets: int) -> str:
    """Store ``df`` at ``path`` bucketed and sorted by ``key``; return its name in the catalog.

    Joins on ``key`` against the table reuse its bucket layout, so
    the stored side is never shuffled again (only the other side is). Rows are
    partitioned by ``key`` first, so each bucket is one file. The table is registered in the session
    catalog under a unique name, as an external table at ``path``: dropping it keeps the files.
    """
    name = f"kestrel_{uuid.uuid4().hex}"
    (df.repartition(num_buckets, key).write.mode("overwrite").bucketBy(num_buckets, key).sortBy(key)
     .option("path", path).saveAsTable(name))
    return name


def open_bucketed_table(spark: SparkSession, path: str, key: str, num_buckets: int) -> str:
    """Register files that ``write_bucketed_table`` left at ``path`` again; return the catalog name."""
    name = f"kestrel_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) "
              f"INTO {num_buckets} BUCKETS LOCATION '{path}'")
    return name
