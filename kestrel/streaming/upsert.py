"""Folding newly arrived reading files into a stored per-station summary.

The store keeps numbered versions: ``summary/version=V`` (station, element,
total, n), ``files/version=V`` (the source files merged so far) and an
append-only ``versions`` list of committed versions. A merge reads the
latest committed version, drops rows of files already merged (so merging a
file twice changes nothing; files without usable readings are not listed), adds the new files' sums and counts key by key,
writes the next version and only then commits it. A crash before the commit
leaves the previous version current. Sums and counts add, so the final state
does not depend on the order of the batches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.readings import partial_means
from kestrel.sources.tables import rewritten

SUMMARY_SCHEMA = "station string, element string, total double, n long"
FILES_SCHEMA = "source_file string"


class PartialsStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def version(self) -> int:
        try:
            row = self.spark.read.parquet(f"{self.path}/versions").agg(F.max("version")).first()
        except AnalysisException:
            return 0
        return int(row[0]) if row and row[0] is not None else 0

    def _read(self, name: str, version: int, schema: str) -> DataFrame:
        if version == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(f"{self.path}/{name}/version={version}")

    def summary(self) -> DataFrame:
        """(station, element, total, n, mean) of the latest committed version."""
        s = self._read("summary", self.version(), SUMMARY_SCHEMA)
        return s.select("station", "element", "total", "n",
                        F.try_divide(F.col("total"), F.col("n").cast("double")).alias("mean"))

    def merged_files(self) -> DataFrame:
        return self._read("files", self.version(), FILES_SCHEMA)

    def merge(self, readings: DataFrame) -> int:
        """Upsert the typed ``readings`` of not-yet-merged files; returns the new version.

        Rows without a file name count as one file.
        """
        current = self.version()
        done = self._read("files", current, FILES_SCHEMA)
        fresh = readings.join(done, readings["source_file"].eqNullSafe(done["source_file"]), "left_anti")
        added = rewritten(partial_means(fresh, ("source_file", "station")), "new-partials")  # the readings are read once
        new_files = added.select("source_file").distinct()
        summary = (
            self._read("summary", current, SUMMARY_SCHEMA).unionByName(added.drop("source_file"))
            .groupBy("station", "element")
            .agg(F.sum("total").alias("total"), F.sum("n").cast("long").alias("n"))
        )
        nxt = current + 1
        summary.write.mode("overwrite").parquet(f"{self.path}/summary/version={nxt}")
        done.unionByName(new_files).distinct().write.mode("overwrite").parquet(
            f"{self.path}/files/version={nxt}")
        (self.spark.range(1).select(F.lit(nxt).alias("version"))
         .write.mode("append").parquet(f"{self.path}/versions"))
        return nxt
