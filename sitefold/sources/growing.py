"""Stored tables that grow by whole increments, with every earlier state still readable."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class GrowingTable:
    """Rows in one folder per increment, and a log that names the folders that count.

    An increment is written in full first. Then one line is added to the log, as one Parquet file that
    appears at once; so readers see all of the increment or nothing, and no stored row is written again.
    A write that stopped before its line is repeated into the same folder. One that has its line isn't
    repeated at all.

    ``base`` holds the rows that a table starts with if they are stored elsewhere.
    """

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = base

    def increments(self, version: int | None = None) -> list[str]:
        """Folders that count at ``version`` (the latest by default), oldest first: one per merge."""
        try:
            log = self.spark.read.schema("version long, increment string").parquet(f"{self.path}/log")
        except AnalysisException:
            return []
        lines = sorted((r["version"], r["increment"]) for r in log.collect())
        return [name for number, name in lines if version is None or number <= version]

    @property
    def version(self) -> int:
        """How many increments the table has."""
        return len(self.increments())

    def read(self, version: int | None = None) -> DataFrame:
        """All rows as they were after ``version`` increments, now by default."""
        folders = [f"{self.path}/rows/{name}" for name in self.increments(version)]
        if not folders:
            if self.base is None:
                raise ValueError(f"nothing has been stored in {self.path}")
            return self.base
        schema = self.base.schema if self.base is not None else self.spark.read.parquet(folders[0]).schema
        stored = self.spark.read.schema(schema).parquet(*folders)
        return stored if self.base is None else self.base.unionByName(stored)

    def append(self, rows: DataFrame, increment: str) -> DataFrame:
        """Add ``rows`` under a name of their own and return them as stored; a name counts only once."""
        have = self.increments()
        folder = f"{self.path}/rows/{increment}"
        if increment not in have:
            rows.write.mode("overwrite").parquet(folder)
            line = self.spark.createDataFrame([(len(have) + 1, increment)], "version long, increment string")
            line.coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return self.spark.read.schema(rows.schema).parquet(folder)
