"""Reading site tables straight from a site database over JDBC.

Each table is read in parallel slices of its key: the key's bounds come from
one small query, and ``numPartitions`` range predicates split the scan, so no
single task reads a whole fact table. The result has the stacked layout (a
``db`` column naming the site) and can be written as parquet for the merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefold.sources.tables import KEYS


def read_site_table(spark: SparkSession, url: str, table: str, site: str,
                    properties: dict[str, str], partitions: int = 64,
                    source_table: str | None = None) -> DataFrame:
    """Read one table of a site database, sliced on its key, tagged with ``db = site``."""
    name = source_table or table
    key = KEYS.get(table)
    reader = spark.read.options(**properties)
    if key is None:
        df = reader.jdbc(url, name)
    else:
        bounds = reader.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {name}) b")
        lo, hi = bounds.first()
        if lo is None:
            df = reader.jdbc(url, name)
        else:
            df = reader.jdbc(url, name, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                             numPartitions=partitions)
    return df.withColumn("db", F.lit(site))


def export_site(spark: SparkSession, url: str, site: str, tables: list[str],
                properties: dict[str, str], out_dir: str, partitions: int = 64) -> None:
    """Append a site's tables to stacked parquet datasets under ``out_dir``, one per table."""
    for table in tables:
        (read_site_table(spark, url, table, site, properties, partitions)
         .write.mode("append").parquet(f"{out_dir.rstrip('/')}/{table}.parquet"))
