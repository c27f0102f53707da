"""Intermediate tables in the shared checkpoint folder, and reading of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefold.session import new_run_dir, work_root


# Texts have from no words to megabytes: batches for Python tasks are bounded by bytes, not only by rows,
# so that neither side of the exchange holds thousands of long texts at once.
BATCH_BYTES = "2m"


def bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder, so that a lost executor costs no rerun."""
    bound_batches(df.sparkSession)
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Like ``cut``, as Parquet: Spark then knows the size and can choose joins by it."""
    bound_batches(df.sparkSession)
    path = f"{new_run_dir(df.sparkSession, 'llm')}/{label}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_rows(df: DataFrame, id_column: str, rows: int) -> DataFrame:
    """``rows`` rows of ``df``, or all if it has fewer, by a hash of their id: the same ones in every run.

    The number of rows tells which hashes can be among the lowest, so that tasks together hand on
    little more than ``rows`` rows, however many tasks there are.
    """
    total = df.count()
    order = F.xxhash64(id_column)
    if total > rows:
        # six standard deviations above the wanted number; an unlikely shortfall only makes the sample smaller
        share = min(1.0, (rows + 6 * rows ** 0.5 + 36) / total)
        df = df.filter(order <= int(-2 ** 63 + share * (2 ** 64 - 2 ** 12)))
    return df.orderBy(order, id_column).limit(rows)
