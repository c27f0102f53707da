"""Ingesting one site's extract: schema check, repeated rows and key quarantine.

Every table of the extract is checked against its declared column names and
types (a missing or mistyped column fails the job). Rows repeated exactly are
kept once. Rows that break a key are set aside with a reason:

- ``null key``: the first column (the table's key) is NULL,
- ``repeated key``: two different rows share the key,
- ``null uuid``: the table has a ``uuid`` column and it is NULL.

Keys shared by many rows are found with an aggregation (map-side combined) and
a join, not a window, so one hot key never lands in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitefold.sources.tables import STACKED_TABLES, schema_of


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


def check_schema(actual: StructType, table: str) -> None:
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in schema_of(table).fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


@dataclass
class IngestedTable:
    name: str
    rows: DataFrame        # all rows of the site
    distinct: DataFrame    # rows identical in every column kept once
    kept: DataFrame
    quarantined: DataFrame  # distinct rows with a ``reason``


def ingest_table(df: DataFrame, table: str, site: str) -> IngestedTable:
    """Split one site's rows of ``table`` into kept and quarantined rows."""
    check_schema(df.schema, table)
    declared = [f.name for f in schema_of(table).fields]
    rows = df.filter(F.col("db") == F.lit(site)).select(*declared)
    distinct = rows.distinct()
    key = declared[0]
    repeated_keys = (distinct.filter(F.col(key).isNotNull()).groupBy(key)
                     .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
                     .select(F.col(key).alias("_k")))
    flagged = distinct.join(repeated_keys, F.col(key) == F.col("_k"), "left")
    reason = F.when(F.col(key).isNull(), F.lit("null key")).when(
        F.col("_k").isNotNull(), F.lit("repeated key"))
    if "uuid" in declared:
        reason = reason.when(F.col("uuid").isNull(), F.lit("null uuid"))
    flagged = flagged.withColumn("reason", reason).drop("_k")
    kept = flagged.filter(F.col("reason").isNull()).drop("reason")
    quarantined = flagged.filter(F.col("reason").isNotNull())
    return IngestedTable(table, rows, distinct, kept, quarantined)


def ingest_counts(parts: list[IngestedTable]) -> DataFrame:
    """One row per table: rows read, repeated, quarantined and kept (one job)."""
    frames = []
    for i, p in enumerate(parts):
        read = p.rows.agg(F.count(F.lit(1)).alias("n"))
        uniq = p.distinct.agg(F.count(F.lit(1)).alias("d"))
        quar = p.quarantined.agg(F.count(F.lit(1)).alias("q"))
        frames.append(read.crossJoin(uniq).crossJoin(quar).select(
            F.lit(i).alias("_o"), F.lit(p.name).alias("table_name"),
            F.col("n").cast("long").alias("rows_read"),
            (F.col("n") - F.col("d")).cast("long").alias("repeated_rows"),
            F.col("q").cast("long").alias("quarantined"),
            (F.col("d") - F.col("q")).cast("long").alias("rows_kept")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.orderBy("_o").drop("_o")


INGESTED_TABLES = STACKED_TABLES
