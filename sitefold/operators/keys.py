"""Surrogate keys: dense, repeatable ids above a table's current maximum.

A global ``row_number()`` over a whole table runs in one task, and
``monotonically_increasing_id`` depends on partitioning. ``assign_ids`` instead

1. takes approximate quantiles of the ordering key (a handful of bucket bounds
   reach the driver),
2. puts each row in a range bucket (monotone in the key),
3. counts rows per bucket and prefix-sums those counts (at most
   ``MAX_BUCKETS`` rows, so that table has a proven size bound and is
   broadcast), and
4. numbers rows inside each bucket with ``row_number()``.

The id of a row is ``start + rows in earlier buckets + its rank in its bucket``,
which equals ``start + global rank`` whatever the bounds are: bounds only affect
balance. Results do not depend on partitioning, file layout or row order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# There are as many buckets as shuffle partitions, or more if a bucket would get over
# ROWS_PER_BUCKET rows (for balanced keys), up to MAX_BUCKETS.
ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 4096


def max_value(df: DataFrame, column: str) -> int:
    """Highest value of a long column, 0 for an empty table (one number to the driver)."""
    row = df.agg(F.max(column).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def _bucket_expr(key: Column, bounds: list[int]) -> Column:
    """Index of the range bucket of ``key``: number of bounds strictly below it.

    A balanced tree of comparisons, so each row does log2(len(bounds)) tests.
    """
    def build(lo: int, hi: int) -> Column:
        # bounds[lo:hi] decide between buckets lo..hi
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key <= F.lit(bounds[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(bounds))


def assign_ids(rows: DataFrame, order_col: str, id_col: str, start: int,
               rows_per_bucket: int = ROWS_PER_BUCKET, n: int | None = None) -> DataFrame:
    """Add ``id_col = start + rank`` where rank numbers rows from 1 by ``order_col``.

    ``order_col`` must be a non-NULL long that is unique within ``rows``.
    ``rows`` is evaluated three times (quantiles, bucket counts, numbering), so
    callers pass a materialised or persisted frame. ``n``, the row count, may be
    given when the caller already knows it.
    """
    key = F.col(order_col)
    if n is None:
        n = int(rows.agg(F.count(F.lit(1)).alias("n")).first()["n"])
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = min(MAX_BUCKETS, max(tasks, math.ceil(n / max(1, rows_per_bucket))))
    bounds: list[int] = []
    if n and buckets > 1:
        fractions = [i / buckets for i in range(1, buckets)]
        q = rows.agg(F.percentile_approx(key, fractions, 10_000).alias("q")).first()["q"]
        bounds = sorted({int(v) for v in q})
    bucket = _bucket_expr(key, bounds) if bounds else F.lit(0)
    keyed = rows.withColumn("_bucket", bucket)
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # Prefix sums over at most MAX_BUCKETS rows: a single small partition.
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    ranked = keyed.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(key)))
    out = (ranked.join(F.broadcast(offsets), "_bucket")
           .withColumn(id_col, (F.lit(start) + F.col("_offset") + F.col("_rank")).cast("long"))
           .drop("_bucket", "_rank", "_offset"))
    return out
