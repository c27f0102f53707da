"""Exact search for the vectors with the highest inner products.

Vectors are dealt at random into shards, and every query visits every shard. Inside a shard they are
sorted by length and cut into buckets. A query walks the buckets from the longest vectors down. Its
lowest score so far, divided by its own length and the bucket's greatest, is the cosine that a
vector must reach there:

* over 1: no vector of this bucket or of a later one can get in, and the walk ends;
* high: only vectors whose value on the query's largest coordinate lies in a narrow band can reach
  it, so the bucket is pruned by that coordinate;
* else: the bucket is pruned by length alone.

What is left is verified with full products of whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors of one shard; they bound a task's memory.
SHARD_ROWS = 200_000
BUCKET_ROWS = 2_048
# Local cosine from which a bucket is pruned by coordinate.
NARROW = 0.8
SLACK = 1e-9


def _matrix(column: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Whole-number vectors (short ones end in zeros) and which rows take part."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten()
    values = flat.to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(column), int(sizes.max(initial=0))), np.float64)
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    usable = np.isfinite(out).all(axis=1) & column.is_valid().to_numpy(zero_copy_only=False)
    return np.floor(np.where(usable[:, None], out, 0) * scale), usable


def _widen(a: np.ndarray, width: int) -> np.ndarray:
    return np.pad(a, ((0, 0), (0, width - a.shape[1]))) if a.shape[1] < width else a


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers that are held as floats."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[-1] >= 2.0 ** 53:
        return a.astype(np.int64) @ b.T.astype(np.int64)
    return (a @ b.T).astype(np.int64)


class Shard:
    """Vectors in buckets, longest first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        length = np.sqrt((vectors * vectors).sum(axis=1))
        order = np.argsort(-length, kind="stable")
        self.ids, self.vectors, self.length = ids[order], vectors[order], length[order]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of each query's ``k`` best, equal scores by smaller id."""
        width = max(queries.shape[1], self.vectors.shape[1])
        queries, vectors = _widen(queries, width), _widen(self.vectors, width)
        size = np.sqrt((queries * queries).sum(axis=1))
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in query_ids]
        least = np.full(len(query_ids), -np.inf)
        for low in range(0, len(self.ids), BUCKET_ROWS):
            ids, length = self.ids[low:low + BUCKET_ROWS], self.length[low:low + BUCKET_ROWS]
            bucket = vectors[low:low + BUCKET_ROWS]
            with np.errstate(divide="ignore", invalid="ignore"):
                cosine = least / (size * length[0])
            # A zero query or bucket scores 0 everywhere: only a negative or equal score lets it in.
            cosine = np.where(size * length[0] > 0, cosine, np.where(least > 0, 2.0, 0.0))
            open_ = np.flatnonzero(cosine <= 1 + SLACK)
            if not len(open_):
                break
            narrow = cosine[open_] >= NARROW
            wide = open_[~narrow]
            if len(wide):
                # length pruning: a vector must have least / |query| at least
                need = np.where(size[wide] > 0, least[wide] / np.maximum(size[wide], 1e-300), -np.inf)
                reach = int(np.searchsorted(-length, -(need.min() * (1 - SLACK)) if need.min() > 0 else 0,
                                            side="right"))
                scores = _products(queries[wide], bucket[:reach])
                for q, row in zip(wide.tolist(), scores, strict=True):
                    self._keep(best, least, q, ids[:reach], row, query_ids[q], k)
            if narrow.any():
                unit = bucket / np.maximum(length, 1e-300)[:, None]
                for q in open_[narrow].tolist():
                    # coordinate pruning: bounds of a unit vector's value at this angle or less
                    at = int(np.argmax(np.abs(queries[q])))
                    x, t = queries[q, at] / size[q], min(1.0, float(cosine[q]))
                    spread = np.sqrt(max(0.0, 1 - t * t) * max(0.0, 1 - x * x)) + 1e-7
                    ahead = 1.0 if x > 0 and t <= x else x * t + spread
                    behind = -1.0 if x < 0 and t <= -x else x * t - spread
                    some = np.flatnonzero((unit[:, at] >= behind) & (unit[:, at] <= ahead))
                    if len(some):
                        self._keep(best, least, q, ids[some], _products(queries[q:q + 1], bucket[some])[0],
                                   query_ids[q], k)
        return best

    @staticmethod
    def _keep(best, least, q: int, ids: np.ndarray, scores: np.ndarray, own: int, k: int) -> None:
        good = np.flatnonzero((scores >= least[q]) & (ids != own))
        if len(good) > 4 * k:
            edge = np.partition(scores[good], len(good) - k)[len(good) - k]
            good = good[scores[good] >= edge]
        ids, scores = np.concatenate([best[q][0], ids[good]]), np.concatenate([best[q][1], scores[good]])
        order = np.lexsort((ids, -scores))[:k]
        best[q] = ids[order], scores[order]
        if len(order) == k:
            least[q] = scores[order[-1]]


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0,
                 id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for every row that ``is_query`` picks.

    Components become ``floor(scale * x)``. Returns ``query_id``, ``rank`` (from 1), the vector's id
    and ``score``; fewer than ``k`` where there are fewer vectors; equal scores by smaller id. A
    query's own row is no candidate. Rows with a null id, a null vector or a null or non-finite
    component take no part. A shorter vector counts as ending in zeros. ``vectors`` is read twice.
    """
    rows = vectors.select(vectors[id_column].cast("long").alias("id"),
                          vectors[vector_column].cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("query")).filter("id is not null")
    n = rows.count()
    spark = vectors.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = max(-(-n // SHARD_ROWS), min(tasks, -(-n // (2 * BUCKET_ROWS))), 1)
    candidates = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"),
                             F.lit(0).alias("kind"), "id", "vector")
    queries = rows.filter("query").select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
        F.lit(1).alias("kind"), "id", "vector")

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, shard = None, [], None
        for batch in batches:
            key = batch.column("shard").to_numpy() * 2 + batch.column("kind").to_numpy()
            edges = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                if low == high:
                    continue
                number, kind = divmod(int(key[low]), 2)
                if number != at:
                    at, held, shard = number, [], None
                part = batch.slice(low, high - low)
                matrix, usable = _matrix(part.column("vector"), scale)
                ids = part.column("id").to_numpy()[usable]
                if not kind:
                    held.append((ids, matrix[usable]))
                    continue
                if shard is None and held:
                    width = max(m.shape[1] for _, m in held)
                    shard = Shard(np.concatenate([i for i, _ in held]),
                                  np.concatenate([_widen(m, width) for _, m in held]))
                    held = []
                if shard is not None and len(ids):
                    found = shard.search(ids, matrix[usable], k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(ids, [len(i) for i, _ in found])),
                         pa.array(np.concatenate([i for i, _ in found])),
                         pa.array(np.concatenate([s for _, s in found]))], ["query_id", id_column, "score"])

    found = (candidates.unionByName(queries).repartition(shards, "shard")
             .sortWithinPartitions("shard", "kind")
             .mapInArrow(visit, f"query_id long, {id_column} long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_column)
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", id_column, "score"))
