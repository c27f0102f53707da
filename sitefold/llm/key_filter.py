"""A Bloom filter that keeps long rows without a partner out of a join's shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from sitefold.llm.url_filter import Cascade, bloom_level

# Keys for which the filter grows. Beyond, it lets more rows through, and the join does the rest.
MOST_KEYS = 50_000_000


class KeyFilter:
    """Holds all of ``keys`` (a table whose only column is a long) and few others."""

    def __init__(self, keys: DataFrame):
        codes = keys.toDF("code")
        self.shared = keys.sparkSession.sparkContext.broadcast(
            bloom_level(codes, 0, min(codes.count(), MOST_KEYS)))

    def rows(self, df: DataFrame, column: str, held: bool = True) -> DataFrame:
        """Rows whose key may be held, or with ``held=False`` those whose key surely isn't."""
        return df.mapInArrow(self.chooser(column, held), df.schema)

    def chooser(self, column: str, held: bool = True) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Chooses these rows within a task that goes on with them, which then needs one Python process, not two."""
        shared = self.shared

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cascade = Cascade()
            cascade.levels = [shared.value]
            for batch in batches:
                codes = batch.column(column).fill_null(0).to_numpy().view("uint64")
                yield batch.filter(pa.array(cascade.passes(codes, 0) == held))

        return choose
