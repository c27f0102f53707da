"""Building-block jobs and operators against SQL statements and brute force."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from sitefold.functions.exprs import percent_text
from sitefold.operators.keys import assign_ids
from sitefold.operators.remap import first_per_key, remap_optional

JOBS = ["assign_ids", "insert_ignore", "rekey_uuid_conflicts", "rekey_content_duplicates",
        "remap_guarded", "replace_crosswalk_partition"]


@pytest.mark.parametrize("per_bucket", [1, 7, 1000])
def test_assign_ids_dense_in_key_order_any_bucketing(spark, per_bucket):
    # made-up sparse, shuffled source keys
    keys = random.Random(5).sample(range(1, 10**12), 500)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(7)
    got = sorted((r["k"], r["id"]) for r in assign_ids(df, "k", "id", 41, per_bucket).collect())
    assert got == [(k, 41 + i) for i, k in enumerate(sorted(keys), start=1)]


def test_first_per_key_keeps_lowest_and_null_keys(spark):
    # made-up rows: uuid "a" held three times, NULL twice
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, "b"), (5, None), (0, "a")],
                               "id long, uuid string")
    got = sorted(tuple(r) for r in first_per_key(df, ["uuid"], "id").collect())
    assert got == [(0, "a"), (3, None), (4, "b"), (5, None)]


def test_remap_optional_keeps_null_and_unmapped_rows(spark):
    df = spark.createDataFrame([(1, None), (2, 10), (3, 11)] + [(i, None) for i in range(4, 60)],
                               "id long, ref long")
    xw = spark.createDataFrame([(10, 100)], "source_id long, target_id long")
    got = dict((r["id"], r["ref"]) for r in remap_optional(df, "ref", xw).collect())
    assert len(got) == 59 and got[2] == 100 and got[3] is None and got[1] is None


def test_percent_text_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(2, 3), (1, 1), (23, 160), (0, 0), (7, 3), (1, 8)],
                               "dest long, src long")
    got = [r[0] for r in df.select(percent_text("dest", "src")).collect()]
    assert got == ["66.67%", "100.00%", "14.38%", "0%", "233.33%", "12.50%"]
