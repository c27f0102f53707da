"""Stored tables that only grow: earlier states, writes that stop, and merges that add to them."""

from __future__ import annotations

import pytest

from sitefold.jobs import merging
from sitefold.plans.merge import CentralInput
from sitefold.sources.central_uuids import LISTED_TABLES
from sitefold.sources.growing import GrowingTable
from sitefold.sources.tables import KEYS, StackedTables
from tests.conftest import rows_of, same_bag


def test_every_state_stays_readable(spark, tmp_path):
    table = GrowingTable(spark, str(tmp_path / "t"))
    with pytest.raises(ValueError):
        table.read()
    first, second = spark.createDataFrame([(1, "a")], "k long, v string"), spark.createDataFrame([(2, None)], "k long, v string")
    table.append(first, "start")
    assert table.append(second, "june").collect() == second.collect()
    assert table.version == 2 and table.read(1).collect() == first.collect()
    assert same_bag(rows_of(table.read()), [(1, "a"), (2, None)])
    table.append(first, "june")  # an increment counts once, whatever is offered again
    assert table.read().count() == 2


def test_unfinished_write_is_not_seen_and_can_be_repeated(spark, tmp_path):
    base = spark.range(3).toDF("k")
    table = GrowingTable(spark, str(tmp_path / "t"), base)
    spark.range(5).toDF("k").write.parquet(f"{table.path}/rows/june")  # stopped before its line in the log
    assert table.version == 0 and table.read().count() == 3
    table.append(spark.range(10, 12).toDF("k"), "june")
    assert sorted(r["k"] for r in table.read().collect()) == [0, 1, 2, 10, 11]


def test_listed_uuids_find_the_same_rows_and_grow_with_central(spark, sf001, tmp_path):
    store, run = str(tmp_path / "uuids"), str(tmp_path / "run")
    got = rows_of(merging.central_uuid_index(spark, sf001, store_dir=store, run_dir=run))
    inserted = {r["table_name"]: r["inserted"] for r in merging.merge_site(spark, sf001).collect()}
    central = StackedTables(spark, sf001).central
    for table in LISTED_TABLES:
        after = {(r["uuid"], r[KEYS[table]]) for r in spark.read.parquet(f"{run}/central/{table}").collect()}
        old = {r["uuid"] for r in central(table).collect()}
        listed = [r for r in got if r[0] == table]
        highest = dict(sorted(after))  # of equal uuids, the last and highest id stays
        assert {r[1]: r[2] for r in listed} == highest and len(listed) == len(highest)
        assert {r[1] for r in listed if not r[3]} == old
        assert sum(r[3] for r in listed) == inserted[table]
    now = CentralInput.from_snapshot(spark, f"{run}/central", central("facility"))
    again = merging.central_uuid_index(spark, sf001, store_dir=store, central=now)
    assert again.filter("added").isEmpty() and again.count() == len(got)
