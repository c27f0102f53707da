"""Site merge: a hand-worked case, the SQL statement of the whole merge, and run laws."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sitefold.jobs import merge_sql, merging
from sitefold.jobs.reports import REPORTS
from sitefold.plans.merge import CentralInput, MergeStopped, lookup_location_id, merge_site
from sitefold.plans.specs import CLINICAL, DEFAULT_LOCATION_NAME
from sitefold.session import new_run_dir
from sitefold.sources.tables import SCHEMAS, DealtTables, StackedTables, schema_of
from tests.conftest import rows_of, same_bag, sql_rows

T0 = dt.datetime(2020, 1, 1)


def write_tables(spark, tables: dict[str, list[dict]]) -> str:
    """Write small stacked tables (missing columns NULL, missing tables empty)."""
    folder = tempfile.mkdtemp(prefix="sitefold-case-")
    for name in SCHEMAS:
        schema = schema_of(name)
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def person(db, pid, uuid, voided=0, **kw):
    return dict(person_id=pid, db=db, uuid=uuid, voided=voided, birthdate_estimated=0, dead=0,
                deathdate_estimated=0, date_created=T0, **kw)


@pytest.fixture(scope="module")
def small_case(spark):
    # Made-up rows: central holds two persons; site "a" four, one voided.
    tables = {
        "person": [person("central", 1, "u-a"), person("central", 2, "u-b"),
                   person("a", 1, "u-a"), person("a", 2, "u-c"), person("a", 3, "u-d", voided=1),
                   person("a", 4, "u-e")],
        "patient": [dict(patient_id=1, db="central", voided=0, date_created=T0),
                    dict(patient_id=1, db="a", voided=0, date_created=T0),
                    dict(patient_id=2, db="a", voided=0, date_created=T0),
                    dict(patient_id=3, db="a", voided=1, date_created=T0)],
        "visit": [dict(visit_id=1, db="central", patient_id=1, uuid="v-1", voided=0,
                       visit_type_id=1, date_started=T0, date_created=T0),
                  dict(visit_id=1, db="a", patient_id=1, uuid="v-1", voided=0,
                       visit_type_id=1, date_started=T0, date_created=T0),
                  dict(visit_id=2, db="a", patient_id=1, uuid="v-2", voided=0,
                       visit_type_id=1, date_started=T0, date_created=T0),
                  dict(visit_id=3, db="a", patient_id=2, uuid="v-3", voided=1,
                       visit_type_id=1, date_started=T0, date_created=T0),
                  dict(visit_id=4, db="a", patient_id=3, uuid="v-4", voided=0,
                       visit_type_id=1, date_started=T0, date_created=T0)],
        "facility": [dict(location_id=7, name="Riverbend Sub-County Clinic ", retired=0,
                          uuid="l-7", date_created=T0)],
    }
    folder = write_tables(spark, tables)
    st = StackedTables(spark, folder)
    return merge_site(spark, st, "a", new_run_dir(spark, "case"))


def test_dealt_tables_shuffle_only_repeated_rows_whole(spark, tmp_path):
    rows = [person("f0001", 1, "a"), person("f0001", 1, "a"), person("f0002", 1, "b"), person("central", 2, "c"),
            person("f0001", None, "d"), person("f0001", None, "d"), person("f0002", None, "e")]
    stacked = StackedTables(spark, write_tables(spark, {"person": rows, "facility": []}))
    dealt = DealtTables.deal(stacked, ["person"], str(tmp_path))
    found = sorted((r.db, r.person_id or 0, r.uuid) for r in dealt.raw("person").collect())
    assert found == [("central", 2, "c"), ("f0001", 0, "d"), ("f0001", 1, "a"), ("f0002", 0, "e"), ("f0002", 1, "b")]
    repeated = spark.read.parquet(f"{tmp_path}/repeated/person.parquet").collect()
    assert sorted((r._db, r._person_id or 0) for r in repeated) == [("f0001", 0), ("f0001", 1)]


def test_person_crosswalk(small_case):
    xw = {r["source_id"]: r["target_id"] for r in small_case.crosswalks["person"].collect()}
    assert xw == {1: 3, 2: 4, 4: 5}
    uuids = {r["person_id2"]: r["uuid"] for r in small_case.inserted("person").collect()}
    assert uuids[2] == "u-c" and uuids[4] == "u-e"
    assert uuids[1] not in ("u-a", "u-b") and len(uuids[1]) == 36


def test_patient_crosswalk(small_case):
    got = {(r["source_id"], r["target_id"], r["merge_status"])
           for r in small_case.crosswalks["patient"].collect()}
    assert got == {(1, 3, "merged"), (2, 4, "merged")}


def test_visits(small_case):
    got = {(r["visit_id"], r["patient_id"], r["uuid"], r["voided"])
           for r in small_case.inserted("visit").collect()}
    assert got == {(2, 3, "v-2", 0), (3, 4, "v-3", 1)}
    xw = {(r["source_id"], r["target_id"]) for r in small_case.crosswalks["visit"].collect()}
    assert xw == {(1, 1), (2, 2), (3, 3)}
    central = {r["visit_id"]: r["location_id"] for r in small_case.central("visit").collect()}
    assert central == {1: 7, 2: 7, 3: 7}


# ---------------------------------------------------------------- against SQL

@pytest.fixture(scope="module")
def sf_merge(spark, sf001):
    return merging.run_merge(spark, sf001)


@pytest.mark.parametrize("table", [s.name for s in CLINICAL])
def test_inserted_rows_match_sql(sf_merge, sf001, table):
    want = sql_rows(sf001, merge_sql.statements()[f"merge_{table}" if table != "user_account"
                                                  else "merge_user_account"])
    assert same_bag(rows_of(sf_merge.inserted(table)), want)


def test_report_matches_sql(sf_merge, sf001):
    assert same_bag(rows_of(sf_merge.report()),
                    sql_rows(sf001, merge_sql.statements()["merge_site"]))


def test_relinks_match_sql(sf_merge, sf001):
    st = merge_sql.statements()
    obs = sf_merge.steps["obs"].relink.select("obs_id", "obs_group_id", "previous_version")
    assert same_bag(rows_of(obs), sql_rows(sf001, st["relink_obs_pointers"]))
    orders = sf_merge.steps["care_order"].relink.select("order_id", "previous_order_id")
    assert same_bag(rows_of(orders), sql_rows(sf001, st["relink_previous_orders"]))


def test_snapshot_keeps_ids_and_adds_inserted(sf_merge):
    for spec in CLINICAL:
        before = sf_merge.central_before.tables[spec.name].select(spec.key, "uuid"
                                                                  if "uuid" in spec.columns
                                                                  else spec.key)
        after = sf_merge.central(spec.name)
        assert before.subtract(after.select(*before.columns)).count() == 0
        assert after.count() == before.count() + sf_merge.inserted(spec.name).count()
        assert after.select(spec.key).distinct().count() == after.count()


def test_no_null_location_after_backfill(sf_merge):
    for t in ("visit", "encounter", "obs", "patient_program"):
        assert sf_merge.central(t).filter(F.col("location_id").isNull()).count() == 0


def test_remerge_adds_nothing(spark, sf001):
    got = {r["table_name"]: (r["inserted_first"], r["inserted_second"])
           for r in merging.remerge_site(spark, sf001).collect()}
    assert set(got) == {s.name for s in CLINICAL}
    assert all(second == 0 for _, second in got.values())
    assert sum(first for first, _ in got.values()) > 0


def test_resume_equals_uninterrupted(spark, sf001, sf_merge):
    st = StackedTables(spark, sf001)
    run_dir = new_run_dir(spark, "resume-test")
    for stop in ("person", "visit"):
        with pytest.raises(MergeStopped):
            merge_site(spark, st, "f0001", run_dir, stop_after=stop)
    resumed = merge_site(spark, st, "f0001", run_dir)
    assert same_bag(rows_of(resumed.report()), rows_of(sf_merge.report()))
    for spec in CLINICAL:
        assert same_bag(rows_of(resumed.central(spec.name)), rows_of(sf_merge.central(spec.name)))


def test_accounting_laws(spark, sf001):
    for r in merging.merge_accounting(spark, sf001).collect():
        assert r["inserted"] >= 0 and r["present"] >= 0 and r["excluded"] >= 0
        assert r["inserted"] + r["present"] + r["excluded"] == r["source_rows"]


def test_two_sites_never_cross(spark, sf001):
    st = StackedTables(spark, sf001)
    run_dir = new_run_dir(spark, "two-sites")
    first = merge_site(spark, st, "f0001", f"{run_dir}/f0001")
    central = CentralInput.from_snapshot(spark, f"{run_dir}/f0001/central",
                                         first.central_before.tables["facility"])
    second = merge_site(spark, st, "f0002", f"{run_dir}/f0002", central=central)
    a = {r["target_id"] for r in first.crosswalks["person"].collect()}
    b = {r["target_id"] for r in second.crosswalks["person"].collect()}
    assert not (a & b)
    low = second.inserted("visit").agg(F.min("visit_id")).first()[0]
    high = first.inserted("visit").agg(F.max("visit_id")).first()[0]
    assert low is None or high is None or low > high


def test_all_sites_fold_equals_site_by_site_snapshots(spark, sf001):
    st = StackedTables(spark, sf001)
    run_dir = new_run_dir(spark, "fold-check")
    central = CentralInput.from_stacked(st)
    facility = central.tables["facility"]
    expected = []
    for site in st.site_codes(["person", "visit", "obs"]):
        res = merge_site(spark, st, site, f"{run_dir}/{site}", central=central)
        expected += [(site, *r) for r in rows_of(res.report())]
        central = CentralInput.from_snapshot(spark, f"{run_dir}/{site}/central", facility)
    got = rows_of(merging.merge_all_sites(spark, sf001))
    assert same_bag(got, expected)


REPORT_JOBS = ["crosswalk_person", "crosswalk_patient", "user_tracking", "crosswalk_by_uuid",
               "report_users", "report_providers", "report_programs", "report_visits",
               "report_encounters", "report_orders_obs", "report_addresses",
               "report_preferred_addresses", "merge_one_table"]


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_job_matches_sql(spark, sf001, name):
    got = getattr(merging, name)(spark, sf001)
    assert same_bag(rows_of(got), sql_rows(sf001, merge_sql.statements()[name]))


def test_site_merge_writes_its_reports(spark, sf001, tmp_path):
    merging.merge_site(spark, sf001, run_dir=str(tmp_path))
    for name in REPORTS.keys() - {"location"}:
        got = rows_of(spark.read.parquet(str(tmp_path / "reports" / name)))
        assert same_bag(got, sql_rows(sf001, merge_sql.statements()[f"report_{name}"])), name
    after = {r["table_name"]: r["rows_at_location"]
             for r in spark.read.parquet(str(tmp_path / "reports" / "location")).collect()}
    facility = StackedTables(spark, sf001).central("facility")
    default = lookup_location_id(facility, DEFAULT_LOCATION_NAME)
    for table in ("encounter", "visit", "obs"):
        central = spark.read.parquet(str(tmp_path / "central" / table))
        assert after[table] == central.filter(F.col("location_id") == default).count()
