"""Jobs that change central rows after merges: against SQL, run twice, and on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sitefold.jobs import upkeep
from sitefold.plans import upkeep as plans
from sitefold.plans.references import CENTRAL_TABLES, REFERENCES
from sitefold.session import new_run_dir
from sitefold.sources.tables import KEYS, StackedTables
from tests.test_merge import person, write_tables


def _second_run(spark, data_dir, out_dir):
    return plans.written_tables(spark, out_dir, StackedTables(spark, data_dir).central), new_run_dir(spark, "again")


def test_unified_patients_stay_united_and_no_row_is_lost(spark, sf001):
    out_dir, stacked = new_run_dir(spark, "unify"), StackedTables(spark, sf001)
    absorbed = upkeep.unify_duplicate_patients(spark, sf001, out_dir).collect()
    central, again = _second_run(spark, sf001, out_dir)
    assert plans.unify_patients(central, again).count() == 0
    assert not {r["survivor_id"] for r in absorbed} & {r["patient_id"] for r in absorbed}
    gone = [r["patient_id"] for r in absorbed]
    assert central("patient").filter(F.col("patient_id").isin(gone)).select("voided").distinct().collect() == [(1,)]
    assert central("obs").filter(F.col("person_id").isin(gone)).isEmpty()
    for table in ("patient", "obs", "patient_appointment"):
        assert central(table).select(KEYS[table]).exceptAll(stacked.central(table).select(KEYS[table])).isEmpty()
        assert central(table).count() == stacked.central(table).count()


def test_chain_of_three_patients(spark):
    live = dict(db="central", voided=0, date_created=dt.datetime(2020, 1, 1))
    number = lambda i, patient, text, **kw: dict(live, patient_identifier_id=i, patient_id=patient, identifier=text,
                                                 identifier_type=2, preferred=0, uuid=f"i{i}") | kw
    # Made-up rows: 2 and 9 share one number, 9 and 5 another; 7 shares only a voided and an empty one.
    folder = write_tables(spark, {
        "patient": [dict(live, patient_id=p) for p in (2, 5, 7, 9)] + [dict(live, patient_id=1, voided=1)],
        "patient_identifier": [
            number(1, 2, "N-1 "), number(2, 9, "n-1"), number(3, 9, "N-2"), number(4, 5, " n-2"), number(5, 1, "n-1"),
            number(6, 7, "n-2", voided=1), number(7, 7, " "), number(8, 2, ""), number(9, 7, "n-1", identifier_type=1)],
        "visit": [dict(live, visit_id=1, patient_id=9, visit_type_id=1, date_started=live["date_created"], uuid="v")]})
    out_dir = new_run_dir(spark, "chain")
    got = upkeep.unify_duplicate_patients(spark, folder, out_dir).orderBy("patient_id").collect()
    assert [tuple(r) for r in got] == [(5, 2, 0, 0, 0, 0, 0), (9, 2, 0, 1, 0, 0, 0)]
    assert spark.read.parquet(f"{out_dir}/central/visit").first()["patient_id"] == 2
    names = {r["patient_id"] for r in spark.read.parquet(f"{out_dir}/central/patient_identifier").collect()}
    assert names == {1, 2, 7}


def _dangling(central):
    out = {}
    for r in REFERENCES:
        parent = central(r.parent).select(F.col(KEYS[r.parent]).alias("_p"))
        out[r[:2]] = (central(r.table).filter(F.col(r.column).isNotNull())
                      .join(parent, F.col(r.column) == F.col("_p"), "left_anti").count())
    return out


def test_withdrawn_site_leaves_no_new_dangling_key(spark, sf001):
    out_dir, stacked = new_run_dir(spark, "withdraw"), StackedTables(spark, sf001)
    upkeep.withdraw_site(spark, sf001, out_dir=out_dir)
    central, again = _second_run(spark, sf001, out_dir)
    before, after = _dangling(stacked.central), _dangling(central)
    assert all(after[k] <= before[k] for k in before)
    assert central("person").filter("origin_site = 'f0001'").isEmpty()
    none = central("person").filter("origin_site = 'f0001'").select("person_id")
    rows = plans.withdraw_persons(central, none, again).collect()
    assert {r["table_name"] for r in rows} == set(CENTRAL_TABLES)
    assert all(r["removed_rows"] == r["cleared_rows"] == 0 for r in rows)


def test_other_peoples_records_lose_only_the_key(spark):
    t = dt.datetime(2020, 1, 1)
    live = dict(db="central", voided=0, date_created=t)
    obs = lambda i, who, **kw: dict(live, obs_id=i, person_id=who, concept_id=1, obs_datetime=t, status="FINAL", uuid=f"o{i}", **kw)
    # Made-up rows: person 1 came from site "a", person 2 from elsewhere.
    folder = write_tables(spark, {
        "person": [person("central", 1, "p1", origin_site="a", person_id2=4), person("central", 2, "p2")],
        "provider": [dict(db="central", provider_id=1, person_id=1, identifier="x", uuid="r", retired=0, date_created=t)],
        "obs": [obs(1, 1), obs(2, 2, obs_group_id=1, previous_version=3), obs(3, 2)]})
    out_dir = new_run_dir(spark, "keys")
    got = {r["table_name"]: tuple(r)[1:] for r in upkeep.withdraw_site(spark, folder, "a", out_dir).collect()}
    assert got["person"] == (1, 0, 1) and got["provider"] == (0, 1, 1) and got["obs"] == (1, 1, 2)
    assert got["drug_order"] == (0, 0, 0) and len(got) == 15
    kept = spark.read.parquet(f"{out_dir}/central/obs").orderBy("obs_id").collect()
    assert [(r["obs_id"], r["obs_group_id"], r["previous_version"]) for r in kept] == [(2, None, 3), (3, None, None)]


def test_edits_arrive_once_and_keep_central_keys(spark, sf001):
    out_dir, stacked = new_run_dir(spark, "edits"), StackedTables(spark, sf001)
    edited = upkeep.apply_site_edits(spark, sf001, out_dir=out_dir).collect()
    central, again = _second_run(spark, sf001, out_dir)
    assert edited and plans.apply_edits(lambda t: stacked.site(t, "f0001"), central, again).count() == 0
    ids = {r["central_id"]: r for r in edited if r["table_name"] == "visit"}
    before = {r["visit_id"]: r for r in stacked.central("visit").collect()}
    site = {r["visit_id"]: r for r in stacked.site("visit", "f0001").collect()}
    for row in central("visit").collect():
        old = before[row["visit_id"]]
        if row["visit_id"] not in ids:
            assert row == old
            continue
        new = site[ids[row["visit_id"]]["source_id"]]
        kept = ("visit_id", "patient_id", "location_id", "uuid", "creator", "changed_by", "voided_by")
        assert all(row[c] == old[c] for c in kept) and row["voided"] == (new["voided"] or 0)
        assert all(row[c] == new[c] for c in row.asDict() if c not in (*kept, "voided"))
