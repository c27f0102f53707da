"""Merge rules of the tables the bundled extracts do not carry, on made-up rows.

All rows below are made up for the test: one central database and one site
"a", with just enough rows to exercise each rule once.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql.types import StructType

from sitefold.jobs import extended
from sitefold.plans.merge import CentralInput, merge_site
from sitefold.plans.specs import DEFAULT_LOCATION_NAME, EXTENDED
from sitefold.session import new_run_dir
from sitefold.sources.tables import SCHEMAS, StackedTables

T0 = dt.datetime(2020, 1, 1)
_V = "voided int, creator bigint, date_created timestamp_ntz"

EXTRA_SCHEMAS = {
    "user_role": "user_id bigint, db string, role string",
    "provider_attribute": f"provider_attribute_id bigint, db string, provider_id bigint, "
                          f"attribute_type_id bigint, value_reference string, uuid string, {_V}",
    "patient_identifier": f"patient_identifier_id bigint, db string, patient_id bigint, "
                          f"patient_program_id bigint, identifier string, uuid string, {_V}",
    "patient_appointment": f"patient_appointment_id bigint, db string, patient_id bigint, "
                           f"provider_id bigint, related_appointment_id bigint, "
                           f"date_honored timestamp_ntz, uuid string, {_V}",
    "appointment_provider": f"patient_appointment_provider_id bigint, db string, "
                                    f"patient_appointment_id bigint, provider_id bigint, "
                                    f"uuid string, {_V}",
    "appointment_audit": f"patient_appointment_audit_id bigint, db string, "
                                 f"appointment_id bigint, status string, uuid string, {_V}",
    "visit_attribute": f"visit_attribute_id bigint, db string, visit_id bigint, "
                       f"value_reference string, uuid string, {_V}",
    "encounter_provider": f"encounter_provider_id bigint, db string, encounter_id bigint, "
                          f"provider_id bigint, uuid string, {_V}",
    "drug_order": "order_id bigint, db string, dose double, route bigint",
    "order_group": f"order_group_id bigint, db string, patient_id bigint, encounter_id bigint, "
                   f"parent_order_group bigint, previous_order_group bigint, uuid string, {_V}",
    "relationship": f"relationship_id bigint, db string, person_a bigint, person_b bigint, "
                    f"relationship bigint, uuid string, {_V}",
    "patient_contact": "id bigint, db string, patient_related_to bigint, patient_id bigint, "
                       "obs_group_id bigint, uuid string, voided int, date_created timestamp_ntz",
    "client_trace": "id bigint, db string, client_id bigint, uuid string, voided int",
    "patient_risk_score": f"id bigint, db string, patient_id bigint, source_system_uuid string, "
                          f"risk_score double, {_V}",
    "lab_manifest": f"id bigint, db string, uuid string, status string, {_V}",
    "lab_manifest_order": "id bigint, db string, manifest_id bigint, order_id bigint, "
                          "uuid string, voided int",
}



def made_up_tables() -> dict[str, list[dict]]:
    live = dict(voided=0, date_created=T0)
    person = lambda db, pid, uuid: dict(person_id=pid, db=db, uuid=uuid, voided=0,
                                        birthdate_estimated=0, dead=0, deathdate_estimated=0,
                                        date_created=T0)
    return {
        "person": [person("central", 1, "p-x"), person("a", 1, "p-1"), person("a", 2, "p-2"),
                   person("a", 3, "p-3")],
        "patient": [dict(patient_id=1, db="a", **live), dict(patient_id=2, db="a", **live)],
        "user_account": [dict(user_id=1, db="a", person_id=1, system_id="admin", uuid="u-1",
                              password="x", salt="y", retired=0, date_created=T0),
                         dict(user_id=5, db="a", person_id=2, system_id="clerk", uuid="u-5",
                              password="x", salt="y", retired=0, date_created=T0)],
        "user_role": [dict(user_id=5, db="a", role="Clerk"), dict(user_id=5, db="a", role="Clerk"),
                      dict(user_id=1, db="a", role="System Developer")],
        "provider": [dict(provider_id=1, db="a", person_id=2, identifier="P1", uuid="pr-1",
                          retired=0, date_created=T0),
                     dict(provider_id=2, db="a", person_id=3, identifier="P2", uuid="pr-2",
                          retired=1, date_created=T0)],
        "provider_attribute": [
            dict(provider_attribute_id=1, db="a", provider_id=1, uuid="pa-1", **live),
            dict(provider_attribute_id=2, db="a", provider_id=1, uuid="pa-1", **live),
            dict(provider_attribute_id=3, db="a", provider_id=1, uuid="pa-3", voided=1,
                 date_created=T0)],
        "patient_program": [dict(patient_program_id=1, db="a", patient_id=1, program_id=1,
                                 uuid="pp-1", date_enrolled=T0, **live)],
        "patient_identifier": [
            dict(patient_identifier_id=1, db="a", patient_id=1, patient_program_id=1,
                 uuid="pi-1", **live),
            dict(patient_identifier_id=2, db="a", patient_id=2, patient_program_id=9,
                 uuid="pi-2", **live)],
        "patient_appointment": [
            dict(patient_appointment_id=1, db="a", patient_id=1, provider_id=1,
                 related_appointment_id=2, date_honored=T0, uuid="ap-1", **live),
            dict(patient_appointment_id=2, db="a", patient_id=2, provider_id=7,
                 uuid="ap-2", **live)],
        "appointment_provider": [
            dict(patient_appointment_provider_id=1, db="a", patient_appointment_id=1,
                 provider_id=2, uuid="apr-1", **live),
            dict(patient_appointment_provider_id=2, db="a", patient_appointment_id=1,
                 provider_id=8, uuid="apr-2", **live)],
        "appointment_audit": [
            dict(patient_appointment_audit_id=1, db="a", appointment_id=2, uuid="aa-1", **live),
            dict(patient_appointment_audit_id=2, db="a", appointment_id=9, uuid="aa-2", **live)],
        "visit": [dict(visit_id=1, db="a", patient_id=1, visit_type_id=1, date_started=T0,
                       uuid="v-1", **live)],
        "visit_attribute": [dict(visit_attribute_id=1, db="a", visit_id=1, uuid="va-1", **live),
                            dict(visit_attribute_id=2, db="a", visit_id=5, uuid="va-2", **live)],
        "encounter": [dict(encounter_id=1, db="a", patient_id=1, visit_id=1, encounter_type=1,
                           encounter_datetime=T0, uuid="e-1", **live)],
        "encounter_provider": [
            dict(encounter_provider_id=1, db="a", encounter_id=1, provider_id=1, uuid="ep-1",
                 **live),
            dict(encounter_provider_id=2, db="a", encounter_id=1, provider_id=8, uuid="ep-2",
                 **live)],
        "care_order": [dict(order_id=1, db="a", patient_id=1, encounter_id=1, order_type_id=2,
                            concept_id=1, care_setting=1, order_action="NEW", order_number="O1",
                            urgency="ROUTINE", date_activated=T0, uuid="o-1", **live)],
        "drug_order": [dict(order_id=1, db="a", dose=2.5, route=3),
                       dict(order_id=4, db="a", dose=1.0, route=3)],
        "order_group": [
            dict(order_group_id=1, db="a", patient_id=1, encounter_id=1, uuid="og-1", **live),
            dict(order_group_id=2, db="a", patient_id=1, encounter_id=1, parent_order_group=1,
                 uuid="og-2", **live)],
        "obs": [dict(obs_id=1, db="a", person_id=1, concept_id=1, obs_datetime=T0, status="FINAL",
                     uuid="ob-1", **live)],
        "relationship": [
            dict(relationship_id=1, db="a", person_a=1, person_b=2, uuid="r-1", **live),
            dict(relationship_id=2, db="a", person_a=1, person_b=3, uuid="r-2", **live)],
        "patient_contact": [dict(id=1, db="a", patient_related_to=1, patient_id=3, obs_group_id=1,
                                 uuid="pc-1", voided=0, date_created=T0)],
        "client_trace": [dict(id=1, db="a", client_id=1, uuid="ct-1", voided=0),
                         dict(id=2, db="a", client_id=6, uuid="ct-2", voided=0)],
        "patient_risk_score": [
            dict(id=1, db="a", patient_id=1, source_system_uuid="s-1", risk_score=0.5, **live),
            dict(id=2, db="a", patient_id=2, source_system_uuid=None, risk_score=0.1, **live),
            dict(id=1, db="central", patient_id=99, source_system_uuid="s-9", risk_score=0.2,
                 **live)],
        "lab_manifest": [dict(id=1, db="a", uuid="lm-1", **live),
                         dict(id=4, db="central", uuid="lm-1", **live)],
        "lab_manifest_order": [dict(id=1, db="a", manifest_id=1, order_id=1, uuid="lo-1", voided=0),
                               dict(id=2, db="a", manifest_id=1, order_id=9, uuid="lo-2",
                                    voided=0)],
        "facility": [dict(location_id=i, name=name, retired=0, uuid=f"f-{i}", date_created=T0)
                     for i, name in ((1, "Elsewhere"), (2, DEFAULT_LOCATION_NAME))],
    }


def _write(spark, tables) -> str:
    folder = tempfile.mkdtemp(prefix="sitefold-ext-")
    ddls = {**SCHEMAS, **EXTRA_SCHEMAS}
    for name, ddl in ddls.items():
        schema = StructType.fromDDL(ddl)
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def merged(spark):
    folder = _write(spark, made_up_tables())
    st = StackedTables(spark, folder)
    first = merge_site(spark, st, "a", new_run_dir(spark, "ext"), specs=EXTENDED)
    return st, first


def rows(res, table, *cols):
    return sorted(tuple(r[c] for c in cols) for r in res.inserted(table).collect())


def test_user_roles_follow_tracked_accounts(merged):
    _, res = merged
    assert rows(res, "user_role", "user_id", "role") == [(1, "Clerk")]


def test_provider_attributes_first_per_uuid(merged):
    _, res = merged
    assert rows(res, "provider_attribute", "provider_attribute_id", "provider_id", "uuid") == [
        (1, 1, "pa-1")]


def test_identifier_program_optional(merged):
    _, res = merged
    assert rows(res, "patient_identifier", "patient_id", "patient_program_id", "uuid") == [
        (2, 1, "pi-1"), (3, None, "pi-2")]


def test_appointments_blank_and_relink(merged):
    _, res = merged
    got = rows(res, "patient_appointment", "patient_appointment_id", "provider_id",
               "related_appointment_id", "date_honored")
    assert got == [(1, 1, 2, None), (2, None, None, None)]


def test_guarded_providers(merged):
    _, res = merged
    # provider 2 exists at the site but was not merged (retired): kept with NULL;
    # provider 8 does not exist at the site: row dropped
    assert rows(res, "appointment_provider", "uuid", "provider_id") == [("apr-1", None)]
    assert rows(res, "encounter_provider", "uuid", "provider_id") == [("ep-1", 1)]


def test_required_parents(merged):
    _, res = merged
    assert rows(res, "appointment_audit", "uuid", "appointment_id") == [("aa-1", 2)]
    assert rows(res, "visit_attribute", "uuid", "visit_id") == [("va-1", 1)]


def test_drug_order_subtype(merged):
    _, res = merged
    assert rows(res, "drug_order", "order_id", "dose") == [(1, 2.5)]


def test_order_groups_relinked_together(merged):
    _, res = merged
    got = rows(res, "order_group", "order_group_id", "parent_order_group", "previous_order_group")
    assert got == [(1, None, None), (2, 1, None)]
    statuses = {r["merge_status"] for r in res.crosswalks["order_group"].collect()}
    assert statuses == {"MIGRATED"}


def test_relationship_needs_both_patients(merged):
    _, res = merged
    assert rows(res, "relationship", "person_a", "person_b") == [(2, 3)]


def test_contacts_and_traces(merged):
    _, res = merged
    assert rows(res, "patient_contact", "patient_related_to", "patient_id", "obs_group_id") == [
        (2, None, 1)]
    assert rows(res, "client_trace", "uuid", "client_id") == [("ct-1", 1)]


def test_risk_scores_and_manifests(merged):
    _, res = merged
    assert rows(res, "patient_risk_score", "id", "patient_id", "source_system_uuid") == [
        (2, 2, "s-1"), (3, 3, None)]
    assert rows(res, "lab_manifest", "uuid") == []
    assert rows(res, "lab_manifest_order", "uuid", "manifest_id", "order_id") == [
        ("lo-1", 4, 1)]


def test_reports_count_children_of_merged_parents(merged):
    _, res = merged
    report = lambda compute: compute(res).first().asDict()
    assert report(extended.report_appointments) == {
        "source_appointments": 2, "migrated_appointments": 2, "unmigrated_appointments": 0,
        "source_providers": 2, "migrated_providers": 1, "source_audits": 2, "migrated_audits": 1}
    got = report(extended.report_extensions)
    assert got["source_risk_scores"] == 2 and got["migrated_risk_scores"] == 2
    assert got["source_traces"] == 2 and got["migrated_traces"] == 1
    assert got["source_relationships"] == 2 and got["migrated_relationships"] == 1
    assert report(extended.report_programs) == {"source_programs": 1, "merged_programs": 1,
                                                "source_identifiers": 2, "merged_identifiers": 2}


def test_locations_are_filled_where_a_table_has_them(merged):
    _, res = merged
    assert {r["location_id"] for r in res.central("visit").collect()} == {2}
    assert "location_id" not in res.central("patient_identifier").columns
    assert res.backfill["visit"] == 1 and "patient_identifier" not in res.backfill


def test_remerge_adds_only_null_keyed_risk_scores(spark, merged):
    st, res = merged
    central = CentralInput.from_snapshot(spark, f"{res.run_dir}/central",
                                         res.central_before.tables["facility"], EXTENDED)
    again = merge_site(spark, st, "a", new_run_dir(spark, "ext-again"), central=central,
                       specs=EXTENDED)
    counts = {r["table_name"]: r["inserted"] for r in again.report().collect()}
    assert counts.pop("patient_risk_score") == 1
    assert counts.pop("client_trace") == 0
    assert all(v == 0 for v in counts.values()), counts
