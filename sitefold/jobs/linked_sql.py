"""Plain SQL statements of the merges that finish a site merge, used to test them.

``CHAIN`` goes on from that of ``merge_sql``: identifiers, appointments, encounter providers and drug
orders, each in the DuckDB dialect over views named like the stacked tables.
"""

from __future__ import annotations

from sitefold.jobs import merge_sql
from sitefold.jobs.merge_sql import SITE

_AUDIT = ("coalesce(creator, 1) AS creator, date_created, changed_by, date_changed, voided, voided_by, "
          "date_voided, void_reason")

CHAIN = merge_sql.CHAIN + f""",
si AS (SELECT DISTINCT * EXCLUDE (db) FROM patient_identifier WHERE db = '{SITE}'),
ci AS (SELECT DISTINCT * EXCLUDE (db) FROM patient_identifier WHERE db = 'central'),
i_ins AS (
    SELECT (SELECT coalesce(max(patient_identifier_id), 0) FROM ci)
               + row_number() OVER (ORDER BY si.patient_identifier_id) AS patient_identifier_id,
        p.target_id AS patient_id, g.target_id AS patient_program_id, identifier, identifier_type, preferred,
        location_id, uuid, {_AUDIT}
    FROM si JOIN xw_patient p ON si.patient_id = p.source_id
    LEFT JOIN xw_program g ON si.patient_program_id = g.source_id
    WHERE NOT EXISTS (SELECT 1 FROM ci WHERE ci.uuid = si.uuid)
),
sap AS (SELECT DISTINCT * EXCLUDE (db) FROM patient_appointment WHERE db = '{SITE}'),
cap AS (SELECT DISTINCT * EXCLUDE (db) FROM patient_appointment WHERE db = 'central'),
ap_stage AS (
    SELECT (SELECT coalesce(max(patient_appointment_id), 0) FROM cap)
               + row_number() OVER (ORDER BY sap.patient_appointment_id) AS new_id,
        p.target_id AS new_patient, r.target_id AS new_provider, sap.*
    FROM sap JOIN xw_patient p ON sap.patient_id = p.source_id
    LEFT JOIN xw_provider r ON sap.provider_id = r.source_id
    WHERE NOT EXISTS (SELECT 1 FROM cap WHERE cap.uuid = sap.uuid)
),
xw_appointment AS (
    SELECT s.patient_appointment_id AS source_id, t.id AS target_id
    FROM sap s JOIN (SELECT patient_appointment_id AS id, uuid FROM cap
                     UNION ALL SELECT new_id, uuid FROM ap_stage) t ON t.uuid = s.uuid
),
ap_ins AS (
    SELECT new_id AS patient_appointment_id, new_patient AS patient_id, new_provider AS provider_id,
        appointment_number, start_date_time, end_date_time, appointment_service_id, appointment_service_type_id,
        status, location_id, appointment_kind, comments, x.target_id AS related_appointment_id,
        tele_health_video_link, CAST(NULL AS TIMESTAMP) AS date_honored, priority, date_appointment_scheduled,
        uuid, {_AUDIT}
    FROM ap_stage a LEFT JOIN xw_appointment x ON a.related_appointment_id = x.source_id
),
ap_relink AS (
    SELECT c.patient_appointment_id
    FROM xw_appointment x JOIN sap s ON s.patient_appointment_id = x.source_id
    JOIN cap c ON c.patient_appointment_id = x.target_id
    LEFT JOIN xw_appointment m ON s.related_appointment_id = m.source_id
    WHERE s.related_appointment_id IS NOT NULL AND c.related_appointment_id IS DISTINCT FROM m.target_id
),
sep AS (SELECT DISTINCT * EXCLUDE (db) FROM encounter_provider WHERE db = '{SITE}'),
cep AS (SELECT DISTINCT * EXCLUDE (db) FROM encounter_provider WHERE db = 'central'),
ep_ins AS (
    SELECT (SELECT coalesce(max(encounter_provider_id), 0) FROM cep)
               + row_number() OVER (ORDER BY sep.encounter_provider_id) AS encounter_provider_id,
        e.target_id AS encounter_id, r.target_id AS provider_id, encounter_role_id, uuid, {_AUDIT}
    FROM sep JOIN xw_encounter e ON sep.encounter_id = e.source_id
    LEFT JOIN xw_provider r ON sep.provider_id = r.source_id
    WHERE sep.provider_id IN (SELECT provider_id FROM spr)
      AND NOT EXISTS (SELECT 1 FROM cep WHERE cep.uuid = sep.uuid)
),
sd AS (SELECT DISTINCT * EXCLUDE (db) FROM drug_order WHERE db = '{SITE}'),
cd AS (SELECT DISTINCT * EXCLUDE (db) FROM drug_order WHERE db = 'central'),
d_ins AS (
    SELECT x.target_id AS order_id, sd.* EXCLUDE (order_id) FROM sd JOIN xw_order x ON sd.order_id = x.source_id
    WHERE x.target_id NOT IN (SELECT order_id FROM cd)
)"""

_FILLED = ("(SELECT count(*) FROM (SELECT location_id FROM ci UNION ALL SELECT location_id FROM i_ins) "
           "WHERE location_id IS NULL AND (SELECT id FROM facility_id) IS NOT NULL)")

# Table: its site rows, central rows and inserted rows, and how many were relinked and given a location.
_TABLES = (
    ("patient_identifier", "si", "ci", "i_ins", "0", _FILLED),
    ("patient_appointment", "sap", "cap", "ap_ins", "(SELECT count(*) FROM ap_relink)", "0"),
    ("encounter_provider", "sep", "cep", "ep_ins", "0", "0"),
    ("drug_order", "sd", "cd", "d_ins", "0", "0"),
)


def statements() -> dict[str, str]:
    """Every statement by job name."""
    report = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {site}) AS source_rows, "
        f"(SELECT count(*) FROM {new}) AS inserted, {relinked} AS relinked, {filled} AS locations_filled, "
        f"(SELECT count(*) FROM {central}) + (SELECT count(*) FROM {new}) AS central_rows_after"
        for name, site, central, new, relinked, filled in _TABLES)
    rows = {f"merge_{name}": f"WITH {CHAIN}\nSELECT * FROM {new}" for name, _, _, new, _, _ in _TABLES[:3]}
    return {"merge_site_extensions": f"WITH {CHAIN}\n{report}", **rows}
