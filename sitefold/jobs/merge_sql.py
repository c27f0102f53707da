"""Plain SQL statement of the site merge of ``f0001``, used to test the merge jobs.

``CHAIN`` is one ``WITH`` list that merges the eleven carried tables in order,
each against the central rows left by the earlier ones, written in the DuckDB
dialect over views named like the stacked tables. Each job's statement is the
chain followed by a final ``SELECT``.
"""

from __future__ import annotations

SITE = "f0001"
RUN_TS = "2027-01-01 02:00:00"


def _derived(table: str, col: str) -> str:
    """Derived uuid: md5 of site, table and source uuid laid out 8-4-4-4-12."""
    h = f"md5(concat_ws('|', '{SITE}', '{table}', {col}))"
    return (f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4)"
            f" || '-' || substr({h}, 17, 4) || '-' || substr({h}, 21, 12))")


def _uuid_xw(name: str, site_rel: str, key: str, after: str) -> str:
    return (f"{name} AS (SELECT s.{key} AS source_id, t.target_id, s.uuid AS source_uuid "
            f"FROM {site_rel} s JOIN (SELECT uuid, max({key}) AS target_id FROM ({after}) "
            f"WHERE uuid IS NOT NULL GROUP BY uuid) t ON s.uuid = t.uuid)")


def _site(alias: str, table: str) -> str:
    return f"{alias} AS (SELECT DISTINCT * EXCLUDE (db) FROM {table} WHERE db = '{SITE}')"


def _central(alias: str, table: str) -> str:
    return f"{alias} AS (SELECT DISTINCT * EXCLUDE (db) FROM {table} WHERE db = 'central')"


def _max(rel: str, key: str) -> str:
    return f"(SELECT coalesce(max({key}), 0) FROM {rel})"


_VOID = "voided, voided_by, date_voided, void_reason"
_AUDIT = "changed_by, date_changed"

CHAIN = ",\n".join([
    # person
    _site("sp", "person"), _central("cp", "person"),
    ("p_new AS (SELECT sp.*, row_number() OVER (ORDER BY sp.person_id) AS rk FROM sp "
     "WHERE sp.voided = 0 AND NOT EXISTS (SELECT 1 FROM cp WHERE cp.origin_site = "
     f"'{SITE}' AND cp.person_id2 = sp.person_id))"),
    (f"p_ins AS (SELECT {_max('cp', 'person_id')} + rk AS person_id, person_id AS person_id2, "
     f"'{SITE}' AS origin_site, CASE WHEN EXISTS (SELECT 1 FROM cp WHERE cp.uuid = p_new.uuid) "
     f"THEN {_derived('person', 'p_new.uuid')} ELSE p_new.uuid END AS uuid, gender, birthdate, "
     "birthdate_estimated, dead, death_date, cause_of_death, deathdate_estimated, birthtime, "
     f"creator, date_created, {_AUDIT}, {_VOID} FROM p_new)"),
    ("person_after AS (SELECT person_id, person_id2, origin_site FROM cp UNION ALL "
     "SELECT person_id, person_id2, origin_site FROM p_ins)"),
    ("xw_person AS (SELECT s.person_id AS source_id, o.target_id, s.uuid AS source_uuid FROM sp s "
     "JOIN (SELECT person_id2, max(person_id) AS target_id FROM person_after WHERE origin_site = "
     f"'{SITE}' AND person_id2 IS NOT NULL GROUP BY person_id2) o ON s.person_id = o.person_id2)"),
    # user_account
    _site("su", "user_account"), _central("cu", "user_account"),
    ("u_cand AS (SELECT su.* EXCLUDE (person_id), x.target_id AS person_id FROM su "
     "JOIN xw_person x ON su.person_id = x.source_id WHERE su.retired = 0 AND su.system_id "
     "IS NOT NULL AND lower(rtrim(su.system_id)) NOT IN ('admin', 'daemon'))"),
    ("u_new AS (SELECT *, row_number() OVER (ORDER BY user_id) AS rk FROM u_cand "
     "WHERE NOT EXISTS (SELECT 1 FROM cu WHERE cu.uuid = u_cand.uuid))"),
    (f"u_ins AS (SELECT {_max('cu', 'user_id')} + rk AS user_id, person_id, system_id, username, "
     "password, salt, secret_question, secret_answer, activation_key, email, uuid, creator, "
     "date_created, changed_by, date_changed, retired, retired_by, date_retired, retire_reason "
     "FROM u_new)"),
    ("users_after AS (SELECT user_id, person_id, system_id FROM cu UNION ALL "
     "SELECT user_id, person_id, system_id FROM u_ins)"),
    ("tracking AS (SELECT a.system_id, a.username, a.user_id AS source_user_id, "
     f"c.user_id AS new_user_id, TIMESTAMP '{RUN_TS}' AS merge_timestamp FROM u_cand a "
     "JOIN users_after c ON c.person_id = a.person_id AND c.system_id = a.system_id)"),
    # provider
    _site("spr", "provider"), _central("cpr", "provider"),
    ("pr_new AS (SELECT spr.*, row_number() OVER (ORDER BY provider_id) AS rk FROM spr "
     "WHERE retired = 0 AND NOT EXISTS (SELECT 1 FROM cpr WHERE cpr.uuid = spr.uuid))"),
    (f"pr_ins AS (SELECT {_max('cpr', 'provider_id')} + rk AS provider_id, x.target_id AS "
     "person_id, name, identifier, uuid, role_id, speciality_id, coalesce(creator, 1) AS creator, "
     "date_created, changed_by, date_changed, retired, retired_by, date_retired, retire_reason "
     "FROM pr_new LEFT JOIN xw_person x ON pr_new.person_id = x.source_id)"),
    _uuid_xw("xw_provider", "spr", "provider_id",
             "SELECT provider_id, uuid FROM cpr UNION ALL SELECT provider_id, uuid FROM pr_ins"),
    # patient
    _site("spa", "patient"), _central("cpa", "patient"),
    ("pa_cand AS (SELECT spa.*, x.target_id FROM spa JOIN xw_person x "
     "ON spa.patient_id = x.source_id WHERE spa.voided = 0)"),
    ("pa_ins AS (SELECT c.target_id AS patient_id, c.allergy_status, coalesce((SELECT "
     "min(t.new_user_id) FROM tracking t WHERE t.source_user_id = c.creator), 1) AS creator, "
     f"date_created, {_AUDIT}, {_VOID} FROM pa_cand c WHERE NOT EXISTS "
     "(SELECT 1 FROM cpa WHERE cpa.patient_id = c.target_id))"),
    (f"xw_patient AS (SELECT '{SITE}' AS site, c.patient_id AS source_id, c.target_id, "
     "CASE WHEN c.target_id IN (SELECT patient_id FROM cpa UNION ALL SELECT patient_id "
     "FROM pa_ins) THEN 'merged' ELSE 'pending' END AS merge_status FROM pa_cand c)"),
    # patient_program
    _site("spp", "patient_program"), _central("cpp", "patient_program"),
    ("pp_new AS (SELECT s.*, x.target_id AS new_patient, row_number() OVER "
     "(ORDER BY s.patient_program_id) AS rk FROM spp s JOIN xw_patient x "
     "ON s.patient_id = x.source_id WHERE NOT EXISTS (SELECT 1 FROM cpp WHERE cpp.uuid = s.uuid))"),
    (f"pp_ins AS (SELECT {_max('cpp', 'patient_program_id')} + rk AS patient_program_id, "
     "new_patient AS patient_id, program_id, date_enrolled, date_completed, location_id, "
     "outcome_concept_id, uuid, coalesce(creator, 1) AS creator, date_created, "
     f"{_AUDIT}, {_VOID} FROM pp_new)"),
    _uuid_xw("xw_program", "spp", "patient_program_id",
             "SELECT patient_program_id, uuid FROM cpp UNION ALL "
             "SELECT patient_program_id, uuid FROM pp_ins"),
    # person_name
    _site("sn", "person_name"), _central("cn", "person_name"),
    (f"n_cand AS (SELECT s.*, x.target_id AS new_person, {_derived('person_name', 's.uuid')} "
     "AS duuid FROM sn s JOIN xw_person x ON s.person_id = x.source_id WHERE s.voided = 0)"),
    ("n_new AS (SELECT *, row_number() OVER (ORDER BY person_name_id) AS rk FROM n_cand c "
     "WHERE NOT EXISTS (SELECT 1 FROM cn WHERE cn.person_id = c.new_person "
     "AND (cn.uuid = c.uuid OR cn.uuid = c.duuid)))"),
    (f"n_ins AS (SELECT {_max('cn', 'person_name_id')} + rk AS person_name_id, new_person AS "
     "person_id, CASE WHEN EXISTS (SELECT 1 FROM cn WHERE cn.uuid = n_new.uuid) THEN duuid "
     "ELSE uuid END AS uuid, preferred, prefix, given_name, middle_name, family_name, "
     f"family_name2, degree, creator, date_created, {_VOID} FROM n_new)"),
    # person_address
    _site("sa", "person_address"), _central("ca", "person_address"),
    (f"a_cand AS (SELECT s.*, x.target_id AS new_person, {_derived('person_address', 's.uuid')} "
     "AS duuid FROM sa s JOIN xw_person x ON s.person_id = x.source_id WHERE s.voided = 0)"),
    ("a_new AS (SELECT *, row_number() OVER (ORDER BY person_address_id) AS rk FROM a_cand c "
     "WHERE NOT EXISTS (SELECT 1 FROM ca WHERE ca.person_id = c.new_person "
     "AND (ca.uuid = c.uuid OR ca.uuid = c.duuid)))"),
    ("a_flag AS (SELECT a_new.*, EXISTS (SELECT 1 FROM ca WHERE ca.uuid = a_new.uuid) AS clash, "
     "EXISTS (SELECT 1 FROM ca WHERE ca.person_id = a_new.new_person "
     "AND ca.address1 IS NOT DISTINCT FROM a_new.address1 "
     "AND ca.city_village IS NOT DISTINCT FROM a_new.city_village "
     "AND ca.postal_code IS NOT DISTINCT FROM a_new.postal_code) AS dup FROM a_new)"),
    (f"a_ins AS (SELECT {_max('ca', 'person_address_id')} + rk AS person_address_id, "
     "new_person AS person_id, CASE WHEN clash OR dup THEN duuid ELSE uuid END AS uuid, "
     "preferred, address1, address2, address3, city_village, county_district, state_province, "
     "postal_code, country, latitude, longitude, start_date, end_date, creator, date_created, "
     f"{_AUDIT}, {_VOID}, clash OR dup AS rekeyed FROM a_flag)"),
    # visit
    _site("sv", "visit"), _central("cv", "visit"),
    ("v_new AS (SELECT s.*, x.target_id AS new_patient, row_number() OVER (ORDER BY s.visit_id) "
     "AS rk FROM sv s JOIN xw_patient x ON s.patient_id = x.source_id "
     "WHERE NOT EXISTS (SELECT 1 FROM cv WHERE cv.uuid = s.uuid))"),
    (f"v_ins AS (SELECT {_max('cv', 'visit_id')} + rk AS visit_id, new_patient AS patient_id, "
     "visit_type_id, date_started, date_stopped, indication_concept_id, location_id, uuid, "
     f"coalesce(creator, 1) AS creator, date_created, {_AUDIT}, {_VOID} FROM v_new)"),
    _uuid_xw("xw_visit", "sv", "visit_id",
             "SELECT visit_id, uuid FROM cv UNION ALL SELECT visit_id, uuid FROM v_ins"),
    # encounter
    _site("se", "encounter"), _central("ce", "encounter"),
    ("e_new AS (SELECT s.*, x.target_id AS new_patient, row_number() OVER "
     "(ORDER BY s.encounter_id) AS rk FROM se s JOIN xw_patient x ON s.patient_id = x.source_id "
     "WHERE NOT EXISTS (SELECT 1 FROM ce WHERE ce.uuid = s.uuid))"),
    (f"e_ins AS (SELECT {_max('ce', 'encounter_id')} + rk AS encounter_id, new_patient AS "
     "patient_id, xv.target_id AS visit_id, encounter_type, location_id, form_id, "
     f"encounter_datetime, uuid, coalesce(creator, 1) AS creator, date_created, {_AUDIT}, "
     f"{_VOID} FROM e_new LEFT JOIN xw_visit xv ON e_new.visit_id = xv.source_id)"),
    _uuid_xw("xw_encounter", "se", "encounter_id",
             "SELECT encounter_id, uuid FROM ce UNION ALL SELECT encounter_id, uuid FROM e_ins"),
    # care_order
    _site("so", "care_order"), _central("co", "care_order"),
    ("o_new AS (SELECT s.*, xp.target_id AS new_patient, xe.target_id AS new_encounter, "
     "row_number() OVER (ORDER BY s.order_id) AS rk FROM so s JOIN xw_patient xp "
     "ON s.patient_id = xp.source_id JOIN xw_encounter xe ON s.encounter_id = xe.source_id "
     "WHERE NOT EXISTS (SELECT 1 FROM co WHERE co.uuid = s.uuid))"),
    (f"o_stage AS (SELECT {_max('co', 'order_id')} + rk AS order_id, new_patient AS patient_id, "
     "new_encounter AS encounter_id, xpr.target_id AS orderer, o_new.previous_order_id AS "
     "src_prev, order_type_id, concept_id, instructions, date_activated, auto_expire_date, "
     "date_stopped, order_reason, urgency, order_number, order_action, care_setting, "
     "accession_number, uuid, coalesce(creator, 1) AS creator, date_created, "
     f"{_VOID} FROM o_new LEFT JOIN xw_provider xpr ON o_new.orderer = xpr.source_id)"),
    _uuid_xw("xw_order", "so", "order_id",
             "SELECT order_id, uuid FROM co UNION ALL SELECT order_id, uuid FROM o_stage"),
    ("o_ins AS (SELECT o.order_id, o.patient_id, o.encounter_id, o.orderer, x.target_id AS "
     "previous_order_id, CAST(NULL AS BIGINT) AS order_group_id, order_type_id, concept_id, "
     "instructions, date_activated, auto_expire_date, date_stopped, order_reason, urgency, "
     "order_number, order_action, care_setting, accession_number, uuid, creator, date_created, "
     f"{_VOID} FROM o_stage o LEFT JOIN xw_order x ON o.src_prev = x.source_id)"),
    ("o_relink AS (SELECT x.target_id AS order_id, m.target_id AS previous_order_id, "
     "c.previous_order_id AS old_previous FROM xw_order x JOIN so s ON s.order_id = x.source_id "
     "JOIN co c ON c.order_id = x.target_id LEFT JOIN xw_order m "
     "ON s.previous_order_id = m.source_id WHERE s.previous_order_id IS NOT NULL)"),
    # obs
    _site("sb", "obs"), _central("cb", "obs"),
    ("b_new AS (SELECT s.*, xp.target_id AS new_person, row_number() OVER (ORDER BY s.obs_id) "
     "AS rk FROM sb s JOIN xw_patient xp ON s.person_id = xp.source_id "
     "WHERE NOT EXISTS (SELECT 1 FROM cb WHERE cb.uuid = s.uuid))"),
    (f"b_stage AS (SELECT {_max('cb', 'obs_id')} + rk AS obs_id, new_person AS person_id, "
     "xe.target_id AS encounter_id, xo.target_id AS order_id, b_new.obs_group_id AS src_group, "
     "b_new.previous_version AS src_prev, concept_id, obs_datetime, location_id, value_coded, "
     "value_numeric, value_datetime, value_text, comments, status, interpretation, uuid, "
     f"coalesce(creator, 1) AS creator, date_created, {_VOID} FROM b_new "
     "LEFT JOIN xw_encounter xe ON b_new.encounter_id = xe.source_id "
     "LEFT JOIN xw_order xo ON b_new.order_id = xo.source_id)"),
    _uuid_xw("xw_obs", "sb", "obs_id",
             "SELECT obs_id, uuid FROM cb UNION ALL SELECT obs_id, uuid FROM b_stage"),
    ("b_ins AS (SELECT b.obs_id, b.person_id, b.encounter_id, b.order_id, g.target_id AS "
     "obs_group_id, v.target_id AS previous_version, concept_id, obs_datetime, location_id, "
     "value_coded, value_numeric, value_datetime, value_text, comments, status, interpretation, "
     f"uuid, creator, date_created, {_VOID} FROM b_stage b "
     "LEFT JOIN xw_obs g ON b.src_group = g.source_id "
     "LEFT JOIN xw_obs v ON b.src_prev = v.source_id)"),
    ("b_relink AS (SELECT x.target_id AS obs_id, CASE WHEN s.obs_group_id IS NOT NULL THEN "
     "g.target_id ELSE c.obs_group_id END AS obs_group_id, CASE WHEN s.previous_version IS NOT "
     "NULL THEN v.target_id ELSE c.previous_version END AS previous_version, "
     "c.obs_group_id AS old_group, c.previous_version AS old_previous "
     "FROM xw_obs x JOIN sb s ON s.obs_id = x.source_id JOIN cb c ON c.obs_id = x.target_id "
     "LEFT JOIN xw_obs g ON s.obs_group_id = g.source_id "
     "LEFT JOIN xw_obs v ON s.previous_version = v.source_id "
     "WHERE s.obs_group_id IS NOT NULL OR s.previous_version IS NOT NULL)"),
    ("facility_id AS (SELECT min(location_id) AS id FROM facility "
     "WHERE lower(rtrim(name)) = 'riverbend sub-county clinic')"),
])

_TABLES = (
    ("person", "sp", "cp", "p_ins", "0"),
    ("user_account", "su", "cu", "u_ins", "0"),
    ("provider", "spr", "cpr", "pr_ins", "0"),
    ("patient", "spa", "cpa", "pa_ins", "0"),
    ("patient_program", "spp", "cpp", "pp_ins", "0"),
    ("person_name", "sn", "cn", "n_ins", "0"),
    ("person_address", "sa", "ca", "a_ins", "0"),
    ("visit", "sv", "cv", "v_ins", "0"),
    ("encounter", "se", "ce", "e_ins", "0"),
    ("care_order", "so", "co", "o_ins",
     "(SELECT count(*) FROM o_relink WHERE previous_order_id IS DISTINCT FROM old_previous)"),
    ("obs", "sb", "cb", "b_ins",
     "(SELECT count(*) FROM b_relink WHERE obs_group_id IS DISTINCT FROM old_group "
     "OR previous_version IS DISTINCT FROM old_previous)"),
)


def _with(final: str) -> str:
    return f"WITH {CHAIN}\n{final}"


def statements() -> dict[str, str]:
    report = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {s}) AS BIGINT) AS source_rows, "
        f"CAST((SELECT count(*) FROM {i}) AS BIGINT) AS inserted, CAST({r} AS BIGINT) AS relinked, "
        f"CAST((SELECT count(*) FROM {c}) + (SELECT count(*) FROM {i}) AS BIGINT) "
        "AS central_rows_after"
        for t, s, c, i, r in _TABLES)
    coverage = {
        t: (f"(SELECT count(*) FROM {s})", f"(SELECT count(*) FROM {x})")
        for t, s, x in (("provider", "spr", "xw_provider"), ("patient_program", "spp", "xw_program"),
                        ("visit", "sv", "xw_visit"), ("encounter", "se", "xw_encounter"),
                        ("care_order", "so", "xw_order"), ("obs", "sb", "xw_obs"))
    }

    def cov3(t: str, source: str, merged: str, unmerged: str) -> str:
        n, m = coverage[t]
        return (f"CAST({n} AS BIGINT) AS {source}, CAST({m} AS BIGINT) AS {merged}, "
                f"CAST({n} - {m} AS BIGINT) AS {unmerged}")

    uuid_xw = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, source_id, target_id, source_uuid, '{st}' AS merge_status "
        f"FROM {x}"
        for t, x, st in (("provider", "xw_provider", "merged_by_uuid"),
                         ("patient_program", "xw_program", "merged_by_uuid"),
                         ("visit", "xw_visit", "migrated_by_uuid"),
                         ("encounter", "xw_encounter", "migrated_by_uuid"),
                         ("care_order", "xw_order", "migrated_by_uuid"),
                         ("obs", "xw_obs", "migrated_by_uuid")))
    address_targets = "(SELECT DISTINCT target_id FROM xw_person)"
    addresses_after = ("(SELECT person_id, preferred FROM ca UNION ALL "
                       "SELECT person_id, preferred FROM a_ins)")
    return {
        "merge_person": _with("SELECT * FROM p_ins"),
        "crosswalk_person": _with(f"SELECT '{SITE}' AS site, * FROM xw_person"),
        "merge_user_account": _with("SELECT * FROM u_ins"),
        "user_tracking": _with("SELECT * FROM tracking"),
        "merge_provider": _with("SELECT * FROM pr_ins"),
        "merge_patient": _with("SELECT * FROM pa_ins"),
        "crosswalk_patient": _with("SELECT * FROM xw_patient"),
        "merge_patient_program": _with("SELECT * FROM pp_ins"),
        "merge_person_name": _with("SELECT * FROM n_ins"),
        "merge_person_address": _with("SELECT * EXCLUDE (rekeyed) FROM a_ins"),
        "merge_visit": _with("SELECT * FROM v_ins"),
        "merge_encounter": _with("SELECT * FROM e_ins"),
        "merge_care_order": _with("SELECT * FROM o_ins"),
        "merge_obs": _with("SELECT * FROM b_ins"),
        "relink_previous_orders": _with("SELECT order_id, previous_order_id FROM o_relink"),
        "relink_obs_pointers": _with(
            "SELECT obs_id, obs_group_id, previous_version FROM b_relink"),
        "merge_site": _with(report),
        # a resumed run returns exactly what an uninterrupted one does
        "resume_site_merge": _with(report),
        # the generic merge of one table, visits by default
        "merge_one_table": _with("SELECT * FROM v_ins"),
        # a second run of the same extract inserts nothing
        "remerge_site": _with(
            f"SELECT table_name, inserted AS inserted_first, CAST(0 AS BIGINT) AS inserted_second "
            f"FROM ({report})"),
        "remap_guarded": _with(
            "SELECT o.order_id AS source_id, x.target_id AS orderer_target FROM so o "
            "JOIN (SELECT DISTINCT provider_id FROM spr) p ON o.orderer = p.provider_id "
            "LEFT JOIN xw_provider x ON o.orderer = x.source_id"),
        "crosswalk_by_uuid": _with(uuid_xw),
        "report_users": _with(
            "SELECT CAST((SELECT count(*) FROM su) AS BIGINT) AS source_users, "
            "CAST((SELECT count(*) FROM tracking) AS BIGINT) AS merged_users"),
        "report_providers": _with(f"SELECT {cov3('provider', 'source_providers', 'merged_providers', 'unmerged_providers')}"),
        "report_programs": _with(
            "SELECT CAST((SELECT count(*) FROM spp) AS BIGINT) AS source_programs, "
            "CAST((SELECT count(*) FROM xw_program) AS BIGINT) AS merged_programs"),
        "report_visits": _with(f"SELECT {cov3('visit', 'source_visits', 'migrated_visits', 'unmigrated_visits')}"),
        "report_encounters": _with(f"SELECT {cov3('encounter', 'source_encounters', 'migrated_encounters', 'unmigrated_encounters')}"),
        "report_orders_obs": _with(f"SELECT {cov3('care_order', 'source_orders', 'migrated_orders', 'unmigrated_orders')}, "
            f"{cov3('obs', 'source_obs', 'migrated_obs', 'unmigrated_obs')}"),
        "report_addresses": _with(
            "SELECT CAST((SELECT count(*) FROM sa WHERE voided = 0) AS BIGINT) AS attempted, "
            "CAST((SELECT count(*) FROM a_ins WHERE rekeyed) AS BIGINT) AS conflicts_resolved, "
            f"CAST((SELECT count(*) FROM {addresses_after} WHERE person_id IN {address_targets}) "
            "AS BIGINT) AS merged_addresses, "
            f"CAST((SELECT count(DISTINCT person_id) FROM {addresses_after} WHERE person_id IN "
            f"{address_targets}) AS BIGINT) AS persons_with_address"),
        "report_preferred_addresses": _with(
            "SELECT person_id AS new_person_id, CAST(count(*) FILTER (WHERE preferred = 1) "
            f"AS BIGINT) AS preferred_addresses FROM {addresses_after} WHERE person_id IN "
            f"{address_targets} GROUP BY person_id HAVING count(*) FILTER (WHERE preferred = 1) > 1"),
    }
