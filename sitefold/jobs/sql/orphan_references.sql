-- Central rows whose non-NULL foreign key names no central parent row, per column.
SELECT 'person_name' AS table_name, 'person_id' AS column_name, CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT person_name_id, person_id FROM person_name WHERE db = 'central' AND person_id IS NOT NULL) x
WHERE x.person_id NOT IN (SELECT person_id FROM person WHERE db = 'central' AND person_id IS NOT NULL)
UNION ALL
SELECT 'person_address' AS table_name, 'person_id' AS column_name, CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT person_address_id, person_id FROM person_address WHERE db = 'central' AND person_id IS NOT NULL) x
WHERE x.person_id NOT IN (SELECT person_id FROM person WHERE db = 'central' AND person_id IS NOT NULL)
UNION ALL
SELECT 'user_account' AS table_name, 'person_id' AS column_name, CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT user_id, person_id FROM user_account WHERE db = 'central' AND person_id IS NOT NULL) x
WHERE x.person_id NOT IN (SELECT person_id FROM person WHERE db = 'central' AND person_id IS NOT NULL)
UNION ALL
SELECT 'provider' AS table_name, 'person_id' AS column_name, CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT provider_id, person_id FROM provider WHERE db = 'central' AND person_id IS NOT NULL) x
WHERE x.person_id NOT IN (SELECT person_id FROM person WHERE db = 'central' AND person_id IS NOT NULL)
UNION ALL
SELECT 'patient' AS table_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT patient_id, patient_id FROM patient WHERE db = 'central' AND patient_id IS NOT NULL) x
WHERE x.patient_id NOT IN (SELECT person_id FROM person WHERE db = 'central' AND person_id IS NOT NULL)
UNION ALL
SELECT 'obs' AS table_name, 'person_id' AS column_name, CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT obs_id, person_id FROM obs WHERE db = 'central' AND person_id IS NOT NULL) x
WHERE x.person_id NOT IN (SELECT person_id FROM person WHERE db = 'central' AND person_id IS NOT NULL)
UNION ALL
SELECT 'patient_program' AS table_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT patient_program_id, patient_id FROM patient_program WHERE db = 'central' AND patient_id IS NOT NULL) x
WHERE x.patient_id NOT IN (SELECT patient_id FROM patient WHERE db = 'central' AND patient_id IS NOT NULL)
UNION ALL
SELECT 'visit' AS table_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT visit_id, patient_id FROM visit WHERE db = 'central' AND patient_id IS NOT NULL) x
WHERE x.patient_id NOT IN (SELECT patient_id FROM patient WHERE db = 'central' AND patient_id IS NOT NULL)
UNION ALL
SELECT 'encounter' AS table_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT encounter_id, patient_id FROM encounter WHERE db = 'central' AND patient_id IS NOT NULL) x
WHERE x.patient_id NOT IN (SELECT patient_id FROM patient WHERE db = 'central' AND patient_id IS NOT NULL)
UNION ALL
SELECT 'care_order' AS table_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT order_id, patient_id FROM care_order WHERE db = 'central' AND patient_id IS NOT NULL) x
WHERE x.patient_id NOT IN (SELECT patient_id FROM patient WHERE db = 'central' AND patient_id IS NOT NULL)
UNION ALL
SELECT 'encounter' AS table_name, 'visit_id' AS column_name, CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT encounter_id, visit_id FROM encounter WHERE db = 'central' AND visit_id IS NOT NULL) x
WHERE x.visit_id NOT IN (SELECT visit_id FROM visit WHERE db = 'central' AND visit_id IS NOT NULL)
UNION ALL
SELECT 'care_order' AS table_name, 'encounter_id' AS column_name, CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT order_id, encounter_id FROM care_order WHERE db = 'central' AND encounter_id IS NOT NULL) x
WHERE x.encounter_id NOT IN (SELECT encounter_id FROM encounter WHERE db = 'central' AND encounter_id IS NOT NULL)
UNION ALL
SELECT 'obs' AS table_name, 'encounter_id' AS column_name, CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT obs_id, encounter_id FROM obs WHERE db = 'central' AND encounter_id IS NOT NULL) x
WHERE x.encounter_id NOT IN (SELECT encounter_id FROM encounter WHERE db = 'central' AND encounter_id IS NOT NULL)
UNION ALL
SELECT 'care_order' AS table_name, 'orderer' AS column_name, CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT order_id, orderer FROM care_order WHERE db = 'central' AND orderer IS NOT NULL) x
WHERE x.orderer NOT IN (SELECT provider_id FROM provider WHERE db = 'central' AND provider_id IS NOT NULL)
UNION ALL
SELECT 'care_order' AS table_name, 'previous_order_id' AS column_name, CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT order_id, previous_order_id FROM care_order WHERE db = 'central' AND previous_order_id IS NOT NULL) x
WHERE x.previous_order_id NOT IN (SELECT order_id FROM care_order WHERE db = 'central' AND order_id IS NOT NULL)
UNION ALL
SELECT 'obs' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT obs_id, order_id FROM obs WHERE db = 'central' AND order_id IS NOT NULL) x
WHERE x.order_id NOT IN (SELECT order_id FROM care_order WHERE db = 'central' AND order_id IS NOT NULL)
UNION ALL
SELECT 'obs' AS table_name, 'obs_group_id' AS column_name, CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT obs_id, obs_group_id FROM obs WHERE db = 'central' AND obs_group_id IS NOT NULL) x
WHERE x.obs_group_id NOT IN (SELECT obs_id FROM obs WHERE db = 'central' AND obs_id IS NOT NULL)
UNION ALL
SELECT 'obs' AS table_name, 'previous_version' AS column_name, CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT obs_id, previous_version FROM obs WHERE db = 'central' AND previous_version IS NOT NULL) x
WHERE x.previous_version NOT IN (SELECT obs_id FROM obs WHERE db = 'central' AND obs_id IS NOT NULL)
UNION ALL
SELECT 'patient_program' AS table_name, 'location_id' AS column_name, CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT patient_program_id, location_id FROM patient_program WHERE db = 'central' AND location_id IS NOT NULL) x
WHERE x.location_id NOT IN (SELECT location_id FROM facility WHERE location_id IS NOT NULL)
UNION ALL
SELECT 'visit' AS table_name, 'location_id' AS column_name, CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT visit_id, location_id FROM visit WHERE db = 'central' AND location_id IS NOT NULL) x
WHERE x.location_id NOT IN (SELECT location_id FROM facility WHERE location_id IS NOT NULL)
UNION ALL
SELECT 'encounter' AS table_name, 'location_id' AS column_name, CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT encounter_id, location_id FROM encounter WHERE db = 'central' AND location_id IS NOT NULL) x
WHERE x.location_id NOT IN (SELECT location_id FROM facility WHERE location_id IS NOT NULL)
UNION ALL
SELECT 'obs' AS table_name, 'location_id' AS column_name, CAST(count(*) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT obs_id, location_id FROM obs WHERE db = 'central' AND location_id IS NOT NULL) x
WHERE x.location_id NOT IN (SELECT location_id FROM facility WHERE location_id IS NOT NULL)
