WITH
gone_person AS (
    SELECT DISTINCT person_id AS id FROM person
    WHERE db = 'central' AND (origin_site = 'f0001')
),
gone_person_name AS (
    SELECT DISTINCT person_name_id AS id FROM person_name
    WHERE db = 'central' AND (person_id IN (SELECT id FROM gone_person))
),
gone_person_address AS (
    SELECT DISTINCT person_address_id AS id FROM person_address
    WHERE db = 'central' AND (person_id IN (SELECT id FROM gone_person))
),
gone_user_account AS (
    SELECT DISTINCT user_id AS id FROM user_account
    WHERE db = 'central' AND (person_id IN (SELECT id FROM gone_person))
),
gone_provider AS (
    SELECT DISTINCT provider_id AS id FROM provider
    WHERE db = 'central' AND (false)
),
gone_patient AS (
    SELECT DISTINCT patient_id AS id FROM patient
    WHERE db = 'central' AND (patient_id IN (SELECT id FROM gone_person))
),
gone_patient_program AS (
    SELECT DISTINCT patient_program_id AS id FROM patient_program
    WHERE db = 'central' AND (patient_id IN (SELECT id FROM gone_person))
),
gone_visit AS (
    SELECT DISTINCT visit_id AS id FROM visit
    WHERE db = 'central' AND (patient_id IN (SELECT id FROM gone_person))
),
gone_patient_identifier AS (
    SELECT DISTINCT patient_identifier_id AS id FROM patient_identifier
    WHERE db = 'central' AND (patient_id IN (SELECT id FROM gone_person))
),
gone_patient_appointment AS (
    SELECT DISTINCT patient_appointment_id AS id FROM patient_appointment
    WHERE db = 'central' AND (patient_id IN (SELECT id FROM gone_person))
),
gone_encounter AS (
    SELECT DISTINCT encounter_id AS id FROM encounter
    WHERE db = 'central' AND (patient_id IN (SELECT id FROM gone_person))
),
gone_encounter_provider AS (
    SELECT DISTINCT encounter_provider_id AS id FROM encounter_provider
    WHERE db = 'central' AND (encounter_id IN (SELECT id FROM gone_encounter))
),
gone_care_order AS (
    SELECT DISTINCT order_id AS id FROM care_order
    WHERE db = 'central' AND (patient_id IN (SELECT id FROM gone_person) OR encounter_id IN (SELECT id FROM gone_encounter))
),
gone_drug_order AS (
    SELECT DISTINCT order_id AS id FROM drug_order
    WHERE db = 'central' AND (order_id IN (SELECT id FROM gone_care_order))
),
gone_obs AS (
    SELECT DISTINCT obs_id AS id FROM obs
    WHERE db = 'central' AND (person_id IN (SELECT id FROM gone_person))
)
SELECT 'person' AS table_name,
    count(DISTINCT person_id) FILTER (WHERE person_id IN (SELECT id FROM gone_person)) AS removed_rows,
    count(DISTINCT person_id) FILTER (WHERE person_id NOT IN (SELECT id FROM gone_person) AND (false)) AS cleared_rows,
    count(DISTINCT person_id) FILTER (WHERE person_id NOT IN (SELECT id FROM gone_person)) AS remaining_rows
FROM person WHERE db = 'central'
UNION ALL
SELECT 'person_name' AS table_name,
    count(DISTINCT person_name_id) FILTER (WHERE person_name_id IN (SELECT id FROM gone_person_name)) AS removed_rows,
    count(DISTINCT person_name_id) FILTER (WHERE person_name_id NOT IN (SELECT id FROM gone_person_name) AND (false)) AS cleared_rows,
    count(DISTINCT person_name_id) FILTER (WHERE person_name_id NOT IN (SELECT id FROM gone_person_name)) AS remaining_rows
FROM person_name WHERE db = 'central'
UNION ALL
SELECT 'person_address' AS table_name,
    count(DISTINCT person_address_id) FILTER (WHERE person_address_id IN (SELECT id FROM gone_person_address)) AS removed_rows,
    count(DISTINCT person_address_id) FILTER (WHERE person_address_id NOT IN (SELECT id FROM gone_person_address) AND (false)) AS cleared_rows,
    count(DISTINCT person_address_id) FILTER (WHERE person_address_id NOT IN (SELECT id FROM gone_person_address)) AS remaining_rows
FROM person_address WHERE db = 'central'
UNION ALL
SELECT 'user_account' AS table_name,
    count(DISTINCT user_id) FILTER (WHERE user_id IN (SELECT id FROM gone_user_account)) AS removed_rows,
    count(DISTINCT user_id) FILTER (WHERE user_id NOT IN (SELECT id FROM gone_user_account) AND (false)) AS cleared_rows,
    count(DISTINCT user_id) FILTER (WHERE user_id NOT IN (SELECT id FROM gone_user_account)) AS remaining_rows
FROM user_account WHERE db = 'central'
UNION ALL
SELECT 'provider' AS table_name,
    count(DISTINCT provider_id) FILTER (WHERE provider_id IN (SELECT id FROM gone_provider)) AS removed_rows,
    count(DISTINCT provider_id) FILTER (WHERE provider_id NOT IN (SELECT id FROM gone_provider) AND (person_id IN (SELECT id FROM gone_person))) AS cleared_rows,
    count(DISTINCT provider_id) FILTER (WHERE provider_id NOT IN (SELECT id FROM gone_provider)) AS remaining_rows
FROM provider WHERE db = 'central'
UNION ALL
SELECT 'patient' AS table_name,
    count(DISTINCT patient_id) FILTER (WHERE patient_id IN (SELECT id FROM gone_patient)) AS removed_rows,
    count(DISTINCT patient_id) FILTER (WHERE patient_id NOT IN (SELECT id FROM gone_patient) AND (false)) AS cleared_rows,
    count(DISTINCT patient_id) FILTER (WHERE patient_id NOT IN (SELECT id FROM gone_patient)) AS remaining_rows
FROM patient WHERE db = 'central'
UNION ALL
SELECT 'patient_program' AS table_name,
    count(DISTINCT patient_program_id) FILTER (WHERE patient_program_id IN (SELECT id FROM gone_patient_program)) AS removed_rows,
    count(DISTINCT patient_program_id) FILTER (WHERE patient_program_id NOT IN (SELECT id FROM gone_patient_program) AND (false)) AS cleared_rows,
    count(DISTINCT patient_program_id) FILTER (WHERE patient_program_id NOT IN (SELECT id FROM gone_patient_program)) AS remaining_rows
FROM patient_program WHERE db = 'central'
UNION ALL
SELECT 'visit' AS table_name,
    count(DISTINCT visit_id) FILTER (WHERE visit_id IN (SELECT id FROM gone_visit)) AS removed_rows,
    count(DISTINCT visit_id) FILTER (WHERE visit_id NOT IN (SELECT id FROM gone_visit) AND (false)) AS cleared_rows,
    count(DISTINCT visit_id) FILTER (WHERE visit_id NOT IN (SELECT id FROM gone_visit)) AS remaining_rows
FROM visit WHERE db = 'central'
UNION ALL
SELECT 'patient_identifier' AS table_name,
    count(DISTINCT patient_identifier_id) FILTER (WHERE patient_identifier_id IN (SELECT id FROM gone_patient_identifier)) AS removed_rows,
    count(DISTINCT patient_identifier_id) FILTER (WHERE patient_identifier_id NOT IN (SELECT id FROM gone_patient_identifier) AND (patient_program_id IN (SELECT id FROM gone_patient_program))) AS cleared_rows,
    count(DISTINCT patient_identifier_id) FILTER (WHERE patient_identifier_id NOT IN (SELECT id FROM gone_patient_identifier)) AS remaining_rows
FROM patient_identifier WHERE db = 'central'
UNION ALL
SELECT 'patient_appointment' AS table_name,
    count(DISTINCT patient_appointment_id) FILTER (WHERE patient_appointment_id IN (SELECT id FROM gone_patient_appointment)) AS removed_rows,
    count(DISTINCT patient_appointment_id) FILTER (WHERE patient_appointment_id NOT IN (SELECT id FROM gone_patient_appointment) AND (related_appointment_id IN (SELECT id FROM gone_patient_appointment))) AS cleared_rows,
    count(DISTINCT patient_appointment_id) FILTER (WHERE patient_appointment_id NOT IN (SELECT id FROM gone_patient_appointment)) AS remaining_rows
FROM patient_appointment WHERE db = 'central'
UNION ALL
SELECT 'encounter' AS table_name,
    count(DISTINCT encounter_id) FILTER (WHERE encounter_id IN (SELECT id FROM gone_encounter)) AS removed_rows,
    count(DISTINCT encounter_id) FILTER (WHERE encounter_id NOT IN (SELECT id FROM gone_encounter) AND (visit_id IN (SELECT id FROM gone_visit))) AS cleared_rows,
    count(DISTINCT encounter_id) FILTER (WHERE encounter_id NOT IN (SELECT id FROM gone_encounter)) AS remaining_rows
FROM encounter WHERE db = 'central'
UNION ALL
SELECT 'encounter_provider' AS table_name,
    count(DISTINCT encounter_provider_id) FILTER (WHERE encounter_provider_id IN (SELECT id FROM gone_encounter_provider)) AS removed_rows,
    count(DISTINCT encounter_provider_id) FILTER (WHERE encounter_provider_id NOT IN (SELECT id FROM gone_encounter_provider) AND (false)) AS cleared_rows,
    count(DISTINCT encounter_provider_id) FILTER (WHERE encounter_provider_id NOT IN (SELECT id FROM gone_encounter_provider)) AS remaining_rows
FROM encounter_provider WHERE db = 'central'
UNION ALL
SELECT 'care_order' AS table_name,
    count(DISTINCT order_id) FILTER (WHERE order_id IN (SELECT id FROM gone_care_order)) AS removed_rows,
    count(DISTINCT order_id) FILTER (WHERE order_id NOT IN (SELECT id FROM gone_care_order) AND (previous_order_id IN (SELECT id FROM gone_care_order))) AS cleared_rows,
    count(DISTINCT order_id) FILTER (WHERE order_id NOT IN (SELECT id FROM gone_care_order)) AS remaining_rows
FROM care_order WHERE db = 'central'
UNION ALL
SELECT 'drug_order' AS table_name,
    count(DISTINCT order_id) FILTER (WHERE order_id IN (SELECT id FROM gone_drug_order)) AS removed_rows,
    count(DISTINCT order_id) FILTER (WHERE order_id NOT IN (SELECT id FROM gone_drug_order) AND (false)) AS cleared_rows,
    count(DISTINCT order_id) FILTER (WHERE order_id NOT IN (SELECT id FROM gone_drug_order)) AS remaining_rows
FROM drug_order WHERE db = 'central'
UNION ALL
SELECT 'obs' AS table_name,
    count(DISTINCT obs_id) FILTER (WHERE obs_id IN (SELECT id FROM gone_obs)) AS removed_rows,
    count(DISTINCT obs_id) FILTER (WHERE obs_id NOT IN (SELECT id FROM gone_obs) AND (encounter_id IN (SELECT id FROM gone_encounter) OR order_id IN (SELECT id FROM gone_care_order) OR obs_group_id IN (SELECT id FROM gone_obs) OR previous_version IN (SELECT id FROM gone_obs))) AS cleared_rows,
    count(DISTINCT obs_id) FILTER (WHERE obs_id NOT IN (SELECT id FROM gone_obs)) AS remaining_rows
FROM obs WHERE db = 'central'
