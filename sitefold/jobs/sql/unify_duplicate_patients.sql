WITH RECURSIVE
live AS (SELECT DISTINCT patient_id FROM patient WHERE db = 'central' AND voided = 0),
numbers AS (
    SELECT DISTINCT patient_id, lower(trim(identifier)) AS number
    FROM patient_identifier
    WHERE db = 'central' AND identifier_type = 2 AND voided = 0 AND trim(identifier) <> ''
      AND patient_id IN (SELECT patient_id FROM live)
),
reach AS (
    SELECT patient_id, patient_id AS other FROM numbers
    UNION
    SELECT r.patient_id, b.patient_id
    FROM reach r JOIN numbers a ON a.patient_id = r.other JOIN numbers b ON b.number = a.number
),
absorbed AS (
    SELECT patient_id, min(other) AS survivor_id FROM reach GROUP BY patient_id HAVING min(other) < patient_id
)
SELECT patient_id, survivor_id,
    (SELECT count(DISTINCT patient_program_id) FROM patient_program t
     WHERE t.db = 'central' AND t.patient_id = a.patient_id) AS moved_programs,
    (SELECT count(DISTINCT visit_id) FROM visit t
     WHERE t.db = 'central' AND t.patient_id = a.patient_id) AS moved_visits,
    (SELECT count(DISTINCT encounter_id) FROM encounter t
     WHERE t.db = 'central' AND t.patient_id = a.patient_id) AS moved_encounters,
    (SELECT count(DISTINCT order_id) FROM care_order t
     WHERE t.db = 'central' AND t.patient_id = a.patient_id) AS moved_orders,
    (SELECT count(DISTINCT obs_id) FROM obs t
     WHERE t.db = 'central' AND t.person_id = a.patient_id) AS moved_obs
FROM absorbed a
