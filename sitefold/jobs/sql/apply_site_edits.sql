SELECT DISTINCT 'patient_program' AS table_name, c.patient_program_id AS central_id, s.patient_program_id AS source_id,
    greatest(s.date_created, s.date_changed, s.date_voided) AS last_change,
    c.voided AS voided_before, coalesce(s.voided, 0) AS voided_after
FROM patient_program s JOIN patient_program c ON c.uuid = s.uuid AND c.db = 'central'
WHERE s.db = 'f0001'
  AND greatest(s.date_created, s.date_changed, s.date_voided) > greatest(c.date_created, c.date_changed, c.date_voided)
UNION ALL
SELECT DISTINCT 'visit' AS table_name, c.visit_id AS central_id, s.visit_id AS source_id,
    greatest(s.date_created, s.date_changed, s.date_voided) AS last_change,
    c.voided AS voided_before, coalesce(s.voided, 0) AS voided_after
FROM visit s JOIN visit c ON c.uuid = s.uuid AND c.db = 'central'
WHERE s.db = 'f0001'
  AND greatest(s.date_created, s.date_changed, s.date_voided) > greatest(c.date_created, c.date_changed, c.date_voided)
UNION ALL
SELECT DISTINCT 'encounter' AS table_name, c.encounter_id AS central_id, s.encounter_id AS source_id,
    greatest(s.date_created, s.date_changed, s.date_voided) AS last_change,
    c.voided AS voided_before, coalesce(s.voided, 0) AS voided_after
FROM encounter s JOIN encounter c ON c.uuid = s.uuid AND c.db = 'central'
WHERE s.db = 'f0001'
  AND greatest(s.date_created, s.date_changed, s.date_voided) > greatest(c.date_created, c.date_changed, c.date_voided)
UNION ALL
SELECT DISTINCT 'care_order' AS table_name, c.order_id AS central_id, s.order_id AS source_id,
    greatest(s.date_created, s.date_voided) AS last_change,
    c.voided AS voided_before, coalesce(s.voided, 0) AS voided_after
FROM care_order s JOIN care_order c ON c.uuid = s.uuid AND c.db = 'central'
WHERE s.db = 'f0001'
  AND greatest(s.date_created, s.date_voided) > greatest(c.date_created, c.date_voided)
UNION ALL
SELECT DISTINCT 'obs' AS table_name, c.obs_id AS central_id, s.obs_id AS source_id,
    greatest(s.date_created, s.date_voided) AS last_change,
    c.voided AS voided_before, coalesce(s.voided, 0) AS voided_after
FROM obs s JOIN obs c ON c.uuid = s.uuid AND c.db = 'central'
WHERE s.db = 'f0001'
  AND greatest(s.date_created, s.date_voided) > greatest(c.date_created, c.date_voided)
