-- Per site and table: distinct rows, and those whose uuid no central row holds.
WITH sites AS (SELECT DISTINCT db AS site FROM (SELECT db FROM provider UNION SELECT db FROM patient_program UNION SELECT db FROM visit UNION SELECT db FROM encounter UNION SELECT db FROM care_order UNION SELECT db FROM obs) WHERE db <> 'central')
SELECT s.site, 'provider' AS table_name,
       CAST((SELECT count(*) FROM (SELECT DISTINCT db, provider_id FROM provider WHERE db = s.site)) AS BIGINT) AS site_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT db, provider_id, uuid FROM provider WHERE db = s.site) r
             WHERE NOT EXISTS (SELECT 1 FROM provider c WHERE c.db = 'central' AND c.uuid = r.uuid))
            AS BIGINT) AS pending_rows
FROM sites s
UNION ALL
SELECT s.site, 'patient_program' AS table_name,
       CAST((SELECT count(*) FROM (SELECT DISTINCT db, patient_program_id FROM patient_program WHERE db = s.site)) AS BIGINT) AS site_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT db, patient_program_id, uuid FROM patient_program WHERE db = s.site) r
             WHERE NOT EXISTS (SELECT 1 FROM patient_program c WHERE c.db = 'central' AND c.uuid = r.uuid))
            AS BIGINT) AS pending_rows
FROM sites s
UNION ALL
SELECT s.site, 'visit' AS table_name,
       CAST((SELECT count(*) FROM (SELECT DISTINCT db, visit_id FROM visit WHERE db = s.site)) AS BIGINT) AS site_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT db, visit_id, uuid FROM visit WHERE db = s.site) r
             WHERE NOT EXISTS (SELECT 1 FROM visit c WHERE c.db = 'central' AND c.uuid = r.uuid))
            AS BIGINT) AS pending_rows
FROM sites s
UNION ALL
SELECT s.site, 'encounter' AS table_name,
       CAST((SELECT count(*) FROM (SELECT DISTINCT db, encounter_id FROM encounter WHERE db = s.site)) AS BIGINT) AS site_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT db, encounter_id, uuid FROM encounter WHERE db = s.site) r
             WHERE NOT EXISTS (SELECT 1 FROM encounter c WHERE c.db = 'central' AND c.uuid = r.uuid))
            AS BIGINT) AS pending_rows
FROM sites s
UNION ALL
SELECT s.site, 'care_order' AS table_name,
       CAST((SELECT count(*) FROM (SELECT DISTINCT db, order_id FROM care_order WHERE db = s.site)) AS BIGINT) AS site_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT db, order_id, uuid FROM care_order WHERE db = s.site) r
             WHERE NOT EXISTS (SELECT 1 FROM care_order c WHERE c.db = 'central' AND c.uuid = r.uuid))
            AS BIGINT) AS pending_rows
FROM sites s
UNION ALL
SELECT s.site, 'obs' AS table_name,
       CAST((SELECT count(*) FROM (SELECT DISTINCT db, obs_id FROM obs WHERE db = s.site)) AS BIGINT) AS site_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT db, obs_id, uuid FROM obs WHERE db = s.site) r
             WHERE NOT EXISTS (SELECT 1 FROM obs c WHERE c.db = 'central' AND c.uuid = r.uuid))
            AS BIGINT) AS pending_rows
FROM sites s
