-- Central rows of four tables whose NULL location the default clinic fills.
WITH d AS (SELECT min(location_id) AS id FROM facility WHERE lower(rtrim(name)) = 'riverbend sub-county clinic')
SELECT 'encounter' AS table_name, CAST(CASE WHEN (SELECT id FROM d) IS NULL THEN 0 ELSE (SELECT count(*) FROM (SELECT DISTINCT encounter_id, location_id FROM encounter WHERE db = 'central') WHERE location_id IS NULL) END AS BIGINT) AS rows_filled
UNION ALL
SELECT 'visit' AS table_name, CAST(CASE WHEN (SELECT id FROM d) IS NULL THEN 0 ELSE (SELECT count(*) FROM (SELECT DISTINCT visit_id, location_id FROM visit WHERE db = 'central') WHERE location_id IS NULL) END AS BIGINT) AS rows_filled
UNION ALL
SELECT 'obs' AS table_name, CAST(CASE WHEN (SELECT id FROM d) IS NULL THEN 0 ELSE (SELECT count(*) FROM (SELECT DISTINCT obs_id, location_id FROM obs WHERE db = 'central') WHERE location_id IS NULL) END AS BIGINT) AS rows_filled
UNION ALL
SELECT 'patient_program' AS table_name, CAST(CASE WHEN (SELECT id FROM d) IS NULL THEN 0 ELSE (SELECT count(*) FROM (SELECT DISTINCT patient_program_id, location_id FROM patient_program WHERE db = 'central') WHERE location_id IS NULL) END AS BIGINT) AS rows_filled
