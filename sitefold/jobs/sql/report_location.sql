-- Central encounter, visit and obs rows at the default clinic once NULL locations are filled.
WITH d AS (SELECT min(location_id) AS id FROM facility WHERE lower(rtrim(name)) = 'riverbend sub-county clinic')
SELECT table_name, rows_at_location FROM (
SELECT 0 AS o, 'encounter' AS table_name, CAST((SELECT count(*) FROM (SELECT DISTINCT encounter_id, location_id FROM encounter WHERE db = 'central') WHERE coalesce(location_id, (SELECT id FROM d)) = (SELECT id FROM d)) AS BIGINT) AS rows_at_location
UNION ALL
SELECT 1 AS o, 'visit' AS table_name, CAST((SELECT count(*) FROM (SELECT DISTINCT visit_id, location_id FROM visit WHERE db = 'central') WHERE coalesce(location_id, (SELECT id FROM d)) = (SELECT id FROM d)) AS BIGINT) AS rows_at_location
UNION ALL
SELECT 2 AS o, 'obs' AS table_name, CAST((SELECT count(*) FROM (SELECT DISTINCT obs_id, location_id FROM obs WHERE db = 'central') WHERE coalesce(location_id, (SELECT id FROM d)) = (SELECT id FROM d)) AS BIGINT) AS rows_at_location
) ORDER BY o
