-- Live addresses of merged f0001 persons: uuid clash and repeated content on the mapped person.
WITH cp AS (SELECT DISTINCT * EXCLUDE (db) FROM person WHERE db = 'central'),
sp AS (SELECT DISTINCT * EXCLUDE (db) FROM person WHERE db = 'f0001'),
p_new AS (
    SELECT sp.*, row_number() OVER (ORDER BY sp.person_id) AS rk FROM sp
    WHERE sp.voided = 0
      AND NOT EXISTS (SELECT 1 FROM cp WHERE cp.origin_site = 'f0001' AND cp.person_id2 = sp.person_id)
),
after AS (
    SELECT person_id, person_id2, origin_site FROM cp
    UNION ALL
    SELECT (SELECT coalesce(max(person_id), 0) FROM cp) + rk, person_id, 'f0001' FROM p_new
),
xw AS (
    SELECT person_id2 AS source_id, max(person_id) AS target_id FROM after
    WHERE origin_site = 'f0001' AND person_id2 IS NOT NULL GROUP BY person_id2
),
ca AS (SELECT DISTINCT * EXCLUDE (db) FROM person_address WHERE db = 'central'),
sa AS (SELECT DISTINCT * EXCLUDE (db) FROM person_address WHERE db = 'f0001')
SELECT sa.person_address_id AS source_id,
       EXISTS (SELECT 1 FROM ca WHERE ca.uuid = sa.uuid) AS uuid_clash,
       EXISTS (SELECT 1 FROM ca WHERE ca.person_id = x.target_id
               AND ca.address1 IS NOT DISTINCT FROM sa.address1
               AND ca.city_village IS NOT DISTINCT FROM sa.city_village
               AND ca.postal_code IS NOT DISTINCT FROM sa.postal_code) AS content_duplicate
FROM sa JOIN xw x ON sa.person_id = x.source_id
WHERE sa.voided = 0
