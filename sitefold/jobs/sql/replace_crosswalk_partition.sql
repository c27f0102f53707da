-- Person maps of every site: site person id -> highest central id stamped with that site and id.
WITH origin AS (
    SELECT origin_site, person_id2, max(person_id) AS target_id FROM person
    WHERE db = 'central' AND origin_site IS NOT NULL AND person_id2 IS NOT NULL
    GROUP BY origin_site, person_id2
),
sp AS (SELECT DISTINCT db, person_id, uuid FROM person WHERE db <> 'central')
SELECT sp.db AS site, sp.person_id AS source_id, o.target_id, sp.uuid AS source_uuid
FROM sp JOIN origin o ON o.origin_site = sp.db AND o.person_id2 = sp.person_id
