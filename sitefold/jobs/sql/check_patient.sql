-- Live patients of site f0001 against central patients reached through the person map.
WITH origin AS (
    SELECT person_id2, max(person_id) AS target_id
    FROM person
    WHERE db = 'central' AND origin_site = 'f0001' AND person_id2 IS NOT NULL
    GROUP BY person_id2
),
person_map AS (
    SELECT DISTINCT p.person_id AS source_id, o.target_id
    FROM person p JOIN origin o ON p.person_id = o.person_id2
    WHERE p.db = 'f0001'
)
SELECT 'patient' AS table_name, CAST(NULL AS VARCHAR) AS grouping_column,
       CAST(s.n AS BIGINT) AS source_count, CAST(d.n AS BIGINT) AS dest_count,
       CAST(d.n - s.n AS BIGINT) AS discrepancy, 'Total patient records' AS notes
FROM (SELECT count(DISTINCT patient_id) AS n FROM patient WHERE db = 'f0001' AND voided = 0) s,
     (SELECT count(*) AS n
      FROM (SELECT DISTINCT patient_id FROM patient WHERE db = 'central') c
      JOIN person_map m ON c.patient_id = m.target_id) d
