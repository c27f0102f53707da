-- Per site person_id of site f0001: obs rows against central obs rows of the mapped person, mismatches only.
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
),
src AS (
    SELECT person_id AS grp, count(*) AS cnt
    FROM (SELECT DISTINCT * FROM obs WHERE db = 'f0001')
    GROUP BY person_id
),
dest AS (
    SELECT m.source_id, count(*) AS cnt
    FROM (SELECT DISTINCT * FROM obs WHERE db = 'central') t
    JOIN person_map m ON t.person_id = m.target_id
    GROUP BY m.source_id
)
SELECT 'obs' AS table_name, 'person_id' AS grouping_column,
       CAST(src.cnt AS BIGINT) AS source_count,
       CAST(coalesce(dest.cnt, 0) AS BIGINT) AS dest_count,
       CAST(coalesce(dest.cnt, 0) - src.cnt AS BIGINT) AS discrepancy,
       'For person_id: ' || CAST(src.grp AS VARCHAR) AS notes
FROM src LEFT JOIN dest ON src.grp = dest.source_id
WHERE coalesce(dest.cnt, 0) <> src.cnt
