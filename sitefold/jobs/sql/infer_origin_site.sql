-- Central persons merged without a site code, and the one site matching origin id and uuid.
WITH orphan AS (
    SELECT DISTINCT person_id, person_id2, uuid FROM person
    WHERE db = 'central' AND person_id2 IS NOT NULL AND origin_site IS NULL
),
cand AS (
    SELECT o.person_id, o.person_id2, s.db
    FROM orphan o LEFT JOIN (SELECT DISTINCT db, person_id, uuid FROM person WHERE db <> 'central') s
      ON s.person_id = o.person_id2 AND s.uuid = o.uuid
)
SELECT person_id, person_id2, CAST(count(DISTINCT db) AS BIGINT) AS candidates,
       CASE WHEN count(DISTINCT db) = 1 THEN min(db) END AS inferred_site
FROM cand GROUP BY person_id, person_id2
