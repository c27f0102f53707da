-- Live site persons whose uuid central lacks; the first row per uuid (by site, then id) wins.
WITH batch AS (
    SELECT DISTINCT db, person_id, uuid FROM person s
    WHERE db <> 'central' AND voided = 0
      AND NOT EXISTS (SELECT 1 FROM person c WHERE c.db = 'central' AND c.uuid = s.uuid)
)
SELECT db, person_id, uuid FROM (
    SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY db, person_id) AS rk FROM batch
    WHERE uuid IS NOT NULL
) WHERE rk = 1
UNION ALL
SELECT db, person_id, uuid FROM batch WHERE uuid IS NULL
