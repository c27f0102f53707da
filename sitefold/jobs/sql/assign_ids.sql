-- Site f0001 observations whose uuid central lacks, numbered above the central maximum by source id.
WITH rows AS (
    SELECT DISTINCT obs_id FROM obs s
    WHERE s.db = 'f0001'
      AND NOT EXISTS (SELECT 1 FROM obs c WHERE c.db = 'central' AND c.uuid = s.uuid)
)
SELECT obs_id AS source_id,
       (SELECT coalesce(max(obs_id), 0) FROM obs WHERE db = 'central')
         + row_number() OVER (ORDER BY obs_id) AS new_id
FROM rows
